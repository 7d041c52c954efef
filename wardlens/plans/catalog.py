"""Register tables and reports as named views for SQL users."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from wardlens.reports import (
    capacity,
    finance,
    hospitals,
    journeys,
    length_of_stay,
    patients,
    readmissions,
    trends,
)
from wardlens.session import run_concurrently
from wardlens.sources.literals import create_literal_df
from wardlens.sources.stored import VersionedTable
from wardlens.sources.tables import Tables, open_tables
from wardlens.sources.warehouse import Warehouse


def published_reports(as_of: date) -> dict[str, Callable[[Tables], DataFrame]]:
    """Return the dashboard report functions, keyed by view name."""
    return {
        "v_hospital_kpis": partial(hospitals.hospital_kpis, as_of=as_of),
        "v_department_performance": partial(
            hospitals.department_performance, as_of=as_of
        ),
        "v_readmission_by_diagnosis": partial(
            readmissions.readmission_by_diagnosis, as_of=as_of
        ),
        "v_patient_journey": partial(journeys.patient_journey, lazy=True),
        "v_readmission_risk_factors": readmissions.readmission_risk_factors,
        "v_monthly_revenue": partial(finance.monthly_revenue, as_of=as_of),
        "v_payment_metrics": partial(finance.payment_metrics, as_of=as_of),
        "v_los_analysis": partial(length_of_stay.los_analysis, as_of=as_of),
        "v_icu_metrics": partial(hospitals.icu_metrics, as_of=as_of),
        "v_daily_admission_trends": partial(trends.daily_admission_trends, as_of=as_of),
        "v_seasonal_patterns": partial(trends.seasonal_patterns, as_of=as_of),
        "v_high_risk_patients": partial(patients.high_risk_patients, as_of=as_of),
        "v_capacity_metrics": partial(capacity.capacity_metrics, as_of=as_of),
    }


def register_views(tables: Tables, as_of: date) -> list[str]:
    """Create or replace the report views and return their names. The views are not materialised.

    They are session-scoped. One of them exposes patient names, so wider sharing is left to the
    access controls of the deployment's own catalog.
    """
    reports = published_reports(as_of)
    report_dfs = run_concurrently(
        tables.admissions.sparkSession,
        [partial(report, tables) for report in reports.values()],
    )
    for name, df in zip(reports, report_dfs):
        df.createOrReplaceTempView(name)
    return list(reports)


def register_tables(tables: Tables, table_names: Iterable[str] | None = None) -> None:
    """Register tables as temporary views of the same name. Defaults to all tables in the source."""
    for name in tables if table_names is None else table_names:
        tables[name].createOrReplaceTempView(name)


def publish_views(
    warehouse: Warehouse, as_of: date, external_tables_dir: str | None = None
) -> list[str]:
    """Persist the report view settings in the warehouse, register the views in this session and return their names.

    Only `as_of` and the directory of any tables external to the warehouse are stored.
    """
    settings_table = _view_settings_table(warehouse)
    settings_table.replace(
        create_literal_df(
            warehouse.spark,
            [(as_of, external_tables_dir)],
            settings_table.schema.toDDL(),
        )
    )
    return _register_published_views(warehouse)


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open a warehouse and register its tables and published reports as temporary views.

    The views are refreshed after every write in this session. Reopen it to see writes from other sessions.
    """
    warehouse = Warehouse(spark, folder)
    _register_published_views(warehouse)
    return warehouse


def run_sql(
    spark: SparkSession, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL statement against the registered tables and views, binding each `:name` parameter.

    Values are never interpolated into the SQL. A naive `datetime` is bound as `TIMESTAMP_NTZ` to
    match the stored timestamps. SQL errors propagate to the caller.
    """
    sql_args = {
        name: _to_sql_parameter(value) for name, value in (parameters or {}).items()
    }
    return spark.sql(query, args=sql_args)


def row_counts(dfs_by_name: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the `column_count` and exact `row_count` of each DataFrame, identified and sorted by `name_col`."""
    if not dfs_by_name:
        raise ValueError("there are no tables to count")
    count_dfs = [
        df.agg(
            lit(name).alias(name_col),
            lit(len(df.columns)).cast("bigint").alias("column_count"),
            count("*").alias("row_count"),
        )
        for name, df in dfs_by_name.items()
    ]
    return reduce(DataFrame.union, count_dfs).orderBy(name_col)


def table_row_counts(tables: Tables) -> DataFrame:
    """Return the row count of every table in the source, for post-load validation."""
    return row_counts({name: tables[name] for name in tables}, "table_name").drop(
        "column_count"
    )


def _view_settings_table(warehouse: Warehouse) -> VersionedTable:
    return warehouse.side_table("report_views", "as_of date, other_tables_dir string")


def _register_published_views(warehouse: Warehouse) -> list[str]:
    warehouse.watch(_register_published_views)
    as_of, external_tables_dir = _view_settings_table(warehouse).read().first() or (
        None,
        None,
    )
    tables = warehouse.tables()
    if external_tables_dir:
        tables = tables.backed_by(open_tables(warehouse.spark, external_tables_dir))
    register_tables(tables)
    return register_views(tables, as_of) if as_of else []


def _to_sql_parameter(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo is None:
        return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
    return value
