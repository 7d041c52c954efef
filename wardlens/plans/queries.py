"""Warehouse jobs exposed as predefined queries over a directory of Parquet tables.

The input is never modified. Write jobs target a scratch warehouse and return the data read back
from it, so they serve as a dry run of a load or an incoming batch.
"""

from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from wardlens.derive.stays import get_accepted_stays, get_latest_messages
from wardlens.functions.columns import null_to_zero, report_types
from wardlens.periods import AS_OF, INTAKE_AS_OF
from wardlens.plans import catalog
from wardlens.plans.refresh import DETAIL_TABLES, refresh
from wardlens.reports.totals import with_bill_totals
from wardlens.sources.literals import create_literal_df
from wardlens.sources.scratch import scratch_folder
from wardlens.sources.stored import SIGN
from wardlens.sources.tables import open_tables
from wardlens.sources.warehouse import Warehouse

DISPOSITIONS_BY_HOSPITAL_TYPE = """
    SELECT hospital_type, discharge_disposition, count(*) AS total_admissions, sum(length_of_stay_days) AS bed_days
    FROM admissions JOIN hospitals USING (hospital_id)
    WHERE admission_type = :kind AND admission_date >= :since
    GROUP BY hospital_type, discharge_disposition
"""
EMERGENCIES_THIS_YEAR = {"kind": "Emergency", "since": datetime(AS_OF.year, 1, 1)}


def publish_report_views(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Register the thirteen report views and query each by name for its column and row counts."""
    view_names = catalog.register_views(open_tables(spark, data_dir), as_of)
    return catalog.row_counts(
        {name: spark.table(name) for name in view_names}, "view_name"
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every warehouse table in `data_dir`."""
    return catalog.table_row_counts(open_tables(spark, data_dir))


def adhoc_sql_query(
    spark: SparkSession,
    data_dir: str,
    text: str = DISPOSITIONS_BY_HOSPITAL_TYPE,
    parameters: Mapping[str, object] = EMERGENCIES_THIS_YEAR,
) -> DataFrame:
    """Register the tables and run a SQL query against them.

    The default query summarises discharge dispositions for the reporting year's emergency admissions.
    """
    catalog.register_tables(open_tables(spark, data_dir))
    return catalog.run_sql(spark, text, parameters)
