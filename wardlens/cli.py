"""Command-line interface. Run `python -m wardlens --help` for usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from wardlens.audits import queries as audits
from wardlens.derive import queries as derive
from wardlens.derive.bills import Tariff
from wardlens.estimates import queries as estimates
from wardlens.models import queries as models
from wardlens.plans import queries as plans
from wardlens.plans import transfers
from wardlens.plans.catalog import (
    open_warehouse,
    register_tables,
    register_views,
    run_sql,
    table_row_counts,
)
from wardlens.plans.export import ExportOutcome
from wardlens.plans.load import load_snapshots
from wardlens.plans.merge import merge_bill_lines
from wardlens.plans.refresh import refresh
from wardlens.plans.summaries import refresh_revenue_summary
from wardlens.plans.update import incoming_messages, merge_and_bill, update
from wardlens.reports import queries as reports
from wardlens.session import build_session
from wardlens.sources.csv_files import write_csv
from wardlens.sources.tables import open_tables
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming import queries as streaming


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in queries by name. Each takes a SparkSession and a directory of Parquet tables."""
    return {
        name: function
        for module in (
            reports,
            derive,
            audits,
            plans,
            transfers,
            streaming,
            estimates,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in get_builtin_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if options.command == "query":
        query_params = inspect.signature(get_builtin_queries()[options.name]).parameters
        if options.as_of and "as_of" not in query_params:
            parser.error(f"{options.name} does not depend on a date")
        if options.warehouse and "warehouse" not in query_params:
            parser.error(f"{options.name} keeps nothing in a warehouse")
    if options.command == "sql" and not (options.input or options.warehouse):
        parser.error("sql needs --input or --warehouse")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    options.run(build_session(options.master), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    optional_args = {
        "as_of": options.as_of,
        "warehouse": options.warehouse and Warehouse(spark, options.warehouse),
    }
    query_kwargs = {name: value for name, value in optional_args.items() if value}
    _output_result(
        get_builtin_queries()[options.name](spark, options.input, **query_kwargs),
        options,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.input is None:
        tables = open_warehouse(spark, options.warehouse).tables()
    else:
        tables = open_tables(spark, options.input)
        if options.warehouse:
            tables = Warehouse(spark, options.warehouse).tables().backed_by(tables)
        register_tables(tables)
    if options.as_of:
        register_views(tables, options.as_of)
    _output_result(run_sql(spark, options.statement, dict(options.param)), options)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    source = open_tables(spark, options.input)
    warehouse = Warehouse(spark, options.warehouse)
    _print_extracts(
        refresh(
            source, warehouse, options.export, options.as_of, _build_tariff(options)
        ).extracts
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    feeds = open_tables(spark, options.input)
    warehouse = Warehouse(spark, options.warehouse)
    _print_extracts(update(feeds, warehouse, options.export, _build_tariff(options)))


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    source = open_tables(spark, options.input)
    warehouse = Warehouse(spark, options.warehouse)
    if options.feed == "bills":
        changes_df = merge_bill_lines(warehouse, source.billing_csv_lines)
        refresh_revenue_summary(warehouse)
    else:
        changes_df = merge_and_bill(
            warehouse, incoming_messages(source), _build_tariff(options), reduced=True
        )
    changes_df.groupBy("outcome").count().show()


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    load_snapshots(
        options.input,
        warehouse,
        options.load_time or datetime.now(),
        "\r\n" if options.crlf else "\n",
    )
    table_row_counts(warehouse.tables()).show()


def _build_tariff(options: argparse.Namespace) -> Tariff:
    return Tariff(options.day_rate, options.icu_rate, options.icu_basis)


def _print_extracts(extracts: Sequence[ExportOutcome]) -> None:
    for extract in extracts:
        print(f"{extract.extract_name}: {extract.row_count} rows in {extract.folder}")


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output is None:
        df.show(options.show, truncate=False)
    elif options.format == "csv":
        write_csv(df, options.output)
    else:
        df.write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Hospital operations reporting on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    input_help = "folder with one <table>.parquet per table"

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="new folder for the whole result; without it the first rows are printed",
    )
    output_parser.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="number of rows to print"
    )

    tariff_parser = argparse.ArgumentParser(add_help=False)
    tariff_parser.add_argument(
        "--day-rate", type=Decimal, default=Tariff().per_day, help="charge per bed day"
    )
    tariff_parser.add_argument(
        "--icu-rate", type=Decimal, default=Tariff().icu_rate, help="ICU surcharge"
    )
    tariff_parser.add_argument(
        "--icu-basis",
        choices=["flag", "days"],
        default="flag",
        help="per ICU stay or per ICU day",
    )

    subparsers.add_parser("list", help="name and describe the ready-made queries")

    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="run a ready-made query"
    )
    query_parser.add_argument("name", choices=get_builtin_queries(), metavar="name")
    query_parser.add_argument("--input", required=True, help=input_help)
    query_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="reporting date, as yyyy-mm-dd"
    )
    query_parser.add_argument(
        "--warehouse",
        help="where a stream keeps its tables and resumes from on the next run",
    )
    query_parser.set_defaults(run=_query)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="run SQL over the tables by name"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--input", help=input_help)
    sql_parser.add_argument(
        "--warehouse",
        help="its tables come before the input's; alone, it brings its views too",
    )
    sql_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="also publish the report views for this date",
    )
    sql_parser.add_argument(
        "--param",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="binds :NAME",
    )
    sql_parser.set_defaults(run=_sql)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[tariff_parser],
        help="reload a warehouse, publish the views and export",
    )
    refresh_parser.add_argument("--input", required=True, help=input_help)
    refresh_parser.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    refresh_parser.add_argument(
        "--export", required=True, help="folder for the CSV extracts"
    )
    refresh_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        required=True,
        help="reporting date, as yyyy-mm-dd",
    )
    refresh_parser.set_defaults(run=_refresh)

    merge_parser = subparsers.add_parser(
        "merge", parents=[tariff_parser], help="apply a delivery to a loaded warehouse"
    )
    merge_parser.add_argument("feed", choices=["bills", "stays"])
    merge_parser.add_argument(
        "--input",
        required=True,
        help="folder with billing_csv_lines.parquet or stay_intake.parquet",
    )
    merge_parser.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    merge_parser.set_defaults(run=_merge)

    update_parser = subparsers.add_parser(
        "update",
        parents=[tariff_parser],
        help="merge all feeds, bill new stays and export",
    )
    update_parser.add_argument(
        "--input",
        required=True,
        help="folder with the bill lines, the intake and any corrections",
    )
    update_parser.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    update_parser.add_argument(
        "--export", required=True, help="folder for the CSV extracts"
    )
    update_parser.set_defaults(run=_update)

    load_parser = subparsers.add_parser(
        "load-csv", help="load a warehouse from CSV snapshots"
    )
    load_parser.add_argument(
        "--input", required=True, help="folder with one <table>.csv per table"
    )
    load_parser.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    load_parser.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="for files without created_date; default now",
    )
    load_parser.add_argument(
        "--crlf", action="store_true", help="the files have Windows line ends"
    )
    load_parser.set_defaults(run=_load_csv)
    return parser
