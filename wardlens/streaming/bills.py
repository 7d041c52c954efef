"""Streaming job that ingests bill lines to maintain current bills and their collection totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.clinical import is_open
from wardlens.functions.dates import month_label
from wardlens.operators.incremental import fold_changes, unseen_changes
from wardlens.schemas import BIGINT, SCHEMAS, extend_schema
from wardlens.sources.bill_lines import malformed_lines, parse_bill_lines, typed_bills
from wardlens.sources.scratch import checkpoint
from wardlens.sources.stored import VersionedTable
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming.feeds import upsert_latest, start


def current_bills(warehouse: Warehouse) -> VersionedTable:
    """Return the table of each bill's latest state. `line_seq` is null for bills the stream has not updated."""
    return warehouse.side_table(
        "current_bills",
        extend_schema("billing", line_seq=BIGINT),
        ["billing_id"],
        followed=True,
    )


def rejected_lines(warehouse: Warehouse) -> VersionedTable:
    """Return the quarantine table, which stores each malformed stream line once."""
    return warehouse.side_table(
        "rejected_stream_lines", SCHEMAS["billing_csv_lines"], ["line_seq"]
    )


def collection_totals(warehouse: Warehouse) -> VersionedTable:
    """Return the table of bill counts and billed, owed and outstanding totals by billing month and payment status."""
    schema = (
        "billing_month string, payment_status string, num_bills bigint, total_billed decimal(28,2), "
        "patient_owed decimal(28,2), outstanding_amount decimal(28,2)"
    )
    return warehouse.side_table(
        "collection_totals", schema, ["billing_month", "payment_status"]
    )


def update_collection_totals(warehouse: Warehouse) -> None:
    """Incrementally update `collection_totals` from `current_bills`."""
    totals_table = collection_totals(warehouse)
    measures = {
        "num_bills": lit(1),
        "total_billed": col("total_charges"),
        "patient_owed": col("patient_responsibility"),
        "outstanding_amount": when(is_open(), col("patient_responsibility")),
    }
    for version, changes_df in unseen_changes(current_bills(warehouse), totals_table):
        with_month_df = changes_df.withColumn(
            "billing_month", month_label("billing_date")
        )
        fold_changes(totals_table, with_month_df, totals_table.key, measures, version)


def start_bill_lines_stream(
    warehouse: Warehouse,
    billing_df: DataFrame,
    lines_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of bill lines into `current_bills`, which is seeded from `billing_df` on the first run only."""
    bills_table = current_bills(warehouse)
    if bills_table.version < 0:
        bills_table.replace(billing_df.withColumn("line_seq", lit(None)))

    def process_batch(batch_df: DataFrame, version: int) -> None:
        parsed_df = checkpoint(parse_bill_lines(batch_df))
        rejected_lines(warehouse).upsert(malformed_lines(parsed_df), version=version)
        upsert_latest(bills_table, typed_bills(parsed_df), "line_seq", version)
        update_collection_totals(warehouse)

    return start(lines_df, warehouse, "bill_lines", process_batch, interval)
