"""Streaming job that joins bills to stays and maintains revenue totals.

A stream-stream join without a time bound would keep every bill in state indefinitely, with all bills
for a stay in a single task. Here the join state is only the stays and unmatched bills, stored as tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.columns import sum_columns
from wardlens.functions.dates import month_label
from wardlens.operators.incremental import fold_changes, unseen_changes
from wardlens.operators.skew import skew_join
from wardlens.schemas import SCHEMAS, TEXT, extend_schema
from wardlens.sources.scratch import checkpoint
from wardlens.sources.stored import SIGN, VersionedTable, build_range_filter
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming.feeds import start

# Maps each revenue metric to the billing column it sums.
REVENUES = {
    "total_revenue": "total_charges",
    "insurance_revenue": "insurance_covered",
    "patient_revenue": "patient_responsibility",
}


def seen_stays(warehouse: Warehouse) -> VersionedTable:
    """Return the table of stays received so far, with their hospital and admission month."""
    schema = "admission_id string, hospital_id string, year_month string"
    return warehouse.side_table("seen_stays", schema, ["admission_id"])


def waiting_bills(warehouse: Warehouse) -> VersionedTable:
    """Return the table of bills whose stay has not arrived yet."""
    return warehouse.side_table("waiting_bills", SCHEMAS["billing"], ["billing_id"])


def matched_bills(warehouse: Warehouse) -> VersionedTable:
    """Return the table of bills matched to a dated stay, one row per bill, with hospital and admission month."""
    schema = extend_schema("billing", hospital_id=TEXT, year_month=TEXT)
    return warehouse.side_table("matched_bills", schema, ["admission_id", "billing_id"])


def revenue_by_hospital_month(warehouse: Warehouse) -> DataFrame:
    """Return bill counts, billed stay counts and revenue per hospital and month.

    A revenue metric is null if its source amount is null on every bill in the group.
    """
    revenues = (
        when(col(f"{name}_bills") > 0, col(name)).alias(name) for name in REVENUES
    )
    return (
        _revenue_totals_table(warehouse)
        .read()
        .select("hospital_id", "year_month", "num_bills", "total_admissions", *revenues)
    )


def start_revenue_stream(
    warehouse: Warehouse,
    admissions: DataFrame,
    billing: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that matches each bill to its stay exactly once and updates the revenue totals.

    Each stay and bill is assumed to arrive once, in any order. Corrections are handled by the intake
    and bill line streams.
    """
    stays = admissions.select(
        "admission_id", "hospital_id", month_label("admission_date").alias("year_month")
    )
    bills = billing.where(col("admission_id").isNotNull())
    events = stays.withColumn("is_stay", lit(True)).unionByName(
        bills.withColumn("is_stay", lit(False)), allowMissingColumns=True
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        new_stays = batch.where(col("is_stay")).select(*stays.columns)
        new_bills = batch.where(~col("is_stay")).select(*bills.columns)
        _match_bills_to_stays(warehouse, new_stays, new_bills, version)
        _update_totals(warehouse)

    return start(events, warehouse, "revenue", process_batch, interval)


def _revenue_totals_table(warehouse: Warehouse) -> VersionedTable:
    revenue_fields = ", ".join(
        f"{name} decimal(28,2), {name}_bills bigint" for name in REVENUES
    )
    schema = f"hospital_id string, year_month string, num_bills bigint, total_admissions bigint, {revenue_fields}"
    return warehouse.side_table(
        "matched_revenue", schema, ["hospital_id", "year_month"]
    )


def _match_bills_to_stays(
    warehouse: Warehouse, new_stays: DataFrame, new_bills: DataFrame, version: int
) -> None:
    stays_table = seen_stays(warehouse)
    pending_table = waiting_bills(warehouse)
    stays_table.append(new_stays, version)

    # Read the previous version so that a retried batch starts from the same pending bills.
    resolved_bills = skew_join(
        pending_table.read(version - 1),
        new_stays,
        "admission_id",
        "left_semi",
        spread_by="billing_id",
    )
    candidate_bills = new_bills.withColumn("waited", lit(False)).unionByName(
        resolved_bills.withColumn("waited", lit(True))
    )
    known_stays = stays_table.read_keys(candidate_bills).withColumn("found", lit(True))
    joined_bills = checkpoint(
        skew_join(
            candidate_bills, known_stays, "admission_id", "left", spread_by="billing_id"
        )
    )

    matched_bills(warehouse).append(
        joined_bills.where(col("year_month").isNotNull()), version
    )
    pending_table.upsert(
        joined_bills.where(col("waited") | isnull("found")),
        remove=col("waited"),
        version=version,
    )


def _update_totals(warehouse: Warehouse) -> None:
    matched_table = matched_bills(warehouse)
    totals_table = _revenue_totals_table(warehouse)
    measures = {
        "num_bills": col("bills"),
        "total_admissions": isnull("billed_before").cast("int"),
    }
    for name, amount_col in REVENUES.items():
        measures |= {name: col(amount_col), f"{name}_bills": col(f"{amount_col}_count")}

    for version, bill_changes in unseen_changes(matched_table, totals_table):
        stay_totals = bill_changes.groupBy("admission_id", *totals_table.key, SIGN).agg(
            count("*").alias("bills"),
            *sum_columns(*REVENUES.values()),
            *(
                count(amount_col).alias(f"{amount_col}_count")
                for amount_col in REVENUES.values()
            ),
        )
        affected_stays = bill_changes.select("admission_id").distinct()
        bills_in_range = matched_table.read(totals_table.version).where(
            build_range_filter(affected_stays, "admission_id")
        )
        prior_bills = skew_join(
            bills_in_range,
            affected_stays,
            "admission_id",
            "left_semi",
            spread_by="billing_id",
        )
        counted_stays = prior_bills.select(
            "admission_id", lit(True).alias("billed_before")
        ).distinct()
        fold_changes(
            totals_table,
            stay_totals.join(counted_stays, "admission_id", "left"),
            totals_table.key,
            measures,
            version,
        )
