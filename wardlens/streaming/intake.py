"""Streaming job that ingests intake messages to maintain each stay's current state and downstream metrics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, to_date
from pyspark.sql.streaming import StreamingQuery

from wardlens.derive.links import SHORT_DAYS, link_readmissions
from wardlens.derive.stays import get_accepted_stays
from wardlens.functions.clinical import is_set
from wardlens.functions.dates import add_days
from wardlens.operators.incremental import fold_changes, unseen_changes
from wardlens.operators.skew import find_hot_keys, skew_join
from wardlens.schemas import SCHEMAS
from wardlens.sources.scratch import briefly_written
from wardlens.sources.stored import SIGN, VersionedTable
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming.feeds import upsert_latest, start

# A stay counts as reported late if its latest message arrived more than this many days after admission.
LATE_AFTER_DAYS = 30

# A stay can be a readmission if it begins less than this many days after a discharge.
_READMISSION_WINDOW_DAYS = SHORT_DAYS + 1

# Longer stays are rare, so scans can skip old files that contain none. This value does not affect results.
_USUAL_STAY_DAYS = 365

BatchCallback = Callable[[Warehouse], None]


def current_stays(warehouse: Warehouse) -> VersionedTable:
    """Return the table holding the full message with the highest `intake_seq` for each stay."""
    return warehouse.side_table(
        "current_stays", SCHEMAS["stay_intake"], ["admission_id"], followed=True
    )


def daily_counts(warehouse: Warehouse) -> VersionedTable:
    """Return the table of admissions, ICU admissions, deaths and late reports per hospital and admission day."""
    schema = (
        "hospital_id string, day date, daily_admissions bigint, icu_admissions bigint, deaths bigint, "
        "late_admissions bigint"
    )
    return warehouse.side_table(
        "daily_admission_counts", schema, ["hospital_id", "day"]
    )


def readmission_alerts(warehouse: Warehouse) -> VersionedTable:
    """Return the table of 30-day readmissions, based on the messages received so far."""
    schema = (
        "admission_id string, patient_id string, hospital_id string, admission_date timestamp_ntz, "
        "previous_admission_id string, previous_hospital_id string, gap_days bigint"
    )
    return warehouse.side_table("readmission_alerts", schema, ["admission_id"])


def bed_census(warehouse: Warehouse) -> VersionedTable:
    """Return the table of admissions, discharges and overnight occupancy per hospital and day covered by a stay."""
    schema = "hospital_id string, day date, admitted bigint, discharged bigint, census bigint"
    return warehouse.side_table("bed_census", schema, ["day", "hospital_id"])


def update_bed_census(warehouse: Warehouse) -> None:
    """Incrementally update `bed_census` from `current_stays`, pre-aggregating changes with the same date range."""
    census_table = bed_census(warehouse)
    day = col("day")
    first_day = col("first")
    last_day = col("last")
    measures = {
        "admitted": day == first_day,
        "discharged": day == last_day,
        "census": day < last_day,
    }
    end_date = coalesce("discharge_date", "planned_discharge_date")
    for version, changes_df in unseen_changes(current_stays(warehouse), census_table):
        deltas_df = (
            get_accepted_stays(changes_df)
            .where(end_date >= col("admission_date"))
            .groupBy(
                "hospital_id",
                to_date("admission_date").alias("first"),
                to_date(end_date).alias("last"),
            )
            .agg(F.sum(SIGN).alias(SIGN))
            .where(col(SIGN) != 0)
            .withColumn("day", explode(sequence(first_day, last_day)))
        )
        fold_changes(
            census_table,
            deltas_df,
            census_table.key,
            {name: flag.cast("int") for name, flag in measures.items()},
            version,
        )


def update_daily_counts(warehouse: Warehouse) -> None:
    """Incrementally update `daily_counts` from `current_stays`. A corrected stay is retracted from its old group."""
    counts_table = daily_counts(warehouse)
    measures = {
        "daily_admissions": lit(1),
        "icu_admissions": is_set("icu_stay_flag").cast("int"),
        "deaths": is_set("mortality_flag").cast("int"),
        "late_admissions": (
            col("received_at") > add_days(col("admission_date"), LATE_AFTER_DAYS)
        ).cast("int"),
    }
    for version, changes_df in unseen_changes(current_stays(warehouse), counts_table):
        with_day_df = changes_df.withColumn("day", to_date("admission_date")).where(
            col("day").isNotNull()
        )
        fold_changes(counts_table, with_day_df, counts_table.key, measures, version)


def update_readmission_alerts(warehouse: Warehouse) -> None:
    """Incrementally update `readmission_alerts` from `current_stays`, inserting, updating and deleting alerts."""
    stays_table = current_stays(warehouse)
    alerts_table = readmission_alerts(warehouse)
    columns = [
        "admission_id",
        "intake_seq",
        "patient_id",
        "hospital_id",
        "admission_date",
        "planned_discharge_date",
    ]
    for version, raw_changes_df in unseen_changes(stays_table, alerts_table):
        with briefly_written(
            get_accepted_stays(raw_changes_df).select(*columns, SIGN)
        ) as changes_df:
            relinked_df = _relink_affected_stays(
                changes_df,
                get_stays_near_changes(stays_table.read(version), changes_df).select(
                    *columns
                ),
            )
            retracted_df = changes_df.where(col(SIGN) < 0).select("admission_id")
            updates_df = relinked_df.unionByName(retracted_df, allowMissingColumns=True)
            alerts_table.upsert(
                updates_df, remove=~is_set("readmission_within_30days"), version=version
            )


def start_intake_stream(
    warehouse: Warehouse,
    messages_df: DataFrame,
    followers: Sequence[BatchCallback] = (
        update_daily_counts,
        update_bed_census,
        update_readmission_alerts,
    ),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of messages into `current_stays` and run the `followers` callbacks after each micro-batch.

    The callbacks also run at startup, to catch up on messages consumed by an earlier run with different callbacks.
    """

    def run_callbacks() -> None:
        for callback in followers:
            callback(warehouse)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        upsert_latest(current_stays(warehouse), batch_df, "intake_seq", version)
        run_callbacks()

    run_callbacks()
    return start(messages_df, warehouse, "intake", process_batch, interval)


def get_stays_near_changes(messages_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the accepted stays in `messages_df` within one readmission window of the date range of `changes_df`.

    The date filter is pushed down to the scan to skip files of older stays. A late correction widens the range.
    """
    bound_exprs = F.min("admission_date"), F.max("planned_discharge_date")
    # Collect as strings, since a mistyped date may fall outside the range of Python's datetime.
    bounds = changes_df.agg(*(bound.cast("string") for bound in bound_exprs)).first()
    min_date, max_date = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    since = add_days(min_date, -_READMISSION_WINDOW_DAYS)
    until = add_days(max_date, _READMISSION_WINDOW_DAYS)
    admitted_at = col("admission_date")
    may_overlap = (admitted_at >= add_days(since, -_USUAL_STAY_DAYS)) | (
        col("raw_los") > _USUAL_STAY_DAYS
    )
    stays_df = get_accepted_stays(
        messages_df.where(may_overlap & (admitted_at <= until))
    )
    return stays_df.where(col("planned_discharge_date") >= since)


def _relink_affected_stays(changes_df: DataFrame, stays_df: DataFrame) -> DataFrame:
    """Recompute readmission links for each patient over the date range in which `changes_df` can affect an alert.

    A changed stay affects itself and stays that begin within the readmission window of its old or new discharge.
    """
    changed_ranges_df = changes_df.groupBy("patient_id").agg(
        F.min("admission_date").alias("changed_from"),
        F.max("planned_discharge_date").alias("changed_to"),
    )
    hot_keys = find_hot_keys(stays_df, "patient_id")
    candidates_df = (
        skew_join(
            stays_df,
            changed_ranges_df,
            "patient_id",
            spread_by="admission_id",
            hot=hot_keys,
        )
        .where(
            col("planned_discharge_date")
            >= add_days(col("changed_from"), -_READMISSION_WINDOW_DAYS)
        )
        .where(
            col("admission_date")
            <= add_days(col("changed_to"), _READMISSION_WINDOW_DAYS)
        )
    )
    linked_df = link_readmissions(candidates_df, carry=["hospital_id"], hot=hot_keys)
    return linked_df.where(col("admission_date") >= col("changed_from"))
