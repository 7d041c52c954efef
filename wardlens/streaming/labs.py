"""Streaming job that maintains deduplicated lab result counts per stay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.clinical import is_abnormal
from wardlens.operators.incremental import fold_changes
from wardlens.session import default_settings
from wardlens.sources.scratch import briefly_written
from wardlens.sources.stored import SIGN, VersionedTable, build_range_filter
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming.feeds import start

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def lab_counts(warehouse: Warehouse) -> VersionedTable:
    """Return the table of total, abnormal and unflagged result counts for each known stay with lab results."""
    schema = "admission_id string, hospital_id string, num_results bigint, abnormal_labs bigint, unflagged_results bigint"
    return warehouse.side_table("lab_counts", schema, ["admission_id"])


def start_lab_results_stream(
    warehouse: Warehouse,
    admissions: DataFrame,
    results: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that deduplicates lab results and adds them to the stored counts per stay.

    Duplicates can arrive at any time, so Spark's state store retains every result, in RocksDB rather
    than on the heap. A result is new if its earliest and latest batch timestamps are equal.
    Unlike `dropDuplicates`, an aggregation combines duplicates within each task before the shuffle.
    """
    new_results = (
        results.where(col("admission_id").isNotNull())
        # In a streaming query this is the micro-batch timestamp, which is stable across retries.
        .withColumn("batch_time", current_timestamp())
        .groupBy("lab_result_id", "admission_id", "abnormal_flag")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where(col("is_new"))
    )
    counts_table = lab_counts(warehouse)
    stay_hospitals = admissions.select("admission_id", "hospital_id")
    conditions = {
        "num_results": lit(True),
        "abnormal_labs": is_abnormal(),
        "unflagged_results": isnull("abnormal_flag"),
    }

    def process_batch(batch: DataFrame, version: int) -> None:
        stay_counts = batch.groupBy("admission_id").agg(
            *(count_if(cond).alias(name) for name, cond in conditions.items())
        )
        # State only advances when a batch is fully evaluated, so materialize it even if it is already stored.
        with briefly_written(stay_counts) as increments:
            stays_in_range = stay_hospitals.where(
                build_range_filter(increments, "admission_id")
            )
            changes = stays_in_range.join(increments, "admission_id").withColumn(
                SIGN, lit(1)
            )
            fold_changes(
                counts_table,
                changes,
                stay_hospitals.columns,
                {name: col(name) for name in conditions},
                version,
            )

    with default_settings(results.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return start(new_results, warehouse, "lab_results", process_batch, interval)
