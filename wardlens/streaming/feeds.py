"""Shared streaming helpers: the file source, micro-batch processing and sequence-based upserts."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from wardlens.operators.ordered import latest_per_key
from wardlens.schemas import SCHEMAS
from wardlens.sources.files import join_path
from wardlens.sources.stored import VersionedTable
from wardlens.sources.tables import PARQUET_SUFFIX
from wardlens.sources.warehouse import Warehouse

# Limit the files per micro-batch so that little work is lost if a job stops while processing a backlog.
FILES_PER_BATCH = 1000


def read_feed(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and new files of Parquet table `name` in `folder`, using its declared schema."""
    # A plain path must be a folder, whereas a glob pattern can also match a single-file table.
    pattern = join_path(
        re.sub(r"([\\*?\[\]{}])", r"\\\1", folder), f"{{{name}{PARQUET_SUFFIX}}}"
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its target table version, starting at 1.

    With a trigger `interval`, such as "1 minute", the query keeps running. Otherwise it stops after
    processing all available data. Its checkpoint is stored in the warehouse under `name`.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", join_path(warehouse.folder, "streams", name))
        .foreachBatch(lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1))
        .trigger(**trigger)
        .start()
    )


def upsert_latest(
    table: VersionedTable, df: DataFrame, seq_column: str, version: int
) -> None:
    """Upsert the latest row per key if its `seq_column` exceeds the stored value. Nulls sort lowest."""
    (key,) = table.key
    existing_df = table.read_keys(df).select(
        key, col(seq_column).alias("stored_sequence")
    )
    is_newer = isnull("stored_sequence") | (col(seq_column) > col("stored_sequence"))
    table.upsert(
        latest_per_key(df, key, seq_column)
        .join(existing_df, key, "left")
        .where(is_newer),
        version=version,
    )
