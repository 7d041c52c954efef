"""Materialize intermediate data to shared storage so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.files import join_path, temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under `spark.checkpoint.dir`.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if configured_dir is None and not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wardlens-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`. Use for results that are read repeatedly or must not be recomputed."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` as Parquet to a new folder (a scratch folder by default) and read them back.

    This costs more than a checkpoint, but later scans benefit from column pruning and the
    planner gets accurate size statistics, which iterative joins depend on.
    """
    spark = rows.sparkSession
    folder = folder or scratch_folder(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def briefly_written(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `written`, but delete the files on exit so that a job with many batches does not fill shared storage."""
    with temporary_folder(
        rows.sparkSession, shared_folder(rows.sparkSession)
    ) as folder:
        yield written(rows, join_path(folder, "rows"))
