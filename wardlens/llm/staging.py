"""Stage intermediate tables and files in the cluster's shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame

from wardlens.session import default_settings
from wardlens.sources.files import join_path, temporary_folder
from wardlens.sources.scratch import shared_folder, written

_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default suits narrow rows. With text columns, each task would buffer tens of MB in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}

# Map Hadoop's S3 URI schemes to PyArrow's.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def stage_to_storage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` to shared storage and read them back.

    This truncates the lineage, so upstream shuffle files are freed from executor disks immediately.
    """
    with default_settings(rows.sparkSession, _SETTINGS):
        return written(rows, folder)


@contextmanager
def briefly_staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `stage_to_storage`, but delete the files on context exit. Use for large tables not needed downstream."""
    with temporary_folder(
        rows.sparkSession, shared_folder(rows.sparkSession)
    ) as folder:
        yield stage_to_storage(rows, join_path(folder, "rows"))


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Spark path or URI to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(arrow_uri(location))


def arrow_uri(location: str) -> str:
    """Convert a Spark URI to a percent-encoded URI with PyArrow's scheme. Absolute paths are returned unchanged."""
    if location.startswith("/"):
        return location
    scheme, _, remainder = location.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(remainder, safe=':/@')}"
