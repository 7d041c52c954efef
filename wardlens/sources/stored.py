"""A versioned Parquet table with atomic overwrites, appends and upserts."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import BooleanType, StructField, StructType

from wardlens.operators.matching import matched, unmatched
from wardlens.sources.files import join_path, get_folder_size
from wardlens.sources.scratch import briefly_written
from wardlens.sources.versions import FULL, Commit, VersionConflict, CommitLog

APPEND = "append"
PATCH = "patch"

# Column added by `changes`: -1 for a removed row, +1 for an added row.
SIGN = "sign"

# Joins against a table above this on-disk size are prefiltered. The session setting overrides the default.
LARGE_TABLE_BYTES_SETTING = "spark.wardlens.largeTableBytes"
DEFAULT_LARGE_TABLE_BYTES = 16 * 2**20

_TOMBSTONE = "_removed"

# Subfolder for a patch's pre-images (the rows it replaced). Spark skips it when reading the patch itself.
_REPLACED = "_replaced/rows"

# Maximum number of key ranges pushed down to the scan for a lookup.
_NUM_KEY_RANGES = 32


class VersionedTable:
    """A merge-on-read table in its own folder. Readers see a consistent snapshot, never a partial write.

    Appends and upserts write only the incoming rows, which reads apply on top of the last full
    snapshot. Once a read spans more than `compact_after` commits, the most recent ones are compacted. A
    new full snapshot is written only when upserts reach half the size of the old one, and never for appends.
    Files are sorted by key, so selective key lookups skip most of them.

    Each write takes an optional `version`, such as a micro-batch number, and is a no-op if the
    table is already at that version. This makes batch replays idempotent. An earlier version,
    for example from a stream that has lost its checkpoint, raises `VersionConflict`.

    `generated` maps each generated column to a SQL expression evaluated on write. If `followed`
    is set, each upsert also stores its pre-images, so that `changes` does not have to look them up.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        generated: Mapping[str, str] | None = None,
        compact_after: int = 24,
        followed: bool = False,
        after_write: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.generated = generated or {}
        self.compact_after = compact_after
        self.followed = followed
        self.after_write = after_write
        self.versions = CommitLog(spark, folder)

    @property
    def version(self) -> int:
        """The latest committed version; negative before the first write."""
        return self.versions.latest()

    def is_large(self) -> bool:
        """Return whether the table is large enough that prefiltering is cheaper than a full shuffle."""
        threshold = int(
            self.spark.conf.get(
                LARGE_TABLE_BYTES_SETTING, str(DEFAULT_LARGE_TABLE_BYTES)
            )
        )
        return (
            sum(
                get_folder_size(self.spark, commit.folder)
                for commit in self.versions.in_effect()
            )
            > threshold
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (the latest by default). The result is empty before the first write."""
        commits = self.versions.in_effect(version)
        base_folders = [commit.folder for commit in commits if commit.kind != PATCH]
        base_df = (
            reduce(DataFrame.union, map(self._scan, base_folders))
            if base_folders
            else self.empty()
        )
        patches = [commit for commit in commits if commit.kind == PATCH]
        if not patches:
            return base_df
        patch_df = reduce(DataFrame.union, map(self._scan_patch, patches))
        return unmatched(base_df, patch_df, self.key, self.is_large()).union(
            self._kept(self._newest(patches))
        )

    def read_keys(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Read the rows whose key is in `keys_df`, skipping files and pages outside those key ranges."""
        if not self.versions.in_effect(version):
            return self.empty()
        distinct_keys_df = keys_df.select(*self.key).distinct()
        candidates_df = self.read(version).where(
            build_range_filter(distinct_keys_df, self.key[0])
        )
        return matched(candidates_df, distinct_keys_df, self.key, self.is_large())

    def changes(self, version: int) -> DataFrame:
        """Return the change feed for `version`: its removed and added rows, distinguished by `SIGN`."""
        by_kind = {
            commit.kind: commit
            for commit in self.versions.commits()
            if commit.since == commit.version == version
        }
        if PATCH in by_kind:
            patch_df = self._scan_patch(by_kind[PATCH])
            preimage_path = join_path(by_kind[PATCH].folder, _REPLACED)
            removed_df = (
                self._scan(preimage_path)
                if self.followed
                else self.read_keys(patch_df, version - 1)
            )
            added_df = self._kept(patch_df)
        elif APPEND in by_kind:
            removed_df = self.empty()
            added_df = self._scan(by_kind[APPEND].folder)
        elif FULL in by_kind:
            removed_df = self.read(version - 1)
            added_df = self.read(version)
        else:
            removed_df, added_df = self.empty(), self.empty()
        return removed_df.withColumn(SIGN, lit(-1)).union(
            added_df.withColumn(SIGN, lit(1))
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `df`. As in all writes, columns are resolved by name."""
        self._commit(FULL, self._typed(df), version)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append `df`. If the table has a key, the incoming keys must not already exist."""
        if any(commit.kind == PATCH for commit in self.versions.in_effect()):
            # Patches are applied on top of appends, so an earlier tombstone could hide a reinserted key.
            self.upsert(df, version=version)
        else:
            self._commit(APPEND, self._typed(df), version)

    def upsert(
        self, df: DataFrame, remove: Column | None = None, version: int | None = None
    ) -> None:
        """Insert the rows of `df`, replacing existing rows with the same key. Key matching is null-safe.

        Rows matching the `remove` condition delete their key instead of being inserted.
        """
        if not self.key:
            raise ValueError("only a table with a key can be upserted into")
        is_deleted = lit(False) if remove is None else remove.eqNullSafe(True)
        if self.versions.commits():
            self._commit(
                PATCH,
                self._typed(df.withColumn(_TOMBSTONE, is_deleted), _TOMBSTONE),
                version,
            )
        else:
            self.replace(df.where(~is_deleted), version)

    def merge(self, df: DataFrame, remove: Column | None = None) -> None:
        """Upsert only the rows of `df` (one per key) that change the table. Skip the write if there are none."""
        is_deleted = col(_TOMBSTONE)
        source_df = self._typed(
            df.withColumn(_TOMBSTONE, lit(remove).cast("boolean").eqNullSafe(True)),
            _TOMBSTONE,
        )
        existing_df = self.read_keys(source_df)
        upserts_df = unmatched(
            source_df.where(~is_deleted),
            existing_df,
            self.schema.names,
            self.is_large(),
        )
        deletes_df = matched(source_df.where(is_deleted), existing_df, self.key)
        with briefly_written(upserts_df.union(deletes_df)) as patch_df:
            if not patch_df.isEmpty():
                self.upsert(patch_df, is_deleted)

    def _commit(self, kind: str, df: DataFrame, version: int | None) -> None:
        current_version = self.version
        version = current_version + 1 if version is None else version
        if version < current_version:
            raise VersionConflict(
                f"{self.versions.folder} is at version {current_version} and cannot go back to {version}"
            )
        if version == current_version:
            return
        self._write(kind, df, version)
        if kind != FULL and len(self.versions.in_effect()) > self.compact_after:
            self._compact(kind, version)
        self.after_write()

    def _compact(self, kind: str, version: int) -> None:
        sizes = {
            commit: get_folder_size(self.spark, commit.folder)
            for commit in self.versions.in_effect()
        }
        candidates = [commit for commit in sizes if commit.kind == kind]
        if kind == PATCH and 3 * sum(map(sizes.get, candidates)) >= sum(sizes.values()):
            self._write(
                FULL,
                self.read().repartitionByRange(*self.partition_by, *self.key),
                version,
            )
            return
        # Compact a commit only if later ones total at least its size, so each row is rewritten O(log n) times.
        while candidates and sizes[candidates[0]] > sum(map(sizes.get, candidates[1:])):
            del candidates[0]
        if candidates:
            scans = (self._scan(commit.folder) for commit in candidates)
            merged_df = (
                self._newest(candidates).drop("_version")
                if kind == PATCH
                else reduce(DataFrame.union, scans)
            )
            self._write(kind, merged_df.hint("rebalance"), version, candidates[0].since)

    def _write(
        self, kind: str, df: DataFrame, version: int, since: int | None = None
    ) -> None:
        sorted_df = (
            df.sortWithinPartitions(*self.partition_by, *self.key) if self.key else df
        )
        with self.versions.publishing(kind, version, since) as folder:
            sorted_df.write.parquet(folder, partitionBy=self.partition_by)
            if self.followed and kind == PATCH and since is None:
                self.read_keys(self._scan(folder)).write.parquet(
                    join_path(folder, _REPLACED)
                )

    def _newest(self, patches: Sequence[Commit]) -> DataFrame:
        """Return each key's rows from the latest patch that contains that key."""
        patch_df = reduce(DataFrame.union, map(self._scan_patch, patches))
        if len(patches) == 1:
            return patch_df
        latest_versions_df = patch_df.groupBy(*self.key).agg(
            F.max("_version").alias("_version")
        )
        return matched(patch_df, latest_versions_df, [*self.key, "_version"])

    def _typed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        cast_exprs = [
            f"CAST({self.generated.get(field.name, field.name)} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        return df.selectExpr(*cast_exprs, *extra_columns)

    def _scan(self, folder: str, *extra_fields: StructField) -> DataFrame:
        schema = StructType([*self.schema, *extra_fields])
        return self.spark.read.schema(schema).parquet(folder).selectExpr(*schema.names)

    def _scan_patch(self, commit: Commit) -> DataFrame:
        patch_df = self._scan(commit.folder, StructField(_TOMBSTONE, BooleanType()))
        return patch_df.withColumn("_version", lit(commit.version))

    @staticmethod
    def _kept(patch_df: DataFrame) -> DataFrame:
        return patch_df.where(~col(_TOMBSTONE)).drop(_TOMBSTONE, "_version")


def build_range_filter(df: DataFrame, column_name: str) -> Column:
    """Build a range predicate that covers all values of a column in `df` and can be pushed down to a Parquet scan."""
    key = col(column_name)
    ranges = (
        df.select(column_name)
        .distinct()
        .repartitionByRange(_NUM_KEY_RANGES, column_name)
        .groupBy(spark_partition_id(), key.isNull())
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_,
        (
            key.isNull() if is_null else key.between(*bounds)
            for _, is_null, *bounds in ranges
        ),
        lit(False),
    )
