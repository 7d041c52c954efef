"""A folder of versioned tables: the declared tables that reports read and the derived tables that jobs maintain."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.schemas import (
    INT,
    PRIMARY_KEYS,
    SCHEMAS,
    STAY_PARTITION_COLUMN,
    extend_schema,
)
from wardlens.session import run_concurrently
from wardlens.sources.files import join_path, list_names
from wardlens.sources.scratch import scratch_folder
from wardlens.sources.stored import VersionedTable
from wardlens.sources.tables import Tables

# Maps each session to its watched warehouse folder and the callback to invoke when that warehouse changes.
_WRITE_LISTENERS: WeakKeyDictionary[
    SparkSession, tuple[str, Callable[["Warehouse"], object]]
] = WeakKeyDictionary()


class Warehouse:
    """The tables under `folder`. All state is stored in files, so any session can open the same warehouse."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._open_changes = 0
        self._has_changed = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the checkpoint directory."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, name: str) -> VersionedTable:
        """Open a declared table for writing."""
        folder = join_path(self.folder, name)
        key = [PRIMARY_KEYS[name]] if name in PRIMARY_KEYS else []
        if name != "admissions":
            return VersionedTable(
                self.spark, folder, SCHEMAS[name], key, after_write=self._note_write
            )
        schema = extend_schema(name, **{STAY_PARTITION_COLUMN: INT})
        generated = {STAY_PARTITION_COLUMN: "year(admission_date)"}
        return VersionedTable(
            self.spark,
            folder,
            schema,
            key,
            [STAY_PARTITION_COLUMN],
            generated,
            after_write=self._note_write,
        )

    def side_table(
        self,
        name: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        followed: bool = False,
    ) -> VersionedTable:
        """Open a derived table maintained by a job, such as a quarantine table or a running aggregate."""
        folder = join_path(self.folder, "derived", name)
        return VersionedTable(
            self.spark, folder, schema, key, partition_by, followed=followed
        )

    def tables(self) -> Tables:
        """Open the declared tables for reading. Each is pinned to its version at first access."""
        return Tables(self._read, self._written_tables)

    def copy_from(self, source: Tables, *names: str) -> "Warehouse":
        """Overwrite the named tables with exact copies of those in `source`."""
        with self.changing():
            run_concurrently(
                self.spark,
                [partial(self.table(name).replace, source[name]) for name in names],
            )
        return self

    def watch(self, on_change: Callable[["Warehouse"], object]) -> None:
        """Call `on_change` after this session writes a declared table here. Each session has at most one listener."""
        _WRITE_LISTENERS[self.spark] = (self.folder, on_change)

    @contextmanager
    def changing(self) -> Iterator[None]:
        """Defer write notifications within the block and notify the listener once on exit."""
        self._open_changes += 1
        try:
            yield
        finally:
            self._open_changes -= 1
            self._tell_watcher()

    def _note_write(self) -> None:
        self._has_changed = True
        self._tell_watcher()

    def _tell_watcher(self) -> None:
        if self._has_changed and not self._open_changes:
            self._has_changed = False
            folder, on_change = _WRITE_LISTENERS.get(self.spark, (None, None))
            if folder == self.folder:
                on_change(self)

    def _read(self, name: str) -> DataFrame:
        table = self.table(name)
        if table.version < 0:
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        return table.read()

    def _written_tables(self) -> list[str]:
        names = list_names(self.spark, self.folder)
        return [
            name for name in names if name in SCHEMAS and self.table(name).version >= 0
        ]
