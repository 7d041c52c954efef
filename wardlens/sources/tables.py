"""The collection of named input tables passed to every report and load job."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.functions.dates import start_of_day, subtract_months
from wardlens.schemas import SCHEMAS, STAY_PARTITION_COLUMN, conform_to_schema
from wardlens.sources.files import join_path, list_names

PARQUET_SUFFIX = ".parquet"


class Tables:
    """Tables accessible by name, as `tables.admissions` or `tables["admissions"]`.

    Each table is loaded lazily on first access and validated against its declared schema.
    For folder-backed tables, `folder` is the location from which another session can reopen them.
    """

    patients: DataFrame
    hospitals: DataFrame
    departments: DataFrame
    medical_conditions: DataFrame
    admissions: DataFrame
    billing: DataFrame
    patient_procedures: DataFrame
    patient_medications: DataFrame
    lab_results: DataFrame
    patient_medical_history: DataFrame
    stay_intake: DataFrame
    billing_csv_lines: DataFrame

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        names: Callable[[], Sequence[str]],
        folder: str | None = None,
    ):
        self.folder = folder
        self._read = cache(read)
        self._names = names

    @classmethod
    def of(cls, dataframes: Mapping[str, DataFrame]) -> "Tables":
        """Wrap DataFrames from any source, such as a catalog, a database, CSV files or a test."""
        return cls(dataframes.__getitem__, lambda: list(dataframes))

    def __getitem__(self, name: str) -> DataFrame:
        return conform_to_schema(self._read(name), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __iter__(self) -> Iterator[str]:
        """Iterate over the sorted names of the declared tables present in the source."""
        return iter(sorted(name for name in self._names() if name in SCHEMAS))

    @property
    def stay_corrections(self) -> DataFrame:
        """A second feed of intake messages, mostly updates to existing stays."""
        return conform_to_schema(self._read("stay_corrections"), "stay_intake")

    def has(self, name: str) -> bool:
        """Return whether the source contains a table or feed with this name."""
        return name in self._names()

    def require(self, *names: str) -> None:
        """Eagerly open and validate tables, so that a job fails on invalid input before writing anything."""
        for name in names:
            conform_to_schema(self._read(name), name)

    def backed_by(self, fallback: "Tables") -> "Tables":
        """Return a collection that reads from `fallback` for any table missing from this one."""
        primary_names = set(self)
        return Tables(
            lambda name: (self if name in primary_names else fallback)._read(name),
            lambda: list(primary_names | set(fallback)),
        )

    def stays_since(self, start_date: date) -> DataFrame:
        """Return stays admitted on or after `start_date`."""
        stays_df = self._read("admissions")
        if STAY_PARTITION_COLUMN in stays_df.columns:
            stays_df = stays_df.where(col(STAY_PARTITION_COLUMN) >= start_date.year)
        return conform_to_schema(stays_df, "admissions").where(
            col("admission_date") >= start_of_day(start_date)
        )

    def recent_stays(self, as_of: date, months: int) -> DataFrame:
        """Return stays admitted since `months` months before `as_of`, including those scheduled after `as_of`."""
        return self.stays_since(subtract_months(as_of, months))


def table_path(folder: str, name: str) -> str:
    """Return the path of Parquet table `name` in `folder`. The table may be a single file or a folder of files."""
    return join_path(folder, name + PARQUET_SUFFIX)


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables stored in `folder` as `<name>.parquet`."""

    def list_tables() -> list[str]:
        entries = list_names(spark, folder)
        return [
            entry.removesuffix(PARQUET_SUFFIX)
            for entry in entries
            if entry.endswith(PARQUET_SUFFIX)
        ]

    return Tables(
        lambda name: spark.read.parquet(table_path(folder, name)), list_tables, folder
    )


def open_catalog(spark: SparkSession, database: str) -> Tables:
    """Open the tables of a database in the session catalog."""
    return Tables(
        lambda name: spark.table(f"{database}.{name}"),
        lambda: [
            table.name
            for table in spark.catalog.listTables(database)
            if not table.isTemporary
        ],
    )
