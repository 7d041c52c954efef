"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardlens import Tables
from wardlens.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from wardlens.schemas import PRIMARY_KEYS, SCHEMAS

Rows = Sequence[Mapping[str, object]]

INPUT_SCHEMAS = SCHEMAS | {"stay_corrections": SCHEMAS["stay_intake"]}

# Force a few hundred rows through the large-table code paths, in a time zone with daylight saving time.
STRESS_CONFIG = {
    HOT_KEY_ROWS_SETTING: "20",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/New_York",
}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample folders sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_session(spark: SparkSession, config: Mapping[str, str]) -> SparkSession:
    """Create a session with isolated configuration and temporary views."""
    session = spark.newSession()
    for name, value in config.items():
        session.conf.set(name, value)
    return session


def create_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build the named table in Arrow. Omitted columns are null, omitted keys are generated, and dates may be ISO strings."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    records = []
    for row_number, row in enumerate(rows, start=1):
        default_key = (
            {PRIMARY_KEYS[name]: f"{PRIMARY_KEYS[name][0].upper()}{row_number}"}
            if name in PRIMARY_KEYS
            else {}
        )
        records.append(
            {
                column: _typed(value, schema.field(column).type)
                for column, value in (default_key | row).items()
            }
        )
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Return the result of `create_arrow_table` as a DataFrame."""
    return spark.createDataFrame(create_arrow_table(name, rows), INPUT_SCHEMAS[name])


def create_tables(spark: SparkSession, **rows_by_table: Rows) -> Tables:
    """Create `Tables` from the given rows. Unspecified tables are empty."""
    return Tables(
        lambda name: create_df(spark, name, rows_by_table.get(name, [])),
        lambda: list(rows_by_table),
    )


def write_tables(folder: Path, files_per_table: int = 1, **rows_by_table: Rows) -> str:
    """Write every input table as a directory of Parquet files. Unspecified tables are empty."""
    for name in INPUT_SCHEMAS:
        table = create_arrow_table(name, rows_by_table.get(name, []))
        rows_per_file = math.ceil(table.num_rows / files_per_table)
        for part in range(files_per_table):
            append_parquet_file(
                folder, name, table.slice(part * rows_per_file, rows_per_file)
            )
    return str(folder)


def append_parquet_file(folder: Path, name: str, table: pa.Table) -> None:
    """Append a Parquet file to table `name`. The file stays hidden until complete so streams never read a partial write."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / ".incoming")
    (table_dir / ".incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every table in `folder`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples of the given columns, or as scalars if exactly one column is given."""
    return [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns or ["*"]).collect()
    ]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect rows like `values`, into a dictionary indexed by a unique key column."""
    rows = df.select(key, *columns).collect()
    rows_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring order. Doubles use a tolerance because summation order can vary."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected.select(actual.column_names))
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _typed(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value
