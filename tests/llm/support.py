"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_sample_dir

DOCUMENT_SCHEMA = "doc_id long, text string"

# Null, empty and whitespace-only texts, special characters, a null ID, a duplicate ID, and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r"),
    (9004, "\x00 a\u00a0b \u2028 É é 😀"),
    (None, "a text without an id"),
    (9005, "one of two texts"),
    (9005, "the other"),
    (9006, "delivered twice"),
    (9006, "delivered twice"),
]


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from `rows`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given `names` and with names that collide with the operators' internal columns."""
    internal_names = [
        "count",
        "row",
        "node",
        "start",
        "length",
        "token",
        "word",
        "anchor",
        "digest",
        "others",
        "a.b",
    ]
    return df.withColumns(
        {name: create_map(lit("extra"), lit(1)) for name in [*names, *internal_names]}
    )


def load_sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    """Load a sample table as a list of dictionaries."""
    return pq.read_table(f"{get_sample_dir(scale)}/{table_name}.parquet").to_pylist()


def generate_random_text(
    seed: object, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate a text of `n_words` random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with new ones."""
    words = text.split()
    for position in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split `text` into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def sort_rows(rows: Sequence) -> list:
    """Sort rows into a deterministic, null-safe order for comparing results."""
    return sorted(rows, key=repr)
