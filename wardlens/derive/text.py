"""String truncation and case conversion for warehouse columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collate, substring, upper

# Maximum lengths in characters, applied to any table that has the column.
MAX_COLUMN_LENGTHS = {
    "phone": 20,
    "address": 200,
    "city": 50,
    "emergency_contact_name": 100,
    "emergency_contact_phone": 20,
}

UPPER_CASE_COLUMNS = ("insurance_policy_number",)


def conform_text(
    df: DataFrame,
    max_lengths: Mapping[str, int] = MAX_COLUMN_LENGTHS,
    upper_case_cols: Sequence[str] = UPPER_CASE_COLUMNS,
) -> DataFrame:
    """Truncate (by code points) and upper-case the given columns, without trimming or Unicode normalization."""
    # An explicit collation makes case conversion independent of the JVM locale.
    upper_case_exprs = {
        name: upper(collate(name, "UNICODE")).cast("string")
        for name in upper_case_cols
        if name in df.columns
    }
    truncate_exprs = {
        name: substring(name, 1, max_length)
        for name, max_length in max_lengths.items()
        if name in df.columns
    }
    return df.withColumns(upper_case_exprs).withColumns(truncate_exprs)
