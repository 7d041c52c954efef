"""Helpers for output columns. Monetary amounts are stored and summed as decimals, and reported as doubles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import DecimalType, IntegerType


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls in `value` with zero."""
    return coalesce(value, lit(0))


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [expr(f"sum({col_name}) AS {col_name}") for col_name in col_names]


def report_types(rows: DataFrame) -> DataFrame:
    """Cast integer columns to bigint and decimal columns to double, the two numeric types used in reports."""
    target_types = {IntegerType: "bigint", DecimalType: "double"}
    return rows.withColumns(
        {
            field.name: col(field.name).cast(target_types[type(field.dataType)])
            for field in rows.schema
            if type(field.dataType) in target_types
        }
    )
