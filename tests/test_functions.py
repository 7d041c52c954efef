"""Test the column expression helpers."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.support import create_df, values
from wardlens.functions.arithmetic import percent, ratio, sqrt_ratio
from wardlens.functions.dates import (
    elapsed_days,
    elapsed_seconds,
    subtract_months,
    add_days,
)
from wardlens.functions.draws import choose_label


@pytest.mark.parametrize("places", [0, 1, 2])
def test_ratio_matches_exact_decimal_rounding(spark, places):
    rng = Random(places)
    pairs = [
        (Decimal(201), 200),
        (Decimal(-201), 200),
        (Decimal("10049999999.99"), 10**10),
        (Decimal(5), -2),
    ]
    pairs += [
        (Decimal(rng.randint(-(10**9), 10**9)) / 100, rng.choice([2, 8, 40, 200, 7]))
        for _ in range(2000)
    ]
    df = spark.createDataFrame(pa.table(dict(zip("nd", zip(*pairs)))))
    step = Decimal(1).scaleb(-places)
    expected = [float((n / d).quantize(step, ROUND_HALF_UP)) for n, d in pairs]
    assert values(df.withColumn("r", ratio("n", "d", places)), "r") == expected


def test_division_by_zero_returns_null(spark):
    assert values(spark.range(1).select(ratio(1, "id"), percent(0, "id"))) == [
        (None, None)
    ]


def test_sqrt_ratio_rounds_half_up(spark):
    at_midpoint, below_midpoint = (
        sqrt_ratio(lit(n).cast("bigint"), lit(200**2)) for n in (201**2, 201**2 - 1)
    )
    assert values(spark.range(1).select(at_midpoint, below_midpoint)) == [(1.01, 1.0)]


@pytest.mark.parametrize(
    ("day", "months", "expected"),
    [
        ("2024-12-31", 12, "2023-12-31"),
        ("2025-02-28", 12, "2024-02-29"),
        ("2024-02-28", 12, "2023-02-28"),
        ("2024-03-30", 1, "2024-02-29"),
        ("2025-09-30", 1, "2025-08-31"),
        ("2025-01-15", 24, "2023-01-15"),
    ],
)
def test_subtract_months_preserves_month_ends(day, months, expected):
    assert subtract_months(date.fromisoformat(day), months) == date.fromisoformat(
        expected
    )


def test_days_have_24_hours_across_dst_transition(strained):
    stay = create_df(
        strained, "admissions", [{"admission_date": "2024-03-09 02:30:00.000001"}]
    )
    start = col("admission_date")
    end = add_days(start, 1)
    shifted_df = stay.select(end, elapsed_days(start, end), elapsed_seconds(start, end))
    assert values(shifted_df) == [(datetime(2024, 3, 10, 2, 30, 0, 1), 1, 86400)]


def test_choose_label_skips_zero_weights_and_rejects_negative_weights(spark):
    labels = choose_label(col("id") / 4, {"never": 0, "a": 1, "b": 3, "nor this": 0})
    assert values(spark.range(4).select(labels.alias("label")), "label") == [
        "a",
        "b",
        "b",
        "b",
    ]
    with pytest.raises(ValueError):
        choose_label(lit(0.5), {"a": -1, "b": 2})
