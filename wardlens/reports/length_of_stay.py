"""Length-of-stay (LOS) distributions and outliers by diagnosis."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, percentile, when

from wardlens.functions.arithmetic import ratio, sqrt_ratio
from wardlens.functions.columns import report_types
from wardlens.operators.skew import join_dimension
from wardlens.reports.dimensions import diagnoses
from wardlens.sources.scratch import checkpoint
from wardlens.sources.tables import Tables

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def los_analysis(tables: Tables, as_of: date, months: int = 12) -> DataFrame:
    """Compute the LOS mean, standard deviation, exact quartiles and outlier thresholds per condition name."""
    n = col("measured")
    total = col("days")
    sum_of_squares = col("squared_days")
    std_dev = sqrt_ratio(n * sum_of_squares - total * total, n * (n - 1))
    # Quartiles of whole days are multiples of 1/4 and fences of 1/8, so doubles represent both exactly.
    source_columns = {
        "median_los": "median",
        "q1_los": "q1",
        "q3_los": "q3",
        "upper_outlier_threshold": "upper_fence",
        "lower_outlier_threshold": "lower_fence",
    }
    return (
        _los_distributions(tables, as_of, months)
        .select(
            "condition_name",
            "total_cases",
            ratio(total, n).alias("avg_los"),
            when(n == 1, 0.0).otherwise(std_dev).alias("std_dev"),
            *(
                F.round(column, 2).alias(name)
                for name, column in source_columns.items()
            ),
        )
        .orderBy(desc("total_cases"), "condition_name")
    )


def los_outlier_stays(tables: Tables, as_of: date, months: int = 12) -> DataFrame:
    """Return stays whose LOS is outside the outlier thresholds for their condition name, for review."""
    fences = _los_distributions(tables, as_of, months).select(
        col("condition_name").alias("measured_name"), "lower_fence", "upper_fence"
    )
    join_condition = col("condition_name").eqNullSafe(col("measured_name"))
    diagnosis_fences = checkpoint(diagnoses(tables).join(fences, join_condition))
    los = col("length_of_stay_days")
    is_high_outlier = los > col("upper_fence")
    threshold = when(is_high_outlier, col("upper_fence")).otherwise(col("lower_fence"))
    return (
        join_dimension(
            tables.recent_stays(as_of, months),
            diagnosis_fences,
            "primary_diagnosis_id",
            spread_by="admission_id",
        )
        .where(is_high_outlier | (los < col("lower_fence")))
        .select(
            "admission_id",
            "hospital_id",
            "condition_name",
            "length_of_stay_days",
            when(is_high_outlier, "high").otherwise("low").alias("side"),
            threshold.alias("threshold"),
            F.abs(los - threshold).alias("days_beyond"),
        )
        .transform(report_types)
    )


def _los_distributions(tables: Tables, as_of: date, months: int) -> DataFrame:
    """Compute LOS moments, quartiles and Tukey's fences per condition name.

    The statistics come from a histogram of whole days, so each diagnosis needs only one entry per
    distinct LOS, regardless of its number of stays.
    """
    los = col("length_of_stay_days")
    frequency = col("count").cast("decimal(20,0)")
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return (
        tables.recent_stays(as_of, months)
        .groupBy("primary_diagnosis_id", los)
        .count()
        .join(diagnoses(tables), "primary_diagnosis_id")
        .groupBy("condition_name")
        .agg(
            F.sum("count").alias("total_cases"),
            F.sum(when(los.isNotNull(), frequency)).alias("measured"),
            F.sum(frequency * los).alias("days"),
            F.sum(frequency * los * los).alias("squared_days"),
            percentile(los, [0.25, 0.5, 0.75], col("count")).alias("quartiles"),
        )
        .withColumns(
            {
                name: get("quartiles", index)
                for index, name in enumerate(["q1", "median", "q3"])
            }
        )
        .withColumns(
            {
                "lower_fence": col("q1") - fence_offset,
                "upper_fence": col("q3") + fence_offset,
            }
        )
    )
