"""Admission trends. Window functions run over pre-aggregated counts, so the date range bounds their input size."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, month, to_date

from wardlens.functions.arithmetic import growth_percent, percent, ratio
from wardlens.functions.columns import report_types
from wardlens.functions.dates import (
    explode_date_range,
    start_of_day,
    month_name,
    weekday_name,
)
from wardlens.reports.dimensions import diagnoses
from wardlens.reports.totals import (
    DAYS_PER_YEAR,
    mean_length,
    merge_totals,
    stay_totals,
)
from wardlens.sources.tables import Tables

MOVING_AVERAGE_DAYS = (7, 30)


def daily_admission_trends(tables: Tables, as_of: date, months: int = 24) -> DataFrame:
    """Return daily admissions with moving averages and year-over-year growth, newest first.

    Days without admissions are omitted and the windows are row-based, so date gaps shift them. Use
    `hospital_daily_trends` for a gap-filled series.
    """
    daily_counts = (
        tables.recent_stays(as_of, months)
        .groupBy(to_date("admission_date").alias("admission_date"))
        .agg(count("*").alias("daily_admissions"))
    )
    return _with_trend_metrics(daily_counts, Window.orderBy("admission_date")).orderBy(
        desc("admission_date")
    )


def admissions_by_day(tables: Tables, first_day: date, last_day: date) -> DataFrame:
    """Count admissions per hospital and calendar day in the inclusive date range, filling gaps with zero."""
    admission_date = col("admission_date")
    daily_counts = (
        tables.stays_since(first_day)
        .where(admission_date < start_of_day(last_day + timedelta(days=1)))
        .groupBy("hospital_id", to_date(admission_date).alias("day"))
        .agg(count("*").alias("daily_admissions"))
    )
    return (
        tables.hospitals.select(
            "hospital_id", explode_date_range(first_day, last_day).alias("day")
        )
        .join(daily_counts, ["hospital_id", "day"], "left")
        .fillna(0, ["daily_admissions"])
    )


def hospital_daily_trends(tables: Tables, first_day: date, last_day: date) -> DataFrame:
    """Return daily trends per hospital, gap-filled so that days without admissions do not shift the windows."""
    daily_counts = admissions_by_day(
        tables, first_day - timedelta(days=DAYS_PER_YEAR), last_day
    )
    window = Window.partitionBy("hospital_id").orderBy("day")
    return _with_trend_metrics(daily_counts, window).where(col("day") >= first_day)


def seasonal_patterns(tables: Tables, as_of: date, months: int = 24) -> DataFrame:
    """Aggregate admissions by month of the year, weekday and diagnosis category, pooled across years."""
    daily_totals = stay_totals(
        tables.recent_stays(as_of, months),
        [to_date("admission_date").alias("day"), "primary_diagnosis_id"],
    ).join(diagnoses(tables), "primary_diagnosis_id")
    group_by = {
        "month_num": month("day"),
        "month_name": month_name("day"),
        "day_of_week": weekday_name("day"),
        "diagnosis_category": col("category"),
    }
    return (
        merge_totals(daily_totals.withColumns(group_by), *group_by)
        .withColumn("month_stays", F.sum("stays").over(Window.partitionBy("month_num")))
        .select(
            *group_by,
            col("stays").alias("admission_count"),
            mean_length().alias("avg_los"),
            percent("stays", "month_stays").alias("pct_of_month_admissions"),
        )
        .transform(report_types)
        .orderBy(
            "month_num", desc("admission_count"), "day_of_week", "diagnosis_category"
        )
    )


def _with_trend_metrics(daily_counts: DataFrame, window: WindowSpec) -> DataFrame:
    metrics = {}
    for window_size in MOVING_AVERAGE_DAYS:
        trailing_window = window.rowsBetween(1 - window_size, 0)
        metrics[f"ma_{window_size}day"] = ratio(
            F.sum("daily_admissions").over(trailing_window),
            count("*").over(trailing_window),
        )
    metrics["admissions_prior_year"] = lag("daily_admissions", DAYS_PER_YEAR).over(
        window
    )
    return daily_counts.withColumns(metrics).withColumn(
        "yoy_growth_pct", growth_percent("daily_admissions", "admissions_prior_year")
    )
