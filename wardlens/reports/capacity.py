"""Bed capacity reports: annual capacity, daily census and intraday peak occupancy."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc_nulls_first,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from wardlens.functions.arithmetic import to_decimal, percent, ratio
from wardlens.functions.columns import null_to_zero, report_types, sum_columns
from wardlens.functions.dates import explode_date_range, elapsed_seconds, start_of_day
from wardlens.operators.ordered import RunningAggregate, with_running_aggregates
from wardlens.operators.skew import join_dimension, find_hot_keys
from wardlens.reports.dimensions import with_department
from wardlens.reports.totals import DAYS_PER_YEAR, mean_length, stay_totals
from wardlens.sources.tables import Tables

SECONDS_PER_HOUR = 3600


def capacity_metrics(tables: Tables, as_of: date, months: int = 12) -> DataFrame:
    """Return occupancy, bed turnover and spare capacity per department, ordered by descending occupancy.

    Each stay contributes its full length, so occupancy can exceed 100% and spare capacity can be negative.
    """
    occupied_bed_days = col("length_of_stay_days_sum")
    total_bed_days = to_decimal("total_beds") * DAYS_PER_YEAR
    spare_bed_days = total_bed_days - occupied_bed_days
    return (
        stay_totals(tables.recent_stays(as_of, months), ["department_id"])
        .transform(with_department, tables)
        .select(
            "hospital_name",
            "department_name",
            "total_beds",
            col("stays").alias("total_admissions_ytd"),
            mean_length().alias("avg_los"),
            percent(occupied_bed_days, total_bed_days).alias("occupancy_rate"),
            ratio("stays", "total_beds").alias("bed_turnover_ratio"),
            when(
                total_bed_days != 0, ratio(spare_bed_days, DAYS_PER_YEAR, places=1)
            ).alias("avg_available_beds"),
            ratio(
                spare_bed_days * col("length_of_stay_days_count"),
                occupied_bed_days,
                places=0,
            ).alias("potential_additional_admissions"),
        )
        .transform(report_types)
        .orderBy(desc_nulls_first("occupancy_rate"), "hospital_name", "department_name")
    )


def daily_bed_census(tables: Tables, start_date: date, end_date: date) -> DataFrame:
    """Return daily admissions, discharges and end-of-day occupied beds for every hospital.

    The census is a running sum of admissions minus discharges, so the cost does not depend on length
    of stay. Events before the period are aggregated into an opening balance on the preceding day.
    """
    opening_balance_date = start_date - timedelta(days=1)
    admitted_at = col("admission_date")
    discharged_at = col("discharge_date")
    daily_counts_df = (
        tables.admissions.where(
            admitted_at < start_of_day(end_date + timedelta(days=1))
        )
        .where(
            discharged_at.isNull()
            | (
                (discharged_at >= admitted_at)
                & (discharged_at >= start_of_day(start_date))
            )
        )
        .select("hospital_id", _explode_occupancy_events(admitted_at, discharged_at))
        .where(col("moment").isNotNull())
        .groupBy(
            "hospital_id",
            greatest(to_date("moment"), lit(opening_balance_date)).alias("day"),
        )
        .agg(
            count_if(col("change") > 0).alias("admitted"),
            count_if(col("change") < 0).alias("discharged"),
        )
    )
    running_window = Window.partitionBy("hospital_id").orderBy("day")
    return (
        tables.hospitals.select(
            "hospital_id",
            "total_beds",
            explode_date_range(opening_balance_date, end_date).alias("day"),
        )
        .join(daily_counts_df, ["hospital_id", "day"], "left")
        .fillna(0, ["admitted", "discharged"])
        .withColumn(
            "census", F.sum(col("admitted") - col("discharged")).over(running_window)
        )
        .where(col("day") >= start_date)
        .withColumn("occupancy_rate", percent("census", "total_beds"))
        .drop("total_beds")
    )


def department_peak_occupancy(
    tables: Tables, start_date: date, end_date: date
) -> DataFrame:
    """Return each department's peak concurrent patient count, the time of the peak and the hours over capacity.

    Time over capacity is computed without a `lead` window: crossing above capacity adds the time
    remaining in the period, and dropping back within capacity subtracts the time remaining at that point.
    """
    period_start = start_of_day(start_date)
    period_end = start_of_day(end_date + timedelta(days=1))
    admitted_at = col("admission_date")
    discharged_at = col("discharge_date")
    overlapping_stays_df = tables.admissions.where(
        col("department_id").isNotNull() & (admitted_at < period_end)
    ).where(
        discharged_at.isNull()
        | ((discharged_at > admitted_at) & (discharged_at > period_start))
    )
    deltas_df = (
        overlapping_stays_df.select(
            "department_id",
            _explode_occupancy_events(
                greatest(admitted_at, period_start), discharged_at
            ),
        )
        .where(col("moment") < period_end)
        .groupBy("department_id", "moment")
        .agg(*sum_columns("change"))
    )
    hot = find_hot_keys(overlapping_stays_df, "department_id")
    occupancy_df = with_running_aggregates(
        deltas_df,
        ["department_id"],
        ["moment"],
        {"patients": RunningAggregate("sum", col("change"))},
        hot,
    )

    def is_over_capacity(patient_count: Column) -> Column:
        return (patient_count > col("total_beds")).cast("tinyint")

    beds_df = tables.departments.select("department_id", "total_beds")
    crossing_sign = is_over_capacity(col("patients")) - is_over_capacity(
        col("patients") - col("change")
    )
    peaks_df = (
        join_dimension(occupancy_df, beds_df, "department_id", spread_by="moment")
        .groupBy("department_id")
        .agg(
            F.max("patients").alias("peak_patients"),
            min_by("moment", struct(-col("patients"), "moment")).alias("peak_at"),
            F.sum(crossing_sign * elapsed_seconds(col("moment"), period_end)).alias(
                "seconds_over"
            ),
        )
    )
    seconds_over_capacity = null_to_zero("seconds_over") + is_over_capacity(
        lit(0)
    ) * elapsed_seconds(period_start, period_end)
    return (
        beds_df.join(peaks_df, "department_id", "left")
        .select(
            "department_id",
            "total_beds",
            null_to_zero("peak_patients").alias("peak_patients"),
            "peak_at",
            (seconds_over_capacity.cast("double") / SECONDS_PER_HOUR).alias(
                "hours_over_capacity"
            ),
        )
        .transform(report_types)
    )


def _explode_occupancy_events(admitted_at: Column, discharged_at: Column) -> Column:
    """Explode a stay into two events, each with a timestamp (`moment`) and a patient count delta (`change`)."""
    return inline(
        array(
            struct(admitted_at.alias("moment"), lit(1).alias("change")),
            struct(discharged_at.alias("moment"), lit(-1).alias("change")),
        )
    )
