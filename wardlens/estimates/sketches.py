"""Approximate distinct counts, intersections and quantiles from mergeable sketches. Patient IDs are never shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sort_array,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from wardlens.functions.columns import report_types, sum_columns
from wardlens.functions.dates import month_label, start_of_month
from wardlens.operators.pairs import pair_totals
from wardlens.reports.dimensions import hospital_ids, with_diagnosis
from wardlens.reports.totals import with_stay
from wardlens.sources.scratch import written
from wardlens.sources.tables import Tables

# 2^14 HyperLogLog registers: at most 16 kB per sketch and a standard error of 0.8%.
HLL_LOG_SIZE = 14

# 2^15 hashes per theta sketch: exact up to that many patients, with a standard error of 0.6% above that.
THETA_LOG_SIZE = 15

# Tasks per group in the first merge stage, so that no single task has to merge all partial sketches.
TASKS_PER_MERGE = 256

# Limits a quantile's rank error to 1/2000 of its group's row count.
QUANTILE_ACCURACY = 2000


def build_patient_sketches(admissions: DataFrame) -> DataFrame:
    """Count admissions and build a HyperLogLog sketch, `patients`, per hospital and admission month."""
    return (
        admissions.dropna(subset=["hospital_id", "patient_id", "admission_date"])
        .groupBy("hospital_id", start_of_month("admission_date").alias("year_month"))
        .agg(
            count("*").alias("total_admissions"),
            hll_sketch_agg("patient_id", HLL_LOG_SIZE).alias("patients"),
        )
        .withColumn("year_month", month_label("year_month"))
    )


def estimate_unique_patients(sketches: DataFrame) -> DataFrame:
    """Sum admissions and estimate distinct patients per hospital and month, per hospital, per month and overall."""
    return sketches.cube("hospital_id", "year_month").agg(
        *sum_columns("total_admissions"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("unique_patients")
    )


def estimate_shared_patients(tables: Tables) -> DataFrame:
    """Estimate per-hospital and shared patient counts for each pair of hospitals that have patients.

    Only the per-hospital sketches are paired, so that step scales with the number of hospitals
    rather than the number of stays.
    """
    sketches = written(
        tables.admissions.where(col("patient_id").isNotNull())
        .withColumn("task_group", floor(spark_partition_id() / TASKS_PER_MERGE))
        .groupBy("hospital_id", "task_group")
        .agg(theta_sketch_agg(xxhash64("patient_id"), THETA_LOG_SIZE).alias("sketch"))
        .groupBy("hospital_id")
        .agg(theta_union_agg("sketch", THETA_LOG_SIZE).alias("sketch"))
        .join(hospital_ids(tables), "hospital_id")
        .withColumn("patients", theta_sketch_estimate("sketch"))
    )
    hospitals = sketches.agg(
        sort_array(collect_set("hospital_id")).alias("hospitals"), lit(1).alias("once")
    )
    return (
        pair_totals(hospitals, "hospitals", "hospital_a", "hospital_b", ["once"])
        .join(sketches.toDF("hospital_a", "sketch_a", "patients_a"), "hospital_a")
        .join(sketches.toDF("hospital_b", "sketch_b", "patients_b"), "hospital_b")
        .select(
            "hospital_a",
            "hospital_b",
            "patients_a",
            "patients_b",
            theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")).alias(
                "shared_patients"
            ),
        )
    )


def estimate_charge_quantiles(
    tables: Tables, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate bill amount percentiles per condition name. Results are actual billed amounts, not interpolated."""
    stays = with_diagnosis(tables.admissions, tables)
    bills = tables.billing.where(col("total_charges").isNotNull())
    amounts = percentile_approx(
        "total_charges",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        with_stay(bills, stays, "condition_name")
        .groupBy("condition_name")
        .agg(count("*").alias("num_bills"), amounts.alias("amounts"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "amounts")).alias(
                "percentile", "charges"
            ),
        )
        .select("condition_name", "percentile", "num_bills", "charges")
        .transform(report_types)
    )
