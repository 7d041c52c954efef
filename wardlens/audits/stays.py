"""Audits that compare a patient's stays with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from wardlens.derive.links import relink_stored
from wardlens.functions.clinical import count_set
from wardlens.operators.ordered import RunningAggregate, with_running_aggregates
from wardlens.operators.skew import find_hot_keys, skew_join
from wardlens.sources.tables import Tables


def readmission_link_audit(tables: Tables) -> DataFrame:
    """Compare stored readmission links with links recomputed from all stays, per hospital."""
    stored_link = col("stored_link.previous_admission_id")
    expected_link = col("previous_admission_id")
    return (
        relink_stored(tables.admissions, "hospital_id")
        .groupBy("hospital_id")
        .agg(
            count("*").alias("stays"),
            count_if(stored_link.eqNullSafe(expected_link)).alias("agreeing"),
            count_if(stored_link.isNull() & expected_link.isNotNull()).alias(
                "missing_links"
            ),
            count_if(stored_link.isNotNull() & expected_link.isNull()).alias(
                "spurious_links"
            ),
            count_if(stored_link != expected_link).alias("wrong_links"),
            count_set("stored_link.readmission_within_30days").alias("stored_30day"),
            count_set("readmission_within_30days").alias("true_30day"),
        )
    )


def overlapping_stays(tables: Tables) -> DataFrame:
    """Find completed stays that overlap for the same patient, with counts of overlaps and identical intervals.

    Avoids a pairwise self-join by using running counts per patient. The stays overlapping a given stay
    are those that started before its discharge, minus those that ended at or before its admission.
    """
    interval_cols = ["patient_id", "admission_date", "discharge_date"]
    stays_df = tables.admissions.where(
        col("patient_id").isNotNull() & (col("discharge_date") > col("admission_date"))
    )
    hot_patient_keys = find_hot_keys(stays_df, "patient_id")
    is_start = col("begins")
    stay_count = col("copies")
    events_df = (
        stays_df.groupBy(*interval_cols)
        .agg(count("*").alias("copies"))
        .withColumn("begins", explode(lit([False, True])))
        .withColumn(
            "moment",
            when(is_start, col("admission_date")).otherwise(col("discharge_date")),
        )
    )
    running_counts = {
        "begun": RunningAggregate("sum", when(is_start, stay_count).otherwise(0)),
        "ended": RunningAggregate("sum", when(is_start, 0).otherwise(stay_count)),
    }
    # End events sort before start events at the same timestamp, so adjacent stays do not count as overlapping.
    overlaps_df = (
        with_running_aggregates(
            events_df,
            ["patient_id"],
            ["moment", "begins", "admission_date", "discharge_date"],
            running_counts,
            hot_patient_keys,
        )
        .groupBy(*interval_cols)
        .agg(
            (F.sum(when(is_start, -col("ended")).otherwise(col("begun"))) - 1).alias(
                "num_overlaps"
            ),
            (F.max(stay_count) - 1).alias("num_same_times"),
        )
        .where(col("num_overlaps") > 0)
    )
    hot_interval_keys = (
        find_hot_keys(stays_df, *interval_cols)
        if hot_patient_keys
        else hot_patient_keys
    )
    return skew_join(
        stays_df,
        overlaps_df,
        interval_cols,
        spread_by="admission_id",
        hot=hot_interval_keys,
    ).select("admission_id", "patient_id", "num_overlaps", "num_same_times")
