"""Reconciliation of stay counts across the three dashboard summaries."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wardlens.functions.columns import null_to_zero
from wardlens.reports.finance import monthly_revenue_all_time
from wardlens.reports.hospitals import hospital_kpis_all_time
from wardlens.reports.readmissions import MIN_CASES, readmission_by_diagnosis_all_time
from wardlens.sources.tables import Tables


def reconcile_extract_totals(tables: Tables, min_cases: int = MIN_CASES) -> DataFrame:
    """Count the reported, unmatched and below-threshold stays for each summary.

    Unmatched stays lack a known hospital, a known diagnosis or a bill, depending on the summary. Counts
    come from the summaries themselves, so they reflect any change to the summary definitions.
    """
    summaries_with_thresholds = {
        "hospital_kpis": (hospital_kpis_all_time(tables), 0),
        "readmission_by_diagnosis": (
            readmission_by_diagnosis_all_time(tables, min_cases=0),
            min_cases,
        ),
        "monthly_revenue": (monthly_revenue_all_time(tables), 0),
    }
    stay_count = col("total_admissions")
    matched_count_dfs = [
        summary_df.agg(
            lit(name).alias("extract_name"),
            null_to_zero(F.sum(when(stay_count >= threshold, stay_count))).alias(
                "reported_stays"
            ),
            null_to_zero(F.sum(when(stay_count < threshold, stay_count))).alias(
                "below_floor_stays"
            ),
        )
        for name, (summary_df, threshold) in summaries_with_thresholds.items()
    ]
    unmatched_count = (
        col("total_stays") - col("reported_stays") - col("below_floor_stays")
    )
    return (
        reduce(DataFrame.union, matched_count_dfs)
        .withColumn("total_stays", tables.admissions.agg(count("*")).scalar())
        .withColumn("unmatched_stays", unmatched_count)
        .select(
            "extract_name",
            "total_stays",
            "reported_stays",
            "unmatched_stays",
            "below_floor_stays",
        )
    )
