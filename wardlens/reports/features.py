"""Stay-level features, including procedure, medication and abnormal lab counts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from wardlens.functions.clinical import is_abnormal
from wardlens.functions.columns import report_types
from wardlens.operators.skew import join_one_to_many, find_hot_keys
from wardlens.reports.dimensions import with_diagnosis
from wardlens.sources.tables import Tables

TREATMENT_COUNTS = ("num_procedures", "num_medications", "abnormal_labs")


def with_treatment_counts(stays: DataFrame, tables: Tables, *counts: str) -> DataFrame:
    """Add the requested `TREATMENT_COUNTS`: distinct procedures, medications or abnormal lab results per stay.

    The detail tables are unioned and aggregated before the join to avoid fan-out. Deduplication
    shuffles on the detail ID too, which distributes the rows of a skewed placeholder admission ID.
    """
    details = reduce(
        DataFrame.union,
        (
            _get_treatment_details(tables, name).withColumn("kind", lit(index))
            for index, name in enumerate(counts)
        ),
    )
    counts_per_stay = (
        details.dropna()
        .distinct()
        .groupBy("admission_id")
        .agg(
            *(
                count_if(col("kind") == index).alias(name)
                for index, name in enumerate(counts)
            )
        )
    )
    return stays.join(counts_per_stay, "admission_id", "left").fillna(0, list(counts))


def priced_stays(tables: Tables, *counts: str) -> DataFrame:
    """Return stays with a known diagnosis and the requested counts, one row per stay and distinct bill amount."""
    stays = with_diagnosis(tables.admissions, tables)
    bills = tables.billing.where(col("admission_id").isNotNull())
    return join_one_to_many(
        with_treatment_counts(stays, tables, *counts),
        bills.select("admission_id", "total_charges").distinct(),
        "admission_id",
        spread_by="total_charges",
        hot=find_hot_keys(bills, "admission_id"),
    )


def admission_features(tables: Tables) -> DataFrame:
    """Build readmission features, one row per stay and bill amount. Unbilled stays have a null amount."""
    return (
        priced_stays(tables, *TREATMENT_COUNTS)
        .select(
            "admission_id",
            "patient_id",
            "readmission_within_30days",
            "patient_age_at_admission",
            "length_of_stay_days",
            "icu_stay_flag",
            "icu_days",
            col("category").alias("diagnosis_category"),
            "total_charges",
            *TREATMENT_COUNTS,
        )
        .transform(report_types)
    )


def _get_treatment_details(tables: Tables, count_name: str) -> DataFrame:
    match count_name:
        case "num_procedures":
            return tables.patient_procedures.select("admission_id", "procedure_id")
        case "num_medications":
            return tables.patient_medications.select("admission_id", "medication_id")
        case "abnormal_labs":
            return tables.lab_results.where(is_abnormal()).select(
                "admission_id", "lab_result_id"
            )
    raise ValueError(f"{count_name} is not one of {TREATMENT_COUNTS}")
