"""Chains of readmissions, followed through `previous_admission_id`."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count,
    count_distinct,
    datediff,
    lit,
    when,
)

from wardlens.functions.clinical import count_set
from wardlens.functions.columns import report_types, sum_columns
from wardlens.operators.chains import find_roots, traverse_from_roots
from wardlens.operators.skew import join_dimension
from wardlens.reports.dimensions import diagnoses, with_diagnosis
from wardlens.reports.totals import with_bill_totals
from wardlens.sources.tables import Tables

# Maximum chain depth included in the journey report.
MAX_DEPTH = 10

_LINK_COLUMNS = ("admission_id", "previous_admission_id")


def patient_journey(
    tables: Tables, max_depth: int = MAX_DEPTH, lazy: bool = False
) -> DataFrame:
    """Return each stay's depth in its readmission chain and the days since the previous discharge.

    `admission_number` is a depth, not a visit count: it restarts with each chain and siblings share
    it. A stay with an unknown diagnosis is excluded along with its descendants; `journey_exclusions`
    lists all unreached stays. `lazy` mode is slower but materializes nothing, so it can back a view.
    """
    return (
        traverse_from_roots(
            with_diagnosis(tables.admissions, tables),
            *_LINK_COLUMNS,
            max_depth,
            "discharge_date",
            lazy=lazy,
        )
        .select(
            "patient_id",
            "admission_id",
            "admission_date",
            "discharge_date",
            "primary_diagnosis_id",
            "condition_name",
            "length_of_stay_days",
            col("depth").alias("admission_number"),
            "previous_admission_id",
            datediff("admission_date", "inherited").alias("days_since_last_admission"),
        )
        .transform(report_types)
        .orderBy(asc_nulls_last("patient_id"), "admission_number", "admission_id")
    )


def diagnosis_pathways(tables: Tables, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Count stays, patients and deaths for each sequence of diagnosis categories ending in a readmission."""
    extend_path = partial(concat_ws, " > ")
    stays = with_diagnosis(tables.admissions, tables).fillna({"category": "Unknown"})
    return (
        traverse_from_roots(stays, *_LINK_COLUMNS, max_depth, "category", extend_path)
        .where(col("depth") > 1)
        .withColumn("pathway", extend_path("inherited", "category"))
        .groupBy("pathway", "depth")
        .agg(
            count("*").alias("num_stays"),
            count_distinct("patient_id").alias("num_patients"),
            count_set("mortality_flag").alias("deaths"),
        )
        .transform(report_types)
    )


def journey_exclusions(tables: Tables, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Return the stays excluded from `patient_journey`, each with the first reason that applies."""
    known_diagnoses = diagnoses(tables).select(
        "primary_diagnosis_id", lit(True).alias("diagnosed")
    )
    stays = join_dimension(
        tables.admissions,
        known_diagnoses,
        "primary_diagnosis_id",
        "left",
        spread_by="admission_id",
    ).withColumns(
        {
            "starts_chain": col("previous_admission_id").isNull(),
            "undiagnosed": col("diagnosed").isNull(),
        }
    )
    flag_columns = ["starts_chain", "undiagnosed"]
    root_stays = stays.where("starts_chain").select(
        "admission_id",
        col("admission_id").alias("top"),
        lit(1).alias("path_length"),
        *flag_columns,
    )
    reason = (
        when(col("top").isNull(), "cycle")
        .when(~col("starts_chain"), "missing_parent")
        .when(col("undiagnosed"), "unknown_diagnosis")
        .when(col("path_length") > max_depth, "too_deep")
    )
    return (
        find_roots(stays, *_LINK_COLUMNS, flag_columns)
        .unionByName(root_stays)
        .select(
            "admission_id",
            reason.alias("reason"),
            "path_length",
            col("top").alias("top_admission_id"),
        )
        .where(col("reason").isNotNull())
    )


def readmission_episodes(tables: Tables) -> DataFrame:
    """Aggregate each root stay and its descendants, at any depth, into one row per episode.

    A stay whose parent is missing starts an episode. Stays in a cycle and their descendants are excluded.
    """
    stays = tables.admissions
    is_root = col("previous_admission_id").isNull()
    return (
        with_bill_totals(stays, tables.billing)
        .join(find_roots(stays, *_LINK_COLUMNS), "admission_id", "left")
        .withColumns(
            {
                "root_admission_id": when(is_root, col("admission_id")).otherwise(
                    col("top")
                ),
                "depth": when(is_root, 1).otherwise(col("path_length")),
            }
        )
        .where(col("root_admission_id").isNotNull())
        .groupBy("root_admission_id")
        .agg(
            F.max(when(col("depth") == 1, col("patient_id"))).alias("patient_id"),
            count("*").alias("num_stays"),
            F.max("depth").alias("max_depth"),
            count_distinct("hospital_id").alias("num_hospitals"),
            F.max("discharge_date").alias("last_discharge_date"),
            F.sum("length_of_stay_days").alias("bed_days"),
            *sum_columns("total_charges"),
        )
        .transform(report_types)
    )
