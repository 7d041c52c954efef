"""Patient utilization profiles, risk scores and comorbidities."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
)

from wardlens.functions.arithmetic import integer_divide
from wardlens.functions.clinical import is_set
from wardlens.functions.columns import null_to_zero, report_types
from wardlens.functions.dates import elapsed_days, start_of_day, subtract_months
from wardlens.operators.ordered import top_per_group
from wardlens.operators.pairs import pair_totals
from wardlens.operators.skew import join_dimension, get_shuffle_partitions
from wardlens.reports.dimensions import hospital_ids
from wardlens.reports.totals import mean_length, stay_totals, with_bill_totals
from wardlens.sources.scratch import checkpoint
from wardlens.sources.tables import Tables

# Additive risk score weights. Tiers are (exclusive lower bound, points); values in no tier get the base points.
POINTS_PER_STAY = 4
MAX_STAY_POINTS = 20
POINTS_PER_READMISSION = 15
POINTS_PER_ICU_STAY = 10
POINTS_PER_CONDITION = 5
AGE_TIERS = ((65, 10), (75, 15))
LENGTH_TIERS = ((5, 10), (10, 15))
BASE_TIER_POINTS = 5

# Approximate maximum number of (stay, cutoff) pairs scored per backtest task.
_BACKTEST_ROWS_PER_TASK = 1_000_000

_PROFILE_COLUMNS = (
    "patient_id",
    "patient_name",
    "current_age",
    "total_admissions",
    "num_readmissions",
    "last_admission_date",
    "days_since_last_admission",
    "avg_los",
    "icu_admissions",
    "num_chronic_conditions",
    "lifetime_costs",
)


def history_counts(tables: Tables) -> DataFrame:
    """Count medical history rows and distinct conditions per patient."""
    return tables.patient_medical_history.groupBy("patient_id").agg(
        count("*").alias("history_rows"),
        count_distinct("condition_id").alias("num_chronic_conditions"),
    )


def patient_metrics(
    tables: Tables, as_of: date, months: int = 24, history_fanout: bool = True
) -> DataFrame:
    """Return the utilization profile of every known patient with a recent stay.

    With `history_fanout`, the metrics match the published risk report, which counts a stay once
    per combination of bill and medical history row, inflating readmissions, ICU stays and costs.
    Disable it for true totals, in which each stay and bill counts once.
    """
    return _build_profiles_with_costs(tables, as_of, months, history_fanout).drop(
        "days_since_last_admission"
    )


def high_risk_patients(
    tables: Tables, as_of: date, months: int = 24, history_fanout: bool = True
) -> DataFrame:
    """Return `patient_metrics` with an uncapped additive risk score, highest first. No score threshold is applied."""
    return (
        _build_profiles_with_costs(tables, as_of, months, history_fanout)
        .withColumn("risk_score", risk_score())
        .orderBy(desc("risk_score"), "patient_id")
    )


def top_risk_patients_per_hospital(
    tables: Tables, as_of: date, months: int = 24, k: int = 20
) -> DataFrame:
    """Return the `k` highest-risk patients per hospital for outreach, scored on true totals.

    Each patient is assigned to the hospital of their latest stay.
    """
    latest_hospital = max_by(
        "hospital_id", struct("admission_date", "admission_id")
    ).alias("hospital_id")
    scored_patients = (
        _build_profiles(
            tables.recent_stays(as_of, months), tables, as_of, lit(1), latest_hospital
        )
        .select("hospital_id", "patient_id", risk_score().alias("risk_score"))
        .where(col("hospital_id").isNotNull())
    )
    return (
        top_per_group(
            scored_patients,
            ["hospital_id"],
            [desc("risk_score"), "patient_id"],
            k,
            "risk_rank",
        )
        .join(hospital_ids(tables), "hospital_id")
        .select("hospital_id", "risk_rank", "patient_id", "risk_score")
    )


def risk_score_backtest(
    tables: Tables, cutoffs: Sequence[date], months: int = 24, horizon_days: int = 30
) -> DataFrame:
    """Evaluate how well the risk score predicts admission within `horizon_days`, per cutoff and score threshold.

    Stays are aggregated per patient and day, then repartitioned by patient once for all cutoffs. Each task holds
    totals per patient and cutoff, far more than its input, so the partition count is based on that expanded size.
    """
    stays = tables.recent_stays(min(cutoffs), months)
    num_partitions = max(
        get_shuffle_partitions(stays.sparkSession),
        1 + stays.count() * len(cutoffs) // _BACKTEST_ROWS_PER_TASK,
    )
    periods = [
        struct(
            lit(as_of).alias("cutoff"),
            lit(subtract_months(as_of, months)).alias("since"),
        )
        for as_of in cutoffs
    ]
    day, cutoff = col("day"), col("cutoff")
    aliases = {
        "stays": "total_admissions",
        "readmitted_cases": "num_readmissions",
        "icu_cases": "icu_admissions",
    }
    aliases |= {
        name: name for name in ("length_of_stay_days_sum", "length_of_stay_days_count")
    }
    score_counts = (
        stay_totals(stays, ["patient_id", to_date("admission_date").alias("day")])
        .repartition(num_partitions, "patient_id")
        .join(tables.patients, "patient_id")
        .join(history_counts(tables), "patient_id", "left")
        .select("*", inline(array(*periods)))
        .where((day >= col("since")) & (day < date_add(cutoff, horizon_days)))
        .groupBy("patient_id", "cutoff", "date_of_birth", "num_chronic_conditions")
        .agg(
            bool_or(day >= cutoff).alias("returned"),
            *(
                F.sum(when(day < cutoff, col(column))).alias(name)
                for column, name in aliases.items()
            ),
        )
        .where(col("total_admissions") > 0)
        .fillna(0, ["num_chronic_conditions"])
        .withColumns({"current_age": _age_on(cutoff), "avg_los": mean_length()})
        .groupBy("cutoff", risk_score().alias("risk_score"))
        .agg(
            count("*").alias("num_patients"), count_if("returned").alias("num_returned")
        )
    )
    cutoff_window = Window.partitionBy("cutoff")
    cumulative_window = cutoff_window.orderBy(desc("risk_score"))
    true_positives = F.sum("num_returned").over(cumulative_window)
    return score_counts.withColumns(
        {
            "hit_rate": true_positives / F.sum("num_patients").over(cumulative_window),
            "capture_rate": try_divide(
                true_positives, F.sum("num_returned").over(cutoff_window)
            ),
        }
    )


def risk_score() -> Column:
    """Compute the risk score from the columns of a utilization profile."""
    return (
        least(POINTS_PER_STAY * col("total_admissions"), lit(MAX_STAY_POINTS))
        + POINTS_PER_READMISSION * col("num_readmissions")
        + POINTS_PER_ICU_STAY * col("icu_admissions")
        + POINTS_PER_CONDITION * col("num_chronic_conditions")
        + _tier_points("current_age", AGE_TIERS)
        + _tier_points("avg_los", LENGTH_TIERS)
    )


def comorbidity_pairs(tables: Tables) -> DataFrame:
    """Return pairs of co-occurring chronic conditions with their patient count, lift and readmitted patient count.

    A patient's condition set is bounded by the size of `medical_conditions`. Patients with the same
    set are aggregated before pairs are generated.
    """
    readmitted_patients = (
        tables.admissions.where(is_set("readmission_within_30days"))
        .select("patient_id", lit(True).alias("readmitted"))
        .distinct()
    )
    history = tables.patient_medical_history.where(col("patient_id").isNotNull())
    condition_sets = checkpoint(
        join_dimension(
            history,
            tables.medical_conditions.select("condition_id"),
            "condition_id",
            spread_by="patient_id",
        )
        .groupBy("patient_id")
        .agg(sort_array(collect_set("condition_id")).alias("conditions"))
        .join(readmitted_patients, "patient_id", "left")
        .groupBy("conditions")
        .agg(
            count("*").alias("num_patients"),
            count("readmitted").alias("readmitted_patients"),
        )
    )
    total_patients = condition_sets.agg(F.sum("num_patients")).scalar()
    prevalence = (
        condition_sets.select(explode("conditions").alias("condition"), "num_patients")
        .groupBy("condition")
        .agg(F.sum("num_patients").cast("double"))
    )
    lift = (
        col("num_patients").cast("double")
        * total_patients
        / (col("with_a") * col("with_b"))
    )
    return (
        pair_totals(
            condition_sets,
            "conditions",
            "condition_a",
            "condition_b",
            ["num_patients", "readmitted_patients"],
        )
        .join(prevalence.toDF("condition_a", "with_a"), "condition_a")
        .join(prevalence.toDF("condition_b", "with_b"), "condition_b")
        .select(
            "condition_a",
            "condition_b",
            "num_patients",
            lift.alias("lift"),
            "readmitted_patients",
        )
    )


def _build_profiles_with_costs(
    tables: Tables, as_of: date, months: int, history_fanout: bool
) -> DataFrame:
    stays = with_bill_totals(tables.recent_stays(as_of, months), tables.billing)
    if history_fanout:
        fanout_factor = coalesce("history_rows", lit(1))
    else:
        fanout_factor = lit(1)
        stays = stays.withColumn("bills", lit(1))
    return (
        _build_profiles(stays, tables, as_of, fanout_factor)
        .withColumn("lifetime_costs", col("total_charges") * fanout_factor)
        .select(*_PROFILE_COLUMNS)
        .transform(report_types)
    )


def _build_profiles(
    stays: DataFrame,
    tables: Tables,
    as_of: date,
    fanout_factor: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate stays and history per patient before joining them. `fanout_factor` reproduces the join fan-out."""
    return (
        stay_totals(
            stays,
            ["patient_id"],
            F.max("admission_date").alias("last_admission_date"),
            *extra_aggs,
        )
        .join(tables.patients, "patient_id")
        .join(history_counts(tables), "patient_id", "left")
        .withColumns(
            {
                "patient_name": concat_ws("", "first_name", lit(" "), "last_name"),
                "current_age": _age_on(lit(as_of)),
                "total_admissions": col("stays"),
                "num_readmissions": col("readmitted_cases") * fanout_factor,
                "days_since_last_admission": elapsed_days(
                    col("last_admission_date"), start_of_day(as_of)
                ),
                "avg_los": mean_length(),
                "icu_admissions": col("icu_cases") * fanout_factor,
                "num_chronic_conditions": null_to_zero("num_chronic_conditions"),
            }
        )
    )


def _age_on(day: Column) -> Column:
    """Return the patient's age on `day` in whole years, assuming 365.25 days per year."""
    return integer_divide(datediff(day, "date_of_birth") * 4, lit(1461))


def _tier_points(column: str, tiers: tuple[tuple[int, int], ...]) -> Column:
    return greatest(
        lit(BASE_TIER_POINTS),
        *(when(col(column) > bound, points) for bound, points in tiers),
    )
