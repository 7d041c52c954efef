"""Built-in derivation queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from wardlens.derive import assignment
from wardlens.derive.stays import get_accepted_stays, get_latest_messages
from wardlens.functions.columns import report_types
from wardlens.functions.draws import DEFAULT_SEED
from wardlens.sources.scratch import checkpoint
from wardlens.sources.tables import open_tables

ARMS = ("A", "B")
COHORT_WEIGHTS = {"c1": 0.4, "c2": 0.3, "c3": 0.2, "c4": 0.1}

# Selection probability is proportional to length of stay and is capped at 1 from this many days on.
SELECTION_SATURATION_DAYS = 20


def department_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the departments of each hospital."""
    return assignment.department_roster(open_tables(spark, data_dir).departments)


def assign_weighted_cohorts(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Independently sample each stay's study arm, weighted cohort and selection flag (weighted by length of stay)."""
    raw_probability = col("length_of_stay_days") / SELECTION_SATURATION_DAYS
    return (
        open_tables(spark, data_dir)
        .admissions.withColumn(
            "probability", least(greatest(raw_probability, lit(0.0)), lit(1.0))
        )
        .transform(assignment.assign_weighted, "admission_id", "arm", ARMS, seed)
        .transform(
            assignment.assign_weighted, "admission_id", "cohort", COHORT_WEIGHTS, seed
        )
        .transform(
            assignment.assign_by_chance,
            "admission_id",
            "selected",
            col("probability"),
            seed,
        )
        .select("admission_id", "arm", "cohort", "probability", "selected")
    )


def sample_stays_per_department(
    spark: SparkSession, data_dir: str, k: int = 7, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic sample of up to `k` stays per department for chart review."""
    admissions_df = open_tables(spark, data_dir).admissions
    return assignment.sample_per_group(
        admissions_df, "department_id", "admission_id", k, seed
    ).select("department_id", "pick_number", "admission_id", "group_size")


def assign_missing_departments(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all incoming stays, imputing missing departments at random from each stay's hospital."""
    tables = open_tables(spark, data_dir)
    return assignment.fill_departments(
        get_latest_messages(tables.stay_intake), tables.departments, seed
    ).select("admission_id", "hospital_id", "department_id", "outcome")


def _load_intake_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted-stay columns needed for linking, checkpointed because linking reads them several times."""
    stays_df = get_accepted_stays(
        get_latest_messages(open_tables(spark, data_dir).stay_intake)
    )
    columns = [
        "admission_id",
        "patient_id",
        "intake_seq",
        "admission_date",
        "planned_discharge_date",
    ]
    return checkpoint(stays_df.select(*columns))
