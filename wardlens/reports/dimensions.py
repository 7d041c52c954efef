"""Dimension lookups for hospital, department and diagnosis attributes used in reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlens.operators.skew import join_dimension
from wardlens.sources.tables import Tables


def hospital_ids(tables: Tables) -> DataFrame:
    """Return all hospital IDs, for filtering out unknown hospitals with an inner join."""
    return tables.hospitals.select("hospital_id")


def hospital_names(tables: Tables) -> DataFrame:
    """Return the ID and name of every hospital."""
    return tables.hospitals.select("hospital_id", "hospital_name")


def department_names(tables: Tables) -> DataFrame:
    """Return the ID and name of every department."""
    return tables.departments.select("department_id", "department_name")


def with_department(totals: DataFrame, tables: Tables) -> DataFrame:
    """Join department attributes and the hospital name onto `totals`, dropping rows with no match for either."""
    return totals.join(tables.departments, "department_id").join(
        hospital_names(tables), "hospital_id"
    )


def diagnoses(tables: Tables) -> DataFrame:
    """Return the name, category and severity of each condition, keyed by `primary_diagnosis_id`."""
    return tables.medical_conditions.select(
        col("condition_id").alias("primary_diagnosis_id"),
        "condition_name",
        "category",
        "severity_level",
    )


def with_diagnosis(stays: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Join `diagnoses` onto stay-level rows. An inner join drops stays with an unknown diagnosis."""
    return join_dimension(
        stays, diagnoses(tables), "primary_diagnosis_id", how, spread_by="admission_id"
    )
