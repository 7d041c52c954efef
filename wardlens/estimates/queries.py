"""Query entry points that run the estimators on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens.estimates import bootstrap, sketches
from wardlens.periods import AS_OF
from wardlens.sources.scratch import written
from wardlens.sources.tables import open_tables


def approx_unique_patients(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Store a patient sketch per hospital and month, then estimate distinct patients at four aggregation levels."""
    patient_sketches = written(
        sketches.build_patient_sketches(open_tables(spark, data_dir).admissions),
        sketch_dir,
    )
    return sketches.estimate_unique_patients(patient_sketches)


def approx_shared_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many patients each pair of hospitals has in common."""
    return sketches.estimate_shared_patients(open_tables(spark, data_dir))


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper-tail percentiles of bill amounts per diagnosis."""
    return sketches.estimate_charge_quantiles(open_tables(spark, data_dir))


def readmission_rate_intervals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each hospital's 12-month readmission rate with a bootstrap standard error and confidence interval."""
    return bootstrap.readmission_rate_intervals(open_tables(spark, data_dir), as_of)
