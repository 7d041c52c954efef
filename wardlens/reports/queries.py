"""Entry points for running reports against a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens.periods import AS_OF, year_to_date
from wardlens.reports import (
    capacity,
    features,
    journeys,
    length_of_stay,
    patients,
    treatments,
    trends,
)
from wardlens.sources.tables import open_tables


def admission_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one feature row per stay and bill amount, with procedure, medication and abnormal lab counts."""
    return features.admission_features(open_tables(spark, data_dir))


def patient_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's depth in its readmission chain and the days since the previous discharge."""
    return journeys.patient_journey(open_tables(spark, data_dir))


def journey_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stays excluded from the journey report, with the reason for each."""
    return journeys.journey_exclusions(open_tables(spark, data_dir))


def readmission_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each root stay and all of its readmissions into one row per episode."""
    return journeys.readmission_episodes(open_tables(spark, data_dir))


def diagnosis_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequences of diagnosis categories along readmission chains."""
    return journeys.diagnosis_pathways(open_tables(spark, data_dir))


def los_analysis(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the length-of-stay distribution per diagnosis over 12 months, with outlier thresholds."""
    return length_of_stay.los_analysis(open_tables(spark, data_dir), as_of)


def los_outlier_stays(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return stays from the last 12 months that are length-of-stay outliers for their diagnosis."""
    return length_of_stay.los_outlier_stays(open_tables(spark, data_dir), as_of)


def daily_admission_trends(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return daily admissions over two years, with moving averages and year-over-year growth."""
    return trends.daily_admission_trends(open_tables(spark, data_dir), as_of)


def hospital_daily_trends(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return admission trends per hospital for every calendar day of the year to date."""
    return trends.hospital_daily_trends(
        open_tables(spark, data_dir), *year_to_date(as_of)
    )


def seasonal_patterns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate two years of admissions by month of the year, weekday and diagnosis category."""
    return trends.seasonal_patterns(open_tables(spark, data_dir), as_of)


def high_risk_patients(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the published utilization profile and risk score of every patient admitted in the last two years."""
    return patients.high_risk_patients(open_tables(spark, data_dir), as_of)


def patient_metrics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return two-year utilization profiles, inflated by medical history fan-out as in the published risk report."""
    return patients.patient_metrics(open_tables(spark, data_dir), as_of)


def patient_metrics_true_totals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the two-year utilization profile per patient, counting each stay and bill once."""
    return patients.patient_metrics(
        open_tables(spark, data_dir), as_of, history_fanout=False
    )


def top_risk_patients_per_hospital(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the 20 highest-risk patients per hospital, scored on true totals."""
    return patients.top_risk_patients_per_hospital(open_tables(spark, data_dir), as_of)


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of co-occurring chronic conditions with their readmitted patient counts."""
    return patients.comorbidity_pairs(open_tables(spark, data_dir))


def capacity_metrics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return occupancy, bed turnover and spare admission capacity per department over 12 months."""
    return capacity.capacity_metrics(open_tables(spark, data_dir), as_of)


def daily_bed_census(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return admissions, discharges and occupied beds per hospital for every day of the year to date."""
    return capacity.daily_bed_census(open_tables(spark, data_dir), *year_to_date(as_of))


def department_peak_occupancy(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each department's peak concurrent patient count and time over capacity for the year to date."""
    return capacity.department_peak_occupancy(
        open_tables(spark, data_dir), *year_to_date(as_of)
    )


def risk_score_backtest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the risk score as an admission predictor at every threshold, for each month of the year to date."""
    cutoffs = [date(as_of.year, month, 1) for month in range(1, as_of.month + 1)]
    return patients.risk_score_backtest(open_tables(spark, data_dir), cutoffs)


def treatment_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent procedure and medication combinations with their readmission rate and mean length of stay."""
    return treatments.treatment_patterns(open_tables(spark, data_dir))
