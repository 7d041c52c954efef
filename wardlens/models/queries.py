"""Query entry points that run the models on a directory of Parquet tables.

Models and their metrics are saved under `model_dir`, which defaults to a scratch directory.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardlens.models import effects, explanations, forecast, predictions, segments
from wardlens.periods import AS_OF
from wardlens.sources.scratch import scratch_folder
from wardlens.sources.tables import open_tables

# Hold out the last six months of labelled data. Discharge labels lag by a month, so their cutoff is earlier.
HOLD_OUT_FROM = date(2024, 7, 1)
DISCHARGE_HOLD_OUT_FROM = date(2024, 6, 1)

FORECAST_DAYS = 28


def readmission_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    train_before: date = DISCHARGE_HOLD_OUT_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a 30-day readmission classifier and score the held-out discharges."""
    model_dir = model_dir or scratch_folder(spark, "readmission-model")
    return predictions.readmission_model(
        open_tables(spark, data_dir), as_of, train_before, model_dir
    ).rows


def recent_discharge_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the readmission risk of discharges in the last 30 days, for use in follow-up calls."""
    model_dir = model_dir or scratch_folder(spark, "discharge-risk")
    return predictions.recent_discharge_risk(
        open_tables(spark, data_dir), as_of, model_dir
    )


def readmission_model_explanations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    train_before: date = DISCHARGE_HOLD_OUT_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Decompose each held-out discharge's readmission risk into a base value plus one contribution per predictor."""
    model_dir = model_dir or scratch_folder(spark, "readmission-explanations")
    return explanations.readmission_explanations(
        open_tables(spark, data_dir), as_of, train_before, model_dir
    ).rows


def length_of_stay_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = HOLD_OUT_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the length of each held-out stay from predictors available at admission."""
    model_dir = model_dir or scratch_folder(spark, "length-model")
    return predictions.length_of_stay_model(
        open_tables(spark, data_dir), train_before, model_dir
    ).rows


def unpaid_bill_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = HOLD_OUT_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict which held-out bills will not be paid in full."""
    model_dir = model_dir or scratch_folder(spark, "payment-model")
    return predictions.unpaid_bill_model(
        open_tables(spark, data_dir), train_before, model_dir
    ).rows


def readmission_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each risk factor's odds ratio for 30-day readmission, controlling for the others."""
    return effects.readmission_odds_ratios(open_tables(spark, data_dir))


def charge_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal charge of a bed day, an ICU stay, an ICU day and a procedure."""
    return effects.charge_drivers(open_tables(spark, data_dir))


def patient_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster patients into five segments by their hospital usage over two years."""
    model_dir = model_dir or scratch_folder(spark, "segments")
    return segments.patient_segments(open_tables(spark, data_dir), as_of, model_dir)


def admission_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each hospital's admissions for the four weeks up to `as_of`, alongside the actual counts."""
    first_day = as_of - timedelta(days=FORECAST_DAYS - 1)
    model_dir = model_dir or scratch_folder(spark, "forecast")
    return forecast.admission_forecast(
        open_tables(spark, data_dir), first_day, as_of, model_dir
    ).rows
