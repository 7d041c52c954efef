"""Predictive models for readmissions, length of stay and unpaid bills.

To score new rows with a saved model, add its predictors with the matching `with_..._predictors`
and pass them to `training.predict`.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    median,
    to_date,
    try_divide,
    when,
)

from wardlens.functions.arithmetic import log_count
from wardlens.functions.clinical import is_open, is_paid, is_set
from wardlens.functions.columns import report_types
from wardlens.functions.dates import start_of_day
from wardlens.models.training import (
    Predictors,
    ScoringResult,
    classifier_metrics,
    predict,
    report_metrics,
    train_classifier,
    train_regressor,
)
from wardlens.operators.skew import find_hot_keys, skew_join
from wardlens.reports.dimensions import with_diagnosis
from wardlens.reports.features import TREATMENT_COUNTS, with_treatment_counts
from wardlens.reports.patients import history_counts
from wardlens.reports.readmissions import FOLLOW_UP_DAYS, followed_discharges
from wardlens.sources.scratch import checkpoint
from wardlens.sources.tables import Tables

READMISSION_PREDICTORS = Predictors(
    numbers=(
        "patient_age_at_admission",
        "icu_stay_flag",
        "readmission_flag",
        "readmission_within_30days",
        "log_length_of_stay_days",
        "log_num_procedures",
        "log_num_medications",
        "log_abnormal_labs",
        "log_num_chronic_conditions",
    ),
    categories=(
        "admission_type",
        "discharge_disposition",
        "category",
        "severity_level",
    ),
)

# Use only predictors available at admission to avoid data leakage.
LENGTH_PREDICTORS = Predictors(
    numbers=("patient_age_at_admission", "log_num_chronic_conditions"),
    categories=(
        "admission_type",
        "admission_source",
        "primary_diagnosis_id",
        "severity_level",
    ),
)

PAYMENT_PREDICTORS = Predictors(
    numbers=(
        "patient_share",
        "patient_age_at_admission",
        "icu_stay_flag",
        "mortality_flag",
        "log_total_charges",
        "log_patient_responsibility",
        "log_length_of_stay_days",
    ),
    categories=("admission_type", "insurance_provider"),
)


def with_length_predictors(stays: DataFrame, tables: Tables) -> DataFrame:
    """Add the diagnosis category and severity and the patient's chronic condition count."""
    stays_with_diagnosis = with_diagnosis(stays, tables, "left")
    hot_keys = find_hot_keys(tables.admissions, "patient_id")
    return (
        skew_join(
            stays_with_diagnosis,
            history_counts(tables),
            "patient_id",
            "left",
            spread_by="admission_id",
            hot=hot_keys,
        )
        .fillna(0, ["num_chronic_conditions"])
        .withColumns(_log_features("num_chronic_conditions"))
    )


def with_readmission_predictors(stays: DataFrame, tables: Tables) -> DataFrame:
    """Add the admission-time predictors plus log-transformed length of stay and treatment counts."""
    stays_with_counts = with_treatment_counts(stays, tables, *TREATMENT_COUNTS)
    return with_length_predictors(stays_with_counts, tables).withColumns(
        _log_features("length_of_stay_days", *TREATMENT_COUNTS)
    )


def with_payment_predictors(bills: DataFrame, tables: Tables) -> DataFrame:
    """Join each bill to its stay and the patient's insurer, and add the patient share and log features."""
    insurers = tables.patients.select("patient_id", "insurance_provider")
    stays = skew_join(
        tables.admissions, insurers, "patient_id", "left", spread_by="admission_id"
    )
    patient_share = try_divide(
        col("patient_responsibility").cast("double"), "total_charges"
    )
    # Amounts are nearly unique. Rounding to within a few percent keeps accuracy and lets training aggregate bills.
    log_amounts = {
        name: F.round(value, 1)
        for name, value in _log_features(
            "total_charges", "patient_responsibility"
        ).items()
    }
    return skew_join(
        bills, stays, "admission_id", "left", spread_by="billing_id"
    ).withColumns(
        {
            "patient_share": when(
                patient_share.between(0, 1), F.round(patient_share, 2)
            ),
            **log_amounts,
            **_log_features("length_of_stay_days"),
        }
    )


def readmission_model(
    tables: Tables, as_of: date, train_before: date, model_dir: str
) -> ScoringResult:
    """Predict the 30-day readmission probability for each live discharge on or after `train_before`."""
    examples = with_readmission_predictors(_labelled_discharges(tables, as_of), tables)
    is_train = col("discharge_date") < start_of_day(train_before)
    return _train_and_score_classifier(
        examples,
        "admission_id",
        "readmitted",
        READMISSION_PREDICTORS,
        is_train,
        model_dir,
    )


def recent_discharge_risk(tables: Tables, as_of: date, model_dir: str) -> DataFrame:
    """Predict the readmission probability for live discharges still in their 30-day follow-up window on `as_of`.

    These patients can still benefit from a follow-up call. Uses the same model as
    `readmission_model`, trained on all discharges with a known outcome.
    """
    is_recent = to_date("discharge_date").between(
        as_of - timedelta(days=FOLLOW_UP_DAYS), as_of
    )
    recent_discharges = tables.admissions.where(is_recent & ~is_set("mortality_flag"))
    stays = _labelled_discharges(tables, as_of).unionByName(
        recent_discharges, allowMissingColumns=True
    )
    output_cols = ["admission_id", "patient_id", "hospital_id", "discharge_date"]
    examples = checkpoint(
        with_readmission_predictors(stays, tables).select(
            *output_cols, "readmitted", *READMISSION_PREDICTORS.columns
        )
    )
    train_classifier(
        examples.where(col("readmitted").isNotNull()),
        "readmitted",
        READMISSION_PREDICTORS,
        model_dir,
    )
    return predict(
        examples.where(isnull("readmitted")), model_dir, "probability"
    ).select(*output_cols, "probability")


def unpaid_bill_model(
    tables: Tables, train_before: date, model_dir: str
) -> ScoringResult:
    """Predict the probability that each bill dated on or after `train_before` will not be paid in full."""
    bills = tables.billing.where(
        col("billing_date").isNotNull() & (is_paid() | is_open())
    )
    examples = with_payment_predictors(bills, tables).withColumn(
        "unpaid", is_open().cast("bigint")
    )
    is_train = col("billing_date") < train_before
    return _train_and_score_classifier(
        examples, "billing_id", "unpaid", PAYMENT_PREDICTORS, is_train, model_dir
    )


def length_of_stay_model(
    tables: Tables, train_before: date, model_dir: str
) -> ScoringResult:
    """Predict the length of stay in days for each admission on or after `train_before`, including open stays.

    The model is trained on log length of stay. The back-transformed prediction estimates the median rather
    than the mean, which suits mean absolute error and is robust to the few very long stays.
    """
    days = col("length_of_stay_days")
    is_train = col("admission_date") < start_of_day(train_before)
    examples = checkpoint(
        with_length_predictors(tables.admissions, tables).select(
            "admission_id", days, *LENGTH_PREDICTORS.columns, is_train.alias("is_past")
        )
    )
    training = examples.where(col("is_past") & days.isNotNull())
    log_days = log(greatest(days, lit(1)))
    train_regressor(
        training.withColumn("log_days", log_days),
        "log_days",
        LENGTH_PREDICTORS,
        model_dir,
    )

    median_days, max_days = training.agg(median(days), F.max(days)).first()
    clipped_days = greatest(least(exp("log_days"), lit(max_days)), lit(1.0))
    predictions = predict(examples.where(~col("is_past")), model_dir, "log_days")
    scored = checkpoint(
        predictions.select("admission_id", days, clipped_days.alias("predicted_days"))
    )
    errors = scored.agg(
        avg(F.abs(days - col("predicted_days"))).alias("mean_absolute_error"),
        avg(F.abs(days - lit(median_days))).alias("median_baseline_error"),
    )
    return report_metrics(report_types(scored), errors.first().asDict(), model_dir)


def _train_and_score_classifier(
    df: DataFrame,
    key_col: str,
    label_col: str,
    predictors: Predictors,
    is_train: Column,
    model_dir: str,
) -> ScoringResult:
    examples = checkpoint(
        df.select(key_col, label_col, *predictors.columns, is_train.alias("is_past"))
    )
    train_classifier(examples.where(col("is_past")), label_col, predictors, model_dir)
    predictions = predict(examples.where(~col("is_past")), model_dir, "probability")
    scored = checkpoint(predictions.select(key_col, label_col, "probability"))
    return report_metrics(scored, classifier_metrics(scored, label_col), model_dir)


def _labelled_discharges(tables: Tables, as_of: date) -> DataFrame:
    return followed_discharges(tables.admissions, as_of).withColumn(
        "readmitted", col("readmitted").cast("bigint")
    )


def _log_features(*names: str) -> dict[str, Column]:
    return {f"log_{name}": log_count(name) for name in names}
