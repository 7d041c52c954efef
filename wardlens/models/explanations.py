"""A readmission model whose predictions decompose exactly into per-predictor contributions."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from wardlens.functions.arithmetic import log_count
from wardlens.functions.columns import null_to_zero
from wardlens.functions.dates import start_of_day
from wardlens.models.training import (
    RIDGE_PENALTY,
    TOLERANCE,
    ScoringResult,
    report_metrics,
)
from wardlens.reports.features import TREATMENT_COUNTS, with_treatment_counts
from wardlens.reports.readmissions import followed_discharges
from wardlens.sources.scratch import checkpoint
from wardlens.sources.tables import Tables


def readmission_explanations(
    tables: Tables, as_of: date, train_before: date, model_dir: str
) -> ScoringResult:
    """Return readmission log-odds for discharges on or after `train_before`, as a base value plus six contributions.

    The model is additive, so a predictor's Shapley value is its term minus that term's training mean,
    and no coalition sampling is needed. Missing values are imputed with the training mean and
    contribute zero. The metrics are the mean absolute contributions.
    """
    predictors = {
        "from_age": col("patient_age_at_admission"),
        "from_length": log_count("length_of_stay_days"),
        "from_icu": col("icu_stay_flag"),
        "from_procedures": log_count("num_procedures"),
        "from_medications": log_count("num_medications"),
        "from_abnormal_labs": log_count("abnormal_labs"),
    }
    examples = checkpoint(
        with_treatment_counts(
            followed_discharges(tables.admissions, as_of), tables, *TREATMENT_COUNTS
        ).select(
            "admission_id",
            col("readmitted").cast("int").alias("label"),
            (col("discharge_date") < start_of_day(train_before)).alias("is_past"),
            *(value.alias(name) for name, value in predictors.items()),
        )
    )
    training = examples.where(col("is_past"))
    num_stays, num_readmitted, *means = training.agg(
        count("*"), null_to_zero(F.sum("label")), *map(avg, predictors)
    ).first()
    centred = [
        null_to_zero(col(name) - (mean or 0.0)) for name, mean in zip(predictors, means)
    ]

    if 0 < num_readmitted < num_stays:
        estimator = LogisticRegression(regParam=RIDGE_PENALTY, tol=TOLERANCE)
        model = estimator.fit(
            training.select("label", array_to_vector(array(*centred)).alias("features"))
        )
        # With centred predictors, the intercept is the mean log-odds over the training set.
        base_value, weights = model.intercept, model.coefficients.toArray().tolist()
    else:
        # Add a pseudocount of 0.5 to each class to keep the log-odds finite.
        base_value, weights = math.log(
            (num_readmitted + 0.5) / (num_stays - num_readmitted + 0.5)
        ), [0.0] * len(predictors)

    explanations = (
        examples.where(~col("is_past"))
        .withColumns(
            {
                name: weight * value
                for name, weight, value in zip(predictors, weights, centred)
            }
        )
        .withColumn("base_value", lit(base_value))
        .select(
            "admission_id",
            sum(map(col, predictors), col("base_value")).alias("log_odds"),
            "base_value",
            *predictors,
        )
    )
    importance = explanations.agg(
        *(avg(F.abs(name)).alias(name) for name in predictors)
    )
    return report_metrics(explanations, importance.first().asDict(), model_dir)
