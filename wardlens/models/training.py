"""Train, save and apply the regularised linear models used for all predictions.

Each saved pipeline includes its preprocessing: missing numeric features are imputed with the training
mean and categorical features are hashed, so nulls and unseen categories never cause a row to be dropped.

Training rows with identical features are first aggregated into one weighted row. Every row still
contributes to the fit, but the optimiser only iterates over the distinct ones.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from wardlens.functions.arithmetic import weighted_mean
from wardlens.operators.ordered import RunningAggregate, with_running_aggregates
from wardlens.sources.files import join_path
from wardlens.sources.literals import create_literal_df
from wardlens.sources.scratch import checkpoint

log = logging.getLogger(__name__)

NUM_HASHED_FEATURES = 2**14
RIDGE_PENALTY = 0.01
TOLERANCE = 1e-5

_FIT_PARAMS = {"weightCol": "weight", "regParam": RIDGE_PENALTY, "tol": TOLERANCE}


class Predictors(NamedTuple):
    """The numeric and categorical feature columns of a model."""

    numbers: Sequence[str]
    categories: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """All feature column names."""
        return [*self.numbers, *self.categories]


class ScoringResult(NamedTuple):
    """Predictions and their evaluation metrics. An undefined metric is None."""

    rows: DataFrame
    metrics: Mapping[str, float | None]


def train_classifier(
    train_df: DataFrame, label_col: str, predictors: Predictors, model_dir: str
) -> None:
    """Fit and save a logistic regression that predicts the 0/1 `label_col`."""
    weighted_df = train_df.groupBy(*predictors.columns, label_col).agg(
        count("*").alias("weight")
    )
    estimator = LogisticRegression(
        labelCol=label_col, probabilityCol="_chances", **_FIT_PARAMS
    )
    _train(weighted_df, label_col, predictors, estimator, model_dir)


def train_regressor(
    train_df: DataFrame, label_col: str, predictors: Predictors, model_dir: str
) -> None:
    """Fit and save a linear regression that predicts `label_col`."""
    weighted_df = train_df.groupBy(*predictors.columns).agg(
        avg(label_col).alias(label_col), count("*").alias("weight")
    )
    _train(
        weighted_df,
        label_col,
        predictors,
        LinearRegression(labelCol=label_col, solver="l-bfgs", **_FIT_PARAMS),
        model_dir,
    )


def predict(df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
    """Add `output_col` from a saved model: a classifier's positive-class probability or a regressor's prediction."""
    scored_df = PipelineModel.load(join_path(model_dir, "model")).transform(df)
    prediction = (
        vector_to_array(col("_chances"))[1]
        if "_chances" in scored_df.columns
        else col("prediction")
    )
    return scored_df.select(*df.columns, prediction.alias(output_col))


def classifier_metrics(scored_df: DataFrame, label_col: str) -> dict[str, float | None]:
    """Compute the exact ROC AUC of `probability`, along with the mean probability and the mean label."""
    class_counts_df = checkpoint(
        scored_df.groupBy(lit(0).alias("curve"), "probability").agg(
            F.sum(label_col).cast("double").alias("hits"),
            F.sum(1 - col(label_col)).cast("double").alias("misses"),
        )
    )
    positives = col("hits")
    negatives = col("misses")
    cumulative_df = with_running_aggregates(
        class_counts_df,
        ["curve"],
        ["probability"],
        {"misses_so_far": RunningAggregate("sum", negatives)},
    )
    concordant_pairs = F.sum(positives * (col("misses_so_far") - negatives / 2))
    total_count = F.sum(positives + negatives)
    metrics_df = cumulative_df.agg(
        try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
        (F.sum(col("probability") * (positives + negatives)) / total_count).alias(
            "mean_probability"
        ),
        (F.sum(positives) / total_count).alias("mean_outcome"),
    )
    return metrics_df.first().asDict()


def report_metrics(
    scored_df: DataFrame, metrics: Mapping[str, float | None], model_dir: str
) -> ScoringResult:
    """Log `metrics`, write them as JSON to `<model_dir>/metrics` and return them with `scored_df`."""
    log.info("%s: %s", model_dir, metrics)
    schema = ", ".join(f"{name} double" for name in metrics)
    metrics_df = create_literal_df(
        scored_df.sparkSession, [list(metrics.values())], schema
    )
    metrics_df.write.json(join_path(model_dir, "metrics"), ignoreNullFields=False)
    return ScoringResult(scored_df, metrics)


def _train(
    weighted_df: DataFrame,
    label_col: str,
    predictors: Predictors,
    estimator: Estimator,
    model_dir: str,
) -> None:
    train_df = checkpoint(weighted_df)
    min_label, max_label, *means = train_df.agg(
        F.min(label_col),
        F.max(label_col),
        *(weighted_mean(col(name), "weight") for name in predictors.numbers),
    ).first()
    if min_label == max_label:
        # With at most one distinct label there is nothing to fit: predict that label, or zero if there is none.
        stages = [
            SQLTransformer(
                statement=f"SELECT *, double({min_label or 0}) AS prediction FROM __THIS__"
            )
        ]
    else:
        impute_exprs = {
            f"_{name}": f"coalesce({name}, double({mean or 0}))"
            for name, mean in zip(predictors.numbers, means)
        }
        impute_sql = ", ".join(
            f"{expr} AS {name}" for name, expr in impute_exprs.items()
        )
        stages = [
            SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
            FeatureHasher(
                inputCols=[*impute_exprs, *predictors.categories],
                outputCol="features",
                numFeatures=NUM_HASHED_FEATURES,
            ),
            estimator,
        ]
    Pipeline(stages=stages).fit(train_df).save(join_path(model_dir, "model"))
