"""Patient segmentation by hospital usage."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    greatest,
    lit,
)

from wardlens.functions.arithmetic import log_count, weighted_mean
from wardlens.functions.clinical import count_set
from wardlens.functions.draws import DEFAULT_SEED
from wardlens.session import run_concurrently
from wardlens.sources.files import join_path
from wardlens.sources.scratch import checkpoint
from wardlens.sources.tables import Tables

USAGE_FEATURES = ("total_admissions", "num_readmissions", "icu_admissions", "bed_days")

# K-means can converge to a poor local optimum, so keep the best of this many initialisations.
KMEANS_NUM_STARTS = 3


def patient_segments(
    tables: Tables,
    as_of: date,
    model_dir: str,
    months: int = 24,
    num_segments: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each known patient's recent usage and `segment`, numbered from 1 for the lowest usage.

    Segments are k-means clusters of the log-transformed, standardised `USAGE_FEATURES`. Many patients share
    the same four counts, so clustering runs on the distinct points, weighted by patient count.
    Each segment's size and mean usage are written to the `profiles` directory under `model_dir`.
    """
    usage = checkpoint(
        tables.recent_stays(as_of, months)
        .groupBy("patient_id")
        .agg(
            count("*").alias("total_admissions"),
            count_set("readmission_within_30days").alias("num_readmissions"),
            count_set("icu_stay_flag").alias("icu_admissions"),
            F.sum(greatest("length_of_stay_days", lit(0))).alias("bed_days"),
        )
        .join(tables.patients.select("patient_id"), "patient_id")
    )
    points = checkpoint(
        usage.groupBy(*USAGE_FEATURES).agg(count("*").alias("patients"))
    )
    segment = _fit_segments(points, num_segments, seed).alias("segment")

    mean_exprs = [
        _mean_per_patient(col(name)).alias(f"mean_{name}") for name in USAGE_FEATURES
    ]
    profiles = points.groupBy(segment).agg(
        F.sum("patients").alias("num_patients"), *mean_exprs
    )
    profiles.write.parquet(join_path(model_dir, "profiles"))
    return usage.select("*", segment)


def _fit_segments(points: DataFrame, num_segments: int, seed: int) -> Column:
    """Fit k-means and return the nearest centroid's 1-based index as an expression, so assignment needs no join."""
    log_features = [log_count(name) for name in USAGE_FEATURES]
    num_points, means, mean_squares, variance_mask = points.agg(
        count("*"),
        array(*map(_mean_per_patient, log_features)),
        array(*(_mean_per_patient(value * value) for value in log_features)),
        array(*(F.min(value) < F.max(value) for value in log_features)),
    ).first()
    if num_points < 2:
        return lit(1).cast("bigint")

    scaled = [
        (value - mean) / (mean_square - mean**2) ** 0.5
        for value, mean, mean_square, has_variance in zip(
            log_features, means, mean_squares, variance_mask
        )
        if has_variance
    ]
    features = points.select(
        "patients", array_to_vector(array(*scaled)).alias("features")
    )
    estimators = [
        KMeans(
            k=num_segments, seed=seed + n, weightCol="patients", maxIter=100, tol=1e-3
        )
        for n in range(KMEANS_NUM_STARTS)
    ]
    models = run_concurrently(
        points.sparkSession,
        [partial(estimator.fit, features) for estimator in estimators],
    )
    best_model = min(models, key=lambda candidate: candidate.summary.trainingCost)
    centroids = sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
    )
    distances = array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(scaled, centroid))
            for centroid in centroids
        )
    )
    return array_position(distances, array_min(distances))


def _mean_per_patient(value: Column) -> Column:
    return weighted_mean(value, "patients")
