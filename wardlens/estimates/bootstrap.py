"""Bootstrap standard errors and confidence intervals for readmission rates."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    count,
    greatest,
    least,
    lit,
    pandas_udf,
    percentile,
    posexplode,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from wardlens.functions.clinical import count_set
from wardlens.functions.draws import DEFAULT_SEED
from wardlens.reports.dimensions import hospital_ids
from wardlens.sources.tables import Tables


def readmission_rate_intervals(
    tables: Tables,
    as_of: date,
    months: int = 12,
    num_resamples: int = 500,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each hospital's readmission rate with a bootstrap standard error and 95% confidence interval.

    Resampling is done by patient because a patient's stays are not independent. The Poisson bootstrap
    gives each patient a Poisson(1) weight. Patients with the same stay and readmission counts are
    interchangeable, so a group of m such patients gets a single Poisson(m) weight. This makes the
    resampling cost independent of the number of patients.
    """
    patient_groups = (
        tables.recent_stays(as_of, months)
        .where(col("patient_id").isNotNull())
        .groupBy("hospital_id", "patient_id")
        .agg(
            count("*").alias("stays"),
            count_set("readmission_within_30days").alias("readmissions"),
        )
        .groupBy("hospital_id", "stays", "readmissions")
        .agg(count("*").alias("patients"))
        .join(hospital_ids(tables), "hospital_id")
    )
    group_seed = xxhash64(lit(seed), "hospital_id", "stays", "readmissions")
    # Resample 0 holds the observed data.
    weights = array_prepend(
        _sample_poisson(col("patients"), group_seed, num_resamples), col("patients")
    )
    weight = col("drawn")
    rates = (
        patient_groups.withColumn("draws", weights)
        .select(
            "hospital_id",
            "stays",
            "readmissions",
            posexplode("draws").alias("resample", "drawn"),
        )
        .groupBy("hospital_id", "resample")
        .agg(
            F.sum(weight).alias("patients"),
            try_divide(
                100 * F.sum(weight * col("readmissions")), F.sum(weight * col("stays"))
            ).alias("rate"),
        )
    )
    is_observed = col("resample") == 0
    observed_rate = F.max(when(is_observed, col("rate")))
    resampled_rate = when(~is_observed, col("rate"))
    return rates.groupBy("hospital_id").agg(
        F.max(when(is_observed, col("patients"))).alias("num_patients"),
        observed_rate.alias("readmission_rate"),
        stddev_samp(resampled_rate).alias("std_error"),
        least(percentile(resampled_rate, 0.025), observed_rate).alias("lower_bound"),
        greatest(percentile(resampled_rate, 0.975), observed_rate).alias("upper_bound"),
    )


def _sample_poisson(mean: Column, seed: Column, num_samples: int) -> Column:
    """Return an array of `num_samples` Poisson samples, determined only by the row's `mean` and `seed`."""

    @pandas_udf("array<bigint>")
    def sample(means: pd.Series, seeds: pd.Series) -> pd.Series:
        generators = map(np.random.default_rng, seeds.to_numpy().view(np.uint64))
        return pd.Series(
            [
                generator.poisson(rate, num_samples)
                for generator, rate in zip(generators, means)
            ]
        )

    return sample(mean, seed)
