"""Four-week forecast of daily admissions per hospital."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    get,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
)

from wardlens.functions.columns import null_to_zero, sum_columns
from wardlens.functions.dates import start_of_day
from wardlens.models.training import ScoringResult, report_metrics
from wardlens.reports.trends import admissions_by_day
from wardlens.sources.scratch import checkpoint
from wardlens.sources.tables import Tables

WEEK_DAYS = 7
YEAR_DAYS = 365.25

# Half-lives of the recency weights, in days: long for patterns, which are stable, and short for a hospital's level.
PATTERN_HALF_LIFE = 730
LEVEL_HALF_LIFE = 90

# Shrinkage strength: the number of stays at which a hospital's weekday pattern has the same weight as the network's.
WEEKDAY_PRIOR_STAYS = 200

# Prior standard deviation of each kind of term, on the log-admissions scale. The resulting ridge penalties
# shrink a coefficient towards zero until there is enough history to support it.
_LEVEL_PRIOR_STD = 100.0
_WEEKDAY_PRIOR_STD = 0.5
_SEASON_PRIOR_STD = 0.15
_CLOSURE_PRIOR_STD = 5.0

_MAX_NEWTON_STEPS = 500


def admission_forecast(
    tables: Tables, first_day: date, last_day: date, model_dir: str
) -> ScoringResult:
    """Forecast each hospital's daily admissions for a period from all prior history, alongside the actual counts.

    Most hospitals have too few daily admissions to estimate seasonality on their own. Trend, seasonality
    and weekday effects are therefore fitted on the whole network, then scaled by each hospital's recent
    level and its own weekday effects, shrunk according to its volume. Days without stays are implicit
    zeros with no rows, so a stay with a mistyped year adds almost no overhead.
    """
    day_offset = col("ahead")
    daily_count = col("daily_admissions")
    weekday = pmod(day_offset, lit(WEEK_DAYS))
    history = checkpoint(
        tables.admissions.where(col("admission_date") < start_of_day(first_day))
        .groupBy(
            "hospital_id", datediff("admission_date", lit(first_day)).alias("ahead")
        )
        .agg(count("*").alias("daily_admissions"))
        .join(tables.hospitals, "hospital_id", "left_semi")
    )
    weekday_totals = history.groupBy("hospital_id", weekday.alias("weekday")).agg(
        F.sum(_recency_weight(day_offset, PATTERN_HALF_LIFE) * daily_count).alias(
            "seen"
        ),
        F.sum(_recency_weight(day_offset, LEVEL_HALF_LIFE) * daily_count).alias(
            "seen_lately"
        ),
        F.sum(when(day_offset >= -WEEK_DAYS, daily_count)).alias("last_week"),
    )
    hospital_totals = weekday_totals.groupBy("hospital_id").agg(
        F.sum("seen").alias("all_seen"), *sum_columns("seen_lately")
    )
    fitted, network_forecast = fit_network_pattern(
        _network_daily_totals(history), (last_day + timedelta(days=1) - first_day).days
    )
    scored = checkpoint(
        admissions_by_day(tables, first_day, last_day)
        .withColumn("ahead", datediff("day", lit(first_day)))
        .withColumn("weekday", weekday)
        .join(weekday_totals.drop("seen_lately"), ["hospital_id", "weekday"], "left")
        .join(hospital_totals, "hospital_id", "left")
        .withColumn(
            "forecast",
            null_to_zero(
                _hospital_scale(fitted)
                * get(lit(network_forecast.tolist()), day_offset)
            ),
        )
    )
    errors = scored.agg(
        sqrt(avg((col("forecast") - daily_count) ** 2)).alias(
            "root_mean_squared_error"
        ),
        sqrt(avg((null_to_zero("last_week") - daily_count) ** 2)).alias(
            "repeated_week_error"
        ),
    )
    forecasts = scored.select(
        "hospital_id", "day", daily_count.alias("actual_admissions"), "forecast"
    )
    return report_metrics(forecasts, errors.first().asDict(), model_dir)


def fit_network_pattern(
    totals: np.ndarray, horizon_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a Poisson regression to consecutive daily `totals` and return the fitted and forecast means.

    A closure indicator flags days with no stays in the preceding week. It absorbs closures and the empty years
    after a mistyped date, which would otherwise bias the trend. Its value on the first forecast day is carried forward.
    """
    if not totals.any():
        return totals, np.zeros(horizon_days)
    day_offsets = np.arange(-len(totals), horizon_days)
    years = day_offsets / YEAR_DAYS
    is_closed = np.append(
        False, np.convolve(totals, np.ones(WEEK_DAYS))[: len(totals)] == 0
    )
    terms, prior_stds = zip(
        (np.ones(len(day_offsets)), _LEVEL_PRIOR_STD),
        (is_closed.take(np.arange(len(day_offsets)), mode="clip"), _CLOSURE_PRIOR_STD),
        # The trend is nearly linear in recent years and saturates earlier, limiting the leverage of distant days.
        (10 * np.arctan(years / 10), _SEASON_PRIOR_STD),
        *(
            (basis_fn(2 * np.pi * harmonic * years), _SEASON_PRIOR_STD)
            for harmonic in (1, 2)
            for basis_fn in (np.sin, np.cos)
        ),
        *(
            (day_offsets % WEEK_DAYS == weekday, _WEEKDAY_PRIOR_STD)
            for weekday in range(WEEK_DAYS)
        ),
    )
    design = np.column_stack(terms)
    is_train = day_offsets < 0
    weights = _recency_weight(day_offsets[is_train], PATTERN_HALF_LIFE)
    means = np.exp(
        design
        @ _fit_poisson(
            design[: len(totals)], totals, weights, np.array(prior_stds) ** -2
        )
    )
    return means[is_train], means[~is_train]


def _network_daily_totals(history: DataFrame) -> np.ndarray:
    """Collect one network total per calendar day since the first stay. The size depends only on the date range."""
    daily_totals = (
        history.groupBy("ahead").agg(*sum_columns("daily_admissions")).toArrow()
    )
    return np.bincount(
        -1 - daily_totals["ahead"].to_numpy(),
        daily_totals["daily_admissions"].to_numpy(),
    )[::-1]


def _fit_poisson(
    design: np.ndarray, counts: np.ndarray, weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit a weighted, ridge-penalised Poisson regression using damped Newton steps.

    No step changes a mean by more than a factor of e. The first column of `design` must be the intercept.
    """
    coefficients = np.zeros(design.shape[1])
    coefficients[0] = np.log(counts[counts > 0].mean())
    for _ in range(_MAX_NEWTON_STEPS):
        weighted_means = weights * np.exp(design @ coefficients)
        gradient = (
            design.T @ (weights * counts - weighted_means) - penalties * coefficients
        )
        step = np.linalg.solve(
            (design.T * weighted_means) @ design + np.diag(penalties), gradient
        )
        max_delta = np.abs(design @ step).max()
        coefficients += step / max(1.0, max_delta)
        if max_delta < 1e-5:
            return coefficients
    raise ArithmeticError("the network's pattern did not converge")


def _hospital_scale(fitted: np.ndarray) -> Column:
    """Return the scale factor for each row's hospital and weekday, relative to the network's `fitted` means."""
    day_offsets = np.arange(-len(fitted), 0)
    network_by_weekday = np.bincount(
        day_offsets % WEEK_DAYS,
        _recency_weight(day_offsets, PATTERN_HALF_LIFE) * fitted,
        WEEK_DAYS,
    )
    network_level = lit(float(_recency_weight(day_offsets, LEVEL_HALF_LIFE) @ fitted))
    weekday_share = try_divide(
        get(lit(network_by_weekday.tolist()), "weekday"),
        lit(float(network_by_weekday.sum())),
    )
    expected = weekday_share * col("all_seen")
    weekday_factor = (null_to_zero("seen") + WEEKDAY_PRIOR_STAYS) / (
        expected + WEEKDAY_PRIOR_STAYS
    )
    return try_divide("seen_lately", network_level) * weekday_factor


def _recency_weight(
    day_offset: Column | np.ndarray, half_life: int
) -> Column | np.ndarray:
    return 2.0 ** (day_offset / half_life)
