"""Unpenalised regressions that estimate each factor's effect while controlling for the others.

The predictors are small integers, so stays are first aggregated by predictor values. A weighted fit on
the groups equals a fit on the individual stays, and the number of groups barely grows with the data.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, greatest, lit, when

from wardlens.functions.clinical import is_set
from wardlens.reports.features import with_treatment_counts
from wardlens.reports.totals import with_bill_totals
from wardlens.sources.literals import create_literal_df
from wardlens.sources.scratch import checkpoint
from wardlens.sources.tables import Tables

# Newton iteration counts after which a fit that has not converged is checked for separation.
_SEPARATION_CHECK_STEPS = (25, 100)


class _Moments(NamedTuple):
    """Exact sufficient statistics for regressing y on an intercept and predictors X: X'X, X'y and y'y."""

    gram: list[list[Fraction]]
    with_outcome: list[Fraction]
    outcome_squares: Fraction

    @property
    def stays(self) -> int:
        return int(self.gram[0][0])


def readmission_odds_ratios(tables: Tables) -> DataFrame:
    """Estimate the 30-day readmission odds ratio per unit of each risk factor; null without a unique finite fit."""
    predictors = {
        "age": col("patient_age_at_admission"),
        "length_of_stay": col("length_of_stay_days"),
        "icu": is_set("icu_stay_flag"),
        "procedures": col("num_procedures"),
        "medications": col("num_medications"),
    }
    stays = tables.admissions.where(col("readmission_within_30days").isin(0, 1)).dropna(
        subset=["patient_age_at_admission", "length_of_stay_days"]
    )
    stays_with_counts = with_treatment_counts(
        stays, tables, "num_procedures", "num_medications"
    )
    grouped_stays = checkpoint(
        _aggregate_by_predictors(
            stays_with_counts, predictors, col("readmission_within_30days")
        )
    )

    moments, odds_ratios = _compute_moments(grouped_stays, list(predictors)), [None] * (
        len(predictors) + 1
    )
    if (
        _solve_normal_equations(moments) is not None
        and 0 < moments.with_outcome[0] < moments.stays
    ):
        if (coefficients := _fit_logistic(grouped_stays, list(predictors))) is not None:
            odds_ratios = [math.exp(coefficient) for coefficient in coefficients]

    rows = [
        (term, ratio, moments.stays)
        for term, ratio in zip(["intercept", *predictors], odds_ratios)
    ]
    return create_literal_df(
        grouped_stays.sparkSession,
        rows,
        "term string, odds_ratio double, num_stays bigint",
    )


def charge_drivers(tables: Tables) -> DataFrame:
    """Estimate the marginal charge of a bed day, an ICU stay, an ICU day and a procedure by least squares.

    The exact moments are computed in one pass. The five normal equations are solved in rational arithmetic,
    so singularity is detected without a tolerance. The estimates are null if the fit is not unique.
    """
    predictors = {
        "length_of_stay": col("length_of_stay_days"),
        "icu": is_set("icu_stay_flag"),
        "icu_days": coalesce("icu_days", lit(0)),
        "procedures": col("num_procedures"),
    }
    stays = with_bill_totals(tables.admissions, tables.billing, "inner").dropna(
        subset=["length_of_stay_days", "total_charges"]
    )
    grouped_stays = _aggregate_by_predictors(
        with_treatment_counts(stays, tables, "num_procedures"),
        predictors,
        col("total_charges"),
    )
    moments = _compute_moments(grouped_stays, list(predictors))

    coefficients, r_squared = [None] * (len(predictors) + 1), None
    if (solution := _solve_normal_equations(moments)) is not None:
        coefficients = [float(value) for value in solution]
        ss_residual = moments.outcome_squares - sum(
            b * xy for b, xy in zip(solution, moments.with_outcome)
        )
        ss_total = (
            moments.outcome_squares - moments.with_outcome[0] ** 2 / moments.stays
        )
        r_squared = float(1 - ss_residual / ss_total) if ss_total else None

    rows = [
        (term, value, moments.stays, r_squared)
        for term, value in zip(["intercept", *predictors], coefficients)
    ]
    return create_literal_df(
        grouped_stays.sparkSession,
        rows,
        "term string, coefficient double, num_stays bigint, r_squared double",
    )


def _aggregate_by_predictors(
    stays: DataFrame, predictors: dict[str, Column], outcome: Column
) -> DataFrame:
    return stays.groupBy(
        *(value.cast("bigint").alias(name) for name, value in predictors.items())
    ).agg(
        count("*").alias("stays"),
        F.sum(outcome).alias("outcome"),
        F.sum(outcome * outcome).alias("outcome_squares"),
    )


def _fit_logistic(
    grouped_stays: DataFrame, predictors: Sequence[str]
) -> list[float] | None:
    """Return the fitted intercept and coefficients, or None if they diverge due to separation."""
    features = array_to_vector(array(*predictors).cast("array<double>")).alias(
        "features"
    )
    training = grouped_stays.select(
        features, "stays", (col("outcome") / col("stays")).alias("label")
    )

    def fit(max_iter: int) -> tuple[list[float], bool]:
        model = GeneralizedLinearRegression(
            family="binomial", weightCol="stays", maxIter=max_iter, tol=1e-8
        ).fit(training)
        return [
            model.intercept,
            *map(float, model.coefficients),
        ], model.summary.numIterations < max_iter

    for max_iter in _SEPARATION_CHECK_STEPS:
        coefficients, converged = fit(max_iter)
        if converged:
            return coefficients
        if _is_separating_direction(
            grouped_stays,
            predictors,
            [
                current - previous
                for current, previous in zip(coefficients, fit(max_iter - 1)[0])
            ],
        ):
            return None
    raise ArithmeticError(
        "the logistic regression neither settled nor showed that the outcomes are separated"
    )


def _is_separating_direction(
    grouped_stays: DataFrame, predictors: Sequence[str], direction: Sequence[float]
) -> bool:
    """Check for separation: moving the coefficients along `direction` lowers no stay's likelihood, so they diverge."""
    logit_delta = sum(
        (slope * col(name) for slope, name in zip(direction[1:], predictors)),
        lit(direction[0]),
    )
    violation = greatest(
        when(col("outcome") > 0, -logit_delta),
        when(col("outcome") < col("stays"), logit_delta),
    )
    max_violation, max_delta = grouped_stays.agg(
        F.max(violation), F.max(F.abs(logit_delta))
    ).first()
    return max_violation < 1e-6 * max_delta


def _compute_moments(grouped_stays: DataFrame, predictors: Sequence[str]) -> _Moments:
    x = [value.cast("decimal(19,0)") for value in (lit(1), *map(col, predictors))]
    indices = range(len(x))
    pairs = list(combinations_with_replacement(indices, 2))
    totals = grouped_stays.agg(
        *(F.sum(x[i] * x[j] * col("stays")) for i, j in pairs),
        *(F.sum(value * col("outcome")) for value in x),
        F.sum("outcome_squares"),
    ).first()
    exact_totals = [Fraction(total or 0) for total in totals]
    cross_products = dict(zip(pairs, exact_totals))
    gram = [[cross_products[min(i, j), max(i, j)] for j in indices] for i in indices]
    return _Moments(gram, exact_totals[len(pairs) : -1], exact_totals[-1])


def _solve_normal_equations(moments: _Moments) -> list[Fraction] | None:
    """Solve the normal equations by Gauss-Jordan elimination. Returns None if the predictors are collinear."""
    rows = [[*row, total] for row, total in zip(moments.gram, moments.with_outcome)]
    for index in range(len(rows)):
        # In a Gram matrix a zero on the diagonal means a zero column, so swapping rows would not help.
        if rows[index][index] == 0:
            return None
        pivot_row = [value / rows[index][index] for value in rows[index]]
        rows = [
            [
                value - row[index] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[index] = pivot_row
    return [row[-1] for row in rows]
