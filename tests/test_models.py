"""Validate models against NumPy reference solutions or by their accuracy on holdout data."""

import json
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    collect_by_key,
    connect_duckdb,
    get_sample_dir,
    create_tables,
    values,
)
from wardlens import Tables, open_tables
from wardlens.models import effects, forecast, predictions, queries, segments
from wardlens.models.training import classifier_metrics

STAY_FEATURES_SQL = """
    SELECT *, coalesce(icu_stay_flag = 1, false)::INT AS icu,
        (SELECT count(DISTINCT procedure_id) FROM patient_procedures WHERE admission_id = stay.admission_id)
            AS procedures,
        (SELECT count(DISTINCT medication_id) FROM patient_medications WHERE admission_id = stay.admission_id) AS drugs,
        (SELECT sum(total_charges) FROM billing WHERE admission_id = stay.admission_id) AS charges
    FROM admissions stay
"""
READMISSION_LABELS_SQL = """
    SELECT admission_id, EXISTS (
        FROM admissions back WHERE back.previous_admission_id = stay.admission_id
            AND back.admission_id <> stay.admission_id AND back.readmission_within_30days = 1
    )::INT
    FROM admissions stay
    WHERE discharge_date >= '2024-06-01' AND discharge_date < '2024-12-01' AND mortality_flag IS DISTINCT FROM 1
"""


@pytest.fixture
def sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample, awkward_folder):
    return sample if request.param == "sample" else awkward_folder


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def read_model_report(model_dir):
    (metrics_file,) = (model_dir / "metrics").glob("*.json")
    return json.loads(metrics_file.read_text())


def test_readmission_model(spark, sample, tmp_path):
    scored_pdf = queries.readmission_model(
        spark, sample, model_dir=str(tmp_path)
    ).toPandas()
    labels = connect_duckdb(sample).sql(READMISSION_LABELS_SQL).fetchall()
    assert sorted(zip(scored_pdf.admission_id, scored_pdf.readmitted)) == sorted(labels)
    auc = area_under_roc(scored_pdf.readmitted, scored_pdf.probability)
    assert auc > 0.68 and read_model_report(tmp_path)[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.001)
    assert (
        scored_pdf.probability.between(0, 1).all()
        and abs(scored_pdf.probability.mean() - scored_pdf.readmitted.mean()) < 0.02
    )


def test_unpaid_bill_model(spark, sample):
    scored_pdf = queries.unpaid_bill_model(spark, sample).toPandas()
    holdout_bills = connect_duckdb(sample).sql(
        "SELECT billing_id, (payment_status <> 'Paid')::INT FROM billing "
        "WHERE billing_date >= '2024-07-01' AND payment_status IN ('Paid', 'Partial', 'Pending', 'Outstanding')"
    )
    assert sorted(zip(scored_pdf.billing_id, scored_pdf.unpaid)) == sorted(
        holdout_bills.fetchall()
    )
    assert area_under_roc(scored_pdf.unpaid, scored_pdf.probability) > 0.66
    assert abs(scored_pdf.probability.mean() - scored_pdf.unpaid.mean()) < 0.03


def test_unpaid_bill_model_does_not_leak_holdout_labels(
    strained, awkward_folder, tmp_path
):
    source = open_tables(strained, awkward_folder)
    split_date = date(2024, 7, 1)
    status = when(col("billing_date") >= split_date, "Pending").otherwise(
        col("payment_status")
    )
    relabeled = {name: source[name] for name in source} | {
        "billing": source.billing.withColumn("payment_status", status)
    }
    original_scores, relabeled_scores = (
        collect_by_key(
            predictions.unpaid_bill_model(
                tables, split_date, str(tmp_path / name)
            ).rows,
            "billing_id",
            "probability",
        )
        for name, tables in (("first", source), ("second", Tables.of(relabeled)))
    )
    assert original_scores == pytest.approx(
        {billing_id: relabeled_scores[billing_id] for billing_id in original_scores},
        abs=1e-6,
    )


@pytest.mark.parametrize(
    ("past_statuses", "expected"),
    [([], 0.0), (["Paid"], 0.0), (["Pending", "Partial"], 1.0)],
)
def test_classifier_predicts_label_mean_with_fewer_than_two_classes(
    spark, tmp_path, past_statuses, expected
):
    bills = [
        {"billing_date": "2024-01-01", "payment_status": status}
        for status in past_statuses
    ]
    tables = create_tables(
        spark,
        billing=[*bills, {"billing_date": "2024-08-01", "payment_status": "Paid"}],
    )
    result = predictions.unpaid_bill_model(tables, date(2024, 7, 1), str(tmp_path))
    assert (
        values(result.rows, "probability") == [expected]
        and result.metrics["area_under_roc"] is None
    )


def test_length_of_stay_model(spark, sample, tmp_path):
    scored_pdf = queries.length_of_stay_model(
        spark, sample, model_dir=str(tmp_path)
    ).toPandas()
    holdout_count, train_median = (
        connect_duckdb(sample)
        .sql(
            "SELECT count(*) FILTER (admission_date >= '2024-07-01'), "
            "median(length_of_stay_days) FILTER (admission_date < '2024-07-01') FROM admissions"
        )
        .fetchall()[0]
    )
    mae = (scored_pdf.length_of_stay_days - scored_pdf.predicted_days).abs().mean()
    baseline_mae = (scored_pdf.length_of_stay_days - train_median).abs().mean()
    assert (
        len(scored_pdf) == holdout_count
        and scored_pdf.predicted_days.between(1, 100).all()
        and mae < 0.8 * baseline_mae
    )
    assert read_model_report(tmp_path) == pytest.approx(
        {"mean_absolute_error": mae, "median_baseline_error": baseline_mae}
    )


def test_length_of_stay_defaults_to_one_day_without_training_data(spark, tmp_path):
    tables = create_tables(
        spark, admissions=[{"admission_date": "2024-08-01"}, {"length_of_stay_days": 9}]
    )
    assert values(
        predictions.length_of_stay_model(tables, date(2024, 7, 1), str(tmp_path)).rows
    ) == [("A1", None, 1.0)]


def test_base_value_and_feature_contributions_sum_to_log_odds(spark, folder, tmp_path):
    result_pdf = queries.readmission_model_explanations(
        spark, folder, model_dir=str(tmp_path)
    ).toPandas()
    labels = dict(connect_duckdb(folder).sql(READMISSION_LABELS_SQL).fetchall())
    contributions = result_pdf.filter(like="from_")
    assert (
        sorted(result_pdf.admission_id) == sorted(labels)
        and result_pdf.base_value.nunique() == 1
    )
    assert np.allclose(
        result_pdf.base_value + contributions.sum(axis=1, skipna=False),
        result_pdf.log_odds,
        rtol=0,
        atol=1e-9,
    )
    assert read_model_report(tmp_path) == pytest.approx(
        contributions.abs().mean().to_dict()
    )
    assert (
        len(result_pdf) < 2000
        or area_under_roc(result_pdf.admission_id.map(labels), result_pdf.log_odds)
        > 0.65
    )


def test_odds_ratios_match_maximum_likelihood_fit(spark, folder):
    stays = connect_duckdb(folder).sql(
        "SELECT readmission_within_30days, 1, patient_age_at_admission, length_of_stay_days, icu, procedures, drugs "
        f"FROM ({STAY_FEATURES_SQL}) WHERE readmission_within_30days IN (0, 1)"
    )
    data = stays.df().dropna().to_numpy(float)
    y = data[:, 0]
    x = data[:, 1:]
    coefficients = np.zeros(6)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ coefficients))
        coefficients += np.linalg.solve(
            x.T * (probs * (1 - probs)) @ x, x.T @ (y - probs)
        )

    result_pdf = queries.readmission_odds_ratios(spark, folder).toPandas()
    assert np.allclose(
        result_pdf.odds_ratio, np.exp(coefficients), rtol=1e-9, atol=0
    ) and set(result_pdf.num_stays) == {len(y)}


def create_training_tables(spark, label_fn):
    """Create 40 stays with varied predictors; `label_fn` maps each stay number to its readmission flag and charges."""
    stays = [
        {
            "patient_age_at_admission": 20 + n,
            "length_of_stay_days": n * n % 7,
            "icu_stay_flag": int(n % 5 == 0),
        }
        | {"readmission_within_30days": label_fn(n), "icu_days": n % 3}
        for n in range(1, 41)
    ]
    return create_tables(
        spark,
        admissions=stays,
        billing=[
            {"admission_id": f"A{n}", "total_charges": label_fn(n)}
            for n in range(1, 41)
        ],
        patient_procedures=[
            {"admission_id": f"A{n}", "procedure_id": "X"} for n in range(1, 41, 3)
        ],
        patient_medications=[
            {"admission_id": f"A{n}", "medication_id": "X"} for n in range(1, 41, 7)
        ],
    )


@pytest.mark.parametrize(
    ("outcome", "has_fit"),
    [
        pytest.param(lambda n: n % 2, True, id="mixed"),
        pytest.param(lambda n: 0, False, id="one outcome"),
        pytest.param(lambda n: int(n > 20), False, id="age separates"),
        pytest.param(
            lambda n: int(n % 5 == 0) or n % 2, False, id="all ICU stays return"
        ),
    ],
)
def test_odds_ratios_are_null_without_finite_fit(spark, outcome, has_fit):
    odds_ratios = values(
        effects.readmission_odds_ratios(create_training_tables(spark, outcome)),
        "odds_ratio",
    )
    assert [ratio is not None for ratio in odds_ratios] == [has_fit] * 6


def test_charge_drivers_match_least_squares_fit(spark, folder):
    stays = connect_duckdb(folder).sql(
        f"SELECT charges, 1, length_of_stay_days, icu, coalesce(icu_days, 0), procedures FROM ({STAY_FEATURES_SQL})"
    )
    data = stays.df().dropna().to_numpy(float)
    coefficients, (rss,), *_ = np.linalg.lstsq(data[:, 1:], data[:, 0])

    result_pdf = queries.charge_drivers(spark, folder).toPandas()
    assert np.allclose(result_pdf.coefficient, coefficients, rtol=1e-9) and set(
        result_pdf.num_stays
    ) == {len(data)}
    assert np.allclose(
        result_pdf.r_squared, 1 - rss / (len(data) * data[:, 0].var()), rtol=1e-9
    )


def test_charge_drivers_with_constant_target_or_features(spark):
    constant_charges_df = effects.charge_drivers(
        create_training_tables(spark, lambda n: 7)
    )
    assert (
        values(constant_charges_df, "coefficient", "r_squared")
        == [(7.0, None)] + [(0.0, None)] * 4
    )

    stays = [{"length_of_stay_days": days} for days in range(1, 9)]
    bills = [{"admission_id": f"A{n}", "total_charges": n * n} for n in range(1, 9)]
    no_icu_df = effects.charge_drivers(
        create_tables(spark, admissions=stays, billing=bills)
    )
    assert values(no_icu_df, "coefficient", "num_stays") == [(None, 8)] * 5


def test_patient_segments_have_low_within_cluster_variance(spark, sample, tmp_path):
    segments_pdf = queries.patient_segments(
        spark, sample, model_dir=str(tmp_path)
    ).toPandas()
    usage = connect_duckdb(sample).sql("""
        SELECT patient_id, count(*), count(*) FILTER (readmission_within_30days = 1),
            count(*) FILTER (icu_stay_flag = 1), sum(greatest(length_of_stay_days, 0))
        FROM admissions JOIN patients USING (patient_id) WHERE admission_date >= '2022-12-31' GROUP BY 1
        """)
    assert sorted(
        segments_pdf.drop(columns="segment").itertuples(index=False, name=None)
    ) == sorted(usage.fetchall())

    log_features = np.log1p(segments_pdf[list(segments.USAGE_FEATURES)])
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    sq_distances = (
        (
            scaled.to_numpy()[:, None]
            - scaled.groupby(segments_pdf.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert sorted(set(segments_pdf.segment)) == [1, 2, 3, 4, 5]
    assert (sq_distances.argmin(axis=1) + 1 == segments_pdf.segment).mean() > 0.99
    assert (
        sq_distances[segments_pdf.index, segments_pdf.segment - 1].sum()
        < 0.33 * (scaled**2).to_numpy().sum()
    )
    segment_sizes = collect_by_key(
        spark.read.parquet(str(tmp_path / "profiles")), "segment", "num_patients"
    )
    assert segment_sizes == segments_pdf.segment.value_counts().to_dict()


def test_fewer_points_than_segments(spark, tmp_path):
    stays = [
        {"patient_id": patient_id, "admission_date": "2024-01-01"}
        for patient_id in ("P1", "P2", "P3", "P3")
    ]
    tables = create_tables(spark, admissions=stays, patients=[{}] * 3)
    segments_df = segments.patient_segments(tables, date(2024, 12, 31), str(tmp_path))
    assert collect_by_key(segments_df, "patient_id", "segment") == {
        "P1": 1,
        "P2": 1,
        "P3": 2,
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, scale, tmp_path):
    result_pdf = queries.admission_forecast(
        spark, get_sample_dir(scale), model_dir=str(tmp_path)
    ).toPandas()
    daily_counts_sql = "SELECT (hospital_id, admission_date::DATE), count(*) FROM admissions GROUP BY 1"
    counts = dict(
        connect_duckdb(get_sample_dir(scale)).sql(daily_counts_sql).fetchall()
    )
    last_week = {
        day.weekday(): day
        for day in (date(2024, 11, 27) + timedelta(days=n) for n in range(7))
    }
    keys = list(zip(result_pdf.hospital_id, result_pdf.day))
    naive_forecast = [
        counts.get((hospital_id, last_week[day.weekday()]), 0)
        for hospital_id, day in keys
    ]
    rmse, baseline_rmse = (
        np.sqrt(((result_pdf.actual_admissions - y_pred) ** 2).mean())
        for y_pred in (result_pdf.forecast, naive_forecast)
    )

    assert len(set(keys)) == len(result_pdf) == 80 * 28
    assert list(result_pdf.actual_admissions) == [counts.get(key, 0) for key in keys]
    assert (
        result_pdf.forecast.min() == 0
        and result_pdf.forecast.sum()
        == pytest.approx(result_pdf.actual_admissions.sum(), rel=0.15)
    )
    assert rmse < 0.85 * baseline_rmse
    assert read_model_report(tmp_path) == pytest.approx(
        {"root_mean_squared_error": rmse, "repeated_week_error": baseline_rmse}
    )


@pytest.mark.parametrize(
    "history", [["2024-12-03"], ["2024-12-01", "2024-12-03"], ["1990-01-01"], []]
)
def test_forecast_with_sparse_history(spark, tmp_path, history):
    stays = [{"hospital_id": "H1", "admission_date": day} for day in history]
    stays += [
        {"hospital_id": hospital_id, "admission_date": "2024-12-04"}
        for hospital_id in ("H1", "H2")
    ] * 50
    tables = create_tables(spark, hospitals=[{}, {}], admissions=stays)
    result_pdf = forecast.admission_forecast(
        tables, date(2024, 12, 4), date(2024, 12, 31), str(tmp_path)
    ).rows.toPandas()
    assert len(result_pdf) == 56 and result_pdf.forecast.between(0, 2).all()
    assert not result_pdf.forecast[result_pdf.hospital_id == "H2"].any()


@pytest.mark.parametrize(
    "name",
    [
        "readmission_model",
        "readmission_model_explanations",
        "patient_segments",
        "admission_forecast",
    ],
)
def test_models_on_empty_tables(spark, empty_folder, name):
    assert getattr(queries, name)(spark, empty_folder).isEmpty()


def test_forecast_fits_every_day_of_long_closure():
    daily_totals = np.full(887, 40.0)
    daily_totals[600:675] = 0
    fitted, predicted = forecast.fit_network_pattern(daily_totals, 28)
    assert len(fitted) == 887 and fitted[610:675].max() < 2
    assert predicted == pytest.approx(np.full(28, 40.0), rel=0.1)


def test_roc_auc_distinguishes_nearly_equal_probabilities(either):
    scored_df = either.range(200).selectExpr(
        "0.5 + id * 1e-8 AS probability", "int(id >= 150 OR id = 0) AS outcome"
    )
    assert classifier_metrics(scored_df, "outcome")["area_under_roc"] == pytest.approx(
        50 / 51
    )
