"""Check that models recover known patterns from synthetic data containing edge cases."""

from datetime import date, timedelta
from random import Random

import pytest

from tests.support import collect_by_key, write_tables
from wardlens.models import queries
from wardlens.models.predictions import with_readmission_predictors
from wardlens.models.training import predict
from wardlens.sources.tables import open_tables

LAST_DAY = date(2024, 12, 31)
BASELINE_LOS_DAYS = {"C1": 2, "C2": 9}

# Stays in the holdout period with null features or values not seen in training.
EDGE_CASE_STAYS = [
    {"admission_id": "blank"},
    {
        "admission_id": "unseen",
        "patient_id": "P404",
        "primary_diagnosis_id": "C404",
        "admission_type": "?",
    },
    {
        "admission_id": "absurd",
        "patient_age_at_admission": 2_000_000_000,
        "length_of_stay_days": -5,
    },
]


@pytest.fixture(scope="module")
def stays():
    """Generate stays where age drives readmission, diagnosis sets LOS and P2 never pays. About 10% of ages are null."""
    rng, rows = Random(1), []
    for i in range(660):
        day = str(date(2024, 1, 1) + timedelta(days=i // 2))
        diagnosis = rng.choice(list(BASELINE_LOS_DAYS))
        rows.append(
            {
                "admission_id": f"A{i}",
                "patient_id": rng.choice(["P1", "P2"]),
                "admission_date": day,
                "discharge_date": day,
                "primary_diagnosis_id": diagnosis,
                "length_of_stay_days": BASELINE_LOS_DAYS[diagnosis],
                "patient_age_at_admission": rng.choices([30, 80, None], [9, 9, 2])[0],
            }
        )
    return rows + [
        {"admission_date": "2024-08-01", "discharge_date": "2024-08-01"} | stay
        for stay in EDGE_CASE_STAYS
    ]


@pytest.fixture(scope="module")
def folder(stays, tmp_path_factory):
    readmissions = [
        {
            "admission_id": f"R{i}",
            "previous_admission_id": stay["admission_id"],
            "readmission_within_30days": 1,
        }
        for i, stay in enumerate(stays)
        if stay.get("patient_age_at_admission") == 80
    ]
    bills = [
        {
            "billing_id": stay["admission_id"],
            "admission_id": stay["admission_id"],
            "billing_date": stay["discharge_date"],
            "total_charges": 0,
            "payment_status": "Pending" if stay.get("patient_id") == "P2" else "Paid",
        }
        for stay in stays
    ]
    patients = [{"insurance_provider": "Prompt"}, {"insurance_provider": None}]
    output_dir = tmp_path_factory.mktemp("planted")
    return write_tables(
        output_dir, admissions=stays + readmissions, billing=bills, patients=patients
    )


def get_holdout_predictions(stays, split_date, predictions):
    """Return (stay, prediction) pairs, asserting that the predictions cover exactly the holdout stays."""
    holdout_stays = [stay for stay in stays if stay["admission_date"] >= split_date]
    assert predictions.keys() == {stay["admission_id"] for stay in holdout_stays}
    return [(stay, predictions[stay["admission_id"]]) for stay in holdout_stays]


def test_readmission_model_learns_age_effect(spark, folder, stays):
    predictions = collect_by_key(
        queries.readmission_model(spark, folder), "admission_id", "probability"
    )
    for stay, probability in get_holdout_predictions(stays, "2024-06-01", predictions):
        low, high = {30: (0, 0.1), 80: (0.85, 1)}.get(
            stay.get("patient_age_at_admission"), (0, 1)
        )
        assert low <= probability <= high


def test_recent_discharges_are_scored_and_saved_model_is_reusable(
    spark, folder, stays, tmp_path
):
    recent_df = queries.recent_discharge_risk(
        spark, folder, date(2024, 8, 31), str(tmp_path)
    )
    predictions = collect_by_key(recent_df, "admission_id", "probability")
    discharged_stays = [
        stay for stay in stays if stay["discharge_date"] <= "2024-08-31"
    ]
    for stay, probability in get_holdout_predictions(
        discharged_stays, "2024-08-01", predictions
    ):
        assert (probability > 0.5) == (
            (stay.get("patient_age_at_admission") or 0) >= 80
        )

    tables = open_tables(spark, folder)
    all_scored_df = predict(
        with_readmission_predictors(tables.admissions, tables), str(tmp_path), "risk"
    )
    assert (
        predictions.items()
        <= collect_by_key(all_scored_df, "admission_id", "risk").items()
    )


def test_explanations_attribute_risk_to_age_not_constant_features(spark, folder, stays):
    explanations_df = queries.readmission_model_explanations(spark, folder)
    contributions = collect_by_key(
        explanations_df, "admission_id", "from_age", "from_icu", "from_procedures"
    )
    for stay, (age_contribution, *constant_contributions) in get_holdout_predictions(
        stays, "2024-06-01", contributions
    ):
        age = stay.get("patient_age_at_admission")
        assert constant_contributions == [0, 0]
        assert (
            age_contribution == 0
            if age is None
            else (age_contribution > 2 if age >= 80 else age_contribution < -2)
        )


def test_length_of_stay_model_learns_diagnosis_effect(spark, folder, stays):
    predictions = collect_by_key(
        queries.length_of_stay_model(spark, folder), "admission_id", "predicted_days"
    )
    for stay, predicted_days in get_holdout_predictions(
        stays, "2024-07-01", predictions
    ):
        assert 1 <= predicted_days <= 9
        assert predicted_days == pytest.approx(
            BASELINE_LOS_DAYS.get(stay.get("primary_diagnosis_id"), predicted_days),
            rel=0.05,
        )


def test_unpaid_bill_model_learns_insurer_effect(spark, folder, stays):
    predictions = collect_by_key(
        queries.unpaid_bill_model(spark, folder), "billing_id", "probability"
    )
    for stay, probability in get_holdout_predictions(stays, "2024-07-01", predictions):
        low, high = {"P1": (0, 0.1), "P2": (0.9, 1)}.get(stay.get("patient_id"), (0, 1))
        assert low <= probability <= high


def test_patient_segments_recover_five_synthetic_clusters(spark, tmp_path):
    profiles = [
        (1, 0, 0, None),
        (1, 0, 1, 20),
        (1, 0, 0, 300),
        (9, 1, 0, 2),
        (9, 1, 1, 300),
    ]
    stays = [
        {
            "patient_id": f"P{10 * cluster + member + 1}",
            "admission_date": "2024-01-01",
            "icu_stay_flag": icu,
        }
        | {
            "readmission_within_30days": readmitted,
            "length_of_stay_days": days and days + days * member // 20,
        }
        for cluster, (n_stays, readmitted, icu, days) in enumerate(profiles)
        for member in range(10)
        for _ in range(n_stays)
    ]
    folder = write_tables(
        tmp_path,
        admissions=[*stays, {"admission_date": "2024-01-01"}],
        patients=[{}] * 51,
    )
    segment_by_patient = collect_by_key(
        queries.patient_segments(spark, folder), "patient_id", "segment"
    )
    cluster_segments = [
        {segment_by_patient[f"P{10 * cluster + member + 1}"] for member in range(10)}
        for cluster in range(5)
    ]
    assert len(segment_by_patient) == 50 and sorted(map(sorted, cluster_segments)) == [
        [1],
        [2],
        [3],
        [4],
        [5],
    ]


@pytest.mark.parametrize("mistyped", ["1924-05-01", "1024-05-01"])
def test_forecast_learns_weekly_seasonality_and_closure_despite_mistyped_year(
    spark, tmp_path, mistyped
):
    days = [LAST_DAY - timedelta(days=offset) for offset in range(800)]
    stays = [
        ("H1", str(day)) for day in days for _ in range(12 if day.weekday() < 5 else 4)
    ]
    stays += [("H2", str(day)) for day in days[500:]] + [
        ("H1", mistyped),
        ("H1", None),
        ("H404", "2024-12-03"),
    ]
    admissions = [
        {"hospital_id": hospital_id, "admission_date": day}
        for hospital_id, day in stays
    ]
    folder = write_tables(tmp_path, admissions=admissions, hospitals=[{}] * 3)
    for row in queries.admission_forecast(spark, folder).collect():
        assert row.forecast == pytest.approx(row.actual_admissions, rel=0.05, abs=0.05)
