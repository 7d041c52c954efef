"""Hand-computed test cases for the reports' less obvious business rules and sort order."""

from datetime import date, timedelta

import pytest

from tests.support import collect_by_key, create_tables, values
from wardlens.reports import capacity, journeys, length_of_stay, patients, trends
from wardlens.reports.features import admission_features

AS_OF = date(2024, 12, 31)


def create_single_hospital_tables(spark, stays, **table_overrides):
    """Create tables with one hospital, department and diagnosis, which each stay references by default."""
    defaults = {
        "patient_id": "P1",
        "hospital_id": "H1",
        "department_id": "D1",
        "primary_diagnosis_id": "C1",
    }
    dimensions = {
        "hospitals": [{"hospital_name": "General", "total_beds": 10}],
        "departments": [
            {"hospital_id": "H1", "department_name": "Surgery", "total_beds": 1}
        ],
        "medical_conditions": [{"condition_name": "Fever", "category": "General"}],
    }
    admissions = [defaults | {"admission_date": "2024-05-03"} | stay for stay in stays]
    return create_tables(spark, admissions=admissions, **dimensions | table_overrides)


def test_lookback_window_starts_at_month_end_and_has_no_upper_bound(spark):
    days = ["2024-02-28 23:59:59", "2024-02-29", "2025-03-05"]
    tables = create_single_hospital_tables(
        spark, [{"admission_date": day} for day in days]
    )
    report_df = trends.daily_admission_trends(tables, date(2025, 2, 28), months=12)
    assert values(report_df, "admission_date") == [date(2025, 3, 5), date(2024, 2, 29)]


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([1, 2, 4, 10], (4, 4.25, 4.03, 3.0, 1.75, 5.5, 11.13, -3.88)),
        ([3, None], (2, 3.0, 0.0, 3.0, 3.0, 3.0, 3.0, 3.0)),
        ([None], (1, None, None, None, None, None, None, None)),
    ],
)
def test_length_of_stay_distribution(spark, lengths, expected):
    tables = create_single_hospital_tables(
        spark, [{"length_of_stay_days": days} for days in lengths]
    )
    assert values(length_of_stay.los_analysis(tables, AS_OF)) == [("Fever", *expected)]


def test_month_and_weekday_names_are_padded(spark):
    report_df = trends.seasonal_patterns(
        create_single_hospital_tables(spark, [{}]), AS_OF
    )
    assert values(report_df, "month_name", "day_of_week") == [
        ("May      ", "Friday   ")
    ]


def test_prior_year_lags_by_rows_not_calendar_days(spark):
    days = [date(2023, 6, 1) + timedelta(offset) for offset in [0, 0, *range(2, 367)]]
    report_df = trends.daily_admission_trends(
        create_single_hospital_tables(
            spark, [{"admission_date": str(day)} for day in days]
        ),
        AS_OF,
    )
    assert values(report_df, "admissions_prior_year") == [2] + [None] * 365


@pytest.mark.parametrize(
    ("history_fanout", "expected"), [(True, (113, 600.0)), (False, (63, 200.0))]
)
def test_history_join_fanout_inflates_published_risk_score(
    spark, history_fanout, expected
):
    tables = create_single_hospital_tables(
        spark,
        [
            {"length_of_stay_days": 4, "readmission_within_30days": 1},
            {"length_of_stay_days": 4, "icu_stay_flag": 1},
        ],
        patients=[{"first_name": "Ann", "date_of_birth": "1954-06-01"}],
        billing=[
            {"admission_id": admission_id, "total_charges": 100}
            for admission_id in ("A1", "A2")
        ],
        patient_medical_history=[
            {"patient_id": "P1", "condition_id": f"C{i}"} for i in range(3)
        ],
    )
    report_df = patients.high_risk_patients(
        tables, AS_OF, history_fanout=history_fanout
    )
    assert values(report_df, "patient_name", "risk_score", "lifetime_costs") == [
        ("Ann ", *expected)
    ]


def test_abnormal_labs_count_distinct_results(spark):
    flags = {"L1": "Normal", "L2": "High", "L3": None, "L4": "Normal "}
    lab_results = [
        {"admission_id": "A1", "lab_result_id": result_id, "abnormal_flag": flag}
        for result_id, flag in flags.items()
    ]
    assert values(
        admission_features(
            create_single_hospital_tables(spark, [{}], lab_results=lab_results * 2)
        ),
        "abnormal_labs",
    ) == [2]


def test_patient_journey_depths_and_exclusion_reasons(spark):
    previous_ids = [
        None,
        *(f"A{i}" for i in range(1, 12)),
        "A1",
        "A99",
        "A16",
        "A15",
        "A1",
        "A17",
    ]
    stays = [{"previous_admission_id": previous_id} for previous_id in previous_ids]
    stays[16]["primary_diagnosis_id"] = "C99"
    tables = create_single_hospital_tables(spark, stays)

    depths = collect_by_key(
        journeys.patient_journey(tables), "admission_id", "admission_number"
    )
    assert depths == {f"A{i}": i for i in range(1, 11)} | {"A13": 2}
    assert collect_by_key(
        journeys.journey_exclusions(tables), "admission_id", "reason"
    ) == {
        "A11": "too_deep",
        "A12": "too_deep",
        "A14": "missing_parent",
        "A15": "cycle",
        "A16": "cycle",
        "A17": "unknown_diagnosis",
        "A18": "unknown_diagnosis",
    }


def test_peak_occupancy_counts_overlapping_but_not_adjacent_stays(spark):
    intervals = [
        ("2023-12-30", "2024-01-02"),
        ("2024-01-02", "2024-01-03"),
        ("2024-01-02 18:00", None),
    ]
    tables = create_single_hospital_tables(
        spark,
        [{"admission_date": start, "discharge_date": end} for start, end in intervals],
    )
    peak = capacity.department_peak_occupancy(tables, date(2024, 1, 1), AS_OF).first()
    assert (peak.peak_patients, str(peak.peak_at), peak.hours_over_capacity) == (
        2,
        "2024-01-02 18:00:00",
        6.0,
    )


# Sort columns for each report; a "-" prefix means descending. Nulls sort as the largest value.
REPORT_SORT_KEYS = {
    "v_department_performance": ["-total_admissions"],
    "v_readmission_by_diagnosis": ["-readmission_rate"],
    "v_patient_journey": ["patient_id", "admission_number"],
    "v_readmission_risk_factors": ["-readmission_rate"],
    "v_monthly_revenue": ["-year_month", "-total_revenue"],
    "v_payment_metrics": ["hospital_name", "-outstanding_amount"],
    "v_los_analysis": ["-total_cases"],
    "v_icu_metrics": ["-total_icu_admissions"],
    "v_daily_admission_trends": ["-admission_date"],
    "v_seasonal_patterns": ["month_num", "-admission_count"],
    "v_high_risk_patients": ["-risk_score"],
    "v_capacity_metrics": ["-occupancy_rate"],
    "diagnoses_all_time": ["-readmission_rate"],
    "revenue_all_time": ["-year_month"],
}
