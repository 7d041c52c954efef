"""Report tests on four synthetic stays, with hand-calculated expected values."""

from datetime import datetime

import pytest

from tests.support import values, write_tables
from wardlens.audits.queries import overlapping_stays
from wardlens.reports import queries


def rows(columns, *records):
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    stays = rows(
        "patient_id hospital_id department_id admission_date discharge_date length_of_stay_days "
        "icu_stay_flag icu_days readmission_within_30days mortality_flag previous_admission_id",
        ("P1", "H1", "D1", "2024-03-01", "2024-03-03", 2, 1, 1, 0, 0, None),
        ("P1", "H1", "D1", "2024-03-03", "2024-03-07", 4, 1, 4, 1, 0, "A1"),
        ("P1", "H2", "D2", "2024-03-06", "2024-03-12", 6, 1, 2, 1, 1, "A2"),
        ("P2", "H1", "D1", "2024-05-01", "2024-05-09", 8, 0, 0, 0, 0, None),
    )
    bills = rows(
        "admission_id total_charges insurance_covered patient_responsibility payment_status billing_date",
        ("A1", 100, 80, 20, "Pending", "2024-12-01"),
        ("A1", 50, 10, 40, "Partial", "2024-11-30"),
        ("A2", 150, 150, 0, "Paid", "2024-04-01"),
        ("A4", 100, 25, 75, "Outstanding", "2024-11-01"),
    )
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        admissions=[
            stay | {"primary_diagnosis_id": "C1", "attending_physician": "Dr. A"}
            for stay in stays
        ],
        billing=bills,
        hospitals=rows("hospital_name state", ("North", "XA"), ("South", "XA")),
        departments=rows(
            "hospital_id department_name total_beds",
            ("H1", "Ward", 2),
            ("H2", "Ward", 0),
        ),
        patients=rows("insurance_provider", ("First",), ("Second",)),
        medical_conditions=[{}],
    )


def test_capacity_metrics_with_14_of_730_bed_days_and_with_zero_beds(spark, folder):
    assert sorted(values(queries.capacity_metrics(spark, folder))) == [
        ("North", "Ward", 2, 3, 4.67, 1.92, 1.5, 2.0, 153),
        ("South", "Ward", 0, 1, 6, None, None, None, -1),
    ]


def test_episode_spans_three_stays_and_two_hospitals(spark, folder):
    assert sorted(values(queries.readmission_episodes(spark, folder))) == [
        ("A1", "P1", 3, 3, 2, datetime(2024, 3, 12), 12, 300),
        ("A4", "P2", 1, 1, 1, datetime(2024, 5, 9), 8, 100),
    ]


def test_adjacent_stays_do_not_overlap(spark, folder):
    assert sorted(values(overlapping_stays(spark, folder))) == [
        ("A2", "P1", 1, 0),
        ("A3", "P1", 1, 0),
    ]
