"""Test estimates against exact results, including at cardinalities where the sketches become approximate."""

import math
from bisect import bisect_left, bisect_right
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    collect_by_key,
    connect_duckdb,
    create_df,
    get_sample_dir,
    values,
)
from wardlens import Tables
from wardlens.estimates import queries, sketches
from wardlens.schemas import SCHEMAS


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, awkward_folder, empty_folder):
    return {
        "sample": get_sample_dir("sf0.1"),
        "awkward": awkward_folder,
        "empty": empty_folder,
    }[request.param]


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_unique_patients_at_all_cube_levels(spark, folder):
    exact_counts = connect_duckdb(folder).sql("""
        SELECT hospital_id, strftime(admission_date, '%Y-%m') AS month, count(*), count(DISTINCT patient_id)
        FROM admissions WHERE hospital_id IS NOT NULL AND patient_id IS NOT NULL AND admission_date IS NOT NULL
        GROUP BY CUBE (hospital_id, month) HAVING count(*) > 0
        """)
    expected = {row[:3]: row[3] for row in exact_counts.fetchall()}
    actual = {
        row[:3]: row[3] for row in values(queries.approx_unique_patients(spark, folder))
    }
    assert actual.keys() == expected.keys()
    for group, patient_count in expected.items():
        assert_close(actual[group], patient_count)


def test_shared_patients_for_every_hospital_pair(spark, folder):
    patient_lists = connect_duckdb(folder).sql(
        "SELECT hospital_id, list(patient_id) FROM admissions JOIN hospitals USING (hospital_id) "
        "WHERE patient_id IS NOT NULL GROUP BY 1"
    )
    patients = {hospital: set(ids) for hospital, ids in patient_lists.fetchall()}
    actual = values(queries.approx_shared_patients(spark, folder))
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(patients), 2))
    for a, b, count_a, count_b, overlap in actual:
        assert (count_a, count_b, overlap) == (
            len(patients[a]),
            len(patients[b]),
            len(patients[a] & patients[b]),
        )


def test_sketch_accuracy_at_high_cardinality(spark):
    id_ranges = {
        "H1": range(400_000),
        "H2": range(300_000, 500_000),
        "H3": range(499_000, 502_000),
    }
    stay_dfs = [
        spark.range(ids.start, ids.stop).withColumn("hospital_id", lit(name))
        for name, ids in id_ranges.items()
    ]
    stays = stay_dfs[0].union(stay_dfs[1]).union(stay_dfs[2])
    populated_columns = {
        "patient_id": col("id").cast("string"),
        "admission_date": lit(date(2024, 1, 1)).cast("timestamp_ntz"),
    }
    null_columns = {
        name: lit(None) for name in SCHEMAS["admissions"].names if name != "hospital_id"
    }
    hospitals = create_df(spark, "hospitals", [{}] * 3)
    tables = Tables.of(
        {
            "admissions": stays.withColumns(null_columns | populated_columns),
            "hospitals": hospitals,
        }
    )

    for a, b, count_a, count_b, overlap in values(
        sketches.estimate_shared_patients(tables)
    ):
        exact_overlap = len(set(id_ranges[a]) & set(id_ranges[b]))
        assert_close(count_a, len(id_ranges[a]))
        assert_close(count_b, len(id_ranges[b]))
        assert abs(overlap - exact_overlap) <= 2 + 0.1 * exact_overlap + 0.002 * (
            len(id_ranges[a]) + len(id_ranges[b]) - exact_overlap
        )

    sketches_df = sketches.build_patient_sketches(tables.admissions)
    assert max(map(len, values(sketches_df, "patients"))) < 17_000
    assert_close(
        max(values(sketches.estimate_unique_patients(sketches_df), "unique_patients")),
        502_000,
    )


def test_charge_quantiles_are_billed_amounts_within_rank_tolerance(spark, folder):
    charge_lists = connect_duckdb(folder).sql("""
        SELECT condition_name, list(total_charges::DOUBLE ORDER BY total_charges)
        FROM billing JOIN admissions USING (admission_id) JOIN medical_conditions ON condition_id = primary_diagnosis_id
        WHERE total_charges IS NOT NULL GROUP BY 1
        """)
    amounts = dict(charge_lists.fetchall())
    actual = values(queries.approx_charge_quantiles(spark, folder))
    assert len({row[:2] for row in actual}) == len(actual) == 5 * len(amounts)
    for condition, percentile, bill_count, charges in actual:
        min_rank = bisect_left(amounts[condition], charges) + 1
        max_rank = bisect_right(amounts[condition], charges)
        tolerance = 0.002 * bill_count + 1
        assert bill_count == len(amounts[condition]) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= bill_count * percentile / 100
            <= max_rank + tolerance
        )


def test_bootstrap_standard_error_matches_analytic_estimate(spark, folder):
    expected = connect_duckdb(folder).sql("""
        WITH usage AS (
            SELECT hospital_id, count(*) AS n, count(*) FILTER (readmission_within_30days = 1) AS y
            FROM admissions JOIN hospitals USING (hospital_id)
            WHERE admission_date >= '2023-12-31' AND patient_id IS NOT NULL GROUP BY hospital_id, patient_id
        )
        SELECT hospital_id, count(*), 100 * rate, 100 * sqrt(sum((y - rate * n) ** 2)) / sum(n)
        FROM usage JOIN (SELECT hospital_id, sum(y) / sum(n) AS rate FROM usage GROUP BY 1) USING (hospital_id)
        GROUP BY hospital_id, rate
        """).fetchall()
    actual = {
        row.hospital_id: row
        for row in queries.readmission_rate_intervals(spark, folder).collect()
    }
    assert len(actual) == len(expected)
    for hospital, patient_count, rate, _ in expected:
        row = actual[hospital]
        assert row.num_patients == patient_count and math.isclose(
            row.readmission_rate, rate
        )
        assert 0 <= row.lower_bound <= row.readmission_rate <= row.upper_bound <= 100
    # The analytic standard error is a large-sample approximation.
    std_errors = {
        hospital: std_error
        for hospital, patient_count, _, std_error in expected
        if patient_count >= 30
    }
    assert {
        hospital: actual[hospital].std_error for hospital in std_errors
    } == pytest.approx(std_errors, rel=0.35)


def test_bootstrap_is_deterministic_regardless_of_partitioning(
    spark, strained, awkward_folder
):
    default_result, stress_result = (
        collect_by_key(
            queries.readmission_rate_intervals(session, awkward_folder),
            "hospital_id",
            "lower_bound",
            "upper_bound",
        )
        for session in (spark, strained)
    )
    assert default_result == stress_result
