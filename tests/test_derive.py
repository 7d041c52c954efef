"""Test loader rules against hand-computed cases, and the statistical properties of random assignments."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, floor

from tests.support import (
    collect_by_key,
    connect_duckdb,
    create_df,
    get_sample_dir,
    values,
    write_tables,
)
from wardlens import open_tables
from wardlens.derive import queries
from wardlens.derive.assignment import (
    assign_weighted,
    fill_departments,
    sample_per_group,
)
from wardlens.derive.stays import (
    get_accepted_stays,
    get_latest_messages,
    get_rejected_stays,
)
from wardlens.derive.text import conform_text


def create_intake_df(spark, messages):
    """Return the latest message per admission. Defaults are one-day stays for one patient, with IDs A1, A2 ... in arrival order."""
    defaults = {"patient_id": "P1", "admission_date": "2025-01-01", "raw_los": 1}
    rows = [
        {"intake_seq": n, "admission_id": f"A{n}"} | defaults | row
        for n, row in enumerate(messages, start=1)
    ]
    return get_latest_messages(create_df(spark, "stay_intake", rows))


def stays(spark, messages):
    return get_accepted_stays(create_intake_df(spark, messages))


def assert_binomial(count, trials, probability, slack=1):
    assert (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + slack
    )


def test_correction_can_invalidate_stay(spark):
    messages = create_intake_df(
        spark, [{}, {"admission_id": "A1", "raw_los": None}, {"patient_id": None}, {}]
    )
    reasons = collect_by_key(get_rejected_stays(messages), "admission_id", "reason")
    assert reasons == {"A1": "missing raw_los", "A3": "missing patient_id"}
    assert values(get_accepted_stays(messages), "admission_id") == ["A4"]


def test_derives_length_of_stay_and_icu_days(spark):
    cases = [(-2.5, 1, 3), (1.99, 1, 1), (7.9, 1, 9), (4, 1, None), (4, 0, 2)]
    messages = [
        {"raw_los": days, "icu_stay_flag": flag, "raw_icu_days": icu_days}
        for days, flag, icu_days in cases
    ]
    actual = values(
        stays(spark, messages).orderBy("intake_seq"), "length_of_stay_days", "icu_days"
    )
    assert actual == [(1, 0), (1, 0), (7, 3), (4, 1), (4, 0)]


def test_truncates_by_code_point_and_uppercases_regardless_of_locale(spark):
    # Synthetic patient data.
    patient = create_df(
        spark,
        "patients",
        [{"phone": "𝟙" * 25, "city": " ", "insurance_policy_number": "ié-1"}],
    )
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        actual = values(
            conform_text(patient), "phone", "city", "insurance_policy_number"
        )
    finally:
        locale.setDefault(original_locale)
    assert actual == [("𝟙" * 20, " ", "IÉ-1")]


def test_cohort_assignments_match_probabilities_and_are_independent(spark):
    rows = queries.assign_weighted_cohorts(spark, get_sample_dir("sf0.01")).collect()
    pair_counts = Counter((row.arm, row.cohort) for row in rows)
    for arm in queries.ARMS:
        for cohort, weight in queries.COHORT_WEIGHTS.items():
            assert_binomial(pair_counts[arm, cohort], len(rows), weight / 2)
    selected_counts = Counter(row.probability for row in rows if row.selected)
    for probability, trials in Counter(row.probability for row in rows).items():
        assert_binomial(
            selected_counts[probability],
            trials,
            probability,
            slack=0 if probability in (0, 1) else 1,
        )


def test_selection_probability_for_edge_case_stay_lengths(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        admissions=[{"length_of_stay_days": days} for days in (None, -1, 0, 20, 400)],
    )
    assigned_df = queries.assign_weighted_cohorts(spark, folder).orderBy("admission_id")
    assert (
        values(assigned_df, "probability", "selected")
        == [(0.0, 0)] * 3 + [(1.0, 1)] * 2
    )


def test_assignment_depends_only_on_seed_and_key(spark):
    def assign_labels(df, seed):
        return collect_by_key(
            assign_weighted(df, "id", "label", list("abcdef"), seed), "id", "label"
        )

    assert (
        assign_labels(spark.range(50), 1).items()
        <= assign_labels(spark.range(500).repartition(7), 1).items()
    )
    assert assign_labels(spark.range(50), 1) != assign_labels(spark.range(50), 2)


def test_samples_up_to_seven_distinct_stays_per_department(spark, awkward_folder):
    department_by_stay = collect_by_key(
        open_tables(spark, awkward_folder).admissions, "admission_id", "department_id"
    )
    group_sizes = Counter(filter(None, department_by_stay.values()))
    sample_df = queries.sample_stays_per_department(spark, awkward_folder)
    actual = collect_by_key(
        sample_df, "admission_id", "department_id", "pick_number", "group_size"
    )
    assert all(
        department_by_stay[stay] == department
        for stay, (department, _, _) in actual.items()
    )
    expected = [
        (department, n + 1, size)
        for department, size in group_sizes.items()
        for n in range(min(7, size))
    ]
    assert sorted(actual.values()) == sorted(expected)


def test_sample_is_uniform_and_deterministic(spark):
    df = spark.range(20_000).withColumn("group", floor(col("id") / 10))
    sampled_ids = set(values(sample_per_group(df, "group", "id", 3), "id"))
    for count in Counter(key % 10 for key in sampled_ids).values():
        assert_binomial(count, 2000, 0.3)
    assert (
        set(
            values(
                sample_per_group(df.where("id < 500").repartition(5), "group", "id", 3),
                "id",
            )
        )
        <= sampled_ids
    )


def test_fills_missing_departments_from_same_hospital(spark, awkward_folder):
    connection = connect_duckdb(awkward_folder)
    departments_sql = "SELECT hospital_id, department_id FROM departments WHERE hospital_id IS NOT NULL"
    latest_intake_sql = "SELECT admission_id, last(department_id ORDER BY intake_seq) FROM stay_intake GROUP BY 1"
    hospital_departments = set(connection.sql(departments_sql).fetchall())
    input_departments = dict(connection.sql(latest_intake_sql).fetchall())
    filled_df = queries.assign_missing_departments(spark, awkward_folder)
    actual = collect_by_key(
        filled_df, "admission_id", "hospital_id", "department_id", "outcome"
    )

    assert actual.keys() == input_departments.keys()
    for stay, (hospital, department, outcome) in actual.items():
        if input_departments[stay]:
            assert (department, outcome) == (input_departments[stay], "given")
        elif hospital in dict(hospital_departments):
            assert (
                hospital,
                department,
            ) in hospital_departments and outcome == "assigned"
        else:
            assert (department, outcome) == (None, "none")


def test_fills_missing_departments_uniformly_regardless_of_row_order(spark):
    departments = [
        {"department_id": f"D{number}", "hospital_id": "H1"} for number in range(3)
    ]
    messages = create_intake_df(spark, [{"hospital_id": "H1"}] * 3000)
    forward_result, reversed_result = (
        collect_by_key(
            fill_departments(messages, create_df(spark, "departments", rows)),
            "admission_id",
            "department_id",
        )
        for rows in (departments, departments[::-1])
    )
    assert forward_result == reversed_result
    for department in departments:
        assert_binomial(
            Counter(forward_result.values())[department["department_id"]], 3000, 1 / 3
        )
