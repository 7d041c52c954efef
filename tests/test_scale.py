"""Test scalability properties not visible in small results: query plan shape and hot key distribution across tasks."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import broadcast, col, lit

from tests.support import create_df, create_session, values
from wardlens import Tables
from wardlens.derive import queries as derive
from wardlens.derive.stays import get_accepted_stays, get_latest_messages
from wardlens.operators.matching import matched, unmatched
from wardlens.operators.skew import BROADCAST_BYTES_SETTING, join_dimension
from wardlens.plans.catalog import published_reports
from wardlens.reports import queries as reports
from wardlens.reports.patients import risk_score_backtest
from wardlens.reports.trends import daily_admission_trends
from wardlens.sources.stored import LARGE_TABLE_BYTES_SETTING, VersionedTable
from wardlens.sources.tables import open_tables
from wardlens.streaming.intake import current_stays, get_stays_near_changes

VIEWS = published_reports(date(2024, 12, 31))

LARGE_TABLE_CONFIG = {
    LARGE_TABLE_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def largest_shuffle(plan_of):
    def get_max_shuffle_rows(df):
        df.collect()
        return max(
            map(float, re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", plan_of(df)))
        )

    return get_max_shuffle_rows


@pytest.mark.parametrize("name", VIEWS)
def test_view_plans_have_no_materialization_python_udfs_or_nested_loop_joins(
    strained, awkward_folder, plan_of, name
):
    plan = plan_of(VIEWS[name](open_tables(strained, awkward_folder)))
    assert not re.search(
        "ExistingRDD|InMemoryRelation|Python|Cartesian|NestedLoop", plan
    )
    # No table is below the broadcast threshold here, so only the short list of stays with very many bills is broadcast.
    assert len(re.findall(r"\) BroadcastExchange", plan)) == (
        name == "v_readmission_risk_factors"
    )


@pytest.mark.parametrize(("label_length", "is_broadcast"), [(10, True), (1000, False)])
def test_dimension_is_broadcast_only_below_size_threshold(
    spark, plan_of, label_length, is_broadcast
):
    session = create_session(
        spark,
        {BROADCAST_BYTES_SETTING: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )
    dimension_df = session.range(10).withColumn("label", lit("x" * label_length))
    enriched_df = join_dimension(session.range(50), dimension_df, "id", spread_by="id")
    assert (
        "BroadcastExchange" in plan_of(enriched_df)
    ) == is_broadcast and enriched_df.count() == 10


def test_journey_view_scan_count_is_linear_in_depth(spark, awkward_folder, plan_of):
    plan = plan_of(VIEWS["v_patient_journey"](open_tables(spark, awkward_folder)))
    assert len(re.findall(r"Location: .*admissions", plan)) == 11


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_folder, plan_of):
    intake_df = open_tables(spark, awkward_folder).stay_intake
    for df in (
        get_latest_messages(intake_df).where("patient_id IS NOT NULL"),
        derive.sample_stays_per_department(spark, awkward_folder),
        reports.top_risk_patients_per_hospital(spark, awkward_folder),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", plan_of(df))


def test_alerts_scan_only_date_range_around_batch(spark, warehouse, plan_of):
    stays = {
        "old": ("2020-01-01", 3),
        "very long": ("2020-01-01", 1820),
        "just before": ("2024-12-01", 2),
        "too early": ("2024-11-01", 2),
        "changed": ("2025-01-01", 2),
        "just after": ("2025-02-02", 1),
        "too late": ("2025-03-01", 1),
    }
    messages = [
        {
            "admission_id": admission_id,
            "patient_id": "P1",
            "admission_date": admission_date,
            "raw_los": los_days,
        }
        for admission_id, (admission_date, los_days) in stays.items()
    ]
    current_stays(warehouse).replace(create_df(spark, "stay_intake", messages))
    stored_df = current_stays(warehouse).read()

    nearby_df = get_stays_near_changes(
        stored_df, get_accepted_stays(stored_df).where("admission_id = 'changed'")
    )
    assert set(values(nearby_df, "admission_id")) == {
        "very long",
        "just before",
        "changed",
        "just after",
    }
    assert (
        "Or(GreaterThanOrEqual(admission_date,2023-12-02T00:00),GreaterThan(raw_los,365"
        in plan_of(nearby_df)
    )
    assert get_stays_near_changes(
        stored_df, get_accepted_stays(stored_df).limit(0)
    ).isEmpty()


def test_large_table_read_after_upsert_does_not_shuffle_unchanged_rows(
    spark, tmp_path, largest_shuffle
):
    session = create_session(spark, LARGE_TABLE_CONFIG)
    table = VersionedTable(session, str(tmp_path), "id bigint, state string", ["id"])
    table.replace(session.range(5000).withColumn("state", lit("old")))
    table.upsert(session.range(0, 6000, 100).withColumn("state", lit("new")))

    expected = dict.fromkeys(range(5000), "old") | dict.fromkeys(
        range(0, 6000, 100), "new"
    )
    assert sorted(values(table.read())) == sorted(expected.items())
    assert largest_shuffle(table.read()) < 100


@pytest.mark.parametrize("key_type", ["int", "bigint"])
def test_saturated_bloom_filter_does_not_change_join_results(
    spark, monkeypatch, key_type
):
    monkeypatch.setattr("wardlens.operators.matching._BLOCKS", 1)
    left_keys = [None, None, 3, 4, *range(3000)]
    right_keys = [None, 3, *range(0, 4000, 3)]
    left_df = spark.createDataFrame(zip(left_keys), "id bigint")
    right_df = spark.createDataFrame(zip(right_keys), f"id {key_type}")
    for join_fn, expect_match in ((matched, True), (unmatched, False)):
        actual = values(join_fn(left_df, right_df, ["id"], screen=True), "id")
        assert sorted(actual, key=str) == sorted(
            (key for key in left_keys if (key in right_keys) == expect_match), key=str
        )


def test_backtest_partition_count_scales_with_stay_count(strained, plan_of):
    patient_tables = {
        name: create_df(strained, name, [{"patient_id": "1"}])
        for name in ("patients", "patient_medical_history")
    }
    template_df = create_df(strained, "admissions", [{"admission_date": "2023-06-01"}])

    def get_partition_count(n_stays):
        stays_df = strained.range(n_stays).crossJoin(broadcast(template_df))
        tables = Tables.of(
            patient_tables
            | {
                "admissions": stays_df.withColumn(
                    "patient_id", col("id").cast("string")
                )
            }
        )
        plan = plan_of(
            risk_score_backtest(
                tables, [date(2024, month, 1) for month in range(1, 13)]
            )
        )
        return max(
            map(int, re.findall(r"hashpartitioning\(patient_id#\d+, (\d+)\)", plan))
        )

    assert get_partition_count(5_000_000) > 4 * get_partition_count(1_000_000)
