"""Tests for schemas, versioned tables, CSV files, bill lines and the database."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, create_map, expr, lit
from tests.support import collect_by_key, create_df, values
from wardlens.schemas import SchemaError, conform_to_schema
from wardlens.sources.scratch import briefly_written, scratch_folder, written
from wardlens.sources.stored import VersionedTable
from wardlens.sources.tables import open_catalog
from wardlens.sources.versions import VersionConflict


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark,
        str(tmp_path / "table"),
        "key string, value int",
        ["key"],
        compact_after=3,
    )


def create_key_value_df(spark, **held):
    return spark.sql(
        "SELECT explode(:held)",
        args={"held": create_map(*map(lit, sum(held.items(), ())))},
    )


def test_conform_matches_column_names_case_insensitively(spark):
    input_df = spark.sql(
        "SELECT 'X1' AS PROCEDURE_ID, 5 AS extra, 'A1' AS Admission_Id"
    )
    assert values(conform_to_schema(input_df, "patient_procedures")) == [("A1", "X1")]


def test_conform_reports_all_schema_errors(spark):
    with pytest.raises(
        SchemaError, match="admission_id is int, not string; procedure_id is missing"
    ):
        conform_to_schema(spark.sql("SELECT 1 AS admission_id"), "patient_procedures")


@pytest.mark.parametrize(
    "value", ["DATE '2024-06-01'", "TIMESTAMP '2024-06-01 04:00:00Z'"]
)
def test_conform_casts_dates_and_timestamps_to_timestamp_ntz(strained, value):
    input_df = create_df(strained, "hospitals", [{}]).withColumn(
        "created_date", expr(value)
    )
    assert values(conform_to_schema(input_df, "hospitals"), "created_date") == [
        datetime(2024, 6, 1)
    ]


def test_created_date_is_optional(spark):
    input_df = create_df(spark, "hospitals", [{}]).drop("created_date")
    assert (
        conform_to_schema(input_df, "hospitals").dtypes
        == create_df(spark, "hospitals", []).dtypes
    )


def test_open_catalog_lists_and_reads_tables(spark):
    spark.sql("CREATE DATABASE clinic")
    create_df(spark, "billing", [{}, {}]).write.saveAsTable("clinic.billing")
    tables = open_catalog(spark, "clinic")
    assert list(tables) == ["billing"] and tables.billing.count() == 2


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "test")
    second = scratch_folder(spark, "test")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


def test_temporary_write_deletes_only_its_own_files(spark):
    persisted_df = written(spark.range(3))
    with briefly_written(persisted_df) as temp_df:
        files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        assert temp_df.count() == 3 and all(map(Path.exists, files))
    assert persisted_df.count() == 3 and not any(map(Path.exists, files))


def test_upsert_updates_inserts_and_deletes_across_compaction(spark, table):
    expected = {}
    for batch in [
        {"a": 1, "b": 1},
        {"b": 2, "c": 2},
        {"a": -1},
        {"a": 4, "c": -1},
        {"d": 5},
        {"d": -1, "b": 6},
    ]:
        before = expected
        expected = {key: value for key, value in (before | batch).items() if value > 0}
        table.upsert(create_key_value_df(spark, **batch), remove=col("value") < 0)

        assert collect_by_key(table.read(), "key", "value") == expected
        expected_changes = [
            (key, state[key], sign)
            for state, sign in ((before, -1), (expected, 1))
            for key in batch
            if key in state
        ]
        assert sorted(values(table.changes(table.version))) == sorted(expected_changes)
    assert [commit[:2] for commit in table.versions.in_effect()] == [
        (3, "full"),
        (4, "patch"),
        (5, "patch"),
    ]
    assert [commit.version for commit in table.versions.superseded()] == [0, 1, 2, 3]
    assert collect_by_key(table.read(1), "key", "value") == {"a": 1, "b": 2, "c": 2}


@pytest.mark.parametrize("write", ["append", "upsert"])
def test_small_writes_are_compacted_without_rewriting_base(spark, table, write):
    table.replace(
        spark.range(50_000).selectExpr("sha1(string(id)) AS key", "0 AS value")
    )
    expected = {}
    for version in range(1, 9):
        row = {f"k{version if write == 'append' else version % 3}": version}
        getattr(table, write)(create_key_value_df(spark, **row))
        expected |= row
    active_commits = table.versions.in_effect()
    assert active_commits[0][:2] == (0, "full") and len(active_commits) <= 4
    assert collect_by_key(table.read().where("value > 0"), "key", "value") == expected
    assert [
        values(table.changes(version).where("sign > 0"), "value") for version in (3, 8)
    ] == [[3], [8]]


def test_key_filter_is_pushed_down_and_change_tracking_stores_preimages(
    spark, tmp_path, capsys
):
    table = VersionedTable(
        spark, str(tmp_path / "table"), "key string, value int", ["key"], followed=True
    )
    table.replace(create_key_value_df(spark, a=1, b=2))
    table.read_keys(create_key_value_df(spark, b=0)).explain("formatted")
    assert "GreaterThanOrEqual(key,b)" in capsys.readouterr().out
    table.upsert(create_key_value_df(spark, b=3))
    assert sorted(values(table.changes(1))) == [("b", 2, -1), ("b", 3, 1)]
    assert all("-patch-" in file for file in table.changes(1).inputFiles())


def test_deleted_key_can_be_appended_again(spark, table):
    table.append(create_key_value_df(spark, a=1))
    table.upsert(create_key_value_df(spark, a=1), remove=lit(True))
    table.append(create_key_value_df(spark, a=2))
    assert values(table.read()) == [("a", 2)]


def test_append_with_same_version_is_idempotent(spark, table):
    for _ in range(2):
        table.append(create_key_value_df(spark, a=1), version=7)
    assert (table.version, values(table.read())) == (7, [("a", 1)])


def test_writing_older_version_raises_conflict(spark, table):
    table.append(create_key_value_df(spark, a=1), version=7)
    with pytest.raises(VersionConflict):
        table.append(create_key_value_df(spark, b=1), version=1)


def test_conflicting_concurrent_write_is_not_committed(spark, table):
    with pytest.raises(VersionConflict), table.versions.publishing() as staging_dir:
        create_key_value_df(spark, slow=1).write.parquet(staging_dir)
        table.replace(create_key_value_df(spark, fast=1))
    assert values(table.read()) == [("fast", 1)]


def test_failed_write_does_not_affect_table_or_existing_readers(spark, table):
    table.replace(create_key_value_df(spark, a=1))
    snapshot_df = table.read()
    failing_df = spark.range(100).selectExpr(
        "id AS key", "if(id = 99, raise_error('made-up fault'), 1) AS value"
    )
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(failing_df)
    assert values(table.read()) == [("a", 1)]

    table.replace(create_key_value_df(spark, b=2))
    assert values(snapshot_df) == [("a", 1)] and values(table.read()) == [("b", 2)]
