"""Tests for warehouse job output, failure handling and reruns."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.support import (
    collect_by_key,
    create_df,
    create_session,
    create_tables,
    values,
)
from wardlens.audits.records import orphan_key_audit, record_rule_audit
from wardlens.plans.catalog import (
    register_tables,
    register_views,
    run_sql,
    table_row_counts,
)
from wardlens.plans.reset import reset_and_seed
from wardlens.sources.versions import CommitLog

INTAKE_MESSAGE = {
    "intake_seq": 1,
    "admission_id": "A1",
    "patient_id": "P1",
    "admission_date": "2025-01-01",
    "raw_los": 2,
}


def create_billing_lines_df(spark, *lines):
    rows = [
        {"line_seq": line_seq, "file_name": "bills.csv", "line_text": line}
        for line_seq, line in enumerate(lines)
    ]
    return create_df(spark, "billing_csv_lines", rows)


def inject_write_failure(monkeypatch, table_name):
    """Make every write to the given table fail, simulating a job interrupted at that step."""
    original_publishing = CommitLog.publishing

    def publish_or_fail(commit_log, *args):
        if commit_log.folder.endswith(f"/{table_name}"):
            raise OSError("made-up outage")
        return original_publishing(commit_log, *args)

    monkeypatch.setattr(CommitLog, "publishing", publish_or_fail)


def test_reset_seeds_default_conditions(warehouse):
    reset_and_seed(warehouse)
    codes = collect_by_key(
        warehouse.tables().medical_conditions, "condition_name", "icd10_code"
    )
    assert len(codes) == 10 and codes["Sepsis"] == "A41.9"


def test_reset_continues_after_truncate_failure(spark, warehouse, monkeypatch):
    inject_write_failure(monkeypatch, "admissions")
    conditions_df = create_df(spark, "medical_conditions", [{}])
    results = {
        result.table_name: result for result in reset_and_seed(warehouse, conditions_df)
    }
    assert results.pop("admissions")[1:] == ("failed", "OSError: made-up outage")
    assert {result.action for result in results.values()} == {"emptied", "seeded"}


def test_register_views_replaces_existing_views(spark):
    session = create_session(spark, {})
    tables = create_tables(session, admissions=[{"admission_date": "2024-06-01"}])
    for as_of, expected_count in ((date(2024, 12, 31), 1), (date(2030, 1, 1), 0)):
        assert len(register_views(tables, as_of)) == 13
        assert (
            run_sql(session, "SELECT * FROM V_DAILY_ADMISSION_TRENDS").count()
            == expected_count
        )


def test_sql_parameters_are_bound_as_literals(strained):
    # A dummy SQL injection payload, and a timestamp in the session time zone's DST gap.
    payload = "x' OR '1' = '1"
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    stays = [
        {"admission_type": payload, "admission_date": dst_gap_ts},
        {"admission_date": dst_gap_ts},
    ]
    stays.append({"admission_type": payload, "admission_date": "2024-03-10 03:30"})
    register_tables(create_tables(strained, admissions=stays))
    query = "SELECT Admission_Id FROM ADMISSIONS WHERE admission_type = :kind AND admission_date = :at"
    assert values(run_sql(strained, query, {"kind": payload, "at": dst_gap_ts})) == [
        ("A1",)
    ]
    with pytest.raises(AnalysisException):
        run_sql(strained, "SELECT nothing FROM admissions")


def test_audits_write_their_findings(spark, tmp_path):
    bills = [{"admission_id": "A404", "payment_status": "Paid"}] * 2
    tables = create_tables(
        spark, billing=bills, admissions=[{"length_of_stay_days": 0}]
    )
    orphan_key_audit(tables, str(tmp_path / "orphans"))
    record_rule_audit(tables, str(tmp_path / "rules"))

    assert values(spark.read.parquet(str(tmp_path / "orphans"))) == [
        ("billing", "admission_id", "A404", 2)
    ]
    violations_df = spark.read.parquet(str(tmp_path / "rules")).orderBy(
        col("record_id")
    )
    assert values(violations_df, "record_id", "rule_name") == [
        ("A1", "length_below_one"),
        ("B1", "payment_date_mismatch"),
        ("B2", "payment_date_mismatch"),
    ]
