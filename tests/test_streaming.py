"""Tests that streaming jobs reach the same final state regardless of batch boundaries or failure points."""

from contextlib import contextmanager
from random import Random

import pytest
from tests.support import (
    create_arrow_table,
    collect_by_key,
    append_parquet_file,
    write_tables,
)
from wardlens.sources.versions import CommitLog
from wardlens.streaming import intake, queries
from wardlens.streaming.feeds import read_feed

# (job, input feeds, table whose write fails). The failure occurs after the batch has written other tables.
STREAMING_JOBS = [
    (queries.stream_intake_upsert, ["stay_intake"], "current_stays"),
    (queries.stream_daily_admissions, ["stay_intake"], "daily_admission_counts"),
    (queries.stream_readmission_alerts, ["stay_intake"], "readmission_alerts"),
    (queries.stream_bed_census, ["stay_intake"], "bed_census"),
    (queries.stream_billing_files, ["billing_csv_lines"], "current_bills"),
    (queries.stream_monthly_revenue, ["admissions", "billing"], "waiting_bills"),
    (queries.stream_abnormal_labs, ["lab_results"], "lab_counts"),
]


def inject_commit_failure(monkeypatch, table, after_commit):
    """Fail the job once it has written a table's files, just before or just after the commit."""
    original_publishing = CommitLog.publishing

    @contextmanager
    def publish_with_failure(commit_log, *args):
        should_fail = commit_log.folder.endswith(f"/{table}")
        with original_publishing(commit_log, *args) as staging_dir:
            yield staging_dir
            if should_fail and not after_commit:
                raise OSError("made-up outage")
        if should_fail:
            raise OSError("made-up outage")

    monkeypatch.setattr(CommitLog, "publishing", publish_with_failure)


def test_running_stream_inserts_updates_and_deletes_alert(spark, warehouse, tmp_path):
    feed_dir = tmp_path / "feed [a]"
    write_tables(feed_dir)
    stream = intake.start_intake_stream(
        warehouse, read_feed(spark, str(feed_dir), "stay_intake"), interval="0 seconds"
    )

    def send_and_get_alerts(intake_seq, admission_id, admission_date, patient="P1"):
        message = {
            "intake_seq": intake_seq,
            "admission_id": admission_id,
            "patient_id": patient,
            "admission_date": admission_date,
        }
        append_parquet_file(
            feed_dir,
            "stay_intake",
            create_arrow_table("stay_intake", [message | {"raw_los": 1}]),
        )
        stream.processAllAvailable()
        return collect_by_key(
            intake.readmission_alerts(warehouse).read(),
            "admission_id",
            "previous_admission_id",
            "gap_days",
        )

    try:
        assert send_and_get_alerts(1, "A1", "2025-02-01 23:00") == {}
        assert send_and_get_alerts(2, "A2", "2025-01-20") == {"A1": ("A2", 11)}
        assert send_and_get_alerts(5, "A2", "2025-01-01") == {"A1": ("A2", 30)}
        assert send_and_get_alerts(3, "A2", "2024-01-01") == {"A1": ("A2", 30)}
        assert send_and_get_alerts(6, "A2", "2025-01-01", patient="P2") == {}
    finally:
        stream.stop()
    counts = collect_by_key(
        intake.daily_counts(warehouse).read(), "day", "daily_admissions"
    )
    assert {str(day): count for day, count in counts.items()} == {
        "2025-01-01": 1,
        "2025-02-01": 1,
    }
