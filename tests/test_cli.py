"""Test the command-line interface."""

from pathlib import Path

import pytest

from tests.support import get_sample_dir, create_tables, write_tables
from wardlens.cli import main, get_builtin_queries


def test_list_describes_every_query(capsys):
    main(["list"])
    assert "hospital_kpis: Volume, outcomes" in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [
        name for name in get_builtin_queries() if f"`{name}`" not in query_docs
    ] == []


def test_query_writes_full_result(spark, tmp_path):
    input_dir = get_sample_dir("sf0.001")
    output_dir = str(tmp_path / "census")
    main(
        [
            "query",
            "daily_bed_census",
            "--input",
            input_dir,
            "--as-of",
            "2024-01-10",
            "--output",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).count() == 80 * 10


def test_rejects_as_of_for_date_independent_query(capsys):
    with pytest.raises(SystemExit):
        main(
            ["query", "patient_journey", "--input", "anywhere", "--as-of", "2024-01-10"]
        )
    assert "does not depend on a date" in capsys.readouterr().err


def test_sql_binds_parameters(spark, capsys):
    statement = "SELECT count(*) AS found FROM hospitals WHERE hospital_id <> :other"
    main(
        [
            "sql",
            statement,
            "--input",
            get_sample_dir("sf0.001"),
            "--param",
            "other",
            "H41001",
        ]
    )
    assert "|79 " in capsys.readouterr().out


def test_merge_adds_stays_to_warehouse(spark, warehouse, tmp_path, capsys):
    warehouse.copy_from(
        create_tables(spark, admissions=[{}]), "patients", "admissions", "billing"
    )
    message = {
        "intake_seq": 1,
        "admission_id": "A2",
        "patient_id": "P1",
        "admission_date": "2025-01-01",
        "raw_los": 2,
    }
    batch_dir = write_tables(tmp_path / "delivery", stay_intake=[message])
    main(["merge", "stays", "--input", batch_dir, "--warehouse", warehouse.folder])
    assert (
        "loaded" in capsys.readouterr().out
        and warehouse.tables().admissions.count() == 2
    )
