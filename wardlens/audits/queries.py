"""Built-in audit queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.audits import extracts, records, stays
from wardlens.sources.scratch import scratch_folder
from wardlens.sources.tables import open_tables


def orphan_key_audit(
    spark: SparkSession, data_dir: str, findings_dir: str | None = None
) -> DataFrame:
    """Count orphaned foreign keys and write them to `findings_dir` (default: a scratch directory)."""
    return records.orphan_key_audit(
        open_tables(spark, data_dir), findings_dir or scratch_folder(spark, "orphans")
    )


def record_rule_audit(
    spark: SparkSession, data_dir: str, findings_dir: str | None = None
) -> DataFrame:
    """Count invalid stays and bills per rule and write their IDs to `findings_dir` (default: a scratch directory)."""
    return records.record_rule_audit(
        open_tables(spark, data_dir),
        findings_dir or scratch_folder(spark, "violations"),
    )


def readmission_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored readmission links with links recomputed from all stays, per hospital."""
    return stays.readmission_link_audit(open_tables(spark, data_dir))


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays that overlap another stay for the same patient."""
    return stays.overlapping_stays(open_tables(spark, data_dir))


def reconcile_extract_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stays excluded from each of the three dashboard summaries, by reason."""
    return extracts.reconcile_extract_totals(open_tables(spark, data_dir))
