"""Query wrappers that run the streaming jobs over a directory of Parquet tables.

Each query streams all available input into a warehouse (scratch by default) and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from wardlens.derive.stays import rejection_reason
from wardlens.functions.arithmetic import percent
from wardlens.functions.columns import report_types
from wardlens.sources.tables import open_tables
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming import bills, intake, labs, revenue
from wardlens.streaming.feeds import read_feed


def stream_intake_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the latest intake message for each stay, with a flag for whether it is loadable."""
    warehouse = warehouse or Warehouse.scratch(spark)
    intake.start_intake_stream(
        warehouse, read_feed(spark, data_dir, "stay_intake"), followers=[]
    ).awaitTermination()
    output_columns = [
        "intake_seq",
        "received_at",
        "patient_id",
        "hospital_id",
        "admission_date",
        "raw_los",
        "payment_status",
    ]
    loadable = isnull(rejection_reason()).cast("int").alias("loadable")
    return report_types(
        intake.current_stays(warehouse)
        .read()
        .select("admission_id", *output_columns, loadable)
    )


def stream_daily_admissions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return admission counts per hospital and day, accounting for duplicates, corrections and late messages."""
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = read_feed(spark, data_dir, "stay_intake")
    intake.start_intake_stream(
        warehouse, messages, [intake.update_daily_counts]
    ).awaitTermination()
    return intake.daily_counts(warehouse).read()


def stream_readmission_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return 30-day readmission alerts, updated for late-arriving stays and corrections."""
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = read_feed(spark, data_dir, "stay_intake")
    intake.start_intake_stream(
        warehouse, messages, [intake.update_readmission_alerts]
    ).awaitTermination()
    return intake.readmission_alerts(warehouse).read()


def stream_bed_census(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return bed occupancy per hospital and day. Correcting a stay retracts its previously counted days."""
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = read_feed(spark, data_dir, "stay_intake")
    intake.start_intake_stream(
        warehouse, messages, [intake.update_bed_census]
    ).awaitTermination()
    beds = open_tables(spark, data_dir).hospitals.select("hospital_id", "total_beds")
    census = intake.bed_census(warehouse).read().join(beds, "hospital_id", "left")
    return census.withColumn("occupancy_rate", percent("census", "total_beds")).drop(
        "total_beds"
    )


def stream_billing_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return collection totals per billing month and status, updated from incoming billing files."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = read_feed(spark, data_dir, "billing_csv_lines")
    bills.start_bill_lines_stream(
        warehouse, open_tables(spark, data_dir).billing, lines
    ).awaitTermination()
    # No micro-batch runs until the first file arrives, but existing bills still need to be aggregated.
    bills.update_collection_totals(warehouse)
    return report_types(bills.collection_totals(warehouse).read())


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return revenue per hospital and month from the admissions and billing streams."""
    warehouse = warehouse or Warehouse.scratch(spark)
    admissions = read_feed(spark, data_dir, "admissions")
    billing = read_feed(spark, data_dir, "billing")
    revenue.start_revenue_stream(warehouse, admissions, billing).awaitTermination()
    return report_types(revenue.revenue_by_hospital_month(warehouse))


def stream_abnormal_labs(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return total, abnormal and unflagged result counts per stay from the lab results stream."""
    warehouse = warehouse or Warehouse.scratch(spark)
    results = read_feed(spark, data_dir, "lab_results")
    labs.start_lab_results_stream(
        warehouse, open_tables(spark, data_dir).admissions, results
    ).awaitTermination()
    return labs.lab_counts(warehouse).read()
