"""Entry point for a full refresh: reset, load, publish and export."""

import logging
from datetime import date
from typing import NamedTuple

from wardlens.derive.bills import Tariff
from wardlens.plans.catalog import publish_views, table_row_counts
from wardlens.plans.export import ExportOutcome, export_or_fail
from wardlens.plans.load import REGISTERS, full_load
from wardlens.plans.reset import ResetOutcome, reset_and_seed
from wardlens.sources.tables import Tables
from wardlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maintained by external systems. If the source is a directory, the views read them in place without a copy.
DETAIL_TABLES = (
    "patient_procedures",
    "patient_medications",
    "lab_results",
    "patient_medical_history",
)


class RefreshOutcome(NamedTuple):
    """The result of each refresh stage."""

    reset: list[ResetOutcome]
    row_counts: dict[str, int]
    views: list[str]
    extracts: list[ExportOutcome]


def refresh(
    source: Tables,
    warehouse: Warehouse,
    export_dir: str,
    as_of: date,
    tariff: Tariff = Tariff(),
) -> RefreshOutcome:
    """Rebuild the warehouse, its views and its extracts from `source`.

    The refresh is idempotent: each stage depends only on the input and replaces its output atomically.
    Rerunning after an interruption at any point gives the same result as a single clean run.
    """
    source.require(*REGISTERS, *DETAIL_TABLES, "stay_intake")
    with warehouse.changing():
        reset_outcomes = reset_and_seed(
            warehouse,
            source.medical_conditions if "medical_conditions" in source else None,
        )
        full_load(source, warehouse, tariff)
        if source.folder is None:
            warehouse.copy_from(source, *DETAIL_TABLES)

    warehouse_tables = warehouse.tables()
    row_counts = dict(table_row_counts(warehouse_tables).collect())
    log.info("rows per table: %s", row_counts)

    view_names = publish_views(warehouse, as_of, source.folder)
    export_outcomes = export_or_fail(warehouse.spark, warehouse_tables, export_dir)
    return RefreshOutcome(reset_outcomes, row_counts, view_names, export_outcomes)
