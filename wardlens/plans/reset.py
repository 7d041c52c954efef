"""Truncate and seed warehouse tables before a full reload."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardlens.plans.load import LOADED_TABLES, load_table
from wardlens.plans.outcomes import describe
from wardlens.sources.conditions import starter_conditions
from wardlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ResetOutcome(NamedTuple):
    """The result of resetting one table. `action` is "emptied", "seeded", "kept" or "failed" (with `error` set)."""

    table_name: str
    action: str
    error: str | None = None


def reset_tables(
    warehouse: Warehouse, table_names: tuple[str, ...] = LOADED_TABLES
) -> list[ResetOutcome]:
    """Truncate the tables, child tables first, preserving their schemas. One failure does not stop the rest."""
    outcomes = []
    for table_name in reversed(table_names):
        try:
            table = warehouse.table(table_name)
            table.replace(table.empty())
        except Exception as error:
            log.exception("could not empty %s", table_name)
            outcomes.append(ResetOutcome(table_name, "failed", describe(error)))
        else:
            outcomes.append(ResetOutcome(table_name, "emptied"))
    return outcomes


def seed_if_empty(
    warehouse: Warehouse, table_name: str, seed_df: DataFrame
) -> ResetOutcome:
    """Load `seed_df` into the table if it is empty; otherwise leave it unchanged."""
    if not warehouse.table(table_name).read().isEmpty():
        return ResetOutcome(table_name, "kept")
    load_table(warehouse, table_name, seed_df)
    return ResetOutcome(table_name, "seeded")


def reset_and_seed(
    warehouse: Warehouse, conditions_df: DataFrame | None = None
) -> list[ResetOutcome]:
    """Truncate the five loaded tables and seed `medical_conditions` if it is empty.

    Seeds from `conditions_df` if given, otherwise from the default conditions. This operation is idempotent.
    """
    seed_df = (
        starter_conditions(warehouse.spark) if conditions_df is None else conditions_df
    )
    return [
        *reset_tables(warehouse),
        seed_if_empty(warehouse, "medical_conditions", seed_df),
    ]
