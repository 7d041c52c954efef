"""Derive stays from intake messages: deduplication, length of stay, discharge, age and ICU days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    floor,
    greatest,
    least,
    lit,
    when,
)

from wardlens.functions.clinical import EXPIRED, is_set
from wardlens.functions.dates import add_days
from wardlens.operators.ordered import latest_per_key
from wardlens.operators.skew import HotKeys, skew_join

# A stay is rejected if any of these columns is null.
REQUIRED_COLUMNS = ("patient_id", "admission_date", "raw_los")


def get_latest_messages(intake_df: DataFrame) -> DataFrame:
    """Deduplicate messages by stay, keeping the entire row with the highest `intake_seq`."""
    return latest_per_key(intake_df, "admission_id", "intake_seq")


def rejection_reason() -> Column:
    """Why a message cannot be loaded, such as "missing patient_id"; null if it can."""
    return coalesce(
        *(when(col(name).isNull(), f"missing {name}") for name in REQUIRED_COLUMNS)
    )


def get_rejected_stays(messages_df: DataFrame) -> DataFrame:
    """Filter the latest messages to those missing a required value, adding the rejection `reason`."""
    return messages_df.withColumn("reason", rejection_reason()).where(
        col("reason").isNotNull()
    )


def get_accepted_stays(messages_df: DataFrame) -> DataFrame:
    """Filter the latest messages to valid ones and add the columns derived from the message alone."""
    return conform_icu_days(
        derive_discharge(messages_df.dropna(subset=list(REQUIRED_COLUMNS)))
    )


def planned_discharge() -> Column:
    """Return the admission date plus the length of stay (at least one day), or null if either is null."""
    length_of_stay = col("length_of_stay_days")
    return add_days(
        col("admission_date"), when(length_of_stay < 1, 1).otherwise(length_of_stay)
    )


def derive_discharge(stays_df: DataFrame) -> DataFrame:
    """Add the length of stay in whole days and the planned and actual discharge dates.

    A death overrides the actual discharge date and the disposition, but the length of stay remains as planned.
    """
    is_deceased = is_set("mortality_flag")
    death_date = add_days(col("admission_date"), col("days_to_death"))
    return (
        stays_df.withColumn(
            "length_of_stay_days", greatest(col("raw_los").cast("int"), lit(1))
        )
        .withColumn("planned_discharge_date", planned_discharge())
        .withColumns(
            {
                "discharge_date": when(is_deceased, death_date).otherwise(
                    col("planned_discharge_date")
                ),
                "discharge_disposition": when(is_deceased, EXPIRED).otherwise(
                    col("discharge_disposition")
                ),
            }
        )
    )


def conform_icu_days(stays_df: DataFrame) -> DataFrame:
    """Add `icu_days`, clamped between 1 and half the length of stay for ICU stays over one day, otherwise 0."""
    length_of_stay = col("length_of_stay_days")
    clamped_days = least(
        greatest("raw_icu_days", lit(1)), floor(length_of_stay / 2).cast("int")
    )
    return stays_df.withColumn(
        "icu_days",
        when(is_set("icu_stay_flag") & (length_of_stay > 1), clamped_days).otherwise(0),
    )


def add_age_at_admission(
    stays_df: DataFrame, patients_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add `patient_age_at_admission` in 365-day years, or null if the patient or birth date is unknown."""
    birth_dates_df = patients_df.select("patient_id", "date_of_birth")
    return (
        skew_join(
            stays_df,
            birth_dates_df,
            "patient_id",
            "left",
            spread_by="admission_id",
            hot=hot_keys,
        )
        .withColumn(
            "patient_age_at_admission",
            floor(datediff("admission_date", "date_of_birth") / 365),
        )
        .drop("date_of_birth")
    )
