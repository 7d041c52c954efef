"""Frequent itemset mining over the procedures and medications of each stay."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_set,
    concat,
    count,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from wardlens.functions.arithmetic import percent, ratio
from wardlens.functions.clinical import is_set
from wardlens.functions.columns import sum_columns
from wardlens.operators.skew import join_dimension
from wardlens.sources.scratch import written
from wardlens.sources.tables import Tables

_TOTALS = ("num_stays", "readmissions_30day", "bed_days", "timed_stays")


def treatment_patterns(
    tables: Tables, min_stays: int = 10, support_divisor: int = 10_000
) -> DataFrame:
    """Return frequent treatment itemsets with their outcomes.

    An itemset is frequent if it occurs in at least `min_stays` stays and at least 1 / `support_divisor` of all stays.
    Each iteration extends only frequent itemsets, by one treatment in code point order. Stays with the same
    itemset and the same remaining treatments (`later`) are aggregated into one row.
    """
    is_frequent = col("num_stays") >= max(
        min_stays, -(-tables.admissions.count() // support_divisor)
    )
    frontier = _build_baskets(tables, is_frequent)
    frequent_itemsets = []
    while not frequent_itemsets or not frequent_itemsets[-1].isEmpty():
        candidates = frontier.select(
            "*", posexplode("later").alias("place", "next")
        ).select(
            array_append("members", col("next")).alias("members"),
            F.slice("later", col("place") + 2, size("later")).alias("later"),
            *_TOTALS,
        )
        frequent_itemsets.append(
            written(
                candidates.groupBy("members")
                .agg(*sum_columns(*_TOTALS))
                .where(is_frequent)
            )
        )
        extendable = join_dimension(
            candidates.where(size("later") > 0),
            frequent_itemsets[-1].select("members"),
            "members",
            spread_by="later",
        )
        frontier = written(
            extendable.groupBy("members", "later").agg(*sum_columns(*_TOTALS))
        )
    return reduce(DataFrame.union, frequent_itemsets).select(
        array_join("members", ";").alias("treatments"),
        size("members").cast("bigint").alias("num_treatments"),
        "num_stays",
        "readmissions_30day",
        percent("readmissions_30day", "num_stays").alias("readmission_rate"),
        ratio("bed_days", "timed_stays").alias("avg_los"),
    )


def _build_baskets(tables: Tables, is_frequent: Column) -> DataFrame:
    """Build one basket per stay: an empty itemset, with its treatments in `later` after pruning infrequent ones."""

    def select_treatments(df: DataFrame, treatment_type: str) -> DataFrame:
        return df.select(
            "admission_id",
            concat(lit(f"{treatment_type}:"), f"{treatment_type}_id").alias(
                "treatment"
            ),
        ).dropna()

    treatments = select_treatments(tables.patient_procedures, "procedure").union(
        select_treatments(tables.patient_medications, "medication")
    )
    frequent_treatments = written(
        treatments.groupBy("treatment")
        .agg(count("*").alias("num_stays"))
        .where(is_frequent)
    )
    return (
        join_dimension(
            treatments,
            frequent_treatments.select("treatment"),
            "treatment",
            spread_by="admission_id",
        )
        .groupBy("admission_id")
        .agg(sort_array(collect_set("treatment")).alias("later"))
        .join(tables.admissions, "admission_id")
        .select(
            array().cast("array<string>").alias("members"),
            "later",
            lit(1).alias("num_stays"),
            when(is_set("readmission_within_30days"), 1)
            .otherwise(0)
            .alias("readmissions_30day"),
            col("length_of_stay_days").alias("bed_days"),
            isnotnull("length_of_stay_days").cast("int").alias("timed_stays"),
        )
        .transform(written)
    )
