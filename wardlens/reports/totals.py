"""The additive totals behind the stay reports, and the measures that are derived from them.

Stays are summed by id before any name is joined on, so a busy hospital or a common diagnosis
reaches the shuffle as one row per task. Groups that share a name are merged afterwards.

The published reports count a stay once for each of its bills, and once if it has none. Such a
pairing is called a case here. Bills are summed per stay and the stay is weighted by their number,
which gives the same figures without repeating any row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit

from wardlens.functions.arithmetic import to_decimal, percent, ratio
from wardlens.functions.columns import sum_columns
from wardlens.operators.skew import skew_join

DAYS_PER_YEAR = 365

# Each total and its aggregate over stays, where `weight` is the stay's number of cases.
_STAY_TOTALS = {
    "stays": "count(*)",
    "cases": "sum(weight)",
    "readmitted_cases": "sum(if(readmission_within_30days = 1, weight, 0))",
    "fatal_cases": "sum(if(mortality_flag = 1, weight, 0))",
    "icu_cases": "sum(if(icu_stay_flag = 1, weight, 0))",
    "length_of_stay_days_sum": "sum(length_of_stay_days * weight)",
    "length_of_stay_days_count": "sum(if(length_of_stay_days IS NULL, 0, weight))",
    "icu_days_sum": "sum(icu_days * weight)",
    "icu_days_count": "sum(if(icu_days IS NULL, 0, weight))",
}
_BILL_TOTALS = (
    "priced_bills",
    "total_charges",
    "insurance_covered",
    "patient_responsibility",
)


def with_bill_totals(
    stays: DataFrame, billing: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each stay's number of `bills`, of `priced_bills`, and the sums of the three amounts."""
    per_stay = billing.groupBy("admission_id").agg(
        count("*").alias("bills"),
        count("total_charges").alias("priced_bills"),
        *sum_columns("total_charges", "insurance_covered", "patient_responsibility"),
    )
    return stays.join(per_stay, "admission_id", how)


def with_stay(bills: DataFrame, stays: DataFrame, *columns: str) -> DataFrame:
    """The bills of known stays, each with the named columns of its stay."""
    matchable = bills.where(col("admission_id").isNotNull())
    return skew_join(
        matchable,
        stays.select("admission_id", *columns),
        "admission_id",
        spread_by="billing_id",
    )


def stay_totals(
    stays: DataFrame, by: Sequence[Column | str], *extra: Column
) -> DataFrame:
    """Group stays and add up every total. Totals that a report leaves unused are pruned from its plan.

    Stays that come from `with_bill_totals` are weighted by their bills; otherwise a stay is one case.
    """
    totals = [
        expr(f"{aggregate} AS {name}") for name, aggregate in _STAY_TOTALS.items()
    ]
    weight = lit(1)
    if "bills" in stays.columns:
        totals = [*totals, *sum_columns(*_BILL_TOTALS)]
        weight = coalesce("bills", weight)
    return stays.withColumn("weight", weight).groupBy(*by).agg(*totals, *extra)


def merge_totals(totals: DataFrame, *by: Column | str) -> DataFrame:
    """Add up the result of `stay_totals` over coarser groups."""
    present = [
        name for name in (*_STAY_TOTALS, *_BILL_TOTALS) if name in totals.columns
    ]
    return totals.groupBy(*by).agg(*sum_columns(*present))


def unique_patients() -> Column:
    """Aggregate: the exact number of different patients. It cannot be merged over groups."""
    return count_distinct("patient_id").alias("unique_patients")


def mean_per_case(column: str) -> Column:
    """The mean of `length_of_stay_days` or `icu_days` over the cases that have a value."""
    return ratio(f"{column}_sum", f"{column}_count")


def mean_length() -> Column:
    """The mean length of stay."""
    return mean_per_case("length_of_stay_days")


def mean_charges() -> Column:
    """The mean amount of the bills that have one."""
    return ratio("total_charges", "priced_bills")


def readmission_rate() -> Column:
    """Thirty-day readmissions as a percentage of cases. They count where the patient came back."""
    return percent("readmitted_cases", "cases")


def mortality_rate() -> Column:
    """Deaths as a percentage of cases."""
    return percent("fatal_cases", "cases")


def bed_occupancy() -> Column:
    """Stays times their unrounded mean length, as a percentage of a year of `total_beds`."""
    bed_days = to_decimal("stays") * col("length_of_stay_days_sum")
    return percent(
        bed_days,
        to_decimal("length_of_stay_days_count") * col("total_beds") * DAYS_PER_YEAR,
    )
