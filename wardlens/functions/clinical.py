"""Column expressions and constants for stays and bills: flags, age bands and payment statuses."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

# Payment statuses. A partially paid bill counts as fully open because the paid amount is not recorded.
PAID = "Paid"
OPEN_STATUSES = ("Partial", "Pending", "Outstanding")

# The discharge disposition of a patient who died, and the flag value for a normal lab result.
EXPIRED = "Expired"
NORMAL_RESULT = "Normal"


def is_set(flag_col: str) -> Column:
    """Check whether a 0/1 flag is 1. A null flag evaluates to false."""
    return col(flag_col).eqNullSafe(1)


def count_set(flag_col: str) -> Column:
    """Count the rows where the flag is 1."""
    return count_if(is_set(flag_col))


def age_group() -> Column:
    """Return the age band at admission. Minors fall in the lowest band and null ages in the highest."""
    age = col("patient_age_at_admission")
    return (
        when(age < 40, "18-39")
        .when(age < 60, "40-59")
        .when(age < 75, "60-74")
        .otherwise("75+")
    )


def is_paid() -> Column:
    """Check whether the bill is fully paid. The result is never null."""
    return col("payment_status").eqNullSafe(PAID)


def is_open() -> Column:
    """Check whether the patient still owes their share of the bill. The result is never null."""
    return col("payment_status").isNotNull() & col("payment_status").isin(
        *OPEN_STATUSES
    )


def is_abnormal() -> Column:
    """Check whether a lab result is flagged as anything other than normal. Return null if the flag is null."""
    return col("abnormal_flag") != NORMAL_RESULT
