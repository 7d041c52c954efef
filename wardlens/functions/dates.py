"""Date arithmetic on timezone-naive timestamps. Every day has 24 hours, regardless of the session time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    explode,
    extract,
    lit,
    make_dt_interval,
    rpad,
    sequence,
    to_date,
    trunc,
)

# Length of the longest English month and weekday names (September and Wednesday).
NAME_WIDTH = 9


def subtract_months(day: date, months: int) -> date:
    """Subtract calendar months from `day`. A month-end date maps to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    is_month_end = day.day == calendar.monthrange(day.year, day.month)[1]
    return date(
        year, month_index + 1, last_day if is_month_end else min(day.day, last_day)
    )


def start_of_day(day: date) -> Column:
    """Return the start of `day`, cast to the stored timestamp type to allow predicate pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def add_days(timestamp: Column, days: Column | int) -> Column:
    """Add `days` to `timestamp`, preserving the time of day."""
    return timestamp + make_dt_interval(lit(days))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of 24-hour days from `start` to `end`, truncated toward zero."""
    return extract(lit("DAY"), end - start).cast("bigint")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def start_of_month(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month, which is a cheaper grouping key than the formatted month."""
    return trunc(to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format `timestamp` as yyyy-MM."""
    return date_format(to_date(timestamp), "yyyy-MM")


def month_name(day: Column | str) -> Column:
    """Return the full English month name, right-padded to a fixed width."""
    return rpad(date_format(day, "MMMM"), NAME_WIDTH, " ")


def weekday_name(day: Column | str) -> Column:
    """Return the full English weekday name, right-padded to a fixed width."""
    return rpad(date_format(day, "EEEE"), NAME_WIDTH, " ")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Explode each row into one row per day from `start_date` to `end_date`, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))
