"""Default reporting dates for the predefined queries."""

from datetime import date

# The end of the reporting year.
AS_OF = date(2024, 12, 31)

# The last admission date covered by the intake feed.
INTAKE_AS_OF = date(2025, 9, 30)


def year_to_date(as_of: date) -> tuple[date, date]:
    """Return the start and end dates of the year-to-date period ending on `as_of`."""
    return date(as_of.year, 1, 1), as_of
