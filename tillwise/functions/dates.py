"""Calendar-month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, month, trunc, year


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index, so that subtraction gives a difference in months."""
    return year(date_col) * 12 + month(date_col)


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, independent of the session time zone."""
    return format_string("%04d-%02d", year(date_col), month(date_col))
