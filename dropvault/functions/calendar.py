"""Column expressions for dates, months and load ids."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, month, trunc, year


def load_month() -> Column:
    """Return a row's business date: the first day of its ``load_id`` month (YYYYMM)."""
    return expr("make_date(int(left(load_id, 4)), int(right(load_id, 2)), 1)")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def calendar_months_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def date_key(date_col: str) -> Column:
    """Convert a date column to an integer key in yyyymmdd format."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal that is independent of the system and session time zones."""
    return expr(f"TIMESTAMP_NTZ '{timestamp}'")
