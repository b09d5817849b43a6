"""Date and timestamp expressions that are independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.columns import ColumnOrName, as_column, quoted


def in_years(
    column: ColumnOrName, start_year: int, end_year: int | None = None
) -> Column:
    """Check whether a date falls in ``start_year``, or in ``start_year`` through ``end_year`` inclusive.

    Uses a range predicate because it is pushed down to the Parquet scan, unlike ``year(column) = start_year``.
    """
    return as_column(column).between(
        date(start_year, 1, 1), date(end_year or start_year, 12, 31)
    )


def on_days(column: str, days: Collection[date]) -> Column:
    """Check whether a date is in ``days``. Faster to build than ``isin`` for thousands of dates."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"{quoted(column)} IN ({literals})") if days else F.lit(False)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is treated as midnight at the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_period(
    column: ColumnOrName, start: date | datetime | None, end: date | datetime | None
) -> Column:
    """Check whether a date or timestamp is in the interval ``[start, end)``. None leaves that side unbounded."""

    def to_literal(value: date | datetime) -> Column:
        return timestamp_literal(value) if isinstance(value, datetime) else F.lit(value)

    start_condition = (
        F.lit(True) if start is None else as_column(column) >= to_literal(start)
    )
    end_condition = F.lit(True) if end is None else as_column(column) < to_literal(end)
    return start_condition & end_condition


def month_start(column: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from ``start`` to ``end``, ignoring the time of day. The result may be negative."""
    return F.datediff(as_column(end).cast("date"), as_column(start).cast("date"))


def ceil_to_date(timestamp: ColumnOrName) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its own date."""
    timestamp = as_column(timestamp)
    day = timestamp.cast("date")
    return F.when(timestamp > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(
        day
    )
