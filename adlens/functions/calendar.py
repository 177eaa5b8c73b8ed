"""Calendar parts of a ``DateType`` column, ISO-8601 where weeks are involved.

Pattern-based ``date_format`` gives full English names ("Monday",
"January"); the ``dayname``/``monthname`` builtins abbreviate them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_name(c: Column | str) -> Column:
    """Full English weekday name."""
    return F.date_format(_col(c), "EEEE")


def month_name(c: Column | str) -> Column:
    """Full English month name."""
    return F.date_format(_col(c), "MMMM")


def iso_day_number(c: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(_col(c)) + 1).cast("int")


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number, 1 to 53; weeks start on Monday."""
    return F.weekofyear(_col(c)).cast("int")


def iso_week_year(c: Column | str) -> Column:
    """ISO-8601 week-numbering year: 2024-12-30 belongs to 2025."""
    return F.extract(F.lit("YEAROFWEEK"), _col(c)).cast("int")
