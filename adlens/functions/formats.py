"""Display text for report tables.

The dashboard shows money, ratios and percentages as text.  These formats are
plain Spark expressions (``format_number`` rounds half to even on the exact
binary value, as Python's string formatting does), so formatting a whole report
table is one projection with no Python worker.

| format     | example            | NULL   | zero    |
|------------|--------------------|--------|---------|
| currency   | ``$1,235``         | ``$0`` | ``$0``  |
| ratio      | ``3.99x``          | ``0.0x`` | ``0.00x`` |
| percentage | ``12.3%``          | ``0%`` | ``0.0%`` |
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dbl(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _pattern(x: Column, pattern: str) -> Column:
    """``format_number`` with a decimal pattern such as ``'0.00'`` (no grouping)."""
    return F.call_function("format_number", x, F.lit(pattern))


def currency(c: Column | str) -> Column:
    """Whole dollars with thousands separators; NULL or zero shows ``$0``."""
    x = _dbl(c)
    return F.when(x.isNull() | (x == 0), F.lit("$0")).otherwise(
        F.concat(F.lit("$"), F.format_number(x, 0))
    )


def ratio_text(c: Column | str) -> Column:
    """Two decimals and an ``x``, no separators; NULL shows ``0.0x``."""
    x = _dbl(c)
    return F.when(x.isNull(), F.lit("0.0x")).otherwise(
        F.concat(_pattern(x, "0.00"), F.lit("x"))
    )


def percentage(c: Column | str, decimals: int = 1) -> Column:
    """The rate times 100 with ``decimals`` places and a ``%``; NULL shows ``0%``."""
    x = _dbl(c)
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.when(x.isNull(), F.lit("0%")).otherwise(
        F.concat(_pattern(x * F.lit(100.0), pattern), F.lit("%"))
    )


def count_text(c: Column | str) -> Column:
    """A whole number with thousands separators."""
    return F.format_number(_dbl(c), 0)
