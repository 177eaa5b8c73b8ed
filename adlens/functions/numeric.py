"""Coercion of text measure cells into typed numbers.

Ad-platform exports and the business ledger deliver every measure as text.
A cell counts as a number only when, trimmed of surrounding whitespace, it is a
plain decimal: an optional sign, digits with an optional point, and an optional
exponent.  Anything else (null, empty text, ``N/A``, ``1,234``, ``$5``,
``12.00 USD``, ``NaN``) is not a number and is coerced to 0 by the ingest.

All of this stays in built-in Spark expressions so it runs inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money keeps four decimal places so that distributed sums are exact and do
# not depend on partitioning or row order.
MONEY = DecimalType(18, 4)

# Wide enough for any count written with an exponent, such as ``1.8e+05``.
_COUNT_TEXT = DecimalType(38, 4)

# A plain decimal number, optionally padded with whitespace.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the cell is a plain decimal number; NULL for a NULL cell."""
    return _col(c).rlike(DECIMAL_TEXT)


def _ascii(c: Column) -> Column:
    """True when every character is one byte, i.e. plain ASCII."""
    return F.octet_length(c) == F.length(c)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def parse_money(c: Column | str) -> Column:
    """Text to ``decimal(18,4)``; unparseable or out-of-range cells become 0.

    On ASCII text Spark's decimal cast accepts exactly the plain-decimal
    grammar above (after trimming whitespace), so the ASCII check plus the
    cast gives the same values as matching :data:`DECIMAL_TEXT` first, at a
    fraction of the cost; the check rejects non-ASCII digits the cast would
    otherwise read.  A column given by name is built as one SQL expression,
    which keeps plan construction cheap.
    """
    if isinstance(c, str):
        q = _quoted(c)
        return F.expr(
            f"coalesce(CASE WHEN octet_length({q}) = length({q}) THEN try_cast({q} AS DECIMAL(18,4)) END, "
            "CAST(0 AS DECIMAL(18,4)))"
        )
    parsed = F.when(_ascii(c), c.try_cast(MONEY))
    return F.coalesce(parsed, F.lit(0).cast(MONEY))


def parse_count(c: Column | str) -> Column:
    """Text to a whole ``bigint``, rounding half away from zero; otherwise 0.

    Plain integers take the fast integer cast; fractions and exponents
    (``12.5``, ``1.2e+03``) go through a decimal.
    """
    if isinstance(c, str):
        q = _quoted(c)
        return F.expr(
            f"coalesce(CASE WHEN octet_length({q}) = length({q}) THEN coalesce(try_cast({q} AS BIGINT), "
            f"try_cast(round(try_cast({q} AS DECIMAL(38,4)), 0) AS BIGINT)) END, CAST(0 AS BIGINT))"
        )
    exact = c.try_cast("bigint")
    rounded = F.round(c.try_cast(_COUNT_TEXT), 0).try_cast("bigint")
    parsed = F.when(_ascii(c), F.coalesce(exact, rounded))
    return F.coalesce(parsed, F.lit(0).cast("bigint"))


def parsed_value(c: Column | str) -> Column:
    """The numeric value of a decimal cell, NULL when the cell is not a number."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast(_COUNT_TEXT))
