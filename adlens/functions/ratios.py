"""Guarded ratio expressions.

Every derived metric in the model is a ratio, and each keeps its own policy for
a zero or negative divisor.  Results are ``double`` and never NaN or infinite:
an undefined ratio is NULL (or 0 where the dashboard shows 0), so means,
percentiles and comparisons skip it the way SQL skips NULL.

Operands are cast to ``double`` before dividing, so money held as exact
decimals divides in floating point exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dbl(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _sql_dbl(name: str) -> str:
    return "CAST(`" + name.replace("`", "``") + "` AS DOUBLE)"


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` when the denominator is positive, else NULL."""
    if isinstance(numerator, str) and isinstance(denominator, str):
        n, d = _sql_dbl(numerator), _sql_dbl(denominator)
        return F.expr(f"CASE WHEN {d} > 0 THEN {n} / {d} END")
    d = _dbl(denominator)
    return F.when(d > 0, _dbl(numerator) / d)


def ratio0(numerator: Column | str, denominator: Column | str) -> Column:
    """As :func:`ratio`, but 0 when the denominator is not positive."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def div(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` unless the denominator is 0, then NULL.

    Negative denominators still divide; only a zero divisor is undefined.
    """
    if isinstance(numerator, str) and isinstance(denominator, str):
        n, d = _sql_dbl(numerator), _sql_dbl(denominator)
        return F.expr(f"CASE WHEN {d} != 0 THEN {n} / {d} END")
    d = _dbl(denominator)
    return F.when(d != 0, _dbl(numerator) / d)


def div0(numerator: Column | str, denominator: Column | str) -> Column:
    """As :func:`div`, but 0 when the denominator is 0."""
    return F.coalesce(div(numerator, denominator), F.lit(0.0))


def per_mille(numerator: Column | str, denominator: Column | str, guard=div) -> Column:
    """Cost per thousand: ``1000 * numerator / denominator`` under ``guard``."""
    if isinstance(numerator, str) and isinstance(denominator, str):
        n, d = _sql_dbl(numerator), _sql_dbl(denominator)
        test = f"{d} > 0" if guard is ratio else f"{d} != 0"
        return F.expr(f"CASE WHEN {test} THEN ({n} * 1000.0D) / {d} END")
    return guard(_dbl(numerator) * F.lit(1000.0), denominator)


def money(c: Column | str) -> Column:
    """An exact decimal amount as ``double`` for output."""
    return _dbl(c)
