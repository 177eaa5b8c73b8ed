"""The one aggregation shape every breakdown shares.

Group the marketing rows by some keys, sum the four measures, and derive ratios
from the sums.  Money stays ``decimal`` through the sums, so totals are exact
and identical whatever the partitioning; :func:`to_output` casts it to
``double`` at the very end.

Grouping drops rows whose key is NULL, on that grouping's keys only: a row with
no state is absent from a per-state table but still counts per channel.

Spark plans each of these as a partial (map-side) hash aggregate followed by a
final one, so a hot key such as an always-on campaign is collapsed to one row
per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from adlens.functions.numeric import MONEY

MEASURES = ("impressions", "clicks", "spend", "attributed_revenue")


def measure_sums() -> list[Column]:
    """Sum expressions for the four measures, named after them."""
    return [F.sum(m).alias(m) for m in MEASURES]


def summarize(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """``keys`` plus the exact sums of the four measures, NULL keys dropped."""
    keys = list(keys)
    if keys:
        not_null = F.lit(True)
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
        df = df.where(not_null)
    return df.groupBy(*keys).agg(*measure_sums())


def total_sums() -> list[Column]:
    """Sum expressions for the four measures that are 0, not NULL, without rows."""
    zeros = {"impressions": F.lit(0).cast("bigint"), "clicks": F.lit(0).cast("bigint")}
    return [F.coalesce(F.sum(m), zeros.get(m, F.lit(0).cast(MONEY))).alias(m) for m in MEASURES]


def grand_total(df: DataFrame) -> DataFrame:
    """One row of the four measure sums; an empty input sums to 0, not NULL."""
    return df.agg(*total_sums())


def to_output(df: DataFrame) -> DataFrame:
    """Cast every decimal column to ``double``, keeping names and order."""
    cols = [
        F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Prepend a 1-based position following ``order``.

    The window has no partition, so it runs in one task.  Use it only on
    tables whose size is bounded by a dimension (states, tactics, channels) or
    by a preceding ``limit``.
    """
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias(name), *df.columns)


def top_rows(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, with their 1-based position.

    ``orderBy().limit()`` plans as a top-k (each task keeps its best ``n``
    rows); only those ``n`` rows are then numbered.
    """
    return rank_rows(df.orderBy(*order).limit(n), order, name)


def sorted_mean(c: str) -> Column:
    """Mean of a group's non-NULL values, summed in ascending order.

    The result does not depend on the order rows reach the aggregate, so it is
    the same for any partitioning.  The values of a group are gathered into
    one array, so use it only where a group's size is bounded by construction:
    one row per channel, or one row per ledger day.
    """
    values = F.array_sort(F.collect_list(F.col(c)))
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(values) > 0, total / F.size(values)).alias(c)
