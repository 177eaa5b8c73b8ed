"""Dashboard selections and the tables they produce.

A :class:`Filters` value is one dashboard selection.  It reaches the tables
differently:

* the marketing rows (FM) take every predicate: dates, channels, states,
  tactics, campaigns, minimum row ROAS and minimum row spend;
* the business ledger (FB) and the daily table take the date range only;
* lifetime campaign lines take none.

The default selection is not a no-op.  Its dates are the ledger's span, and its
``min_roas=0`` drops every row without a ROAS, that is every row with spend
``<= 0``, together with that row's revenue, clicks and impressions.
``min_roas=None`` turns the ROAS predicate off.  An unset list adds no
predicate (so rows with a NULL state pass); an empty list selects nothing.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("channel", "state", "tactic")


def _as_date(d: _dt.date | str | None) -> _dt.date | None:
    if d is None or isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


@dataclass(frozen=True)
class Filters:
    """One dashboard selection; ``None`` means "all values"."""

    start: _dt.date | None = None
    end: _dt.date | None = None
    channels: tuple[str, ...] | None = None
    states: tuple[str, ...] | None = None
    tactics: tuple[str, ...] | None = None
    campaigns: tuple[str, ...] | None = None
    min_roas: float | None = 0.0
    min_spend: float | None = 0.0

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))
        for name in ("channels", "states", "tactics", "campaigns"):
            v = getattr(self, name)
            if v is not None and not isinstance(v, tuple):
                object.__setattr__(self, name, tuple(v))

    def resolved(self, span: tuple[_dt.date, _dt.date]) -> Filters:
        """Fill an incomplete date range with the ledger span.

        A range with only one end set falls back to the whole span, as the
        dashboard's date picker does.
        """
        if self.start is None or self.end is None:
            return replace(self, start=span[0], end=span[1])
        return self

    @property
    def window(self) -> tuple[_dt.date, _dt.date] | None:
        """The date range as a pair, when both ends are set."""
        if self.start is None or self.end is None:
            return None
        return (self.start, self.end)


def threshold(value: float) -> Column:
    """A numeric threshold as an exact decimal literal, so that comparisons with
    decimal money are exact."""
    return F.lit(repr(float(value))).cast("decimal(38,10)")


def _in_list(column: str, values: tuple[str, ...] | None) -> Column | None:
    if values is None:
        return None
    if len(values) == 0:
        return F.lit(False)
    return F.col(column).isin(list(values))


def date_predicate(start: _dt.date | None, end: _dt.date | None) -> Column:
    """Inclusive date range on ``date``; an open end adds no bound."""
    pred = F.lit(True)
    if start is not None:
        pred = pred & (F.col("date") >= F.lit(start))
    if end is not None:
        pred = pred & (F.col("date") <= F.lit(end))
    return pred


def marketing_predicate(filters: Filters) -> Column:
    """The AND of every predicate of ``filters`` on marketing rows."""
    pred = date_predicate(filters.start, filters.end)
    for column, values in (
        ("channel", filters.channels),
        ("state", filters.states),
        ("tactic", filters.tactics),
        ("campaign", filters.campaigns),
    ):
        p = _in_list(column, values)
        if p is not None:
            pred = pred & p
    if filters.min_roas is not None and float(filters.min_roas) == 0.0:
        # roas >= 0 holds exactly when spend is positive and revenue is not
        # negative; stated on the exact decimals it needs no division per row.
        pred = pred & (F.col("spend") > 0) & (F.col("attributed_revenue") >= 0)
    elif filters.min_roas is not None:
        pred = pred & (F.col("roas") >= F.lit(float(filters.min_roas)))
    if filters.min_spend is not None:
        pred = pred & (F.col("spend") >= threshold(filters.min_spend))
    return pred


def filter_marketing(marketing: DataFrame, filters: Filters) -> DataFrame:
    """FM: marketing rows passing every predicate of a resolved selection."""
    return marketing.where(marketing_predicate(filters))


def flag_selected(marketing: DataFrame, filters: Filters) -> DataFrame:
    """All marketing rows with ``selected``: whether a row belongs to FM.

    For views that set selected rows against all rows in one pass.
    """
    return marketing.withColumn("selected", F.coalesce(marketing_predicate(filters), F.lit(False)))


def filter_dates(df: DataFrame, start: _dt.date | None, end: _dt.date | None) -> DataFrame:
    """Rows of a dated table within an inclusive range (FB, the daily table)."""
    return df.where(date_predicate(_as_date(start), _as_date(end)))


def drill_down(df: DataFrame, column: str, value: str) -> DataFrame:
    """Exact-match slice on one column, such as a channel or a campaign name."""
    return df.where(F.col(column) == F.lit(value))


def campaigns_over_spend(campaigns: DataFrame, min_spend: float = 0.0) -> DataFrame:
    """Campaign lines whose lifetime spend reaches ``min_spend``."""
    return campaigns.where(F.col("spend") >= threshold(min_spend))


def dimension_values(marketing: DataFrame) -> DataFrame:
    """Distinct (dimension, value) pairs for the channel, state and tactic selectors.

    Values compare exactly; a NULL state or tactic is one value.  The distinct
    runs map-side first, so only a handful of rows per task are shuffled.
    """
    stacked = marketing.select(
        F.expr("stack(3, 'channel', channel, 'state', state, 'tactic', tactic) AS (dimension, value)")
    )
    return stacked.distinct()


def ledger_span(business: DataFrame) -> tuple[_dt.date, _dt.date]:
    """Earliest and latest ledger date, fetched as one tiny aggregate.

    The ledger holds one row per day, so this reads a day-grain table.  The
    bounds then enter plans as literals, which the scans can prune on.
    """
    row = business.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("the business ledger has no dated rows")
    return (row["lo"], row["hi"])


def filter_summary(ads: DataFrame, fb: DataFrame, filters: Filters, rows_column: str | None = None) -> DataFrame:
    """Date range, counts of *selected* channels, states and tactics, row counts.

    ``ads`` are all marketing rows flagged by :func:`flag_selected`, read once.
    An unset list selects every value over all of them (a NULL state or tactic
    counts as one value); a given list counts its own entries.  When ``ads`` is
    pre-aggregated, ``rows_column`` names its row counts.
    """
    rows = F.lit(1) if rows_column is None else F.col(rows_column)
    combinations = ads.groupBy(*DIMENSIONS).agg(F.sum(F.when(F.col("selected"), rows)).alias("records"))
    selected = []
    for d, values in (("channel", filters.channels), ("state", filters.states), ("tactic", filters.tactics)):
        # A struct is never NULL itself, so a NULL value counts.
        count = F.count_distinct(F.struct(d)) if values is None else F.lit(len(set(values))).cast("bigint")
        selected.append(count.alias(f"{d}s_selected"))
    counts = combinations.agg(
        *selected, F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("marketing_records")
    )
    days = fb.agg(F.count(F.lit(1)).alias("business_days"))
    dates = [F.lit(day).cast("date").alias(name) for name, day in (("start_date", filters.start), ("end_date", filters.end))]
    return counts.select(*dates, *counts.columns).crossJoin(days)
