"""What a dollar spent in each channel brings in, estimated from the ledger.

Ordinary least squares over days: total revenue on the day's spend per channel,
with an intercept for every calendar month and an effect for every weekday, so
that season and weekday are not credited to ads.  Spark reduces all days to
their sums per month and weekday; the equations of these few sums are solved
exactly, in fractions, so that it is certain which coefficients the data
determines, and the order of rows changes nothing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.numeric import MONEY


def _sums(ledger: DataFrame, by_channel: DataFrame, channels: Sequence[str]) -> list[dict]:
    """Per month and weekday: the number of ledger rows, and sums and products of their revenue and spends."""
    of = lambda value, c: F.coalesce(F.sum(F.when(F.col("channel") == c, F.col(value))), F.lit(0)).cast(MONEY)
    days = by_channel.groupBy("date").agg(
        *[of("spend", c).alias(f"x{i}") for i, c in enumerate(channels)],
        *[of("attributed_revenue", c).alias(f"claimed{i}") for i, c in enumerate(channels)],
    )
    values = [f"x{i}" for i in range(len(channels))] + ["y"]
    claimed = [f"claimed{i}" for i in range(len(channels))]
    seen = ledger.select("date", F.coalesce("total_revenue", F.lit(0).cast(MONEY)).alias("y")).join(days, "date", "left")
    seen = seen.na.fill(0, [*values[:-1], *claimed])
    products = [F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for i, a in enumerate(values) for b in values[i:]]
    groups = seen.groupBy(F.trunc("date", "month").alias("month"), F.weekday("date").alias("weekday"))
    found = groups.agg(F.count("*").alias("n"), *[F.sum(v).alias(v) for v in values + claimed], *products)
    return [row.asDict() for row in found.orderBy("month", "weekday").collect()]


def _equations(sums: list[dict], values: list[str]) -> list[list[Fraction]]:
    """All products of the regressors and the revenue with each other: months, weekdays, spends, revenue."""
    effects = [("month", m) for m in sorted({r["month"] for r in sums})] + [("weekday", d) for d in range(7)]
    place = {name: i for i, name in enumerate([*effects, *values])}
    table = [[Fraction(0)] * len(place) for _ in place]

    def add(a: object, b: object, amount: object) -> None:
        table[place[a]][place[b]] += Fraction(amount)
        if a != b:
            table[place[b]][place[a]] += Fraction(amount)

    for r in sums:
        own = [("month", r["month"]), ("weekday", r["weekday"])]
        add(*own, r["n"])
        for effect in own:
            add(effect, effect, r["n"])
            for v in values:
                add(effect, v, r[v])
        for i, a in enumerate(values):
            for b in values[i:]:
                add(a, b, r[f"{a}*{b}"])
    return table


def _eliminate(table: list[list[Fraction]], count: int) -> tuple[list[list[Fraction]], int]:
    """What is left of the other products once the first ``count`` regressors explain all they can, and their rank."""
    rank = 0
    for _ in range(count):
        first, rest = table[0], [row[1:] for row in table[1:]]
        if first[0]:
            rank += 1
            shares = [row[0] / first[0] for row in table[1:]]
            rest = [[x - s * f for x, f in zip(row, first[1:], strict=True)] if s else row for row, s in zip(rest, shares, strict=True)]
        table = rest
    return table, rank


def channel_revenue(ledger: DataFrame, by_channel: DataFrame, channels: Sequence[str]) -> DataFrame:
    """One row per channel: ``revenue_per_dollar``, its ``standard_error`` and the ``platform_roas``.

    ``ledger`` has one observation per row, repeated dates included;
    ``by_channel`` the spend per date and channel.  A coefficient that the data
    does not determine is NULL, and so is its error; without residual degrees of
    freedom every error is.  ``platform_roas`` is what the ad platforms claim
    over the same observations, NULL without spend.
    """
    sums = _sums(ledger, by_channel, channels)
    values = [f"x{i}" for i in range(len(channels))] + ["y"]
    table = _equations(sums, values)
    spends, rank = _eliminate(table, len(table) - len(values))
    unexplained, more = _eliminate(spends, len(channels))
    freedom = sum(r["n"] for r in sums) - rank - more
    rows = []
    for i, channel in enumerate(channels):
        # With the other channels explained, what is left of this one's spend alone decides its coefficient.
        order = [j for j in range(len(channels)) if j != i] + [i, len(channels)]
        (own, with_revenue), _ = _eliminate([[spends[a][b] for b in order] for a in order], len(channels) - 1)[0]
        coefficient = float(with_revenue / own) if own else None
        error = math.sqrt(unexplained[0][0] / freedom / own) if own and freedom > 0 else None
        spend, claimed = (sum(r[f"{name}{i}"] for r in sums) for name in ("x", "claimed"))
        rows.append((channel, coefficient, error, float(Fraction(claimed) / Fraction(spend)) if spend else None))
    schema = "channel string, revenue_per_dollar double, standard_error double, platform_roas double"
    return ledger.sparkSession.createDataFrame(rows, schema)
