"""Revenue per dollar against a direct least-squares solution of the whole table."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from adlens import MarketingData
from adlens.operators.model import daily_channel_sums
from adlens.operators.revenue_model import channel_revenue

CHANNELS = ["A", "B", "C"]


def _tables(spark, days):
    """Ledger and daily spend from rows (date, revenue, spend per channel)."""
    ledger = spark.createDataFrame([(d, y) for d, y, _ in days], "date date, total_revenue double")
    spends = {(d, c): x for d, _, xs in days for c, x in zip(CHANNELS, xs, strict=True) if x is not None}
    ads = spark.createDataFrame(
        [(d, c, float(x), 2.0 * x) for (d, c), x in spends.items()], "date date, channel string, spend double, attributed_revenue double"
    )
    money = "CAST({0} AS DECIMAL(18,4)) AS {0}"
    return (
        ledger.selectExpr("date", money.format("total_revenue")),
        ads.selectExpr("date", "channel", money.format("spend"), money.format("attributed_revenue")),
    )


def _direct(dates, revenue, spends):
    """Coefficients and errors by singular values."""
    months = sorted({(d.year, d.month) for d in dates})
    effects = [[(d.year, d.month) == m for m in months] + [d.weekday() == w for w in range(7)] for d in dates]
    x, y = np.hstack([np.array(spends, float), np.array(effects, float)]), np.array(revenue, float)
    scale = np.abs(x).max(axis=0)
    scale[scale == 0] = 1
    solution, _, rank, _ = np.linalg.lstsq(x / scale, y, rcond=1e-10)
    variance = ((y - x / scale @ solution) ** 2).sum() / (len(y) - rank)
    errors = np.sqrt(variance * np.diag(np.linalg.pinv((x / scale).T @ (x / scale), rcond=1e-10)))
    return (solution / scale)[:3], (errors / scale)[:3]


def test_equals_the_direct_solution(spark, sf_small):
    data = MarketingData.from_folder(spark, sf_small)
    by_channel = daily_channel_sums(data.marketing())
    channels = [e.channel for e in data.exports]
    found = channel_revenue(data.business(), by_channel, channels).collect()
    spend = {(r["date"], r["channel"]): (float(r["spend"]), float(r["attributed_revenue"])) for r in by_channel.collect()}
    ledger = data.business().collect()
    xs = [[spend.get((r["date"], c), (0, 0))[0] for c in channels] for r in ledger]
    slopes, errors = _direct([r["date"] for r in ledger], [float(r["total_revenue"]) for r in ledger], xs)
    assert [r["revenue_per_dollar"] for r in found] == pytest.approx(slopes, rel=1e-6)
    assert [r["standard_error"] for r in found] == pytest.approx(errors, rel=1e-6)
    claimed = [sum(spend.get((r["date"], c), (0, 0))[1] for r in ledger) for c in channels]
    assert [r["platform_roas"] for r in found] == pytest.approx(np.array(claimed) / np.sum(xs, axis=0))


def test_what_the_data_does_not_determine_is_null(spark):
    """B spends the same every day of a month, C nothing at all; a date in the ledger twice counts twice."""
    random = np.random.default_rng(1)
    dates = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    days = [(d, 100.0 * d.month + 3 * x, (x, 10 * d.month, None)) for d, x in zip(dates, random.integers(1, 99, 90).tolist(), strict=True)]
    a, b, c = channel_revenue(*_tables(spark, days + days[:1]), CHANNELS).collect()
    assert (a["revenue_per_dollar"], a["standard_error"], a["platform_roas"]) == (3.0, 0.0, 2.0)
    assert (b["revenue_per_dollar"], b["standard_error"], b["platform_roas"]) == (None, None, 2.0)
    assert (c["revenue_per_dollar"], c["standard_error"], c["platform_roas"]) == (None, None, None)


def test_too_few_days_give_no_error(spark):
    assert [tuple(r)[1:] for r in channel_revenue(*_tables(spark, []), CHANNELS).collect()] == [(None, None, None)] * 3
    one = [(dt.date(2024, 1, d), float(y), (x, None, None)) for d, y, x in ((1, 10, 1), (8, 30, 2))]
    assert tuple(channel_revenue(*_tables(spark, one), CHANNELS).first())[1:] == (20.0, None, 2.0)
