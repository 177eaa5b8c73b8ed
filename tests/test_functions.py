"""Column functions: measure coercion, guarded ratios, calendar parts, display formats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.functions import (
    currency,
    day_name,
    div,
    iso_day_number,
    iso_week,
    iso_week_year,
    month_name,
    parse_count,
    parse_money,
    percentage,
    ratio,
    ratio0,
    ratio_text,
)

# Cells as exports deliver them, made up for the test.
CELLS = [
    ("1234", Decimal("1234.0000"), 1234),
    ("-12.05", Decimal("-12.0500"), -12),
    (" 7.5\t", Decimal("7.5000"), 8),
    ("1.2e+03", Decimal("1200.0000"), 1200),
    ("+5", Decimal("5.0000"), 5),
    (".5", Decimal("0.5000"), 1),
    ("5.", Decimal("5.0000"), 5),
    ("1,234", Decimal("0.0000"), 0),
    ("$5", Decimal("0.0000"), 0),
    ("12.00 USD", Decimal("0.0000"), 0),
    ("N/A", Decimal("0.0000"), 0),
    ("n/a", Decimal("0.0000"), 0),
    ("null", Decimal("0.0000"), 0),
    ("-", Decimal("0.0000"), 0),
    ("#VALUE!", Decimal("0.0000"), 0),
    ("NaN", Decimal("0.0000"), 0),
    ("inf", Decimal("0.0000"), 0),
    ("1d", Decimal("0.0000"), 0),
    ("", Decimal("0.0000"), 0),
    (None, Decimal("0.0000"), 0),
    ("1e30", Decimal("0.0000"), 0),
    ("١٢", Decimal("0.0000"), 0),
]


def test_measure_cells_are_coerced(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CELLS], "cell string")
    got = df.select("cell", parse_money("cell").alias("m"), parse_count("cell").alias("n")).collect()
    assert [(r["cell"], r["m"], r["n"]) for r in got] == CELLS


def test_ratio_policies(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0), (1.0, -2.0), (None, 1.0)], "a double, b double")
    got = df.select(ratio("a", "b").alias("r"), ratio0("a", "b").alias("r0"), div("a", "b").alias("d")).collect()
    assert [tuple(r) for r in got] == [(0.5, 0.5, 0.5), (None, 0.0, None), (None, 0.0, -0.5), (None, 0.0, None)]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 3),)], "d date")
    got = df.select(
        day_name("d"), month_name("d"), iso_week("d"), iso_week_year("d"), iso_day_number("d")
    ).collect()
    assert [tuple(r) for r in got] == [("Monday", "December", 1, 2025, 1), ("Sunday", "January", 53, 2020, 7)]


def _py_currency(x):
    return "$0" if x is None or x == 0 else "$" + f"{x:,.0f}"


def _py_ratio(x):
    return "0.0x" if x is None else f"{x:.2f}x"


def _py_percentage(x):
    return "0%" if x is None else f"{x * 100:.1f}%"


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1e9, max_value=1e9, allow_nan=False)), min_size=200,
                max_size=200))
def test_formats_match_python_formatting(spark, values):
    values = values + [0.0, 0.125, 2.675, 1234.5, 1235.5, -1234.56, 0.0005, 9.995]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(currency("x").alias("c"), ratio_text("x").alias("r"), percentage("x").alias("p")).collect()
    for v, r in zip(values, got):
        assert (r["c"], r["r"], r["p"]) == (_py_currency(v), _py_ratio(v), _py_percentage(v)), v


def test_percentage_with_two_decimals(spark):
    df = spark.createDataFrame([(0.0125,), (None,)], "x double")
    assert [r[0] for r in df.select(percentage("x", 2)).collect()] == ["1.25%", "0%"]


def test_coercion_runs_without_python_workers(spark):
    df = spark.createDataFrame([("1",)], "cell string").select(parse_money("cell"), parse_count("cell"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


@pytest.mark.parametrize("text", ["2024-13-01", "30/12/2024", "2024-1-5x"])
def test_malformed_date_raises(spark, text):
    from adlens.sources.exports import parse_date

    with pytest.raises(Exception, match="malformed date"):
        spark.createDataFrame([(text,)], "date string").select(parse_date("date")).collect()


def test_well_formed_dates_parse(spark):
    from adlens.sources.exports import parse_date

    got = spark.createDataFrame([("2024-02-29",), (None,)], "date string").select(parse_date("date")).collect()
    assert [r[0] for r in got] == [dt.date(2024, 2, 29), None]


def test_reported_formats_are_plain_expressions(spark):
    df = spark.createDataFrame([(1.0,)], "x double").select(currency("x"), ratio_text("x"), percentage("x"))
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()
