"""The planning views add up, and a spelling repair is complete and loses nothing."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from adlens.operators.filters import Filters
from adlens.operators.spelling import spelling_repairs, with_repairs

# The text cells are made up for the test: no-break and ideographic spaces, case, ties.
ROWS = [
    ("Search", "CA", "Spring  Sale ", 1),
    ("search ", "ca", "Spring Sale", 2),
    ("Search", "CA", "spring sale", 4),
    ("Search", None, "Spring Sale", 8),
    (None, " ", "　", 16),
    ("Search", "", "Sprïng Sale", 32),
]


@pytest.fixture()
def marketing(spark):
    rows = spark.createDataFrame(ROWS, "tactic string, state string, campaign string, spend int")
    return rows.withColumn("attributed_revenue", F.col("spend") * 2)


def test_spellings_take_their_most_frequent_form(marketing):
    repairs = {(r["column_name"], r["spelling"]): tuple(r)[2:5] for r in spelling_repairs(marketing).collect()}
    assert repairs == {
        ("tactic", "search "): ("Search", 1, 2),
        ("state", "ca"): ("CA", 1, 2),
        ("state", " "): ("", 1, 16),
        ("campaign", "Spring  Sale "): ("Spring Sale", 1, 1),
        ("campaign", "spring sale"): ("Spring Sale", 1, 4),
        ("campaign", "　"): ("", 1, 16),
    }


def test_a_second_repair_finds_nothing_and_no_row_is_lost(marketing):
    repaired = with_repairs(marketing, spelling_repairs(marketing))
    assert spelling_repairs(repaired).count() == 0
    assert sorted(r["spend"] for r in repaired.collect()) == [r[3] for r in ROWS]
    assert spelling_repairs(marketing.limit(0)).count() == 0
