"""The daily business ledger: one row per day as entered (no key is enforced).

Typed as::

    date date, orders, new_orders, new_customers bigint,
    total_revenue, gross_profit, cogs decimal(18,4), aov, gross_margin double
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.numeric import parse_count, parse_money
from adlens.functions.ratios import ratio
from adlens.sources.exports import DateLike, in_window, parse_date
from adlens.sources.layout import BUSINESS_ALIASES, normalize_columns

LEDGER_COUNTS = ("orders", "new_orders", "new_customers")
LEDGER_MONEY = ("total_revenue", "gross_profit", "cogs")
LEDGER_MEASURES = LEDGER_COUNTS + LEDGER_MONEY

BUSINESS_COLUMNS = ("date",) + LEDGER_MEASURES + ("aov", "gross_margin")


def business_rows(raw: DataFrame, window: tuple[DateLike, DateLike] | None = None) -> DataFrame:
    """Type the raw ledger and add order value and gross margin.

    A date entered twice stays as two rows.  ``window`` keeps an inclusive
    range of days and is applied to the raw text, so it reaches the scan.
    """
    df = normalize_columns(raw, BUSINESS_ALIASES)
    missing = [c for c in ("date",) + LEDGER_MEASURES if c not in df.columns]
    if missing:
        raise ValueError("the business ledger lacks the column(s): " + ", ".join(missing))
    if window is not None:
        df = df.where(in_window(*window))
    typed = df.select(
        parse_date("date").alias("date"),
        *[parse_count(c).alias(c) for c in LEDGER_COUNTS],
        *[parse_money(c).alias(c) for c in LEDGER_MONEY],
    )
    return typed.withColumns(
        {
            "aov": ratio("total_revenue", "orders"),
            "gross_margin": ratio("gross_profit", "total_revenue"),
        }
    )
