"""Ad rows summed once at the two grains that the dashboard's views are built from.

Most views group the ad rows by a subset of (channel, tactic, state, campaign)
or of (date, channel), under or outside a selection.  The cube holds the sums
at both grains, so one pass over the exports serves them all.  Its size is
bounded by campaign lines plus days x channels, not by ad rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ratios import div, money, ratio0
from adlens.operators.aggregates import MEASURES, to_output
from adlens.operators.filters import Filters, flag_selected
from adlens.operators.model import CAMPAIGN_KEYS

LINE_KEYS = [*CAMPAIGN_KEYS, "selected"]
DAY_KEYS = ["date", "channel", "selected"]


def dashboard_cube(marketing: DataFrame, filters: Filters) -> DataFrame:
    """Measure sums at campaign-line grain and at day grain, split by selection.

    One aggregation over the ad rows with two grouping sets; map-side partial
    aggregation collapses hot campaigns before the shuffle.  ``grain`` tells
    the two apart ('line' or 'day'), since a grouping key can itself be NULL.
    """
    cols = [*CAMPAIGN_KEYS, "date", "selected"]
    return flag_selected(marketing, filters).groupingSets([LINE_KEYS, DAY_KEYS], *cols).agg(
        *[F.sum(m).alias(m) for m in MEASURES],
        F.sum("roas").alias("roas_sum"),
        F.count("roas").alias("roas_count"),
        F.max("roas").alias("max_roas"),
        F.max("spend").alias("max_spend"),
        F.count(F.lit(1)).alias("rows"),
        F.when(F.grouping("date") == 1, F.lit("line")).otherwise(F.lit("day")).alias("grain"),
    )


def value_bounds(business: DataFrame, cube: DataFrame) -> DataFrame:
    """Ranges bounding the selectors, as one row, whatever the cube's selection.

    The cube is read once: it is brought to one row per day and one for all
    campaign lines together, and these meet the ledger rows in a full join.
    Daily values are those of ledger rows; a day without ads has spent 0.
    """
    is_line = F.col("grain") == "line"
    # At day grain a date's channels add up; at line grain the date is NULL.
    line_key = [F.when(is_line, F.col(k)).alias(k) for k in CAMPAIGN_KEYS]
    totals = cube.groupBy("grain", "date", *line_key).agg(
        *[F.sum(m).alias(m) for m in ("clicks", "spend", "attributed_revenue")],
        F.max("max_roas").alias("row_roas"),
        F.max("max_spend").alias("row_spend"),
    )
    whole_line = is_line & F.concat(*CAMPAIGN_KEYS).isNotNull()
    days = totals.groupBy("grain", "date").agg(
        *[F.max(F.when(~is_line, F.col(m))).alias(m) for m in ("clicks", "spend", "attributed_revenue")],
        F.max(F.when(whole_line, F.col("spend"))).alias("campaign_spend"),
        F.max("row_roas").alias("row_roas"),
        F.max("row_spend").alias("row_spend"),
    )
    ledger = business.select("date", "orders", F.lit(True).alias("in_ledger"))
    both = ledger.join(days, "date", "full").withColumn("day_spend", F.coalesce(money("spend"), F.lit(0.0)))

    def daily(value):
        return F.when(F.col("in_ledger"), value)

    return to_output(
        both.agg(
            F.min(daily(F.col("date"))).alias("min_date"),
            F.max(daily(F.col("date"))).alias("max_date"),
            F.max("row_roas").alias("max_row_roas"),
            F.max(money("row_spend")).alias("max_row_spend"),
            F.max(money("campaign_spend")).alias("max_campaign_spend"),
            F.min(daily(F.col("day_spend"))).alias("min_daily_spend"),
            F.max(daily(F.col("day_spend"))).alias("max_daily_spend"),
            F.max(daily(F.coalesce(ratio0("attributed_revenue", "spend"), F.lit(0.0)))).alias("max_daily_roas"),
            F.max(daily(div("orders", "clicks"))).alias("max_daily_conversion_rate"),
        )
    )
