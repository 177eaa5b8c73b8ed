"""Headline KPIs, attribution views and the one-row business insight.

These combine totals from different tables: marketing totals from the filtered
ad rows (FM), business totals from the ledger in the date range (FB) and the
daily table.  Each total is a one-row global aggregate, so the cross joins that
combine them pair single rows.  Empty sums are 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.numeric import MONEY
from adlens.functions.ratios import div, div0
from adlens.operators.aggregates import grand_total, measure_sums, to_output, total_sums

KPI_COLUMNS = (
    "total_spend", "total_revenue", "total_attributed_revenue", "total_impressions", "total_clicks",
    "total_orders", "total_new_customers", "overall_roas", "mer", "cac",
)


def _business_totals(fb: DataFrame) -> DataFrame:
    zero_money = F.lit(0).cast(MONEY)
    zero = F.lit(0).cast("bigint")
    return fb.agg(
        F.coalesce(F.sum("total_revenue"), zero_money).alias("total_revenue"),
        F.coalesce(F.sum("orders"), zero).alias("total_orders"),
        F.coalesce(F.sum("new_customers"), zero).alias("total_new_customers"),
    )


def _with_headline_ratios(ads: DataFrame, fb: DataFrame) -> DataFrame:
    """One row of ad totals beside the business totals and the headline ratios."""
    named = ads.withColumnsRenamed(
        {
            "spend": "total_spend",
            "attributed_revenue": "total_attributed_revenue",
            "impressions": "total_impressions",
            "clicks": "total_clicks",
        }
    )
    return named.crossJoin(_business_totals(fb)).withColumns(
        {
            "overall_roas": div0("total_attributed_revenue", "total_spend"),
            "mer": div0("total_revenue", "total_spend"),
            "cac": div0("total_spend", "total_new_customers"),
        }
    )


def kpi_totals(fm: DataFrame, fb: DataFrame) -> DataFrame:
    """One row of exact totals and the headline ratios (0 on a zero divisor).

    MER and CAC set filtered spend against business totals that follow only
    the date range.
    """
    return _with_headline_ratios(grand_total(fm), fb).select(*KPI_COLUMNS)


def kpi_summary(fm: DataFrame, fb: DataFrame) -> DataFrame:
    """Headline KPI tiles: spend, revenue, attributed revenue, reach, ROAS, MER, CAC."""
    return to_output(kpi_totals(fm, fb))


def attribution_sums(ads: DataFrame, fb: DataFrame) -> DataFrame:
    """What the attribution views need of each channel, from one pass over the ad rows.

    ``ads`` are ad rows, or their sums per day, flagged by ``selected``.
    ``spend`` and ``attributed_revenue`` are those of selected rows, and
    ``selected`` tells whether there are any.  ``daily_attributed`` is the
    channel's part in the daily table's attributed revenue: selected or not,
    and once for every ledger row of the day.
    """

    def chosen(measure: str) -> Column:
        return F.sum(F.when(F.col("selected"), F.col(measure))).alias(measure)

    days = ads.groupBy("date", "channel").agg(
        chosen("spend"),
        chosen("attributed_revenue"),
        F.max("selected").alias("selected"),
        F.sum("attributed_revenue").alias("day_attributed"),
    )
    ledger = fb.groupBy("date").agg(F.count(F.lit(1)).cast("int").alias("ledger_rows"))
    held = F.col("day_attributed") * F.coalesce(F.col("ledger_rows"), F.lit(0))
    return days.join(ledger, "date", "left").groupBy("channel").agg(
        F.sum("spend").alias("spend"),
        F.sum("attributed_revenue").alias("attributed_revenue"),
        F.max("selected").alias("selected"),
        F.sum(held).alias("daily_attributed"),
    )


def _channels_total(column: str) -> Column:
    """Sum over all channels: a window over one row per channel."""
    return F.sum(column).over(Window.partitionBy())


def channel_attribution(sums: DataFrame) -> DataFrame:
    """Per channel: filtered attributed revenue and its share of the daily table's.

    Takes :func:`attribution_sums`.  The denominator covers all ad rows of
    business days, unfiltered by spend or ROAS, so the shares need not sum to 1.
    """
    pct = div("attributed_revenue", _channels_total("daily_attributed"))
    shares = sums.withColumn("attribution_pct", pct).where("selected")
    return to_output(shares.select("channel", "attributed_revenue", "attribution_pct"))


def attribution_share(sums: DataFrame) -> DataFrame:
    """Channel attribution rescaled to sum to one, as the attribution pie shows.

    Takes :func:`attribution_sums`.  Rescaling the shares by their total equals
    each channel's attributed revenue over the channels' total.  NULL when that
    total is 0 or the channel's share is undefined.
    """
    pct = div("attributed_revenue", _channels_total("daily_attributed"))
    share = div("attributed_revenue", _channels_total("attributed_revenue"))
    shares = sums.withColumn("share", F.when(pct.isNotNull(), share)).where("selected")
    return shares.select("channel", "share")


FUNNEL_STAGES = ((1, "Total Revenue"), (2, "Attributed Revenue"), (3, "Marketing Spend"))


def attribution_funnel(sums: DataFrame, fb: DataFrame) -> DataFrame:
    """Total revenue and attributed revenue of the daily table, then filtered
    spend, each with its share of total revenue.  Always three rows.

    Takes :func:`attribution_sums`.
    """
    zero_money = F.lit(0).cast(MONEY)
    revenue = fb.agg(F.coalesce(F.sum("total_revenue"), zero_money).alias("s1"))
    ads = sums.agg(
        F.coalesce(F.sum("daily_attributed"), zero_money).alias("s2"),
        F.coalesce(F.sum("spend"), zero_money).alias("s3"),
    )
    wide = revenue.crossJoin(ads)
    stages = ", ".join(f"{order}, '{label}', CAST(s{order} AS DOUBLE)" for order, label in FUNNEL_STAGES)
    long = wide.select(
        F.col("s1"),
        F.expr(f"stack({len(FUNNEL_STAGES)}, {stages}) AS (stage_order, stage, value)"),
    )
    return long.select(
        F.col("stage_order").cast("int").alias("stage_order"),
        "stage",
        "value",
        div("value", "s1").alias("share_of_first"),
    ).orderBy("stage_order")


def attribution_label(pct: Column) -> Column:
    """'strong' above 30 percent, 'moderate' above 15, otherwise 'weak'."""
    return F.when(pct > 30, "strong").when(pct > 15, "moderate").otherwise("weak")


def business_insights(fm: DataFrame, fb: DataFrame) -> DataFrame:
    """One row: attribution percent and label, order value, orders, new customers,
    the best channel and the headline ratios.

    Totals and best channel both come from the sums per channel, so the ad
    rows are read once.  An empty selection still gives the row, with a NULL
    channel.  Channels with equal ROAS rank by name.
    """
    channels = fm.groupBy("channel").agg(*measure_sums()).withColumn("roas", div("attributed_revenue", "spend"))
    rank = F.struct((-F.col("roas")).alias("negative_roas"), "channel")
    best = F.min(F.when(F.col("roas").isNotNull() & F.col("channel").isNotNull(), rank)).alias("best")
    kpis = _with_headline_ratios(channels.agg(*total_sums(), best), fb)
    pct = div0(F.lit(100.0) * F.col("total_attributed_revenue").cast("double"), "total_revenue")
    return kpis.select(
        pct.alias("attribution_pct"),
        attribution_label(pct).alias("attribution_label"),
        div0("total_revenue", "total_orders").alias("avg_order_value"),
        "total_orders",
        "total_new_customers",
        F.col("best.channel").alias("best_channel"),
        (-F.col("best.negative_roas")).alias("best_roas"),
        "overall_roas",
        "mer",
        "cac",
    )


def kpi_change(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Two one-row KPI summaries side by side: one row per metric with its change and rate of change."""

    def metrics(kpis: DataFrame, name: str) -> DataFrame:
        pairs = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in KPI_COLUMNS)
        return kpis.select(F.expr(f"stack({len(KPI_COLUMNS)}, {pairs}) AS (metric, {name})"))

    change = F.col("current") - F.col("previous")
    both = metrics(current, "current").join(metrics(previous, "previous"), "metric")
    return both.withColumns({"change": change, "change_rate": div(change, "previous")})
