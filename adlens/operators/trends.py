"""Daily analysis: calendar parts, profitability, customer mix, unit economics,
weekly and weekday views, percentile benchmarks, alerts and histograms.

All but the alerts on single campaigns run on the daily table: one row per ledger row, a few
thousand rows however large the ad data grows.  That bound is what makes the
global windows and exact percentiles below safe.

The daily table keeps money as exact decimals until output, so sums over days
are exact too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.calendar import day_name, iso_day_number, iso_week, iso_week_year, month_name
from adlens.functions.ratios import div, money
from adlens.operators.aggregates import sorted_mean, to_output
from adlens.operators.model import DAILY_COMBINED_COLUMNS

ANALYSIS_COLUMNS = DAILY_COMBINED_COLUMNS + (
    "day_of_week", "week", "month", "marketing_profit", "marketing_margin",
    "new_customer_rate", "returning_customer_rate", "conversion_rate", "rpc", "cpa", "ltv",
)


def daily_analysis(daily: DataFrame) -> DataFrame:
    """Enrich each daily row (money exact) with the dashboard's 11 derived columns.

    ``gross_margin`` is recomputed unguarded; every division is NULL on a zero
    divisor.  ``conversion_rate`` divides all orders by ad clicks and ``ltv``
    a day's revenue by its new customers: the formulas the dashboard uses.
    """
    ncr = div("new_customers", "orders")
    profit = money("attributed_revenue") - money("spend")
    enriched = daily.withColumns(
        {
            "gross_margin": div("gross_profit", "total_revenue"),
            "day_of_week": day_name("date"),
            "week": iso_week("date"),
            "month": month_name("date"),
            "marketing_profit": profit,
            "marketing_margin": div(profit, "attributed_revenue"),
            "new_customer_rate": ncr,
            "returning_customer_rate": F.lit(1.0) - ncr,
            "conversion_rate": div("orders", "clicks"),
            "rpc": div("attributed_revenue", "clicks"),
            "cpa": div("spend", "new_customers"),
            "ltv": div("total_revenue", "new_customers"),
        }
    )
    return enriched.select(*ANALYSIS_COLUMNS)


def revenue_spend_trend(analysis: DataFrame) -> DataFrame:
    """Daily spend against total and attributed revenue, in date order."""
    return to_output(analysis.select("date", "spend", "total_revenue", "attributed_revenue")).orderBy("date")


def profitability_trend(analysis: DataFrame) -> DataFrame:
    """Daily gross margin, marketing profit and marketing margin."""
    return analysis.select("date", "gross_margin", "marketing_profit", "marketing_margin").orderBy("date")


def customer_mix(analysis: DataFrame) -> DataFrame:
    """Daily new and returning orders and the new-customer rate.

    ``returning_orders`` is orders minus new orders, negative on dirty days.
    """
    return analysis.select(
        "date",
        "new_orders",
        (F.col("orders") - F.col("new_orders")).alias("returning_orders"),
        "new_customer_rate",
        "returning_customer_rate",
    ).orderBy("date")


def _exact_mean(c: str) -> Column:
    """Mean of an exact decimal column: its exact sum over the row count."""
    return (F.sum(c).cast("double") / F.count(F.lit(1))).alias(c)


def day_of_week_performance(analysis: DataFrame) -> DataFrame:
    """Mean daily spend, revenue and attributed revenue per weekday, Monday first."""
    return (
        analysis.groupBy(iso_day_number("date").alias("day_number"), F.col("day_of_week"))
        .agg(_exact_mean("spend"), _exact_mean("total_revenue"), _exact_mean("attributed_revenue"))
        .orderBy("day_number")
    )


def monthly_performance(analysis: DataFrame) -> DataFrame:
    """Sums per calendar month, each year's months apart, and the blended ratios of these sums."""
    sums = analysis.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        *[F.sum(c).alias(c) for c in ("spend", "total_revenue", "attributed_revenue", "new_customers")]
    )
    ratios = {
        "roas": div("attributed_revenue", "spend"),
        "mer": div("total_revenue", "spend"),
        "cac": div("spend", "new_customers"),
    }
    return to_output(sums.withColumns(ratios)).orderBy("month_start")


def weekly_performance(analysis: DataFrame, by_year: bool = False) -> DataFrame:
    """Sums and ROAS per ISO week number.

    By default the same week number of different years is one group, as the
    dashboard pools them; ``by_year=True`` keeps ISO week-numbering years apart.
    """
    keys = [iso_week_year("date").alias("week_year")] if by_year else []
    keys.append(F.col("week"))
    sums = analysis.groupBy(*keys).agg(
        F.sum("spend").alias("spend"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("attributed_revenue").alias("attributed_revenue"),
    )
    order = ["week_year", "week"] if by_year else ["week"]
    return to_output(sums.withColumn("roas", div("attributed_revenue", "spend"))).orderBy(*order)


def unit_economics_summary(analysis: DataFrame) -> DataFrame:
    """Means of the daily conversion rate, revenue per click, CPA and LTV.

    Means of daily ratios, not ratios of sums; NULL days are skipped.  The
    table has one row per ledger day, so each mean is taken exactly in sorted
    order and does not depend on partitioning.
    """
    return analysis.agg(
        sorted_mean("conversion_rate").alias("avg_conversion_rate"),
        sorted_mean("rpc").alias("avg_rpc"),
        sorted_mean("cpa").alias("avg_cpa"),
        sorted_mean("ltv").alias("avg_ltv"),
    )


# The dashboard's benchmark percentiles: (output column, metric, percentile).
BENCHMARKS = (("spend_p75", "spend", 0.75), ("roas_p25", "roas", 0.25), ("conversion_rate_p25", "conversion_rate", 0.25))


def _metric_values(analysis: DataFrame, metrics: list[str]) -> DataFrame:
    """Long form (metric, value) of the non-NULL values of ``metrics``."""
    stacked = analysis.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), money(m).alias("value")) for m in metrics])
        ).alias("kv")
    ).select("kv.metric", "kv.value")
    return stacked.where(F.col("value").isNotNull())


def interpolated_percentiles(analysis: DataFrame, spec=BENCHMARKS) -> DataFrame:
    """Exact percentiles by linear interpolation, one row, one column per spec.

    For ``n`` sorted values ``v`` the ``p`` percentile sits at ``(n - 1) * p``:
    ``v[i] + (pos - i) * (v[i + 1] - v[i])`` with ``i = floor(pos)``.  Values
    are numbered within each metric by a window partitioned by metric over the
    day-grain table, then one conditional aggregate picks ``v[i]`` and
    ``v[i + 1]`` for every spec.  No values give NULL.
    """
    metrics = sorted({m for _, m, _ in spec})
    values = _metric_values(analysis, metrics)
    numbered = values.select(
        "metric",
        "value",
        (F.row_number().over(Window.partitionBy("metric").orderBy("value")) - 1).alias("i"),
        F.count(F.lit(1)).over(Window.partitionBy("metric")).alias("n"),
    )
    picks = []
    for name, metric, p in spec:
        mine = F.col("metric") == F.lit(metric)
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        at = F.floor(pos)
        picks += [
            F.max(F.when(mine & (F.col("i") == at), F.col("value"))).alias(f"{name}__lo"),
            F.max(F.when(mine & (F.col("i") == at + 1), F.col("value"))).alias(f"{name}__hi"),
            F.max(F.when(mine, pos)).alias(f"{name}__pos"),
        ]
    picked = numbered.agg(*picks)
    out = []
    for name, _, _ in spec:
        lo, hi, pos = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__pos")
        frac = pos - F.floor(pos)
        out.append(F.when(hi.isNull() | (frac == 0), lo).otherwise(lo + frac * (hi - lo)).alias(name))
    return picked.select(*out)


def benchmarks(analysis: DataFrame) -> DataFrame:
    """p75 of daily spend, p25 of daily ROAS and of daily conversion rate."""
    return interpolated_percentiles(analysis, BENCHMARKS)


def _alert_counts(spend: Column, roas: Column, conversion: Column) -> list[Column]:
    return [
        F.count_if(money("spend") > spend).alias("high_spend_days"),
        F.count_if(F.col("roas") < roas).alias("low_roas_days"),
        F.count_if(F.col("conversion_rate") < conversion).alias("low_conversion_days"),
    ]


def percentile_alerts(analysis: DataFrame) -> DataFrame:
    """The benchmarks and counts of days beyond them, strictly.

    The benchmarks are one row, paired with every day by a single-row cross
    join; a NULL value or threshold never counts.
    """
    bench = benchmarks(analysis)
    counts = analysis.crossJoin(bench).agg(
        *_alert_counts(F.col("spend_p75"), F.col("roas_p25"), F.col("conversion_rate_p25"))
    )
    return bench.crossJoin(counts)


def threshold_alerts(
    analysis: DataFrame,
    spend: float | None = None,
    roas: float | None = None,
    conversion_pct: float | None = None,
) -> DataFrame:
    """Counts of days with spend above, ROAS below and conversion below thresholds.

    The conversion threshold is given in percent.  An unset threshold falls
    back to its percentile benchmark.
    """
    if spend is not None and roas is not None and conversion_pct is not None:
        return analysis.agg(
            *_alert_counts(F.lit(float(spend)), F.lit(float(roas)), F.lit(float(conversion_pct) / 100.0))
        )
    joined = analysis.crossJoin(benchmarks(analysis))
    s = F.lit(float(spend)) if spend is not None else F.col("spend_p75")
    r = F.lit(float(roas)) if roas is not None else F.col("roas_p25")
    c = F.lit(float(conversion_pct) / 100.0) if conversion_pct is not None else F.col("conversion_rate_p25")
    return joined.agg(*_alert_counts(s, r, c))


HISTOGRAM_METRICS = ("spend", "roas", "conversion_rate")


def metric_histogram(analysis: DataFrame, metrics=HISTOGRAM_METRICS, bins: int = 20) -> DataFrame:
    """Days per equal-width bin for each metric.

    Bin ``b`` of a metric with range ``[lo, hi]`` is
    ``min(bins - 1, floor((x - lo) / (hi - lo) * bins))``; the maximum falls in
    the last bin and a constant metric in bin 0.  NULL values and empty bins
    give no row.  The per-metric range is a window over the day-grain table.
    """
    values = _metric_values(analysis, list(metrics))
    w = Window.partitionBy("metric")
    ranged = values.select(
        "metric", "value", F.min("value").over(w).alias("lo"), F.max("value").over(w).alias("hi")
    )
    width = F.col("hi") - F.col("lo")
    raw_bin = F.floor((F.col("value") - F.col("lo")) / width * F.lit(float(bins)))
    binned = ranged.select(
        "metric", "lo", "hi",
        F.when(width == 0, F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).cast("int").alias("bin"),
    )
    counted = binned.groupBy("metric", "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("days"))
    b = F.col("bin").cast("double")
    return counted.select(
        "metric",
        "bin",
        (F.col("lo") + (b * width) / F.lit(float(bins))).alias("bin_start"),
        (F.col("lo") + ((b + F.lit(1.0)) * width) / F.lit(float(bins))).alias("bin_end"),
        "days",
    ).orderBy("metric", "bin")


def channel_week_over_week(fm: DataFrame) -> DataFrame:
    """Per channel and ISO week: spend, attributed revenue and ROAS, with the
    change from the channel's previous week present.

    The weekly table has one row per channel and week, so the ``lag`` window
    partitioned by channel runs on a small, bounded table.
    """
    weekly = (
        fm.where(F.col("channel").isNotNull())
        .groupBy("channel", iso_week_year("date").alias("week_year"), iso_week("date").alias("week"))
        .agg(F.sum("spend").alias("spend"), F.sum("attributed_revenue").alias("attributed_revenue"))
    )
    weekly = to_output(weekly).withColumn("roas", div("attributed_revenue", "spend"))
    w = Window.partitionBy("channel").orderBy("week_year", "week")
    return weekly.select(
        "channel", "week_year", "week", "spend", "attributed_revenue", "roas",
        (F.col("spend") - F.lag("spend").over(w)).alias("spend_change"),
        (F.col("roas") - F.lag("roas").over(w)).alias("roas_change"),
    ).orderBy("channel", "week_year", "week")


def campaign_spend_anomalies(marketing: DataFrame, days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Days on which a campaign's spend departs sharply from its own last ``days`` days.

    Days without rows between a campaign's first and last date count as 0.  The
    windows run over day totals, so a campaign never has more rows in one than
    it has days.
    """
    campaign = Window.partitionBy("channel", "campaign").orderBy("date")
    totals = marketing.groupBy("channel", "campaign", "date").agg(F.sum("spend").cast("double").alias("total"))
    until = F.coalesce(F.date_sub(F.lead("date").over(campaign), 1), F.col("date"))
    every_day = totals.withColumn("until", until).select(
        "channel", "campaign", F.col("date").alias("from"), "total", F.explode(F.sequence("date", "until")).alias("date")
    )
    spend = F.when(F.col("date") == F.col("from"), F.col("total")).otherwise(0.0)
    before = campaign.rowsBetween(-days, -1)
    known = every_day.withColumn("spend", spend).withColumns(
        {
            "earlier": F.count("spend").over(before),
            "expected_spend": F.avg("spend").over(before),
            "sd": F.stddev_pop("spend").over(before),
        }
    )
    departure = F.col("spend") - F.col("expected_spend")
    sharp = known.where((F.col("earlier") == days) & (F.col("sd") > 0) & (F.abs(departure) > deviations * F.col("sd")))
    return sharp.select(
        "channel", "campaign", "date", "spend", "expected_spend", (departure / F.col("sd")).alias("deviations")
    )
