"""The marketing model: daily totals, the daily join, campaign lines.

``marketing`` is the fact table and the only large input.  Everything here
aggregates it first and joins after: daily totals are one row per day, so the
join to the ledger moves days, never ad rows (joining raw ad rows to a day
would multiply revenue).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.numeric import MONEY
from adlens.functions.ratios import ratio, ratio0
from adlens.operators.aggregates import MEASURES, summarize, to_output

DAILY_COMBINED_COLUMNS = (
    "date", "orders", "new_orders", "new_customers", "total_revenue", "gross_profit", "cogs",
    "aov", "gross_margin", "impressions", "clicks", "spend", "attributed_revenue",
    "roas", "mer", "cac", "attribution_rate",
)


def daily_channel_sums(marketing: DataFrame) -> DataFrame:
    """Exact measure sums per (date, channel) over every marketing row."""
    return summarize(marketing, ["date", "channel"])


def daily_by_channel(marketing: DataFrame) -> DataFrame:
    """Daily ad totals per channel, with ``roas`` where spend is positive."""
    sums = daily_channel_sums(marketing)
    return to_output(sums.withColumn("roas", ratio("attributed_revenue", "spend")))


def daily_sums(channel_sums: DataFrame) -> DataFrame:
    """Exact measure sums per date, from the per-channel daily sums."""
    return summarize(channel_sums, ["date"])


def day_totals(marketing: DataFrame) -> DataFrame:
    """Exact measure sums per date, straight from the ad rows (one shuffle).

    Money is summed as decimals, so these equal the sums of the per-channel
    daily totals exactly.
    """
    return summarize(marketing, ["date"])


def daily_totals(marketing: DataFrame) -> DataFrame:
    """Daily ad totals across channels; each equals the sum of its channels."""
    return to_output(day_totals(marketing).withColumn("roas", ratio("attributed_revenue", "spend")))


def daily_model(business: DataFrame, day_sums: DataFrame) -> DataFrame:
    """Each ledger row joined to its day's ad totals, money still exact.

    A left join keeps every ledger row, so a date entered twice gets the full
    day's totals twice and ad days without a ledger row drop out.  Missing
    totals, ``aov`` and ``gross_margin`` become 0, and so does ``roas``;
    ``mer``, ``cac`` and ``attribution_rate`` are computed after that and stay
    NULL on a non-positive divisor.

    The day totals are aggregated, so adaptive execution sees their real size
    and broadcasts them when small, falling back to a sort-merge join otherwise.
    """
    zero_money = F.lit(0).cast(MONEY)
    joined = business.join(day_sums, on="date", how="left")
    filled = joined.select(
        "date", "orders", "new_orders", "new_customers", "total_revenue", "gross_profit", "cogs",
        F.coalesce("aov", F.lit(0.0)).alias("aov"),
        F.coalesce("gross_margin", F.lit(0.0)).alias("gross_margin"),
        F.coalesce("impressions", F.lit(0).cast("bigint")).alias("impressions"),
        F.coalesce("clicks", F.lit(0).cast("bigint")).alias("clicks"),
        F.coalesce("spend", zero_money).alias("spend"),
        F.coalesce("attributed_revenue", zero_money).alias("attributed_revenue"),
    )
    return filled.withColumns(
        {
            "roas": ratio0("attributed_revenue", "spend"),
            "mer": ratio("total_revenue", "spend"),
            "cac": ratio("spend", "new_customers"),
            "attribution_rate": ratio("attributed_revenue", "total_revenue"),
        }
    ).select(*DAILY_COMBINED_COLUMNS)


def daily_combined(business: DataFrame, marketing: DataFrame) -> DataFrame:
    """The daily model table with money as ``double``."""
    return to_output(daily_model(business, day_totals(marketing)))


CAMPAIGN_KEYS = ("channel", "tactic", "state", "campaign")

CAMPAIGN_COLUMNS = CAMPAIGN_KEYS + MEASURES + ("ctr", "cpc", "roas")


def campaign_sums(marketing: DataFrame) -> DataFrame:
    """Exact lifetime totals per campaign line with its ratios."""
    sums = summarize(marketing, CAMPAIGN_KEYS)
    return sums.withColumns(
        {
            "ctr": ratio0("clicks", "impressions"),
            "cpc": ratio("spend", "clicks"),
            "roas": ratio("attributed_revenue", "spend"),
        }
    ).select(*CAMPAIGN_COLUMNS)


def campaign_performance(marketing: DataFrame) -> DataFrame:
    """Lifetime totals and efficiency per (channel, tactic, state, campaign).

    Keys compare exactly ('CA' and 'ca' are different states); rows with a
    NULL key are left out.  Partial aggregation absorbs hot campaigns.
    """
    return to_output(campaign_sums(marketing))
