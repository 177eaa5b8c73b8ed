"""Per-channel, per-state, per-tactic and per-campaign breakdowns and rankings.

All inputs are filtered marketing rows (FM) or lifetime campaign lines.  Sums
are exact; ratios divide sums unless a function says it averages ratios.
Rankings break ties by their group keys, ascending, and put a NULL metric last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.ratios import div, div0, per_mille
from adlens.operators.aggregates import grand_total, rank_rows, sorted_mean, summarize, to_output, top_rows
from adlens.operators.filters import campaigns_over_spend, drill_down

BREAKDOWN_MEASURES = ("spend", "attributed_revenue", "impressions", "clicks")


def _efficiency(sums: DataFrame) -> DataFrame:
    """roas, ctr and cpm of summed measures, NULL on a zero divisor."""
    return sums.withColumns(
        {
            "roas": div("attributed_revenue", "spend"),
            "ctr": div("clicks", "impressions"),
            "cpm": per_mille("spend", "impressions", guard=div),
        }
    )


def breakdown_sums(fm: DataFrame, keys: list[str]) -> DataFrame:
    """Exact sums and efficiency ratios per ``keys``; NULL keys are left out."""
    sums = summarize(fm, keys).select(*keys, *BREAKDOWN_MEASURES)
    return _efficiency(sums)


def channel_metrics(fm: DataFrame) -> DataFrame:
    """Spend, revenue, reach and roas, ctr, cpm per channel."""
    return to_output(breakdown_sums(fm, ["channel"]))


def state_channel_metrics(fm: DataFrame) -> DataFrame:
    """As :func:`channel_metrics` per (state, channel); NULL states left out."""
    return to_output(breakdown_sums(fm, ["state", "channel"]))


def tactic_channel_metrics(fm: DataFrame) -> DataFrame:
    """As :func:`channel_metrics` per (tactic, channel); NULL tactics left out.

    Also the points of the spend-versus-ROAS chart.
    """
    return to_output(breakdown_sums(fm, ["tactic", "channel"]))


def channel_totals(fm: DataFrame, channel: str) -> DataFrame:
    """One channel's spend, attributed revenue and ROAS (0 without spend).

    Always one row: no matching rows gives zeros.
    """
    total = grand_total(drill_down(fm, "channel", channel))
    return to_output(
        total.select(
            F.lit(channel).alias("channel"),
            "spend",
            "attributed_revenue",
            div0("attributed_revenue", "spend").alias("roas"),
        )
    )


def _daily_series(rows: DataFrame) -> DataFrame:
    sums = summarize(rows, ["date"]).select("date", *BREAKDOWN_MEASURES)
    return to_output(sums.withColumn("roas", div("attributed_revenue", "spend"))).orderBy("date")


def channel_daily(fm: DataFrame, channel: str) -> DataFrame:
    """Daily spend, revenue, reach and ROAS of one channel."""
    return _daily_series(drill_down(fm, "channel", channel))


def campaign_daily(fm: DataFrame, campaign: str) -> DataFrame:
    """Daily spend, revenue, reach and ROAS of one campaign *name*.

    The name is matched exactly and pooled across channels, states and tactics.
    """
    return _daily_series(drill_down(fm, "campaign", campaign))


def campaign_line_daily(fm: DataFrame, channel: str, tactic: str, state: str, campaign: str) -> DataFrame:
    """Daily spend, revenue, reach and ROAS of one campaign line.

    A campaign name can run under several channels, tactics and states; the
    line fixes all four, so its series does not mix them.
    """
    line = fm
    for column, value in (("channel", channel), ("tactic", tactic), ("state", state), ("campaign", campaign)):
        line = drill_down(line, column, value)
    return _daily_series(line)


def state_tactic_metrics(fm: DataFrame) -> DataFrame:
    """Spend, revenue and efficiency per (state, tactic); NULL keys left out."""
    return to_output(breakdown_sums(fm, ["state", "tactic"]))


def _mean_ranking(per_channel: DataFrame, key: str, extra: list[Column] | None = None) -> DataFrame:
    """Per ``key``: unweighted means of the per-channel ratios, ranked by roas.

    Each group holds one row per channel, so its mean is taken exactly in
    sorted order.
    """
    grouped = per_channel.where(F.col(key).isNotNull()).groupBy(key).agg(
        *(extra or []),
        sorted_mean("roas"),
        sorted_mean("ctr"),
    )
    return rank_rows(grouped, [F.col("roas").desc_nulls_last(), F.col(key).asc()])


def state_summary(fm: DataFrame) -> DataFrame:
    """Per state: summed spend and revenue, means of per-channel roas and ctr.

    Ranked by that mean ROAS as a number (so 10.20x ranks above 9.50x).  The
    table has one row per state, so the ranking window is small.
    """
    per_channel = breakdown_sums(fm, ["state", "channel"])
    ranked = _mean_ranking(
        per_channel,
        "state",
        [F.sum("spend").alias("spend"), F.sum("attributed_revenue").alias("attributed_revenue")],
    )
    return to_output(ranked.select("rank", "state", "spend", "attributed_revenue", "roas", "ctr"))


def state_roas_ranking(fm: DataFrame) -> DataFrame:
    """States ranked by the mean of their per-channel ROAS."""
    ranked = _mean_ranking(breakdown_sums(fm, ["state", "channel"]), "state")
    return ranked.select("rank", "state", "roas")


def tactic_roas_ranking(fm: DataFrame) -> DataFrame:
    """Tactics ranked by the mean of their per-channel ROAS."""
    ranked = _mean_ranking(breakdown_sums(fm, ["tactic", "channel"]), "tactic")
    return ranked.select("rank", "tactic", "roas")


def state_spend_share(fm: DataFrame) -> DataFrame:
    """Spend per state, largest first, with its share of all states' spend.

    The total is a one-row aggregate of the per-state table, paired with every
    state by a cross join with a single row.
    """
    per_state = summarize(fm, ["state"]).select("state", "spend")
    total = per_state.agg(F.sum("spend").alias("total_spend"))
    shared = per_state.crossJoin(total).select(
        "state", "spend", div("spend", "total_spend").alias("spend_share")
    )
    ranked = rank_rows(shared, [F.col("spend").desc(), F.col("state").asc()])
    return to_output(ranked)


def channel_spend_share(fm: DataFrame) -> DataFrame:
    """Each channel's spend and its share of the total."""
    per_channel = summarize(fm, ["channel"]).select("channel", "spend")
    total = per_channel.agg(F.sum("spend").alias("total_spend"))
    return to_output(
        per_channel.crossJoin(total).select("channel", "spend", div("spend", "total_spend").alias("spend_share"))
    )


def channel_top_campaigns(
    fm: DataFrame, channel: str, n: int = 10, roas_mean: Column | None = None
) -> DataFrame:
    """One channel's ``n`` best (tactic, state, campaign) lines by mean row ROAS.

    The mean is over the rows' own roas, not a ratio of sums.  Ties break by
    tactic, state, then campaign.  ``roas_mean`` replaces the mean aggregate
    when ``fm`` is already pre-aggregated (a sum and a count of row roas).
    """
    keys = ["tactic", "state", "campaign"]
    rows = drill_down(fm, "channel", channel)
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    grouped = rows.groupBy(*keys).agg(
        F.sum("spend").alias("spend"),
        F.sum("attributed_revenue").alias("attributed_revenue"),
        (F.avg("roas") if roas_mean is None else roas_mean).alias("roas"),
    )
    order = [F.col("roas").desc_nulls_last()] + [F.col(k).asc() for k in keys]
    return to_output(top_rows(grouped, order, n))


CAMPAIGN_ORDER_KEYS = ("channel", "tactic", "state", "campaign")
RANKABLE = ("roas", "spend", "attributed_revenue", "clicks")


def top_campaigns(campaigns: DataFrame, by: str = "roas", n: int = 10, min_spend: float = 0.0) -> DataFrame:
    """The ``n`` campaign lines with the largest ``by``, among those spending ``min_spend``.

    Takes lifetime campaign lines, which no dashboard filter touches.  Plans
    as a top-k: each task keeps its best ``n`` lines before one merge.
    """
    if by not in RANKABLE:
        raise ValueError(f"cannot rank campaigns by {by!r}; choose one of {RANKABLE}")
    eligible = campaigns_over_spend(campaigns, min_spend)
    order = [F.col(by).desc_nulls_last()] + [F.col(k).asc() for k in CAMPAIGN_ORDER_KEYS]
    return to_output(top_rows(eligible, order, n))


def campaign_detail(ranked: DataFrame, campaign: str) -> DataFrame:
    """Channel, tactic, state and ROAS of the best-ranked line with that name."""
    hit = drill_down(ranked, "campaign", campaign).orderBy("rank").limit(1)
    return hit.select("channel", "tactic", "state", "campaign", "roas")


def best_channel(channel_table: DataFrame) -> DataFrame:
    """The channel with the largest non-NULL roas and that roas; ties by name."""
    return (
        channel_table.where(F.col("roas").isNotNull())
        .orderBy(F.col("roas").desc(), F.col("channel").asc())
        .limit(1)
        .select("channel", "roas")
    )


__all__ = [
    "best_channel",
    "breakdown_sums",
    "campaign_daily",
    "campaign_detail",
    "channel_daily",
    "channel_metrics",
    "channel_spend_share",
    "channel_top_campaigns",
    "channel_totals",
    "state_channel_metrics",
    "state_roas_ranking",
    "state_spend_share",
    "state_summary",
    "tactic_channel_metrics",
    "tactic_roas_ranking",
    "top_campaigns",
]
