"""Channel, state, tactic and campaign breakdowns and rankings.

Breakdowns run on the default selection's marketing rows unless named
``filtered_*`` (the example explicit selection); campaign rankings run on
lifetime campaign lines, which no dashboard filter touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import breakdowns as bd
from adlens.operators import trends as tr
from adlens.plans.data import MarketingData
from adlens.plans.selections import ALWAYS_ON_CAMPAIGN, ALWAYS_ON_LINE, CAMPAIGN_SPEND_FLOOR, EXAMPLE_SELECTION
from adlens.plans.sql_base import (
    BUSINESS_CTE,
    CAMPAIGN_CTE,
    DEFAULT_FM_CTE,
    MARKETING_CTE,
    SELECTED_FM_CTE,
    efficiency_sql,
    sorted_mean_sql,
    with_ctes,
)

_DEFAULT = with_ctes(MARKETING_CTE, BUSINESS_CTE, DEFAULT_FM_CTE)
_SELECTED = with_ctes(MARKETING_CTE, BUSINESS_CTE, SELECTED_FM_CTE)


def _fm(spark: SparkSession, path: str) -> DataFrame:
    return MarketingData.from_folder(spark, path).select().fm


def channel_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Which channel returns the most per dollar: spend, revenue, reach and
    efficiency per channel under the default selection."""
    return bd.channel_metrics(_fm(spark, path))


CHANNEL_METRICS_SQL = _DEFAULT + efficiency_sql("channel")


def filtered_channel_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Per-channel metrics under the example explicit selection."""
    return bd.channel_metrics(MarketingData.from_folder(spark, path).select(EXAMPLE_SELECTION).fm)


FILTERED_CHANNEL_METRICS_SQL = _SELECTED + efficiency_sql("channel")


def state_channel_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Spend, revenue and efficiency per (state, channel)."""
    return bd.state_channel_metrics(_fm(spark, path))


STATE_CHANNEL_METRICS_SQL = _DEFAULT + efficiency_sql("state, channel")


def tactic_channel_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Spend, revenue and efficiency per (tactic, channel)."""
    return bd.tactic_channel_metrics(_fm(spark, path))


TACTIC_CHANNEL_METRICS_SQL = _DEFAULT + efficiency_sql("tactic, channel")


def channel_totals(spark: SparkSession, path: str) -> DataFrame:
    """Drill-down tiles for Facebook: spend, attributed revenue and ROAS."""
    return bd.channel_totals(_fm(spark, path), "Facebook")


CHANNEL_TOTALS_SQL = _DEFAULT + """SELECT 'Facebook' AS channel,
  CAST(COALESCE(sum(spend), 0) AS DOUBLE) AS spend,
  CAST(COALESCE(sum(attributed_revenue), 0) AS DOUBLE) AS attributed_revenue,
  CASE WHEN COALESCE(sum(spend), 0) <> 0
       THEN CAST(sum(attributed_revenue) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS roas
FROM fm WHERE channel = 'Facebook'"""


_DAILY_SERIES = """SELECT date, CAST(sum(spend) AS DOUBLE) AS spend,
  CAST(sum(attributed_revenue) AS DOUBLE) AS attributed_revenue,
  CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
  CASE WHEN sum(spend) <> 0 THEN CAST(sum(attributed_revenue) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) END AS roas
FROM fm WHERE {pred} GROUP BY date"""


def channel_daily(spark: SparkSession, path: str) -> DataFrame:
    """Daily spend, revenue and reach of Google."""
    return bd.channel_daily(_fm(spark, path), "Google")


CHANNEL_DAILY_SQL = _DEFAULT + _DAILY_SERIES.format(pred="channel = 'Google'")


def campaign_daily(spark: SparkSession, path: str) -> DataFrame:
    """Daily spend, revenue and reach of the always-on campaign, across its lines."""
    return bd.campaign_daily(_fm(spark, path), ALWAYS_ON_CAMPAIGN)


CAMPAIGN_DAILY_SQL = _DEFAULT + _DAILY_SERIES.format(pred=f"campaign = '{ALWAYS_ON_CAMPAIGN}'")


def channel_top_campaigns(spark: SparkSession, path: str) -> DataFrame:
    """Facebook's ten best campaign lines by mean row ROAS."""
    return bd.channel_top_campaigns(_fm(spark, path), "Facebook", 10)


CHANNEL_TOP_CAMPAIGNS_SQL = _DEFAULT + """SELECT CAST(row_number() OVER (
    ORDER BY roas DESC NULLS LAST, tactic, state, campaign) AS INTEGER) AS rank,
  tactic, state, campaign, spend, attributed_revenue, roas
FROM (
  SELECT tactic, state, campaign, CAST(sum(spend) AS DOUBLE) AS spend,
         CAST(sum(attributed_revenue) AS DOUBLE) AS attributed_revenue, avg(roas) AS roas
  FROM fm WHERE channel = 'Facebook' AND tactic IS NOT NULL AND state IS NOT NULL AND campaign IS NOT NULL
  GROUP BY tactic, state, campaign
) ORDER BY rank LIMIT 10"""


def best_channel(spark: SparkSession, path: str) -> DataFrame:
    """The channel with the highest ROAS under the default selection."""
    return bd.best_channel(bd.channel_metrics(_fm(spark, path)))


BEST_CHANNEL_SQL = _DEFAULT + """SELECT channel, roas FROM (""" + efficiency_sql("channel") + """)
WHERE roas IS NOT NULL ORDER BY roas DESC, channel LIMIT 1"""


def channel_spend_share(spark: SparkSession, path: str) -> DataFrame:
    """Each channel's share of filtered spend."""
    return bd.channel_spend_share(_fm(spark, path))


CHANNEL_SPEND_SHARE_SQL = _DEFAULT + """SELECT channel, CAST(spend AS DOUBLE) AS spend,
  CASE WHEN total <> 0 THEN CAST(spend AS DOUBLE) / CAST(total AS DOUBLE) END AS spend_share
FROM (SELECT channel, sum(spend) AS spend, sum(sum(spend)) OVER () AS total FROM fm GROUP BY channel)"""


_STATE_MEANS = f"""SELECT state, sum(spend) AS spend, sum(attributed_revenue) AS attributed_revenue,
       {sorted_mean_sql('roas')} AS roas, {sorted_mean_sql('ctr')} AS ctr
FROM (
  SELECT state, channel, sum(spend) AS spend, sum(attributed_revenue) AS attributed_revenue,
         CASE WHEN sum(spend) <> 0 THEN CAST(sum(attributed_revenue) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) END AS roas,
         CASE WHEN sum(impressions) <> 0 THEN CAST(sum(clicks) AS DOUBLE) / CAST(sum(impressions) AS DOUBLE) END AS ctr
  FROM fm WHERE state IS NOT NULL GROUP BY state, channel
) GROUP BY state"""


def state_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per-state spend and revenue with mean per-channel ROAS and CTR, ranked by ROAS."""
    return bd.state_summary(_fm(spark, path))


STATE_SUMMARY_SQL = _DEFAULT + f"""SELECT CAST(row_number() OVER (ORDER BY roas DESC NULLS LAST, state) AS INTEGER) AS rank,
  state, CAST(spend AS DOUBLE) AS spend, CAST(attributed_revenue AS DOUBLE) AS attributed_revenue, roas, ctr
FROM ({_STATE_MEANS})"""


def state_roas_ranking(spark: SparkSession, path: str) -> DataFrame:
    """States ranked by the mean of their per-channel ROAS."""
    return bd.state_roas_ranking(_fm(spark, path))


STATE_ROAS_RANKING_SQL = _DEFAULT + f"""SELECT CAST(row_number() OVER (ORDER BY roas DESC NULLS LAST, state) AS INTEGER) AS rank,
  state, roas FROM ({_STATE_MEANS})"""


def state_spend_share(spark: SparkSession, path: str) -> DataFrame:
    """Filtered spend per state, largest first, with its share."""
    return bd.state_spend_share(_fm(spark, path))


STATE_SPEND_SHARE_SQL = _DEFAULT + """SELECT CAST(row_number() OVER (ORDER BY spend DESC, state) AS INTEGER) AS rank,
  state, CAST(spend AS DOUBLE) AS spend,
  CASE WHEN total <> 0 THEN CAST(spend AS DOUBLE) / CAST(total AS DOUBLE) END AS spend_share
FROM (SELECT state, sum(spend) AS spend, sum(sum(spend)) OVER () AS total
      FROM fm WHERE state IS NOT NULL GROUP BY state)"""


def tactic_roas_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Tactics ranked by the mean of their per-channel ROAS."""
    return bd.tactic_roas_ranking(_fm(spark, path))


TACTIC_ROAS_RANKING_SQL = _DEFAULT + f"""SELECT CAST(row_number() OVER (ORDER BY roas DESC NULLS LAST, tactic) AS INTEGER) AS rank,
  tactic, roas
FROM (
  SELECT tactic, {sorted_mean_sql('roas')} AS roas FROM (
    SELECT tactic, channel,
           CASE WHEN sum(spend) <> 0 THEN CAST(sum(attributed_revenue) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) END AS roas
    FROM fm WHERE tactic IS NOT NULL GROUP BY tactic, channel
  ) GROUP BY tactic
)"""


def _top(spark: SparkSession, path: str, by: str, n: int, floor: float = 0.0) -> DataFrame:
    campaigns = MarketingData.from_folder(spark, path).campaigns()
    return bd.top_campaigns(campaigns, by=by, n=n, min_spend=floor)


def _top_sql(by: str, n: int, floor: float = 0.0) -> str:
    return with_ctes(MARKETING_CTE, CAMPAIGN_CTE) + f"""SELECT
  CAST(row_number() OVER (ORDER BY {by} DESC NULLS LAST, channel, tactic, state, campaign) AS INTEGER) AS rank,
  channel, tactic, state, campaign, impressions, clicks, CAST(spend AS DOUBLE) AS spend,
  CAST(attributed_revenue AS DOUBLE) AS attributed_revenue, ctr, cpc, roas
FROM campaigns WHERE spend >= {floor}
ORDER BY rank LIMIT {n}"""


def top_campaigns_by_roas(spark: SparkSession, path: str) -> DataFrame:
    """The ten campaign lines with the highest lifetime ROAS."""
    return _top(spark, path, "roas", 10)


TOP_CAMPAIGNS_BY_ROAS_SQL = _top_sql("roas", 10)


def top_campaigns_by_spend(spark: SparkSession, path: str) -> DataFrame:
    """The fifty campaign lines with the largest lifetime spend."""
    return _top(spark, path, "spend", 50)


TOP_CAMPAIGNS_BY_SPEND_SQL = _top_sql("spend", 50)


def top_campaigns_by_attributed_revenue(spark: SparkSession, path: str) -> DataFrame:
    """The ten lines with the most attributed revenue among those spending 1000+."""
    return _top(spark, path, "attributed_revenue", 10, CAMPAIGN_SPEND_FLOOR)


TOP_CAMPAIGNS_BY_ATTRIBUTED_REVENUE_SQL = _top_sql("attributed_revenue", 10, CAMPAIGN_SPEND_FLOOR)


def top_campaigns_by_clicks(spark: SparkSession, path: str) -> DataFrame:
    """The twenty-five campaign lines with the most clicks."""
    return _top(spark, path, "clicks", 25)


TOP_CAMPAIGNS_BY_CLICKS_SQL = _top_sql("clicks", 25)


def campaign_detail(spark: SparkSession, path: str) -> DataFrame:
    """Channel, tactic, state and ROAS of the always-on campaign's best line by spend."""
    return bd.campaign_detail(_top(spark, path, "spend", 50), ALWAYS_ON_CAMPAIGN)


CAMPAIGN_DETAIL_SQL = f"""SELECT channel, tactic, state, campaign, roas FROM ({_top_sql("spend", 50)})
WHERE campaign = '{ALWAYS_ON_CAMPAIGN}' ORDER BY rank LIMIT 1"""


def channel_week_over_week(spark: SparkSession, path: str) -> DataFrame:
    """Weekly spend, revenue and ROAS per channel with the change from the previous week."""
    return tr.channel_week_over_week(_fm(spark, path))


CHANNEL_WEEK_OVER_WEEK_SQL = _DEFAULT + """SELECT channel, week_year, week, spend, attributed_revenue, roas,
  spend - lag(spend) OVER (PARTITION BY channel ORDER BY week_year, week) AS spend_change,
  roas - lag(roas) OVER (PARTITION BY channel ORDER BY week_year, week) AS roas_change
FROM (
  SELECT channel, week_year, week, CAST(s AS DOUBLE) AS spend, CAST(a AS DOUBLE) AS attributed_revenue,
         CASE WHEN s <> 0 THEN CAST(a AS DOUBLE) / CAST(s AS DOUBLE) END AS roas
  FROM (SELECT channel, CAST(isoyear(date) AS INTEGER) AS week_year, CAST(week(date) AS INTEGER) AS week,
               sum(spend) AS s, sum(attributed_revenue) AS a
        FROM fm WHERE channel IS NOT NULL GROUP BY 1, 2, 3)
)"""


def state_tactic_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Spend, revenue and efficiency per (state, tactic) under the default selection."""
    return bd.state_tactic_metrics(_fm(spark, path))


STATE_TACTIC_METRICS_SQL = _DEFAULT + efficiency_sql("state, tactic")


def campaign_line_daily(spark: SparkSession, path: str) -> DataFrame:
    """Daily spend, revenue and reach of one campaign line: the always-on
    campaign's Facebook prospecting line in California."""
    return bd.campaign_line_daily(_fm(spark, path), *ALWAYS_ON_LINE)


CAMPAIGN_LINE_DAILY_SQL = _DEFAULT + _DAILY_SERIES.format(
    pred="channel = '{}' AND tactic = '{}' AND state = '{}' AND campaign = '{}'".format(*ALWAYS_ON_LINE)
)


def campaign_spend_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Days on which a campaign spent far more or less than in its last four weeks."""
    return tr.campaign_spend_anomalies(MarketingData.from_folder(spark, path).marketing())
