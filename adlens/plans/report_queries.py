"""Display tables and CSV exports.

Display tables format small ranked tables as text.  Exports write a table as a
folder of CSV files under the session's checkpoint folder and return the rows
read back from those files, so the result is the round trip itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import breakdowns as bd
from adlens.operators import reports as rp
from adlens.operators.aggregates import to_output
from adlens.plans.breakdown_queries import (
    CHANNEL_TOP_CAMPAIGNS_SQL,
    STATE_SUMMARY_SQL,
    TOP_CAMPAIGNS_BY_ROAS_SQL,
)
from adlens.plans.data import MarketingData
from adlens.plans.sql_base import (
    ANALYSIS_OUT,
    BUSINESS_CTE,
    CAMPAIGN_CTE,
    CAMPAIGN_OUT,
    DAILY_CTE,
    DEFAULT_FM_CTE,
    MARKETING_CTE,
    efficiency_sql,
    with_ctes,
)
from adlens.session import new_output_dir
from adlens.sources.reports import read_report, write_report

_DEFAULT = with_ctes(MARKETING_CTE, BUSINESS_CTE, DEFAULT_FM_CTE)


def currency_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = 0 THEN '$0' ELSE '$' || format('{{:,.0f}}', {c}) END"


def ratio_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN '0.0x' ELSE printf('%.2f', {c}) || 'x' END"


def percent_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN '0%' ELSE printf('%.1f', {c} * 100.0) || '%' END"


def format_channel_report(spark: SparkSession, path: str) -> DataFrame:
    """The per-channel table as currency, ratio and percentage text."""
    fm = MarketingData.from_folder(spark, path).select().fm
    return rp.format_channel_report(bd.channel_metrics(fm))


FORMAT_CHANNEL_REPORT_SQL = _DEFAULT + f"""SELECT channel, {currency_sql('spend')} AS spend,
  {currency_sql('attributed_revenue')} AS attributed_revenue, {ratio_sql('roas')} AS roas,
  {percent_sql('ctr')} AS ctr, {currency_sql('cpm')} AS cpm
FROM ({efficiency_sql('channel')})"""


def format_state_report(spark: SparkSession, path: str) -> DataFrame:
    """The state summary as text, ranked on the numeric ROAS."""
    fm = MarketingData.from_folder(spark, path).select().fm
    return rp.format_state_report(bd.state_summary(fm))


def _wrap(inner: str, select: str) -> str:
    """Apply an outer projection to a whole statement, used as a subquery."""
    return f"{select}\nFROM ({inner}) AS inner_result"


FORMAT_STATE_REPORT_SQL = _wrap(
    STATE_SUMMARY_SQL,
    f"""SELECT rank, state, {currency_sql('spend')} AS spend, {currency_sql('attributed_revenue')} AS attributed_revenue,
  {ratio_sql('roas')} AS roas, {percent_sql('ctr')} AS ctr""",
)


def format_top_campaigns(spark: SparkSession, path: str) -> DataFrame:
    """The top campaign lines by ROAS as text."""
    campaigns = MarketingData.from_folder(spark, path).campaigns()
    return rp.format_top_campaigns(bd.top_campaigns(campaigns, by="roas", n=10))


FORMAT_TOP_CAMPAIGNS_SQL = _wrap(
    TOP_CAMPAIGNS_BY_ROAS_SQL,
    f"""SELECT rank, channel, campaign, {currency_sql('spend')} AS spend,
  {currency_sql('attributed_revenue')} AS attributed_revenue, {ratio_sql('roas')} AS roas""",
)


def format_channel_top_campaigns(spark: SparkSession, path: str) -> DataFrame:
    """Facebook's top campaign lines as text."""
    fm = MarketingData.from_folder(spark, path).select().fm
    return rp.format_channel_top_campaigns(bd.channel_top_campaigns(fm, "Facebook", 10))


FORMAT_CHANNEL_TOP_CAMPAIGNS_SQL = _wrap(
    CHANNEL_TOP_CAMPAIGNS_SQL,
    f"""SELECT rank, tactic, state, campaign, {currency_sql('spend')} AS spend,
  {currency_sql('attributed_revenue')} AS attributed_revenue, {ratio_sql('roas')} AS roas""",
)


def export_daily_report(spark: SparkSession, path: str) -> DataFrame:
    """Write the enriched daily table as a CSV report and return it read back."""
    daily = to_output(MarketingData.from_folder(spark, path).analysis())
    out = write_report(daily, new_output_dir(spark, "daily-report"), sort_by=["date"], single_file=True)
    return read_report(spark, out, daily.schema)


EXPORT_DAILY_REPORT_SQL = with_ctes(MARKETING_CTE, BUSINESS_CTE, DAILY_CTE) + f"SELECT {ANALYSIS_OUT} FROM analysis"


def export_campaign_report(spark: SparkSession, path: str) -> DataFrame:
    """Write the unfiltered campaign table as a CSV report and return it read back.

    The table grows with the number of campaign lines, so it is written in
    parallel as one part file per partition.
    """
    campaigns = to_output(MarketingData.from_folder(spark, path).campaigns())
    out = write_report(campaigns, new_output_dir(spark, "campaign-report"))
    return read_report(spark, out, campaigns.schema)


EXPORT_CAMPAIGN_REPORT_SQL = with_ctes(MARKETING_CTE, CAMPAIGN_CTE) + f"SELECT {CAMPAIGN_OUT} FROM campaigns"


def export_channel_report(spark: SparkSession, path: str) -> DataFrame:
    """Write the default-selection channel table as a CSV report and return it read back."""
    channels = bd.channel_metrics(MarketingData.from_folder(spark, path).select().fm)
    out = write_report(channels, new_output_dir(spark, "channel-report"), sort_by=["channel"], single_file=True)
    return read_report(spark, out, channels.schema)


EXPORT_CHANNEL_REPORT_SQL = _DEFAULT + efficiency_sql("channel")
