"""Queries over the model tables: ingest, daily totals, campaign lines, selections.

Each query takes a ``SparkSession`` and the folder of a data set and returns a
lazy ``DataFrame``.  Beside each is reference SQL computing the same result
from the raw tables, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import cube as cb
from adlens.operators import filters as flt
from adlens.operators import model as mdl
from adlens.operators.aggregates import to_output
from adlens.plans.data import MarketingData
from adlens.plans.selections import (
    ALWAYS_ON_CAMPAIGN,
    BRAND_SEARCH_CAMPAIGN,
    CAMPAIGN_SPEND_FLOOR,
    EXAMPLE_SELECTION,
    HOLIDAY_RANGE,
)
from adlens.plans.sql_base import (
    BUSINESS_CTE,
    CAMPAIGN_CTE,
    CAMPAIGN_OUT,
    DAILY_CTE,
    DEFAULT_FM_CTE,
    MARKETING_CTE,
    MARKETING_OUT,
    SELECTED_FM_CTE,
    with_ctes,
)
from adlens.plans.store import write_model
from adlens.session import new_output_dir


def marketing_rows(spark: SparkSession, path: str) -> DataFrame:
    """Ingest the three ad exports into the typed marketing table with per-row
    ratios, write it, and return the written table."""
    data = MarketingData.from_folder(spark, path)
    return write_model(data, new_output_dir(spark, "model"), ("marketing",)).table("marketing")


MARKETING_ROWS_SQL = with_ctes(MARKETING_CTE) + f"SELECT {MARKETING_OUT} FROM marketing"


def business_rows(spark: SparkSession, path: str) -> DataFrame:
    """Ingest the ledger into the typed business table with order value and
    gross margin, write it, and return the written table."""
    data = MarketingData.from_folder(spark, path)
    return write_model(data, new_output_dir(spark, "model"), ("business",)).table("business")


BUSINESS_ROWS_SQL = with_ctes(BUSINESS_CTE) + (
    "SELECT date, orders, new_orders, new_customers, total_revenue, gross_profit, cogs, aov, gross_margin "
    "FROM business"
)


def daily_by_channel(spark: SparkSession, path: str) -> DataFrame:
    """Daily ad totals per channel over every marketing row."""
    return mdl.daily_by_channel(MarketingData.from_folder(spark, path).marketing())


DAILY_BY_CHANNEL_SQL = with_ctes(MARKETING_CTE) + """SELECT date, channel,
  CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
  CAST(sum(spend) AS DOUBLE) AS spend, CAST(sum(attributed_revenue) AS DOUBLE) AS attributed_revenue,
  CASE WHEN sum(spend) > 0 THEN CAST(sum(attributed_revenue) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) END AS roas
FROM marketing GROUP BY date, channel"""


def daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """Daily ad totals across channels over every marketing row."""
    return mdl.daily_totals(MarketingData.from_folder(spark, path).marketing())


DAILY_TOTALS_SQL = with_ctes(MARKETING_CTE) + """SELECT date,
  CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
  CAST(sum(spend) AS DOUBLE) AS spend, CAST(sum(attributed_revenue) AS DOUBLE) AS attributed_revenue,
  CASE WHEN sum(spend) > 0 THEN CAST(sum(attributed_revenue) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) END AS roas
FROM marketing GROUP BY date"""


def daily_combined(spark: SparkSession, path: str) -> DataFrame:
    """Build and write the model (marketing, business, daily per-channel totals,
    the daily combined table and campaign lines) and return the stored daily
    combined table: each ledger row with its day's ad totals and blended ratios."""
    data = MarketingData.from_folder(spark, path)
    return to_output(write_model(data, new_output_dir(spark, "model")).table("daily_combined"))


DAILY_COMBINED_SQL = with_ctes(MARKETING_CTE, BUSINESS_CTE, DAILY_CTE) + """SELECT date, orders, new_orders,
  new_customers, CAST(total_revenue AS DOUBLE) AS total_revenue, CAST(gross_profit AS DOUBLE) AS gross_profit,
  CAST(cogs AS DOUBLE) AS cogs, aov, gross_margin, impressions, clicks, CAST(spend AS DOUBLE) AS spend,
  CAST(attributed_revenue AS DOUBLE) AS attributed_revenue, roas, mer, cac, attribution_rate
FROM daily"""


def campaign_performance(spark: SparkSession, path: str) -> DataFrame:
    """Lifetime totals and efficiency per campaign line, unfiltered."""
    return to_output(MarketingData.from_folder(spark, path).campaigns())


CAMPAIGN_PERFORMANCE_SQL = with_ctes(MARKETING_CTE, CAMPAIGN_CTE) + f"SELECT {CAMPAIGN_OUT} FROM campaigns"


def campaigns_over_spend(spark: SparkSession, path: str) -> DataFrame:
    """Campaign lines whose lifetime spend reaches the ranking floor."""
    campaigns = MarketingData.from_folder(spark, path).campaigns()
    return to_output(flt.campaigns_over_spend(campaigns, CAMPAIGN_SPEND_FLOOR))


CAMPAIGNS_OVER_SPEND_SQL = with_ctes(MARKETING_CTE, CAMPAIGN_CTE) + (
    f"SELECT {CAMPAIGN_OUT} FROM campaigns WHERE spend >= 1000"
)


def dimension_values(spark: SparkSession, path: str) -> DataFrame:
    """Values offered by the channel, state and tactic selectors."""
    return flt.dimension_values(MarketingData.from_folder(spark, path).marketing())


DIMENSION_VALUES_SQL = with_ctes(MARKETING_CTE) + """SELECT DISTINCT 'channel' AS dimension, channel AS value FROM marketing
UNION SELECT DISTINCT 'state', state FROM marketing
UNION SELECT DISTINCT 'tactic', tactic FROM marketing"""


def default_filtered_marketing(spark: SparkSession, path: str) -> DataFrame:
    """Marketing rows passing the default selection (ledger dates, ROAS >= 0)."""
    return MarketingData.from_folder(spark, path).select().fm


DEFAULT_FILTERED_MARKETING_SQL = with_ctes(MARKETING_CTE, BUSINESS_CTE, DEFAULT_FM_CTE) + (
    f"SELECT {MARKETING_OUT} FROM fm"
)


def filtered_marketing(spark: SparkSession, path: str) -> DataFrame:
    """Marketing rows under the example explicit selection."""
    return MarketingData.from_folder(spark, path).select(EXAMPLE_SELECTION).fm


FILTERED_MARKETING_SQL = with_ctes(MARKETING_CTE, BUSINESS_CTE, SELECTED_FM_CTE) + f"SELECT {MARKETING_OUT} FROM fm"


def campaign_filtered_marketing(spark: SparkSession, path: str) -> DataFrame:
    """Default-selection rows of two chosen campaign names, matched exactly."""
    selection = flt.Filters(campaigns=(ALWAYS_ON_CAMPAIGN, BRAND_SEARCH_CAMPAIGN))
    return MarketingData.from_folder(spark, path).select(selection).fm


CAMPAIGN_FILTERED_MARKETING_SQL = with_ctes(MARKETING_CTE, BUSINESS_CTE, DEFAULT_FM_CTE) + f"""SELECT {MARKETING_OUT}
FROM fm WHERE campaign IN ('{ALWAYS_ON_CAMPAIGN}', '{BRAND_SEARCH_CAMPAIGN}')"""


def business_days_in_range(spark: SparkSession, path: str) -> DataFrame:
    """Ledger rows of the 2024 holiday season."""
    lo, hi = HOLIDAY_RANGE
    business = MarketingData.from_folder(spark, path).business(window=HOLIDAY_RANGE)
    return flt.filter_dates(business, lo, hi)


BUSINESS_DAYS_IN_RANGE_SQL = with_ctes(BUSINESS_CTE) + """SELECT date, orders, new_orders, new_customers,
  total_revenue, gross_profit, cogs, aov, gross_margin
FROM business WHERE date BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'"""


def value_bounds(spark: SparkSession, path: str) -> DataFrame:
    """Ranges bounding the dashboard's selectors."""
    data = MarketingData.from_folder(spark, path)
    everything = flt.Filters(min_roas=None, min_spend=None)
    return cb.value_bounds(data.business(), cb.dashboard_cube(data.marketing(), everything))


VALUE_BOUNDS_SQL = with_ctes(MARKETING_CTE, BUSINESS_CTE, DAILY_CTE, CAMPAIGN_CTE) + """SELECT
  (SELECT min(date) FROM business) AS min_date,
  (SELECT max(date) FROM business) AS max_date,
  (SELECT max(roas) FROM marketing) AS max_row_roas,
  (SELECT CAST(max(spend) AS DOUBLE) FROM marketing) AS max_row_spend,
  (SELECT CAST(max(spend) AS DOUBLE) FROM campaigns) AS max_campaign_spend,
  (SELECT CAST(min(spend) AS DOUBLE) FROM analysis) AS min_daily_spend,
  (SELECT CAST(max(spend) AS DOUBLE) FROM analysis) AS max_daily_spend,
  (SELECT max(roas) FROM analysis) AS max_daily_roas,
  (SELECT max(conversion_rate) FROM analysis) AS max_daily_conversion_rate"""


def filter_summary(spark: SparkSession, path: str) -> DataFrame:
    """Date range, selected dimension counts and surviving rows of the default selection."""
    data = MarketingData.from_folder(spark, path)
    sel = data.select()
    return flt.filter_summary(flt.flag_selected(data.marketing(), sel.filters), sel.fb, sel.filters)


FILTER_SUMMARY_SQL = with_ctes(MARKETING_CTE, BUSINESS_CTE, DEFAULT_FM_CTE) + """SELECT
  (SELECT lo FROM span) AS start_date, (SELECT hi FROM span) AS end_date,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT channel FROM marketing)) AS channels_selected,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT state FROM marketing)) AS states_selected,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT tactic FROM marketing)) AS tactics_selected,
  (SELECT CAST(count(*) AS BIGINT) FROM fm) AS marketing_records,
  (SELECT CAST(count(*) AS BIGINT) FROM fb) AS business_days"""
