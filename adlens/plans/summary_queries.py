"""Headline KPIs, attribution views and business insights.

Marketing totals follow every filter of a selection; business totals and the
daily table follow only its date range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import summary as sm
from adlens.operators.filters import Filters
from adlens.operators.model import daily_channel_sums
from adlens.operators.revenue_model import channel_revenue
from adlens.plans.data import MarketingData, Selection
from adlens.plans.selections import EXAMPLE_SELECTION
from adlens.plans.sql_base import (
    BUSINESS_CTE,
    DAILY_CTE,
    DEFAULT_FM_CTE,
    MARKETING_CTE,
    SELECTED_FM_CTE,
    efficiency_sql,
    with_ctes,
)

_DEFAULT = with_ctes(MARKETING_CTE, BUSINESS_CTE, DEFAULT_FM_CTE, DAILY_CTE)
_SELECTED = with_ctes(MARKETING_CTE, BUSINESS_CTE, SELECTED_FM_CTE, DAILY_CTE)
# The selection's daily rows: the default span covers every ledger row.
_DEFAULT_DAYS = "analysis"
_SELECTED_DAYS = "(SELECT * FROM analysis WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')"


def _default(spark: SparkSession, path: str) -> Selection:
    return MarketingData.from_folder(spark, path).select()


def _example(spark: SparkSession, path: str) -> Selection:
    return MarketingData.from_folder(spark, path).select(EXAMPLE_SELECTION)


_KPI_SQL = """SELECT CAST(m.spend AS DOUBLE) AS total_spend, CAST(b.revenue AS DOUBLE) AS total_revenue,
  CAST(m.attributed AS DOUBLE) AS total_attributed_revenue, m.impressions AS total_impressions,
  m.clicks AS total_clicks, b.orders AS total_orders, b.new_customers AS total_new_customers,
  CASE WHEN m.spend <> 0 THEN CAST(m.attributed AS DOUBLE) / CAST(m.spend AS DOUBLE) ELSE CAST(0 AS DOUBLE) END
      AS overall_roas,
  CASE WHEN m.spend <> 0 THEN CAST(b.revenue AS DOUBLE) / CAST(m.spend AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS mer,
  CASE WHEN b.new_customers <> 0 THEN CAST(m.spend AS DOUBLE) / CAST(b.new_customers AS DOUBLE)
       ELSE CAST(0 AS DOUBLE) END AS cac
FROM (SELECT COALESCE(sum(spend), 0) AS spend, COALESCE(sum(attributed_revenue), 0) AS attributed,
             CAST(COALESCE(sum(impressions), 0) AS BIGINT) AS impressions,
             CAST(COALESCE(sum(clicks), 0) AS BIGINT) AS clicks FROM fm) m,
     (SELECT COALESCE(sum(total_revenue), 0) AS revenue, CAST(COALESCE(sum(orders), 0) AS BIGINT) AS orders,
             CAST(COALESCE(sum(new_customers), 0) AS BIGINT) AS new_customers FROM fb) b"""


def kpi_summary(spark: SparkSession, path: str) -> DataFrame:
    """Headline KPI tiles under the default selection."""
    sel = _default(spark, path)
    return sm.kpi_summary(sel.fm, sel.fb)


KPI_SUMMARY_SQL = _DEFAULT + _KPI_SQL


def filtered_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Headline KPI tiles under the example selection; business totals follow its dates."""
    sel = _example(spark, path)
    return sm.kpi_summary(sel.fm, sel.fb)


FILTERED_KPIS_SQL = _SELECTED + _KPI_SQL


def _attribution_sql(days: str) -> str:
    return f"""SELECT c.channel, CAST(c.attributed AS DOUBLE) AS attributed_revenue,
  CASE WHEN d.total <> 0 THEN CAST(c.attributed AS DOUBLE) / CAST(d.total AS DOUBLE) END AS attribution_pct
FROM (SELECT channel, sum(attributed_revenue) AS attributed FROM fm GROUP BY channel) c,
     (SELECT COALESCE(sum(attributed_revenue), 0) AS total FROM {days}) d"""


def channel_attribution(spark: SparkSession, path: str) -> DataFrame:
    """Each channel's filtered attributed revenue as a share of the daily table's."""
    sel = _default(spark, path)
    return sm.channel_attribution(sel.attribution)


CHANNEL_ATTRIBUTION_SQL = _DEFAULT + _attribution_sql(_DEFAULT_DAYS)


def attribution_share(spark: SparkSession, path: str) -> DataFrame:
    """Channel attribution rescaled to sum to one."""
    sel = _default(spark, path)
    return sm.attribution_share(sel.attribution)


ATTRIBUTION_SHARE_SQL = _DEFAULT + f"""SELECT channel,
  CASE WHEN attribution_pct IS NOT NULL AND sum(attributed_revenue) OVER () <> 0
       THEN attributed_revenue / sum(attributed_revenue) OVER () END AS share
FROM (SELECT c.channel, c.attributed AS attributed_revenue,
             CASE WHEN d.total <> 0 THEN CAST(c.attributed AS DOUBLE) / CAST(d.total AS DOUBLE) END AS attribution_pct
      FROM (SELECT channel, sum(attributed_revenue) AS attributed FROM fm GROUP BY channel) c,
           (SELECT COALESCE(sum(attributed_revenue), 0) AS total FROM {_DEFAULT_DAYS}) d)"""


_FUNNEL_SQL = """SELECT stage_order, stage, value,
  CASE WHEN first <> 0 THEN value / first END AS share_of_first
FROM (
  SELECT 1 AS stage_order, 'Total Revenue' AS stage, CAST(r AS DOUBLE) AS value, CAST(r AS DOUBLE) AS first FROM t
  UNION ALL SELECT 2, 'Attributed Revenue', CAST(a AS DOUBLE), CAST(r AS DOUBLE) FROM t
  UNION ALL SELECT 3, 'Marketing Spend', CAST(s AS DOUBLE), CAST(r AS DOUBLE) FROM t
)"""


def _funnel_ctes(days: str) -> str:
    return f""", t AS (
  SELECT (SELECT COALESCE(sum(total_revenue), 0) FROM {days}) AS r,
         (SELECT COALESCE(sum(attributed_revenue), 0) FROM {days}) AS a,
         (SELECT COALESCE(sum(spend), 0) FROM fm) AS s
)
"""


def attribution_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Total revenue, attributed revenue and marketing spend, each as a share of revenue."""
    sel = _default(spark, path)
    return sm.attribution_funnel(sel.attribution, sel.fb)


ATTRIBUTION_FUNNEL_SQL = _DEFAULT + _funnel_ctes(_DEFAULT_DAYS) + _FUNNEL_SQL


def filtered_attribution_funnel(spark: SparkSession, path: str) -> DataFrame:
    """The funnel under the example selection: revenue stages follow its dates,
    spend follows every filter."""
    sel = _example(spark, path)
    return sm.attribution_funnel(sel.attribution, sel.fb)


FILTERED_ATTRIBUTION_FUNNEL_SQL = _SELECTED + _funnel_ctes(_SELECTED_DAYS) + _FUNNEL_SQL


def _insights_sql() -> str:
    return f"""SELECT
  CASE WHEN k.total_revenue <> 0 THEN (100.0 * k.total_attributed_revenue) / k.total_revenue
       ELSE CAST(0 AS DOUBLE) END AS attribution_pct,
  CASE WHEN (CASE WHEN k.total_revenue <> 0 THEN (100.0 * k.total_attributed_revenue) / k.total_revenue ELSE 0 END) > 30
       THEN 'strong'
       WHEN (CASE WHEN k.total_revenue <> 0 THEN (100.0 * k.total_attributed_revenue) / k.total_revenue ELSE 0 END) > 15
       THEN 'moderate' ELSE 'weak' END AS attribution_label,
  CASE WHEN k.total_orders <> 0 THEN k.total_revenue / CAST(k.total_orders AS DOUBLE) ELSE CAST(0 AS DOUBLE) END
      AS avg_order_value,
  k.total_orders, k.total_new_customers, b.channel AS best_channel, b.roas AS best_roas,
  k.overall_roas, k.mer, k.cac
FROM ({_KPI_SQL}) k
LEFT JOIN (SELECT channel, roas FROM ({efficiency_sql('channel')}) WHERE roas IS NOT NULL
           ORDER BY roas DESC, channel LIMIT 1) b ON TRUE"""


def business_insights(spark: SparkSession, path: str) -> DataFrame:
    """The one-row business insight under the default selection."""
    sel = _default(spark, path)
    return sm.business_insights(sel.fm, sel.fb)


BUSINESS_INSIGHTS_SQL = _DEFAULT + _insights_sql()


def filtered_business_insights(spark: SparkSession, path: str) -> DataFrame:
    """The one-row business insight under the example selection."""
    sel = _example(spark, path)
    return sm.business_insights(sel.fm, sel.fb)


FILTERED_BUSINESS_INSIGHTS_SQL = _SELECTED + _insights_sql()


def period_change(data: MarketingData, start: dt.date, end: dt.date) -> DataFrame:
    """Headline KPIs from ``start`` to ``end`` against the equally long period before.

    As in the default selection, ad rows outside the ledger's span do not count.
    """
    first, last = data.span
    length = end - start + dt.timedelta(days=1)

    def kpis(lo: dt.date, hi: dt.date) -> DataFrame:
        sel = data.select(Filters(start=max(lo, first), end=min(hi, last)))
        return sm.kpi_summary(sel.fm, sel.fb)

    return sm.kpi_change(kpis(start, end), kpis(start - length, end - length))


def kpi_period_change(spark: SparkSession, path: str) -> DataFrame:
    """Headline KPIs of the last quarter of 2025 against the 92 days before it."""
    return period_change(MarketingData.from_folder(spark, path), dt.date(2025, 10, 1), dt.date(2025, 12, 31))


def channel_revenue_model(spark: SparkSession, path: str) -> DataFrame:
    """What an extra dollar spent in each channel brings in by the ledger, beside what the platforms claim."""
    data = MarketingData.from_folder(spark, path)
    return channel_revenue(data.business(), daily_channel_sums(data.marketing()), [e.channel for e in data.exports])
