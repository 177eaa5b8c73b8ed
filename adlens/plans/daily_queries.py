"""Queries over the enriched daily table: trends, weekly and weekday views,
unit economics, percentile benchmarks, alerts and histograms.

The daily table has one row per ledger row; the default date range is the
whole ledger span, so these read every ledger row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import trends as tr
from adlens.operators.aggregates import to_output
from adlens.operators.filters import filter_dates
from adlens.plans.data import MarketingData
from adlens.plans.selections import HOLIDAY_RANGE
from adlens.plans.sql_base import ANALYSIS_OUT, BUSINESS_CTE, DAILY_CTE, MARKETING_CTE, sorted_mean_sql, with_ctes

_DAILY = with_ctes(MARKETING_CTE, BUSINESS_CTE, DAILY_CTE)


def _analysis(spark: SparkSession, path: str) -> DataFrame:
    return MarketingData.from_folder(spark, path).analysis()


def _holiday_analysis(spark: SparkSession, path: str) -> DataFrame:
    lo, hi = HOLIDAY_RANGE
    return filter_dates(MarketingData.from_folder(spark, path).analysis(window=HOLIDAY_RANGE), lo, hi)


def daily_analysis(spark: SparkSession, path: str) -> DataFrame:
    """Each combined day with calendar parts, profitability, customer mix and
    unit economics (28 columns)."""
    return to_output(_analysis(spark, path))


DAILY_ANALYSIS_SQL = _DAILY + f"SELECT {ANALYSIS_OUT} FROM analysis"


def daily_analysis_in_range(spark: SparkSession, path: str) -> DataFrame:
    """The enriched daily table for the 2024 holiday season.

    Only the date range applies, so each day keeps the totals of all its ad rows.
    """
    return to_output(_holiday_analysis(spark, path))


_HOLIDAY_PRED = "date BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'"

DAILY_ANALYSIS_IN_RANGE_SQL = _DAILY + f"SELECT {ANALYSIS_OUT} FROM analysis WHERE {_HOLIDAY_PRED}"


def revenue_spend_trend(spark: SparkSession, path: str) -> DataFrame:
    """Daily marketing spend against total and attributed revenue."""
    return tr.revenue_spend_trend(_analysis(spark, path))


REVENUE_SPEND_TREND_SQL = _DAILY + """SELECT date, CAST(spend AS DOUBLE) AS spend,
  CAST(total_revenue AS DOUBLE) AS total_revenue, CAST(attributed_revenue AS DOUBLE) AS attributed_revenue
FROM analysis"""


def profitability_trend(spark: SparkSession, path: str) -> DataFrame:
    """Daily gross margin, marketing profit and marketing margin."""
    return tr.profitability_trend(_analysis(spark, path))


PROFITABILITY_TREND_SQL = _DAILY + "SELECT date, gross_margin, marketing_profit, marketing_margin FROM analysis"


def customer_mix(spark: SparkSession, path: str) -> DataFrame:
    """Daily new versus returning orders and the new-customer rate."""
    return tr.customer_mix(_analysis(spark, path))


CUSTOMER_MIX_SQL = _DAILY + """SELECT date, new_orders, orders - new_orders AS returning_orders,
  new_customer_rate, returning_customer_rate FROM analysis"""


def day_of_week_performance(spark: SparkSession, path: str) -> DataFrame:
    """Mean daily spend, revenue and attributed revenue per weekday, Monday first."""
    return tr.day_of_week_performance(_analysis(spark, path))


DAY_OF_WEEK_PERFORMANCE_SQL = _DAILY + """SELECT CAST(isodow(date) AS INTEGER) AS day_number, day_of_week,
  CAST(sum(spend) AS DOUBLE) / count(*) AS spend,
  CAST(sum(total_revenue) AS DOUBLE) / count(*) AS total_revenue,
  CAST(sum(attributed_revenue) AS DOUBLE) / count(*) AS attributed_revenue
FROM analysis GROUP BY 1, 2"""


def weekly_performance(spark: SparkSession, path: str) -> DataFrame:
    """Spend, revenue and ROAS per ISO week number, pooling years."""
    return tr.weekly_performance(_analysis(spark, path))


WEEKLY_PERFORMANCE_SQL = _DAILY + """SELECT week, CAST(sum(spend) AS DOUBLE) AS spend,
  CAST(sum(total_revenue) AS DOUBLE) AS total_revenue, CAST(sum(attributed_revenue) AS DOUBLE) AS attributed_revenue,
  CASE WHEN sum(spend) <> 0 THEN CAST(sum(attributed_revenue) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) END AS roas
FROM analysis GROUP BY week"""


def weekly_performance_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Spend, revenue and ROAS per ISO week of each ISO week-numbering year."""
    return tr.weekly_performance(_analysis(spark, path), by_year=True)


WEEKLY_PERFORMANCE_BY_YEAR_SQL = _DAILY + """SELECT CAST(isoyear(date) AS INTEGER) AS week_year, week,
  CAST(sum(spend) AS DOUBLE) AS spend, CAST(sum(total_revenue) AS DOUBLE) AS total_revenue,
  CAST(sum(attributed_revenue) AS DOUBLE) AS attributed_revenue,
  CASE WHEN sum(spend) <> 0 THEN CAST(sum(attributed_revenue) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) END AS roas
FROM analysis GROUP BY 1, 2"""


def monthly_performance(spark: SparkSession, path: str) -> DataFrame:
    """Spend, revenue and blended efficiency per calendar month."""
    return tr.monthly_performance(_analysis(spark, path))


MONTHLY_PERFORMANCE_SQL = _DAILY + """SELECT CAST(date_trunc('month', date) AS DATE) AS month_start,
  CAST(sum(spend) AS DOUBLE) AS spend, CAST(sum(total_revenue) AS DOUBLE) AS total_revenue,
  CAST(sum(attributed_revenue) AS DOUBLE) AS attributed_revenue, CAST(sum(new_customers) AS BIGINT) AS new_customers,
  CASE WHEN sum(spend) <> 0 THEN CAST(sum(attributed_revenue) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) END AS roas,
  CASE WHEN sum(spend) <> 0 THEN CAST(sum(total_revenue) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) END AS mer,
  CASE WHEN sum(new_customers) <> 0 THEN CAST(sum(spend) AS DOUBLE) / CAST(sum(new_customers) AS DOUBLE) END AS cac
FROM analysis GROUP BY 1"""


def unit_economics_summary(spark: SparkSession, path: str) -> DataFrame:
    """Means of the daily conversion rate, revenue per click, CPA and LTV."""
    return tr.unit_economics_summary(_analysis(spark, path))


UNIT_ECONOMICS_SUMMARY_SQL = _DAILY + f"""SELECT {sorted_mean_sql('conversion_rate')} AS avg_conversion_rate,
  {sorted_mean_sql('rpc')} AS avg_rpc, {sorted_mean_sql('cpa')} AS avg_cpa, {sorted_mean_sql('ltv')} AS avg_ltv
FROM analysis"""


def _percentile_sql(metric: str, p: float, source: str) -> str:
    """Linear interpolation at (n - 1) * p over the metric's sorted non-NULL values."""
    return f"""(SELECT CASE WHEN hi IS NULL OR pos = floor(pos) THEN lo
                ELSE lo + (pos - floor(pos)) * (hi - lo) END
   FROM (SELECT max(CASE WHEN i = floor(pos) THEN v END) AS lo,
                max(CASE WHEN i = floor(pos) + 1 THEN v END) AS hi, max(pos) AS pos
         FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS i,
                      CAST(count(*) OVER () - 1 AS DOUBLE) * {p} AS pos
               FROM (SELECT CAST({metric} AS DOUBLE) AS v FROM {source} WHERE {metric} IS NOT NULL))))"""


def _benchmarks_sql(source: str) -> str:
    return f"""SELECT {_percentile_sql('spend', 0.75, source)} AS spend_p75,
  {_percentile_sql('roas', 0.25, source)} AS roas_p25,
  {_percentile_sql('conversion_rate', 0.25, source)} AS conversion_rate_p25"""


def _alerts_sql(source: str) -> str:
    return f"""SELECT b.spend_p75, b.roas_p25, b.conversion_rate_p25,
  CAST(count(*) FILTER (WHERE CAST(a.spend AS DOUBLE) > b.spend_p75) AS BIGINT) AS high_spend_days,
  CAST(count(*) FILTER (WHERE a.roas < b.roas_p25) AS BIGINT) AS low_roas_days,
  CAST(count(*) FILTER (WHERE a.conversion_rate < b.conversion_rate_p25) AS BIGINT) AS low_conversion_days
FROM ({_benchmarks_sql(source)}) b LEFT JOIN {source} a ON TRUE
GROUP BY b.spend_p75, b.roas_p25, b.conversion_rate_p25"""


def benchmarks(spark: SparkSession, path: str) -> DataFrame:
    """75th percentile of daily spend, 25th of daily ROAS and of conversion rate."""
    return tr.benchmarks(_analysis(spark, path))


BENCHMARKS_SQL = _DAILY + _benchmarks_sql("analysis")


def percentile_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Days of unusually high spend, low ROAS or low conversion against the benchmarks."""
    return tr.percentile_alerts(_analysis(spark, path))


PERCENTILE_ALERTS_SQL = _DAILY + _alerts_sql("analysis")


def filtered_percentile_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Benchmarks and alert counts over the 2024 holiday season."""
    return tr.percentile_alerts(_holiday_analysis(spark, path))


FILTERED_PERCENTILE_ALERTS_SQL = with_ctes(
    MARKETING_CTE, BUSINESS_CTE, DAILY_CTE, f"in_range AS (SELECT * FROM analysis WHERE {_HOLIDAY_PRED})"
) + _alerts_sql("in_range")


def threshold_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Days with spend above 10,000, ROAS below 3 or conversion below 10 percent."""
    return tr.threshold_alerts(_analysis(spark, path), spend=10000.0, roas=3.0, conversion_pct=10.0)


THRESHOLD_ALERTS_SQL = _DAILY + """SELECT
  CAST(count(*) FILTER (WHERE CAST(spend AS DOUBLE) > 10000) AS BIGINT) AS high_spend_days,
  CAST(count(*) FILTER (WHERE roas < 3.0) AS BIGINT) AS low_roas_days,
  CAST(count(*) FILTER (WHERE conversion_rate < 0.1) AS BIGINT) AS low_conversion_days
FROM analysis"""


def metric_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Days per bin of daily spend, ROAS and conversion rate, twenty equal-width bins each."""
    return tr.metric_histogram(_analysis(spark, path))


METRIC_HISTOGRAM_SQL = _DAILY + """, vals AS (
  SELECT 'spend' AS metric, CAST(spend AS DOUBLE) AS v FROM analysis
  UNION ALL SELECT 'roas', roas FROM analysis
  UNION ALL SELECT 'conversion_rate', conversion_rate FROM analysis
), ranged AS (
  SELECT metric, v, min(v) OVER (PARTITION BY metric) AS lo, max(v) OVER (PARTITION BY metric) AS hi
  FROM vals WHERE v IS NOT NULL
), binned AS (
  SELECT metric, lo, hi,
         CAST(CASE WHEN hi - lo = 0 THEN 0 ELSE least(floor((v - lo) / (hi - lo) * 20.0), 19) END AS INTEGER) AS bin
  FROM ranged
)
SELECT metric, bin, lo + (CAST(bin AS DOUBLE) * (hi - lo)) / 20.0 AS bin_start,
       lo + ((CAST(bin AS DOUBLE) + 1.0) * (hi - lo)) / 20.0 AS bin_end, CAST(count(*) AS BIGINT) AS days
FROM binned GROUP BY metric, bin, lo, hi"""
