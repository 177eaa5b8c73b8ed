"""Reference SQL (DuckDB dialect) for the model tables, used to test the queries.

Each query module keeps, beside each query, a SQL statement that computes the
same result directly from the raw tables (registered as views named
``fb_ads``, ``google_ads``, ``tiktok_ads`` and ``business_daily``).  This
module holds the common table expressions they share: the typed marketing and
business rows, the default selection and the daily tables.

Money is summed as ``DECIMAL`` and cast to ``DOUBLE`` before dividing, the same
order of operations as the Spark plans, so ratios agree exactly.
"""

from __future__ import annotations

# A plain decimal number, optionally padded with whitespace.
DECIMAL_TEXT_SQL = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_number_sql(c: str) -> str:
    return f"regexp_matches({c}, '{DECIMAL_TEXT_SQL}')"


def _trimmed(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def money_sql(c: str) -> str:
    """Text cell to DECIMAL(18,4), 0 when it is not a plain decimal number."""
    return (
        f"COALESCE(CASE WHEN {is_number_sql(c)} THEN TRY_CAST({_trimmed(c)} AS DECIMAL(18,4)) END, "
        "CAST(0 AS DECIMAL(18,4)))"
    )


def count_sql(c: str) -> str:
    """Text cell to a whole BIGINT, 0 when it is not a plain decimal number."""
    return (
        f"COALESCE(TRY_CAST(round(CASE WHEN {is_number_sql(c)} THEN TRY_CAST({_trimmed(c)} AS DECIMAL(38,4)) END, 0) "
        "AS BIGINT), CAST(0 AS BIGINT))"
    )


def dbl(c: str) -> str:
    return f"CAST({c} AS DOUBLE)"


def sorted_mean_sql(c: str) -> str:
    """Mean of a group's non-NULL values, summed in ascending order."""
    values = f"list({c}) FILTER (WHERE {c} IS NOT NULL)"
    return f"CASE WHEN len({values}) > 0 THEN list_reduce(list_sort({values}), lambda a, b: a + b) / len({values}) END"


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause over the given common table expressions, in order."""
    return "WITH " + ",\n".join(ctes) + "\n"


MARKETING_CTE = f"""marketing_typed AS (
  SELECT CAST(date AS DATE) AS date, tactic, state, campaign,
         {count_sql('impression')} AS impressions, {count_sql('clicks')} AS clicks,
         {money_sql('spend')} AS spend, {money_sql('attributed_revenue')} AS attributed_revenue,
         'Facebook' AS channel
  FROM fb_ads
  UNION ALL
  SELECT CAST(date AS DATE), tactic, state, campaign,
         {count_sql('impressions')}, {count_sql('clicks')},
         {money_sql('spend')}, {money_sql('attributed_revenue')}, 'Google'
  FROM google_ads
  UNION ALL
  SELECT CAST(date AS DATE), tactic, state, campaign,
         {count_sql('impression')}, CAST(0 AS BIGINT),
         {money_sql('spend')}, {money_sql('attributed_revenue')}, 'TikTok'
  FROM tiktok_ads
),
marketing AS (
  SELECT date, tactic, state, campaign, impressions, clicks, spend, attributed_revenue, channel,
         CASE WHEN impressions > 0 THEN {dbl('clicks')} / {dbl('impressions')} ELSE CAST(0 AS DOUBLE) END AS ctr,
         CASE WHEN clicks > 0 THEN {dbl('spend')} / {dbl('clicks')} END AS cpc,
         CASE WHEN impressions > 0 THEN ({dbl('spend')} * CAST(1000 AS DOUBLE)) / {dbl('impressions')} END AS cpm,
         CASE WHEN spend > 0 THEN {dbl('attributed_revenue')} / {dbl('spend')} END AS roas
  FROM marketing_typed
)"""

BUSINESS_CTE = f"""business_typed AS (
  SELECT CAST(date AS DATE) AS date,
         {count_sql('num_orders')} AS orders, {count_sql('num_new_orders')} AS new_orders,
         {count_sql('new_customers')} AS new_customers,
         {money_sql('total_revenue')} AS total_revenue, {money_sql('gross_profit')} AS gross_profit,
         {money_sql('cogs')} AS cogs
  FROM business_daily
),
business AS (
  SELECT *,
         CASE WHEN orders > 0 THEN {dbl('total_revenue')} / {dbl('orders')} END AS aov,
         CASE WHEN total_revenue > 0 THEN {dbl('gross_profit')} / {dbl('total_revenue')} END AS gross_margin
  FROM business_typed
),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM business)"""

# Rows of the default selection: the ledger's dates, spend >= 0 and roas >= 0.
DEFAULT_FM_CTE = """fm AS (
  SELECT m.* FROM marketing m, span
  WHERE m.date BETWEEN span.lo AND span.hi AND m.spend >= 0 AND m.roas >= 0
),
fb AS (SELECT b.* FROM business b, span WHERE b.date BETWEEN span.lo AND span.hi)"""

# The example explicit selection: 2024, two channels, three states, three
# tactics, roas >= 1 and spend >= 10; the ledger follows the dates only.
SELECTED_FM_CTE = """fm AS (
  SELECT * FROM marketing
  WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND channel IN ('Facebook', 'Google') AND state IN ('CA', 'TX', 'NY')
    AND tactic IN ('Prospecting', 'Retargeting', 'Search')
    AND roas >= 1.0 AND spend >= 10
),
fb AS (SELECT * FROM business WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')"""

DAILY_CTE = f"""day_sums AS (
  SELECT date, sum(impressions) AS impressions, sum(clicks) AS clicks,
         sum(spend) AS spend, sum(attributed_revenue) AS attributed_revenue
  FROM marketing GROUP BY date
),
daily_base AS (
  SELECT b.date, b.orders, b.new_orders, b.new_customers, b.total_revenue, b.gross_profit, b.cogs,
         COALESCE(b.aov, CAST(0 AS DOUBLE)) AS aov, COALESCE(b.gross_margin, CAST(0 AS DOUBLE)) AS gross_margin,
         CAST(COALESCE(d.impressions, 0) AS BIGINT) AS impressions, CAST(COALESCE(d.clicks, 0) AS BIGINT) AS clicks,
         COALESCE(d.spend, 0) AS spend, COALESCE(d.attributed_revenue, 0) AS attributed_revenue
  FROM business b LEFT JOIN day_sums d ON b.date = d.date
),
daily AS (
  SELECT *,
         CASE WHEN spend > 0 THEN {dbl('attributed_revenue')} / {dbl('spend')} ELSE CAST(0 AS DOUBLE) END AS roas,
         CASE WHEN spend > 0 THEN {dbl('total_revenue')} / {dbl('spend')} END AS mer,
         CASE WHEN new_customers > 0 THEN {dbl('spend')} / {dbl('new_customers')} END AS cac,
         CASE WHEN total_revenue > 0 THEN {dbl('attributed_revenue')} / {dbl('total_revenue')} END AS attribution_rate
  FROM daily_base
),
analysis AS (
  SELECT date, orders, new_orders, new_customers, total_revenue, gross_profit, cogs, aov,
         CASE WHEN total_revenue <> 0 THEN {dbl('gross_profit')} / {dbl('total_revenue')} END AS gross_margin,
         impressions, clicks, spend, attributed_revenue, roas, mer, cac, attribution_rate,
         dayname(date) AS day_of_week, CAST(week(date) AS INTEGER) AS week, monthname(date) AS month,
         {dbl('attributed_revenue')} - {dbl('spend')} AS marketing_profit,
         CASE WHEN attributed_revenue <> 0
              THEN ({dbl('attributed_revenue')} - {dbl('spend')}) / {dbl('attributed_revenue')} END AS marketing_margin,
         CASE WHEN orders <> 0 THEN {dbl('new_customers')} / {dbl('orders')} END AS new_customer_rate,
         CAST(1 AS DOUBLE) - (CASE WHEN orders <> 0 THEN {dbl('new_customers')} / {dbl('orders')} END)
             AS returning_customer_rate,
         CASE WHEN clicks <> 0 THEN {dbl('orders')} / {dbl('clicks')} END AS conversion_rate,
         CASE WHEN clicks <> 0 THEN {dbl('attributed_revenue')} / {dbl('clicks')} END AS rpc,
         CASE WHEN new_customers <> 0 THEN {dbl('spend')} / {dbl('new_customers')} END AS cpa,
         CASE WHEN new_customers <> 0 THEN {dbl('total_revenue')} / {dbl('new_customers')} END AS ltv
  FROM daily
)"""

# Column list of the enriched daily table with money as DOUBLE.
ANALYSIS_OUT = """date, orders, new_orders, new_customers,
  CAST(total_revenue AS DOUBLE) AS total_revenue, CAST(gross_profit AS DOUBLE) AS gross_profit,
  CAST(cogs AS DOUBLE) AS cogs, aov, gross_margin, impressions, clicks,
  CAST(spend AS DOUBLE) AS spend, CAST(attributed_revenue AS DOUBLE) AS attributed_revenue,
  roas, mer, cac, attribution_rate, day_of_week, week, month, marketing_profit, marketing_margin,
  new_customer_rate, returning_customer_rate, conversion_rate, rpc, cpa, ltv"""

MARKETING_OUT = """date, tactic, state, campaign, impressions, clicks, spend, attributed_revenue, channel,
  ctr, cpc, cpm, roas"""


def efficiency_sql(keys: str, source: str = "fm") -> str:
    """Per-``keys`` sums with roas, ctr and cpm, NULL on a zero divisor."""
    not_null = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return f"""SELECT {keys},
       CAST(sum(spend) AS DOUBLE) AS spend, CAST(sum(attributed_revenue) AS DOUBLE) AS attributed_revenue,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CASE WHEN sum(spend) <> 0 THEN CAST(sum(attributed_revenue) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) END AS roas,
       CASE WHEN sum(impressions) <> 0 THEN CAST(sum(clicks) AS DOUBLE) / CAST(sum(impressions) AS DOUBLE) END AS ctr,
       CASE WHEN sum(impressions) <> 0
            THEN (CAST(sum(spend) AS DOUBLE) * CAST(1000 AS DOUBLE)) / CAST(sum(impressions) AS DOUBLE) END AS cpm
FROM {source} WHERE {not_null} GROUP BY {keys}"""


CAMPAIGN_CTE = f"""campaigns AS (
  SELECT channel, tactic, state, campaign,
         CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
         sum(spend) AS spend, sum(attributed_revenue) AS attributed_revenue,
         CASE WHEN sum(impressions) > 0 THEN CAST(sum(clicks) AS DOUBLE) / CAST(sum(impressions) AS DOUBLE)
              ELSE CAST(0 AS DOUBLE) END AS ctr,
         CASE WHEN sum(clicks) > 0 THEN CAST(sum(spend) AS DOUBLE) / CAST(sum(clicks) AS DOUBLE) END AS cpc,
         CASE WHEN sum(spend) > 0 THEN CAST(sum(attributed_revenue) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) END AS roas
  FROM marketing
  WHERE channel IS NOT NULL AND tactic IS NOT NULL AND state IS NOT NULL AND campaign IS NOT NULL
  GROUP BY channel, tactic, state, campaign
)"""

CAMPAIGN_OUT = """channel, tactic, state, campaign, impressions, clicks,
  CAST(spend AS DOUBLE) AS spend, CAST(attributed_revenue AS DOUBLE) AS attributed_revenue, ctr, cpc, roas"""
