"""Validation reports on the raw exports and ledger, before any coercion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import quality as qc
from adlens.plans.data import LEDGER_TABLE, MarketingData
from adlens.plans.sql_base import is_number_sql
from adlens.session import new_output_dir
from adlens.sources.exports import DEFAULT_EXPORTS

# Export table, channel and the header each measure arrives under (None: absent).
_EXPORT_MEASURES = (
    ("fb_ads", "Facebook", {"impressions": "impression", "clicks": "clicks", "spend": "spend",
                            "attributed_revenue": "attributed_revenue"}),
    ("google_ads", "Google", {"impressions": "impressions", "clicks": "clicks", "spend": "spend",
                              "attributed_revenue": "attributed_revenue"}),
    ("tiktok_ads", "TikTok", {"impressions": "impression", "clicks": None, "spend": "spend",
                              "attributed_revenue": "attributed_revenue"}),
)


def ad_export_measure_checks(spark: SparkSession, path: str) -> DataFrame:
    """NULL, unparseable and negative measure cells per channel and measure."""
    return qc.ad_export_measure_checks(MarketingData.from_folder(spark, path).exports)


def _measure_check_sql() -> str:
    parts = []
    for table, channel, columns in _EXPORT_MEASURES:
        for measure, col in columns.items():
            if col is None:
                parts.append(
                    f"SELECT '{channel}' AS channel, '{measure}' AS measure, false AS column_present, "
                    f"CAST(count(*) AS BIGINT) AS rows, CAST(0 AS BIGINT) AS null_cells, "
                    f"CAST(0 AS BIGINT) AS unparseable_cells, CAST(0 AS BIGINT) AS negative_values FROM {table}"
                )
                continue
            parts.append(
                f"SELECT '{channel}' AS channel, '{measure}' AS measure, true AS column_present, "
                f"CAST(count(*) AS BIGINT) AS rows, "
                f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_cells, "
                f"CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND NOT {is_number_sql(col)}) AS BIGINT) "
                "AS unparseable_cells, "
                f"CAST(count(*) FILTER (WHERE {is_number_sql(col)} AND TRY_CAST(trim({col}) AS DOUBLE) < 0) AS BIGINT) "
                f"AS negative_values FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


AD_EXPORT_MEASURE_CHECKS_SQL = _measure_check_sql()


def ad_export_row_checks(spark: SparkSession, path: str) -> DataFrame:
    """Repeated rows, missing state or tactic and days outside the ledger, per channel."""
    data = MarketingData.from_folder(spark, path)
    return qc.ad_export_row_checks(data.exports, data.ledger_raw)


def _row_check_sql() -> str:
    parts = [
        f"""SELECT '{channel}' AS channel, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS repeated_rows,
  CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS null_state_rows,
  CAST(count(*) FILTER (WHERE tactic IS NULL) AS BIGINT) AS null_tactic_rows,
  CAST(count(*) FILTER (WHERE CAST(date AS DATE) < s.lo OR CAST(date AS DATE) > s.hi) AS BIGINT)
      AS outside_ledger_rows
FROM {table}, s GROUP BY s.lo, s.hi"""
        for table, channel, _ in _EXPORT_MEASURES
    ]
    return (
        "WITH s AS (SELECT min(CAST(date AS DATE)) AS lo, max(CAST(date AS DATE)) AS hi FROM business_daily)\n"
        + "\nUNION ALL\n".join(parts)
    )


AD_EXPORT_ROW_CHECKS_SQL = _row_check_sql()


def business_ledger_checks(spark: SparkSession, path: str) -> DataFrame:
    """Repeated and conflicting dates, missing days and bad cells of the ledger."""
    return qc.business_ledger_checks(MarketingData.from_folder(spark, path).ledger_raw)


_LEDGER_MEASURES = ("num_orders", "num_new_orders", "new_customers", "total_revenue", "gross_profit", "cogs")

BUSINESS_LEDGER_CHECKS_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT date) AS BIGINT) AS distinct_dates,
  CAST(count(*) - count(DISTINCT date) AS BIGINT) AS repeated_date_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM (
     SELECT date FROM (SELECT DISTINCT * FROM business_daily) GROUP BY date HAVING count(*) > 1)) AS conflicting_dates,
  CAST(date_diff('day', min(CAST(date AS DATE)), max(CAST(date AS DATE))) + 1 - count(DISTINCT date) AS BIGINT)
      AS missing_days,
  CAST({' + '.join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _LEDGER_MEASURES)} AS BIGINT) AS null_cells,
  CAST({' + '.join(f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {is_number_sql(c)})" for c in _LEDGER_MEASURES)}
       AS BIGINT) AS unparseable_cells
FROM business_daily"""


def export_lag_checks(spark: SparkSession, path: str) -> DataFrame:
    """How many days after their report date each channel's rows were exported."""
    return qc.export_lag_checks(MarketingData.from_folder(spark, path).exports)


def _lag_check_sql() -> str:
    parts = []
    for table, channel, _ in _EXPORT_MEASURES:
        lag = "(CAST(floor(epoch(pulled_at) / 86400) AS BIGINT) - (CAST(date AS DATE) - DATE '1970-01-01'))"
        parts.append(
            f"""SELECT '{channel}' AS channel, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE {lag} < 0) AS BIGINT) AS early_rows,
  CAST(count(*) FILTER (WHERE {lag} = 0) AS BIGINT) AS lag_0_days,
  CAST(count(*) FILTER (WHERE {lag} = 1) AS BIGINT) AS lag_1_day,
  CAST(count(*) FILTER (WHERE {lag} BETWEEN 2 AND 7) AS BIGINT) AS lag_2_to_7_days,
  CAST(count(*) FILTER (WHERE {lag} BETWEEN 8 AND 30) AS BIGINT) AS lag_8_to_30_days,
  CAST(count(*) FILTER (WHERE {lag} > 30) AS BIGINT) AS lag_over_30_days,
  CAST(max({lag}) AS BIGINT) AS max_lag_days
FROM {table}"""
        )
    return "\nUNION ALL\n".join(parts)


EXPORT_LAG_CHECKS_SQL = _lag_check_sql()


def late_row_restatement(spark: SparkSession, path: str) -> DataFrame:
    """How much late export rows restated each day's ad totals."""
    return qc.late_row_restatement(MarketingData.from_folder(spark, path).exports)


def load_loss_checks(spark: SparkSession, path: str) -> DataFrame:
    """What a load would lose per source and column; faulty rows go to a quarantine table."""
    data = MarketingData.from_folder(spark, path)
    sources = {table: e.raw for (table, _), e in zip(DEFAULT_EXPORTS, data.exports)} | {LEDGER_TABLE: data.ledger_raw}
    qc.rows_to_quarantine(sources).write.parquet(new_output_dir(spark, "quarantine"))
    return qc.load_loss_checks(sources)


def double_load_correction(spark: SparkSession, path: str) -> DataFrame:
    """Write the marketing table with each export row once; report the days that repeats had overstated."""
    corrected = new_output_dir(spark, "corrected-marketing")
    qc.distinct_export_rows(MarketingData.from_folder(spark, path).exports).write.parquet(corrected)
    return qc.double_load_correction(spark.read.parquet(corrected))
