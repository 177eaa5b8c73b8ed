"""Lifetime campaign-line totals kept current while exports arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from adlens.functions.ratios import ratio, ratio0
from adlens.operators.aggregates import summarize, to_output
from adlens.operators.model import CAMPAIGN_COLUMNS, CAMPAIGN_KEYS
from adlens.plans.model_queries import CAMPAIGN_PERFORMANCE_SQL
from adlens.session import new_output_dir
from adlens.streaming.runner import start_into_log
from adlens.streaming.sources import StreamSource, folder_sources, marketing_stream
from adlens.streaming.store import KeyedLog

CAMPAIGN_TOTALS_SCHEMA = StructType(
    [StructField(k, StringType()) for k in CAMPAIGN_KEYS]
    + [
        StructField("impressions", LongType()),
        StructField("clicks", LongType()),
        StructField("spend", DecimalType(28, 4)),
        StructField("attributed_revenue", DecimalType(28, 4)),
    ]
)


def campaign_totals_log(spark: SparkSession, table: str) -> KeyedLog:
    return KeyedLog(spark, table, list(CAMPAIGN_KEYS), CAMPAIGN_TOTALS_SCHEMA)


def start_campaign_performance(
    spark: SparkSession,
    sources: list[StreamSource],
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Stream the exports into lifetime totals per campaign line (NULL keys left out)."""
    totals = summarize(marketing_stream(spark, sources, max_files_per_trigger=max_files_per_trigger), CAMPAIGN_KEYS)
    return start_into_log(
        totals, campaign_totals_log(spark, table), checkpoint, available_now, processing_time
    )


def campaign_performance_table(spark: SparkSession, table: str) -> DataFrame:
    """The current campaign lines with ctr, cpc and roas."""
    current = campaign_totals_log(spark, table).current()
    return to_output(
        current.withColumns(
            {
                "ctr": ratio0("clicks", "impressions"),
                "cpc": ratio("spend", "clicks"),
                "roas": ratio("attributed_revenue", "spend"),
            }
        ).select(*CAMPAIGN_COLUMNS)
    )


def streaming_campaign_performance(spark: SparkSession, path: str) -> DataFrame:
    """Stream a data set's exports to completion and return the campaign lines."""
    root = new_output_dir(spark, "campaign-stream")
    query = start_campaign_performance(spark, folder_sources(path), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return campaign_performance_table(spark, f"{root}/table")


# The streamed table equals the batch campaign performance table.
STREAMING_CAMPAIGN_PERFORMANCE_SQL = CAMPAIGN_PERFORMANCE_SQL
