"""Daily per-channel ad totals kept current while exports arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from adlens.functions.ratios import ratio
from adlens.operators.aggregates import to_output
from adlens.operators.model import daily_channel_sums
from adlens.plans.model_queries import DAILY_BY_CHANNEL_SQL
from adlens.session import new_output_dir
from adlens.streaming.runner import start_into_log
from adlens.streaming.sources import StreamSource, folder_sources, marketing_stream
from adlens.streaming.store import KeyedLog

DAILY_TOTALS_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("channel", StringType()),
        StructField("impressions", LongType()),
        StructField("clicks", LongType()),
        StructField("spend", DecimalType(28, 4)),
        StructField("attributed_revenue", DecimalType(28, 4)),
    ]
)


def daily_totals_log(spark: SparkSession, table: str) -> KeyedLog:
    return KeyedLog(spark, table, ["date", "channel"], DAILY_TOTALS_SCHEMA)


def start_daily_channel_totals(
    spark: SparkSession,
    sources: list[StreamSource],
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Stream the exports (folder, file glob, channel) into a daily per-channel table."""
    totals = daily_channel_sums(marketing_stream(spark, sources, max_files_per_trigger=max_files_per_trigger))
    return start_into_log(
        totals, daily_totals_log(spark, table), checkpoint, available_now, processing_time
    )


def daily_channel_totals_table(spark: SparkSession, table: str) -> DataFrame:
    """The current daily per-channel totals, with ROAS where spend is positive."""
    current = daily_totals_log(spark, table).current()
    return to_output(current.withColumn("roas", ratio("attributed_revenue", "spend")))


def streaming_daily_channel_totals(spark: SparkSession, path: str) -> DataFrame:
    """Stream a data set's exports to completion and return the daily totals table.

    Table and checkpoint live in a new folder under the session's checkpoint
    folder; the result equals the batch daily totals per channel.
    """
    root = new_output_dir(spark, "daily-channel-stream")
    query = start_daily_channel_totals(spark, folder_sources(path), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return daily_channel_totals_table(spark, f"{root}/table")


# The streamed table equals the batch daily totals per channel.
STREAMING_DAILY_CHANNEL_TOTALS_SQL = DAILY_BY_CHANNEL_SQL
