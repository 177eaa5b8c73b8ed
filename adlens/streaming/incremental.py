"""Refreshing the stored daily model by merging deliveries of export and ledger rows.

Instead of rebuilding the daily model from every ad row, each delivery is
merged into stored tables:

1. its ledger rows are stored; they replace all earlier ledger rows of their
   dates;
2. its exact ad sums per (date, channel) are stored as its *partial*, and the
   totals of the dates it touches are recomputed from the partials of all
   merged deliveries;
3. the daily combined rows of all dates it touches (every ledger row held for
   the date, with the date's totals and ratios) replace the earlier ones;
   other dates are not touched;
4. the delivery and its version are recorded in the merge log.

Readers see only versions in the merge log, so a merge interrupted before step
4 stays invisible; it is simply run again, under a new version.  A delivery
already in the log is skipped, so rerunning a merge is a no-op.  Every write
appends (see :class:`KeyedLog`); nothing is deleted, and the model can be read
as of any delivery.  Every step is a Spark job over the delivery or over
day-grain tables.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from adlens.functions.numeric import MONEY
from adlens.operators.aggregates import summarize, to_output
from adlens.operators.model import DAILY_COMBINED_COLUMNS, daily_channel_sums, daily_model
from adlens.plans.data import MarketingData
from adlens.plans.model_queries import DAILY_COMBINED_SQL
from adlens.session import new_output_dir
from adlens.sources.exports import AdExport, marketing_rows
from adlens.sources.ledger import BUSINESS_COLUMNS, business_rows
from adlens.streaming.store import KeyedLog

LEDGER_BATCH = "ledger"

_SUMS = [
    StructField("impressions", LongType()),
    StructField("clicks", LongType()),
    StructField("spend", DecimalType(28, 4)),
    StructField("attributed_revenue", DecimalType(28, 4)),
]
PARTIAL_SCHEMA = StructType(
    [StructField("batch_id", StringType()), StructField("date", DateType()), StructField("channel", StringType())]
    + _SUMS
)
DAY_SUMS_SCHEMA = StructType([StructField("date", DateType())] + _SUMS)
CHANNEL_TOTALS_SCHEMA = StructType([StructField("date", DateType()), StructField("channel", StringType())] + _SUMS)
_COMBINED_TYPES = {
    "date": DateType(), "orders": LongType(), "new_orders": LongType(), "new_customers": LongType(),
    "total_revenue": MONEY, "gross_profit": MONEY, "cogs": MONEY, "aov": DoubleType(),
    "gross_margin": DoubleType(), "impressions": LongType(), "clicks": LongType(),
    "spend": DecimalType(28, 4), "attributed_revenue": DecimalType(28, 4), "roas": DoubleType(),
    "mer": DoubleType(), "cac": DoubleType(), "attribution_rate": DoubleType(),
}
COMBINED_SCHEMA = StructType([StructField(c, _COMBINED_TYPES[c]) for c in DAILY_COMBINED_COLUMNS])
LEDGER_SCHEMA = StructType([StructField(c, _COMBINED_TYPES[c]) for c in BUSINESS_COLUMNS])
LOG_SCHEMA = StructType([StructField("batch_id", StringType()), StructField("merged_version", LongType())])


class IncrementalDailyModel:
    """The daily model stored under ``root`` and refreshed delivery by delivery.

    ``ledger_raw`` is a ledger to begin with; later rows come with deliveries.
    """

    def __init__(self, spark: SparkSession, root: str, ledger_raw: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_raw = ledger_raw
        self.partials = KeyedLog(spark, f"{self.root}/partials", ["batch_id", "date", "channel"], PARTIAL_SCHEMA)
        self.channel_totals = KeyedLog(spark, f"{self.root}/daily_by_channel", ["date", "channel"],
                                       CHANNEL_TOTALS_SCHEMA)
        self.ledger = KeyedLog(spark, f"{self.root}/ledger", ["date"], LEDGER_SCHEMA)
        self.combined = KeyedLog(spark, f"{self.root}/daily_combined", ["date"], COMBINED_SCHEMA)
        self.log_path = f"{self.root}/merged_batches"
        self._merged: dict[str, int] | None = None

    # The merge log is one small row per merged batch.
    def _log(self) -> DataFrame:
        return KeyedLog(self.spark, self.log_path, ["batch_id"], LOG_SCHEMA).history()

    def merged(self) -> dict[str, int]:
        """Merged batch ids and the version each was merged as.

        Read from the log once per handle (one small row per batch), then kept
        up to date as this handle merges.
        """
        if self._merged is None:
            rows = self._log().select("batch_id", "merged_version").collect()
            self._merged = {r["batch_id"]: r["merged_version"] for r in rows}
        return dict(self._merged)

    def _next_version(self, merged: dict[str, int]) -> int:
        now = time.time_ns() // 1000
        return max([now] + [v + 1 for v in merged.values()])

    def _record(self, batch_id: str, version: int) -> None:
        rows = self.spark.createDataFrame([(batch_id, version)], LOG_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self.log_path)
        if self._merged is not None:
            self._merged[batch_id] = version

    def initialize(self) -> bool:
        """Store the ledger to begin with, once."""
        return self.ledger_raw is not None and self._merge(LEDGER_BATCH, [], self.ledger_raw)

    def merge(self, batch_id: str, exports: list[AdExport], ledger_raw: DataFrame | None = None) -> bool:
        """Merge one delivery of export rows, ledger rows or both; False when it was merged before.

        Export rows are added.  Ledger rows replace all those of their dates.
        """
        self.initialize()
        return self._merge(batch_id, exports, ledger_raw)

    def _merge(self, batch_id: str, exports: list[AdExport], ledger_raw: DataFrame | None) -> bool:
        merged = self.merged()
        if batch_id in merged:
            return False
        version = self._next_version(merged)
        versions = [*merged.values(), version]
        touched = self.spark.createDataFrame([], "date date")
        if ledger_raw is not None:
            self.ledger.append(business_rows(ledger_raw), version)
            touched = touched.union(self.ledger.history([version]).select("date"))
        if exports:
            sums = daily_channel_sums(marketing_rows(exports)).withColumn("batch_id", F.lit(batch_id))
            self.partials.append(sums, version)
            days = self.partials.history([version]).select("date").distinct()
            relevant = self.partials.history(versions).join(days, "date", "left_semi")
            self.channel_totals.append(summarize(relevant, ["date", "channel"]), version)
            touched = touched.union(days)
        touched = touched.distinct()
        ledger = self.ledger.newest_rows(versions).join(touched, "date", "left_semi")
        totals = self.channel_totals.current(versions).join(touched, "date", "left_semi")
        self.combined.append(daily_model(ledger, summarize(totals, ["date"])), version)
        self._record(batch_id, version)
        return True

    def _versions(self, as_of: str | None) -> list[int]:
        merged = self.merged()
        return [v for v in merged.values() if as_of is None or v <= merged[as_of]]

    def daily_combined(self, as_of: str | None = None) -> DataFrame:
        """The stored daily model: one row per ledger row, money as double.

        ``as_of`` names a merged delivery and gives the model as it was after it.
        """
        return to_output(self.combined.newest_rows(self._versions(as_of)))

    def daily_by_channel(self, as_of: str | None = None) -> DataFrame:
        """The stored daily per-channel totals, money as double."""
        return to_output(self.channel_totals.current(self._versions(as_of)))


def export_batches(exports: list[AdExport], period: str = "month") -> Iterator[tuple[str, list[AdExport]]]:
    """Split exports into batches by export run period (``pulled_at``), oldest first.

    Only the distinct period starts are fetched; each batch is a range
    predicate on ``pulled_at`` that the scans push down.
    """
    unit = {"day": "DAY", "week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR"}[period]
    starts = None
    for e in exports:
        part = e.raw.select(F.date_trunc(unit, F.col("pulled_at")).alias("start")).distinct()
        starts = part if starts is None else starts.union(part)
    bounds = sorted(r["start"] for r in starts.distinct().collect() if r["start"] is not None)
    for i, start in enumerate(bounds):
        end = bounds[i + 1] if i + 1 < len(bounds) else None
        pred = F.col("pulled_at") >= F.lit(start)
        if end is not None:
            pred = pred & (F.col("pulled_at") < F.lit(end))
        label = start.strftime("%Y-%m-%dT%H:%M:%S") if isinstance(start, _dt.datetime) else str(start)
        yield f"{period}-{label}", [AdExport(e.channel, e.raw.where(pred)) for e in exports]


def incremental_model_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Build the stored daily model batch by batch (one batch per export year)
    in a new folder and return the stored daily table."""
    data = MarketingData.from_folder(spark, path)
    model = IncrementalDailyModel(spark, new_output_dir(spark, "daily-model"), data.ledger_raw)
    model.initialize()
    for batch_id, batch in export_batches(data.exports, period="year"):
        model.merge(batch_id, batch)
    return model.daily_combined()


# After every batch is merged the stored table equals the daily model built at once.
INCREMENTAL_MODEL_REFRESH_SQL = DAILY_COMBINED_SQL
