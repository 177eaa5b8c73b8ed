"""Writing the model tables: the typed marketing and business tables and the
aggregates built on them.

The raw exports are parsed once, into the typed marketing table; every other
table is computed from that stored table, so text coercion is never repeated.
The marketing table is written partitioned by channel and sorted by date
within each file (a local sort, no shuffle), so Parquet statistics let date
ranges skip row groups.  Money stays exact (``decimal``) in storage.

Tables are written to a new folder; an existing folder is never replaced.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ratios import ratio
from adlens.operators.model import campaign_sums, daily_channel_sums, daily_model, daily_sums
from adlens.plans.data import MarketingData
from adlens.sources.exports import MARKETING_COLUMNS
from adlens.sources.ledger import BUSINESS_COLUMNS

MODEL_TABLES = ("marketing", "business", "daily_by_channel", "daily_combined", "campaign_performance")


@dataclass(frozen=True)
class StoredModel:
    """Model tables stored as Parquet under ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.folder}/{name}")
        if name == "marketing":
            return df.select(*MARKETING_COLUMNS)
        return df

    def data(self) -> StoredMarketingData:
        """Query the stored typed tables as a data set: no text is parsed again."""
        return StoredMarketingData(exports=[], ledger_raw=self.table("business"), store=self)


@dataclass
class StoredMarketingData(MarketingData):
    """A data set whose marketing and business rows come from a model store.

    Every selection, breakdown and trend works unchanged.  Date windows become
    predicates on the stored ``date`` column, which Parquet statistics prune
    on (files are sorted by date within each channel folder), and a channel
    predicate prunes whole channel folders.  Validation reports and merges,
    which need the raw exports, do not apply.
    """

    store: StoredModel | None = None

    def _window(self, df: DataFrame, window) -> DataFrame:
        if window is None:
            return df
        lo, hi = window
        return df.where(F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))

    def marketing(self, window=None) -> DataFrame:
        return self._memo(("marketing", window), lambda: self._window(self.store.table("marketing"), window))

    def business(self, window=None) -> DataFrame:
        return self._memo(("business", window), lambda: self._window(self.store.table("business"), window))


def _run_together(jobs: list) -> None:
    """Run independent write jobs from a few driver threads, side by side."""
    jobs = [j for j in jobs if j is not None]
    if len(jobs) <= 1:
        for job in jobs:
            job()
        return
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        for future in [pool.submit(job) for job in jobs]:
            future.result()


def write_model(data: MarketingData, folder: str, tables: tuple[str, ...] = MODEL_TABLES) -> StoredModel:
    """Write the requested model tables under ``folder`` and return a handle.

    The marketing table is written first whenever a later table needs it, and
    the aggregates read it back instead of the raw exports.  Tables that do
    not depend on each other are written by concurrent jobs: marketing with
    business, then the per-channel daily totals with the campaign lines, then
    the daily combined table.
    """
    spark = data.ledger_raw.sparkSession
    store = StoredModel(spark, folder)
    needs_marketing = any(t in tables for t in ("marketing", "daily_by_channel", "daily_combined",
                                                "campaign_performance"))

    def marketing() -> None:
        (
            data.marketing()
            .sortWithinPartitions("channel", "date")
            .write.mode("errorifexists")
            .partitionBy("channel")
            .parquet(f"{folder}/marketing")
        )

    def business() -> None:
        data.business().select(*BUSINESS_COLUMNS).write.mode("errorifexists").parquet(f"{folder}/business")

    _run_together([
        marketing if needs_marketing else None,
        business if ("business" in tables or "daily_combined" in tables) else None,
    ])
    if not needs_marketing:
        return store

    def by_channel() -> None:
        sums = daily_channel_sums(store.table("marketing"))
        sums.withColumn("roas", ratio("attributed_revenue", "spend")).write.mode("errorifexists").parquet(
            f"{folder}/daily_by_channel"
        )

    def campaigns() -> None:
        campaign_sums(store.table("marketing")).write.mode("errorifexists").parquet(f"{folder}/campaign_performance")

    _run_together([
        by_channel if ("daily_by_channel" in tables or "daily_combined" in tables) else None,
        campaigns if "campaign_performance" in tables else None,
    ])
    if "daily_combined" in tables:
        stored_channels = store.table("daily_by_channel").drop("roas")
        daily = daily_model(store.table("business"), daily_sums(stored_channels))
        daily.write.mode("errorifexists").parquet(f"{folder}/daily_combined")
    return store
