"""An append-only keyed table: every write is a version, readers see the newest.

Streams and incremental merges must tolerate a batch being written twice (a
retried micro-batch, a merge rerun after a crash) and must never delete files
of earlier runs.  So a write only ever *appends* rows tagged with a version,
and the current table keeps, for each key, the row of the highest version.
A retried write of the same version carries the same rows, so either copy
serves.  Resolving the current rows is one aggregation by key.

With a table format that supports ``MERGE`` (Delta Lake, Iceberg) on the
classpath, an upsert into that table replaces this class.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

VERSION = "version"


class KeyedLog:
    """Versioned rows under ``path``; the current row of a key has its newest version."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: StructType):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema

    @property
    def stored_schema(self) -> StructType:
        return StructType(list(self.schema.fields) + [StructField(VERSION, LongType(), False)])

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` (with this log's columns) as ``version``."""
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        rows.withColumn(VERSION, F.lit(version).cast("bigint")).write.mode("append").parquet(self.path)

    def history(self, versions: Collection[int] | None = None) -> DataFrame:
        """Every stored row with its version, of the given versions only if there are any given.

        Empty before the first write.
        """
        try:
            rows = self.spark.read.schema(self.stored_schema).parquet(self.path)
            return rows if versions is None else rows.where(F.col(VERSION).isin(sorted(versions)))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.stored_schema)

    def current(self, versions: Collection[int] | None = None) -> DataFrame:
        """One row per key: the values written by the newest version, or by the newest of those given."""
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = self.history(versions).groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(VERSION)).alias("v")
        )
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(
            *[f.name for f in self.schema.fields]
        )

    def newest_rows(self, versions: Collection[int]) -> DataFrame:
        """All rows that the newest of the given versions wrote for each key.

        A key may have several rows.  A version that writes it replaces them
        all, also by fewer.
        """
        rows = self.history(versions)
        newest = rows.groupBy(*self.keys).agg(F.max(VERSION).alias(VERSION))
        return rows.join(newest, [*self.keys, VERSION]).select(*[f.name for f in self.schema.fields])
