"""Approximate nearest neighbours by several Hilbert curves.

Vectors are projected onto a few random directions, and a Hilbert curve through
that space puts them in an order in which close ones tend to be near each
other.  One order misses many neighbours, so there are several, each with its
own directions and shift.  Spark sorts every order by range and cuts it into
blocks of equal size.  A query meets the vectors of its own block and of the
two beside it, by their true distances, and the nearest from all orders are
merged.

Blocks hold equal numbers of vectors wherever the data is dense.  They widen as
the table grows, since more and more vectors come between a query and its
neighbours on every curve.  Equal vectors
count once: of their rows, only those with the smallest ids can be an answer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.hilbert import hilbert_keys
from adlens.llm.tables import stored

CURVES = 24
DIRECTIONS = 8
BITS = 4
#: Vectors in a block of tables of up to ``BLOCK_ROWS``, and the power of the row count by which blocks widen beyond.
BLOCK = 700
BLOCK_ROWS = 50_000
BLOCK_GROWTH = 0.9
#: Vectors from which the scale of the projections is taken; all vectors are indexed.
SAMPLE = 10_000


def _valid(vector: Column) -> Column:
    """Neither NULL nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def curve_keys(vectors: np.ndarray, curve: int, mean: np.ndarray, scale: float) -> np.ndarray:
    """Positions of vectors on one of the curves; ``curve`` seeds its directions and its shift."""
    random = np.random.default_rng(curve)
    square = random.normal(size=(vectors.shape[1], max(vectors.shape[1], DIRECTIONS)))
    directions = np.linalg.qr(square)[0][:, :DIRECTIONS]
    spread = (vectors - mean) @ directions / scale
    even = 1 / (1 + np.exp(-1.702 * np.clip(spread, -20, 20)))
    shifted = 0.8 * even + 0.2 * random.random(directions.shape[1])
    return hilbert_keys((shifted * 2**BITS).astype(np.uint32), BITS)


def block_width(rows: int) -> int:
    """Vectors in a block of a table of so many distinct ones."""
    return round(BLOCK * max(rows / BLOCK_ROWS, 1) ** BLOCK_GROWTH)


def _in_curve_order(distinct: DataFrame, curves: int) -> DataFrame:
    """Each vector once per curve, with its ``block`` there."""
    sample = distinct.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").collect()
    seen = np.array([r["vector"] for r in sample], np.float64)
    mean = seen.mean(axis=0) if len(seen) else np.zeros(1)
    scale = float(np.sqrt(((seen - mean) ** 2).mean())) if len(seen) else 1.0

    @F.pandas_udf("array<binary>")
    def keys(vectors: pd.Series) -> pd.Series:
        rows = np.stack(vectors.to_list()).astype(np.float64)
        by_curve = [curve_keys(rows, curve, mean, scale or 1.0) for curve in range(curves)]
        return pd.Series([[k[i].tobytes() for k in by_curve] for i in range(len(rows))])

    each = distinct.select("node", "vector", "asks", F.posexplode(keys("vector")).alias("curve", "key"))
    in_order = each.repartitionByRange("curve", "key", "node").sortWithinPartitions("curve", "key", "node")
    numbered = stored(in_order.drop("key").withColumn("row", F.monotonically_increasing_id()), "curve-order")
    numbered = numbered.withColumn("part", F.shiftright("row", 33))
    parts = numbered.groupBy("curve", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    up_to = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = parts.withColumn("before", F.sum("n").over(up_to) - F.col("n")).drop("n")
    placed = numbered.join(F.broadcast(starts), ["curve", "part"])
    position = F.col("before") + F.col("row") - F.col("first")
    return placed.select("curve", "node", "vector", "asks", F.floor(position / block_width(distinct.count())).alias("block"))


def _nearest_in_block(count: int):
    def of(rows: pd.DataFrame) -> pd.DataFrame:
        here, asking = rows[~rows["is_query"]], rows[rows["is_query"]]
        found = []
        if len(here) and len(asking):
            vectors, nodes = np.stack(here["vector"].to_list()).astype(np.float64), here["node"].to_numpy()
            for query, vector in zip(asking["node"], asking["vector"], strict=True):
                distances = np.sqrt(((vectors - vector.astype(np.float64)) ** 2).sum(axis=1))
                best = np.lexsort((nodes, distances))[:count]
                found.append(pd.DataFrame({"query": query, "node": nodes[best], "score": distances[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "node": [], "score": []})

    return of


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    count: int = 10,
    curves: int = CURVES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The nearest rows found for each row for which ``is_query`` holds, by Euclidean distance.

    Returns (query_id, ``rank`` from 1, the id, ``score``), ties to the smaller
    id; fewer than ``count`` rows if there are no more candidates.  A row is
    not its own neighbour, nor is another row of its id.

    Vectors that are NULL, zero or hold a NULL or non-finite component take no
    part, nor do rows without an id.  All vectors must have the same length.
    An empty table gives an empty result.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).where(F.col("id").isNotNull() & _valid(F.col("vector")))
    rows = rows.groupBy("id", "vector").agg(F.max("asks").alias("asks"))
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first_ids = rows.select("vector", "id", smallest.alias("n")).where(F.col("n") <= count + 1)
    ids = first_ids.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    asked = rows.groupBy("vector").agg(F.max("asks").alias("asks"))
    distinct = stored(ids.join(asked, "vector").withColumn("node", F.col("ids")[0]), "distinct-vectors")

    placed = _in_curve_order(distinct, curves)
    asking = placed.where("asks").withColumn("block", F.explode(F.array(*[F.col("block") + i for i in (-1, 0, 1)])))
    meeting = placed.withColumn("is_query", F.lit(False)).unionByName(asking.withColumn("is_query", F.lit(True)))
    near = meeting.groupBy("curve", "block").applyInPandas(
        _nearest_in_block(count + 1), "query long, node long, score double"
    )
    merged = near.groupBy("query", "node").agg(F.min("score").alias("score"))
    answers = merged.join(distinct.select("node", F.explode("ids").alias("id")), "node")
    nearest = Window.partitionBy("query").orderBy("score", "id")
    answers = answers.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= count + 1)

    queries = rows.where("asks").join(distinct.select("vector", F.col("node").alias("query")), "vector")
    pairs = queries.select(F.col("id").alias("query_id"), "query").join(answers, "query").where("id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    ranked = pairs.select("query_id", rank.alias("rank"), F.col("id").alias(id_col), "score")
    return ranked.where(F.col("rank") <= count)
