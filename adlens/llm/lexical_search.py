"""Rank documents by the rare words they share with a query, exactly, by a ball tree.

A document is a vector with one number per query term, what the term adds to
its score: rare terms, and terms that a short document uses often, add more.  A
score is the sum over the query's terms.  All arithmetic is on whole numbers,
so equal documents score the same everywhere.

Each task arranges its documents in a tree of balls.  No document in a ball can
score higher than the ball's centre and radius allow, so the search opens the
most promising ball first and ends when no ball left can reach the best
documents found.  One radius over all terms would exclude next to nothing, as
documents differ in many terms that a query does not have, so a ball has one
for each term.  Rounding only ever raises the bounds.  The best of all trees
are merged.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from adlens.llm.tables import stored

#: Terms of queries that are searched for in one pass over the documents; more queries take more passes.
TERMS_AT_ONCE = 10_000
#: Numbers in the vectors of one tree, and documents in a leaf.
TREE = 2_000_000
LEAF = 128
#: What separates terms becomes a space and A to Z lower case; digits and all beyond ASCII stay.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode().translate(_FOLD).split()


@F.pandas_udf(ArrayType(StringType()))
def _distinct_terms(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: sorted({term.decode() for term in terms_of(text)}))


class SparseRows:
    """Documents as rows of (term, number) entries; no row is empty."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, numbers: np.ndarray):
        self.starts, self.sizes, self.terms, self.numbers = np.cumsum(sizes) - sizes, sizes, terms, numbers

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.sizes[rows]
        entries = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes)
        return SparseRows(sizes, self.terms[entries], self.numbers[entries])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """The inner product of each row with a vector."""
        return np.add.reduceat(self.numbers * vector[self.terms], self.starts)

    def row(self, i: int, width: int) -> np.ndarray:
        vector = np.zeros(width)
        entries = slice(self.starts[i], self.starts[i] + self.sizes[i])
        vector[self.terms[entries]] = self.numbers[entries]
        return vector


@dataclass
class Ball:
    """Documents around a centre: smaller balls, or, in a leaf, rows and their ids.

    The radius is given term by term: how far any of the documents is from the
    centre there.
    """

    count: int
    centre: np.ndarray
    least: np.ndarray
    most: np.ndarray
    halves: Sequence[Ball] = ()
    rows: SparseRows | None = None
    ids: np.ndarray | None = None

    def __post_init__(self):
        self.radius = np.maximum(self.most - self.centre, self.centre - self.least)


def _leaf(rows: SparseRows, ids: np.ndarray, width: int) -> Ball:
    most, least = np.zeros(width), np.full(width, np.inf)
    np.maximum.at(most, rows.terms, rows.numbers)
    np.minimum.at(least, rows.terms, rows.numbers)
    least[np.bincount(rows.terms, minlength=width) < len(ids)] = 0
    return Ball(len(ids), np.bincount(rows.terms, rows.numbers, width) / len(ids), least, most, rows=rows, ids=ids)


def ball_tree(rows: SparseRows, ids: np.ndarray, width: int) -> Ball:
    """Halve the documents between two that lie far apart, until leaves are small."""
    if len(ids) <= LEAF:
        return _leaf(rows, ids, width)
    lengths = np.add.reduceat(rows.numbers.astype(np.float64) ** 2, rows.starts)
    farthest_from = lambda point: rows.row(int((lengths - 2 * rows.times(point)).argmax()), width)
    one = farthest_from(rows.row(0, width))
    order = np.argsort(rows.times(farthest_from(one) - one), kind="stable")
    halves = [ball_tree(rows.take(half), ids[half], width) for half in np.array_split(order, 2)]
    a, b = halves
    centre = (a.count * a.centre + b.count * b.centre) / len(ids)
    return Ball(len(ids), centre, np.minimum(a.least, b.least), np.maximum(a.most, b.most), halves)


def best_documents(tree: Ball, terms: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The ``count`` documents with the highest scores above 0 as (score, id), equal scores by id."""
    query = np.zeros(len(tree.centre), np.int64)
    query[terms] = 1
    reach = lambda ball: (ball.centre[terms] + ball.radius[terms]).sum() * (1 + 1e-9) + 1
    waiting, nth, best = [(-reach(tree), 0, tree)], 0, []
    while waiting:
        bound, _, ball = heapq.heappop(waiting)
        least = best[-1][0] if len(best) == count else 1
        if -bound < least:
            break
        if ball.halves:
            for half in ball.halves:
                nth += 1
                heapq.heappush(waiting, (-reach(half), nth, half))
            continue
        scores = ball.rows.times(query)
        good = np.flatnonzero(scores >= least)
        best = sorted(best + list(zip(scores[good].tolist(), ball.ids[good].tolist(), strict=True)), key=lambda b: (-b[0], b[1]))
        best = best[:count]
    return best


def _vectors(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Rows (id, n, terms, counts): the terms' number in a document, and which of the vocabulary it has how often."""
    places = {term.encode(): i for i, term in enumerate(vocabulary)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                terms = terms_of(text)
                held = [(places[term], times) for term, times in Counter(terms).items() if term in places]
                rows.append((doc, len(terms), [t for t, _ in held], [times for _, times in held]))
            yield pd.DataFrame(rows, columns=["id", "n", "terms", "counts"])

    return docs.mapInPandas(count, "id long, n long, terms array<int>, counts array<int>")


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows for one tree each."""
    for batch in batches:
        for _, part in batch.groupby(batch["terms"].map(len).cumsum() // TREE):
            yield part


def _search(docs: DataFrame, queries: list[tuple[int, list[str]]], count: int) -> DataFrame:
    """The best documents of every tree: rows (query, id, score)."""
    vocabulary = sorted({term for _, terms in queries for term in terms})
    places = {term: i for i, term in enumerate(vocabulary)}
    asked = [(query, np.array([places[t] for t in terms])) for query, terms in queries]
    vectors = stored(_vectors(docs, vocabulary), "document-terms")
    documents, all_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _parts(batches):
            sizes = part["terms"].map(len).to_numpy()
            terms, times = (np.concatenate(part[c].to_list()).astype(np.int64) for c in ("terms", "counts"))
            length = 10 + 90 * part["n"].to_numpy() * documents // all_terms
            numbers = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes)))
            tree = ball_tree(SparseRows(sizes, terms, numbers), part["id"].to_numpy(), len(weights))
            found = [(query, doc, score) for query, own in asked for score, doc in best_documents(tree, own, count)]
            yield pd.DataFrame(found, columns=["query", "id", "score"])

    return vectors.where(F.size("terms") > 0).mapInPandas(search, "query long, id long, score long")


def lexical_search(
    docs: DataFrame,
    items: DataFrame,
    count: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``count`` documents that fit each item's text best.

    Returns (item id, ``rank`` from 1, document id, ``score``), equal scores by
    document id.  Documents that share no term with an item are not returned.

    NULL texts have no terms.  Documents without an id take no part.  Items
    that repeat wholly count once; an id with several texts gets an answer for
    each.  Repeated documents are ranked side by side.  An empty table on
    either side gives an empty result.
    """
    rows = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("item_text")).distinct()
    asked = rows.withColumn("terms", _distinct_terms("item_text")).where(F.size("terms") > 0)
    by_id = Window.orderBy("item", "item_text")
    so_far = F.sum(F.size("terms")).over(by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    asked = asked.withColumns({"query": F.row_number().over(by_id).cast("long"), "pass": F.floor(so_far / TERMS_AT_ONCE)})
    asked = stored(asked.drop("item_text"), "search-items")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    found = asked.sparkSession.createDataFrame([], "query long, id long, score long")
    for each in asked.select("pass").distinct().orderBy("pass").collect():
        queries = [(r["query"], r["terms"]) for r in asked.where(F.col("pass") == each["pass"]).collect()]
        found = found.unionByName(_search(texts, queries, count))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    ranked = found.withColumn("rank", best).where(F.col("rank") <= count)
    named = ranked.join(asked.select("query", "item"), "query")
    return named.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
