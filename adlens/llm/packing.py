"""Pack documents into training sequences of a fixed length with little padding.

A document longer than a sequence fills whole ones, and the rest of it is a
piece like any short document.  Which lengths go together is decided on the
number of pieces of each length alone (see ``cutting_stock``).  Then the pieces
of a length are ranked, and the patterns say where each rank goes.  Ranks come
from counts over many small groups, so that no task has to sort a whole length,
however common it is.  All this needs only a number and a length per piece; the
token ids are written once and join their places at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.cutting_stock import Pattern, cutting_patterns
from adlens.llm.tables import stored
from adlens.llm.tokens import WordTokenizer

#: Tokens by which lengths are told apart when they are matched; a piece wastes half of it on average.
STEP = 8
#: Groups in which the pieces of one length are ranked.
GROUPS = 1024
#: Documents whose pieces are held at once.
AT_ONCE = 200


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's token ids and ``end_id``, cut into pieces of at most ``length``.

    One row per piece: ``id``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens`` and ``ids``, as little-endian unsigned 32-bit
    numbers in a row.
    """
    columns = {"id": "string", "start": "long", "length": "long", "doc_tokens": "long", "ids": "binary"}

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end, size = WordTokenizer(tokenizer), end_id.to_bytes(4, "little"), 4 * length
        for batch in batches:
            for first in range(0, len(batch), AT_ONCE):
                part, rows = batch.iloc[first : first + AT_ONCE], []
                for doc, encoded in zip(part["id"], encoder.encode(part["text"]), strict=True):
                    ids = encoded + end
                    for start in range(0, len(ids), size):
                        piece = ids[start : start + size]
                        rows.append((doc, start // 4, len(piece) // 4, len(ids) // 4, piece))
                yield pd.DataFrame(rows, columns=list(columns))

    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(cut, ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each ``size`` from 0."""
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("piece"), F.lit(GROUPS)))
    counts = grouped.groupBy("size", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = counts.withColumn("before", F.sum("n").over(before) - F.col("n")).drop("n")
    within = Window.partitionBy("size", "part").orderBy("piece")
    return (
        grouped.join(starts, ["size", "part"])
        .withColumn("rank", F.col("before") + F.row_number().over(within) - 1)
        .drop("part", "before")
    )


def _sequence_of(patterns: list[Pattern]):
    """A function from arrays of (size, rank) to sequence numbers."""
    first = np.concatenate([[0], np.cumsum([p.times for p in patterns])])
    places: dict[int, tuple[np.ndarray, ...]] = {}
    for size in range(1, len(patterns[0].pieces) + 1 if patterns else 1):
        using = [(p.pieces[size - 1], p.times, start) for p, start in zip(patterns, first, strict=False) if p.pieces[size - 1]]
        if using:
            copies, times, starts = np.array(using, np.int64).T
            places[size] = (np.concatenate([[0], np.cumsum(copies * times)]), copies, starts)

    def sequences(sizes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        found = np.empty(len(sizes), np.int64)
        for size in np.unique(sizes):
            of_size = sizes == size
            ends, copies, starts = places[int(size)]
            pattern = np.searchsorted(ends, ranks[of_size], side="right") - 1
            found[of_size] = starts[pattern] + (ranks[of_size] - ends[pattern]) // copies[pattern]
        return found

    return sequences


def pack_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows (``piece``, ``length``) of at most ``length`` tokens.

    ``piece`` is a number of its own for each.  Each sequence is filled without gaps from offset 0.  Only the counts of the
    lengths, at most ``length`` divided by ``STEP`` numbers, reach the driver.
    """
    step = STEP if length % STEP == 0 else 1
    sized = pieces.withColumn("size", F.ceil(F.col("length") / step).cast("int"))
    demand = np.zeros(length // step, np.int64)
    for row in sized.groupBy("size").count().collect():
        demand[row["size"] - 1] = row["count"]
    sequences = _sequence_of(cutting_patterns(demand))

    @F.pandas_udf("long")
    def sequence(sizes: pd.Series, ranks: pd.Series) -> pd.Series:
        return pd.Series(sequences(sizes.to_numpy(), ranks.to_numpy()))

    in_order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank")
    before = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = _ranked(sized).withColumn("sequence_id", sequence("size", "rank"))
    return placed.withColumn("offset", F.sum("length").over(before) - F.col("length")).drop("size", "rank")


def packed_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise and pack all documents: the columns of ``token_pieces``, ``sequence_id`` and ``offset``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    A NULL or empty text is a document of ``end_id`` alone.  Rows that repeat
    are packed as often as they occur; a NULL id stays NULL.  An empty table
    gives an empty result.
    """
    numbered = token_pieces(docs, tokenizer, length, end_id, id_col, text_col).withColumn("piece", F.monotonically_increasing_id())
    pieces = stored(numbered, "token-pieces", compression="zstd")
    placed = pack_pieces(pieces.select("piece", "length"), length).drop("length")
    packed = pieces.join(placed, "piece").drop("piece")
    return packed.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col)
