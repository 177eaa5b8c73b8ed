"""Remove passages that earlier documents already contain, word for word.

Every passage of 50 words has a seed: of the short runs of words in it, the one
with the lowest hash.  Equal passages have equal seeds, so only documents that
share a seed with another can share a passage.  Around each shared seed, to both
sides, the passages that contain it are looked up by a hash of all their words.
Those that also begin in an earlier document are repeats; overlapping ones join
to the longest, and their words are removed.

No step compares pairs of documents.  It is enough to know, for each seed and
each passage, the first document that has it.  Very common ones are broadcast
to where their rows are, so none of them fills a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from adlens.llm.tables import dealt_by_key, joined_groups, stored, words

#: Words in a seed.
SEED = 16
#: Odd multipliers of the two hashes that together tell passages apart.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
#: Documents whose seeds or passages are held at once.
AT_ONCE = 200


def _runs(hashes: np.ndarray, length: int, multiplier: int) -> np.ndarray:
    """A hash of every run of ``length`` words, from the words' hashes: a polynomial modulo 2 to the 64."""
    n = len(hashes)
    sums, powers = np.zeros(n + 1, np.uint64), np.ones((2, n), np.uint64)
    powers[:, 1:] = [[multiplier], [pow(multiplier, -1, 1 << 64)]]
    with np.errstate(over="ignore"):
        ahead, back = np.cumprod(powers, axis=1, dtype=np.uint64)
        np.cumsum(hashes * ahead, out=sums[1:])
        return (sums[length:] - sums[:-length]) * back[: n - length + 1]


@F.pandas_udf(BinaryType())
def _packed(texts: pd.Series) -> pd.Series:
    """Texts compressed, so that joins move less between executors; NULL becomes the empty text."""
    compressor = zstandard.ZstdCompressor()
    return texts.map(lambda text: compressor.compress((text or "").encode()))


def _unpacked(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def _word_hashes(text: bytes) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in text.split()], np.uint64)


def _seeds(hashes: np.ndarray, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all seed-length runs, and for each passage where its seed starts."""
    runs = _runs(hashes, SEED, MULTIPLIERS[0])
    within = np.lib.stride_tricks.sliding_window_view(runs, passage - SEED + 1)
    return runs, np.arange(len(within)) + within.argmin(axis=1)


def _per_document(batches: Iterator[pd.DataFrame], rows_of) -> Iterator[pd.DataFrame]:
    """One output row per value that ``rows_of`` gives for a document, beside the document's key."""
    for batch in batches:
        for start in range(0, len(batch), AT_ONCE):
            part = batch.iloc[start : start + AT_ONCE]
            found = [rows_of(doc) for doc in part.itertuples(index=False)]
            counts = [len(next(iter(f.values()))) if f else 0 for f in found]
            if any(counts):
                columns = {c: np.repeat(part[c].to_numpy(), counts) for c in ("id", "text_hash")}
                filled = [f for f in found if f]
                yield pd.DataFrame(columns | {c: np.concatenate([f[c] for f in filled]) for c in filled[0]})


def _seed_rows(passage: int):
    def of(doc) -> dict[str, np.ndarray]:
        hashes = _word_hashes((doc.text or "").encode())
        if len(hashes) < passage:
            return {}
        runs, chosen = _seeds(hashes, passage)
        at = np.unique(chosen)
        return {"seed": runs[at].astype(np.int64), "at": at.astype(np.int32)}

    return lambda batches: _per_document(batches, of)


def _passage_rows(passage: int):
    def of(doc) -> dict[str, np.ndarray]:
        hashes = _word_hashes(_unpacked(doc.text))
        _, chosen = _seeds(hashes, passage)
        starts = np.flatnonzero(np.isin(chosen, doc.seeds))
        hash1, hash2 = (_runs(hashes, passage, m)[starts] for m in MULTIPLIERS)
        # 96 bits tell 10 ** 12 passages apart; the high bits of such a hash depend on all of the words.
        high = (hash2 >> np.uint64(32)).astype(np.uint32)
        return {"hash1": hash1.astype(np.int64), "hash2": high.view(np.int32), "at": starts.astype(np.int32)}

    return lambda batches: _per_document(batches, of)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id and text of each document; the text's hash tells rows apart that share an id."""
    return docs.select(
        F.col(id_col).cast("long").alias("id"), F.hash(text_col).alias("text_hash"), F.col(text_col).alias("text")
    )


def _in_several(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that documents of different ids have, with the smallest of these ids and the number ``n`` of rows."""
    ends = rows.groupBy(*keys).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("n"))
    return stored(ends.where("first_id < last_id").drop("last_id"), "shared")


def repeated_passages(
    docs: DataFrame, passage: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where documents repeat earlier ones.

    One row (id, text_hash, ``starts``) for each document with a passage of
    ``passage`` words whose words, in order, also start in a document with a
    smaller id; ``starts`` holds the positions of all such passages, counted in
    words.  ``passage`` must exceed the length of a seed.
    """
    texts = _keyed(docs, id_col, text_col).where("id IS NOT NULL")
    seeds = stored(texts.mapInPandas(_seed_rows(passage), "id long, text_hash int, seed long, at int"), "seeds")
    shared = joined_groups(seeds, _in_several(seeds, ["seed"]), ["seed"], "n").groupBy("id", "text_hash")
    places = stored(shared.agg(F.collect_set("at").alias("seeds")), "shared-seeds")
    sharing, _ = dealt_by_key(texts, places, "id")
    around = sharing.withColumn("text", _packed("text")).join(places, ["id", "text_hash"])
    schema = "id long, text_hash int, hash1 long, hash2 int, at int"
    passages = stored(around.mapInPandas(_passage_rows(passage), schema), "passages")
    repeats = joined_groups(passages, _in_several(passages, ["hash1", "hash2"]), ["hash1", "hash2"], "n").where("first_id < id")
    return repeats.groupBy("id", "text_hash").agg(F.collect_set("at").alias("starts"))


def _kept_words(text: bytes, starts: np.ndarray, passage: int) -> list[bytes]:
    tokens = text.split()
    change = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.asarray(starts) + passage, -1)
    return [tokens[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def cut_texts(docs: DataFrame, passage: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that repeat earlier ones, with what is left of them.

    Rows (id, text_hash, ``kept_text``, ``n_kept``): the words outside all
    repeats, joined by single spaces, and their number.
    """

    @F.pandas_udf("struct<kept_text:string,n_kept:long>")
    def kept(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        left = [_kept_words(_unpacked(t), s, passage) for t, s in zip(texts, starts, strict=True)]
        return pd.DataFrame({"kept_text": [b" ".join(w).decode() for w in left], "n_kept": [len(w) for w in left]})

    repeats = stored(repeated_passages(docs, passage, id_col, text_col), "repeats")
    repeating, _ = dealt_by_key(_keyed(docs, id_col, text_col), repeats, "id")
    cut = repeating.withColumn("text", _packed("text")).join(repeats, ["id", "text_hash"])
    return cut.select("id", "text_hash", kept("text", "starts").alias("cut")).select("id", "text_hash", "cut.*")


def repeat_report(docs: DataFrame, passage: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What removing repeats does to every document.

    One row per input row: the id, ``n_words``, ``n_removed`` and
    ``kept_sha256``, the SHA-256 of the kept words joined by single spaces.

    A NULL text has no words.  Documents are compared as they came in, so a
    passage removed from one still counts against later ones.  A passage that
    repeats only within a document, or in rows of the same id, stays.  Rows
    with a NULL id lose nothing and take nothing from others.  An empty table
    gives an empty result.
    """
    tokens = words(F.col("text"))
    whole = _keyed(docs, id_col, text_col).select(
        "id",
        "text_hash",
        F.size(tokens).cast("long").alias("n_words"),
        F.unhex(F.sha2(F.array_join(tokens, " ").cast("binary"), 256)).alias("whole_sha256"),
    )
    cut = cut_texts(docs, passage, id_col, text_col).select(
        "id", "text_hash", "n_kept", F.unhex(F.sha2(F.col("kept_text").cast("binary"), 256)).alias("cut_sha256")
    )
    return whole.join(cut.dropDuplicates(["id", "text_hash"]), ["id", "text_hash"], "left").select(
        F.col("id").alias(id_col),
        "n_words",
        (F.col("n_words") - F.coalesce("n_kept", "n_words")).alias("n_removed"),
        F.lower(F.hex(F.coalesce("cut_sha256", "whole_sha256"))).alias("kept_sha256"),
    )
