"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits; bit by bit, it is what most shingles' hashes have.
Documents whose fingerprints differ in a few bits are near copies.  To find
them without comparing all pairs, fingerprints are looked up under bit masks
built so that for any two fingerprints within the radius at least one mask
hides all the bits in which they differ.  Nothing within the radius is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from adlens.llm.components import connected_components
from adlens.llm.tables import stored

BITS = 64
#: Fingerprints that one task compares with each other at most, but for the last masks, which leave fewer free bits.
GROUP = 4096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's SimHash as an unsigned number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle_words + 1, 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 16):
        part = words[start : min(start + (1 << 16), n) + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(min(shingle_words, len(words)))), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` as a column of signed 64-bit numbers with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).astype(np.int64))

    return of(text)


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks over the bits of ``free`` such that any ``radius`` bits are outside at least one of them.

    The bits carry the nonzero vectors of ``radius + 1`` binary digits in turn.
    Each such vector also gives a mask, of the bits whose vectors have an odd
    number of ones in common with it.  Any ``radius`` vectors leave a nonzero
    one with which each has an even number in common: its mask has none of
    their bits.
    """
    vectors = 2 ** (radius + 1) - 1
    places = [i for i in range(BITS) if free >> i & 1]
    return [
        sum(1 << bit for i, bit in enumerate(places) if ((i % vectors + 1) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _under_masks(rows: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
    """Look each (mask, fingerprint) up under the further masks that follow its mask."""
    follow = F.create_map(*[x for m, more in masks.items() for x in (F.lit(_signed(m)), F.lit([_signed(k) for k in more]))])
    more = rows.select("fingerprint", F.explode(follow[F.col("mask")]).alias("mask"))
    return more.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


@F.pandas_udf(ArrayType(StructType().add("a", LongType()).add("b", LongType())))
def _links_within(groups: pd.Series, radii: pd.Series) -> pd.Series:
    """For each group, links that join its fingerprints within the radius, one less than they are."""

    def of(group: np.ndarray, radius: int) -> list[tuple[int, int]]:
        rest, found = np.array(group, np.int64), []
        while len(rest):
            front, rest = [int(rest[0])], rest[1:]
            root = front[0]
            while front and len(rest):
                differing = (rest ^ np.int64(front.pop())).view(np.uint64)
                near = np.bitwise_count(differing) <= radius
                front += (linked := rest[near].tolist())
                found += [(root, x) for x in linked]
                rest = rest[~near]
        return found

    return pd.Series([of(group, radius) for group, radius in zip(groups, radii, strict=True)])


def linked_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    Fingerprints that agree under a mask form a group.  A group too large to
    compare in one task is split by further masks over the bits that its own
    leaves free, until hardly any are free; any pair within the radius stays
    together in one of the parts.  A group yields a tree of links, not its
    pairs.
    """
    rows = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    masks = {0: covering_masks(2**BITS - 1, radius)}
    links = None
    while masks:
        keyed = stored(_under_masks(rows, masks), "masked-fingerprints")
        free = {m: (2**BITS - 1) & ~m for more in masks.values() for m in more}
        last = max(f.bit_count() for f in free.values()) <= GROUP.bit_length() - 1
        sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        small = keyed.join(sizes if last else sizes.where(F.col("n") <= GROUP), ["mask", "key"])
        groups = small.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("group"))
        found = groups.select(F.inline(_links_within("group", F.lit(radius))))
        links = found if links is None else links.unionByName(found)
        rows = stored(keyed.join(sizes.where(F.col("n") > GROUP), ["mask", "key"]).select("fingerprint", "mask"), "large-groups")
        if last or rows.isEmpty():
            break
        masks = {m: [m | k for k in covering_masks(f, radius)] for m, f in free.items()}
    return links


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per input row: the id, ``fingerprint`` (a signed 64-bit
    number) and ``component_id``, the smallest id that links of at most
    ``radius`` differing bits lead to.  Equal texts meet in one fingerprint
    before anything is compared, so thousands of copies cost no more than one.

    Words are lower-cased A to Z.  A text of fewer words than a shingle is one
    shingle; a NULL text or one without words has fingerprint 0 and is linked
    like any other.  NULL ids count in no minimum; a group of nothing else has
    a NULL ``component_id``.  An empty table gives an empty result.
    """
    prints = stored(
        docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(linked_fingerprints(distinct.select("fingerprint"), radius))
    linked = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    group_of = stored(linked.join(first, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(group_of, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents, with one of each near-duplicate group: the one with the smallest id, once.

    All columns stay.  Rows without an id can't be told apart and all stay.
    """
    groups = simhash_groups(docs, shingle_words, radius, id_col, text_col)
    first = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("own_id")).distinct()
    rows = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("own_id"))
    kept = rows.join(first, "own_id", "left_semi").dropDuplicates(["own_id"])
    return kept.unionByName(rows.where("own_id IS NULL")).select("document.*")
