"""Find equal texts in a corpus that arrives in loads.

A SHA-256 digest stands for each text.  The digests of earlier loads lie in an
index of buckets.  In each bucket a minimal perfect hash gives every known
digest a slot of its own, with no slot left over; the slot holds the digest,
the row that stays and how many rows there are.  A new digest leads to just one
slot, and a comparison of all its bytes tells whether it is known or only leads
there.  Unknown digests form groups of their own.

Rows are counted per digest before any are moved, so a text that a third of all
documents share is one row of the index like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.tables import joined_groups, stored

#: Digests in a bucket, about.
BUCKET = 4096
#: Digests that share a seed, on average.
CELL = 4
#: Seeds that are tried together.
TRIES = 64
#: Stands for a missing id in the index.
NO_ID = -(2**63)


def _places(digests: np.ndarray, seeds: np.ndarray, slots: int) -> np.ndarray:
    """Where digests (rows of four numbers) go under seeds."""
    with np.errstate(over="ignore"):
        mixed = digests[:, 2] + seeds.astype(np.uint64) * (digests[:, 3] | np.uint64(1))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(slots)).astype(np.int64)


def _cells(digests: np.ndarray, slots: int) -> np.ndarray:
    return (digests[:, 1] % np.uint64(-(-slots // CELL))).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> np.ndarray:
    """A seed for each cell such that all of these different digests get different slots.

    The largest cells choose first.  A digest alone in its cell takes any slot
    that is left; its cell's seed names the slot, as a negative number.
    """
    slots = len(digests)
    cells = _cells(digests, slots)
    order = np.argsort(cells, kind="stable")
    sizes = np.bincount(cells, minlength=-(-slots // CELL))
    ends = np.cumsum(sizes)
    seeds, free = np.zeros(len(sizes), np.int64), np.ones(slots, bool)
    for cell in np.argsort(-sizes, kind="stable"):
        size = sizes[cell]
        if size < 2:
            break
        members, first, found = np.repeat(digests[order[ends[cell] - size : ends[cell]]], TRIES, axis=0), 0, False
        while not found:
            tried = np.tile(np.arange(first, first + TRIES), size)
            places = np.sort(_places(members, tried, slots).reshape(size, TRIES), axis=0)
            fits = np.flatnonzero(free[places].all(axis=0) & (np.diff(places, axis=0) > 0).all(axis=0))
            found, first = len(fits) > 0, first + TRIES
        seeds[cell] = first - TRIES + fits[0]
        free[places[:, fits[0]]] = False
    alone = np.flatnonzero(sizes == 1)
    seeds[alone] = -1 - np.flatnonzero(free)
    return seeds


def slots_of(digests: np.ndarray, seeds: np.ndarray, slots: int) -> np.ndarray:
    """The one slot that each digest, known or not, can be in."""
    own = seeds[_cells(digests, slots)]
    return np.where(own < 0, -1 - own, _places(digests, np.maximum(own, 0), slots))


def _numbers(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


def _bucket(rows: pd.DataFrame) -> pd.DataFrame:
    digests = _numbers(rows["digest"])
    seeds = perfect_hash(digests)
    order = np.argsort(slots_of(digests, seeds, len(digests)))
    held = {"seeds": seeds, "digests": digests[order]} | {c: rows[c].to_numpy("<i8")[order] for c in ("keep_id", "group_size")}
    return pd.DataFrame({"bucket": rows["bucket"].iloc[:1]} | {name: [values.tobytes()] for name, values in held.items()})


def digest_index(groups: DataFrame) -> DataFrame:
    """The index of known digests, from rows (digest, keep_id, group_size): one row per bucket.

    It can be written as a table and read again for the next load.
    """
    buckets = max(-(-groups.count() // BUCKET), 1)
    dealt = groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
    schema = "bucket long, seeds binary, digests binary, keep_id binary, group_size binary"
    return dealt.groupBy("bucket").applyInPandas(_bucket, schema).withColumn("buckets", F.lit(buckets))


def _looked_up(known: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    """The groups of one bucket after a load: known ones have grown, others are added."""
    new = new[["digest", "keep_id", "group_size"]]
    if not len(known):
        return new
    held = known.iloc[0]
    seeds, keep, sizes = (np.frombuffer(held[c], "<i8").copy() for c in ("seeds", "keep_id", "group_size"))
    digests = np.frombuffer(held["digests"], "<u8").reshape(-1, 4)
    if len(new):
        asked = _numbers(new["digest"])
        slots = slots_of(asked, seeds, len(keep))
        is_known = (digests[slots] == asked).all(axis=1)
        hit, repeats = slots[is_known], new[is_known]
        keep[hit] = np.maximum(keep[hit], repeats["keep_id"])
        sizes[hit] += repeats["group_size"].to_numpy()
        new = new[~is_known]
    old = pd.DataFrame({"digest": [d.tobytes() for d in digests], "keep_id": keep, "group_size": sizes})
    return pd.concat([old, new])


def groups_after_load(index: DataFrame, load: DataFrame) -> DataFrame:
    """All groups once a load is in, from the index before it and the load's own groups."""
    first = index.select("buckets").first()
    dealt = load.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(first[0] if first else 1)))
    both = index.groupBy("bucket").cogroup(dealt.groupBy("bucket"))
    return both.applyInPandas(_looked_up, "digest binary, keep_id long, group_size long")


def exact_duplicates(loads: Sequence[DataFrame], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of equal texts that each document of all loads belongs to.

    Loads are given in the order in which they came.  Returns one row per input
    row: the id, ``keep_id`` (the largest id with that text), ``group_size``,
    ``kept`` (whether this row has that id) and ``text_sha256``.

    Texts are equal if all their bytes are; a NULL text counts as empty.  Rows
    that repeat id and text count in the size and share their verdict.  A row
    without an id stays only if no equal text has one, and ``keep_id`` is then
    NULL.  Empty tables give an empty result.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))
    prints, groups = [], None
    for load in loads:
        rows = stored(load.select(F.col(id_col).cast("long").alias("id"), digest.alias("digest")), "text-digests")
        own = rows.groupBy("digest").agg(
            F.coalesce(F.max("id"), F.lit(NO_ID)).alias("keep_id"), F.count("*").alias("group_size")
        )
        merged = own if groups is None else groups_after_load(stored(digest_index(groups), "digest-index"), own)
        groups = stored(merged, "text-groups")
        prints.append(rows)
    everything = joined_groups(reduce(DataFrame.unionByName, prints), groups, ["digest"], "group_size")
    keep_id = F.nullif("keep_id", F.lit(NO_ID))
    return everything.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        "group_size",
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
