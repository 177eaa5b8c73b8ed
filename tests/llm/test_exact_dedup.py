"""Perfect hashing by its laws, and groups of equal texts against a plain dictionary."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm.exact_dedup import exact_duplicates, perfect_hash, slots_of


@pytest.mark.parametrize("count", [1, 2, 3, 5, 100, 5000])
def test_every_digest_has_a_slot_of_its_own(count):
    digests = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    seeds = perfect_hash(digests)
    assert sorted(slots_of(digests, seeds, count)) == list(range(count))
    others = slots_of(digests[:, ::-1], seeds, count)
    assert others.min() >= 0 and others.max() < count


def expected(pairs):
    groups = defaultdict(list)
    for doc, text in pairs:
        groups[text or ""].append(doc)
    found = []
    for doc, text in pairs:
        ids = [i for i in groups[text or ""] if i is not None]
        keep = max(ids, default=None)
        found.append((doc, keep, len(groups[text or ""]), doc == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(found, key=str)


def test_groups_span_all_loads(documents):
    texts = [None, "", "same", "same ", "Same", "same", "x" * 300_000, "é", "é"] + [f"text {i % 40}" for i in range(300)]
    loads = [
        [(i, t) for i, t in enumerate(texts)],
        [(1000 + i, t) for i, t in enumerate(texts[::-2])] + [(1001, "new"), (1001, "new"), (1002, "newer")],
        [(-5, "same"), (None, "same"), (None, "only without id"), (None, "only without id"), (5000, "newer")],
    ]
    tables = [documents(*load).withColumn("keep_id", F.lit("own column")).withColumn("digest", F.lit(1)) for load in loads]
    assert sorted(map(tuple, exact_duplicates(tables).collect()), key=str) == expected([p for load in loads for p in load])


def test_a_text_that_most_documents_share(documents):
    pairs = [(i, "common" if i % 3 else f"text {i}") for i in range(3000)]
    loads = [documents(*pairs[:1500]), documents(*pairs[1500:])]
    assert sorted(map(tuple, exact_duplicates(loads).collect()), key=str) == expected(pairs)


def test_empty_loads(documents):
    assert exact_duplicates([documents(), documents()]).collect() == []
    late = exact_duplicates([documents(), documents((1, "a"), (2, "a"))]).collect()
    assert sorted((r["doc_id"], r["kept"]) for r in late) == [(1, False), (2, True)]
