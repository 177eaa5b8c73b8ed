"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import lexical_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {65 + i: 97 + i for i in range(26)}


def terms(text):
    return TERM.findall((text or "").translate(A_TO_Z))


def scored(pairs, item, count=10):
    """Every document's score for an item, the best first."""
    held = [(doc, Counter(terms(text))) for doc, text in pairs if doc is not None]
    with_terms = [(doc, c) for doc, c in held if c]
    total = sum(sum(c.values()) for _, c in with_terms)
    found = []
    for doc, own in with_terms:
        length = 10 + 90 * sum(own.values()) * len(with_terms) // total
        score = 0
        for term in set(terms(item)) & set(own):
            holding = sum(term in c for _, c in with_terms)
            weight = math.floor(1000 * math.log((2 * len(with_terms) + 2) / (2 * holding + 1)))
            score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * length))
        if score > 0:
            found.append((-score, doc))
    return [(i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(found)[:count])]


def test_terms():
    text = "Don't STOP_me: ÄÖ x2 y\x85z İ 日本、語 a-b\n"
    assert [t.decode() for t in search.terms_of(text)] == terms(text)
    assert search.terms_of(None) == []


@pytest.mark.parametrize("tree", [40, 2_000_000])
def test_matches_scoring_every_document(spark, documents, monkeypatch, tree):
    monkeypatch.setattr(search, "TREE", tree)
    monkeypatch.setattr(search, "LEAF", 4)
    random = np.random.default_rng(3)
    word = lambda: f"w{int(random.pareto(1))}"
    pairs = [(i, " ".join(word() for _ in range(random.integers(1, 60)))) for i in range(300)]
    pairs += [(400 + i, "w1 W2 w3") for i in range(25)] + [(500, None), (501, "..."), (502, "w5 " * 20_000), (None, "w1")]
    asked = {1: "w1 w2, w3!", 2: "W7 w9 w11 w40", 3: "none of these", 4: None, 5: "w0", 6: pairs[17][1]}
    items = spark.createDataFrame([*asked.items(), (1, asked[1])], "item_id int, text string").withColumn("rank", F.lit("own column"))
    docs = documents(*pairs).withColumn("score", F.lit("own column")).withColumn("query", F.lit(1))
    found = search.lexical_search(docs, items).collect()
    for item, text in asked.items():
        assert sorted((r["rank"], r["doc_id"], r["score"]) for r in found if r["item_id"] == item) == scored(pairs, text)


def test_many_terms_take_several_passes(spark, documents, monkeypatch):
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 3)
    pairs = [(i, f"a{i % 5} b{i % 7} c") for i in range(40)]
    asked = {i: f"a{i} b{i} c" for i in range(5)}
    found = search.lexical_search(documents(*pairs), spark.createDataFrame(list(asked.items()), "item_id int, text string"), count=3).collect()
    for item, text in asked.items():
        assert sorted((r["rank"], r["doc_id"], r["score"]) for r in found if r["item_id"] == item) == scored(pairs, text, 3)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "word")], "item_id int, text string")
    assert search.lexical_search(documents(), items).collect() == []
    assert search.lexical_search(documents("word"), items.where("false")).collect() == []
