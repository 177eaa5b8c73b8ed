"""Quality, duplicates, repeats, secrets and toxicity against brute force and hand-worked cases.

All texts, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from adlens.llm.components import connected_components
from adlens.llm.quality_classifier import quality_model, with_quality
from adlens.llm.quality_rules import quality_by_rules
from adlens.llm.repeats import repeat_report
from adlens.llm.secret_scan import REDACTED, candidates, find_secrets, without_secrets
from adlens.llm.simhash import _links_within, covering_masks, simhash_groups, without_near_duplicates
from adlens.llm.toxicity import toxicity_model, toxicity_scores

WORDS = "river stone maple winter silver garden thunder pocket lantern window yellow bridge candle forest".split()
ODD = (None, "", " \t\n ", "one", "a b c d e " * 2000, "same text", "same text")


def _prose(seed, n=120):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(90)) for _ in range(n))


def _repeated(words):
    seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    return len({i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)})


def test_quality_rules_count_and_judge(documents):
    texts = [*ODD, "x y z x y z x y z x y", "l1 a\nl1 a\n\n\nl1 a b", *[f"the {_prose(i)}" for i in range(20)]]
    rows = {r["doc_id"]: r for r in quality_by_rules(documents(*texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"]) == (len(words), _repeated(words))
        assert rows[i]["base_failed"] == (len(words) < 10 or _repeated(words) > 0.2 * len(words))
        assert rows[i]["kept"] == (i >= len(ODD) + 2)
    assert rows[len(ODD) + 1]["n_dup_lines"] == 1


def test_one_bad_vote_does_not_decide_alone(documents):
    """Documents of digits are few among good ones; noise and shouting are each a kind of their own."""
    noise = [" ".join(w + "***" for w in _prose(i).split()) for i in range(100, 115)]
    shouts = [" ".join(w.upper() + "!!" for w in _prose(i).split()) for i in range(200, 215)]
    texts = [*(f"the {_prose(i)}" for i in range(80)), *noise, *shouts]
    kept = {r["doc_id"] for r in quality_by_rules(documents(*texts)).where("kept").collect()}
    assert kept == set(range(80))


def test_any_pair_within_the_radius_meets_under_a_mask():
    for radius in (1, 2, 3):
        masks = covering_masks(2**64 - 1, radius)
        for seed in range(300):
            different = sum(1 << b for b in random.Random(seed).sample(range(64), radius))
            assert any(not m & different for m in masks)
        assert all(m.bit_count() > 28 for m in masks)


@pytest.mark.parametrize("base", [0, 0x0123456789ABCDEF])
def test_the_highest_bit_counts_like_any_other(spark, base):
    """Fingerprints that differ in bit 63 and up to two others are linked if at most two bits differ."""
    others = [(), *combinations(range(63), 1), *combinations(range(63), 2)]
    signed = lambda bits: int(np.uint64(bits).astype(np.int64))
    pairs = [([signed(base), signed(base ^ sum(1 << b for b in (63, *more)))], len(more) < 2) for more in others]
    table = spark.createDataFrame(pairs, "pair array<long>, near boolean")
    linked = table.select("near", F.size(_links_within("pair", F.lit(2))).alias("links"))
    assert linked.where(F.col("near") != (F.col("links") == 1)).count() == 0


def test_near_duplicates_match_a_comparison_of_all_pairs(documents):
    base = _prose(1, 400).split()
    edited = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 8)]
    texts = [*ODD, *edited, *edited[:5], *[_prose(i) for i in range(5, 30)]]
    rows = {r["doc_id"]: r for r in simhash_groups(documents(*texts)).collect()}
    prints = []
    for text in texts:
        words = (text or "").lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [rows[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [rows[i]["component_id"] for i in range(len(texts))] == group
    left = without_near_duplicates(documents(*texts))
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(group))


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges.unionByName(edges.selectExpr("a + 1000 AS a", "b + 1000 AS b")))
    assert {(r["component"], r["count"]) for r in found.groupBy("component").count().collect()} == {(0, 301), (1000, 301)}


def test_repeats_match_brute_force(documents):
    shared, long = _prose(3, 70), _prose(4, 300)
    texts = [f"{_prose(10)} {shared}", *ODD, f"{shared} {_prose(11)}", long, f"new {long}", long, f"{_prose(12)} {_prose(3, 49)}"]
    rows = {r["doc_id"]: r for r in repeat_report(documents(*texts)).collect()}
    first = {}
    for i, text in enumerate(texts):
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
        assert (rows[i]["n_words"], rows[i]["n_removed"], rows[i]["kept_sha256"]) == expected


def test_secrets_are_told_from_look_alikes(spark, documents):
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    secrets = [f'{_prose(i, 8)} token = "{digest(i)}" and more' for i in range(40)]
    harmless = [f"{_prose(i, 8)} commit {digest(i + 100)} and more" for i in range(40)]
    docs = documents(*secrets, *harmless, *ODD)
    found = find_secrets(docs).cache()
    assert {r["doc_id"] for r in found.where("secret").collect()} == set(range(40))
    clean = {r["doc_id"]: r["text"] for r in without_secrets(docs, found).collect()}
    assert len(clean) == docs.count()
    assert all(REDACTED in clean[i] and digest(i) not in clean[i] for i in range(40))
    assert all(clean[i + 40] == text for i, text in enumerate([*harmless, *ODD]))


def test_every_value_in_a_word_is_a_candidate(documents):
    """Made-up credentials in query strings, JSON without blanks, a bare web token and short assignments."""
    google, amazon, github = "AIza" + "b3D_x" * 7, "AKIA" + "Q7RT" * 4, "ghp_" + "a1B2c3" * 6
    token = ["eyJhbGciOiJIUzI1NiJ9", "eyJzdWIiOiIxMjM0NTY3ODkwIn0", "dBjftJeZ4CVPmB92K27uhbUJU1p1r"]
    cases = {
        f"https://maps.example.com/api/js?key={google}": {google},
        f'{{"commit":"12","user":"administrator","key":"{amazon}"}}': {amazon},
        f"user=administrator&token={github}": {github},
        ".".join(token): set(token),
        "pwd=aB3dE5gH9": {"aB3dE5gH9"},
        "pwd:aB3dE5gH9": {"aB3dE5gH9"},
        "pwd:aB3dE5gH": {"aB3dE5gH"},
        "abcdefghijklmnop": {"abcdefghijklmnop"},
        "the password: aB3dE5gH9 works": {"aB3dE5gH9"},
        "password = S3cretPw77": {"S3cretPw77"},
        "password=p@ssW0rd!x, then": {"p@ssW0rd!x"},
    }
    found = candidates(documents(*cases)).collect()
    for i, expected in enumerate(cases.values()):
        assert expected <= {r["value"] for r in found if r["id"] == i}
    assert {r["word"] for r in found if r["value"] in (amazon, github)} == {f'"key":"{amazon}', f"token={github}"}


def test_later_secrets_in_a_word_are_blacked_out(documents):
    """The keys are made up."""
    key = lambda i: "AKIA" + hashlib.sha1(str(i).encode()).hexdigest()[:16].upper()
    joined = [f'{_prose(i, 8)} {{"commit":"{i}","user":"administrator","key":"{key(i)}"}} more' for i in range(40)]
    linked = [f"{_prose(i, 8)} https://maps.example.com/api/js?key={key(i)} more" for i in range(40, 80)]
    docs = documents(*joined, *linked)
    clean = {r["doc_id"]: r["text"] for r in without_secrets(docs, find_secrets(docs)).collect()}
    assert all(clean[i] == text.replace(key(i), REDACTED) for i, text in enumerate([*joined, *linked]))


def test_the_longer_of_two_secrets_goes_first(spark, documents):
    """Made-up secrets, one within the other."""
    docs = documents("outer zz-aB3dE5gH9-zz here", "no secret", (None, "id aB3dE5gH9"))
    found = [(0, "aB3dE5gH9", True), (0, "zz-aB3dE5gH9-zz", True), (1, "secret", False), (None, "aB3dE5gH9", True)]
    table = spark.createDataFrame(found, "doc_id long, value string, secret boolean")
    clean = {r["doc_id"]: r["text"] for r in without_secrets(docs, table).collect()}
    assert clean == {0: f"outer {REDACTED} here", 1: "no secret", None: f"id {REDACTED}"}


def test_reviewed_findings_decide(spark, documents):
    """Made-up findings whose reviewers hold the opposite of what the names around them suggest."""
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    reviewed = [(digest(-i), f'"{digest(-i)}"', "token =", "", 0) for i in range(1, 40)]
    reviewed += [(digest(-i), digest(-i), "commit", "", 1) for i in range(40, 80)]
    labelled = spark.createDataFrame(reviewed, "value string, word string, before string, after string, label int")
    docs = documents(*[f'{_prose(i, 8)} token = "{digest(i)}" and' for i in range(9)], *[f"{_prose(i, 8)} commit {digest(i)} and" for i in range(9, 20)])
    found = find_secrets(docs, labelled).where(F.length("value") == 40)
    assert {r["doc_id"] for r in found.where("secret").collect()} == set(range(9, 20))


def test_classifiers_learn_and_handle_odd_rows(spark, documents):
    bad = lambda i: f"{_prose(i)} you stupid fool {_prose(i + 1)}"
    texts = [bad(i) if i % 4 == 0 else _prose(i) for i in range(200)]
    docs = documents(*texts, *ODD)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(120)], "doc_id long, quality int, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, toxicity_model(docs, labels)).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(120, 200)]) > 0.95
    judged = with_quality(docs, quality_model(docs, labels)).select("document.doc_id", "scores.quality").collect()
    right = [(r["quality"] >= 0.5) == (r["doc_id"] % 4 > 0) for r in judged if 120 <= r["doc_id"] < 200]
    assert len(judged) == len(texts) + len(ODD) and np.mean(right) > 0.95


@pytest.mark.parametrize("operator", [quality_by_rules, simhash_groups, repeat_report, find_secrets, without_near_duplicates])
def test_an_empty_table_gives_an_empty_result(documents, operator):
    assert operator(documents()).count() == 0
