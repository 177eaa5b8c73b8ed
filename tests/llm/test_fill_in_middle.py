"""Cuts by skip list against plain slicing, and texts rebuilt from their rearranged form."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.llm import fill_in_middle as fim
from adlens.llm.queries import middle_filling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SPACED = st.text(st.sampled_from("ab é😀\n\t\x0b\x85 <P>"), max_size=300)


@settings(deadline=None, max_examples=200)
@given(SPACED)
def test_any_rank_is_reached(text):
    units, places = UNIT.findall(text), fim.SkipList(text)
    assert len(places) == len(units)
    assert [places.characters_before(r) for r in range(len(units) + 1)] == [len("".join(units[:r])) for r in range(len(units) + 1)]


def test_units_are_found_across_parts(monkeypatch):
    monkeypatch.setattr(fim, "AT_ONCE", 5)
    for text in ("", " ", "abcde", "abcde ", "abcd efghi  jkl mnopq ", "          ", "aaaaaaaaaaaaa b"):
        ends = [m.end() for m in UNIT.finditer(text)]
        assert fim.unit_ends(text).tolist() == ends


@pytest.fixture(scope="module")
def texts():
    odd = [None, "", "  ", "one", "has <M> in it", "white  \t space \n ", "é😀 ü" * 50, "<" * 30 + " P>" * 30, "long word list " * 100_000]
    return odd + [f"text number {i} < S > with <S and P> {'x y ' * (i % 17)}" for i in range(200)]


def test_rearranged_texts_follow_the_draws_and_can_be_rebuilt(documents, texts):
    docs = documents(*texts, (5, "a repeated id"), (None, "without an id")).withColumn("form", F.lit("own column")).withColumn("n", F.lit(0))
    found = fim.fill_in_middle(docs).withColumn("rebuilt", fim.original_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts) + 2
    by_id = {r["doc_id"]: r for r in found}
    for i, text in enumerate(texts):
        if i == 5:
            continue
        row, text = by_id[i], text or ""
        units, digest = UNIT.findall(text), hashlib.sha256(f"42:{i}".encode()).hexdigest()
        draws = [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]
        first, second = sorted(d % (len(units) + 1) for d in draws[:2])
        prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
        expected = ("plain", None, None, text)
        if text and not re.search("<[PSM]>", text) and draws[2] % 100 < 50:
            form = "spm" if draws[3] % 100 < 80 else "psm"
            output = {"spm": f"<S>{suffix}<P>{prefix}<M>{middle}", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}"}[form]
            expected = (form, len(prefix), len(middle), output)
        assert (row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == expected
        assert row["n"] == len(units) and row["rebuilt"] == text
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_no_documents(documents):
    assert fim.fill_in_middle(documents()).collect() == []


def test_checksums_of_the_query(spark, documents, tmp_path):
    documents("a text to cut", None, "another one", "and a third").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in middle_filling(spark, str(tmp_path)).collect()}
    assert rows[0]["restored_sha256"] == hashlib.sha256(b"a text to cut").hexdigest()
    assert rows[1]["output_sha256"] == rows[1]["restored_sha256"] == hashlib.sha256(b"").hexdigest()
