"""Mixing, packing, vector search and archives against brute force, laws and round trips."""

from __future__ import annotations

import io
import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm.cutting_stock import cutting_patterns
from adlens.llm.hilbert import hilbert_keys
from adlens.llm.packing import packed_documents
from adlens.llm.queries import sequence_packing
from adlens.llm.source_mix import mixed_documents, source_mix
from adlens.llm.vector_search import CURVES, block_width, curve_keys, nearest_neighbours
from adlens.llm.warc import read_archives, read_records, record, write_archives
from corpus_pipeline import packed_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_sources_reach_their_targets(documents):
    """Sizes 3000, 3000, 300 and weights 3, 1, 2: the small source stops at 600, the others share 8850 as 3 to 1."""
    rows = lambda first, n, source: documents(*[(first + i, "word " * 30) for i in range(n)], source=source)
    docs = rows(0, 100, "a").unionByName(rows(1000, 100, "b")).unionByName(rows(2000, 10, None))
    docs = docs.unionByName(documents((3000, None), (3001, ""), source="a")).withColumn("target", F.lit("own column"))
    mix = source_mix(docs).collect()
    taken, target = defaultdict(int), {}
    for r in mix:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["copies"] <= 2 and r["taken"] == r["copies"] * r["size"]
    assert target == {"a": 6000.0, "b": 2850.0, None: 600.0}
    assert taken == {"a": 6000, "b": 2850, None: 600}
    assert sorted(map(str, source_mix(docs).collect())) == sorted(map(str, mix))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] for r in mix)
    assert source_mix(documents()).count() == 0


def test_long_texts_have_better_chances(documents):
    """Half of the words are taken; of the long texts more than half, of the short ones fewer."""
    docs = documents(*["word " * (40 if i % 4 else 2000) for i in range(2000)])
    mix = source_mix(docs, total_share=0.5).collect()
    share = lambda size: np.mean([r["copies"] for r in mix if r["size"] == size])
    assert share(40) < 0.4 < 0.5 < share(2000)
    assert abs(sum(r["taken"] for r in mix) - mix[0]["target"]) <= 1000


@pytest.mark.parametrize("pieces", [0, 1, 40, 3000])
def test_patterns_hold_every_piece_and_waste_little(pieces):
    sizes = np.random.default_rng(pieces).integers(1, 65, pieces)
    demand = np.bincount(sizes, minlength=65)[1:]
    patterns = cutting_patterns(demand)
    lengths = np.arange(1, 65)
    assert sum((p.times * p.pieces for p in patterns), np.zeros(64)).tolist() == demand.tolist()
    assert all(p.pieces @ lengths <= 64 for p in patterns)
    assert sum(p.times for p in patterns) <= 1.03 * (demand @ lengths) / 64 + 3


def test_packed_documents_hold_all_tokens_once(documents):
    odd = ["don't <|endoftext|> stop | İstanbul, ΟΔΟΣ!", "a\x00b \x7f\x1fx \x85y", "é \u0301a 12３４½ ẞßŉ Å", "日本語、テスト 한국어 😀👩‍👩"]
    texts = [None, "", *odd, *["a long text of words " * n for n in (1, 40, 900)], "twice", "twice"]
    packed = packed_documents(documents(*texts), TOKENIZER).collect()
    encoder, of_doc, of_sequence = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for r in packed:
        of_doc[r["doc_id"]].append(r)
        of_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        pieces = sorted(of_doc[i], key=lambda r: r["start"])
        ids = [x for r in pieces for x in np.frombuffer(r["ids"], "<u4")]
        assert ids == [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r["start"] for r in pieces] == [2048 * k for k in range(len(pieces))]
    for rows in of_sequence.values():
        ends = np.cumsum([0, *[r["length"] for r in sorted(rows, key=lambda r: r["offset"])]])
        assert sorted(r["offset"] for r in rows) == ends[:-1].tolist() and ends[-1] <= 2048
    assert packed_documents(documents(), TOKENIZER).count() == 0


def test_checksums_of_packed_ids(spark, documents, tmp_path):
    texts = [None, "a few words", "a long text of words " * 900]
    documents(*texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sequence_packing(spark, str(tmp_path)).collect()
    for i, text in enumerate(texts):
        ids = np.array([*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected = {(at, zlib.crc32(ids[at : at + 2048].tobytes()), len(ids)) for at in range(0, len(ids), 2048)}
        assert {(r["start"], r["ids_crc32"], r["doc_tokens"]) for r in rows if r["doc_id"] == i} == expected


def test_the_pipeline_ends_with_token_ids(spark, documents):
    texts = ["a few words", "a long text of words " * 900]
    rows = packed_sequences(spark, documents(*texts), "").orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = [x for r in rows if r["doc_id"] == i for x in np.frombuffer(r["ids"], "<u4")]
        assert ids == [*Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids, 1]


def test_the_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.lexsort(hilbert_keys(cells, 2).T[::-1])].astype(int)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_match_brute_force(spark):
    """With many equal vectors, ties go to the smaller ids; unusable vectors take no part."""
    random = np.random.default_rng(5)
    vectors = [*random.normal(size=(250, 8)).round(3).tolist(), *[[1.0] * 8] * 60]
    odd = [None, [0.0] * 8, [math.nan] * 8, [None] * 8, [math.inf] * 8]
    table = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_neighbours(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    points = np.array(vectors)
    assert set(found) == set(range(0, len(vectors), 10))
    for query, answers in found.items():
        distances = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(points)), distances)) if i != query][:10]
        assert [i for i, _ in answers] == order
        assert np.allclose([d for _, d in answers], distances[order])
    assert nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def _unit_vectors(n, dimensions):
    vectors = np.random.default_rng(n).normal(size=(n, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _true_neighbours(vectors, queries):
    closeness = vectors[queries] @ vectors.T
    closeness[np.arange(len(queries)), queries] = -2
    return np.argpartition(-closeness, 10, axis=1)[:, :10]


def test_blocks_widen_enough_for_large_tables():
    """Of the true neighbours among 200,000 vectors, nine tenths share a block or the next with the query on some curve."""
    vectors, queries = _unit_vectors(200_000, 64), np.arange(0, 200_000, 2000)
    neighbours = _true_neighbours(vectors, queries)
    met = np.zeros(neighbours.shape, bool)
    for curve in range(CURVES):
        keys = curve_keys(vectors, curve, np.zeros(64), 1 / 8)
        block = np.empty(len(vectors), np.int64)
        block[np.lexsort(keys.T[::-1])] = np.arange(len(vectors)) // block_width(len(vectors))
        met |= np.abs(block[neighbours] - block[queries][:, None]) <= 1
    assert met.mean() >= 0.9


def test_nearest_vectors_are_found_across_many_blocks(spark):
    vectors = _unit_vectors(20_000, 64)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(vectors)), "embedding": vectors.tolist()}))
    queries = np.arange(0, len(vectors), 400)
    found = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(table, F.col("vec_id") % 400 == 0).collect()}
    true = {(q, i) for q, near in zip(queries.tolist(), _true_neighbours(vectors, queries).tolist(), strict=True) for i in near}
    assert len(found & true) >= 0.9 * len(true)


def test_archives_give_back_what_was_written(spark, scratch_dir):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a/1", page), (2, None, page), (5, "http://a/ 5", page), (3, "http://a/3", "short"), (4, "x", "short"), (6, "y", None)]
    archives = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/archives")
    back = {r["page_id"]: r for r in read_archives(archives).collect()}
    assert {i: (r["record_type"], r["refers_to"], r["payload_bytes"]) for i, r in back.items()} == {
        1: ("revisit", 5, 1800),
        2: ("revisit", 5, 1800),
        5: ("response", None, 1800),
        3: ("response", None, 5),
        4: ("response", None, 5),
        6: ("response", None, 0),
    }


def test_damaged_records_are_refused():
    packed = [record(i, "http://a", b"x" * 3_000_000, None, "2024-01-01T00:00:00Z", 6) for i in (1, 2)]
    assert [len(payload) for _, _, payload in read_records(io.BytesIO(b"".join(packed)))] == [3_000_000] * 2
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(io.BytesIO(b"".join(packed)[:-40])))
