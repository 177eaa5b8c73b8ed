"""Each operator applied to the tables of a data-set folder.

Every function takes ``(spark, folder)``, where the folder holds the Parquet
tables ``documents``, ``labels``, ``embeddings``, ``pages`` and ``benchmark``,
and returns one row per document, page, piece or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.exact_dedup import exact_duplicates
from adlens.llm.fill_in_middle import fill_in_middle, original_text
from adlens.llm.lexical_search import lexical_search
from adlens.llm.packing import packed_documents
from adlens.llm.quality_classifier import quality_model, with_quality
from adlens.llm.quality_rules import quality_by_rules
from adlens.llm.repeats import repeat_report
from adlens.llm.secret_scan import find_secrets
from adlens.llm.simhash import simhash_groups
from adlens.llm.source_mix import source_mix
from adlens.llm.toxicity import toxicity_model, toxicity_scores
from adlens.llm.vector_search import nearest_neighbours
from adlens.llm.warc import read_archives, write_archives
from adlens.session import new_output_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, base checks and the verdict of the voting rules for every document."""
    judged = quality_by_rules(_table(spark, folder, "documents"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "probability",
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix of all sources takes of every document."""
    mix = source_mix(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, by its text, by its metadata and by both."""
    docs = _table(spark, folder, "documents")
    scored = with_quality(docs, quality_model(docs, _table(spark, folder, "labels")))
    return scored.select(
        "document.doc_id",
        F.col("scores.quality").alias("quality"),
        (F.col("scores.quality") >= 0.5).alias("kept"),
        F.col("scores.text").alias("text_quality"),
        F.col("scores.metadata").alias("metadata_quality"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = toxicity_scores(docs, toxicity_model(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, and what is left after passages of earlier documents are removed."""
    return repeat_report(_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read these back and list their records."""
    archives = write_archives(_table(spark, folder, "pages"), new_output_dir(spark, "web-archives"))
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with checksums of the packed ids; the tokenizer lies in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packed_documents(_table(spark, folder, "documents"), tokenizer)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector, among all."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Everything in the documents that looks like a credential, and how likely it is one."""
    return find_secrets(_table(spark, folder, "documents"))


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with checksums of the result and of the text rebuilt from it."""
    rearranged = fill_in_middle(_table(spark, folder, "documents"))
    checksum = lambda text: F.sha2(text.cast("binary"), 256)
    return rearranged.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        checksum(F.col("output")).alias("output_sha256"),
        checksum(original_text(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by their rare terms."""
    return lexical_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents when the half with the larger ids arrives after the other."""
    docs = _table(spark, folder, "documents")
    middle = docs.agg(F.avg("doc_id")).first()[0] or 0
    return exact_duplicates([docs.where(F.col("doc_id") <= middle), docs.where(F.col("doc_id") > middle)])
