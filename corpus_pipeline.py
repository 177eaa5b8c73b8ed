"""From raw documents to packed training sequences.

Five stages, each on all that the one before it kept: bad documents go, one of
each group of near copies stays, credentials are blacked out, the sources are
mixed to their weights, and the result is packed into sequences.  Every stage's
result is written and read again, so a lost executor costs one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.packing import packed_documents
from adlens.llm.quality_classifier import quality_model, with_quality
from adlens.llm.secret_scan import find_secrets, without_secrets
from adlens.llm.simhash import without_near_duplicates
from adlens.llm.source_mix import mixed_documents
from adlens.llm.tables import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the table ``labels``."""
    model = quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_quality(docs, model).where("scores.quality >= 0.5").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; no document goes."""
    clean = without_secrets(docs, find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and their place in sequences of 2,048; the tokenizer lies in TOKENIZER_DIR."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("secret scan", documents_without_secrets),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
