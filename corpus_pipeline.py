"""From raw documents to token ids: filter, deduplicate, mask, mix and encode a corpus.

Each stage takes the documents that the one before kept. Between stages they
are stored, so that a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.llm import bpe, mixing, neardup, quality, secrets
from gridstats.llm._common import store, table
from gridstats.session import work_dir


def _small_batches(spark: SparkSession) -> None:
    """Long texts go to Python workers a few megabytes at a time, so that several fit beside an executor's heap."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and those learned from the labels table."""
    _small_batches(spark)
    return quality.keep_good(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    _small_batches(spark)
    return neardup.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and n_chars brought up to date."""
    _small_batches(spark)
    return secrets.mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: a row for each time."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and how many bytes they decode to."""
    _small_batches(spark)
    vocabulary = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary)
    # Stored first, so that a task needs one Python worker at a time and not one for each direction.
    encoded = store(encoded, work_dir(spark, "encoded"), "ids")
    return encoded.withColumn("n_bytes", F.octet_length(bpe.decoder(vocabulary)("ids")))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the last one's rows."""
    docs, folder = table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
