"""From raw documents to packed training sequences, in stages that each read the last one's table.

Toxic documents go, one document of each group of near copies stays, passages that an
earlier document has are cut out, secrets are masked, and what is left is tokenised and
packed. Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the
last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import packing, secret_scan, simhash_dedup, substring_dedup, toxicity
from tierline.session import scratch


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    examples = toxicity.fit(docs, labels, ~toxicity.held_out())
    return toxicity.score(docs, examples, column="_toxic").where("_toxic < 0.5").drop("_toxic")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    copies = simhash_dedup.simhash_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each without the passages that one with a smaller id has too."""
    return _recounted(substring_dedup.without_repeats(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return _recounted(secret_scan.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, in sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is stored in the shared folder."""
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), scratch(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
