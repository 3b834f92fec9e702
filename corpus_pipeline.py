"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanflow.llm.common import Workspace
from loanflow.llm.contamination import without_contaminated
from loanflow.llm.packing import pack_documents
from loanflow.llm.secret_scan import redact
from loanflow.llm.shingle_join import without_near_copies
from loanflow.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't read like those labelled as toxic."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return redact(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents' pieces in sequences of 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus of the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    with Workspace(spark, "corpus") as space:
        for name, stage in STAGES:
            docs = space.save(stage(spark, docs, folder), name.replace(" ", "-"), keep=name == STAGES[-1][0])
    return docs
