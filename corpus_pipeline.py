"""From raw documents to training tokens, in five stages.

Each stage reads what the one before kept, as a table, and writes its own:
toxic documents go, of identical texts one stays, of near copies one stays, sources
are mixed to their target weights (which may repeat a document), and the mix is encoded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spotflow.llm import byte_pairs, exact_copies, mixing, near_copies, toxicity
from spotflow.llm.common import read_table, without_ids
from spotflow.llm.queries import default_ranks
from spotflow.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels, finds clean."""
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of identical texts, the document with the largest id."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near copies, the document with the smallest id."""
    return without_ids(docs, near_copies.near_copies(docs).where("doc_id != class_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix; those of small sources with high weights come twice."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return byte_pairs.encode_texts(docs, default_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the table of the last."""
    folder = table_path(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
