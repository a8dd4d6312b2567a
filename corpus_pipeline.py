"""From raw documents to packed training windows, in five stages.

Toxic documents go, then equal texts, then near duplicates; the sources are mixed
to their weights, and what is left is packed into token windows. Every stage is
written to the shared checkpoint folder as Parquet and read again by the next, so
a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lathe.llm.exact_dup import drop_equal_texts
from lathe.llm.mixing import repeat_to_mix
from lathe.llm.near_dup import drop_near_duplicates
from lathe.llm.packing import pack_documents
from lathe.llm.toxicity import drop_toxic
from lathe.session import checkpoint_root
from lathe.tables import load


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return drop_toxic(docs, load(spark, data_dir, "labels"))


def unique(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_equal_texts(docs)


def distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return repeat_to_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in the windows."""
    return pack_documents(docs)


STAGES = [("toxicity", clean), ("exact dedup", unique), ("near dedup", distinct), ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed windows of all documents in ``data_dir``."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = load(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
