"""Count-or-timeout batching jobs over lookup facts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lathe.operators.batching import collect_batches, count_or_timeout
from lathe.session import checkpoint_root
from lathe.streaming.processors import ROCKSDB_PROVIDER, count_or_timeout_stream
from lathe.streaming.replay import read_replay, stage_in_arrival_order, with_end_of_input
from lathe.tables import load

FACT_COLUMNS = ("fact_id", "number", "code", "detail", "batch_key", "arrival_ts")


def _batched(spark: SparkSession, data_dir: str, dedup: bool) -> DataFrame:
    facts = load(spark, data_dir, "lookup_facts").select(*FACT_COLUMNS)
    return count_or_timeout(facts, "batch_key", "arrival_ts", order=["fact_id"],
                            max_rows=100, timeout_seconds=10,
                            dedup_id="fact_id" if dedup else None)


def count_or_timeout_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flushed batch with its fact ids in buffer order."""
    return collect_batches(_batched(spark, data_dir, False), "batch_key", "fact_id", "fact_ids")


def streamed_batches(spark: SparkSession, data_dir: str, slice_seconds: int = 14 * 86400) -> DataFrame:
    """The same batches from the continuous job, which takes the facts in order of arrival,
    one slice of time per micro-batch, and keeps each key's buffer and timers as state."""
    facts = load(spark, data_dir, "lookup_facts").select("batch_key", "arrival_ts", "fact_id")
    folder = f"{checkpoint_root(spark).rstrip('/')}/batches-{uuid.uuid4().hex}"
    staged = stage_in_arrival_order(with_end_of_input(facts, "arrival_ts", 60), "arrival_ts", f"{folder}/facts", slice_seconds)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, ROCKSDB_PROVIDER)
    try:
        stream = count_or_timeout_stream(read_replay(spark, staged, facts.schema), "batch_key", "arrival_ts", ["fact_id"], 100, 10)
        query = (stream.where("batch_key is not null").writeStream.format("parquet").option("path", f"{folder}/rows")
                 .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(provider, before)
    return collect_batches(spark.read.parquet(f"{folder}/rows"), "batch_key", "fact_id", "fact_ids")


def keyed_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flushed batch with its key and full rows (the stock hook)."""
    batches = collect_batches(_batched(spark, data_dir, False), "batch_key",
                              ["fact_id", "number", "code", "detail", "arrival_ts"], "rows")
    return batches.select("batch_key", "batch_no", "rows")


def dedup_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicating batches, one row per (batch, surviving id)."""
    return _batched(spark, data_dir, True).select(
        "batch_key", "batch_no", "flush_ts", "fact_id", "number", "code", "detail", "arrival_ts")
