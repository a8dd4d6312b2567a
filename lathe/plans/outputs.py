"""Jobs whose product is a side effect: callbacks, logs, console, index bulks.

Each returns a receipt DataFrame; the writes happen when it is evaluated, on
the executors, and are at least once (a retried task writes again)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.text import LABEL_TIME_FORMAT
from lathe.operators.asof import periodic_snapshots
from lathe.operators.validate import check_json, valid_records
from lathe.sinks.batched import batched_receipts, discard_callback
from lathe.sinks.records import log_sink_receipts, record_text, row_sink_receipts
from lathe.sinks.search import BulkIndexWriter, accept_all_transport, index_requests
from lathe.tables import load


def batched_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account messages handed to a callback in lists of up to 1,000 per writer."""
    lines = load(spark, data_dir, "account_lines")
    return batched_receipts(lines, discard_callback, 1000)


def batched_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """One micro-batch of account messages through the stream sink's batching:
    lists of 100 per task, remainder flushed at the end of the micro-batch."""
    lines = load(spark, data_dir, "account_lines")
    return batched_receipts(lines, discard_callback, 100, record_cols=["value"], batch_id=0)


def row_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lookup fact passed to a per-record callback."""
    facts = load(spark, data_dir, "lookup_facts")
    return row_sink_receipts(facts, lambda record: None)


def log_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lookup fact logged at warning level with the fixed prefix."""
    return log_sink_receipts(load(spark, data_dir, "lookup_facts"))


def console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station readings rendered as the text a console sink prints."""
    return record_text(load(spark, data_dir, "station_ticks"))


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """A clock string per reading arrival fed to two sinks: console lines and a
    callback flushing every five records. Returns both sinks' receipts."""
    clock = load(spark, data_dir, "station_ticks").select(
        F.date_format("arrival_ts", LABEL_TIME_FORMAT).alias("value"))
    console = clock.select(F.lit("console").alias("sink"), F.lit(None).cast("int").alias("partition_id"),
                           F.lit(None).cast("int").alias("flush_no"), F.lit(1).cast("long").alias("n_rows"))
    flushes = batched_receipts(clock, discard_callback, 5).select(
        F.lit("batched").alias("sink"), "partition_id", "flush_no", "n_rows")
    return console.unionByName(flushes)


def bulk_index_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account index requests sent in bulks of 50 with retries (dry-run transport)."""
    checked = check_json(load(spark, data_dir, "account_lines").select("line_id", "value"))
    valid = valid_records(checked, ("line_id",))
    requests = index_requests(valid, "uid", "uid", ("uid", "name", "tags"))
    writer = BulkIndexWriter("dry-run-a,dry-run-b", "accounts", transport=accept_all_transport)
    return writer.receipts(requests)


def periodic_config_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station configuration snapshot at every 20-second tick."""
    return periodic_snapshots(load(spark, data_dir, "station_config"), "station_key",
                              "version", "config", "update_ts", every_seconds=20)
