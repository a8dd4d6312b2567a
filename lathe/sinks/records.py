"""Per-record sinks: a user callback, a warning-level log line, the console."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fixed prefix of every logged record.
LOG_PREFIX = "log print >>>> "
RECORD_LOGGER = "lathe.records"



def record_logger(name: str = RECORD_LOGGER) -> logging.Logger:
    """The logger records are written to. Like any library logger it only
    carries a ``NullHandler``; the application's logging configuration (on the
    executors) decides where warnings go."""
    root = logging.getLogger("lathe")
    if not any(isinstance(h, logging.NullHandler) for h in root.handlers):
        root.addHandler(logging.NullHandler())
    return logging.getLogger(name)


def log_records(records: list[dict], prefix: str = LOG_PREFIX,
                name: str = RECORD_LOGGER) -> None:
    """Log each record as prefix + JSON text at warning level."""
    log = record_logger(name)
    for rec in records:
        log.warning("%s%s", prefix, json.dumps(rec, ensure_ascii=False, default=str))


def record_text(df: DataFrame) -> DataFrame:
    """The record rendered as JSON text (null fields kept), column ``text``."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                               {"ignoreNullFields": "false"}).alias("text"))


def row_sink(df: DataFrame, callback: Callable[[object], None]) -> None:
    """Call ``callback`` once per record, null records included (no check)."""
    df.foreach(callback)


def row_sink_receipts(df: DataFrame, callback: Callable[[dict], None]) -> DataFrame:
    """Lazy form of ``row_sink``: calls happen when the result is evaluated; one
    receipt row per task with the number of calls."""
    def run(batches):
        from pyspark import TaskContext
        calls = 0
        for batch in batches:
            for rec in batch.to_pylist():
                callback(rec)
                calls += 1
        ctx = TaskContext.get()
        yield pa.RecordBatch.from_arrays(
            [pa.array([ctx.partitionId() if ctx else 0], pa.int32()), pa.array([calls], pa.int64())],
            ["partition_id", "n_calls"])

    return df.mapInArrow(run, "partition_id int, n_calls long")


def log_lines(df: DataFrame, prefix: str = LOG_PREFIX) -> DataFrame:
    """The text each record is logged with: prefix, then the record text."""
    return record_text(df).select(F.concat(F.lit(prefix), F.col("text")).alias("line"))


def log_sink_receipts(df: DataFrame, prefix: str = LOG_PREFIX,
                      logger_name: str = RECORD_LOGGER) -> DataFrame:
    """Log every record at warning level and pass the logged lines through.

    The text is built by Spark; Python only hands it to ``logging`` on the
    executors, where the application's logging configuration routes it."""
    def run(batches):
        log = record_logger(logger_name)
        for pdf in batches:
            for line in pdf["line"]:
                log.warning("%s", line)
            yield pdf

    return log_lines(df, prefix).mapInPandas(run, "line string")


def log_sink(df: DataFrame, prefix: str = LOG_PREFIX, logger_name: str = RECORD_LOGGER) -> None:
    """Log every record (eager)."""
    log_sink_receipts(df, prefix, logger_name).write.format("noop").mode("overwrite").save()


def console_sink(df: DataFrame):
    """Print every record as JSON text, or start a stream that does. Records come to
    the driver one partition at a time."""
    if df.isStreaming:
        return df.writeStream.foreachBatch(lambda batch, _: console_sink(batch)).start()
    for row in record_text(df).toLocalIterator():
        print(row["text"])
    return None
