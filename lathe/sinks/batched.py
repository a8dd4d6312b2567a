"""Batched callbacks: hand records to a function in lists of up to N per writer.

Each Spark task is one writer. It collects records into a list and calls the
callback at N records and once more, with the remainder, when its input ends
(the writer closes). In a streaming query the same function runs per
micro-batch, so the remainder is also flushed at the end of every micro-batch
and nothing waits in a buffer outside Spark's checkpoints. Null records are
skipped before batching; records with null fields pass. Values arrive as Python
objects of their own type, so integers stay integers beside nulls.

A callback may be an object with ``open(context)`` and ``close()``. Each writer calls
them once, before its first record and after its last, to hold one connection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

# Default number of records per flush.
DEFAULT_FLUSH_ROWS = 1000

FlushCallback = Callable[[list, dict], None]


def _batched_writer(callback: FlushCallback, flush_rows: int, record_cols: Sequence[str],
                    batch_id: int | None):
    single = len(record_cols) == 1

    def run(batches):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        pending: list = []
        out = []
        flush_no = 0

        def flush():
            nonlocal flush_no, pending
            flush_no += 1
            callback(pending, {"partition_id": part, "flush_no": flush_no, "batch_id": batch_id})
            out.append((part, flush_no, len(pending)))
            pending = []

        opened = False
        try:
            for batch in batches:
                if batch.num_rows and not opened:
                    opened = True
                    getattr(callback, "open", lambda context: None)({"partition_id": part, "batch_id": batch_id})
                records = batch.column(0).to_pylist() if single else batch.to_pylist()
                for rec in records:
                    if rec is None:
                        continue
                    pending.append(rec)
                    if len(pending) >= flush_rows:
                        flush()
            if pending:
                flush()
        finally:
            if opened:
                getattr(callback, "close", lambda: None)()
        yield pa.RecordBatch.from_arrays(
            [pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.int64()))],
            ["partition_id", "flush_no", "n_rows"])

    return run


def batched_receipts(df: DataFrame, callback: FlushCallback,
                     flush_rows: int = DEFAULT_FLUSH_ROWS,
                     record_cols: Sequence[str] | None = None,
                     batch_id: int | None = None) -> DataFrame:
    """Lazy batched write: flushes happen when the result is evaluated. One
    receipt row per flush: writer (partition), flush number and list size."""
    cols = list(record_cols or df.columns)
    return df.select(*cols).mapInArrow(
        _batched_writer(callback, flush_rows, cols, batch_id),
        "partition_id int, flush_no int, n_rows long")


def batched_write(df: DataFrame, callback: FlushCallback, flush_rows: int = DEFAULT_FLUSH_ROWS,
                  record_cols: Sequence[str] | None = None, batch_id: int | None = None) -> None:
    """Eager batched write of a bounded data set."""
    batched_receipts(df, callback, flush_rows, record_cols, batch_id) \
        .write.format("noop").mode("overwrite").save()


def batched_stream_sink(stream: DataFrame, callback: FlushCallback, flush_rows: int,
                        checkpoint: str, record_cols: Sequence[str] | None = None,
                        trigger: dict | None = None, mode: str = "append"):
    """Start a streaming query handing each micro-batch to ``callback`` in lists
    of ``flush_rows`` per task; the remainder is flushed at the end of every
    micro-batch. Delivery is at least once; the callback receives the batch id
    so it can de-duplicate a replayed micro-batch."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batched_write(batch, callback, flush_rows, record_cols, batch_id)

    writer = (stream.writeStream.outputMode(mode).foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def discard_callback(records: list, context: dict) -> None:
    """A callback that drops the records (for dry runs)."""
    return None
