"""Document boundaries in flat token files that have no index.

A token file is nothing but fixed-width ids, with one id that ends each document.
Files are searched block by block, each with one vectorised comparison. A block
knows only its own separators; a prefix scan over the blocks' small summaries
tells how many documents began before it and where the open one started, so
documents that run over any number of blocks are measured whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.operators.partitioning import materialize

#: Tokens that are searched at once.
BLOCK_TOKENS = 1 << 20
#: Blocks that one task scans; their totals are scanned in turn.
RUN = 1024


def _scan(separator: int, width: int, block_tokens: int):
    """For every block: its place and length, and the places of its separators."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, content in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(),
                                            batch.column("content"), strict=True):
                raw = content.as_buffer() if content.is_valid else b""
                ids = np.frombuffer(raw, dtype=f"<u{width}", count=len(raw) // width)
                for at in range(0, len(ids), block_tokens):
                    block = ids[at:at + block_tokens]
                    ends = np.flatnonzero(block == separator) + start + at + 1
                    yield pa.RecordBatch.from_arrays([
                        pa.array([path]), pa.array([start + at], pa.int64()), pa.array([start + at + len(block)], pa.int64()),
                        pa.array([ends], pa.list_(pa.int64()))], ["path", "start", "stop", "ends"])
    return run


def document_spans(files: DataFrame, separator: int, width: int = 2, *, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: ``path``, ``document`` (from 0 in its file), ``start`` (in
    tokens), ``length`` (with the separator) and ``closed``.

    ``files`` has ``path`` and ``content``, as Spark's ``binaryFile`` source gives
    them: little-endian unsigned ids of ``width`` bytes. A file that comes in several
    rows has a column ``start`` with each row's first token. Tokens after the last
    separator are one more document that is not ``closed``. Two separators in a row
    enclose an empty document of length 1. Empty or null contents have no documents;
    incomplete bytes at the end of a row are left out. Each path stands for one file."""
    start = F.col("start").cast("bigint") if "start" in files.columns else F.lit(0).cast("bigint")
    blocks = materialize(files.select("path", start.alias("start"), "content").mapInArrow(
        _scan(separator, width, block_tokens), "path string, start bigint, stop bigint, ends array<bigint>"))
    small = blocks.select("path", "start", "stop", F.size("ends").alias("n"), F.array_max("ends").alias("last"),
                          F.floor(F.col("start") / (RUN * block_tokens)).alias("run"))
    runs = small.groupBy("path", "run").agg(F.sum("n").alias("run_n"), F.max("last").alias("run_last"))
    earlier = Window.partitionBy("path").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("path", "run", F.sum("run_n").over(earlier).alias("n0"), F.max("run_last").over(earlier).alias("last0"))
    inside = Window.partitionBy("path", "run").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    scanned = (small.withColumn("n1", F.sum("n").over(inside)).withColumn("last1", F.max("last").over(inside))
               .join(runs, ["path", "run"])
               .select("path", "start", (F.coalesce("n0", F.lit(0)) + F.coalesce("n1", F.lit(0))).alias("before"),
                       F.coalesce("last1", "last0", F.lit(0)).alias("opened")))
    closed = (blocks.join(scanned, ["path", "start"]).select("path", "before", "opened", "ends", F.posexplode("ends").alias("i", "end"))
              .withColumn("start", F.when(F.col("i") == 0, F.col("opened")).otherwise(F.get("ends", F.col("i") - 1)))
              .select("path", (F.col("before") + F.col("i")).alias("document"), "start",
                      (F.col("end") - F.col("start")).alias("length"), F.lit(True).alias("closed")))
    tail = small.groupBy("path").agg(F.sum("n").alias("document"), F.coalesce(F.max("last"), F.lit(0)).alias("start"),
                                     F.max("stop").alias("stop")).where("stop > start")
    return closed.union(tail.select("path", "document", "start", F.col("stop") - F.col("start"), F.lit(False)))
