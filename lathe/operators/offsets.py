"""Unbroken ranges of offsets: a small, mergeable record of what has arrived.

A range stands for all its records, so a feed without gaps leaves one row per partition,
however long it runs. Ranges merge in any order: those that touch or overlap become one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Offsets that one task puts in order at a time.
BLOCK = 1_000_000


def _joined(df: DataFrame, keys: list[str], first: Column, last: Column, rows: Column,
            first_ts: Column, last_ts: Column) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = df.select(*keys, first.alias("first_offset"), last.alias("last_offset"), rows.alias("n_rows"),
                      first_ts.alias("first_ts"), last_ts.alias("last_ts"))
    opens = spans.withColumn("_opens", F.when(F.col("first_offset") <= reached + 1, 0).otherwise(1))
    return (opens.withColumn("_range", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_range")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                 F.sum("n_rows").alias("n_rows"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
            .drop("_range"))


def merge_ranges(ranges: DataFrame, partition: str) -> DataFrame:
    """Join the ranges of each partition that touch or overlap."""
    return _joined(ranges, [partition], *[F.col(c) for c in ("first_offset", "last_offset", "n_rows", "first_ts", "last_ts")])


def offset_ranges(records: DataFrame, partition: str, offset: str, time: str) -> DataFrame:
    """The longest unbroken ranges of offsets that ``records`` hold per partition, with the
    number of rows (``n_rows``) and their smallest and greatest ``time``. Offsets are put in
    order by blocks, so a busy partition is spread over tasks."""
    blocks = records.withColumn("_block", F.floor(F.col(offset) / F.lit(BLOCK)))
    at, ts = F.col(offset), F.col(time)
    return merge_ranges(_joined(blocks, [partition, "_block"], at, at, F.lit(1), ts, ts).drop("_block"), partition)


def range_report(ranges: DataFrame, partition: str) -> DataFrame:
    """The ranges with ``n_copies``: their rows beyond one per record."""
    copies = F.col("n_rows") - (F.col("last_offset") - F.col("first_offset") + 1)
    return ranges.select(partition, "first_offset", "last_offset", copies.alias("n_copies"), "first_ts", "last_ts")
