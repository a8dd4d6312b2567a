"""Runs of rows without a pause.

Spark's session windows hold a key's rows in one task. Here they are built per key
and clock hour, so a busy key is spread over tasks. Only pieces that come close to the
edge of their hour can go on in another one; these, a few per key and hour, are then
merged per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000


def unbroken_runs(df: DataFrame, key: str, time: str, pause_seconds: int,
                  start: str = "run_start", end: str = "run_end", count: str = "n_rows") -> DataFrame:
    """One row per run of ``key``: its first and last ``time`` and its number of rows. A row
    belongs to the run of the row before it when at most ``pause_seconds`` lie between
    them. Rows without a time are left out; the order of the input doesn't matter."""
    pause = pause_seconds * 1_000_000
    hour = F.floor(F.unix_micros(time) / F.lit(_HOUR))
    pieces = (df.groupBy(key, hour.alias("_hour"), F.session_window(time, f"{pause_seconds} seconds"))
              .agg(F.min(time).alias("_from"), F.max(time).alias("_to"), F.count(F.lit(1)).alias("_n")))
    near_edge = ((F.unix_micros("_from") - F.col("_hour") * _HOUR <= pause)
                 | ((F.col("_hour") + 1) * _HOUR - F.unix_micros("_to") <= pause))
    pieces = pieces.select(key, F.when(~near_edge, F.col("_hour")).alias("_inside"), "_from", "_to", "_n")

    in_order = Window.partitionBy(key, "_inside").orderBy("_from")
    since = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(in_order))
    runs = (pieces.withColumn("_opens", F.when(since <= pause, 0).otherwise(1))
            .withColumn("_run", F.sum("_opens").over(in_order)))
    return (runs.groupBy(key, "_inside", "_run")
            .agg(F.min("_from").alias(start), F.max("_to").alias(end), F.sum("_n").alias(count))
            .drop("_inside", "_run"))
