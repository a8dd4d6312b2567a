"""Watermark bookkeeping for replayed streams.

A streaming job's watermark is the greatest event time seen so far minus the
allowed disorder. Replaying a table in arrival order, the watermark a row meets
is the greatest event time among rows that arrived strictly earlier, minus the
delay. Rows whose window has already fired by then are the ones a running job
drops. These operators compute that exactly, in parallel (see ``prefix``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.operators.broadcast import broadcast_if_small
from lathe.operators.prefix import prior_max


def with_watermark_seen(df: DataFrame, arrival_col: str, event_col: str,
                        delay_seconds: int, out: str = "watermark",
                        keys: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: max event time over rows that arrived strictly earlier, minus
    the delay (null before any row). Rows with null event time neither move the
    watermark nor get one."""
    timed = df.where(F.col(event_col).isNotNull())
    seen = prior_max(timed, arrival_col, event_col, keys=keys, out="_wm_max")
    return (seen.withColumn(out, F.col("_wm_max") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"))
            .drop("_wm_max"))


def mark_late_windows(df: DataFrame, arrival_col: str, event_col: str, delay_seconds: int,
                      window_seconds: int, offset_seconds: int = 0) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``watermark`` and ``is_late``: a row is
    late when the last instant of its tumbling window is at or before the
    watermark it meets."""
    seen = with_watermark_seen(df, arrival_col, event_col, delay_seconds)
    w = F.window(event_col, f"{window_seconds} seconds", f"{window_seconds} seconds",
                 f"{offset_seconds} seconds")
    seen = (seen.withColumn("window_start", w.start).withColumn("window_end", w.end))
    last = F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND")
    return seen.withColumn("is_late", F.coalesce(last <= F.col("watermark"), F.lit(False)))


def mark_late_events(df: DataFrame, arrival_col: str, event_col: str,
                     delay_seconds: int) -> DataFrame:
    """Add ``watermark`` and ``is_late``: the event time is before the watermark."""
    seen = with_watermark_seen(df, arrival_col, event_col, delay_seconds)
    return seen.withColumn("is_late", F.coalesce(F.col(event_col) < F.col("watermark"),
                                                 F.lit(False)))


def late_per_delivery(df: DataFrame, delivery_col: str, event_col: str, delay_seconds: int,
                      window_seconds: int, offset_seconds: int = 0) -> DataFrame:
    """Per delivery ``n_rows`` with an event time and ``n_late``, those whose window had
    ended by the watermark: the greatest event time of all earlier deliveries minus the
    delay. Rows are counted per window before anything is joined; the running maximum
    goes over one row per delivery."""
    window = F.window(event_col, f"{window_seconds} seconds", f"{window_seconds} seconds", f"{offset_seconds} seconds")
    windows = df.groupBy(delivery_col, window.end.alias("window_end")).agg(
        F.count(event_col).alias("n"), F.max(event_col).alias("latest"))
    empty = df.where(F.col(event_col).isNull()).select(delivery_col).distinct().select(
        delivery_col, F.lit(None).cast("timestamp").alias("window_end"), F.lit(0).alias("n"), F.lit(None).cast("timestamp").alias("latest"))
    windows = windows.unionByName(empty)
    earlier = Window.orderBy(delivery_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = (windows.groupBy(delivery_col).agg(F.max("latest").alias("latest"))
             .select(delivery_col, (F.max("latest").over(earlier) - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")).alias("watermark")))
    late = F.when(F.col("window_end") <= F.col("watermark"), F.col("n")).otherwise(0)
    return (windows.join(broadcast_if_small(marks), delivery_col).groupBy(delivery_col)
            .agg(F.sum("n").alias("n_rows"), F.sum(late).alias("n_late")))
