"""Event-time and processing-time window aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.functions.text import label
from lathe.operators.prefix import running_total


def _tumbling(ts: str, seconds: int, offset: int = 0):
    return F.window(ts, f"{seconds} seconds", f"{seconds} seconds", f"{offset} seconds")


def window_labels(df: DataFrame, key: str, ts: str, name: str, seconds: int = 5,
                  offset: int = 2) -> DataFrame:
    """Per key and tumbling window: row count and the ``name-yyyy-MM-dd HH:mm:ss``
    labels ordered by time, then label. Rows with null time are ignored."""
    w = _tumbling(ts, seconds, offset)
    lab = label(F.col(name), F.col(ts))
    return (df.where(F.col(ts).isNotNull())
            .groupBy(w.alias("w"), F.col(key))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sort_array(F.collect_list(F.struct(F.col(ts).alias("t"), lab.alias("l"))))
                 .alias("_items"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col(key), "n_rows",
                    F.transform("_items", lambda x: x["l"]).alias("labels")))


def window_counts(df: DataFrame, key: str | None, ts: str, seconds: int, offset: int = 0,
                  slide: int | None = None) -> DataFrame:
    """Row counts per (window, key); sliding when ``slide`` is given."""
    w = F.window(ts, f"{seconds} seconds", f"{slide or seconds} seconds", f"{offset} seconds")
    keys = [F.col(key)] if key else []
    return (df.where(F.col(ts).isNotNull())
            .groupBy(w.alias("w"), *keys)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *keys, "n_rows"))


def running_window_counts(df: DataFrame, key: str, ts: str, seconds: int = 5,
                          offset: int = 2) -> DataFrame:
    """Per key and window: rows in the window and the key's running total over its
    windows so far. The running sum runs over one summary row per window."""
    counts = window_counts(df, key, ts, seconds, offset)
    running = running_total(counts, [key], "window_start", "n_rows", "running_count")
    return running.select("window_start", key, "n_rows",
                          F.col("running_count").cast("bigint").alias("running_count"))


def release_windows(df: DataFrame, ts: str, seconds: int = 5, offset: int = 2) -> DataFrame:
    """Every row with its unkeyed tumbling window. In batch this is a projection,
    so no task ever holds a whole window; rows with null time are dropped."""
    w = _tumbling(ts, seconds, offset)
    return (df.where(F.col(ts).isNotNull())
            .select(w.start.alias("window_start"), w.end.alias("window_end"), *df.columns))


def window_sizes(df: DataFrame, ts: str, seconds: int, distinct_of: str,
                 distinct_out: str) -> DataFrame:
    """Per unkeyed tumbling window: row count and distinct count of one column."""
    w = _tumbling(ts, seconds)
    return (df.groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct(distinct_of).alias(distinct_out))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_rows", distinct_out))


def window_label_rows(df: DataFrame, key: str, ts: str, name: str, seconds: int = 5,
                      offset: int = 2) -> DataFrame:
    """The labels of ``window_labels`` one per row with their 1-based position in
    the window's list, so a busy window is spread over rows instead of one list.
    Positions come from a window over one (key, window) group, which is bounded
    by the window length."""
    w = _tumbling(ts, seconds, offset)
    lab = label(F.col(name), F.col(ts))
    rows = (df.where(F.col(ts).isNotNull())
            .select(w.start.alias("window_start"), F.col(key), F.col(ts).alias("_wl_t"),
                    lab.alias("label")))
    order = Window.partitionBy(key, "window_start").orderBy("_wl_t", "label")
    return rows.select("window_start", key, F.row_number().over(order).cast("bigint")
                       .alias("position"), "label")
