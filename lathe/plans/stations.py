"""Jobs over station readings and station configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators.asof import current_snapshot, enrich_as_of, version_as_of
from lathe.operators.interval_join import interval_join as join_within, restamp_to_window_end
from lathe.operators.sessions import unbroken_runs
from lathe.operators.watermark import late_per_delivery, mark_late_windows
from lathe.operators.windows import (release_windows, running_window_counts, window_counts,
                                     window_label_rows,
                                     window_labels, window_sizes)
from lathe.tables import load

# Event-time windows of the station jobs: 5 s long, starting 2 s past each
# multiple of 5 s, with 10 s of allowed disorder.
WINDOW_SECONDS = 5
WINDOW_OFFSET = 2
WATERMARK_DELAY = 10


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "station_ticks")


def keyed_window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and window: count and ``tag-time`` labels in time order."""
    return window_labels(_ticks(spark, data_dir), "station_key", "ts", "tag",
                         WINDOW_SECONDS, WINDOW_OFFSET)


def window_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and window: rows in the window and the running total."""
    return running_window_counts(_ticks(spark, data_dir), "station_key", "ts",
                                 WINDOW_SECONDS, WINDOW_OFFSET)


def global_window_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed reading with its unkeyed window."""
    return release_windows(_ticks(spark, data_dir), "ts", WINDOW_SECONDS, WINDOW_OFFSET)


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: counts in 5 s arrival-time windows starting every 2 s."""
    return window_counts(_ticks(spark, data_dir), "station_key", "arrival_ts", 5, 0, slide=2)


def processing_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed 10 s arrival-time windows with their size."""
    return window_sizes(_ticks(spark, data_dir), "arrival_ts", 10, "station_key", "n_stations")


def _late_marked(spark: SparkSession, data_dir: str) -> DataFrame:
    ticks = _ticks(spark, data_dir).select("tag", "station_key", "ts", "arrival_ts")
    return mark_late_windows(ticks, "arrival_ts", "ts", WATERMARK_DELAY, WINDOW_SECONDS,
                             WINDOW_OFFSET)


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings a running job drops: their window fired before they arrived."""
    marked = _late_marked(spark, data_dir)
    return marked.where(F.col("is_late")).select("tag", "station_key", "ts", "arrival_ts",
                                                 "window_end", "watermark")


def window_counts_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station window counts of the readings that arrive on time."""
    marked = _late_marked(spark, data_dir)
    return (marked.where(~F.col("is_late")).groupBy("window_start", "station_key")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def _sides(spark: SparkSession, data_dir: str):
    ticks = _ticks(spark, data_dir)
    left = ticks.where(F.col("source_id") == 2).select(
        "station_key", F.col("tag").alias("left_tag"), F.col("ts").alias("left_ts"))
    right = ticks.where(F.col("source_id") == 1).select(
        "station_key", F.col("tag").alias("right_tag"), F.col("ts").alias("right_ts"))
    return left, right


def late_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery of readings, how many a job with 5 s windows and a 10 s watermark
    drops as late when it takes one delivery per micro-batch."""
    deliveries = load(spark, data_dir, "station_deliveries").select("delivery_ts", "ts")
    return late_per_delivery(deliveries, "delivery_ts", "ts", 10, WINDOW_SECONDS, WINDOW_OFFSET)


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-2 readings joined to source-1 readings of the same station in the
    10 s up to them."""
    left, right = _sides(spark, data_dir)
    return join_within(left, right, "station_key", "left_ts", "right_ts", -10, 0)


def windowed_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interval join after restamping right readings to their 10 s window's
    last instant."""
    left, right = _sides(spark, data_dir)
    right = restamp_to_window_end(right, "right_ts", 10, "right_window_ts")
    return join_within(left, right, "station_key", "left_ts", "right_window_ts", -10, 0)


def broadcast_config_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the configuration their station had when they arrived."""
    ticks = _ticks(spark, data_dir).select("station_key", "tag", "ts", "arrival_ts")
    config = load(spark, data_dir, "station_config")
    return enrich_as_of(ticks, config, "station_key", "arrival_ts", "update_ts", "version",
                        "config")


def station_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each station ran without a pause of over 10 s, how many readings it gave, and
    the configuration version in force when the run began."""
    runs = unbroken_runs(_ticks(spark, data_dir), "station_key", "ts", 10, count="n_readings")
    config = load(spark, data_dir, "station_config").select("station_key", "update_ts", "version")
    return version_as_of(runs, config, "station_key", "run_start", "update_ts", "version",
                         "config_version")


def config_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest configuration version of every configured station."""
    return current_snapshot(load(spark, data_dir, "station_config"), "station_key", "version",
                            "config", "update_ts")


def stream_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings registered as a two-field view and queried with SQL."""
    view = _ticks(spark, data_dir).select(F.col("tag").alias("f0"),
                                          F.col("station_key").alias("f1"))
    view.createOrReplaceTempView("station_view")
    return spark.sql("SELECT * FROM station_view")


def keyed_window_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-station window labels as one row per label with its position."""
    return window_label_rows(_ticks(spark, data_dir), "station_key", "ts", "tag",
                             WINDOW_SECONDS, WINDOW_OFFSET)
