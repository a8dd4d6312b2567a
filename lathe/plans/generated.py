"""Jobs over generated rows, for trying sinks and clusters without a feed.

Each takes ``(spark, settings)``; the settings say how many rows there are and how
fast they come, so every environment can have its own."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.sources.generators import (parallel_generate, random_int, rate_stream, sequence_strings,
                                      single_writer_flushes)


def instance_strings(spark: SparkSession, settings: Mapping[str, str]) -> DataFrame:
    """Ten-character hex strings from ``generator.instances`` parallel sources, each
    emitting ``generator.rows`` of them."""
    return parallel_generate(spark, int(settings.get("generator.instances", "4")),
                             int(settings.get("generator.rows", "100")))


def sequence_flushes(spark: SparkSession, settings: Mapping[str, str]) -> DataFrame:
    """The strings ``print-1`` to ``print-N`` (N is ``generator.rows``) in the flushes
    of ``generator.flush`` strings that one writer gets."""
    strings = sequence_strings(spark, int(settings.get("generator.rows", "22")))
    return single_writer_flushes(strings, "position", "value", int(settings.get("generator.flush", "5")))


def named_events(spark: SparkSession, settings: Mapping[str, str]) -> DataFrame:
    """A stream of ids from 1 to ``generator.rows`` with a random name and their time."""
    return rate_stream(spark, int(settings.get("generator.rows_per_second", "5")), {
        "id": ("sequence", 1), "name": ("hex", 10),
        "eventTime": F.col("timestamp").cast("timestamp_ntz")}, int(settings.get("generator.rows", "100")))


def user_costs(spark: SparkSession, settings: Mapping[str, str]) -> DataFrame:
    """An endless stream of costs from 1 to 100 of five users, stamped with the clock."""
    return rate_stream(spark, int(settings.get("generator.rows_per_second", "5")), {
        "user_id": random_int(0, "user_id", F.col("id"), 1, 5).cast("bigint"),
        "cost": ("random", 1, 100), "current_data_time": F.col("timestamp")})
