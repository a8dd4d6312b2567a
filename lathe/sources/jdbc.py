"""Bounded, parallel scans of database tables.

The scan is split on a numeric column into ``num_partitions`` ranges, each read
by its own task with a bound ``WHERE`` range, and only the declared columns
are selected. Connection settings (URL, user, password, driver) come from the
caller's configuration, never from code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def partitioned_scan(spark: SparkSession, settings: Mapping[str, str], table: str,
                     columns: Sequence[str], split_column: str, lower: int, upper: int,
                     num_partitions: int) -> DataFrame:
    """Read ``columns`` of ``table`` in ``num_partitions`` ranges of
    ``split_column``. ``settings`` holds ``url`` and any JDBC properties such as
    ``user``, ``password`` and ``driver``."""
    props = {k: v for k, v in settings.items() if k != "url"}
    query = f"(SELECT {', '.join(columns)} FROM {table}) scan"
    return spark.read.jdbc(settings["url"], query, column=split_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions, properties=props)
