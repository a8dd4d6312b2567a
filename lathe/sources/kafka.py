"""Reading a Kafka topic into the landed-topic shape used by the CDC jobs.

The Kafka source's own columns map one to one onto ``kafka_partition``,
``kafka_offset``, ``kafka_ts``, ``msg_key`` and ``value``, so every CDC job runs
unchanged on a live topic or on a landed copy. Offsets are resumed from the
query's checkpoint; with no stored progress the stream starts at the earliest
offset. Needs the Kafka connector package on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landed_shape(raw: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the landed-topic columns."""
    return raw.select(F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, brokers: str, topic: str, streaming: bool = True,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """A topic as a stream (or a bounded batch read), from the earliest offset
    when no progress is stored."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return landed_shape(reader.load())
