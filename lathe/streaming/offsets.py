"""Keep the ranges of topic offsets that have landed, over a running feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lathe.operators.offsets import merge_ranges, offset_ranges


def offset_ranges_stream(topic: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """After every micro-batch, write the ranges so far to ``batch=<id>`` in ``path``.

    Each batch is merged with the ranges of the one before it, and they are all the state
    there is. A batch that is repeated after a failure starts from the same ranges and
    replaces its own output, so no row counts twice. Use a new ``path`` with a new
    checkpoint. The newest folder holds the current ranges."""
    def write(batch: DataFrame, batch_id: int) -> None:
        ranges = offset_ranges(batch, "kafka_partition", "kafka_offset", "kafka_ts")
        if batch_id > 0:
            before = batch.sparkSession.read.schema(ranges.schema).parquet(os.path.join(path, f"batch={batch_id - 1}"))
            ranges = merge_ranges(before.unionByName(ranges), "kafka_partition")
        ranges.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    fields = topic.select("kafka_partition", "kafka_offset", "kafka_ts")
    writer = fields.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
