"""The current defect table kept up to date from the change feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lathe.operators import cdc
from lathe.sinks.batched import FlushCallback, batched_stream_sink
from lathe.streaming.jobs import Trigger

ROWS_PER_LIST = 1000


def defect_table_stream(topic: DataFrame, store: FlushCallback, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Hand ``store`` the last change of every row that a micro-batch touches, in lists of
    at most 1,000; deleted rows come as markers (``deleted``). The last changes are the
    query's state: a late or redelivered change hands over the newer one again, also
    after a restart, and the state grows with the rows ever named, not with the feed."""
    changes = cdc.last_changes(cdc.row_changes(cdc.check_envelopes(topic, with_before=True)))
    seconds = changes.withColumn("op_ts", F.date_format("op_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return batched_stream_sink(seconds.select(*cdc.AFTER_NAMES, "op_ts", "deleted"), store, ROWS_PER_LIST,
                               os.path.join(checkpoint, "table"), trigger=trigger, mode="update")


def unusable_changes_stream(topic: DataFrame, path: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Add every unreadable record, and every change that names no row or has no readable
    time, to ``path`` with its raw text and the reason, each once."""
    checked = cdc.check_envelopes(topic.select(*cdc.RECORD_ID, "kafka_ts", "value"), with_before=True)
    unusable = cdc.row_changes(checked).where("error is not null").select(*cdc.RECORD_ID, F.col("value").alias("raw"), "error")
    writer = (cdc.rejected(checked).unionByName(unusable).dropDuplicates(list(cdc.RECORD_ID)).writeStream.format("parquet")
              .option("path", path).option("checkpointLocation", os.path.join(checkpoint, "quarantine")))
    return (writer.trigger(**trigger) if trigger else writer).start()
