"""Window counts over a stream with an exact count of the readings that come too late.

Spark reports late rows after its partial aggregation, so many late readings of one
window count as one. Here every micro-batch finds them itself: it knows the greatest
event time of all earlier ones, drops and counts the readings whose window had ended by
then, adds the others to the open windows and hands over those now due. The open
windows and the running totals of every micro-batch lie in a folder named after it, so
a repeated or resumed one starts from its predecessor's and changes nothing.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lathe.operators.windows import window_counts
from lathe.streaming.jobs import Trigger

_log = logging.getLogger(__name__)


def counted_windows_stream(readings: DataFrame, root: str, checkpoint: str, trigger: Trigger | None = None, *,
                           key: str = "station_key", event: str = "ts", delivery: str = "delivery_ts",
                           seconds: int = 5, offset: int = 2, delay_seconds: int = 10) -> StreamingQuery:
    """Write the window counts of each micro-batch's due windows to ``root/windows``, and
    per ``delivery`` in it ``n_rows`` and ``n_late`` to ``root/late``; the last line of
    ``root/late`` also holds the greatest event time so far. Windows still open when the
    stream stops are in the newest folder of ``root/open``. Readings without an event
    time are ignored. ``root`` belongs to one checkpoint."""
    delay = F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = {name: os.path.join(root, name, "batch={}") for name in ("windows", "late", "open")}
        before, seen = None, None
        if batch_id:
            before = spark.read.parquet(folder["open"].format(batch_id - 1))
            seen = spark.read.parquet(folder["late"].format(batch_id - 1)).agg(F.max("latest")).first()[0]
        last = F.coalesce(F.col("window_end") <= F.lit(seen) - delay, F.lit(False)) if seen else F.lit(False)
        batch = batch.select(key, event, delivery).persist()
        try:
            span = F.window(event, f"{seconds} seconds", f"{seconds} seconds", f"{offset} seconds")
            late = (batch.withColumn("window_end", span.end).unionByName(
                        batch.where(F.col(event).isNull()).withColumn("window_end", F.lit(None).cast("timestamp")))
                    .groupBy(delivery).agg(F.count(event).alias("n_rows"), F.count(F.when(last, F.col(event))).alias("n_late"),
                                           F.greatest(F.max(event), F.lit(seen).cast("timestamp")).alias("latest")))
            late.coalesce(1).write.mode("overwrite").parquet(folder["late"].format(batch_id))
            totals = spark.read.parquet(folder["late"].format(batch_id)).agg(F.sum("n_rows"), F.sum("n_late"), F.max("latest")).first()
            _log.warning("micro-batch %d: %s of %s readings dropped as late", batch_id, totals[1], totals[0])

            counts = window_counts(batch, key, event, seconds, offset).where(~last)
            if before is not None:
                counts = (counts.unionByName(before).groupBy("window_start", "window_end", key)
                          .agg(F.sum("n_rows").alias("n_rows")))
            due = F.col("window_end") <= F.lit(totals[2]) - delay if totals[2] else F.lit(False)
            counts = counts.persist()
            try:
                counts.where(due).write.mode("overwrite").parquet(folder["windows"].format(batch_id))
                counts.where(~due).write.mode("overwrite").parquet(folder["open"].format(batch_id))
            finally:
                counts.unpersist()
        finally:
            batch.unpersist()

    writer = readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
