"""Structured Streaming forms of the jobs.

Every job takes its input stream(s), an output location and a checkpoint
folder and returns the started ``StreamingQuery``. Progress, de-duplication
and window state live in the checkpoint, so a stopped job restarts where it
left off without losing or repeating output: file sinks commit each
micro-batch once, and ``foreachBatch`` writers overwrite a folder named after
the batch id, which makes a replayed micro-batch idempotent.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lathe.operators import cdc
from lathe.operators.asof import enrich_as_of
from lathe.operators.interval_join import interval_join
from lathe.operators.validate import check_json, rejected_records, valid_records
from lathe.operators.windows import window_counts, window_labels

Trigger = Mapping[str, object]


def _start(df: DataFrame, path: str, checkpoint: str, trigger: Trigger | None,
           mode: str = "append", fmt: str = "parquet") -> StreamingQuery:
    writer = (df.writeStream.format(fmt).outputMode(mode)
              .option("checkpointLocation", checkpoint))
    if fmt != "memory":
        writer = writer.option("path", path)
    else:
        writer = writer.queryName(path)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _per_batch(outputs: Callable[[DataFrame], Mapping[str, DataFrame]], root: str):
    """foreachBatch body writing each named output to ``root/<name>/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, out in outputs(batch).items():
                out.write.mode("overwrite").parquet(os.path.join(root, name, f"batch={batch_id}"))
        finally:
            batch.unpersist()
    return write


def dedup_stream(topic: DataFrame) -> DataFrame:
    """Drop redelivered copies of a record (same partition and offset), however late
    they or the records are: one partition may lag hours behind the others. The
    state holds the id of every record seen, so long-running jobs should keep it in
    the RocksDB state store."""
    return topic.dropDuplicates(list(cdc.RECORD_ID))


def cdc_inserts_stream(topic: DataFrame, root: str, checkpoint: str,
                       trigger: Trigger | None = None) -> StreamingQuery:
    """Append typed insert records to ``root/inserts`` and every unreadable record
    to ``root/dead_letter``, micro-batch by micro-batch."""
    def outputs(batch: DataFrame):
        checked = cdc.check_envelopes(batch)
        typed = cdc.typed_topic(checked)
        return {"inserts": cdc.inserts(typed).drop("op_type"), "dead_letter": cdc.rejected(checked)}

    writer = (dedup_stream(topic).writeStream.foreachBatch(_per_batch(outputs, root))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def account_validation_stream(lines: DataFrame, root: str, checkpoint: str,
                              trigger: Trigger | None = None) -> StreamingQuery:
    """Valid account records to ``root/valid``, rejected messages to
    ``root/dead_letter``; every message goes to exactly one of them."""
    def outputs(batch: DataFrame):
        checked = check_json(batch.select("line_id", "value"))
        return {"valid": valid_records(checked), "dead_letter": rejected_records(checked)}

    writer = (lines.writeStream.foreachBatch(_per_batch(outputs, root))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def keyed_window_labels_stream(ticks: DataFrame, path: str, checkpoint: str,
                               trigger: Trigger | None = None, delay: str = "10 seconds",
                               fmt: str = "parquet") -> StreamingQuery:
    """Per station and 5 s window (offset 2 s): labels, emitted once the
    watermark closes the window."""
    labels = window_labels(ticks.withWatermark("ts", delay), "station_key", "ts", "tag", 5, 2)
    return _start(labels, path, checkpoint, trigger, fmt=fmt)


def window_counts_stream(ticks: DataFrame, path: str, checkpoint: str,
                         trigger: Trigger | None = None, delay: str = "10 seconds",
                         fmt: str = "parquet") -> StreamingQuery:
    """Per station 5 s window counts; rows arriving after their window fired are
    dropped and counted (see ``rows_dropped_by_watermark``)."""
    counts = window_counts(ticks.withWatermark("ts", delay), "station_key", "ts", 5, 2)
    return _start(counts.select("window_start", "station_key", "n_rows"), path, checkpoint,
                  trigger, fmt=fmt)


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its recent
    progress reports."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else \
                progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark") if isinstance(op, dict) else \
                op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total


def global_window_release_stream(ticks: DataFrame, path: str, checkpoint: str,
                                 trigger: Trigger | None = None, delay: str = "10 seconds",
                                 salts: int = 64, fmt: str = "parquet") -> StreamingQuery:
    """Hold readings in unkeyed 5 s windows (offset 2 s) and release them
    unchanged when the window closes. Each window is held as ``salts``
    independent groups, so no single task holds all rows of a busy window."""
    cols = ticks.columns
    w = F.window("ts", "5 seconds", "5 seconds", "2 seconds")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts))
    held = (ticks.where(F.col("ts").isNotNull()).withWatermark("ts", delay)
            .groupBy(w.alias("w"), salt.alias("salt"))
            .agg(F.collect_list(F.struct(*[F.col(c) for c in cols])).alias("rows")))
    released = held.select(F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"), F.explode("rows").alias("r"))
    return _start(released.select("window_start", "window_end", "r.*"), path, checkpoint,
                  trigger, fmt=fmt)


def interval_join_stream(ticks: DataFrame, path: str, checkpoint: str,
                         trigger: Trigger | None = None, delay: str = "10 seconds",
                         fmt: str = "parquet") -> StreamingQuery:
    """Stream-stream interval join of source-2 readings with source-1 readings of
    the same station in the 10 s up to them. Join state is evicted by the
    watermarks of both sides."""
    left = (ticks.where(F.col("source_id") == 2)
            .select("station_key", F.col("tag").alias("left_tag"), F.col("ts").alias("left_ts"))
            .withWatermark("left_ts", delay))
    right = (ticks.where(F.col("source_id") == 1)
             .select("station_key", F.col("tag").alias("right_tag"), F.col("ts").alias("right_ts"))
             .withWatermark("right_ts", delay))
    pairs = interval_join(left, right, "station_key", "left_ts", "right_ts", -10, 0)
    return _start(pairs, path, checkpoint, trigger, fmt=fmt)


def config_enrich_stream(spark: SparkSession, ticks: DataFrame, config_path: str, path: str,
                         checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Enrich readings with their station's configuration. The configuration
    table is re-read in every micro-batch, so changes are picked up while the
    job runs; each reading gets the greatest version that arrived before it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        config = spark.read.parquet(config_path)
        enriched = enrich_as_of(batch.select("station_key", "tag", "ts", "arrival_ts"), config,
                                "station_key", "arrival_ts", "update_ts", "version", "config")
        enriched.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    writer = ticks.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def topic_relay_stream(topic: DataFrame, brokers: str, output_topic: str, checkpoint: str,
                       trigger: Trigger | None = None,
                       options: Mapping[str, str] | None = None) -> StreamingQuery:
    """Relay every non-null record to ``output_topic`` with the text as key and
    value, acknowledged by all replicas; ``options`` are further client options
    (``kafka.NAME``). Needs the Kafka connector on the classpath."""
    out = (dedup_stream(topic).where(F.col("value").isNotNull())
           .select(F.col("value").alias("key"), F.col("value")))
    writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("topic", output_topic).option("kafka.acks", "all").options(**(options or {}))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def enriched_inserts_stream(spark: SparkSession, topic: DataFrame, codes_path: str, root: str,
                            checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Append inserted defects enriched with the latest version of their defect
    code to ``root/enriched``; unreadable records go to ``root/quarantine``. The
    code table is re-read each micro-batch, so new versions apply from then on."""
    from lathe.operators.lookup import lookup

    def outputs(batch: DataFrame):
        checked = cdc.check_envelopes(batch)
        ins = cdc.inserts(cdc.typed_topic(checked)).select(
            "kafka_partition", "kafka_offset", "QC_LOTNO", "SERIAL_NUMBER", "DEFECT_ID",
            "DEFECT_QTY")
        for col in ("defect_code", "defect_level", "defect_desc"):
            ins = ins.withColumn(col, F.lit(None).cast("string"))
        codes = spark.read.parquet(codes_path)
        enriched = lookup(ins, codes, [("DEFECT_ID", "defect_id")],
                          {"defect_code": "defect_code", "defect_level": "defect_level",
                           "defect_desc": "defect_desc"})
        return {"enriched": enriched, "quarantine": cdc.rejected(checked)}

    writer = (dedup_stream(topic).writeStream.foreachBatch(_per_batch(outputs, root))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def lookup_windowed_stream(facts: DataFrame, query, path: str, checkpoint: str,
                           trigger: Trigger | None = None) -> StreamingQuery:
    """Every 10 s of processing time, enrich the facts that arrived (by chunks of
    100 with one keyed query each), log every enriched row at warning level and
    append them with their 10 s arrival window."""
    from lathe.functions.time import tumbling_start
    from lathe.operators.chunked import lookup_chunked
    from lathe.sinks.records import LOG_PREFIX, log_records

    def log_chunk(pdf):
        clean = pdf.astype(object).where(pdf.notna(), None)
        log_records(clean.to_dict("records"), LOG_PREFIX)

    def write(batch: DataFrame, batch_id: int) -> None:
        enriched = lookup_chunked(batch, query, "number", {"detail": "defect_desc"},
                                  "update_time", 100, on_rows=log_chunk)
        out = enriched.select(tumbling_start(F.col("arrival_ts"), 10).alias("window_start"),
                              *batch.columns)
        out.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    writer = facts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def view_sql_stream(spark: SparkSession, ticks: DataFrame, path: str, checkpoint: str,
                    trigger: Trigger | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Register the reading stream as a two-field view and append the result of a
    SQL query over it."""
    from lathe.streaming.tables import query_view, register_view

    register_view(ticks, "station_stream", {"f0": "tag", "f1": "station_key"})
    return _start(query_view(spark, "SELECT * FROM station_stream"), path, checkpoint, trigger,
                  fmt=fmt)


def insert_select_stream(stream: DataFrame, table: str, columns, checkpoint: str,
                         trigger: Trigger | None = None) -> StreamingQuery:
    """Add processing time to a generated stream and continuously insert the named
    columns into ``table``."""
    from lathe.sources.generators import with_processing_time
    from lathe.streaming.tables import insert_into

    return insert_into(with_processing_time(stream), table, columns, checkpoint, trigger)


def running_count_job(ticks: DataFrame, path: str, checkpoint: str,
                      trigger: Trigger | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Per station 5 s windows (offset 2 s) with the running total kept as state."""
    from lathe.streaming.processors import running_count_stream

    return _start(running_count_stream(ticks, "station_key", "ts"), path, checkpoint, trigger,
                  fmt=fmt)


def clock_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """A stream of clock strings (``yyyy-MM-dd HH:mm:ss``), one per tick."""
    from lathe.functions.text import LABEL_TIME_FORMAT

    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
            .select(F.date_format("timestamp", LABEL_TIME_FORMAT).alias("value")))


def fan_out_stream(stream: DataFrame, callback, checkpoint: str, flush_rows: int = 5,
                   trigger: Trigger | None = None) -> StreamingQuery:
    """Feed every micro-batch to two sinks: the console and a callback flushed
    every ``flush_rows`` records. The batch is cached once for both writes; a
    replayed micro-batch is written again (at least once), and the callback gets
    the batch id to recognise it."""
    from lathe.sinks.batched import batched_write
    from lathe.sinks.records import console_sink

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            console_sink(batch)
            batched_write(batch, callback, flush_rows, batch_id=batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def periodic_snapshot_stream(spark: SparkSession, config_path: str, path: str, checkpoint: str,
                             every_seconds: int = 20) -> StreamingQuery:
    """On every tick of ``every_seconds``, re-read the configuration table and
    append its whole current snapshot (latest version per station), stamped with
    the tick time."""
    from lathe.operators.asof import current_snapshot

    ticks = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
             .select(F.col("timestamp").alias("tick_ts")))

    def write(batch: DataFrame, batch_id: int) -> None:
        config = spark.read.parquet(config_path)
        snap = current_snapshot(config, "station_key", "version", "config", "update_ts")
        tick = batch.agg(F.max("tick_ts")).first()[0]
        if tick is None:
            return
        (snap.withColumn("tick_ts", F.lit(tick).cast("timestamp"))
         .write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}")))

    return (ticks.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(processingTime=f"{every_seconds} seconds").start())


def kafka_writer(brokers: str, topics: Mapping[str, str], options: Mapping[str, str] | None = None):
    """A per-target writer that sends ``key``/``value`` rows to the topic mapped to
    each target, acknowledged by all replicas (needs the Kafka connector);
    ``options`` are further client options (``kafka.NAME``)."""
    def write(target: str, rows: DataFrame, batch_id: int) -> None:
        (rows.write.format("kafka").option("kafka.bootstrap.servers", brokers)
         .option("topic", topics[target]).option("kafka.acks", "all").options(**(options or {})).save())
    return write


def parquet_writer(root: str):
    """A per-target writer that overwrites ``root/<target>/batch=<id>``."""
    def write(target: str, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(root, target, f"batch={batch_id}"))
    return write


def validated_relay_stream(topic: DataFrame, write, checkpoint: str,
                           trigger: Trigger | None = None) -> StreamingQuery:
    """Relay every distinct record: readable CDC envelopes to the ``clean`` target,
    all others to ``dead_letter``, with the record text as key and value. ``write``
    is a per-target writer such as ``kafka_writer`` or ``parquet_writer``."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        checked = cdc.check_envelopes(batch).persist()
        try:
            ok = F.col(f"{cdc.ENVELOPE}.error").isNull()
            for target, cond in (("clean", ok), ("dead_letter", ~ok)):
                write(target, checked.where(cond).select(F.col("value").alias("key"), "value"),
                      batch_id)
        finally:
            checked.unpersist()

    writer = (dedup_stream(topic).writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def defect_id_filter_stream(topic: DataFrame, path: str, checkpoint: str, defect_id: int = 1,
                            trigger: Trigger | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append the typed envelopes whose nested ``after`` row has the given defect
    id (a filtered view over the typed topic stream)."""
    typed = cdc.typed_topic(cdc.check_envelopes(dedup_stream(topic)))
    return _start(cdc.nested_filter(typed, "DEFECT_ID", defect_id), path, checkpoint, trigger,
                  fmt=fmt)


def windowed_interval_join_stream(ticks: DataFrame, path: str, checkpoint: str,
                                  trigger: Trigger | None = None, delay: str = "10 seconds",
                                  fmt: str = "parquet") -> StreamingQuery:
    """The interval join after restamping right readings to the last instant of
    their 10 s window; the restamp is a projection, so it adds no state."""
    from lathe.operators.interval_join import restamp_to_window_end

    left = (ticks.where(F.col("source_id") == 2)
            .select("station_key", F.col("tag").alias("left_tag"), F.col("ts").alias("left_ts"))
            .withWatermark("left_ts", delay))
    right = restamp_to_window_end(
        ticks.where(F.col("source_id") == 1)
        .select("station_key", F.col("tag").alias("right_tag"), F.col("ts").alias("right_ts")),
        "right_ts", 10, "right_window_ts").withWatermark("right_window_ts", delay)
    pairs = interval_join(left, right, "station_key", "left_ts", "right_window_ts", -10, 0)
    return _start(pairs, path, checkpoint, trigger, fmt=fmt)


def cost_stream(generated: DataFrame, path: str, checkpoint: str, trigger: Trigger | None = None,
                fmt: str = "parquet") -> StreamingQuery:
    """Select a generated cost stream (user_id, cost, current_data_time) under a
    zero-delay watermark on its clock column."""
    from lathe.streaming.tables import zero_delay_watermark

    selected = zero_delay_watermark(generated, "current_data_time").select(
        "user_id", "cost", "current_data_time")
    return _start(selected, path, checkpoint, trigger, fmt=fmt)


def account_index_stream(lines: DataFrame, writer, checkpoint: str,
                         trigger: Trigger | None = None) -> StreamingQuery:
    """Upsert valid account messages into the search index: per micro-batch the
    last message per uid (by receipt time, then id) is sent through ``writer``
    (a ``BulkIndexWriter``: bulks of 50, retries with back-off, null fields
    kept). Later micro-batches replace earlier documents of the same uid;
    messages without a uid are indexed under generated ids."""
    from lathe.operators.latest import latest_by_key
    from lathe.sinks.search import index_requests

    fields = ("uid", "name", "tags")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        valid = valid_records(check_json(batch.select("line_id", "received_ts", "value")),
                              ("line_id", "received_ts"), fields)
        keyed = latest_by_key(valid.where(F.col("uid").isNotNull()), ["uid"],
                              ["received_ts", "line_id"], ["uid", "name", "tags", "line_id",
                                                           "received_ts"])
        unkeyed = valid.where(F.col("uid").isNull()).select(*fields)
        docs = keyed.select(*fields).unionByName(unkeyed)
        writer.write(index_requests(docs, "uid", "uid", fields))

    stream = lines.dropDuplicates(["line_id"])
    query = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return (query.trigger(**trigger) if trigger else query).start()


def lookup_inner_dedup_stream(spark: SparkSession, facts: DataFrame, codes_path: str, path: str,
                              checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Batch facts per line with the de-duplicating count-or-timeout rule (state
    kept per key), then inner-join every flushed batch to the latest version of
    its defect code; the code table is re-read per micro-batch."""
    from lathe.operators.lookup import lookup
    from lathe.streaming.processors import count_or_timeout_stream

    batched = count_or_timeout_stream(facts, "batch_key", "arrival_ts", ["fact_id"], 100, 10,
                                      dedup_id="fact_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        codes = spark.read.parquet(codes_path)
        joined = lookup(batch, codes, [("number", "defect_id")], {"detail": "defect_desc"},
                        how="inner")
        (joined.select("batch_key", "batch_no", "fact_id", "number", "code", "detail", "arrival_ts")
         .write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}")))

    writer = batched.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
