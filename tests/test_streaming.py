"""Streaming jobs: replayed input, results equal to the batch jobs, restarts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from lathe.plans import defects, stations
from lathe.streaming import jobs
from lathe.streaming.replay import read_replay, stage_in_arrival_order
from tests.conftest import data_root, rows_of_spark

EPOCH = datetime(1970, 1, 1)
ONCE = {"availableNow": True}


def _run(query):
    query.awaitTermination(180)
    query.stop()
    return query


def test_late_rows_dropped_between_micro_batches(spark, tmp_path):
    # One list per micro-batch: [2, 6, 7], [30], [31], [3, 18], [100] (event seconds).
    batches = [[2, 6, 7], [30], [31], [3, 18], [100]]
    src = tmp_path / "ticks"
    for i, times in enumerate(batches):
        rows = [("t", 1, EPOCH + timedelta(seconds=s)) for s in times]
        spark.createDataFrame(rows, "tag string, station_key int, ts timestamp") \
            .coalesce(1).write.parquet(str(src / f"part={i:03d}"))
    schema = spark.read.parquet(str(src)).drop("part").schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .parquet(str(src / "part=*")))
    q = _run(jobs.window_counts_stream(stream, "late_counts", str(tmp_path / "ck"), ONCE,
                                       fmt="memory"))
    got = {(r.window_start - EPOCH).total_seconds(): r.n_rows
           for r in spark.sql("SELECT * FROM late_counts").collect()}
    assert got[2.0] == 2 and got[17.0] == 1
    assert jobs.rows_dropped_by_watermark(q) == 1


def test_cdc_inserts_stream_equals_batch_and_restarts_cleanly(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    topic = spark.read.parquet(os.path.join(data_dir, "defect_topic.parquet"))
    staged = stage_in_arrival_order(topic, "kafka_ts", str(tmp_path / "topic"), 86400)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run(jobs.cdc_inserts_stream(read_replay(spark, staged, topic.schema), out, ck, ONCE))
    first = spark.read.parquet(os.path.join(out, "inserts"))
    want = rows_of_spark(defects.cdc_defect_inserts(spark, data_dir))
    assert rows_of_spark(first.drop("batch")) == want
    rejected = spark.read.parquet(os.path.join(out, "dead_letter")).count()
    assert rejected == defects.cdc_rejected_records(spark, data_dir).count()
    # Restarting from the checkpoint finds nothing new and repeats nothing.
    _run(jobs.cdc_inserts_stream(read_replay(spark, staged, topic.schema), out, ck, ONCE))
    again = spark.read.parquet(os.path.join(out, "inserts")).drop("batch")
    assert rows_of_spark(again) == want


def test_config_enrich_stream_equals_batch(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    ticks = spark.read.parquet(os.path.join(data_dir, "station_ticks.parquet"))
    staged = stage_in_arrival_order(ticks, "arrival_ts", str(tmp_path / "ticks"), 86400 * 7)
    out = str(tmp_path / "out")
    _run(jobs.config_enrich_stream(spark, read_replay(spark, staged, ticks.schema),
                                   os.path.join(data_dir, "station_config.parquet"), out,
                                   str(tmp_path / "ck"), ONCE))
    got = spark.read.parquet(out).drop("batch")
    assert rows_of_spark(got) == rows_of_spark(stations.broadcast_config_enrich(spark, data_dir))


def test_interval_join_stream_with_wide_watermark_equals_batch(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    ticks = spark.read.parquet(os.path.join(data_dir, "station_ticks.parquet"))
    staged = stage_in_arrival_order(ticks, "arrival_ts", str(tmp_path / "ticks"), 86400 * 7)
    _run(jobs.interval_join_stream(read_replay(spark, staged, ticks.schema), "pairs",
                                   str(tmp_path / "ck"), ONCE, delay="365 days", fmt="memory"))
    got = spark.sql("SELECT * FROM pairs")
    assert rows_of_spark(got) == rows_of_spark(stations.interval_join(spark, data_dir))


def test_global_release_stream_releases_closed_windows_whole(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    ticks = spark.read.parquet(os.path.join(data_dir, "station_ticks.parquet"))
    staged = stage_in_arrival_order(ticks, "arrival_ts", str(tmp_path / "ticks"), 86400 * 7)
    _run(jobs.global_window_release_stream(read_replay(spark, staged, ticks.schema), "released",
                                           str(tmp_path / "ck"), ONCE, salts=4, fmt="memory"))
    got = rows_of_spark(spark.sql("SELECT * FROM released"))
    batch = rows_of_spark(stations.global_window_release(spark, data_dir))
    # Released rows are unchanged rows of closed windows; only late rows and
    # the windows still open at the end are missing.
    assert len(got) > len(batch) // 2
    assert set(got) <= set(batch)


def test_count_or_timeout_stream_equals_batch(spark, tmp_path):
    from pyspark.sql import functions as F

    from lathe.plans import batches
    from lathe.streaming.processors import ROCKSDB_PROVIDER, count_or_timeout_stream

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    data_dir = os.path.join(data_root(), "sf0.001")
    facts = spark.read.parquet(os.path.join(data_dir, "lookup_facts.parquet")).select(
        "fact_id", "number", "code", "detail", "batch_key", "arrival_ts")
    # A row of a key that does not exist, far in the future, moves the
    # watermark past every pending timer (made-up end-of-input marker).
    end = spark.createDataFrame([("end", None, None, None, -1, datetime(2100, 1, 1))], facts.schema)
    staged = stage_in_arrival_order(facts.unionByName(end), "arrival_ts", str(tmp_path / "facts"),
                                    86400 * 3)
    stream = read_replay(spark, staged, facts.schema)
    out = count_or_timeout_stream(stream, "batch_key", "arrival_ts", ["fact_id"], 100, 10)
    q = (out.writeStream.format("memory").queryName("cot").outputMode("append")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    _run(q)
    got = (spark.sql("SELECT * FROM cot").where(F.col("batch_key") >= 0)
           .groupBy("batch_key", "batch_no", "flush_ts").agg(F.count("*").alias("n"),
                                                             F.sort_array(F.collect_list("fact_id")).alias("ids")))
    want = batches.count_or_timeout_batches(spark, data_dir).select(
        "batch_key", "batch_no", "flush_ts", F.col("n_rows").alias("n"),
        F.sort_array("fact_ids").alias("ids"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_running_count_stream_keeps_state_across_windows_and_restarts(spark, tmp_path):
    from lathe.streaming.processors import ROCKSDB_PROVIDER

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    src = tmp_path / "ticks"
    # Micro-batches of event seconds; the last row only moves the watermark.
    for i, times in enumerate([[2, 3], [7, 8, 9], [12], [1000]]):
        rows = [("t", 1 if s < 1000 else 2, EPOCH + timedelta(seconds=s)) for s in times]
        spark.createDataFrame(rows, "tag string, station_key int, ts timestamp") \
            .coalesce(1).write.parquet(str(src / f"part={i:03d}"))
    schema = spark.read.parquet(str(src)).drop("part").schema

    def start(name):
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .parquet(str(src / "part=*")))
        return _run(jobs.running_count_job(stream, str(tmp_path / "out"), str(tmp_path / "ck"),
                                           ONCE))

    start("first")
    got = sorted(((r.window_start - EPOCH).total_seconds(), r.n_rows, r.running_count)
                 for r in spark.read.parquet(str(tmp_path / "out")).where("station_key = 1").collect())
    assert got == [(2.0, 2, 2), (7.0, 3, 5), (12.0, 1, 6)]
    start("again")
    assert spark.read.parquet(str(tmp_path / "out")).where("station_key = 1").count() == 3


def test_view_sql_stream(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    ticks = spark.read.parquet(os.path.join(data_dir, "station_ticks.parquet"))
    staged = stage_in_arrival_order(ticks, "arrival_ts", str(tmp_path / "ticks"), 86400 * 7)
    _run(jobs.view_sql_stream(spark, read_replay(spark, staged, ticks.schema), "view_out",
                              str(tmp_path / "ck"), ONCE, fmt="memory"))
    got = spark.sql("SELECT * FROM view_out")
    assert rows_of_spark(got) == rows_of_spark(stations.stream_view_sql(spark, data_dir))


def test_enriched_inserts_stream_equals_batch(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    topic = spark.read.parquet(os.path.join(data_dir, "defect_topic.parquet"))
    staged = stage_in_arrival_order(topic, "kafka_ts", str(tmp_path / "topic"), 86400 * 7)
    out = str(tmp_path / "out")
    _run(jobs.enriched_inserts_stream(spark, read_replay(spark, staged, topic.schema),
                                      os.path.join(data_dir, "defect_codes.parquet"), out,
                                      str(tmp_path / "ck"), ONCE))
    got = spark.read.parquet(os.path.join(out, "enriched")).drop("batch")
    assert rows_of_spark(got) == rows_of_spark(defects.defect_inserts_enriched(spark, data_dir))


def test_lookup_windowed_stream_equals_batch(spark, tmp_path):
    from lathe.plans import lookups

    data_dir = os.path.join(data_root(), "sf0.001")
    facts = spark.read.parquet(os.path.join(data_dir, "lookup_facts.parquet")).select(
        *lookups.FACT_COLUMNS)
    staged = stage_in_arrival_order(facts, "arrival_ts", str(tmp_path / "facts"), 86400 * 7)
    out = str(tmp_path / "out")
    _run(jobs.lookup_windowed_stream(read_replay(spark, staged, facts.schema),
                                     lookups.code_query(data_dir), out, str(tmp_path / "ck"), ONCE))
    got = spark.read.parquet(out).drop("batch")
    assert rows_of_spark(got) == rows_of_spark(lookups.lookup_windowed(spark, data_dir))


def test_fan_out_writes_console_and_flushes_of_five(spark, tmp_path):
    folder = tmp_path / "flushes"
    folder.mkdir()
    target = str(folder)

    def record(records, context):
        # Each flush is written to its own file so the test can count them.
        name = f"{context['batch_id']}-{context['partition_id']}-{context['flush_no']}.txt"
        with open(os.path.join(target, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(str(r) for r in records))

    src = tmp_path / "clock"
    spark.createDataFrame([(f"2024-03-01 00:00:{i:02d}",) for i in range(12)], "value string") \
        .coalesce(1).write.parquet(str(src))
    stream = spark.readStream.schema("value string").parquet(str(src))
    _run(jobs.fan_out_stream(stream, record, str(tmp_path / "ck"), 5, trigger=ONCE))
    sizes = sorted(len(open(os.path.join(target, f)).read().splitlines()) for f in os.listdir(target))
    assert sizes == [2, 5, 5]


def test_periodic_snapshot_stream_emits_whole_snapshot(spark, tmp_path):
    import time

    data_dir = os.path.join(data_root(), "sf0.001")
    q = jobs.periodic_snapshot_stream(spark, os.path.join(data_dir, "station_config.parquet"),
                                      str(tmp_path / "out"), str(tmp_path / "ck"), every_seconds=1)
    deadline = time.time() + 60
    while time.time() < deadline and len(q.recentProgress) < 2:
        time.sleep(0.5)
    q.stop()
    out = spark.read.parquet(str(tmp_path / "out"))
    per_tick = {r.batch: r["count"] for r in out.groupBy("batch").count().collect()}
    assert per_tick and set(per_tick.values()) == {stations.config_current(spark, data_dir).count()}


def test_account_validation_stream_routes_every_message_once(spark, tmp_path):
    from lathe.plans import accounts

    data_dir = os.path.join(data_root(), "odd")
    lines = spark.read.parquet(os.path.join(data_dir, "account_lines.parquet"))
    staged = stage_in_arrival_order(lines, "received_ts", str(tmp_path / "lines"), 86400 * 7)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for _ in range(2):  # the second run restarts from the checkpoint
        _run(jobs.account_validation_stream(read_replay(spark, staged, lines.schema), out, ck, ONCE))
    valid = spark.read.parquet(os.path.join(out, "valid")).drop("batch")
    dead = spark.read.parquet(os.path.join(out, "dead_letter")).drop("batch")
    assert rows_of_spark(valid) == rows_of_spark(accounts.account_json_validation(spark, data_dir))
    assert rows_of_spark(dead) == rows_of_spark(accounts.account_dead_letter(spark, data_dir))
    assert valid.count() + dead.count() == lines.count()


def test_count_or_timeout_stream_survives_restart(spark, tmp_path):
    from pyspark.sql import functions as F

    from lathe.plans import batches
    from lathe.streaming.processors import ROCKSDB_PROVIDER, count_or_timeout_stream

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    data_dir = os.path.join(data_root(), "sf0.001")
    facts = spark.read.parquet(os.path.join(data_dir, "lookup_facts.parquet")).select(
        "fact_id", "number", "code", "detail", "batch_key", "arrival_ts")
    # Made-up end-of-input row of a key that does not exist, far in the future.
    end = spark.createDataFrame([("end", None, None, None, -1, datetime(2100, 1, 1))], facts.schema)
    rows = facts.unionByName(end)
    middle = facts.selectExpr("percentile_approx(unix_micros(arrival_ts), 0.5) AS m").first().m
    first = rows.where(F.unix_micros("arrival_ts") < middle)
    second = rows.where(F.unix_micros("arrival_ts") >= middle)
    folder = str(tmp_path / "facts")
    ck = str(tmp_path / "ck")

    def run():
        stream = read_replay(spark, folder, facts.schema)
        out = count_or_timeout_stream(stream, "batch_key", "arrival_ts", ["fact_id"], 100, 10)
        _run(out.writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", ck).trigger(availableNow=True).start())

    stage_in_arrival_order(first, "arrival_ts", folder, 86400 * 3)
    run()   # first half, then the query stops
    later = str(tmp_path / "later")
    stage_in_arrival_order(second, "arrival_ts", later, 86400 * 3)
    # New input arrives: move the second half's files in, newer than the first.
    for i, (_, slice_dir, name) in enumerate(sorted(
            (int(d.split("=", 1)[1]), d, n) for d in os.listdir(later) if d.startswith("slice=")
            for n in os.listdir(os.path.join(later, d)) if n.endswith(".parquet"))):
        os.makedirs(os.path.join(folder, slice_dir), exist_ok=True)
        target = os.path.join(folder, slice_dir, "late-" + name)
        os.replace(os.path.join(later, slice_dir, name), target)
        os.utime(target, (2_000_000_000 + i, 2_000_000_000 + i))
    run()   # restart from the checkpoint with the rest of the input
    got = (spark.read.parquet(str(tmp_path / "out")).where(F.col("batch_key") >= 0)
           .groupBy("batch_key", "batch_no", "flush_ts")
           .agg(F.sort_array(F.collect_list("fact_id")).alias("ids")))
    want = batches.count_or_timeout_batches(spark, data_dir).select(
        "batch_key", "batch_no", "flush_ts", F.sort_array("fact_ids").alias("ids"))
    g, w = set(rows_of_spark(got)), set(rows_of_spark(want))
    assert g == w


def test_validated_relay_stream_routes_each_record_once(spark, tmp_path):
    data_dir = os.path.join(data_root(), "odd")
    topic = spark.read.parquet(os.path.join(data_dir, "defect_topic.parquet"))
    staged = stage_in_arrival_order(topic, "kafka_ts", str(tmp_path / "topic"), 86400 * 7)
    out = str(tmp_path / "out")
    _run(jobs.validated_relay_stream(read_replay(spark, staged, topic.schema),
                                     jobs.parquet_writer(out), str(tmp_path / "ck"), ONCE))
    got = []
    for target in ("clean", "dead_letter"):
        rows = spark.read.parquet(os.path.join(out, target)).drop("batch")
        got += [(target, k, v) for k, v in rows_of_spark(rows)]
    want = rows_of_spark(defects.validated_defect_relay(spark, data_dir))
    assert sorted(got, key=repr) == want


def test_windowed_interval_join_stream_equals_batch(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    ticks = spark.read.parquet(os.path.join(data_dir, "station_ticks.parquet"))
    staged = stage_in_arrival_order(ticks, "arrival_ts", str(tmp_path / "ticks"), 86400 * 7)
    _run(jobs.windowed_interval_join_stream(read_replay(spark, staged, ticks.schema), "wpairs",
                                            str(tmp_path / "ck"), ONCE, delay="365 days",
                                            fmt="memory"))
    got = spark.sql("SELECT * FROM wpairs")
    assert rows_of_spark(got) == rows_of_spark(stations.windowed_interval_join(spark, data_dir))


def test_defect_id_filter_stream_equals_batch(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    topic = spark.read.parquet(os.path.join(data_dir, "defect_topic.parquet"))
    staged = stage_in_arrival_order(topic, "kafka_ts", str(tmp_path / "topic"), 86400 * 7)
    _run(jobs.defect_id_filter_stream(read_replay(spark, staged, topic.schema), "ids",
                                      str(tmp_path / "ck"), trigger=ONCE, fmt="memory"))
    got = spark.sql("SELECT * FROM ids")
    assert rows_of_spark(got) == rows_of_spark(defects.defect_id_filter(spark, data_dir))


def test_insert_select_stream_appends_named_columns(spark, tmp_path):
    from pyspark.sql import functions as F

    data_dir = os.path.join(data_root(), "sf0.001")
    codes = spark.read.parquet(os.path.join(data_dir, "defect_codes.parquet"))
    generated = codes.select(F.col("defect_id").alias("id"), F.col("defect_code").alias("name"),
                             F.col("update_time").cast("timestamp_ntz").alias("eventTime"))
    src = str(tmp_path / "generated")
    generated.write.parquet(src)
    stream = spark.readStream.schema(generated.schema).parquet(src)
    table = "generated_inserts_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    try:
        for _ in range(2):  # a restart appends nothing twice
            _run(jobs.insert_select_stream(stream, table, ["id", "name", "eventTime"],
                                           str(tmp_path / "ck"), ONCE))
        got = spark.table(table)
        assert got.columns == ["id", "name", "eventTime"]
        assert rows_of_spark(got) == rows_of_spark(generated)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _ticks_with_end_marker(spark, data_dir):
    ticks = spark.read.parquet(os.path.join(data_dir, "station_ticks.parquet"))
    # Made-up reading far in the future: moves the watermark past every window.
    end = spark.createDataFrame([("end", -1, 1, datetime(2100, 1, 1), datetime(2100, 1, 1))],
                                ticks.schema)
    return ticks, ticks.unionByName(end)


def test_window_labels_stream_with_wide_watermark_equals_batch(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    ticks, with_end = _ticks_with_end_marker(spark, data_dir)
    staged = stage_in_arrival_order(with_end, "arrival_ts", str(tmp_path / "ticks"), 86400 * 7)
    _run(jobs.keyed_window_labels_stream(read_replay(spark, staged, ticks.schema), "labels_out",
                                         str(tmp_path / "ck"), ONCE, delay="3650 days",
                                         fmt="memory"))
    got = spark.sql("SELECT * FROM labels_out WHERE station_key >= 0")
    assert rows_of_spark(got) == rows_of_spark(stations.keyed_window_labels(spark, data_dir))


def test_global_release_stream_with_wide_watermark_equals_batch(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    ticks, with_end = _ticks_with_end_marker(spark, data_dir)
    staged = stage_in_arrival_order(with_end, "arrival_ts", str(tmp_path / "ticks"), 86400 * 7)
    _run(jobs.global_window_release_stream(read_replay(spark, staged, ticks.schema), "rel_out",
                                           str(tmp_path / "ck"), ONCE, delay="3650 days",
                                           salts=8, fmt="memory"))
    got = spark.sql("SELECT * FROM rel_out WHERE station_key >= 0")
    assert rows_of_spark(got) == rows_of_spark(stations.global_window_release(spark, data_dir))


def test_lookup_inner_dedup_stream_equals_batch(spark, tmp_path):
    from lathe.plans import lookups
    from lathe.streaming.processors import ROCKSDB_PROVIDER

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    data_dir = os.path.join(data_root(), "sf0.001")
    facts = spark.read.parquet(os.path.join(data_dir, "lookup_facts.parquet")).select(
        *lookups.FACT_COLUMNS)
    # Made-up end-of-input row of a key that does not exist, far in the future.
    end = spark.createDataFrame([("end", None, None, None, -1, datetime(2100, 1, 1))], facts.schema)
    staged = stage_in_arrival_order(facts.unionByName(end), "arrival_ts", str(tmp_path / "facts"),
                                    86400 * 3)
    out = str(tmp_path / "out")
    _run(jobs.lookup_inner_dedup_stream(spark, read_replay(spark, staged, facts.schema),
                                        os.path.join(data_dir, "defect_codes.parquet"), out,
                                        str(tmp_path / "ck"), ONCE))
    got = spark.read.parquet(out).drop("batch").where("batch_key >= 0")
    assert rows_of_spark(got) == rows_of_spark(lookups.lookup_inner_dedup(spark, data_dir))


def test_stream_table_reads_one_table_of_a_folder(spark, tmp_path):
    from lathe.streaming.replay import stream_table

    data_dir = os.path.join(data_root(), "sf0.001")
    stream = stream_table(spark, data_dir, "station_config")
    q = (stream.writeStream.format("memory").queryName("config_rows")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    _run(q)
    want = spark.read.parquet(os.path.join(data_dir, "station_config.parquet"))
    assert rows_of_spark(spark.sql("SELECT * FROM config_rows")) == rows_of_spark(want)


def test_streamed_batches_go_on_where_a_key_left_off(spark, tmp_path):
    from lathe.plans import batches

    # Made-up facts of one key in two slices of time. The last ones share their task with
    # the row without a key that ends the input.
    rows = [(f"f{day}-{i}", None, "c", "d", 7, datetime(2024, month, day, 0, 0, i))
            for month, day in ((3, 1), (4, 2)) for i in range(5)]
    spark.createDataFrame(rows, "fact_id string, number int, code string, detail string, "
                                "batch_key long, arrival_ts timestamp") \
        .write.parquet(str(tmp_path / "lookup_facts.parquet"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = rows_of_spark(batches.streamed_batches(spark, str(tmp_path)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r[1] for r in got] == [1, 2]
    assert got == rows_of_spark(batches.count_or_timeout_batches(spark, str(tmp_path)))


def test_a_busy_key_has_one_timer():
    from types import SimpleNamespace

    from lathe.operators.batching import Batcher
    from lathe.streaming.processors import CountOrTimeoutProcessor

    timers = []
    processor = CountOrTimeoutProcessor("key", "at", ["at"], None, 100, 10, 100, [])
    processor.handle = SimpleNamespace(listTimers=lambda: iter(timers), registerTimer=timers.append)
    processor.state = SimpleNamespace(update=lambda value: None)
    machine = Batcher(100, 10_000_000, 100_000, False, 0)
    for i in range(50):
        machine.add((i,), i * 1000)
    processor._save(machine)
    assert timers == [10_000]
