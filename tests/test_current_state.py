"""Jobs that keep state over a stream: the current defect table, exact late counts."""

from __future__ import annotations

import json
import os
import sqlite3
from datetime import datetime, timedelta, timezone
from functools import partial

from lathe.operators import cdc
from lathe.plans import defects, stations
from lathe.sinks.tables import DatabaseTable
from lathe.streaming.current import defect_table_stream, unusable_changes_stream
from lathe.streaming.late import counted_windows_stream
from lathe.streaming.replay import read_replay, stage_in_arrival_order
from tests.conftest import data_root, rows_of_spark

ONCE = {"availableNow": True}
COLUMNS = [*cdc.AFTER_NAMES, "op_ts"]


def _run(query):
    query.awaitTermination(180)
    assert query.exception() is None
    query.stop()


def _store(path):
    with sqlite3.connect(path) as db:
        db.execute(f"CREATE TABLE IF NOT EXISTS current_defects ({', '.join(COLUMNS)})")
    return DatabaseTable(partial(sqlite3.connect, path, timeout=60), "current_defects", cdc.ROW_NAME, COLUMNS)


def test_late_and_repeated_changes_undo_nothing_after_a_restart(spark, tmp_path):
    """Made-up changes in three landings, the job stopped between them."""
    start = datetime(2024, 3, 5, tzinfo=timezone.utc)

    def record(offset, minute, kind, unit, quantity=1, **other):
        row = {"SERIAL_NUMBER": unit, "DEFECT_ID": "7", "DEFECT_QTY": quantity} | other
        text = {"op_type": kind, "op_ts": f"2024-03-05 00:{minute:02d}:00.000000", "before" if kind == "D" else "after": row}
        return 0, offset, start + timedelta(hours=offset), None, json.dumps(text)

    landings = [
        [record(0, 1, "I", "a"), record(1, 5, "U", "a", 9), record(2, 2, "I", "b"), record(3, 9, "D", "c"), record(4, 1, "x", "e")],
        [record(5, 3, "U", "a", 2), record(6, 8, "D", "b"), record(7, 4, "I", "c"), record(1, 5, "U", "a", 9),
         record(8, 4, "I", "d", DEFECT_ID=None), (0, 9, start, None, '{"op_type": "I"')],
        [record(10, 7, "I", "b"), record(11, 10, "I", "c", 3), record(12, 1, "D", "never seen")],
    ]
    schema = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string"
    source, database = str(tmp_path / "topic"), str(tmp_path / "store.db")
    for rows in landings:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):
            stream = spark.readStream.schema(schema).parquet(source)
            _run(defect_table_stream(stream, _store(database), str(tmp_path / "ck"), ONCE))
            _run(unusable_changes_stream(stream, str(tmp_path / "bad"), str(tmp_path / "ck"), ONCE))
    with sqlite3.connect(database) as db:
        found = db.execute("SELECT SERIAL_NUMBER, DEFECT_QTY, op_ts FROM current_defects ORDER BY 1").fetchall()
    assert found == [("a", 9, "2024-03-05 00:05:00.000000"), ("c", 3, "2024-03-05 00:10:00.000000")]
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert sorted(r.kafka_offset for r in bad.collect()) == [8, 9]


def test_stored_table_equals_the_batch_job(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    topic = spark.read.parquet(os.path.join(folder, "defect_topic.parquet"))
    staged = stage_in_arrival_order(topic, "kafka_ts", str(tmp_path / "topic"), 86400 * 8)
    database = str(tmp_path / "store.db")
    _run(defect_table_stream(read_replay(spark, staged, topic.schema), _store(database), str(tmp_path / "ck"), ONCE))
    want = defects.defect_table_current(spark, folder).collect()
    with sqlite3.connect(database) as db:
        found = db.execute(f"SELECT {', '.join(COLUMNS)} FROM current_defects").fetchall()
    text = [tuple(r[c].strftime("%Y-%m-%d %H:%M:%S.%f") if c == "op_ts" else r[c] for c in COLUMNS) for r in want]
    assert sorted(found, key=repr) == sorted(text, key=repr)


def test_late_counts_are_exact_and_survive_restarts(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    readings = spark.read.parquet(os.path.join(folder, "station_deliveries.parquet"))
    some = readings.where("delivery_ts < '2024-03-05'")
    out, source = str(tmp_path / "out"), str(tmp_path / "in")
    staged = stage_in_arrival_order(some, "delivery_ts", source, 1)
    for stop_after in (3, 100):
        query = counted_windows_stream(read_replay(spark, staged, readings.schema), out, str(tmp_path / "ck"),
                                       {"processingTime": "0 seconds"} if stop_after < 100 else ONCE)
        if stop_after < 100:
            while (query.lastProgress or {"batchId": -1})["batchId"] < stop_after:
                query.awaitTermination(1)
            query.stop()
        else:
            _run(query)
    counts = spark.read.parquet(os.path.join(out, "late")).select("delivery_ts", "n_rows", "n_late")
    want = stations.late_drop_counts(spark, folder).where("delivery_ts < '2024-03-05'")
    assert rows_of_spark(counts) == rows_of_spark(want)
    assert counts.agg({"n_late": "max"}).first()[0] > 10
    last = max(os.listdir(os.path.join(out, "open")), key=lambda name: int(name.split("=")[1]))
    kept = sum(df.agg({"n_rows": "sum"}).first()[0] or 0 for df in (
        spark.read.parquet(os.path.join(out, "windows")), spark.read.parquet(os.path.join(out, "open", last))))
    assert kept == counts.selectExpr("sum(n_rows - n_late)").first()[0]


def test_open_periods_of_the_history_are_the_current_rows(spark):
    folder = os.path.join(data_root(), "sf0.001")
    history = defects.defect_history(spark, folder).where("valid_to is null").drop("valid_to")
    current = defects.defect_table_current(spark, folder).withColumnRenamed("op_ts", "valid_from")
    got, want = (sorted(map(str, d.select(sorted(d.columns)).collect())) for d in (history, current))
    assert got == want and got
