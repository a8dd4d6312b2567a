"""The command-line entry point with per-environment settings."""

from __future__ import annotations

import os

from lathe.__main__ import main, read_properties, settings_from
from tests.conftest import data_root, rows_of_spark


def test_settings_file_and_overrides(tmp_path):
    props = tmp_path / "test.properties"
    # Made-up settings for the test.
    props.write_text("# test environment\nkafka.brokers = b1:9092\nspark.sql.shuffle.partitions=4\n")
    assert read_properties(str(props)) == {"kafka.brokers": "b1:9092",
                                           "spark.sql.shuffle.partitions": "4"}

    class Args:
        settings = str(props)
        conf = ["kafka.brokers=b2:9092", "defect.id=7"]

    assert settings_from(Args) == {"kafka.brokers": "b2:9092", "spark.sql.shuffle.partitions": "4",
                                   "defect.id": "7"}


def test_run_writes_the_job_result(spark, tmp_path):
    from lathe.plans import stations

    data_dir = os.path.join(data_root(), "sf0.001")
    props = tmp_path / "dev.properties"
    props.write_text("spark.sql.shuffle.partitions=2\n")
    out = str(tmp_path / "out")
    assert main(["run", "config_current", "--data-dir", data_dir, "--output", out,
                 "--settings", str(props)]) == 0
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(
        stations.config_current(spark, data_dir))


def test_stream_replays_input_folder(spark, tmp_path):
    from lathe.plans import stations
    from lathe.streaming.replay import stage_in_arrival_order

    data_dir = os.path.join(data_root(), "sf0.001")
    ticks = spark.read.parquet(os.path.join(data_dir, "station_ticks.parquet"))
    staged = stage_in_arrival_order(ticks, "arrival_ts", str(tmp_path / "in"), 86400 * 7)
    out = str(tmp_path / "out")
    assert main(["stream", "stream_view_sql", "--input", staged, "--output", out,
                 "--checkpoint", str(tmp_path / "ck"), "--once"]) == 0
    got = spark.read.parquet(out).select("f0", "f1")
    assert rows_of_spark(got) == rows_of_spark(stations.stream_view_sql(spark, data_dir))


def test_generated_jobs_read_their_settings(spark, tmp_path):
    props = tmp_path / "dev.properties"
    props.write_text("generator.rows=7\ngenerator.instances=3\n")
    common = ["--settings", str(props), "--output"]
    assert main(["run", "parallel_generator", *common, str(tmp_path / "a")]) == 0
    rows = spark.read.parquet(str(tmp_path / "a")).collect()
    assert sorted((r.instance, r.seq) for r in rows) == [(i, s) for i in range(3) for s in range(7)]
    assert all(len(r.value) == 10 for r in rows)
    assert main(["run", "sequence_batched_output", *common, str(tmp_path / "b")]) == 0
    flushes = dict(map(tuple, spark.read.parquet(str(tmp_path / "b")).collect()))
    assert flushes == {1: [f"print-{i}" for i in range(1, 6)], 2: ["print-6", "print-7"]}


def test_generated_streams_resume(spark, tmp_path):
    source, costs = str(tmp_path / "in"), str(tmp_path / "costs")
    spark.sql("CREATE TABLE named_events (id INT, name STRING, eventTime TIMESTAMP_NTZ) "
              f"USING parquet LOCATION '{tmp_path / 'table'}'")
    try:
        for day in (1, 2):
            # Made-up rows that stand in for generated ones.
            spark.sql(f"""SELECT CAST(id AS INT) AS id, IF(id = 1, NULL, 'n') AS name,
                TIMESTAMP_NTZ '2024-01-0{day} 00:00:00' AS eventTime, id AS user_id, CAST(id AS INT) AS cost,
                TIMESTAMP '2024-01-0{day} 00:00:00' AS current_data_time FROM range(3)""") \
                .coalesce(1).write.mode("append").parquet(source)
            for job, out in (("datagen_insert_select", "named_events"), ("datagen_cost_stream", costs)):
                assert main(["stream", job, "--input", source, "--output", out, "--once",
                             "--checkpoint", str(tmp_path / job)]) == 0
            for got in (spark.table("named_events"), spark.read.parquet(costs)):
                assert got.count() == got.distinct().count() == 3 * day
    finally:
        spark.sql("DROP TABLE named_events")


def test_kafka_options_reach_the_writer():
    from lathe.__main__ import kafka_options
    from lathe.streaming.jobs import kafka_writer

    class Recorder:
        """Takes the place of a DataFrame and its writer."""

        def __init__(self):
            self.seen, self.write = {}, self

        def format(self, name):
            return self

        def option(self, key, value):
            return self.options(**{key: value})

        def options(self, **more):
            self.seen.update(more)
            return self

        def save(self):
            self.seen["saved"] = True

    rows = Recorder()
    options = kafka_options({"kafka.option.security.protocol": "SSL", "kafka.topic": "t"})
    kafka_writer("b:9092", {"clean": "c"}, options)("clean", rows, 0)
    assert rows.seen == {"kafka.bootstrap.servers": "b:9092", "topic": "c", "kafka.acks": "all",
                         "kafka.security.protocol": "SSL", "saved": True}


def test_current_defects_reach_a_database_named_in_the_settings(spark, tmp_path):
    import sqlite3

    from lathe.operators.cdc import AFTER_NAMES
    from lathe.plans import defects

    data_dir = os.path.join(data_root(), "sf0.001")
    address, source = str(tmp_path / "store.db"), str(tmp_path / "in")
    with sqlite3.connect(address) as db:
        db.execute(f"CREATE TABLE defects_now ({', '.join(AFTER_NAMES)}, op_ts)")
    spark.read.parquet(os.path.join(data_dir, "defect_topic.parquet")).repartition(2).write.parquet(source)
    assert main(["stream", "defect_table_current", "--input", source, "--output", str(tmp_path / "bad"),
                 "--checkpoint", str(tmp_path / "ck"), "--once", "--conf", "database.module=sqlite3",
                 "--conf", f"database.address={address}", "--conf", "database.table=defects_now"]) == 0
    with sqlite3.connect(address) as db:
        assert db.execute("SELECT count(*) FROM defects_now").fetchone()[0] == defects.defect_table_current(spark, data_dir).count()
    assert spark.read.parquet(str(tmp_path / "bad")).count() >= defects.cdc_rejected_records(spark, data_dir).count()
