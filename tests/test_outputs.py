"""Jobs whose product is a side effect: every record is handed over exactly once."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lathe.operators.asof import periodic_snapshots
from lathe.plans import outputs
from lathe.sinks.records import LOG_PREFIX
from lathe.tables import load
from tests.conftest import data_root


@pytest.fixture(params=["odd", "sf0.001"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def total(df, column: str) -> int:
    return df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]


def test_lists_hold_every_message_once(spark, data_dir):
    lines = load(spark, data_dir, "account_lines")
    assert total(outputs.batched_output(spark, data_dir), "n_rows") == lines.count()
    flushes = outputs.batched_stream_sink(spark, data_dir)
    assert total(flushes, "n_rows") == lines.where("value IS NOT NULL").count()
    assert flushes.where("n_rows > 100").isEmpty()


def test_every_fact_reaches_callback_and_log(spark, data_dir):
    facts = load(spark, data_dir, "lookup_facts")
    assert total(outputs.row_sink(spark, data_dir), "n_calls") == facts.count()
    lines = [r.line for r in outputs.log_sink(spark, data_dir).collect()]
    assert all(line.startswith(LOG_PREFIX) for line in lines)
    logged = [json.loads(line.removeprefix(LOG_PREFIX)) for line in lines]
    assert sorted(((r["fact_id"], r["number"]) for r in logged), key=repr) == sorted(
        map(tuple, facts.select("fact_id", "number").collect()), key=repr)


def test_console_and_fan_out_get_every_reading(spark, data_dir):
    ticks = load(spark, data_dir, "station_ticks")
    texts = [json.loads(r.text)["tag"] for r in outputs.console_sink(spark, data_dir).collect()]
    assert sorted(texts, key=repr) == sorted((r.tag for r in ticks.select("tag").collect()), key=repr)
    fed = outputs.stream_fan_out(spark, data_dir)
    known = ticks.where("arrival_ts IS NOT NULL").count()
    assert total(fed.where("sink = 'console'"), "n_rows") == ticks.count()
    assert total(fed.where("sink = 'batched'"), "n_rows") == known


def test_bulks_hold_every_valid_account(spark, data_dir):
    from lathe.plans.accounts import account_json_validation

    bulks = outputs.bulk_index_requests(spark, data_dir)
    assert total(bulks, "n_actions") == account_json_validation(spark, data_dir).count()
    assert bulks.where("n_actions > 50 OR attempts <> 1 OR status <> 200").isEmpty()


UPDATES = "station int, config string, version bigint, at timestamp"


def test_snapshots_hold_every_station_at_every_tick(spark):
    start = datetime(2024, 3, 1)
    # Made-up updates: a first one on a tick, a resent version, an older one, a null
    # configuration, and pauses of more than a day.
    updates = [(1, "a", 1, 0), (1, "a", 1, 50), (1, "b", 3, 61), (1, "old", 2, 90_000),
               (2, None, 1, 40), (2, "c", 2, 100_001), (3, "d", 1, 170_001)]
    rows = [(k, c, v, start + timedelta(seconds=s)) for k, c, v, s in updates]
    got = periodic_snapshots(spark.createDataFrame(rows, UPDATES), "station", "version", "config", "at")
    want = []
    for tick in range(0, 170_021, 20):
        known = {}
        for k, c, v, s in updates:
            if s < tick and v > known.get(k, (0, None))[0]:
                known[k] = (v, c)
        want += [(tick, k, c, v) for k, (v, c) in known.items()]
    assert sorted(((int((r.tick_ts - start).total_seconds()), r.station, r.config, r.version)
                   for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_snapshots_of_few_stations_are_spread_over_tasks(spark):
    rows = [(k, "a", 1, datetime(year, 1, 1)) for k in (1, 2) for year in (2020, 2024)]
    got = periodic_snapshots(spark.createDataFrame(rows, UPDATES), "station", "version", "config", "at")
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2 * 1461 * 4320
    assert max(sizes) < sum(sizes) / 2
