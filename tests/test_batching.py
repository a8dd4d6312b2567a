"""Count-or-timeout batching against a direct, sequential simulation of the rule."""

from __future__ import annotations

import heapq
import os
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lathe.operators.batching import collect_batches, count_or_timeout
from lathe.plans import batches
from tests.conftest import data_root, rows_of_spark

T0 = datetime(2024, 3, 1, 0, 0, 0)


def simulate(rows, max_rows, timeout_us, tolerance_us=100_000, dedup=False, in_order=False):
    """rows: list of (key, arrival_us, id, payload) already in (arrival, id) order per key.
    Returns {(key, batch_no): (flush_us, [payload, ...])}."""
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    out = {}
    for key, krows in by_key.items():
        if not in_order:
            krows.sort(key=lambda r: (r[1], r[2]))
        last_flush = krows[0][1]
        buf: list | dict = {} if dedup else []
        timers: list = []
        no = 0

        def flush(at):
            nonlocal buf, no
            items = list(buf.values()) if dedup else list(buf)
            if items:
                no += 1
                out[(key, no)] = (at, items)
            buf = {} if dedup else []

        def fire(limit):
            nonlocal last_flush
            while timers and (limit is None or timers[0] <= limit):
                d = heapq.heappop(timers)
                while timers and timers[0] == d:
                    heapq.heappop(timers)
                if d - last_flush >= timeout_us - tolerance_us:
                    flush(d)
                    last_flush = d

        for _, a, rid, payload in krows:
            fire(a)
            heapq.heappush(timers, a + timeout_us)
            if dedup:
                buf[rid] = payload
            else:
                buf.append(payload)
            if len(buf) >= max_rows:
                flush(a)
                last_flush = a
        fire(None)
    return out


def _frame(spark, arrivals, key=1):
    rows = [(key, ident, T0 + timedelta(seconds=sec)) for ident, sec in arrivals]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["key", "id", "arrival"]))


def _flushes(spark, arrivals, dedup=False):
    df = _frame(spark, arrivals)
    assigned = count_or_timeout(df, "key", "arrival", order=["id"], max_rows=3,
                                timeout_seconds=10, dedup_id="id" if dedup else None)
    got = collect_batches(assigned, "key", ["id", "arrival"], "rows").orderBy("batch_no").collect()
    return [((r.flush_ts - T0).total_seconds(),
             [(x.id, (x.arrival - T0).total_seconds()) for x in r.rows]) for r in got]


def test_timer_left_by_size_flush_fires_early(spark):
    # Arrivals 0, 1, 2, 8, 25 with N = 3, T = 10 s.
    got = _flushes(spark, [("a", 0), ("b", 1), ("c", 2), ("d", 8), ("e", 25)])
    assert got == [(2.0, [("a", 0), ("b", 1), ("c", 2)]), (12.0, [("d", 8)]), (35.0, [("e", 25)])]


def test_timeout_only(spark):
    got = _flushes(spark, [("a", 0), ("b", 4), ("c", 13)])
    assert got == [(10.0, [("a", 0), ("b", 4)]), (23.0, [("c", 13)])]


def test_dedup_replaces_and_counts_distinct(spark):
    got = _flushes(spark, [("a", 0), ("a", 1), ("b", 2), ("c", 3), ("a", 4)], dedup=True)
    assert got == [(3.0, [("a", 1), ("b", 2), ("c", 3)]), (13.0, [("a", 4)])]


def test_exact_gap_of_timeout_splits_cleanly(spark):
    arrivals = [("a", 0), ("b", 10), ("c", 20), ("d", 20.05), ("e", 30.05)]
    got = _flushes(spark, arrivals)
    rows = [(1, round(sec * 1e6), i, (i, sec)) for i, sec in arrivals]
    want = simulate(rows, 3, 10_000_000)
    assert got == [(want[k][0] / 1e6, want[k][1]) for k in sorted(want)]


def _facts_rows(pdf):
    us = pdf["arrival_ts"].values.astype("datetime64[us]").astype("int64")
    return [(k, int(a), f, f) for k, a, f in zip(pdf["batch_key"], us, pdf["fact_id"])]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("dedup", [False, True])
def test_facts_match_simulation(spark, scale, dedup):
    data_dir = os.path.join(data_root(), scale)
    facts = spark.read.parquet(os.path.join(data_dir, "lookup_facts.parquet"))
    pdf = facts.select("batch_key", "arrival_ts", "fact_id").toPandas()
    want = simulate(_facts_rows(pdf), 100, 10_000_000, dedup=dedup)
    if dedup:
        got_df = batches.dedup_batches(spark, data_dir)
        got: dict = {}
        for r in got_df.collect():
            got.setdefault((r.batch_key, r.batch_no), set()).add(r.fact_id)
        assert got == {k: set(v[1]) for k, v in want.items()}
    else:
        got_df = batches.count_or_timeout_batches(spark, data_dir)
        got = {(r.batch_key, r.batch_no): (r.flush_ts, r.n_rows, list(r.fact_ids))
               for r in got_df.collect()}
        assert set(got) == set(want)
        for k, (flush_us, items) in want.items():
            ts, n, ids = got[k]
            assert n == len(items) == len(ids)
            assert int((pd.Timestamp(ts) - pd.Timestamp("1970-01-01")).value // 1000) == flush_us
            # Rows equal in arrival and id may come in either order.
            assert sorted(ids) == sorted(items)


def test_every_row_in_exactly_one_batch(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    rows = batches.keyed_batch_rows(spark, data_dir)
    total = rows.selectExpr("sum(size(rows)) AS n").first().n
    assert total == spark.read.parquet(os.path.join(data_dir, "lookup_facts.parquet")).count()
    assert rows.selectExpr("max(size(rows)) AS m").first().m <= 100


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inner_lookup_of_dedup_batches(spark, scale):
    from lathe.plans import lookups

    data_dir = os.path.join(data_root(), scale)
    got = sorted(tuple(r) for r in lookups.lookup_inner_dedup(spark, data_dir).collect())
    rows = batches.dedup_batches(spark, data_dir).toPandas()
    codes = spark.read.parquet(os.path.join(data_dir, "defect_codes.parquet")).toPandas()
    codes = codes.sort_values(["update_time", "defect_desc"], na_position="first", kind="stable")
    latest = codes.drop_duplicates("defect_id", keep="last").set_index("defect_id")["defect_desc"]
    rows = rows[rows["number"].notna() & rows["number"].isin(latest.index)]
    want = sorted((r.batch_key, r.batch_no, r.fact_id, int(r.number), r.code,
                   latest[int(r.number)], r.arrival_ts.to_pydatetime())
                  for r in rows.itertuples())
    norm = [(a, b, c, d, e, f, g.replace(tzinfo=None) if g is not None else g)
            for a, b, c, d, e, f, g in got]
    assert norm == want


@settings(max_examples=12, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 400), st.sampled_from("abcdef")),
                min_size=1, max_size=60),
       st.integers(2, 5), st.integers(1, 4), st.booleans())
def test_random_arrivals_match_simulation(spark, arrivals, max_rows, parts, dedup):
    # Arrivals are tenths of a second, so gaps both below and above the 10 s
    # timeout (and exactly at it) occur.
    rows = [(k, T0 + timedelta(milliseconds=100 * t), ident) for k, t, ident in arrivals]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["key", "arrival", "id"])).repartition(parts)
    assigned = count_or_timeout(df, "key", "arrival", order=["id"], max_rows=max_rows,
                                timeout_seconds=10, dedup_id="id" if dedup else None)
    got: dict = {}
    for r in assigned.collect():
        got.setdefault((r.key, r.batch_no), [r.flush_ts, []])[1].append((r.id, r.arrival))
    micro = timedelta(microseconds=1)
    sim_rows = [(k, (a - T0) // micro, i, (i, a)) for k, a, i in rows]
    want = simulate(sim_rows, max_rows, 10_000_000, dedup=dedup)
    assert set(got) == set(want)
    for k, (flush_us, items) in want.items():
        ts, have = got[k]
        assert (ts - T0) // micro == flush_us
        assert sorted(have) == sorted(items)


@pytest.mark.parametrize("dedup", [False, True])
def test_a_key_without_pauses_is_cut_into_blocks(spark, dedup):
    """Two hours of one key in more than a hundred blocks, ids repeating, beside a quiet key."""
    rng, at, rows = random.Random(4), 0, []
    for i in range(15_000):
        at += rng.choice([0, 1000, 200_000, 900_000, 999_999])
        rows.append((1, at, f"{i:05d}" if not dedup else f"{i % 7}", i))
        if i % 3000 == 0:
            rows.append((2, at, "quiet", i))
    df = spark.createDataFrame([(k, r, p, T0 + timedelta(microseconds=a)) for k, a, r, p in rows],
                               "key int, id string, payload int, arrival timestamp")
    got = count_or_timeout(df, "key", "arrival", order=["payload"], max_rows=5, timeout_seconds=1,
                           dedup_id="id" if dedup else None)
    batches_of = {(r.key, r.batch_no): (r.flush_ts - T0, list(r.rows)) for r in collect_batches(got, "key", "payload", "rows").collect()}
    want = simulate(rows, 5, 1_000_000, dedup=dedup, in_order=True)
    assert {k: (v[0] // timedelta(microseconds=1), v[1]) for k, v in batches_of.items()} == want


def test_the_continuous_job_leaves_nothing_in_its_buffers(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    got = batches.streamed_batches(spark, data_dir, 5 * 86400)
    assert rows_of_spark(got) == rows_of_spark(batches.count_or_timeout_batches(spark, data_dir))
