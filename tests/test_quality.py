"""Runs without a pause, rankings with cumulative shares, and control charts on small rows."""

from datetime import datetime, timedelta, timezone

import pytest

from lathe.operators.quality import hourly_control_chart, ranked_shares
from lathe.operators.sessions import unbroken_runs
from lathe.operators.tree import tree_totals

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def simple_runs(rows, pause):
    runs = []
    for key, at in sorted(r for r in rows if r[1] is not None):
        if runs and runs[-1][0] == key and at - runs[-1][2] <= pause:
            runs[-1][2:] = [at, runs[-1][3] + 1]
        else:
            runs.append([key, at, at, 1])
    return runs


@pytest.mark.parametrize("pause", [10, 1800, 7200])
def test_runs_cross_hours_and_end_after_longer_pauses(spark, pause):
    step = timedelta(seconds=pause)
    rows = [(1, START + i * step) for i in range(int(3 * 3600 / pause) + 3)]      # one run over hours
    rows += [(2, START + i * (step + timedelta(microseconds=1))) for i in range(50)]  # no two together
    rows += [(3, START + timedelta(minutes=59, seconds=55)), (3, START + timedelta(hours=1, seconds=5)),
             (3, START), (3, START), (3, None)]
    found = unbroken_runs(spark.createDataFrame(rows, "k int, t timestamp").repartition(5), "k", "t", pause)
    got = found.selectExpr("k", "unix_micros(run_start)", "unix_micros(run_end)", "n_rows").collect()
    micros = lambda t: (t - START) // timedelta(microseconds=1) + int(START.timestamp()) * 1_000_000
    want = [(k, micros(a), micros(b), n) for k, a, b, n in simple_runs(rows, step)]
    assert sorted(tuple(r) for r in got) == want


def test_shares_rise_to_one_and_ties_go_by_item(spark):
    rows = [("a", 2, 3), ("a", 1, 1), ("a", 1, 2), ("a", 9, 4), ("b", 5, 7)]
    got = ranked_shares(spark.createDataFrame(rows, "g string, i int, n int"), "g", "i", "n").collect()
    assert sorted(map(tuple, got)) == [("a", 1, 3, 2, 0.7), ("a", 2, 3, 3, 1.0), ("a", 9, 4, 1, 0.4), ("b", 5, 7, 1, 1.0)]


def test_chart_shows_empty_hours_and_flags_peaks(spark):
    def at(hour, n, group):
        return [(group, START + timedelta(hours=hour, seconds=i)) for i in range(n)]
    rows = at(0, 1, "a") + at(1, 1, "a") + at(5, 16, "a") + at(3, 1, "b")
    chart = hourly_control_chart(spark.createDataFrame(rows, "g string, t timestamp"), "g", "t")
    got = {(r.g, r.hour): (r.n_records, r.out_of_control) for r in chart.selectExpr("*", "hour(window_start) hour").collect()}
    assert got == {("a", 0): (1, False), ("a", 1): (1, False), ("a", 3): (0, False), ("a", 5): (16, True),
                   ("b", 0): (0, False), ("b", 1): (0, False), ("b", 3): (1, False), ("b", 5): (0, False)}


def test_no_rows_give_no_results(spark):
    none = spark.createDataFrame([], "g string, i int, n int, t timestamp")
    assert unbroken_runs(none, "g", "t", 10).count() == 0
    assert ranked_shares(none, "g", "i", "n").count() == 0
    assert hourly_control_chart(none, "g", "t").count() == 0


def test_tree_totals_count_each_node_once_even_in_loops(spark):
    parents = spark.createDataFrame([(2, 1), (3, 2), (4, 3), (5, 4), (10, 11), (11, 12), (12, 10), (13, 10), (20, 20), (30, None)],
                                    "id int, up int")
    amounts = spark.createDataFrame([(2, 1), (5, 2), (5, 2), (10, 10), (12, 20), (13, 5), (20, 7), (99, 3)], "id int, n int")
    got = {r.id: (r.up, r.own, r.total) for r in tree_totals(parents, amounts, "id", "up", "n").collect()}
    assert got == {1: (None, 0, 5), 2: (1, 1, 5), 3: (2, 0, 4), 4: (3, 0, 4), 5: (4, 4, 4),
                   10: (11, 10, 35), 11: (12, 0, 35), 12: (10, 20, 35), 13: (10, 5, 5),
                   20: (20, 7, 7), 30: (None, 0, 0), 99: (None, 3, 3)}
