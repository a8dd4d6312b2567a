"""Laws that must hold for any input, checked on generated rows."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lathe.operators.cogroup import cogroup_last, cogroup_last_flat
from lathe.operators.lookup import lookup
from lathe.operators.prefix import prior_max
from lathe.operators.validate import split_valid_rejected

FAST = settings(max_examples=8, deadline=None, derandomize=True,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-5, 5) | st.text(max_size=4),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner,
                                                                 max_size=3),
    max_leaves=6)
messages = st.one_of(
    st.none(),
    st.text(max_size=12),
    json_values.map(json.dumps),
    st.dictionaries(st.sampled_from(["uid", "name", "tags", "x"]), json_values, max_size=4)
    .map(json.dumps),
    st.tuples(st.dictionaries(st.sampled_from(["uid", "name"]), st.text(max_size=3), max_size=2)
              .map(json.dumps), st.sampled_from([" x", "}", "]", ",{}", "  "]))
    .map(lambda t: t[0] + t[1]),
)


@FAST
@given(st.lists(messages, min_size=1, max_size=25))
def test_every_message_is_valid_or_rejected_once(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    valid, rejected = split_valid_rejected(df)
    ok = [r.line_id for r in valid.collect()]
    bad = [r.line_id for r in rejected.collect()]
    assert sorted(ok + bad) == list(range(len(values)))
    accepted = set(ok)
    for i, value in enumerate(values):
        if value is None:
            assert i not in accepted
            continue
        try:
            parsed = json.loads(value)
        except ValueError:
            continue  # not strict JSON: trailing text, or lenient names
        assert (i in accepted) == isinstance(parsed, dict)


keys = st.one_of(st.none(), st.integers(1, 4))


@FAST
@given(st.lists(st.tuples(keys, st.sampled_from(["a", None])), min_size=1, max_size=20),
       st.lists(st.tuples(st.integers(1, 5), st.sampled_from(["d1", "d2", None]),
                          st.integers(0, 3)), max_size=10),
       st.integers(1, 4))
def test_left_lookup_keeps_every_fact(spark, facts, dims, parts):
    f = spark.createDataFrame(facts, "number int, detail string").repartition(parts)
    d = spark.createDataFrame([(k, v, datetime(2024, 1, 1) + timedelta(days=t)) for k, v, t in dims],
                              "defect_id int, defect_desc string, update_time timestamp")
    out = lookup(f, d, [("number", "defect_id")], {"detail": "defect_desc"})
    assert out.count() == len(facts)
    fewer = lookup(f, d.limit(max(len(dims) - 1, 0)), [("number", "defect_id")],
                   {"detail": "defect_desc"})
    assert fewer.count() == len(facts)


@FAST
@given(st.lists(st.tuples(st.integers(1, 3), st.text(max_size=2), st.integers(0, 5)), max_size=15),
       st.lists(st.tuples(st.integers(1, 4), st.integers(0, 9), st.integers(0, 5)), max_size=15))
def test_cogroup_lengths(spark, names, prices):
    names = list({(n, s): (n, v, s) for n, v, s in names}.values())
    prices = list({(n, s): (n, p, s) for n, p, s in prices}.values())
    nd = spark.createDataFrame(names, "number long, name string, seq int")
    pd_ = spark.createDataFrame(prices, "number long, price int, seq int")
    grouped = cogroup_last(nd, pd_, "number", "seq", "name", "seq", "price").collect()
    assert sum(len(r.items) for r in grouped) == len(names)
    assert {r.number for r in grouped} == {n for n, _, _ in names} | {n for n, _, _ in prices}
    assert cogroup_last_flat(nd, pd_, "number", "seq", "name", "seq", "price").count() == len(names)


@FAST
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20000), st.integers(0, 100)),
                min_size=1, max_size=30), st.integers(1, 5))
def test_prior_max_matches_direct_definition(spark, rows, parts):
    base = datetime(2024, 3, 1)
    data = [(k, base + timedelta(milliseconds=t * 250), v) for k, t, v in rows]
    df = spark.createDataFrame(data, "k int, t timestamp, v int").repartition(parts)
    got = sorted((r.k, r.t, r.v, r.prior_max) for r in prior_max(df, "t", "v", ["k"]).collect())
    want = sorted((k, t, v, max((v2 for k2, t2, v2 in data if k2 == k and t2 < t), default=None))
                  for k, t, v in data)
    assert got == want
