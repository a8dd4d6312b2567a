"""Duplicates, mixing, sharding, licences and secrets against plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lathe.llm import exact_dup, licenses, mixing, near_dup, secrets, sharding
from tests.llm.rows import SCHEMA, documents, text


def lower(t):
    return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(5).cache()


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(t, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(docs, size):
    sets = defaultdict(list)
    for d in documents():
        sets[d[0]].append(shingles(d[1], size))
    ids = sorted(i for i in sets if i is not None)
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            linked = any(100 * len(x & y) >= 80 * len(x | y) for x in sets[a] for y in sets[b] if x and y)
            if linked and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = near_dup.near_duplicates(docs, shingle_words=size).collect()
    assert Counter(r.doc_id for r in got) == Counter(d[0] for d in documents())
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    assert all(r.kept == (r.doc_id is None or group[r.doc_id] == r.doc_id) for r in got)
    assert len({group[50 + i] for i in range(1, 8)}) == 1


def test_large_nodes_keep_similar_pairs():
    """3,000 documents that meet in eight trees, and a near copy of each of the last 200
    that meets it in no other tree."""
    rng = np.random.default_rng(5)
    minima = rng.integers(0, 2 ** 32, (3000, near_dup.LANES), dtype=np.uint32)
    minima[:, :16] = minima[0, :16]
    copies = minima[-200:].copy()
    copies[:, [*range(16, 32, 2), *range(32, 36)]] += np.uint32(1)
    minima = np.concatenate([minima, copies])
    rows = pa.RecordBatch.from_pydict({"id": np.arange(len(minima)), "minima": [m.tobytes() for m in minima]})
    nodes = pa.Table.from_batches(near_dup._roots([rows])).sort_by("node").combine_chunks()
    links = {frozenset(pair) for b in near_dup._plausible(nodes.to_batches())
             for pair in zip(*(b.column(c).to_pylist() for c in "ab"), strict=True)}
    assert {frozenset((i, i + 200)) for i in range(2800, 3000)} <= links


def test_clusters_over_several_blocks_are_joined(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_dup.near_duplicates(docs, shingle_words=2).collect()}
    monkeypatch.setattr(near_dup, "BLOCK", 3)
    assert {r.doc_id: r.component_id for r in near_dup.near_duplicates(docs, shingle_words=2).collect()} == whole


def test_equal_texts_equal_brute_force(docs):
    groups = defaultdict(list)
    for d in documents():
        groups[lower(d[1])].append(d[0])
    got = exact_dup.equal_texts(docs).collect()
    assert len(got) == len(documents())
    by_sum = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_sum[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert r.kept == (r.keep_id == r.doc_id)
    kept = exact_dup.drop_equal_texts(docs)
    assert kept.columns == docs.columns
    assert Counter(lower(r.text) for r in kept.collect()) == Counter(groups.keys())


def test_filters_count_like_a_group_by(spark):
    values = [(v % 97) * 2 ** 57 // 3 for v in range(500)]
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint bigint").repartition(6)
    found = exact_dup.counting_filter(rows).mapInArrow(exact_dup._repeated, "fingerprint bigint").collect()
    assert sorted(r[0] for r in found) == sorted(v for v, n in Counter(values).items() if n > 1)


def test_mix_meets_its_targets_and_reruns_agree(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 4)
    got = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(3)).collect()
    key = lambda r: (r.doc_id is None, r.doc_id, r.size, r.taken)
    assert sorted(got, key=key) == sorted(again, key=key)
    source = {d[0]: d[3] for d in documents()}
    taken, target = Counter(), {}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 3 * r.size
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", next(d[1] or "" for d in documents() if d[0] == r.doc_id)))
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert mixing.repeat_to_mix(docs).columns == docs.columns


def test_targets_share_out_what_small_sources_cannot_give():
    targets = mixing.source_targets([1000, 10, 100], [5, 2, 1])
    assert sum(targets) == pytest.approx(1110)
    assert targets[1] == 30 and all(t <= 3 * s for t, s in zip(targets, [1000, 10, 100], strict=True))


def test_shards_are_even_and_gapless(docs):
    got = sharding.assign_shards(docs, shards=4).collect()
    sizes = Counter((d[0], len((d[1] or "").encode()) + 16, zlib.crc32((d[1] or "").encode())) for d in documents())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == sizes
    total, largest = Counter(), max(r["size"] for r in got)
    for r in got:
        total[r.shard] += r["size"]
    assert max(total.values()) - min(total.values()) <= 2 * largest
    for shard in total:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_a_large_group_of_copies_is_spread(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(
        F.col("id").cast("string")).alias("text"))
    counts = [r["count"] for r in sharding.assign_shards(rows, shards=10).groupBy("shard").count().collect()]
    assert len(counts) == 10 and max(counts) - min(counts) <= 10


def test_licences(spark):
    notice = licenses.NOTICES[4][1]
    rows = [(1, "Released under the MIT\nLicense. under the mit license, under the mit license"), (2, None),
            (3, "x\n" + notice.upper().replace(" MET", "") + ".\ny"), (4, "cc-by-nc"), (5, "acc by nc"),
            (6, "licensed under the general terms"), (7, "Licensed under the Apache License, Version 2.0.")]
    got = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (3, 1, 9, "mit")
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, 0, None, "", 0)
    assert (got[3].base_labels, got[3].labels) == ("", "bsd") and 0.8 <= got[3].score < 1
    assert (got[4].base_labels, got[5].labels, got[6].labels, got[7].labels) == ("cc-by-nc", "", "", "apache-2")


def test_licence_notices_break_across_lines_but_are_not_scattered(spark):
    rows, want = [], {}
    for i, (label, notice) in enumerate(licenses.NOTICES):
        words = notice.split()
        for width in (3, 7, 11):
            lines = [" ".join(words[a:a + width]) for a in range(0, len(words), width)]
            for before in (0, 20, 41):
                rows.append((len(rows), text(i, before) + "\n * " + "\n * ".join(lines) + ".\n" + text(i + 9, 50)))
                want[rows[-1][0]] = label
        # All of the notice's words in one line, but far from each other.
        rows.append((len(rows), " ".join(f"{w} {text(k, 9)}" for k, w in enumerate(words))))
        want[rows[-1][0]] = ""
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == want


def test_licence_join_needs_no_python(docs):
    plan = licenses.find_licenses(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan


def test_secrets(spark):
    # All credentials here are made up for the test.
    rng_hex = "0123456789abcdef" * 2
    rows = [(i, f"{text(i, 30)} password={rng_hex[i % 9:][:18]} {text(i + 1, 30)}") for i in range(60)]
    rows += [(100, f"é日 token = \"{rng_hex}\" end"), (101, "AKIA" + "A1" * 8), (102, "secret=abc"), (103, None),
             (104, f"{text(5, 20)} passphrase={rng_hex[3:21]} {text(6, 20)}")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    field = secrets.train(docs.where("doc_id < 100"))
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs, field=field).collect()}
    assert got[100] == [(3, 44, "assign"), (12, 44, "hex")]
    assert got[101] == [(0, 20, "access")] and got[102] == [] and got[103] == []
    assert [s[2] for s in got[104]] == ["field"]
    start, end, _ = got[104][0]
    assert rng_hex[3:21] in rows[-1][1][start:end]


def test_rare_secrets_are_learned_from(spark):
    # All credentials here are made up for the test.
    value = "0123456789abcdef" * 2
    rows = [(i, text(i, 40)) for i in range(4000)]
    for i in range(0, 4000, 400):
        rows[i] = (i, f"{text(i, 30)} password={value[i // 400:][:18]} {text(i + 1, 30)}")
    rows.append((4000, f"{text(5, 20)} passphrase={value[3:21]} {text(6, 20)}"))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    field = secrets.train(docs, sample_rows=320)
    found = secrets.find_secrets(docs.where("doc_id = 4000"), field=field).first().spans
    assert [s.kind for s in found] == ["field"]


def test_empty_tables(spark):
    none = empty(spark)
    for result in (near_dup.near_duplicates(none), exact_dup.equal_texts(none), mixing.mix_sources(none),
                   sharding.assign_shards(none), licenses.find_licenses(none), secrets.find_secrets(none)):
        assert result.collect() == []
