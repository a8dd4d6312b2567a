"""Packing, token spans, nearest vectors and the toxicity model."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lathe.llm import neighbours, packing, separators, toxicity
from lathe.llm.tokens import WordEncoder, tokenizer_definition
from lathe.tables import load
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_definition())


def test_words_encode_like_whole_texts(tokenizer):
    texts = [d[1] or "" for d in documents()] + [
        "a\tb", "İstanbul ΣΑΣ, Σ.", "it's, don't. 'S 's", ".,, ., a.,b", "é ́.", "<|endoftext|> a", "\x1c\x85 a b,",
        "x" * 150 + ", y###"]
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    encoder = WordEncoder(tokenizer_definition())
    for _ in range(2):
        assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(pa.array(texts))] == want


@pytest.mark.parametrize("window", [64, 2048])
def test_packing_is_a_round_trip(spark, tokenizer, window):
    docs = spark.createDataFrame(documents(), SCHEMA).repartition(3)
    got = packing.pack_documents(docs, window=window).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= window
    for d in documents():
        ids = [*tokenizer.encode(d[1] or "", add_special_tokens=False).ids, packing.END_ID]
        times = sum(x[0] == d[0] for x in documents())
        assert sum(len(p) for _, p in pieces[d[0]]) == times * len(ids)
        assert all(ids[start:start + len(p)] == p for start, p in pieces[d[0]])
    filled = sum(len(r.ids) // 4 for r in got) / (window * len(sequences))
    assert window > 64 or filled > 0.9
    assert packing.pack_documents(docs.limit(0)).collect() == []


def test_token_spans_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(separators, "RUN", 2)
    rng = np.random.default_rng(1)
    files, want = [], []
    for k in range(4):
        ids = rng.integers(0, 9 if k else 400, 500).astype("<u2")
        ids[ids == 7] = 0 if k == 3 else 7
        cut = [0, 130, 131, 500]
        files += [(f"f{k}", a, ids[a:b].tobytes()) for a, b in zip(cut, cut[1:])]
        ends = [*(np.flatnonzero(ids == 7) + 1).tolist()]
        bounds = [0, *ends] + ([500] if not ends or ends[-1] < 500 else [])
        want += [(f"f{k}", i, a, b - a, b in ends) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    files += [("empty", 0, b""), ("null", 0, None)]
    frame = spark.createDataFrame(files, "path string, start bigint, content binary").repartition(3)
    assert sorted(map(tuple, separators.document_spans(frame, 7, block_tokens=13).collect())) == sorted(want)


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 60)
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(6, 16))[rng.integers(0, 6, 600)] + 0.3 * rng.normal(size=(600, 16))).astype("f4")
    x[300:420] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] * 16), (1300, [None] * 16), (1400, [1.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(4)
    got = defaultdict(list)
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    ids, x = np.arange(600), x.astype(float)
    assert sorted(got) == list(range(0, 600, 20))
    for q, found in got.items():
        away = np.sqrt(((x - x[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, away)) if i != q][:10]
        assert [i for i, _ in found] == order
        assert [s for _, s in found] == pytest.approx(away[order].tolist(), abs=1e-12)
    assert neighbours.nearest(frame.limit(0), F.lit(True)).collect() == []


def test_pairs_of_terms_are_learned():
    """Label 1 only where both of two terms occur, which no linear model can tell."""
    rng = np.random.default_rng(0)
    has = rng.integers(0, 2, (3000, 2)).astype(bool)
    owner, term = np.nonzero(has)
    model = toxicity.fit(owner, (term + 1).astype(np.uint64), (has.sum(1) == 2).astype(float))
    scores = model.scores(np.array([0, 1, 2, 2]), np.array([1, 2, 1, 2], dtype=np.uint64), 4)
    assert scores[2] > 0.9 and max(scores[0], scores[1], scores[3]) < 0.1


def test_held_out_toxicity(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = load(spark, folder, "labels").select("doc_id", "toxic")
    rows = toxicity.toxicity_report(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.toxic == r.predicted for r in rows) / len(rows) > 0.96
    assert sum(r.predicted for r in rows if r.toxic) / sum(r.toxic for r in rows) > 0.8


def test_odd_rows_have_scores(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (3, 0), (None, 1)], "doc_id bigint, toxic int")
    for known in (labels, labels.limit(0)):
        scored = toxicity.score_toxicity(docs, toxicity.train(docs, known)).collect()
        assert len(scored) == len(documents()) and all(0 <= r.toxicity <= 1 for r in scored)
    assert toxicity.drop_toxic(docs, labels.limit(0)).columns == docs.columns
