"""Repeated passages and phrases against plain Python."""

import random
from collections import Counter

import numpy as np
import pytest

from lathe.llm import repeats, runs
from lathe.llm.suffixes import repeated_starts
from tests.llm.rows import SCHEMA, documents, text


def removed_spans(texts, length):
    """Every byte under a stretch that starts twice, from a count of all stretches."""
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        edges = [i for i in range(len(t) + 1) if (i > 0 and gone[i - 1]) != (i < len(t) and gone[i])]
        out.append(list(zip(edges[::2], edges[1::2], strict=True)))
    return out


def test_sorted_suffixes_show_repeated_stretches():
    rng = random.Random(3)
    for _ in range(300):
        length, letters = rng.choice([8, 9, 13, 16]), b"ab\x00\xf4"[:rng.randint(2, 4)]
        parts = [bytes(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(3)]
        texts = [length * b"a"] + [b"".join(rng.choices(parts, k=rng.randint(1, 5))) + length * b"b" for _ in range(5)]
        starts = [rng.randint(1, len(t) - length + 1) for t in texts]
        stretches = [t[i:i + length] for t, n in zip(texts, starts, strict=True) for i in range(n)]
        count = Counter(stretches)
        assert repeated_starts(texts, starts, length).tolist() == [count[s] > 1 for s in stretches]


@pytest.mark.parametrize("frequent", [repeats.PIECES_PER_GRAM, 3])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, frequent):
    """Also where grams count as frequent, between unlike neighbours and in one text."""
    monkeypatch.setattr(repeats, "PIECES_PER_GRAM", frequent)
    shared = text(77, 60)
    rows = documents() + [(100 + i, text(200 + i, 20) + shared[i:] + text(300 + i, 30), None, None, 1, "x") for i in range(12)]
    rows += [(120, shared + " é " + shared, None, None, 1, "x"), (121, 700 * "a", None, None, 1, "x"), (122, "ab" * 150, None, None, 1, "x")]
    got = repeats.repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    texts = [(r[1] or "").encode() for r in rows]
    want = [(r[0], len(t), spans, b"".join(t[a:b] for a, b in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(t)], strict=True)))
            for r, t, spans in zip(rows, texts, removed_spans(texts, 200), strict=True)]
    assert sorted(((r[0], r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in got), key=repr) == sorted(want, key=repr)


def test_a_long_text_is_hashed_in_steps():
    """A passage that comes twice across the border of two steps."""
    data = np.random.default_rng(1).integers(97, 123, 3 * repeats._STEP, dtype=np.uint8)
    data[10:310] = data[repeats._STEP - 150:repeats._STEP + 150]
    offsets = np.array([0, 5, 5, len(data)])
    grams, _, owner, start, starts = (np.concatenate(c) for c in zip(*repeats._pieces_of(offsets, data, 200), strict=True))
    of_start = dict(zip(((owner, start + i) for owner, start, n, in zip(owner, start, starts, strict=True) for i in range(n)),
                        np.repeat(grams, starts), strict=True))
    assert len(of_start) == len(data) - 5 - 199
    assert all(of_start[2, 5 + i] == of_start[2, repeats._STEP - 155 + i] for i in range(101))


def phrase_runs(words, shortest=6, times=4):
    out = []
    for period in range(1, len(words) // times + 1):
        first = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                stretch = words[first:i + period]
                if len(stretch) >= max(shortest, times * period) and not any(
                        stretch[p:] == stretch[:-p] for p in range(1, period)):
                    out.append((first, len(stretch), period))
                first = i + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def test_phrase_runs_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [r for r in documents() if r[0] != 65]
    for i in range(400):
        phrases = [rng.choices("aAbc"[:rng.randint(1, 4)], k=rng.randint(0, 7)) * rng.randint(1, 7) for _ in range(rng.randint(0, 5))]
        rows.append((1000 + i, rng.choice([" ", "\n\t", "\x0b "]).join(w for p in phrases for w in p) + " ", None, None, 1, "x"))
    want = []
    for r in rows:
        words = (r[1] or "").encode().split()
        found = phrase_runs(words)
        again = {i for start, length, period in found for i in range(start + period, start + length)}
        want.append((r[0], len(words), found, b" ".join(w for i, w in enumerate(words) if i not in again).decode()))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [(r[0], r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in runs.periodic_runs(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in runs.run_summary(docs).collect()}
    for doc_id, _, found, _ in want:
        top = max(found, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None, None, None))
        assert best[doc_id] == (len(found), *top, 1000 * top[1] // top[2] if found else None)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeats.repeated_passages(empty).collect() == []
    assert runs.run_summary(empty).collect() == []
