"""Credentials in texts: fixed patterns, and a linear-chain conditional random field.

Patterns find credentials of known forms. The random field tags every token as the
begin or inside of a secret or as outside, from the token's shape, its neighbours'
shapes and words, and features of the whole text, and so finds credentials in
forms that no pattern lists. It learns from the patterns' own finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.words import SPACED, slices, text_buffers, word_hashes
from lathe.tables import load

#: Documents that the random field is fitted on, at most.
SAMPLE_ROWS = 8_000
#: One in so many of them is drawn from the documents with a pattern match.
MATCHING_PART = 32
#: Tokens of a training window.
WINDOW = 16
OUTSIDE, BEGIN, INSIDE = 0, 1, 2

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Holds in every text with a pattern match, and in hardly any other.
_LIKELY = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""
           r"|AKIA[A-Z0-9]{16}|[0-9a-f]{24}")
KINDS = ("assign", "access", "hex", "field")
#: Words that often stand before a credential.
CUES = ("password", "passwd", "secret", "token", "key", "apikey", "api_key", "credential", "credentials", "bearer", "=", ":")


def pattern_spans(text: str, longest: int) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches in code points, by start and kind.
    ``longest`` is the length of the text's longest token, in bytes."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if longest >= 24:
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


class Tokens:
    """The tokens between white space of a text column, with their features."""

    def __init__(self, column: pa.Array) -> None:
        offsets, self.data = text_buffers(column)
        hashes, self.bounds = word_hashes(column)
        is_word = SPACED[self.data]
        first = is_word.copy()
        first[1:] &= ~is_word[:-1]
        inside = offsets[:-1][offsets[:-1] < len(self.data)]
        first[inside] = is_word[inside]
        self.starts, self.offsets = np.flatnonzero(first), offsets
        count = lambda mask: (np.add.reduceat(mask[self.data], self.starts, dtype=np.int32) if len(self.starts)
                              else np.zeros(0, dtype=np.int32))
        self.lengths = count(SPACED)
        digits, upper, lower = count(_between("0", "9")), count(_between("A", "Z")), count(_between("a", "z"))
        letters, n = upper + lower, self.lengths
        marks = count(_any("=:"))
        shape = [
            n >= 8, n >= 12, n >= 16, n >= 20, n >= 32,
            digits > 0, (digits > 0) & (letters > 0), 4 * digits >= n, 10 * digits >= 7 * n,
            upper >= 2, (upper >= 2) & (lower >= 2), marks > 0, count(_any("\"'")) > 0,
            count(_any("@")) > 0, count(_any("/.")) > 1, n - digits - letters > n // 2,
        ]
        cue = np.isin(hashes, _CUE_HASHES)
        texts = len(self.bounds) - 1
        owner = np.repeat(np.arange(texts), np.diff(self.bounds))
        marked = np.bincount(owner, marks > 0, texts) >= 0.02 * np.diff(self.bounds)
        whole = [np.ones(len(n), dtype=bool), marked[owner], (np.diff(self.bounds) < 100)[owner]]
        mixed = (digits > 0) & (letters > 0) & (n >= 12)
        near = [_shift(x, by) for x in (cue, mixed, marks > 0) for by in (1, 2, -1)]
        self.features = np.stack([*shape, cue, *near, *whole], axis=1)

    def longest(self) -> np.ndarray:
        """The length of each text's longest token."""
        out = np.zeros(len(self.bounds) - 1, dtype=np.int64)
        full = np.diff(self.bounds) > 0
        if full.any():
            out[full] = np.maximum.reduceat(self.lengths, self.bounds[:-1][full])
        return out

    def places(self, row: int, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each token of a text, in code points."""
        a, b = self.bounds[row], self.bounds[row + 1]
        starts = self.starts[a:b] - self.offsets[row]
        ends = starts + self.lengths[a:b]
        if len(text) == self.offsets[row + 1] - self.offsets[row]:
            return starts, ends
        raw = self.data[self.offsets[row]:self.offsets[row + 1]]
        point = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        return point[starts], point[ends]


def _between(a: str, b: str) -> np.ndarray:
    return (np.arange(256) >= ord(a)) & (np.arange(256) <= ord(b))


def _any(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


def _shift(x: np.ndarray, by: int) -> np.ndarray:
    """What the token ``by`` places before has (after, if negative)."""
    out = np.zeros_like(x)
    if by > 0:
        out[by:] = x[:-by]
    else:
        out[:by] = x[-by:]
    return out


_CUE_HASHES = word_hashes(pa.array([c + end for c in CUES for end in ("", ":", "=")]))[0]
FEATURES = Tokens(pa.array(["a"])).features.shape[1]


def _tags(tokens: Tokens, row: int, text: str, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """The tag of every token of a text, from the spans it overlaps."""
    tags = np.zeros(tokens.bounds[row + 1] - tokens.bounds[row], dtype=np.uint8)
    if spans:
        starts, ends = tokens.places(row, text)
        for start, _, end in reversed(spans):
            a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(starts, end)
            tags[a:b] = INSIDE
            tags[a:a + 1] = BEGIN
    return tags


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training windows: around every pattern match, and one elsewhere in each text."""
    for whole in batches:
        for batch in slices(whole, "text", 1 << 20):
            tokens, out = Tokens(batch.column("text")), []
            for row, (text, longest) in enumerate(zip(batch.column("text").to_pylist(), tokens.longest(), strict=True)):
                tags = _tags(tokens, row, text or "", pattern_spans(text or "", longest))
                n = len(tags)
                if n < WINDOW:
                    continue
                pick = batch.column("pick")[row].as_py()
                for at in {*(np.flatnonzero(tags == BEGIN) - WINDOW // 2), pick % n}:
                    a = int(np.clip(at, 0, n - WINDOW))
                    features = tokens.features[tokens.bounds[row] + a:tokens.bounds[row] + a + WINDOW]
                    out.append((pick, features.tobytes(), tags[a:a + WINDOW].tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["pick", "features", "tags"])


class RandomField:
    """Emission weights (features x tags) and transitions (from x to)."""

    def __init__(self, weights: np.ndarray, transitions: np.ndarray) -> None:
        self.weights, self.transitions = weights, transitions

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best tags of a token sequence, by Viterbi.

        Where a token is outside by a wider margin than any transitions could make
        up for, the best path must pass outside; only the stretches between such
        tokens need the recursion, and the result is the same."""
        scores = features.astype(np.float32) @ self.weights.astype(np.float32)
        step = self.transitions
        other = step[:, None, 1:] + step[1:].T[None]  # from any tag over a secret's to any tag
        slack = (other.max(2) - step[:, [OUTSIDE]] - step[[OUTSIDE]]).max()
        open_ = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(1) <= slack)
        tags = np.zeros(len(scores), dtype=np.uint8)
        if len(open_):
            breaks = np.flatnonzero(np.diff(open_) > 1) + 1
            for a, b in zip([0, *breaks], [*breaks, len(open_)], strict=True):
                a, b = open_[a], open_[b - 1] + 1
                tags[a:b] = self._viterbi(scores[a:b].tolist(), a > 0, b < len(scores))
        return tags

    def _viterbi(self, scores: list[list[float]], before: bool, after: bool) -> list[int]:
        step = self.transitions.tolist()
        best = [s + (step[OUTSIDE][t] if before else 0) for t, s in enumerate(scores[0])]
        back = []
        for row in scores[1:]:
            came = [max((0, 1, 2), key=lambda f, t=t: best[f] + step[f][t]) for t in (0, 1, 2)]
            best = [best[f] + step[f][t] + row[t] for t, f in enumerate(came)]
            back.append(came)
        if after:
            best = [b + step[t][OUTSIDE] for t, b in enumerate(best)]
        path = [max((0, 1, 2), key=best.__getitem__)]
        for came in reversed(back):
            path.append(came[path[-1]])
        return path[::-1]


def fit(features: np.ndarray, tags: np.ndarray, steps: int = 150) -> RandomField:
    """Maximise the likelihood of windows of tags (windows x WINDOW) by gradient
    steps, with expected counts from the forward and backward recursions. Without
    any secret in the windows everything is outside."""
    weights, step = np.zeros((features.shape[-1], 3)), np.zeros((3, 3))
    if not (tags == BEGIN).any():
        weights[:, OUTSIDE] = 1
        return RandomField(weights, step)
    n, length = tags.shape
    x, wanted = features.reshape(n * length, -1).astype(np.float32), np.eye(3)[tags]
    moved = np.einsum("nlf,nlt->ft", wanted[:, :-1], wanted[:, 1:])
    means, squares = [np.zeros_like(weights), np.zeros_like(step)], [np.zeros_like(weights), np.zeros_like(step)]
    for turn in range(1, steps + 1):
        scores = (x @ weights.astype(np.float32)).reshape(n, length, 3).astype(float)
        # Scaled recursions: every place sums to one, which keeps the numbers in range.
        told, jump = np.exp(scores - scores.max(2, keepdims=True)), np.exp(step)
        forward, backward = told.copy(), np.ones_like(told)
        forward[:, 0] /= forward[:, 0].sum(1, keepdims=True)
        for i in range(1, length):
            forward[:, i] *= forward[:, i - 1] @ jump
            forward[:, i] /= forward[:, i].sum(1, keepdims=True)
        for i in range(length - 2, -1, -1):
            backward[:, i] = (told[:, i + 1] * backward[:, i + 1]) @ jump.T
            backward[:, i] /= backward[:, i].sum(1, keepdims=True)
        marginal = forward * backward
        marginal /= marginal.sum(2, keepdims=True)
        ahead = told[:, 1:] * backward[:, 1:]
        weight = np.einsum("nlf,ft,nlt->nl", forward[:, :-1], jump, ahead, optimize=True)
        pairs = jump * np.einsum("nlf,nlt->ft", forward[:, :-1] / weight[:, :, None], ahead, optimize=True)
        error = (marginal - wanted).reshape(n * length, 3).astype(np.float32)
        gradients = ((x.T @ error) / n + 1e-5 * weights, (pairs - moved) / n + 1e-3 * step)
        for k, (value, gradient) in enumerate(zip((weights, step), gradients, strict=True)):
            means[k] = 0.9 * means[k] + 0.1 * gradient
            squares[k] = 0.99 * squares[k] + 0.01 * gradient ** 2
            value -= 0.1 * (means[k] / (1 - 0.9 ** turn)) / (np.sqrt(squares[k] / (1 - 0.99 ** turn)) + 1e-8)
    return RandomField(weights, step)


def _matching(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of texts that hold a pattern match and fill a training window."""
    for whole in batches:
        for batch in slices(whole, "text", 1 << 20):
            words = np.diff(word_hashes(batch.column("text"))[1])
            hits = [n >= WINDOW and bool(pattern_spans(text, len(text)))
                    for n, text in zip(words, batch.column("text").to_pylist(), strict=True)]
            yield batch.select(["_id"]).filter(pa.array(hits, pa.bool_()))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> RandomField:
    """Fit on windows from at most ``sample_rows`` documents, drawn by a hash of the id.
    A part of them is drawn from all documents with a pattern match, so that there are
    examples however rare secrets are. Only the ids are broadcast, and only windows of
    features reach the driver."""
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    matching = (texts.where(F.col("text").rlike(_LIKELY))
                .mapInArrow(_matching, f"_id {docs.schema[id_col].dataType.simpleString()}").distinct())
    draw = lambda ids, n: ids.select("_id", F.xxhash64("_id").alias("pick")).orderBy("pick").limit(n)
    examples = sample_rows // MATCHING_PART
    drawn = draw(matching, examples).union(draw(texts, sample_rows - examples)).distinct()
    rows = (texts.join(F.broadcast(drawn), "_id").select("pick", "text")
            .mapInArrow(_windows, "pick bigint, features binary, tags binary").toArrow())
    rows = rows.sort_by([("pick", "ascending"), ("features", "ascending")])
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), dtype=bool).reshape(-1, WINDOW, FEATURES)
    tags = np.frombuffer(b"".join(rows.column("tags").to_pylist()), dtype=np.uint8).reshape(-1, WINDOW)
    return fit(features, tags)


def _field_spans(tokens: Tokens, tags: np.ndarray, row: int, text: str, known: list) -> list[tuple[int, int, int]]:
    """Spans of tagged tokens that touch no known span."""
    a, b = tokens.bounds[row], tokens.bounds[row + 1]
    hits = np.flatnonzero(tags[a:b])
    if not len(hits):
        return []
    starts, ends = tokens.places(row, text)
    first = [i for i in hits if tags[a + i] == BEGIN or i == 0 or tags[a + i - 1] == OUTSIDE]
    out = []
    for i, following in zip(first, [*first[1:], b - a], strict=True):
        last = max(j for j in hits[np.searchsorted(hits, i):np.searchsorted(hits, following)])
        start, end = int(starts[i]), int(ends[last])
        if all(end <= s or start >= e for s, _, e in known):
            out.append((start, 3, end))
    return out


def _find(field: RandomField):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                tokens = Tokens(batch.column("text"))
                tags, out = field.decode(tokens.features), []
                for row, (text, longest) in enumerate(zip(batch.column("text").to_pylist(), tokens.longest(), strict=True)):
                    text = text or ""
                    known = pattern_spans(text, longest)
                    out.append([{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in
                                sorted(known + _field_spans(tokens, tags, row, text, known))])
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, _SPANS)], ["id", "spans"])
    return run


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 field: RandomField | None = None) -> DataFrame:
    """One row per document: its id and ``spans``, an array of (start, end, kind) in
    code points, end exclusive, by start and then in the order of KINDS.

    Kind ``field`` marks what the random field found beside the patterns; without a
    ``field`` given, one is fitted on ``docs``. Texts are read whole. A null or empty
    text has no spans, a null id stays null, rows that repeat an id are searched one
    by one, and an empty table gives an empty result. Other columns are not read."""
    field = field or train(docs, id_col, text_col)
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_find(field), f"id {docs.schema[id_col].dataType.simpleString()}, "
                                      "spans array<struct<start:bigint,end:bigint,kind:string>>")
            .withColumnRenamed("id", id_col))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    spans, base = F.col("spans"), F.filter("spans", lambda s: s["kind"] != "field")
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
    return find_secrets(load(spark, data_dir, "documents")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(spans).alias("spans"))
