"""Training windows packed with lexically similar documents.

Documents are cut into pieces of at most one window. A full piece is a window of
its own. The rest of each document goes to a shard together with others that
share its rarest-hashed tokens; the shard holds a BM25 inverted index over token
ids. An unused piece seeds a window, the index returns its unused neighbours, and
these fill the window greedily, best first. The last gap is filled with the start
of the next neighbour, whose remainder stays in the shard, so that there is
hardly any padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.tokens import shared_encoder, tokenizer_definition
from lathe.llm.words import mix, slices
from lathe.tables import load

WINDOW = 2048
#: Closes every document.
END_ID = 1
#: Pieces that share an index.
SHARD = 2048
#: Neighbours that are tried for a window before one is cut to fill the gap.
NEIGHBOURS = 64
#: Tokens of padding that are preferred to cutting a document.
SMALL_GAP = 8
#: BM25 saturation of repeated tokens, and weight of the length.
K1, B = 1.2, 0.75
#: An odd factor whose products order token ids at random.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

_PIECES = "shard bigint, doc_id bigint, start bigint, doc_tokens bigint, ids binary"
_PACKED = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
           "`offset` bigint, ids binary")


def _dtype(definition_size: int) -> str:
    return "<u2" if definition_size <= 1 << 16 else "<u4"


def _cut(definition: str, dtype: str, window: int):
    """Tokenize documents and cut them. Equal shard keys mark similar pieces; of a
    key, 64 pieces at most come from one task and 64 tasks at most share it, so
    copies without number don't meet in one shard."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = shared_encoder(definition), {}
        end = np.array([END_ID], dtype="<u4").tobytes()
        task = TaskContext.get().partitionId() // 64
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                out: list[tuple] = []
                encoded = encoder.encode(batch.column("text"))
                for doc, raw in zip(batch.column("id").to_pylist(), encoded, strict=True):
                    ids = np.frombuffer(raw + end, dtype="<u4")
                    for start in range(0, len(ids), window):
                        piece = ids[start:start + window]
                        low = piece * _SPREAD
                        pair = (low[:-1] ^ piece[1:]) * _SPREAD if len(piece) > 1 else low
                        key = int(low.min() >> np.uint64(32)) << 32 | int(pair.min() >> np.uint64(32))
                        nth = seen[key] = seen.get(key, -1) + 1
                        shard = mix(np.array([key], np.uint64) + np.uint64((nth // 64) << 32 | task))
                        out.append((int(shard.view(np.int64)[0]), doc, start, len(ids), piece.astype(dtype).tobytes()))
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns[:4]] + [pa.array(columns[4], pa.binary())],
                    ["shard", "doc_id", "start", "doc_tokens", "ids"])
    return run


class Index:
    """A BM25 inverted index over the token ids of a shard's pieces."""

    def __init__(self, pieces: list[np.ndarray]) -> None:
        n, lengths = len(pieces), np.array([len(p) for p in pieces], dtype=float)
        owner = np.repeat(np.arange(n), lengths.astype(int))
        pairs, tf = np.unique(np.concatenate(pieces).astype(np.int64) * n + owner, return_counts=True)
        terms, docs = pairs // n, pairs % n
        _, first, df = np.unique(terms, return_index=True, return_counts=True)
        idf = np.log((n - df + 0.5) / (df + 0.5))
        # A token in half of the pieces or more tells nothing, and one in a single piece finds nothing.
        useful = (idf > 0) & (df > 1)
        keep = np.repeat(useful, df)
        weight = np.repeat(idf, df) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[docs] / lengths.mean()))
        self._docs, self._weights = docs[keep], weight[keep]
        self._sizes = df[useful]
        self._starts = np.cumsum(self._sizes) - self._sizes
        rank = np.repeat(np.arange(len(self._sizes)), self._sizes)
        order = np.argsort(self._docs, kind="stable")
        self._terms, self._bounds = rank[order], np.searchsorted(self._docs[order], np.arange(n + 1))
        self._n = n

    def scores(self, piece: int) -> np.ndarray:
        """The score of every piece for the tokens of ``piece`` as the query."""
        terms = self._terms[self._bounds[piece]:self._bounds[piece + 1]]
        sizes = self._sizes[terms]
        at = np.repeat(self._starts[terms] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return np.bincount(self._docs[at], self._weights[at], self._n)


def pack_shard(pieces: list[np.ndarray], window: int, last: bool) -> tuple[list[list[tuple[int, int, int]]], list]:
    """Fill windows from ``pieces`` (token ids). Returns the windows as lists of
    (piece, begin, end), and what is left as such triples: less than a window, or
    nothing if this is the ``last`` shard."""
    index, lengths = Index(pieces), np.array([len(p) for p in pieces])
    begins, open_, windows = np.zeros(len(pieces), dtype=int), lengths > 0, []
    left, seed = int(lengths.sum()), 0
    while left and (left >= window or last):
        while not open_[seed]:
            seed += 1
        room, taken = window, []

        def take(i: int, n: int) -> None:
            taken.append((int(i), int(begins[i]), int(begins[i] + n)))
            begins[i] += n
            open_[i] = begins[i] < lengths[i]

        n = min(room, lengths[seed] - begins[seed])
        take(seed, n)
        room -= n
        if room > SMALL_GAP:
            scores = np.where(open_, index.scores(seed), -1.0)
            k = min(NEIGHBOURS, len(scores) - 1)
            best = np.argpartition(-scores, k)[:k + 1]
            best = best[np.lexsort((best, -scores[best]))]
            best = best[open_[best]]
            for i in best:
                if lengths[i] - begins[i] <= room:
                    n = lengths[i] - begins[i]
                    take(i, n)
                    room -= n
            while room > SMALL_GAP and open_.any():
                rest = best[open_[best]]
                i = rest[0] if len(rest) else int(np.argmax(np.where(open_, scores, -2.0)))
                n = min(room, lengths[i] - begins[i])
                take(i, n)
                room -= n
        left -= window - room
        windows.append(taken)
    return windows, [(int(i), int(begins[i]), int(lengths[i])) for i in np.flatnonzero(open_)]


def _pack(dtype: str, window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple] = []  # doc_id, start, doc_tokens, ids

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal sequence, held
            windows, rest = pack_shard([h[3] for h in held], window, last)
            out = []
            for pieces in windows:
                offset = 0
                for i, a, b in pieces:
                    doc, start, total, ids = held[i]
                    out.append((doc, start + a, b - a, total, sequence, offset, ids[a:b].astype("<u4").tobytes()))
                    offset += b - a
                sequence += 1
            held = [(held[i][0], held[i][1] + a, held[i][2], held[i][3][a:b]) for i, a, b in rest]
            return _rows(out)

        for batch in batches:
            full = []
            places = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens")), strict=True)
            for (doc, start, total), raw in zip(places, batch.column("ids"), strict=True):
                ids = np.frombuffer(raw.as_buffer(), dtype=dtype)
                if len(ids) == window:
                    full.append((doc, start, window, total, sequence, 0, ids.astype("<u4").tobytes()))
                    sequence += 1
                    if len(full) >= SHARD:
                        yield _rows(full)
                        full = []
                    continue
                held.append((doc, start, total, ids.copy()))
                if len(held) >= SHARD:
                    yield flush(False)
            yield _rows(full)
        if held:
            yield flush(True)
    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    columns = list(zip(*rows, strict=True)) or [[]] * 7
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())], names)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                   tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (its document's tokens
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in
    that sequence) and ``ids`` (little-endian unsigned 32-bit token ids).

    Every text is tokenized whole by the file ``tokenizer`` (see
    ``tokenizer_definition``) and closed by the end id; a null or empty text is that
    id alone. Every token lies in exactly one piece, and a sequence holds at most
    ``window`` tokens, without gaps. Only the last sequence of a partition can be
    much shorter. Rows that repeat an id are packed one by one; a null id stays
    null. Other columns are not read; an empty table gives an empty result."""
    import json

    definition = tokenizer_definition(tokenizer)
    dtype = _dtype(max(json.loads(definition)["model"]["vocab"].values()) + 100)
    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_cut(definition, dtype, window), _PIECES)
            .repartition("shard").sortWithinPartitions("shard", "doc_id", "start")
            .mapInArrow(_pack(dtype, window), _PACKED))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document, with a checksum of its token ids."""
    return pack_documents(load(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
