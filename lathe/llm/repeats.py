"""Passages that come more than once anywhere in a corpus, cut out byte by byte.

A stretch of 200 bytes is repeated when it also starts elsewhere. Every stretch is
filed under the smallest hash among the 48-byte grams in it, so equal stretches meet
without being sent around one by one: neighbours mostly share their gram and travel
as one piece of text. Pieces whose gram occurs once cannot repeat and are gone after
one count. Of equal pieces one is fetched, and sorted twice. The suffixes of what is left
are sorted in two stages, and suffixes next to each other with 200 bytes in common
are the repeated stretches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.grouped import group_bounds, whole_groups
from lathe.llm.suffixes import repeated_starts
from lathe.llm.words import slices, text_buffers
from lathe.operators.partitioning import materialize
from lathe.tables import load

GRAM = 48
#: A gram with more different pieces than this, some 6 MB, is split by single stretches.
PIECES_PER_GRAM = 20_000
#: Pieces sorted together, some 300 bytes each.
_SORTED_AT_ONCE = 1500
#: Bytes hashed at once; places in them take the low bits of a hash.
_STEP = 1 << 16
_PLACE = np.uint64((1 << 20) - 1)
_BYTE = np.random.default_rng(23).integers(0, 2 ** 64, 256, dtype=np.uint64)
_PIECE = "gram bigint, content bigint, owner bigint, text_hash bigint, start bigint, starts int"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * np.uint64(0x9E3779B97F4A7C15)
    out += right
    out ^= out >> np.uint64(29)
    return out


def _stretch_hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Hashes of all stretches of ``data`` of each of the rising ``lengths``."""
    hashes, size, out = _BYTE[data], 1, []
    for length in lengths:
        while 2 * size <= length:
            hashes, size = _joined(hashes[:-size], hashes[size:]), 2 * size
        rest = length - size
        out.append(_joined(hashes[:len(hashes) - rest], hashes[rest:]))
    return out


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:])


def _pieces_of(offsets: np.ndarray, data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Gram, content hash, text number, first stretch and number of stretches of all
    pieces; the content of a piece follows from its first and its last stretch."""
    for begin in range(0, len(data) - length + 1, _STEP):
        part = data[begin:begin + _STEP + length - 1]
        grams, stretches = _stretch_hashes(part, GRAM, length)
        lowest = _lowest((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1) & _PLACE
        n = len(lowest)
        edges = np.zeros(n + 1, dtype=np.int32)
        low, high = np.searchsorted(offsets, [begin, begin + n + length], side="right")
        ends = offsets[low:high] - begin
        too_late = np.maximum(ends - length + 1, offsets[low - 1:high - 1] - begin)
        np.add.at(edges, np.clip(too_late, 0, n), 1)
        np.subtract.at(edges, np.clip(ends, 0, n), 1)
        inside = np.cumsum(edges)[:-1] == 0
        changes = np.flatnonzero(np.diff(np.where(inside, lowest.astype(np.int64), -1))) + 1
        firsts = np.concatenate([[0], changes])
        counts = np.diff(np.append(firsts, n))
        firsts, counts = firsts[inside[firsts]], counts[inside[firsts]]
        content = _joined(stretches[firsts], stretches[firsts + counts - 1]) + counts.astype(np.uint64)
        text = np.searchsorted(offsets, begin + firsts, side="right") - 1
        yield grams[lowest[firsts]], content, text, begin + firsts - offsets[text], counts


def _pieces(length: int, grams_only: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                for gram, content, text, start, starts in _pieces_of(*text_buffers(batch.column("text")), length):
                    columns = {"gram": pa.array(gram.view(np.int64))}
                    if not grams_only:
                        at = pa.array(text)
                        columns |= {"content": pa.array(content.view(np.int64)), "owner": batch.column("owner").take(at),
                                    "text_hash": batch.column("text_hash").take(at), "start": pa.array(start),
                                    "starts": pa.array(starts.astype(np.int32))}
                    yield pa.RecordBatch.from_pydict(columns)
    return run


def _cut(length: int):
    """The bytes of the pieces listed with each text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                offsets, data = text_buffers(batch.column("text"))
                of_text = np.diff(batch.column("pieces").offsets.to_numpy())
                pieces = batch.column("pieces").flatten()
                starts = pieces.field("starts")
                begins = pieces.field("start").to_numpy() + np.repeat(offsets[:-1], of_text)
                ends = begins + starts.to_numpy() + length - 1
                content = [data[a:b].tobytes() for a, b in zip(begins, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(pieces.field(c) for c in ("gram", "content", "copies")), starts, pa.array(content, pa.binary())],
                    ["gram", "content", "copies", "starts", "bytes"])
    return run


def _ranges(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last place of every stretch of marked places."""
    turns = np.diff(np.concatenate([[0], marks.astype(np.int8), [0]]))
    return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)


def _sort(length: int):
    """The repeated places of every piece of a partition sorted by gram."""
    def some(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
        for table in tables:
            bounds, begin = group_bounds(table.column("gram").to_numpy()), 0
            while begin < len(table):
                end = bounds[np.searchsorted(bounds, begin + _SORTED_AT_ONCE, side="right") - 1]
                end = int(end if end > begin else bounds[np.searchsorted(bounds, begin, side="right")])
                yield table.slice(begin, end - begin)
                begin = end

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in some(whole_groups(batches, "gram")):
            counts, texts = table.column("starts").to_numpy(), table.column("bytes").to_pylist()
            copied = np.flatnonzero(table.column("copies").to_numpy() > 1)
            marks = repeated_starts(texts + [texts[i] for i in copied], np.append(counts, counts[copied]), length)[:counts.sum()]
            borders = np.cumsum(counts + 1) - 1
            firsts, ends = _ranges(np.insert(marks, np.cumsum(counts), False))
            piece = np.searchsorted(borders, firsts)
            begin = borders[piece] - counts[piece]
            yield pa.RecordBatch.from_arrays(
                [*(table.column(c).combine_chunks().take(pa.array(piece)) for c in ("gram", "content")),
                 pa.array(firsts - begin), pa.array(ends - begin)],
                ["gram", "content", "first", "stop"])
    return run


def _single_stretches(length: int):
    """Every stretch of the pieces by its own hash."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                hashes = [_stretch_hashes(np.frombuffer(x.as_py(), dtype=np.uint8), length)[0] for x in batch.column("bytes")]
                counts = [len(h) for h in hashes]
                piece = pa.array(np.repeat(np.arange(len(counts)), counts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(hashes).view(np.int64)),
                     *(batch.column(c).take(piece) for c in ("gram", "content", "copies")),
                     pa.array(np.concatenate([np.arange(n) for n in counts]))],
                    ["stretch", "gram", "content", "copies", "first"])
    return run


def _sorted_ranges(texts: DataFrame, length: int) -> DataFrame:
    return (texts.select("gram", "content", "copies", "starts", "bytes").repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(_sort(length), "gram bigint, content bigint, first bigint, stop bigint"))


def _repeated_ranges(texts: DataFrame, frequent: DataFrame, length: int) -> DataFrame:
    """The repeated places of all pieces, columns ``gram``, ``content``, ``first`` and
    ``stop``. Pieces under a ``frequent`` gram, such as those at the edge of a passage
    that a third of all texts share, are first narrowed down to the stretches that come
    twice: two of each are sorted, and the outcome holds for all of them."""
    texts = materialize(texts)
    pieces = texts.join(frequent, "gram", "left_semi")
    stretches = materialize(pieces.mapInArrow(
        _single_stretches(length), "stretch bigint, gram bigint, content bigint, copies bigint, first bigint"))
    place = F.struct("gram", "content", "first")
    two = (stretches.groupBy("stretch").agg(F.sum("copies").alias("n"), F.min(place).alias("low"), F.max(place).alias("high"))
           .where("n > 1").select("stretch", F.explode(F.array("low", "high")).alias("at")).select("stretch", "at.*"))
    found = _sorted_ranges(two.join(pieces, ["gram", "content"]).select(
        F.col("stretch").alias("gram"), F.col("stretch").alias("content"), F.lit(1).alias("copies"), F.lit(1).alias("starts"),
        F.expr(f"substring(bytes, int(first + 1), {length})").alias("bytes")), length)
    marked = stretches.join(found.select(F.col("gram").alias("stretch")), "stretch", "left_semi")
    return (_sorted_ranges(texts.join(frequent, "gram", "left_anti"), length)
            .union(marked.select("gram", "content", "first", F.col("first") + 1)))


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            offsets, data = text_buffers(batch.column("text"))
            edges = np.zeros(len(data) + 1, dtype=np.int32)
            spans = batch.column("spans")
            shift = np.repeat(offsets[:-1], pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
            flat = spans.flatten()
            np.add.at(edges, flat.field("start").to_numpy() + shift, 1)
            np.subtract.at(edges, flat.field("stop").to_numpy() + shift, 1)
            gone = np.cumsum(edges)[:-1] > 0
            kept, removed = [], []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                starts, stops = _ranges(gone[a:b])
                removed.append([{"start": int(x), "stop": int(y)} for x, y in zip(starts, stops, strict=True)])
                kept.append((data[a:b][~gone[a:b]] if len(starts) else data[a:b]).tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.diff(offsets)),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = 200) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``removed`` and ``kept``.

    Removed is every byte covered by a stretch of ``length`` bytes of UTF-8 (56 to 247)
    that also starts at another place of the same or another document; overlaps
    count, and all stretches are judged on the input. ``removed`` lists start and
    stop (exclusive) of the longest removed spans in order, ``kept`` has the other
    bytes, which may begin or end within a character. Texts shorter than that, null
    ones included (they count as empty), stay whole. Every row counts, so rows that
    repeat a long text lose all of it, whatever their ids. Other columns are not read;
    an empty table gives an empty result."""
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash")
                       ).withColumn("owner", F.coalesce("id", F.lit(0)))
    grams = rows.select("text").mapInArrow(_pieces(length, True), "gram bigint").groupBy("gram").count().where("count > 1")
    pieces = materialize(rows.drop("id").mapInArrow(_pieces(length, False), _PIECE).join(grams, "gram", "left_semi"))

    frequent = materialize(pieces.select("gram", "content").distinct().groupBy("gram").count()
                           .where(F.col("count") > PIECES_PER_GRAM).select("gram"))

    place = F.struct("owner", "text_hash", "start", "starts")
    listed = (pieces.groupBy("gram", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("at"))
              .groupBy("at.owner", "at.text_hash")
              .agg(F.collect_list(F.struct("gram", "content", "copies", "at.start", "at.starts")).alias("pieces")))
    # Both joins below shuffle the same columns of ``rows``, so Spark does it once.
    texts = (rows.join(listed, ["owner", "text_hash"]).select("id", "text", "pieces")
             .mapInArrow(_cut(length), "gram bigint, content bigint, copies bigint, starts int, bytes binary"))
    ranges = _repeated_ranges(texts, frequent, length) if frequent.head(1) else _sorted_ranges(texts, length)
    spans = (pieces.join(ranges, ["gram", "content"]).groupBy("owner", "text_hash")
             .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("start"),
                                          (F.col("start") + F.col("stop") + length - 1).alias("stop"))).alias("spans")))
    return (rows.join(spans, ["owner", "text_hash"], "left").select("id", "text", "spans")
            .mapInArrow(_remove, "id bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary")
            .withColumnRenamed("id", id_col))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all documents lose with their repeated passages, and a digest of the rest."""
    return repeated_passages(load(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, span) -> n + span.stop - span.start)").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
