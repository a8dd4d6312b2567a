"""Copies per document that mix sources to target weights, by pivotal rounding.

A source whose target is 1.7 times its size needs every document once and 70 %
of its words once more. The fractional copies are settled by pivotal dependent
rounding: two documents with open fractions meet, words move from one to the
other at random until one fraction becomes 0 or 1, and the other goes on to meet
the next. The words taken never change on the way, and every document keeps its
expected number of copies. Blocks of documents are settled in parallel, and the
one open document that each block leaves moves up a reduction tree. At its root
one document per source is left: it is taken in part, which meets the target to
the word, or, if documents must stay whole, by a last draw.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.grouped import unused_name
from lathe.llm.words import slices, word_hashes
from lathe.operators.partitioning import materialize
from lathe.tables import load

#: Weights of the sources in code point order (null last), repeating.
WEIGHTS = (5, 2, 1)
#: No source, and so no document, is taken more often than this.
MOST_COPIES = 3
#: Documents of one source that a block settles, about, and open documents that
#: a node of the reduction tree takes.
BLOCK = 2048
_ROW = "id bigint, size bigint, source string, spot bigint, copies bigint, open double"


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_COPIES) -> list[float]:
    """Words to take of each source: all words shared out by weight, where no source
    gives more than ``most`` times its size and the others share what it can't give."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= set(full)
    return targets


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            _, bounds = word_hashes(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(bounds)), batch.column("source")], ["id", "size", "source"])


def _settle(seed: int, draw_last: bool):
    """Pivotal rounding within each node of the tree. Rows come sorted by node and
    spot; ``open`` is the fraction still undecided, null once it is settled."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the open document of the current node: [row, fraction]
        node = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                key = (row["source"], row["node"])
                if held and key != node:
                    out.append(_last(*held, draw_last, seed))
                    held = None
                node = key
                if held is None:
                    held = (row, row["open"])
                    continue
                (first, p), q = held, row["open"]
                a, b = first["size"], row["size"]
                # Moving w words from one to the other ends where a fraction is 0 or 1.
                to_row, to_first = min(p * a, (1 - q) * b), min(q * b, (1 - p) * a)
                draw = _uniform(first["spot"], row["spot"], seed)
                moved = to_row if draw * (to_row + to_first) < to_first else -to_first
                p, q = p - moved / a, q + moved / b
                done, rest = ((first, p), (row, q)) if min(p, 1 - p) <= min(q, 1 - q) else ((row, q), (first, p))
                out.append(done[0] | {"copies": done[0]["copies"] + round(done[1]), "open": None})
                held = rest
                if min(rest[1], 1 - rest[1]) < 1e-12:
                    out.append(rest[0] | {"copies": rest[0]["copies"] + round(rest[1]), "open": None})
                    held = None
            yield _batch(out)
        if held:
            yield _batch([_last(*held, draw_last, seed)])
    return run


def _last(row: dict, fraction: float, draw_last: bool, seed: int) -> dict:
    """What a node leaves: its open document, or that document settled by a draw."""
    if not draw_last:
        return row | {"open": fraction}
    return row | {"copies": row["copies"] + (_uniform(row["spot"], 1, seed) < fraction), "open": None}


def _uniform(a: int, b: int, seed: int) -> float:
    """A number from 0 to 1 that depends on its arguments only."""
    x = (a * 0x9E3779B97F4A7C15 ^ (b + seed) * 0xC2B2AE3D27D4EB4F) % 2 ** 64
    x = (x ^ x >> 31) * 0x94D049BB133111EB % 2 ** 64
    return (x ^ x >> 29) / 2 ** 64


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([
        ("id", pa.int64()), ("size", pa.int64()), ("source", pa.string()), ("spot", pa.int64()),
        ("copies", pa.int64()), ("open", pa.float64())]))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
                weights: Sequence[float] = WEIGHTS, seed: int = 1, whole_documents: bool = False) -> DataFrame:
    """One row per document: its id, ``size`` (words), ``source_size``, ``target`` (of
    its source, in words), ``copies`` (whole ones) and ``taken`` (words, repeats counted).

    A source's ``taken`` words meet its target to the word, for which one document
    is taken in part; with ``whole_documents`` they miss it by less than one document.

    Sources in code point order, null last, have the ``weights``, repeating. A null
    text has no words; documents without words are taken as often as their source's
    whole copies. The draws depend on ids and texts' sizes alone, so a rerun agrees
    whatever the partitioning; rows that repeat an id are decided one by one. Only
    one row per source reaches the driver. An empty table gives an empty result."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
                       F.col(source_col).cast("string").alias("source"))
    sized = materialize(rows.mapInArrow(_sizes, "id bigint, size bigint, source string"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("docs")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    targets = source_targets([r["n"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))])
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], r["n"], t) for r, t in zip(totals, targets, strict=True)],
        "source string, source_size bigint, target double")
    factor = F.coalesce(F.col("target") / F.expr("nullif(source_size, 0)"), F.lit(1.0))
    planned = (sized.join(plan.withColumnRenamed("source", "_source"),
                          F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
               .withColumn("copies", F.floor(factor + 1e-12))
               .withColumn("open", F.greatest(factor - F.col("copies"), F.lit(0.0))))
    whole = planned.withColumn("open", F.when((F.col("open") > 1e-12) & (F.col("size") > 0), F.col("open")))
    state = whole.select("id", "size", "source", F.xxhash64("id", "size", F.lit(seed)).alias("spot"), "copies", "open")
    bits = max(0, (max([r["docs"] for r in totals], default=1) // BLOCK).bit_length())
    settled = [state.where("open is null")]
    state = state.where("open is not null")
    while True:
        node = F.shiftrightunsigned(F.col("spot"), 64 - bits) if bits else F.lit(0).cast("bigint")
        step = (state.withColumn("node", node).repartition("source", "node")
                .sortWithinPartitions("source", "node", "spot", "id", "size")
                .mapInArrow(_settle(seed + bits, whole_documents and not bits), _ROW))
        if not bits:
            settled.append(step)
            break
        step = materialize(step)
        settled.append(step.where("open is null"))
        state, bits = step.where("open is not null"), max(0, bits - BLOCK.bit_length() + 1)
    taken = settled[0]
    for part in settled[1:]:
        taken = taken.union(part)
    return (taken.join(F.broadcast(plan.withColumnRenamed("source", "_source")),
                       F.col("source").eqNullSafe(F.col("_source")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size") + F.round(F.coalesce("open", F.lit(0.0)) * F.col("size")))
                    .cast("bigint").alias("taken")))


def repeat_to_mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, all columns kept. Rows are told
    apart by all of their columns, so null and repeated ids do no harm; rows alike in
    every column are taken as often as the mix takes them together. Rows without words
    are taken as often as their source's whole copies."""
    row, copies = unused_name(docs, "row"), unused_name(docs, "copies")
    rows = docs.withColumn(row, F.xxhash64(*docs.columns))
    taken = (mix_sources(rows, row, whole_documents=True, **options).groupBy(row).agg(F.sum("copies").alias(copies))
             .where(F.col(copies) > 0))
    return (rows.dropDuplicates([row, id_col]).join(taken, row)
            .withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns))


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix_sources(load(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
