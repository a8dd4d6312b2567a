"""Even shards from size-weighted sampled splitters.

Keys are sampled in proportion to their rows' sizes, quantiles of the sample
split the key space into ranges of about equal bytes, and ranges that turn out
overfull are split again. Within each range rows get their exact place by a
running total, so shards differ by less than one row's size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.operators.partitioning import materialize
from lathe.tables import load

SHARDS = 40
#: Bytes that a row takes beside its text.
ROW_BYTES = 16
#: Bytes of text that a range holds, about; its rows without text sort in one task.
RANGE_BYTES = 1 << 30
#: Sampled keys per range.
SAMPLES = 32


def _draw(rows: DataFrame, per_byte: float, seed: int) -> list[tuple[int, float]]:
    """Sampled (key, weight) pairs: about ``per_byte`` per byte, larger rows likelier."""
    chance = F.col("size") * F.lit(per_byte)
    uniform = F.pmod(F.xxhash64("key", "id", F.lit(seed)), F.lit(1 << 31)) / F.lit(float(1 << 31))
    drawn = rows.where(uniform < chance).select("key", F.greatest(chance, F.lit(1.0)).alias("w"))
    return sorted((r["key"], r["w"]) for r in drawn.toLocalIterator())


def _quantiles(sample: list[tuple[int, float]], parts: int) -> np.ndarray:
    """Keys that cut a sorted weighted sample into ``parts`` of equal weight."""
    if not sample or parts < 2:
        return np.zeros(0, dtype=np.int64)
    weight = np.cumsum([w for _, w in sample])
    at = np.searchsorted(weight, weight[-1] * np.arange(1, parts) / parts)
    return np.unique(np.array([sample[i][0] for i in np.minimum(at, len(sample) - 1)], dtype=np.int64))


def _ranged(rows: DataFrame, splitters: np.ndarray) -> DataFrame:
    def find(key):
        import pandas as pd

        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype(np.int64))

    return rows.withColumn("range", F.pandas_udf(find, "bigint")(F.col("key")))


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                  shards: int = SHARDS, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per document: its id, ``size`` (bytes of the text plus 16),
    ``text_crc32``, ``shard`` from 0 and ``slot`` (its place in the shard, from 0).

    Shards have almost equal bytes. Documents are ordered by a hash of the text and
    then of the id, so equal texts lie side by side and a group of copies too large
    for one range or shard runs on in the next. A null text counts as empty, rows
    that repeat an id are placed one by one, a null id is placed like any other, and
    an empty table gives an empty result. Only samples and one total per range and
    shard reach the driver."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.xxhash64(text).bitwiseAND(F.lit(~0xFFFFFF)).bitwiseOR(
        F.xxhash64(F.col(id_col)).bitwiseAND(F.lit(0xFFFFFF)))
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key")))
    total = rows.agg(F.sum("size")).first()[0] or 1
    goal = min(range_bytes, total / (4 * shards))
    splitters = _quantiles(_draw(rows, SAMPLES / goal, 0), int(np.ceil(total / goal)))
    seed = 0
    while True:
        seed += 1
        ranged = _ranged(rows, splitters)
        held = {r["range"]: (r["bytes"], r["n"]) for r in
                ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()}
        overfull = [k for k, (size, n) in held.items() if size > 2 * goal and n > 1]
        if not overfull or seed > 8:
            break
        found = _draw(ranged.where(F.col("range").isin(overfull)), SAMPLES / goal, seed)
        cuts = [splitters]
        places = np.searchsorted(splitters, [k for k, _ in found], side="right")
        for k in overfull:
            inside = [s for s, place in zip(found, places, strict=True) if place == k]
            cuts.append(_quantiles(inside, int(np.ceil(held[k][0] / goal))))
        finer = np.unique(np.concatenate(cuts))
        if len(finer) == len(splitters):
            break
        splitters = finer
    before, offsets = [0, 0], []
    for k in sorted(held):
        offsets.append((k, *before))
        before = [before[0] + held[k][0], before[1] + held[k][1]]
    starts = docs.sparkSession.createDataFrame(offsets, "range bigint, bytes_before bigint, rows_before bigint")
    order = Window.partitionBy("range").orderBy("key", "id", "size")
    reached = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = 2 * (F.col("bytes_before") + F.col("reached")) - F.col("size")
    placed = materialize(
        ranged.withColumn("reached", reached).withColumn("nth", F.row_number().over(order))
        .join(F.broadcast(starts), "range")
        .select("id", "size", "text_crc32", F.floor(middle * shards / F.lit(2 * total)).cast("int").alias("shard"),
                (F.col("rows_before") + F.col("nth") - 1).alias("place")))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def sharding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, by the law that shards have equal bytes."""
    return assign_shards(load(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
