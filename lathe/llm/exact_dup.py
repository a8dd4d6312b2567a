"""Equal texts, found by counting quotient filters.

Every partition packs the 64-bit fingerprints of its texts into a counting
quotient filter: the leading bits (the quotient) name a run, the run holds the
sorted remaining bits, and every remainder has a count. Filters of different
partitions merge without loss by merging the sorted remainders of equal runs.
Only texts whose fingerprint counts more than one go on to be compared byte by
byte; all others are known to be unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.grouped import group_bounds, unused_name, whole_groups
from lathe.llm.words import LOWER, slices, text_buffers
from lathe.operators.partitioning import materialize
from lathe.tables import load

#: Leading fingerprint bits that name a run: 16,384 runs, so that one run of a
#: corpus of ten billion texts still takes only a few megabytes.
QUOTIENT_BITS = 14
_REMAINDER_BITS = np.uint64(64 - QUOTIENT_BITS)
_REMAINDER = (np.uint64(1) << _REMAINDER_BITS) - np.uint64(1)
_FILTER = "quotient int, remainders binary, counts binary"


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            offsets, data = text_buffers(batch.column("text"))
            folded = memoryview(LOWER[data])
            digests = [hashlib.sha256(folded[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            fingerprints = np.frombuffer(b"".join(d[:8] for d in digests), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(digests, pa.binary()), pa.array(fingerprints)],
                ["id", "digest", "fingerprint"])


def _folded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            offsets, data = text_buffers(batch.column("text"))
            folded = LOWER[data].tobytes()
            texts = [folded[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            fingerprints = np.frombuffer(b"".join(hashlib.sha256(t).digest()[:8] for t in texts), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(fingerprints), pa.array(texts, pa.large_binary())],
                ["id", "fingerprint", "bytes"])


def _filter_rows(fingerprints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """The runs of a filter from its sorted distinct fingerprints."""
    quotients = (fingerprints >> _REMAINDER_BITS).astype(np.int32)
    remainders, bounds = fingerprints & _REMAINDER, group_bounds(quotients)
    runs = list(zip(bounds[:-1], bounds[1:], strict=True))
    return pa.RecordBatch.from_arrays([
        pa.array(quotients[bounds[:-1]]),
        pa.array([remainders[a:b].tobytes() for a, b in runs], pa.binary()),
        pa.array([counts[a:b].tobytes() for a, b in runs], pa.binary()),
    ], ["quotient", "remainders", "counts"])


def _build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [b.column("fingerprint").to_numpy().view(np.uint64) for b in batches if b.num_rows]
    if parts:
        yield _filter_rows(*np.unique(np.concatenate(parts), return_counts=True))


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "quotient"):
        remainders = np.frombuffer(b"".join(table.column("remainders").to_pylist()), dtype=np.uint64)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), dtype=np.int64)
        sizes = [len(x.as_py()) // 8 for x in table.column("remainders")]
        high = np.repeat(table.column("quotient").to_numpy().astype(np.uint64) << _REMAINDER_BITS, sizes)
        fingerprints = high | remainders
        order = np.argsort(fingerprints, kind="stable")
        starts = group_bounds(fingerprints[order])[:-1]
        yield _filter_rows(fingerprints[order][starts], np.add.reduceat(counts[order], starts))


def counting_filter(fingerprints: DataFrame) -> DataFrame:
    """The counting quotient filter of the bigint column ``fingerprint``: one row per
    run, with its sorted remainders and their counts."""
    built = fingerprints.select("fingerprint").mapInArrow(_build, _FILTER)
    return built.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(_merge, _FILTER)


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.frombuffer(row["counts"], dtype=np.int64)
            low = np.frombuffer(row["remainders"], dtype=np.uint64)[counts > 1]
            if len(low):
                found = (np.uint64(row["quotient"]) << _REMAINDER_BITS) | low
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["fingerprint"])


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id`` (the largest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes are, after A-Z became lower case; a null text
    counts as empty. Rows that repeat an id with an equal text count towards the
    group and share its verdict. A null id is kept only in a group without any
    other id. Other columns are not read; an empty table gives an empty result."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    digests = materialize(rows.mapInArrow(_digests, "id bigint, digest binary, fingerprint bigint"))
    repeated = counting_filter(digests).mapInArrow(_repeated, "fingerprint bigint")
    groups = (rows.mapInArrow(_folded, "id bigint, fingerprint bigint, bytes binary")
              .join(repeated, "fingerprint", "left_semi")
              .groupBy("bytes").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select(F.unhex(F.sha2("bytes", 256)).alias("digest"), "keep_id", "group_size"))
    found = digests.join(groups, "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept. Null and empty
    texts are equal. Of rows that repeat an id and text one stays, a row without an id
    only if no other has its text."""
    name = unused_name(docs, "kept_id")
    kept = equal_texts(docs, id_col, text_col).where("kept").select(F.col(id_col).alias(name)).distinct()
    return (docs.join(kept, F.col(id_col).eqNullSafe(F.col(name)), "left_semi")
            .dropDuplicates([id_col, text_col]))


def equal_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return equal_texts(load(spark, data_dir, "documents"))
