"""Helpers for Arrow steps over partitions sorted by a key, and for helper columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``df`` has, in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Re-cut a partition's batches, sorted by the integer column ``key``, so that
    every table handed on holds all rows of the keys in it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(values[1:] != values[:-1]) + 1
        last = int(changes[-1]) if len(changes) else 0
        if held and held[-1].column(key)[-1].as_py() != values[0]:
            if not last:
                yield pa.Table.from_batches(held)
                held = []
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(values: np.ndarray) -> np.ndarray:
    """Start of every run of equal values, and the end of the last."""
    if not len(values):
        return np.zeros(1, dtype=np.int64)
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])


def fixed_rows(column: pa.ChunkedArray | pa.Array, dtype: str, width: int) -> np.ndarray:
    """A binary column of equally long values as a matrix, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(-1, width)
