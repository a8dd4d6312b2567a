"""Size-checked broadcast.

A side is broadcast only when the optimizer's size estimate for it (file sizes
for scans, propagated through filters and aggregates) is under a limit. Above
the limit the plan is left as a shuffle join, and adaptive execution may still
switch to a broadcast once it has measured the real shuffle size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None if unknown."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(stats.sizeInBytes().toString())
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit_bytes: int = DEFAULT_LIMIT_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when its estimated size is known and under the limit."""
    size = estimated_bytes(df)
    if size is not None and size <= limit_bytes:
        return F.broadcast(df)
    return df
