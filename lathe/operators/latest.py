"""Keep-the-last-row and distinct-key operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    Implemented as ``max`` over a struct led by the order columns, which Spark
    aggregates partially on the map side, so a hot key costs one partial row per
    task instead of shipping all its rows to one reducer. Ties on ``order_by``
    are broken by the remaining columns, which makes the choice deterministic.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in (columns or df.columns) if c not in keys and c not in order_by]
    packed = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    wanted = [c for c in (columns or df.columns)]
    return out.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in wanted])


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each distinct key once, rows with any null key part left out (a null key
    is never looked up)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.select(*keys).where(cond).distinct()
