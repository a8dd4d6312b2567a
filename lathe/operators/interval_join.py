"""Interval joins: pairs with equal keys whose times lie within a bounded range.

``left.ts + lower <= right.ts <= left.ts + upper``. A plain equi-join on the key
with a range filter compares every left row of a key with every right row of
that key, which is quadratic for a busy key. Here both sides also carry a time
bucket as wide as the range: a right row has one bucket, a left row is exploded
into the (at most two) buckets its range touches. The join is then an
equi-join on ``(key, bucket)`` plus the exact range test, and every pair is
found exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  lower_seconds: int = -10, upper_seconds: int = 0) -> DataFrame:
    """Inner interval join; both bounds inclusive. Null keys or times never match.

    ``left`` and ``right`` must have distinct column names apart from ``key``.
    """
    width_us = max(upper_seconds - lower_seconds, 1) * 1_000_000
    lo_us, hi_us = lower_seconds * 1_000_000, upper_seconds * 1_000_000
    lus = F.unix_micros(F.col(left_ts))
    l = (left.where(F.col(key).isNotNull() & F.col(left_ts).isNotNull())
         .withColumn("_ij_b", F.explode(F.sequence(F.floor((lus + lo_us) / width_us),
                                                   F.floor((lus + hi_us) / width_us)))))
    r = (right.where(F.col(key).isNotNull() & F.col(right_ts).isNotNull())
         .withColumn("_ij_b", F.floor(F.unix_micros(F.col(right_ts)) / width_us)))
    cond = ((l[key] == r[key]) & (l["_ij_b"] == r["_ij_b"])
            & (r[right_ts] >= l[left_ts] + F.expr(f"INTERVAL {lower_seconds} SECONDS"))
            & (r[right_ts] <= l[left_ts] + F.expr(f"INTERVAL {upper_seconds} SECONDS")))
    joined = l.join(r, cond, "inner")
    return joined.select(l[key].alias(key), *[l[c] for c in left.columns if c != key],
                         *[r[c] for c in right.columns if c != key])


def restamp_to_window_end(df: DataFrame, ts: str, seconds: int, out: str) -> DataFrame:
    """Add ``out``: the last instant (end minus 1 µs) of the epoch-aligned tumbling
    window holding ``ts``; rows with null time are dropped."""
    w = F.window(ts, f"{seconds} seconds")
    return (df.where(F.col(ts).isNotNull())
            .withColumn(out, w.end - F.expr("INTERVAL 1 MICROSECOND")))
