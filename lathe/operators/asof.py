"""As-of enrichment from a changing configuration feed.

A fact sees the configuration updates of its key that arrived strictly before
it; its value is the one carried by the greatest version seen so far. The
greatest version seen is a running maximum over the merged, time-ordered
facts and updates of each key, computed with the parallel ``prior_max`` helper
(facts contribute nothing to the maximum). The value of that version is then
looked up by ``(key, version)``. No per-key sort of all facts and no
range join is needed, so a busy key does not pin one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.operators.broadcast import broadcast_if_small
from lathe.operators.latest import latest_by_key
from lathe.operators.partitioning import materialize
from lathe.operators.prefix import prior_max

#: Most ticks of one key that are written out together, and rows of snapshots per task.
PIECE_TICKS = 4096
TASK_ROWS = 4_000_000


def _with_version_seen(facts: DataFrame, updates: DataFrame, key: str, fact_time: str,
                       update_time: str, version: str, inclusive: bool) -> DataFrame:
    """The facts with their key (``_ao_k``) and its greatest version that arrived before
    them (``_ao_seen``); with ``inclusive``, one that arrived at the same time counts too."""
    f = facts.select(*[F.col(c) for c in facts.columns],
                     F.col(key).alias("_ao_k"), F.col(fact_time).alias("_ao_t"),
                     F.lit(None).cast(updates.schema[version].dataType).alias("_ao_v"),
                     F.lit(True).alias("_ao_fact"))
    u = updates.select(*[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in facts.columns],
                       F.col(key).alias("_ao_k"), F.col(update_time).alias("_ao_t"),
                       F.col(version).alias("_ao_v"), F.lit(False).alias("_ao_fact"))
    seen = prior_max(f.unionByName(u), "_ao_t", "_ao_v", keys=["_ao_k"], out="_ao_seen",
                     inclusive=inclusive)
    return seen.where(F.col("_ao_fact"))


def version_as_of(facts: DataFrame, updates: DataFrame, key: str, fact_time: str,
                  update_time: str, version: str, out: str) -> DataFrame:
    """Add ``out``: the greatest version of the fact's key that arrived at or before the
    fact's time, null when there is none."""
    seen = _with_version_seen(facts, updates, key, fact_time, update_time, version, True)
    return seen.select(*[F.col(c) for c in facts.columns], F.col("_ao_seen").alias(out))


def enrich_as_of(facts: DataFrame, updates: DataFrame, key: str, fact_time: str,
                 update_time: str, version: str, value: str, out: str | None = None) -> DataFrame:
    """Add ``out`` (default ``value``) to every fact row; null before the key's
    first update. Resent versions change nothing; keys are never deleted."""
    out = out or value
    facts_seen = _with_version_seen(facts, updates, key, fact_time, update_time, version, False)
    versions = latest_by_key(updates.select(key, version, value), [key, version], [value])
    versions = broadcast_if_small(versions.select(F.col(key).alias("_ao_k"),
                                                  F.col(version).alias("_ao_seen"),
                                                  F.col(value).alias("_ao_value")))
    joined = facts_seen.join(versions, ["_ao_k", "_ao_seen"], "left")
    return joined.select(*[F.col(c) for c in facts.columns], F.col("_ao_value").alias(out))


def current_snapshot(updates: DataFrame, key: str, version: str, value: str,
                     update_time: str) -> DataFrame:
    """The latest version of every key that has any update."""
    latest = latest_by_key(updates.select(key, version, update_time, value), [key],
                           [version, update_time])
    return latest.select(key, value, version)



def periodic_snapshots(updates: DataFrame, key: str, version: str, value: str,
                       update_time: str, every_seconds: int = 20) -> DataFrame:
    """The whole configuration snapshot re-emitted on every tick of a fixed
    interval, over the span the updates cover: one row per (tick, key) for every
    key configured before the tick, with the value of its greatest version.

    Each key's history is cut into intervals between version increases. The ticks an
    interval covers are dealt over the tasks in pieces of at most ``PIECE_TICKS``, and
    only then written out: a few updates stand for very many rows, so tasks are sized by
    the rows they return and not by the updates they read. No tick table is joined to the
    keys."""
    step = every_seconds * 1_000_000
    end = updates.agg(F.max(update_time)).first()[0]
    if end is None:
        return updates.sparkSession.createDataFrame(
            [], f"tick_ts timestamp, {key} {updates.schema[key].dataType.simpleString()}, "
                f"{value} string, {version} bigint")
    end_us = F.unix_micros(F.lit(end).cast("timestamp")) + F.lit(step)
    per_instant = (updates.groupBy(key, update_time)
                   .agg(F.max(F.struct(version, value)).alias("_ps")))
    per_instant = per_instant.withColumn("_ps_v", F.col("_ps")[version])
    seen = prior_max(per_instant, update_time, "_ps_v", keys=[key], out="_ps_before")
    raises = seen.where(F.col("_ps_before").isNull() | (F.col("_ps_v") > F.col("_ps_before")))
    following = Window.partitionBy(key).orderBy(update_time)
    stop_us = F.coalesce(F.unix_micros(F.lead(update_time).over(following)), end_us)
    # Ticks are numbered from the epoch.
    intervals = materialize(raises.select(
        F.col(key), F.col("_ps")[value].alias(value), F.col("_ps_v").alias(version),
        (F.floor(F.unix_micros(update_time) / step) + 1).alias("_ps_first"),
        F.floor((stop_us - 1) / step).alias("_ps_last")).where("_ps_first <= _ps_last"))
    n_rows = intervals.agg(F.sum(F.col("_ps_last") - F.col("_ps_first") + 1)).first()[0] or 0
    pieces = intervals.withColumn("_ps_piece", F.explode(F.sequence(
        F.floor(F.col("_ps_first") / PIECE_TICKS), F.floor(F.col("_ps_last") / PIECE_TICKS))))
    n_tasks = n_rows // TASK_ROWS + updates.sparkSession.sparkContext.defaultParallelism
    dealt = pieces.repartitionByRange(n_tasks, "_ps_piece", key)
    begin = F.col("_ps_piece") * PIECE_TICKS
    ticks = dealt.select(key, value, version, F.explode(F.sequence(
        F.greatest("_ps_first", begin), F.least("_ps_last", begin + (PIECE_TICKS - 1)))).alias("_ps_tick"))
    return ticks.select(F.timestamp_micros(F.col("_ps_tick") * step).alias("tick_ts"), key, value, version)
