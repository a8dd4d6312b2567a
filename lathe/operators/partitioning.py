"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_few_splits(df: DataFrame, min_fraction: float = 0.5) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when its input has fewer
    splits than ``min_fraction`` of it (a few large files, or one row group), so
    a CPU-heavy per-row step that follows runs on every core. With a normal
    many-file input this is a no-op and adds no shuffle."""
    try:
        splits = df.rdd.getNumPartitions()
        cores = df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        return df
    if splits < cores * min_fraction:
        return df.repartition(cores)
    return df


# Logical operators that make re-reading a DataFrame cheap: re-running them is a
# scan plus per-row expressions.
_CHEAP_NODES = {"Project", "Filter", "Relation", "LogicalRDD", "Union", "LocalRelation",
                "Range", "SubqueryAlias"}


def _operators(df: DataFrame) -> set[str]:
    text = df._jdf.queryExecution().optimizedPlan().toString()
    names = set()
    for line in text.splitlines():
        stripped = line.lstrip(" :+-!")
        if stripped:
            names.add(stripped.split(" ")[0].split("[")[0])
    return names


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the
    shared checkpoint folder (``spark.checkpoint.dir``). Later uses read the
    checkpoint instead of re-running the plan, and a lost executor does not
    force a recomputation from the sources."""
    from lathe.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def reuse_safe(df: DataFrame) -> DataFrame:
    """``df`` itself when re-reading it is cheap, else a materialized copy; for
    operators that read their input more than once."""
    try:
        if _operators(df) <= _CHEAP_NODES:
            return df
    except Exception:
        return df
    return materialize(df)
