"""Dimension lookups: enrich facts from the latest version of dimension rows.

All lookups keep one output row per fact (left) or per matched fact (inner).
The dimension is first reduced to its latest version per key with a partial
aggregate, then joined. The reduced side is broadcast only when its size
estimate is small; otherwise Spark shuffles both sides (and adaptive execution
may still broadcast after measuring). Facts are never collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.operators.broadcast import broadcast_if_small
from lathe.operators.latest import latest_by_key


def _reduced_dimension(dim: DataFrame, dim_keys: Sequence[str], order_by: Sequence[str],
                       values: Sequence[str], prefix: str) -> DataFrame:
    cond = F.lit(True)
    for k in dim_keys:
        cond = cond & F.col(k).isNotNull()
    cols = list(dict.fromkeys([*dim_keys, *order_by, *values]))
    latest = latest_by_key(dim.where(cond).select(*cols), dim_keys, order_by)
    return latest.select(*[F.col(c).alias(f"{prefix}{c}") for c in cols],
                         F.lit(True).alias(f"{prefix}hit"))


def _join_condition(facts: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]],
                    prefix: str) -> Column:
    cond = F.lit(True)
    for fact_col, dim_col in on:
        left, right = facts[fact_col], dim[f"{prefix}{dim_col}"]
        if facts.schema[fact_col].dataType != dim.schema[f"{prefix}{dim_col}"].dataType:
            left, right = left.cast("string"), right.cast("string")
        cond = cond & (left == right)
    return cond


def lookup(facts: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]],
           assign: Mapping[str, str], order_by: Sequence[str] = ("update_time",),
           how: str = "left") -> DataFrame:
    """Join each fact to the latest dimension row matching on every ``(fact_col,
    dim_col)`` pair. A matched fact gets ``fact_col := dim_col`` for each entry
    of ``assign`` (a null dimension value overwrites); an unmatched fact keeps
    its values (``how="left"``) or is dropped (``how="inner"``). Null keys never
    match."""
    prefix = "_lk_"
    reduced = broadcast_if_small(_reduced_dimension(dim, [d for _, d in on], order_by,
                                                    list(assign.values()), prefix))
    joined = facts.join(reduced, _join_condition(facts, reduced, on, prefix), how)
    hit = F.col(f"{prefix}hit")
    out = [F.when(hit, F.col(f"{prefix}{assign[c]}")).otherwise(facts[c]).alias(c)
           if c in assign else facts[c] for c in facts.columns]
    return joined.select(*out)


def lookup_any(facts: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]],
               assign: Mapping[str, str], order_by: str = "update_time") -> DataFrame:
    """Left lookup where a dimension row matches when *any* one pair matches. The
    newest row (greatest ``order_by``) among all matches wins.

    Rather than a join on an OR condition (a nested-loop join), the facts are
    joined once per pair to that pair's newest row, and the newer of the
    candidates is kept, so each join stays an equi-join."""
    current = facts
    picks = []
    for i, (fact_col, dim_col) in enumerate(on):
        prefix = f"_la{i}_"
        reduced = broadcast_if_small(_reduced_dimension(dim, [dim_col], [order_by],
                                                        list(assign.values()), prefix))
        current = current.join(reduced, _join_condition(current, reduced, [(fact_col, dim_col)],
                                                        prefix), "left")
        picks.append(F.when(F.col(f"{prefix}hit"), F.struct(
            F.col(f"{prefix}{order_by}").alias("o"),
            *[F.col(f"{prefix}{v}").alias(f"v{j}") for j, v in enumerate(assign.values())])))
    best = F.greatest(*picks) if len(picks) > 1 else picks[0]
    current = current.withColumn("_la_best", best)
    names = list(assign.keys())
    out = [F.when(F.col("_la_best").isNotNull(), F.col(f"_la_best.v{names.index(c)}")).otherwise(F.col(c))
           .alias(c) if c in assign else F.col(c) for c in facts.columns]
    return current.select(*out)
