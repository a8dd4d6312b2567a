"""Co-group of two keyed data sets: each left value paired with the key's last
right value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.operators.broadcast import broadcast_if_small
from lathe.operators.latest import latest_by_key


def _last_right(right: DataFrame, key: str, order: str, value: str) -> DataFrame:
    last = latest_by_key(right.select(key, order, value), [key], [order])
    return last.select(key, F.col(value).alias("_cg_v"), F.lit(True).alias("_cg_has"))


def cogroup_last(left: DataFrame, right: DataFrame, key: str, left_order: str,
                 left_value: str, right_order: str, right_value: str,
                 items: str = "items", default=0) -> DataFrame:
    """One row per key present on either side: ``key`` and ``items``, the left
    values ordered by ``left_order``, each paired with the right value of the
    greatest ``right_order`` (or ``default`` when the key has no right row). Keys
    with only right rows get an empty list. The true key is always reported.
    """
    last = _last_right(right, key, right_order, right_value)
    grouped = (left.groupBy(key)
               .agg(F.sort_array(F.collect_list(F.struct(F.col(left_order).alias("o"),
                                                         F.col(left_value).alias("v"))))
                    .alias("_cg_l")))
    joined = grouped.join(last, key, "full")
    price = F.when(F.col("_cg_has"), F.col("_cg_v")).otherwise(F.lit(default))
    pairs = F.transform(F.coalesce(F.col("_cg_l"), F.array()),
                        lambda x: F.struct(x["v"].alias(left_value), price.alias(right_value)))
    return joined.select(key, pairs.alias(items))


def cogroup_last_flat(left: DataFrame, right: DataFrame, key: str, left_order: str,
                      left_value: str, right_order: str, right_value: str,
                      default=0) -> DataFrame:
    """The same pairing, one row per left row, so a hot key is spread over tasks
    instead of forming one list. The right side is reduced to one row per key
    first; it is broadcast when its size estimate is small."""
    last = broadcast_if_small(_last_right(right, key, right_order, right_value))
    joined = left.join(last, key, "left")
    price = F.when(F.col("_cg_has"), F.col("_cg_v")).otherwise(F.lit(default))
    return joined.select(key, left_order, left_value, price.cast(right.schema[right_value].dataType)
                         .alias(right_value))
