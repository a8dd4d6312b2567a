"""Exact running maxima ordered by time, computed without a global sort.

``prior_max`` gives every row the greatest value among rows of the same key
whose time is strictly earlier (or at or before, with ``inclusive=True``).
A plain ``max().over(Window.orderBy(t))`` would move all rows into one task.
Instead the work is split into three levels that each stay small:

1. rows within one second, a window partitioned by ``(keys, second)``;
2. seconds within one hour, over one summary row per second;
3. hours, over one summary row per hour and key.

The levels are joined back on ``(keys, second)``. The row-level window reuses
the join's hash partitioning, so the large side is shuffled once. Level 3 is
bounded by the time span covered, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.operators.partitioning import reuse_safe

_US_PER_SEC = 1_000_000


def prior_max(df: DataFrame, order_col: str, value_col: str, keys: Sequence[str] = (),
              out: str = "prior_max", inclusive: bool = False) -> DataFrame:
    """Add ``out``: max of ``value_col`` over rows of the same ``keys`` ordered
    before this row by ``order_col`` (a timestamp). Null values are ignored.
    Rows with a null ``order_col`` get null."""
    keys = list(keys)
    o, sec, hr = "_pm_o", "_pm_sec", "_pm_hr"
    df = reuse_safe(df)
    base = (df.withColumn(o, F.unix_micros(F.col(order_col)))
              .withColumn(sec, F.floor(F.col(o) / F.lit(_US_PER_SEC))))

    per_sec = (base.groupBy(*keys, sec).agg(F.max(value_col).alias("_pm_s"))
               .withColumn(hr, F.floor(F.col(sec) / F.lit(3600))))
    in_hour = Window.partitionBy(*keys, hr).orderBy(sec).rowsBetween(Window.unboundedPreceding, -1)
    per_sec = per_sec.withColumn("_pm_m1", F.max("_pm_s").over(in_hour))
    per_hr = per_sec.groupBy(*keys, hr).agg(F.max("_pm_s").alias("_pm_h"))
    hours = (Window.partitionBy(*keys) if keys else Window).orderBy(hr) \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_hr = per_hr.withColumn("_pm_m2", F.max("_pm_h").over(hours)).drop("_pm_h")
    sec_prior = (per_sec.join(per_hr, keys + [hr])
                 .select(*keys, sec, F.greatest("_pm_m1", "_pm_m2").alias("_pm_ps")))

    joined = base.join(sec_prior, keys + [sec], "left")
    upper = 0 if inclusive else -1
    in_sec = Window.partitionBy(*keys, sec).orderBy(o).rangeBetween(Window.unboundedPreceding, upper)
    result = joined.withColumn(
        out, F.when(F.col(o).isNotNull(),
                    F.greatest(F.max(value_col).over(in_sec), F.col("_pm_ps"))))
    return result.drop(o, sec, "_pm_ps")


def number_rows(df: DataFrame, keys: Sequence[str], time_col: str, order: Sequence[str] = (),
                out: str = "seq") -> DataFrame:
    """Add ``out``: 0, 1, 2, ... per ``keys`` in ``time_col`` order (ties by
    ``order``, then arbitrary). Rows are numbered within (keys, hour) by a window,
    and each hour is offset by the row counts of the key's earlier hours, so no
    task sorts a whole key. Rows with null time are numbered after all others
    in their key."""
    keys = list(keys)
    hr = "_nr_hr"
    df = reuse_safe(df)
    base = df.withColumn(hr, F.coalesce(F.floor(F.unix_micros(F.col(time_col)) / F.lit(3_600_000_000)),
                                        F.lit(2 ** 62)))
    within = Window.partitionBy(*keys, hr).orderBy(F.col(time_col).asc_nulls_last(), *order)
    counts = base.groupBy(*keys, hr).agg(F.count(F.lit(1)).alias("_nr_n"))
    earlier = (Window.partitionBy(*keys) if keys else Window).orderBy(hr) \
        .rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_nr_off", F.coalesce(F.sum("_nr_n").over(earlier), F.lit(0))) \
        .drop("_nr_n")
    numbered = base.join(counts, keys + [hr]).withColumn(
        out, (F.col("_nr_off") + F.row_number().over(within) - 1).cast("bigint"))
    return numbered.drop(hr, "_nr_off")


def running_total(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                  out: str = "running_total", inclusive: bool = True) -> DataFrame:
    """Add ``out``: the sum of ``value_col`` over rows of the same ``keys`` up to
    this row in ``order_col`` (a timestamp, unique per key) order, this row
    included unless ``inclusive=False``. Summed within each day by a window and
    offset by the totals of the key's earlier days, so no task holds a whole
    key's history."""
    keys = list(keys)
    df = reuse_safe(df)
    day = "_rt_day"
    base = df.withColumn(day, F.date_trunc("day", F.col(order_col)))
    upper = Window.currentRow if inclusive else -1
    in_day = Window.partitionBy(*keys, day).orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, upper)
    days = base.groupBy(*keys, day).agg(F.sum(value_col).alias("_rt_n"))
    earlier = (Window.partitionBy(*keys) if keys else Window).orderBy(day) \
        .rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_rt_off", F.coalesce(F.sum("_rt_n").over(earlier), F.lit(0))) \
        .drop("_rt_n")
    joined = base.join(days, keys + [day])
    total = F.col("_rt_off") + F.coalesce(F.sum(value_col).over(in_day), F.lit(0))
    return joined.withColumn(out, total).drop(day, "_rt_off")
