"""Statistics for quality control: rankings with cumulative shares and control charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.operators.partitioning import materialize


def ranked_shares(df: DataFrame, group: str, item: str, amount: str, total: str = "sum_amount") -> DataFrame:
    """Rank the items of every group by their summed ``amount``, the greatest first and ties
    by ``item``. ``cumulative_share`` is the part of the group's sum that this and all
    earlier items hold. Rows are summed before they are ranked, so a window holds one
    row per item, however many rows a group has. Amounts must be above 0."""
    sums = df.groupBy(group, item).agg(F.sum(amount).alias(total))
    whole = Window.partitionBy(group)
    ranked = whole.orderBy(F.col(total).desc(), F.col(item))
    so_far = F.sum(total).over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return sums.select(group, item, total, F.row_number().over(ranked).alias("position"),
                       (so_far / F.sum(total).over(whole)).alias("cumulative_share"))


def hourly_control_chart(df: DataFrame, group: str, time: str) -> DataFrame:
    """A c-chart of the hourly number of rows of every group.

    The chart's hours are those in which any group has a row; a group without rows in
    one of them counts 0 there. ``center`` is the group's mean over these hours, and the
    limits lie 3 times its square root away, the lower one at 0 or above. A count beyond
    a limit is ``out_of_control``. The list of hours is one value, bounded by the time
    span that the rows cover, not by their number."""
    counts = materialize(df.groupBy(F.window(time, "1 hour")["start"].alias("window_start"), group)
                         .agg(F.count(F.lit(1)).alias("n_records")))
    hours = counts.agg(F.collect_set("window_start").alias("hours")).scalar()
    cells = (counts.groupBy(group).agg(F.sum("n_records").alias("_total"))
             .select(group, (F.col("_total") / F.size(hours)).alias("center"),
                     F.explode(hours).alias("window_start")))
    spread = 3 * F.sqrt("center")
    chart = cells.join(counts, [group, "window_start"], "left").select(
        "window_start", group, F.coalesce("n_records", F.lit(0)).alias("n_records"), "center",
        F.greatest(F.col("center") - spread, F.lit(0.0)).alias("lower_limit"),
        (F.col("center") + spread).alias("upper_limit"))
    return chart.withColumn("out_of_control", (F.col("n_records") < F.col("lower_limit"))
                            | (F.col("n_records") > F.col("upper_limit")))
