"""Generated rows: sequences, seeded random values, rate-paced streams.

Random values are derived from the MD5 digest of a seed, the column name and
the row id, so a generated table is reproducible, splits across any number of
tasks, and can be recomputed by another engine. Generation runs on
``spark.range`` (one range split per task) or on the ``rate`` stream source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators.prefix import number_rows


def _digest(seed: int, name: str, row_id: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(name), row_id.cast("string")))


def random_int(seed: int, name: str, row_id: Column, low: int, high: int) -> Column:
    """Seeded integer in ``[low, high]``."""
    word = F.conv(F.substring(_digest(seed, name, row_id), 1, 15), 16, 10).cast("bigint")
    return (F.lit(low) + F.pmod(word, F.lit(high - low + 1))).cast("int")


def random_hex(seed: int, name: str, row_id: Column, length: int) -> Column:
    """Seeded string of ``length`` (at most 32) lower-case hex characters."""
    return F.substring(_digest(seed, name, row_id), 1, length)


def sequence_column(row_id: Column, start: int) -> Column:
    """``start``, ``start + 1``, ... by row id."""
    return (F.lit(start) + row_id).cast("int")


def generate(spark: SparkSession, rows: int, columns: Mapping[str, Column | tuple],
             partitions: int | None = None) -> DataFrame:
    """A bounded generated table. ``columns`` maps names to column expressions of
    the row id column ``id``, or to rule tuples: ``("sequence", start)``,
    ``("random", low, high, seed)`` or ``("hex", length, seed)``."""
    base = spark.range(0, rows, 1, partitions)
    return base.select(*[_rule(name, rule).alias(name) for name, rule in columns.items()])


def _rule(name: str, rule) -> Column:
    if isinstance(rule, Column):
        return rule
    kind = rule[0]
    rid = F.col("id")
    if kind == "sequence":
        return sequence_column(rid, rule[1])
    if kind == "random":
        return random_int(rule[3] if len(rule) > 3 else 0, name, rid, rule[1], rule[2])
    if kind == "hex":
        return random_hex(rule[2] if len(rule) > 2 else 0, name, rid, rule[1])
    raise ValueError(f"unknown rule {rule!r}")


def rate_stream(spark: SparkSession, rows_per_second: int, columns: Mapping[str, Column | tuple],
                rows: int | None = None) -> DataFrame:
    """A paced stream of generated rows (``rate`` source; ``value`` is the row id).
    Without ``rows`` the stream is unbounded."""
    stream = (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
              .withColumnRenamed("value", "id"))
    if rows is not None:
        stream = stream.where(F.col("id") < rows)
    return stream.select(*[_rule(name, rule).alias(name) for name, rule in columns.items()])


def shifted_readings(readings: DataFrame, name: str, key: str, ts: str,
                     shift_hours: int = 20) -> DataFrame:
    """Readings emitted as ``(name, key, ts - shift_hours)``: a ten-hex name, an
    integer key and a reading time moved into the past."""
    return readings.select(F.col(name).alias("name"), F.col(key).alias("key"),
                           (F.col(ts) - F.expr(f"INTERVAL {int(shift_hours)} HOURS")).alias("ts"))


def per_instance_emission(rows: DataFrame, instance: str, order_col: str, value: str,
                          row_limit: int | None = None) -> DataFrame:
    """Rows each parallel source instance emits: per instance numbered 0, 1, ... in
    ``order_col`` order, cut at ``row_limit`` when one is set (0 emits nothing)."""
    numbered = number_rows(rows.select(instance, order_col, value), [instance], order_col,
                           out="seq")
    if row_limit is not None:
        numbered = numbered.where(F.col("seq") < F.lit(row_limit))
    return numbered.select(F.col(instance).alias("instance"), "seq", F.col(value).alias("value"))


def parallel_generate(spark: SparkSession, instances: int, row_limit: int, length: int = 10,
                      seed: int = 0) -> DataFrame:
    """``instances`` source instances each emitting ``row_limit`` hex strings."""
    base = spark.range(0, instances * row_limit, 1, instances)
    return base.select((F.col("id") / row_limit).cast("int").alias("instance"),
                       (F.col("id") % row_limit).alias("seq"),
                       random_hex(seed, "value", F.col("id"), length).alias("value"))


def single_writer_flushes(df: DataFrame, position: str, value: str, flush_rows: int) -> DataFrame:
    """Group an ordered data set handed to one writer into flushes of
    ``flush_rows`` consecutive values; the remainder forms the last flush."""
    flush_no = (F.floor((F.col(position) - 1) / flush_rows) + 1).cast("bigint")
    grouped = (df.groupBy(flush_no.alias("flush_no"))
               .agg(F.sort_array(F.collect_list(F.struct(F.col(position).alias("p"),
                                                         F.col(value).alias("v"))))
                    .alias("_items")))
    return grouped.select("flush_no", F.transform("_items", lambda x: x["v"]).alias("items"))


def with_processing_time(df: DataFrame, name: str = "proctime") -> DataFrame:
    """Add the processing time of each row."""
    return df.withColumn(name, F.current_timestamp())


def insert_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The named columns an ``INSERT INTO t (cols) SELECT ...`` writes."""
    return df.select(*columns)


def sequence_strings(spark: SparkSession, n: int, prefix: str = "print-",
                     partitions: int | None = None) -> DataFrame:
    """The bounded data set ``prefix1`` .. ``prefixN`` with its 1-based position,
    generated across tasks."""
    return spark.range(1, n + 1, 1, partitions).select(
        F.col("id").alias("position"), F.concat(F.lit(prefix), F.col("id")).alias("value"))


def random_pick(seed: int, name: str, row_id: Column, values: Sequence[str]) -> Column:
    """A seeded pick from a fixed list of values."""
    choices = F.array(*[F.lit(v) for v in values])
    return F.element_at(choices, random_int(seed, name, row_id, 1, len(values)))
