"""Tables and SQL over streams: views, computed columns, watermarks, inserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def register_view(df: DataFrame, name: str, fields: Mapping[str, str]) -> DataFrame:
    """Register ``df`` (batch or streaming) as view ``name`` declaring only
    ``fields`` (view column -> source column); other columns are not visible."""
    view = df.select(*[F.col(src).alias(dst) for dst, src in fields.items()])
    view.createOrReplaceTempView(name)
    return view


def query_view(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL over registered views; over a streaming view the result streams."""
    return spark.sql(sql)


def zero_delay_watermark(df: DataFrame, column: str) -> DataFrame:
    """Declare a watermark with no delay on ``column`` (a computed clock column)."""
    return df.withWatermark(column, "0 seconds")


def with_columns(df: DataFrame, computed: Mapping[str, Column]) -> DataFrame:
    """Computed columns such as processing time (``F.current_timestamp()``) or the
    local clock (``F.localtimestamp()``)."""
    return df.withColumns(dict(computed))


def insert_into(stream: DataFrame, table: str, columns: Sequence[str], checkpoint: str,
                trigger: Mapping | None = None):
    """Continuously append the named columns of a stream into table ``table``.
    Progress is kept in ``checkpoint``, so a restarted query neither loses nor
    repeats rows."""
    writer = (stream.select(*columns).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.toTable(table)
