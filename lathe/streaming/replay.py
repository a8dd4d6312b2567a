"""Replaying a table as a stream, in arrival order.

``stage_in_arrival_order`` writes a table into numbered parquet files, one per
slice of arrival time, so that a file stream read with ``maxFilesPerTrigger=1``
delivers it micro-batch by micro-batch in the order it arrived. The slices are
written by one distributed job (``partitionBy`` on the slice number), not on
the driver. The target folder is a parameter; on a cluster it belongs on shared
storage, e.g. under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stage_in_arrival_order(df: DataFrame, arrival_col: str, folder: str,
                           slice_seconds: int = 3600) -> str:
    """Write ``df`` under ``folder`` in slices of ``slice_seconds`` of arrival
    time; returns the folder. File names sort in arrival order."""
    sliced = df.withColumn("slice", F.floor(F.unix_seconds(F.col(arrival_col)) / slice_seconds)
                           .cast("long"))
    (sliced.repartition("slice").write.mode("errorifexists").partitionBy("slice")
     .parquet(folder))
    order_files_by_slice(df.sparkSession, folder)
    return folder


def with_end_of_input(df: DataFrame, clock: str, seconds: float) -> DataFrame:
    """``df`` and one more row ``seconds`` after its last, null in all other columns. It moves
    a stream's clock on, so that all timers set before come due and no state is left
    behind; readers drop it by its null key."""
    after = F.max(clock) + F.expr(f"INTERVAL {int(seconds * 1_000_000)} MICROSECONDS")
    end = df.agg(after.alias(clock)).where(F.col(clock).isNotNull())
    return df.unionByName(end, allowMissingColumns=True)


def order_files_by_slice(spark: SparkSession, folder: str) -> None:
    """Stamp the staged files' modification times in slice order. The file
    source reads oldest files first, while the parallel write finished them in
    any order. Only file metadata is touched."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(folder + "/slice=*/*.parquet"))
    paths = sorted((int(st.getPath().getParent().getName().split("=", 1)[1]), st.getPath().toString())
                   for st in statuses)
    base = 1_000_000_000_000
    for i, (_, path) in enumerate(paths):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(path), base + i * 1000, -1)


def read_replay(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Stream a staged folder slice by slice (oldest first)."""
    return (spark.readStream.schema(schema.add("slice", "long") if "slice" not in schema.names
                                    else schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(folder)
            .drop("slice"))


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """Stream one table file of a data folder as it is (one micro-batch)."""
    schema = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).schema
    return (spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
            .option("maxFilesPerTrigger", files_per_batch).parquet(data_dir))
