"""Loading the named input tables from a data folder.

Every job takes the folder as an argument; a table ``name`` lives in
``<folder>/<name>.parquet``. Parquet scans keep projection and filter pushdown,
so a job that needs two columns reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PROJECT_TABLES = (
    "defect_topic", "defect_codes", "station_ticks", "station_deliveries", "station_config",
    "lookup_facts", "account_lines", "account_workbooks",
    "product_names", "product_prices",
)


def table_path(data_dir: str, name: str) -> str:
    """The file of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))
