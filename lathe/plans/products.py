"""Co-group jobs over product names and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lathe.operators.cogroup import cogroup_last, cogroup_last_flat
from lathe.tables import load


def cogroup_names_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per number on either side: its names in order, each with the last price."""
    names = load(spark, data_dir, "product_names")
    prices = load(spark, data_dir, "product_prices")
    return cogroup_last(names, prices, "number", "seq", "name", "seq", "price")


def cogroup_pairs_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same pairing, one row per name."""
    names = load(spark, data_dir, "product_names")
    prices = load(spark, data_dir, "product_prices")
    return cogroup_last_flat(names, prices, "number", "seq", "name", "seq", "price")
