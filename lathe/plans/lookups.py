"""Jobs enriching lookup facts from the defect-code dimension."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.time import tumbling_start
from lathe.operators.batching import count_or_timeout
from lathe.operators.chunked import KeyedQuery, lookup_chunked as chunked, parquet_table_connection
from lathe.operators.latest import distinct_keys
from lathe.operators.lookup import lookup, lookup_any
from lathe.sinks.records import LOG_PREFIX, RECORD_LOGGER, log_records
from lathe.tables import load, table_path

FACT_COLUMNS = ("fact_id", "number", "code", "detail", "batch_key", "arrival_ts")
DETAIL_FROM_DESC = {"detail": "defect_desc"}


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "lookup_facts").select(*FACT_COLUMNS)


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "defect_codes")


def lookup_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with ``detail`` from the latest version of the code ``number`` names."""
    return lookup(_facts(spark, data_dir), _codes(spark, data_dir),
                  on=[("number", "defect_id")], assign=DETAIL_FROM_DESC)


def lookup_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left lookup on (number, code) = (defect_id, defect_code), both exact."""
    return lookup(_facts(spark, data_dir), _codes(spark, data_dir),
                  on=[("number", "defect_id"), ("code", "defect_code")], assign=DETAIL_FROM_DESC)


def lookup_any_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left lookup where either defect_id = number or defect_code = code matches."""
    return lookup_any(_facts(spark, data_dir), _codes(spark, data_dir),
                      on=[("number", "defect_id"), ("code", "defect_code")],
                      assign=DETAIL_FROM_DESC)


def distinct_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-null lookup number once, so each is fetched once."""
    return distinct_keys(_facts(spark, data_dir), ["number"])


def distinct_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (number, code) pair with both parts set, once."""
    return distinct_keys(_facts(spark, data_dir), ["number", "code"])


def code_query(data_dir: str) -> KeyedQuery:
    """Keyed access to the defect-code table, queried by id with bound parameters."""
    return KeyedQuery(parquet_table_connection(table_path(data_dir, "defect_codes"),
                                               "defect_codes"),
                      table="defect_codes", key="defect_id",
                      columns=["defect_desc", "update_time"])


def lookup_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left lookup done by querying the dimension per chunk of 100 facts."""
    return chunked(_facts(spark, data_dir), code_query(data_dir), "number",
                   DETAIL_FROM_DESC, order_by="update_time", chunk_rows=100)


def _log_rows(pdf: pd.DataFrame) -> None:
    clean = pdf.astype(object).where(pdf.notna(), None)
    log_records(clean.to_dict("records"), LOG_PREFIX, RECORD_LOGGER)


def lookup_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts gathered into 10-second arrival windows, enriched chunk by chunk from
    the dimension and logged."""
    facts = _facts(spark, data_dir)
    enriched = chunked(facts, code_query(data_dir), "number", DETAIL_FROM_DESC,
                       order_by="update_time", chunk_rows=100, on_rows=_log_rows)
    return enriched.select(tumbling_start(F.col("arrival_ts"), 10).alias("window_start"),
                           *FACT_COLUMNS)


def lookup_inner_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicating count-or-timeout batches inner-joined to the dimension."""
    batched = count_or_timeout(_facts(spark, data_dir), "batch_key", "arrival_ts",
                               order=["fact_id"], max_rows=100, timeout_seconds=10,
                               dedup_id="fact_id")
    joined = lookup(batched, _codes(spark, data_dir), on=[("number", "defect_id")],
                    assign=DETAIL_FROM_DESC, how="inner")
    return joined.select("batch_key", "batch_no", "fact_id", "number", "code", "detail",
                         "arrival_ts")
