"""Jobs over account uploads: JSON messages and workbooks, feeding a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators.latest import latest_by_key
from lathe.operators.partitioning import spread_if_few_splits
from lathe.operators.validate import (check_json, drop_null_records, rejected_records,
                                      valid_records)
from lathe.sinks.search import index_requests
from lathe.sources.workbook import parse_workbooks, quarantined, workbook_rows as rows_of
from lathe.tables import load

ACCOUNT_FIELDS = ("uid", "name", "tags")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "account_lines")


def _checked(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    lines = spread_if_few_splits(_lines(spark, data_dir).select(*cols, "value"))
    return check_json(lines)


def account_json_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid account messages bound to (uid, name, tags)."""
    checked = _checked(spark, data_dir, "line_id")
    return valid_records(checked, ("line_id",), ACCOUNT_FIELDS)


def account_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected account messages with raw text, reason and message."""
    checked = _checked(spark, data_dir, "line_id")
    return rejected_records(checked, ("line_id",))


def account_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id; redelivered copies are identical and dropped."""
    return _lines(spark, data_dir).dropDuplicates(["line_id"])


def drop_null_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not null as a whole."""
    return drop_null_records(_lines(spark, data_dir), "value")


def document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One index request per valid message: id and routing are the uid."""
    checked = _checked(spark, data_dir, "line_id")
    valid = valid_records(checked, ("line_id",), ACCOUNT_FIELDS)
    return index_requests(valid, id_col="uid", routing_col="uid", fields=ACCOUNT_FIELDS,
                          keep=("line_id",))


def account_index_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index contents after upserting every valid message in receipt order: the
    last document per uid."""
    checked = _checked(spark, data_dir, "line_id", "received_ts")
    valid = valid_records(checked, ("line_id", "received_ts"), ACCOUNT_FIELDS)
    keyed = valid.where(F.col("uid").isNotNull())
    last = latest_by_key(keyed, ["uid"], ["received_ts", "line_id"],
                         ["uid", "name", "tags", "line_id", "received_ts"])
    return last.select("uid", "name", "tags", "line_id")


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed account rows from the first sheet of every uploaded workbook."""
    files = load(spark, data_dir, "account_workbooks")
    return rows_of(parse_workbooks(files, ACCOUNT_FIELDS))


def workbook_account_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index contents after loading the workbooks in upload order: the last row
    per uid."""
    files = load(spark, data_dir, "account_workbooks")
    rows = rows_of(parse_workbooks(files, ACCOUNT_FIELDS))
    stamped = rows.join(files.select("path", "modification_time"), "path")
    keyed = stamped.where(F.col("uid").isNotNull())
    last = latest_by_key(keyed, ["uid"], ["modification_time", "path", "row_index"],
                         ["uid", "name", "tags", "path", "row_index", "modification_time"])
    return last.select("uid", "name", "tags", "path", "row_index")


#: Uploads of one time apply in this order, each by its own place.
_UPLOAD_ORDER = ("uploaded_ts", "rank", "line_id", "path", "row_index")


def _uploads(messages: DataFrame, rows: DataFrame, files: DataFrame) -> DataFrame:
    """Valid messages and workbook rows with a uid as one feed of whole documents."""
    sent = messages.select(*ACCOUNT_FIELDS, "line_id", F.col("received_ts").alias("uploaded_ts"), F.lit("message").alias("source"))
    filled = (rows.join(files.select("path", F.col("modification_time").alias("uploaded_ts")), "path")
              .withColumn("source", F.lit("workbook")))
    return (sent.unionByName(filled, allowMissingColumns=True).where("uid is not null")
            .withColumn("rank", F.when(F.col("source") == "workbook", 1).otherwise(0)))


def _last_uploads(uploads: DataFrame) -> DataFrame:
    last = latest_by_key(uploads, ["uid"], _UPLOAD_ORDER, ["uid", *_UPLOAD_ORDER, "name", "tags", "source"])
    return last.select(*ACCOUNT_FIELDS, "source", "uploaded_ts")


def account_index_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account index from messages and workbooks together: what was uploaded last."""
    checked = _checked(spark, data_dir, "line_id", "received_ts")
    files = load(spark, data_dir, "account_workbooks")
    return _last_uploads(_uploads(valid_records(checked, ("line_id", "received_ts"), ACCOUNT_FIELDS),
                                  rows_of(parse_workbooks(files, ACCOUNT_FIELDS)), files))


def rebuild_account_index(lines: DataFrame, files: DataFrame, writer, rejects_path: str) -> None:
    """Index all ``lines`` and workbook ``files`` through ``writer``, the uid as document id
    and routing value. Each document has its upload time as version, so loads may
    run in any order and be repeated: an older upload never replaces a newer one.
    Rejected messages go to ``messages`` and unreadable workbooks to ``workbooks`` under
    ``rejects_path``, with the reason."""
    checked = check_json(spread_if_few_splits(lines.select("line_id", "received_ts", "value")))
    parsed = parse_workbooks(files, ACCOUNT_FIELDS).persist()
    try:
        rejected_records(checked).write.mode("append").parquet(f"{rejects_path}/messages")
        quarantined(parsed).write.mode("append").parquet(f"{rejects_path}/workbooks")
        last = _last_uploads(_uploads(valid_records(checked, ("line_id", "received_ts"), ACCOUNT_FIELDS), rows_of(parsed), files))
        version = 2 * F.unix_micros("uploaded_ts") + F.when(F.col("source") == "workbook", 1).otherwise(0)
        writer.write(index_requests(last.withColumn("version", version), "uid", "uid", ACCOUNT_FIELDS, version_col="version"))
    finally:
        parsed.unpersist()


def load_workbooks(files: DataFrame, writer, quarantine_path: str) -> DataFrame:
    """Index the rows of uploaded workbooks and set unreadable files aside.

    Unreadable files are added with their reason to ``quarantine_path``; rows
    with a uid are reduced to the last row per uid (upload time, path, row) and
    sent through ``writer`` (a ``BulkIndexWriter``) with the uid as document id
    and routing value. Returns the indexed documents."""
    parsed = parse_workbooks(files, ACCOUNT_FIELDS).persist()
    try:
        quarantined(parsed).write.mode("append").parquet(quarantine_path)
        stamped = rows_of(parsed).join(files.select("path", "modification_time"), "path")
        last = latest_by_key(stamped.where(F.col("uid").isNotNull()), ["uid"],
                             ["modification_time", "path", "row_index"],
                             ["uid", "name", "tags", "path", "row_index", "modification_time"])
        writer.write(index_requests(last, "uid", "uid", ACCOUNT_FIELDS))
        return last.select("uid", "name", "tags", "path", "row_index")
    finally:
        parsed.unpersist()
