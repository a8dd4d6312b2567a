"""Connectors exercised without servers: an embedded database for the split
JDBC scan, an injected transport for the bulk index writer."""

from __future__ import annotations

import json
import os

import pytest

from lathe.sinks.batched import batched_receipts
from lathe.sinks.search import BulkIndexWriter, index_requests
from lathe.sources.jdbc import partitioned_scan
from tests.conftest import data_root


def test_split_jdbc_scan_reads_every_row_once(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    codes = spark.read.parquet(os.path.join(data_dir, "defect_codes.parquet"))
    settings = {"url": f"jdbc:derby:{tmp_path}/plantdb;create=true",
                "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    codes.selectExpr("defect_id AS DEFECT_ID", "defect_code AS DEFECT_CODE").write.jdbc(settings["url"], "DEFECT_CODES",
                                                        properties={"driver": settings["driver"]})
    scan = partitioned_scan(spark, settings, "DEFECT_CODES", ["DEFECT_ID"], "DEFECT_ID", 1, 1500, 4)
    assert scan.rdd.getNumPartitions() == 4
    assert sorted(r[0] for r in scan.collect()) == sorted(r[0] for r in codes.select("defect_id").collect())


def test_bulk_writer_batches_retries_and_keeps_nulls(spark, tmp_path):
    folder = str(tmp_path)

    def file_transport(host, payload):
        # Writes each attempt to a file; the first two attempts fail.
        n = len(os.listdir(folder))
        with open(os.path.join(folder, f"attempt-{n:03d}.ndjson"), "w", encoding="utf-8") as fh:
            fh.write(payload)
        return 503 if n < 2 else 200

    # Made-up account records for the test.
    rows = [(f"u{i}", None if i % 3 else f"name {i}", "t") for i in range(120)]
    df = spark.createDataFrame(rows, "uid string, name string, tags string").coalesce(1)
    writer = BulkIndexWriter("http://a:9200, http://b:9200", "accounts", transport=file_transport,
                             sleep=lambda seconds: None)
    receipts = writer.receipts(index_requests(df, "uid", "uid", ["uid", "name", "tags"])).collect()
    assert sorted(r.n_actions for r in receipts) == [20, 50, 50]
    assert sorted(r.attempts for r in receipts) == [1, 1, 3]
    files = sorted(os.listdir(folder))
    assert len(files) == 5
    with open(os.path.join(folder, files[-1]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    action, body = json.loads(lines[0]), json.loads(lines[1])
    assert action["index"]["_index"] == "accounts"
    assert action["index"]["routing"] == action["index"]["_id"]
    assert set(body) == {"uid", "name", "tags"}
    assert any(json.loads(line).get("name", "x") is None for line in lines[1::2])


def test_backoff_doubles_from_two_seconds():
    waits = []
    writer = BulkIndexWriter("h", "i", transport=lambda h, p: 500, sleep=waits.append)
    with pytest.raises(RuntimeError):
        writer.send([("a", "a", "{}")])
    assert waits == [2.0, 4.0, 8.0, 16.0, 32.0]


def test_bulk_writer_gives_up_after_retries(spark):
    df = spark.createDataFrame([("u", "n", "t")], "uid string, name string, tags string")
    writer = BulkIndexWriter("h", "i", transport=lambda h, p: 500, sleep=lambda s: None)
    with pytest.raises(Exception):
        writer.receipts(index_requests(df, "uid", "uid", ["uid", "name", "tags"])).collect()


def test_batched_flushes_of_n_per_writer(spark):
    seen = []
    df = spark.createDataFrame([(f"print-{i}",) for i in range(1, 23)], "value string").coalesce(1)
    receipts = batched_receipts(df, lambda recs, ctx: seen.append(len(recs)), 5).collect()
    assert [r.n_rows for r in sorted(receipts, key=lambda r: r.flush_no)] == [5, 5, 5, 5, 2]


def _file_transport(folder):
    def send(host, payload):
        import time
        import uuid

        # Names sort in send order; tasks may send at the same time.
        name = f"bulk-{time.time_ns():020d}-{uuid.uuid4().hex}.ndjson"
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(payload)
        return 200
    return send


def _indexed(folder):
    """Replay the written bulks as an index: the last body per document id."""
    docs = {}
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        for action, body in zip(lines[0::2], lines[1::2]):
            meta = json.loads(action)["index"]
            if "_id" in meta:
                docs[meta["_id"]] = json.loads(body)
    return docs


def test_workbooks_load_into_index_and_quarantine(spark, tmp_path):
    from lathe.plans import accounts

    data_dir = os.path.join(data_root(), "sf0.1")
    files = spark.read.parquet(os.path.join(data_dir, "account_workbooks.parquet"))
    bulks = tmp_path / "bulks"
    bulks.mkdir()
    writer = BulkIndexWriter("h", "accounts", transport=_file_transport(str(bulks)))
    accounts.load_workbooks(files, writer, str(tmp_path / "quarantine"))
    want = {r.uid: {"uid": r.uid, "name": r.name, "tags": r.tags}
            for r in accounts.workbook_account_index(spark, data_dir).collect()}
    assert _indexed(str(bulks)) == want
    reasons = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert reasons and all(r.reason for r in reasons)


def test_account_index_stream_ends_in_index_state(spark, tmp_path):
    from lathe.plans import accounts
    from lathe.streaming import jobs
    from lathe.streaming.replay import read_replay, stage_in_arrival_order

    data_dir = os.path.join(data_root(), "sf0.01")
    lines = spark.read.parquet(os.path.join(data_dir, "account_lines.parquet"))
    staged = stage_in_arrival_order(lines, "received_ts", str(tmp_path / "lines"), 86400 * 5)
    bulks = tmp_path / "bulks"
    bulks.mkdir()
    writer = BulkIndexWriter("h", "accounts", transport=_file_transport(str(bulks)))
    q = jobs.account_index_stream(read_replay(spark, staged, lines.schema), writer,
                                  str(tmp_path / "ck"), {"availableNow": True})
    q.awaitTermination(300)
    q.stop()
    want = {r.uid: {"uid": r.uid, "name": r.name, "tags": r.tags}
            for r in accounts.account_index_state(spark, data_dir).collect()}
    assert _indexed(str(bulks)) == want
