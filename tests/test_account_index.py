"""The account index from both upload paths."""

from __future__ import annotations

import json
import os
from functools import partial

import pytest

from lathe.plans import accounts
from lathe.sinks.search import BulkIndexWriter, refused_actions
from lathe.tables import load
from tests.conftest import data_root


def last_uploads(spark, folder):
    """Every upload in order, a later one replacing the document."""
    times = {r.path: r.modification_time for r in load(spark, folder, "account_workbooks").select("path", "modification_time").collect()}
    received = {r.line_id: r.received_ts for r in load(spark, folder, "account_lines").collect()}
    records = [((received[r.line_id], 0, r.line_id, 0), r.uid, r.name, r.tags, "message")
               for r in accounts.account_json_validation(spark, folder).collect()]
    records += [((times[r.path], 1, r.path, r.row_index), r.uid, r.name, r.tags, "workbook")
                for r in accounts.workbook_rows(spark, folder).collect()]
    index = {}
    for order, uid, *document in sorted(records, key=lambda r: r[0]):
        if uid is not None:
            index[uid] = (*document, order[0])
    return index


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_the_last_upload_of_either_path_wins(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = accounts.account_index_rebuild(spark, folder).collect()
    assert {r.uid: tuple(r)[1:] for r in rows} == last_uploads(spark, folder) and len(rows) == len({r.uid for r in rows})
    assert {r.source for r in rows} == {"message", "workbook"}


def keep_bulk(folder, host, payload):
    """A stand-in for a search host that files the bulks it gets."""
    import tempfile

    with tempfile.NamedTemporaryFile("w", dir=folder, delete=False) as out:
        out.write(payload)
    return 200


def test_loads_in_any_order_leave_the_newest_documents(spark, tmp_path):
    folder, index = os.path.join(data_root(), "sf0.001"), {}
    lines, files = load(spark, folder, "account_lines"), load(spark, folder, "account_workbooks")
    middle = lines.selectExpr("percentile_approx(line_id, 0.5)").first()[0]
    for number, (some, books) in enumerate([(lines.where(f"line_id > {middle}"), files), (lines.where(f"line_id <= {middle}"), files.limit(1))]):
        bulks = tmp_path / f"bulks{number}"
        bulks.mkdir()
        accounts.rebuild_account_index(some, books, BulkIndexWriter("host", "accounts", transport=partial(keep_bulk, str(bulks))),
                                       str(tmp_path / "rejects"))
        for bulk in bulks.iterdir():
            text = bulk.read_text().splitlines()
            assert len(text) <= 100
            for action, document in zip(text[::2], text[1::2], strict=True):
                meta = json.loads(action)["index"]
                assert meta["routing"] == meta["_id"] and meta["version_type"] == "external_gte"
                if meta["version"] >= index.get(meta["_id"], (0,))[0]:
                    index[meta["_id"]] = (meta["version"], json.loads(document))
    want = last_uploads(spark, folder)
    assert {uid: (d["uid"], d["name"], d["tags"]) for uid, (_, d) in index.items()} == {u: (u, *w[:2]) for u, w in want.items()}
    assert spark.read.parquet(str(tmp_path / "rejects" / "messages")).count() == accounts.account_dead_letter(spark, folder).count()


def test_a_version_conflict_is_no_failure():
    answer = {"errors": True, "items": [{"index": {"status": 409}}, {"index": {"status": 201}}]}
    assert refused_actions(answer) == 0
    answer["items"].append({"index": {"status": 429}})
    assert refused_actions(answer) == 1
