"""Sinks receive the values as they are, late records survive, odd JSON is refused."""

import json
from datetime import datetime, timedelta, timezone
from xml.etree import ElementTree as ET

import pandas as pd
import pytest

from lathe.__main__ import kafka_options
from lathe.operators.chunked import lookup_chunked
from lathe.operators.validate import check_json, rejected_records, valid_records
from lathe.sinks.batched import batched_write
from lathe.sinks.records import console_sink, row_sink_receipts
from lathe.sources.workbook import _text_of
from lathe.streaming.jobs import dedup_stream


class Recorder:
    """Appends what it is given to a file per writer."""

    def __init__(self, folder):
        self.folder = str(folder)

    def _add(self, item):
        with open(f"{self.folder}/calls", "a") as f:
            f.write(json.dumps(item, default=str) + "\n")

    def open(self, context):
        self._add("open")

    def close(self):
        self._add("close")

    def __call__(self, records, context):
        self._add(records)


@pytest.fixture()
def numbers(spark):
    at = datetime(2024, 3, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(1, 7, at), (2, None, None), (3, 9, at)], "id int, n bigint, at timestamp").coalesce(1)


def calls(folder):
    return [json.loads(line) for line in open(f"{folder}/calls")]


def test_batches_keep_integers_beside_nulls_and_open_one_writer(numbers, tmp_path):
    batched_write(numbers, Recorder(tmp_path), 2)
    first, *flushes, last = calls(tmp_path)
    assert (first, last) == ("open", "close") and [len(f) for f in flushes] == [2, 1]
    assert [r["n"] for f in flushes for r in f] == [7, None, 9]
    assert flushes[0][0]["at"].startswith("2024-03-01 00:00:00")


def test_null_numbers_are_no_records(numbers, tmp_path):
    batched_write(numbers, Recorder(tmp_path), 10, record_cols=["n"])
    assert calls(tmp_path) == ["open", [7, 9], "close"]


def test_row_sink_keeps_values(numbers, tmp_path):
    sink = Recorder(tmp_path)
    assert row_sink_receipts(numbers, lambda r: sink(r, {})).collect()[0]["n_calls"] == 3
    assert [r["n"] for r in calls(tmp_path)] == [7, None, 9]


def test_console_prints_every_record(spark, capsys):
    console_sink(spark.range(50))
    assert capsys.readouterr().out.count('{"id":') == 50


def test_numbers_that_json_lacks_are_refused(spark):
    rows = ['{"uid":NaN}', '{"uid":Infinity}', '{"uid":1}']
    checked = check_json(spark.createDataFrame(list(enumerate(rows)), "line_id int, value string"))
    assert sorted(r["line_id"] for r in rejected_records(checked).collect()) == [0, 1]


def test_phonetic_guides_are_no_cell_text():
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    cell = ET.fromstring(f"<si {ns}><r><t>東</t></r><r><t>京</t></r><rPh sb='0' eb='2'><t>トウキョウ</t></rPh></si>")
    assert _text_of(cell) == "東京"


def test_a_partition_hours_behind_loses_no_record(spark, tmp_path):
    """Three deliveries; partition 1 is three hours behind, and one record comes twice."""
    now, schema = datetime(2024, 3, 1, 12, tzinfo=timezone.utc), "kafka_partition int, kafka_offset bigint, kafka_ts timestamp"
    for k in range(3):
        rows = [(0, k, now + timedelta(hours=k)), (1, k, now + timedelta(hours=k - 3)), (1, 0, now - timedelta(hours=3))]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
        query = (dedup_stream(stream).writeStream.option("checkpointLocation", str(tmp_path / "ck"))
                 .trigger(availableNow=True).format("parquet").start(str(tmp_path / "out")))
        query.awaitTermination()
    found = sorted((r[0], r[1]) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert found == [(p, k) for p in (0, 1) for k in range(3)]


def test_client_options_come_from_settings():
    assert kafka_options({"kafka.option.security.protocol": "SSL", "kafka.brokers": "b"}) == {"kafka.security.protocol": "SSL"}


def test_account_fields_keep_numbers_as_written(spark):
    texts = {  # made-up messages for this test
        '{"uid":1e5,"name":1.50,"tags":-0}': ("1e5", "1.50", "-0"),
        '{"uid":"1.50","name":"a \\" 2.0, 3","tags":[1.50,{"a":2E+3,"5":"6.0"},true]}':
            ("1.50", 'a " 2.0, 3', '[1.50,{"a":2E+3,"5":"6.0"},true]'),
        "{uid: 12345678901234567890.10, name: 'it is 1.0', 5: 1.0}": ("12345678901234567890.10", "it is 1.0", None),
        '{"uid":7,"name":null,"tags":{}}': ("7", None, "{}"),
        '{"uid":"\\u00015","name":true,"tags":"\\u0001"}': ("\x015", "true", "\x01"),
        '{"uid":2.0,"name":"' + "a\\n" * 20000 + '"}': ("2.0", "a\n" * 20000, None),
    }
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = {r.value: (r.uid, r.name, r.tags) for r in valid_records(check_json(df), ["value"]).collect()}
    assert got == texts


def test_filters_on_the_outcome_do_not_repeat_the_parse(spark):
    df = spark.createDataFrame([("{}",)], "value string")
    whole = check_json(df)._jdf.queryExecution().optimizedPlan().toString().count("from_json")
    for part in (valid_records(check_json(df), ["value"]), rejected_records(check_json(df), ["value"])):
        assert part._jdf.queryExecution().optimizedPlan().toString().count("from_json") <= whole


def test_chunked_lookup_hands_on_integers_beside_nulls(spark, tmp_path):
    class Codes:
        def fetch(self, keys):
            assert all(isinstance(k, int) for k in keys)
            return pd.DataFrame({"id": [3], "text": ["three"], "at": [1]})
        key = "id"

    def note(rows):
        with open(tmp_path / "seen", "a") as f:
            f.write(rows.astype(object).where(rows.notna(), None).to_json(orient="records"))

    facts = spark.createDataFrame([(3, "x"), (None, "y")], "number int, detail string").coalesce(1)
    got = lookup_chunked(facts, Codes(), "number", {"detail": "text"}, "at", on_rows=note).collect()
    assert [tuple(r) for r in got] == [(3, "three"), (None, "y")]
    assert (tmp_path / "seen").read_text() == '[{"number":3,"detail":"three"},{"number":null,"detail":"y"}]'
