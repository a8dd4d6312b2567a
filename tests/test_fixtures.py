"""Small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import io
import json
import zipfile
from datetime import datetime, timedelta

import pandas as pd

from lathe.operators import cdc
from lathe.operators.asof import current_snapshot, enrich_as_of
from lathe.operators.cogroup import cogroup_last, cogroup_last_flat
from lathe.operators.interval_join import interval_join, restamp_to_window_end
from lathe.operators.lookup import lookup, lookup_any
from lathe.operators.validate import split_valid_rejected
from lathe.operators.watermark import mark_late_windows
from lathe.operators.windows import running_window_counts, window_counts
from lathe.sources.workbook import parse_workbooks, quarantined, workbook_rows

EPOCH = datetime(1970, 1, 1)


def at(seconds: float) -> datetime:
    return EPOCH + timedelta(seconds=seconds)


# ---- JSON validation -------------------------------------------------------------

def test_json_validation_decisions(spark):
    values = ['{"uid":1}', "1", "2", "{}", '  {"uid":"a","z":2}  ', "{uid:1}", "{'uid':'a'}",
              "{bad}", '[{"uid":1}]', '{"uid":1} x', "null", "", None, '{"uid":1}]}',
              '{"uid":1}}', '{"uid":"a"},{"uid":"b"}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    valid, rejected = split_valid_rejected(df)
    got = {r.line_id: (r.uid, r.name, r.tags) for r in valid.collect()}
    assert got == {0: ("1", None, None), 3: (None, None, None), 4: ("a", None, None),
                   5: ("1", None, None), 6: ("a", None, None)}
    bad = {r.line_id: (r.reason, r.message) for r in rejected.collect()}
    assert set(bad) | set(got) == set(range(len(values)))
    assert not set(bad) & set(got)
    assert bad[1] == ("shape", "it is not a valid JSON. :1")
    assert bad[2] == ("shape", "it is not a valid JSON. :2")
    assert bad[12] == ("shape", "it is not a valid JSON. :null")
    assert bad[7][0] == "parse" and bad[13][0] == "parse" and bad[14][0] == "parse"
    assert bad[15][0] == "parse"
    assert bad[8][0] == "shape" and bad[9][0] == "shape"


# ---- CDC envelopes ----------------------------------------------------------------

def test_cdc_typing_and_inserts(spark):
    values = [
        '{"op_type":"I","after":{"QC_LOTNO":"L1","QC_CNT":"3","DEFECT_ID":1,"DEFECT_QTY":null}}',
        '{"op_type":"I"}',
        '{"op_type":"U","after":{"DEFECT_ID":1}}',
        '{"op_type":"i","after":{"DEFECT_ID":2}}',
        '{"after":{"DEFECT_ID":2}}',
        '{"op_type":"I","after":{"QC_CNT":"n/a"}}',
        '{"op_type":"I","after":{"QC_CNT":3.5}}',
        '{"op_type":"I","after":"text"}',
        '{"op_type":"I","after":{"DEFECT_ID":1}} x',
        '{"op_type":"I","after":{"DEFECT_ID":1}',
        None, "", "null", "7", "[1]",
        ' {"op_type":"I","after":{"LOCATION":"Ω \\u00e9","DEFECT_ID":"1"},"extra":1} ',
    ]
    rows = [(0, i, v) for i, v in enumerate(values)] + [(0, 0, values[0])]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value string")
    checked = cdc.check_envelopes(df)
    typed = {r.kafka_offset: r for r in cdc.dedup_records(cdc.typed_topic(checked)).collect()}
    assert sorted(typed) == [0, 1, 2, 3, 4, 15]
    assert typed[0].QC_CNT == 3 and typed[0].DEFECT_ID == 1 and typed[0].DEFECT_QTY is None
    assert typed[1].DEFECT_ID is None and typed[1].op_type == "I"
    assert typed[4].op_type is None
    assert typed[15].LOCATION == "Ω é" and typed[15].DEFECT_ID == 1
    inserts = sorted(r.kafka_offset for r in
                     cdc.dedup_records(cdc.inserts(cdc.typed_topic(checked))).collect())
    assert inserts == [0, 1, 15]
    rejected = sorted(r.kafka_offset for r in cdc.dedup_records(cdc.rejected(checked)).collect())
    assert rejected == [5, 6, 7, 8, 9, 10, 11, 12, 13, 14]


# ---- Co-group ----------------------------------------------------------------------

def test_cogroup_names_and_prices(spark):
    names = spark.createDataFrame(
        [(1, "apple", 0), (2, "pear", 0), (2, "frozen pear", 1), (3, "banana", 0),
         (4, "pomegranate", 0), (5, "fig", 0), (8, None, 0)], "number long, name string, seq int")
    prices = spark.createDataFrame(
        [(1, 7, 0), (2, 3, 0), (3, 8, 0), (4, 6, 0), (2, 9, 1), (6, 4, 0), (8, None, 0)],
        "number long, price int, seq int")
    got = {r.number: [(x.name, x.price) for x in r.items]
           for r in cogroup_last(names, prices, "number", "seq", "name", "seq", "price").collect()}
    assert got == {1: [("apple", 7)], 2: [("pear", 9), ("frozen pear", 9)], 3: [("banana", 8)],
                   4: [("pomegranate", 6)], 5: [("fig", 0)], 6: [], 8: [(None, None)]}
    flat = cogroup_last_flat(names, prices, "number", "seq", "name", "seq", "price").collect()
    assert len(flat) == 7
    assert {(r.number, r.seq): r.price for r in flat}[(5, 0)] == 0


# ---- Windows, lateness, interval joins ---------------------------------------------

def _ticks(spark, times, key=1):
    return spark.createDataFrame([("t", key, at(s), at(s)) for s in times],
                                 "tag string, station_key int, ts timestamp, arrival_ts timestamp")


def test_offset_windows_and_running_count(spark):
    df = _ticks(spark, [2, 3, 7, 8, 9, 12])
    counts = {(r.window_start - EPOCH).total_seconds(): r.n_rows
              for r in window_counts(df, "station_key", "ts", 5, 2).collect()}
    assert counts == {2.0: 2, 7.0: 3, 12.0: 1}
    running = [r.running_count for r in
               running_window_counts(df, "station_key", "ts").orderBy("window_start").collect()]
    assert running == [2, 5, 6]


def test_late_rows_follow_arrival_order(spark):
    # Event times 2, 6, 7 arrive first, then 30, then 31, then 3 and 18 together.
    arrivals = [(2, 0), (6, 0), (7, 0), (30, 1), (31, 2), (3, 3), (18, 3), (100, 4)]
    df = spark.createDataFrame([("t", 1, at(e), at(a)) for e, a in arrivals],
                               "tag string, station_key int, ts timestamp, arrival_ts timestamp")
    marked = mark_late_windows(df, "arrival_ts", "ts", 10, 5, 2)
    late = sorted((r.ts - EPOCH).total_seconds() for r in marked.where("is_late").collect())
    assert late == [3.0]


def test_interval_join_bounds(spark):
    left = spark.createDataFrame([(1, "l", at(20))], "station_key int, left_tag string, left_ts timestamp")
    right = spark.createDataFrame([(1, f"r{s}", at(s)) for s in (9, 10, 20, 21)] + [(None, "x", at(15))],
                                  "station_key int, right_tag string, right_ts timestamp")
    got = sorted((r.right_ts - EPOCH).total_seconds()
                 for r in interval_join(left, right, "station_key", "left_ts", "right_ts").collect())
    assert got == [10.0, 20.0]


def test_windowed_interval_join(spark):
    left = spark.createDataFrame([(1, "l", at(s)) for s in (9, 10, 19, 20)],
                                 "station_key int, left_tag string, left_ts timestamp")
    right = spark.createDataFrame([(1, "r", at(s)) for s in (1, 9, 12)],
                                  "station_key int, right_tag string, right_ts timestamp")
    right = restamp_to_window_end(right, "right_ts", 10, "right_window_ts")
    got = sorted(((r.left_ts - EPOCH).total_seconds(), (r.right_ts - EPOCH).total_seconds())
                 for r in interval_join(left, right, "station_key", "left_ts",
                                        "right_window_ts").collect())
    assert got == [(10.0, 1.0), (10.0, 9.0), (19.0, 1.0), (19.0, 9.0), (20.0, 12.0)]


# ---- Lookups ------------------------------------------------------------------------

def test_left_inner_and_versions(spark):
    facts = spark.createDataFrame([("a", 1, None), ("b", 2, "old"), ("c", None, None), ("a", 1, None)],
                                  "id string, number int, desc string")
    dim = spark.createDataFrame([(1, "v1", at(1)), (1, "v2", at(2)), (3, "x", at(1))],
                                "name int, text string, t timestamp")
    left = sorted(tuple(r) for r in lookup(facts, dim, [("number", "name")], {"desc": "text"},
                                           ["t"]).collect())
    assert left == [("a", 1, "v2"), ("a", 1, "v2"), ("b", 2, "old"), ("c", None, None)]
    inner = lookup(facts, dim, [("number", "name")], {"desc": "text"}, ["t"], how="inner")
    assert sorted(tuple(r) for r in inner.collect()) == [("a", 1, "v2"), ("a", 1, "v2")]


def test_composite_and_any_key(spark):
    facts = spark.createDataFrame([("f", 1, "x", None)], "id string, k1 int, k2 string, d string")
    dim = spark.createDataFrame([(1, "x", "v1", at(1)), (1, "y", "v2", at(2)), (2, "x", "v3", at(3))],
                                "k1 int, k2 string, d string, t timestamp")
    comp = lookup(facts, dim, [("k1", "k1"), ("k2", "k2")], {"d": "d"}, ["t"]).first()
    assert comp.d == "v1"
    anyk = lookup_any(facts, dim, [("k1", "k1"), ("k2", "k2")], {"d": "d"}, "t").first()
    assert anyk.d == "v3"


# ---- Configuration -----------------------------------------------------------------

def test_config_as_of_and_snapshot(spark):
    updates = spark.createDataFrame(
        [(1, "c-1", 1, at(0)), (2, "c-2", 1, at(0)), (1, "c-1b", 2, at(20)), (1, "c-1", 1, at(40)),
         (3, None, 1, at(0))], "key int, config string, version long, t timestamp")
    facts = spark.createDataFrame([(1, "p", at(10)), (1, "p", at(20)), (1, "p", at(30)),
                                   (5, "p", at(30)), (3, "p", at(5)), (1, "p", at(50))],
                                  "key int, payload string, arrival timestamp")
    got = sorted(((r.arrival - EPOCH).total_seconds(), r.key, r.config)
                 for r in enrich_as_of(facts, updates, "key", "arrival", "t", "version",
                                       "config").collect())
    assert got == [(5.0, 3, None), (10.0, 1, "c-1"), (20.0, 1, "c-1"), (30.0, 1, "c-1b"),
                   (30.0, 5, None), (50.0, 1, "c-1b")]
    snap = {r.key: (r.config, r.version) for r in
            current_snapshot(updates, "key", "version", "config", "t").collect()}
    assert snap == {1: ("c-1b", 2), 2: ("c-2", 1), 3: (None, 1)}


# ---- Workbooks -------------------------------------------------------------------------

def _xlsx(rows, second_sheet=False):
    """A minimal workbook with inline-string and numeric cells; rows are lists of
    values (None for a blank cell) written from row 1."""
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'

    body = []
    for i, row in enumerate(rows, start=1):
        cells = "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(row))
        body.append(f'<row r="{i}">{cells}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheets = '<sheet name="a" sheetId="1" r:id="rId1"/>'
    rels = ('<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>')
    if second_sheet:
        sheets += '<sheet name="b" sheetId="2" r:id="rId2"/>'
        rels += '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets>{sheets}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f"{rels}</Relationships>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(body)}</sheetData></worksheet>")
        if second_sheet:
            z.writestr("xl/worksheets/sheet2.xml",
                       f'<worksheet {ns}><sheetData><row r="3"><c r="A3" t="inlineStr"><is><t>zz</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_workbooks(spark):
    big = [["Title"], ["uid", "name", "tags"]] + [[f"u{i}", f"n{i}", None] for i in range(2001)]
    odd = [["Title"], [" Tags ", "remark", "UID", "name"], ["t1", None, 17, "Ann"],
           [None, None, None, None], ["t2", "x", None, "  Bo "], [None, None, 3.5, None]]
    files = pd.DataFrame({
        "path": ["big.xlsx", "odd.xlsx", "broken.xlsx"],
        "content": [_xlsx(big), _xlsx(odd, second_sheet=True), b"PK\x03\x04 cut short"],
    })
    parsed = parse_workbooks(spark.createDataFrame(files))
    rows = workbook_rows(parsed).collect()
    assert sum(1 for r in rows if r.path == "big.xlsx") == 2001
    got = sorted((r.row_index, r.uid, r.name, r.tags) for r in rows if r.path == "odd.xlsx")
    assert got == [(2, "17", "Ann", "t1"), (4, None, "  Bo ", "t2"), (5, "3.5", None, None)]
    assert [r.path for r in quarantined(parsed).collect()] == ["broken.xlsx"]


# ---- Generators ------------------------------------------------------------------------

def test_generated_rows_are_seeded_and_reproducible(spark):
    import hashlib

    from lathe.sources.generators import generate, parallel_generate

    df = generate(spark, 50, {"id": ("sequence", 1), "cost": ("random", 1, 100, 7),
                              "name": ("hex", 10, 7)}, partitions=3)
    rows = sorted(df.collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == list(range(1, 51))
    for i, r in enumerate(rows):
        word = int(hashlib.md5(f"7:cost:{i}".encode()).hexdigest()[:15], 16)
        assert r.cost == 1 + word % 100
        assert r.name == hashlib.md5(f"7:name:{i}".encode()).hexdigest()[:10]
    again = sorted(generate(spark, 50, {"id": ("sequence", 1), "cost": ("random", 1, 100, 7)},
                            partitions=7).collect(), key=lambda r: r.id)
    assert [r.cost for r in again] == [r.cost for r in rows]
    par = parallel_generate(spark, 4, 3)
    assert sorted((r.instance, r.seq) for r in par.collect()) == [(i, s) for i in range(4) for s in range(3)]


def test_json_field_names_match_exactly(spark):
    df = spark.createDataFrame([(1, '{"UID":"x","Name":"y","tags":"t"}'), (2, '{"uid":{"a":[1, 2]}}')],
                               "line_id long, value string")
    valid, _ = split_valid_rejected(df)
    got = {r.line_id: (r.uid, r.name, r.tags) for r in valid.collect()}
    assert got[1] == (None, None, "t")
    assert json.loads(got[2][0]) == {"a": [1, 2]}


def test_sequence_flushes_and_random_pick(spark):
    from pyspark.sql import functions as F

    from lathe.sources.generators import random_pick, sequence_strings, single_writer_flushes

    flushes = single_writer_flushes(sequence_strings(spark, 22, partitions=3), "position", "value", 5)
    got = [r.items for r in flushes.orderBy("flush_no").collect()]
    assert got == [[f"print-{i}" for i in range(s, min(s + 5, 23))] for s in range(1, 23, 5)]
    values = ['{"uid":1}', "1", "2"]
    picks = spark.range(200).select(random_pick(3, "msg", F.col("id"), values).alias("v"))
    assert {r.v for r in picks.collect()} == set(values)


def test_times_do_not_depend_on_session_zone(spark):
    from lathe.functions.text import label
    from lathe.functions.time import parse_op_ts
    from pyspark.sql import functions as F

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([("2024-03-01 02:11:00.785704",)], "t string")
        row = df.select(F.unix_micros(parse_op_ts(F.col("t"))).alias("us"),
                        label(F.lit("x"), parse_op_ts(F.col("t"))).alias("l")).first()
        assert row.us == (datetime(2024, 3, 1, 2, 11, 0, 785704) - EPOCH) // timedelta(microseconds=1)
        assert row.l == "x-2024-03-01 02:11:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
