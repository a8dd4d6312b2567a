"""Reading the first sheet of uploaded ``.xlsx`` workbooks, in parallel.

Workbooks arrive as a binary-file listing (``path``, ``modification_time``,
``length``, ``content``), e.g. from ``spark.read.format("binaryFile")``. Each
file is parsed inside a Spark task with ``zipfile`` and ``xml.etree`` from the
standard library, so many files are read across the cluster and none passes
through the driver. Files that cannot be read are reported, with the reason,
in a quarantine output instead of failing the job.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)(\d+)$")

# Sheet layout: row index 0 holds a title, index 1 the header, data follows.
HEADER_ROW = 1
FIRST_DATA_ROW = 2


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """The text of a cell, of its formatted runs too, without phonetic guides."""
    return "".join(t.text or "" for part in node if not part.tag.endswith("}rPh")
                   for t in part.iter(f"{{{_NS['m']}}}t"))


def _number_text(raw: str) -> str:
    try:
        value = float(raw)
    except ValueError:
        return raw
    if value.is_integer():
        return str(int(value))
    return repr(value)


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    if sheet is None:
        raise ValueError("workbook has no sheet")
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("first sheet has no relationship target")


def read_first_sheet(content: bytes) -> dict[int, dict[int, str]]:
    """Cells of the first sheet as ``{row_index: {column_index: text}}`` (0-based),
    blank cells left out. Numbers that are whole are rendered without a decimal
    part."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
    sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    rows: dict[int, dict[int, str]] = {}
    for row_pos, row in enumerate(sheet.iter(f"{{{_NS['m']}}}row")):
        r_attr = row.get("r")
        r_index = int(r_attr) - 1 if r_attr else row_pos
        cells: dict[int, str] = {}
        for col_pos, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            m = _REF.match(ref) if ref else None
            col = _column_index(m.group(1)) if m else col_pos
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                is_node = c.find("m:is", _NS)
                text = _text_of(is_node) if is_node is not None else None
            elif v is None or v.text is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            elif kind in ("str", "e"):
                text = v.text
            elif kind == "b":
                text = "true" if v.text.strip() == "1" else "false"
            else:
                text = _number_text(v.text)
            if text is not None and text != "":
                cells[col] = text
        if cells:
            rows[r_index] = cells
    return rows


ROW_SCHEMA = "path string, row_index int, uid string, name string, tags string, error string"


def _parse_files(fields: Sequence[str]):
    wanted = [f.lower() for f in fields]

    def run(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    cells = read_first_sheet(bytes(content))
                    header = cells.get(HEADER_ROW, {})
                    bind = {}
                    for col, text in header.items():
                        name = text.strip().lower()
                        if name in wanted and name not in bind:
                            bind[name] = col
                    for r_index in sorted(k for k in cells if k >= FIRST_DATA_ROW):
                        row = cells[r_index]
                        values = [row.get(bind[f]) if f in bind else None for f in wanted]
                        out.append((path, r_index, *values, None))
                except Exception as exc:  # quarantined below, never fatal
                    out.append((path, None, *([None] * len(wanted)),
                                f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["path", "row_index", *fields, "error"])

    return run


def parse_workbooks(files: DataFrame, fields: Sequence[str] = ("uid", "name", "tags")) -> DataFrame:
    """Parse every file; rows carry ``error`` null, quarantined files one row with
    the reason. Use ``workbook_rows`` and ``quarantined`` to split."""
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("row_index", T.IntegerType()),
                           *[T.StructField(f, T.StringType()) for f in fields],
                           T.StructField("error", T.StringType())])
    return files.select("path", "content").mapInPandas(_parse_files(fields), schema)


def workbook_rows(parsed: DataFrame) -> DataFrame:
    """Rows read from readable files."""
    return parsed.where(F.col("error").isNull()).drop("error")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Unreadable files with the reason, one row each."""
    return parsed.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))


def list_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """A binary-file listing of workbooks under ``path`` (recursive)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path))
