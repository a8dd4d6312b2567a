"""JSON validation with a dead-letter side output.

Every input row gets exactly one decision. Valid rows are bound to a declared
record schema; rejected rows keep their raw text, a reason (``shape`` or
``parse``) and a message. The check is one projection, so it runs inside
whole-stage code generation and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.functions.json import (PARSE_MESSAGE, SHAPE_MESSAGE, fields_as_written,
                                  object_shaped, single_value_lenient, trimmed)
from lathe.functions.text import or_null_text

CHECK = "_json_check"


def check_json(df: DataFrame, value_col: str = "value",
               fields: Sequence[str] = ("uid", "name", "tags")) -> DataFrame:
    """Add a ``_json_check`` struct with ``reason``, ``message`` and ``record``.

    A value is valid when, trimmed of JSON white space, it starts with ``{``,
    ends with ``}`` and parses as exactly one object. Field names may be
    unquoted or single-quoted. The record binds ``fields`` as strings: missing
    or null fields are null, non-string values keep their JSON text, numbers as they are written.
    """
    raw = F.col(value_col)
    step = df.withColumn("_vj_t", trimmed(raw))
    text = F.col("_vj_t")
    step = step.withColumn("_vj_shaped", object_shaped(text))
    step = step.withColumn("_vj_parsed", F.col("_vj_shaped") & single_value_lenient(text))
    shaped, parsed = F.col("_vj_shaped"), F.col("_vj_parsed")
    record = F.when(parsed, fields_as_written(text, fields))
    reason = F.when(~shaped, F.lit("shape")).when(~parsed, F.lit("parse"))
    message = (F.when(~shaped, F.concat(F.lit(SHAPE_MESSAGE), or_null_text(raw)))
               .when(~parsed, F.lit(PARSE_MESSAGE)))
    outcome = F.struct(reason.alias("reason"), message.alias("message"), record.alias("record"))
    # The one-element array keeps later filters on the outcome from repeating the parse.
    return step.select(*df.columns, F.explode(F.array(outcome)).alias(CHECK))


def valid_records(checked: DataFrame, keep: Sequence[str] = ("line_id",),
                  fields: Sequence[str] = ("uid", "name", "tags")) -> DataFrame:
    """Rows that passed ``check_json``: ``keep`` columns, then the record fields."""
    cols: list[Column] = [F.col(c) for c in keep]
    cols += [F.col(f"{CHECK}.record.`{f}`").alias(f) for f in fields]
    return checked.where(F.col(f"{CHECK}.reason").isNull()).select(*cols)


def rejected_records(checked: DataFrame, keep: Sequence[str] = ("line_id",),
                     value_col: str = "value") -> DataFrame:
    """Dead-letter rows: ``keep`` columns, raw text, reason and message."""
    return (checked.where(F.col(f"{CHECK}.reason").isNotNull())
            .select(*[F.col(c) for c in keep], F.col(value_col).alias("raw"),
                    F.col(f"{CHECK}.reason").alias("reason"),
                    F.col(f"{CHECK}.message").alias("message")))


def split_valid_rejected(df: DataFrame, value_col: str = "value",
                         keep: Sequence[str] = ("line_id",),
                         fields: Sequence[str] = ("uid", "name", "tags")):
    """Return ``(valid, rejected)``; together they hold every input row once."""
    checked = check_json(df, value_col, fields)
    return (valid_records(checked, keep, fields),
            rejected_records(checked, keep, value_col))


def drop_null_records(df: DataFrame, record_col: str = "value") -> DataFrame:
    """Skip rows whose record is null as a whole; rows with null fields pass."""
    return df.where(F.col(record_col).isNotNull())
