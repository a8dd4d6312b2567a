"""Change-data-capture envelopes: typing, insert filtering and dead letters.

A topic record is accepted when its trimmed text is exactly one JSON object
whose ``after`` and ``before`` are objects, JSON null or missing, and whose
integer fields of ``after`` are integers, integers written in quotes, null or
missing, so a quoted ``"3"`` is accepted while ``3.5`` or ``"n/a"`` is not.
Everything stays a column expression; no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lathe.functions.json import object_shaped, single_value_strict, trimmed, integer_text
from lathe.functions.time import parse_op_ts
from lathe.operators.latest import latest_by_key

# Fields of the QC defect row carried in ``after`` and their types.
AFTER_FIELDS = (
    ("QC_LOTNO", "string"),
    ("SERIAL_NUMBER", "string"),
    ("QC_CNT", "int"),
    ("DEFECT_ID", "int"),
    ("DEFECT_LEVEL", "string"),
    ("LOCATION", "string"),
    ("DEFECT_QTY", "int"),
    ("ITEM_TYPE_ID", "string"),
)
AFTER_NAMES = tuple(n for n, _ in AFTER_FIELDS)
INT_FIELDS = tuple(n for n, t in AFTER_FIELDS if t == "int")
RECORD_ID = ("kafka_partition", "kafka_offset")
#: The fields that name a unit's defect, and the order in which its changes apply.
ROW_NAME = ("SERIAL_NUMBER", "DEFECT_ID")
CHANGE_ORDER = ("op_ts", "kafka_ts", *RECORD_ID)

# The envelope as read: every after field as text, so numbers can be checked.
_AFTER_AS_TEXT = "struct<" + ", ".join(f"`{n}`: string" for n in AFTER_NAMES) + ">"
_ENVELOPE_SCHEMA = (f"op_type string, op_ts string, after {_AFTER_AS_TEXT}, "
                    f"before {_AFTER_AS_TEXT}, _corrupt_record string")
_ENVELOPE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                     "allowNonNumericNumbers": "false"}
ENVELOPE = "_envelope"


def check_envelopes(df: DataFrame, value_col: str = "value", with_before: bool = False) -> DataFrame:
    """Add an ``_envelope`` struct: ``error`` (null when accepted), ``op_type``,
    ``op_ts`` (text), ``event_ts`` (parsed op_ts) and the typed ``after`` row, and on
    request ``before`` with the fields that name a row.

    One strict ``from_json`` pass types the whole envelope. ``after`` and
    ``before`` are declared as objects, so any other JSON value there marks the
    record corrupt; the integer fields are read as text and converted only when
    they are integers or quoted integers. The steps are separate projections so
    the text is parsed once per row."""
    raw = F.col(value_col)
    step = df.withColumn("_cdc_t", trimmed(raw))
    text = F.col("_cdc_t")
    step = step.withColumn("_cdc_shaped", object_shaped(text))
    step = step.withColumn("_cdc_one", F.col("_cdc_shaped") & single_value_strict(text))
    parsed = F.when(F.col("_cdc_one"), F.from_json(text, _ENVELOPE_SCHEMA, _ENVELOPE_OPTIONS))
    step = step.select(*df.columns, "_cdc_shaped", "_cdc_one", parsed.alias("_cdc_j"))
    after_text = F.col("_cdc_j.after")
    step = step.select(
        *df.columns, "_cdc_shaped", "_cdc_one", "_cdc_j",
        *[integer_text(after_text[n]).alias(f"_cdc_i_{n}") for n in INT_FIELDS])
    ints_ok = F.lit(True)
    for name in INT_FIELDS:
        ints_ok = ints_ok & (after_text[name].isNull() | F.col(f"_cdc_i_{name}").isNotNull())
    error = (F.when(raw.isNull(), F.lit("null record"))
             .when(~F.col("_cdc_shaped"), F.lit("not shaped like a JSON object"))
             .when(~F.col("_cdc_one"), F.lit("not exactly one JSON object"))
             .when(F.col("_cdc_j._corrupt_record").isNotNull(),
                   F.lit("not a JSON object with object-valued after and before"))
             .when(~ints_ok, F.lit("after has a non-integer count or id")))
    typed_after = F.struct(*[
        (F.col(f"_cdc_i_{n}") if t == "int" else after_text[n]).alias(n)
        for n, t in AFTER_FIELDS])
    envelope = F.struct(
        error.alias("error"),
        F.col("_cdc_j.op_type").alias("op_type"),
        F.col("_cdc_j.op_ts").alias("op_ts"),
        parse_op_ts(F.col("_cdc_j.op_ts")).alias("event_ts"),
        typed_after.alias("after"),
        *([F.struct(F.col("_cdc_j.before.SERIAL_NUMBER"), integer_text(F.col("_cdc_j.before.DEFECT_ID"))
                    .alias("DEFECT_ID")).alias("before")] if with_before else []))
    # Exploding a one-element array is a fence: later filters on the outcome
    # stay above it instead of copying the parsing expressions into their
    # condition, so each record is still parsed once.
    return step.select(*df.columns, F.explode(F.array(envelope)).alias(ENVELOPE))


def dedup_records(df: DataFrame, id_cols=RECORD_ID) -> DataFrame:
    """Keep one row per record id. Copies of a record are identical, so which
    copy survives does not matter; the aggregate combines map-side first."""
    return df.dropDuplicates(list(id_cols))


def typed_topic(checked: DataFrame, with_time: bool = False) -> DataFrame:
    """Accepted envelopes flattened: partition, offset, op_type, after fields."""
    cols = [F.col("kafka_partition"), F.col("kafka_offset"),
            F.col(f"{ENVELOPE}.op_type").alias("op_type")]
    if with_time:
        if "kafka_ts" in checked.columns:
            cols.append(F.col("kafka_ts"))
        cols.append(F.col(f"{ENVELOPE}.event_ts").alias("op_ts"))
    cols += [F.col(f"{ENVELOPE}.after.{n}").alias(n) for n in AFTER_NAMES]
    return checked.where(F.col(f"{ENVELOPE}.error").isNull()).select(*cols)


def inserts(typed: DataFrame) -> DataFrame:
    """Insert records only: ``op_type`` exactly ``I`` (case-sensitive)."""
    return typed.where(F.col("op_type") == F.lit("I"))


def rejected(checked: DataFrame, value_col: str = "value") -> DataFrame:
    """Dead-letter rows: partition, offset, raw text and the error."""
    return (checked.where(F.col(f"{ENVELOPE}.error").isNotNull())
            .select("kafka_partition", "kafka_offset", F.col(value_col).alias("raw"),
                    F.col(f"{ENVELOPE}.error").alias("error")))


def nested_filter(typed: DataFrame, field: str, value) -> DataFrame:
    """Filter typed envelopes on one field of the nested row (null never matches)."""
    return typed.where(F.col(field) == F.lit(value))


def row_changes(checked: DataFrame) -> DataFrame:
    """The changes of accepted envelopes, checked with ``with_before``: an insert or update
    (``I``, ``U``) stores its ``after`` row whole, a delete (``D``) is a marker
    (``deleted``) under the name in ``before``. Other records change nothing. ``error``
    tells why a change can't be used: it names no row or has no readable time."""
    change, deleted = F.col(ENVELOPE), F.col(f"{ENVELOPE}.op_type") == "D"
    fields = [F.when(deleted, change["before"][n] if n in ROW_NAME else F.lit(None)).otherwise(change["after"][n]).alias(n)
              for n in AFTER_NAMES]
    error = (F.when(F.col("SERIAL_NUMBER").isNull() | F.col("DEFECT_ID").isNull(), "change names no row")
             .when(F.col("op_ts").isNull(), "change has no readable time"))
    return (checked.where(change["error"].isNull() & change["op_type"].isin("I", "U", "D"))
            .select(*RECORD_ID, "kafka_ts", *(["value"] if "value" in checked.columns else []),
                    change["event_ts"].alias("op_ts"), deleted.alias("deleted"), *fields).withColumn("error", error))


def last_changes(changes: DataFrame) -> DataFrame:
    """The last change of every named row, deletion markers included. It is a maximum, so
    neither late nor repeated changes undo a newer one, in a table or over a stream."""
    usable = changes.where("error is null").select(*CHANGE_ORDER, "deleted", *AFTER_NAMES)
    return latest_by_key(usable, ROW_NAME, CHANGE_ORDER)


def validity_periods(changes: DataFrame) -> DataFrame:
    """Every version that a change stored, valid from its commit time (``valid_from``) to
    that of the row's next change (``valid_to``, null for the current version). Of changes
    at the same time only the last counts, which also removes repeated records. A
    delete ends a version and starts none.

    The next change is looked for within each row's days first. Only a day's first and last
    change can border on another day, so no task sorts the whole history of a busy row."""
    usable = changes.where("error is null").select(*CHANGE_ORDER, "deleted", *AFTER_NAMES,
                                                   F.to_date("op_ts").alias("_day"))
    in_day = Window.partitionBy(*ROW_NAME, "_day")
    last = usable.select("*", F.lead("op_ts").over(in_day.orderBy(*CHANGE_ORDER)).alias("_next"),
                         F.min("op_ts").over(in_day).alias("_first")).where("_next is null or _next > op_ts")
    inner = F.when(F.col("_next").isNotNull() & (F.col("op_ts") > F.col("_first")), F.col("_day"))
    over_days = Window.partitionBy(*ROW_NAME, "_inner").orderBy("op_ts")
    valid_to = F.coalesce("_next", F.lead("op_ts").over(over_days)).alias("valid_to")
    return (last.withColumn("_inner", inner).select("deleted", *AFTER_NAMES, F.col("op_ts").alias("valid_from"), valid_to)
            .where("not deleted").drop("deleted"))
