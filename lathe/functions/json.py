"""JSON checks as JVM-side column expressions.

Spark's JSON readers (``from_json``, ``parse_json``, ``json_array_length``)
stop after the first complete value and ignore whatever follows it, so
``{"a":1} x`` and ``{"a":1}{"b":2}`` would pass as objects. ``single_object``
closes that gap without leaving the JVM: the trimmed text is wrapped once in an
array and once as an object member. Text that is exactly one value yields a
one-element array *and* a valid object; trailing content either breaks both
parses or, when it starts with ``]`` or ``}``, breaks the one whose closing
bracket it imitates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space (RFC 8259): space, tab, line feed, return.
JSON_WHITESPACE = " \t\n\r"

# Message for text that is not shaped like a JSON object at all.
SHAPE_MESSAGE = "it is not a valid JSON. :"
# Message for brace-shaped text that does not parse as exactly one object.
PARSE_MESSAGE = "it is not a parsable JSON object"

LENIENT_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}


def trimmed(col: Column | str) -> Column:
    """Text with JSON white space removed from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(JSON_WHITESPACE))


def object_shaped(text: Column) -> Column:
    """True when trimmed text starts with ``{`` and ends with ``}``; false for null."""
    return F.coalesce(text.startswith("{") & text.endswith("}"), F.lit(False))


def single_value_lenient(text: Column) -> Column:
    """True when ``text`` parses as exactly one JSON value, names unquoted or
    single-quoted allowed."""
    as_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>",
                           LENIENT_OPTIONS)
    probe = F.from_json(F.concat(F.lit('{"k":'), text, F.lit("}")),
                        "k string, _corrupt_record string",
                        {**LENIENT_OPTIONS, "columnNameOfCorruptRecord": "_corrupt_record"})
    return F.coalesce(
        (F.size(as_array) == 1) & probe["_corrupt_record"].isNull() & probe["k"].isNotNull(),
        F.lit(False))


def single_value_strict(text: Column) -> Column:
    """True when ``text`` is exactly one strict JSON value (RFC 8259)."""
    arr_len = F.call_function("json_array_length", F.concat(F.lit("["), text, F.lit("]")))
    # The object wrapper only matters when trailing content could start with
    # "]", which needs a "]" somewhere in the text.
    keys = F.call_function("json_object_keys", F.concat(F.lit('{"k":'), text, F.lit("}")))
    obj_ok = F.when(text.contains("]"), keys.isNotNull()).otherwise(F.lit(True))
    return F.coalesce((arr_len == 1) & obj_ok, F.lit(False))


# JSON up to and including its next number: strings, names, punctuation and literals are
# passed over whole, so that digits inside them are no numbers.
_NEXT_NUMBER = (r"""\G((?:"(?:[^"\\]|\\[\s\S])*+"|'(?:[^'\\]|\\[\s\S])*+'|[^\s"',:\[\]{}]++(?=\s*+:)"""
                r"""|[\s,:\[\]{}]|true|false|null)*+)([^\s"',:\[\]{}]++)""")


def fields_as_written(text: Column, fields: Sequence[str]) -> Column:
    """The ``fields`` of a JSON object as a struct of strings, numbers as they are written.

    Spark's reader gives ``1e5`` as ``100000.0`` and ``1.50`` as ``1.5``. Where a text may
    hold such a number, its numbers are read as strings that begin with a control
    character, which is then removed. A text that itself spells that character's
    escape is read the plain way."""
    changes = text.rlike(r"[0-9][.eE]|-0") & ~text.contains("u0001")
    marked = F.when(changes, F.regexp_replace(text, _NEXT_NUMBER, r'$1"\\u0001$2"')).otherwise(text)
    read = F.from_json(marked, ", ".join(f"`{f}` string" for f in fields), LENIENT_OPTIONS)

    def plain(value: Column) -> Column:
        nested = F.regexp_replace(value, r'"\\u0001([^"]*)"', "$1")
        return F.when(~changes, value).when(value.startswith("\x01"), F.substring(value, 2, 2 ** 31 - 1)).otherwise(nested)

    # One array element for the reader's result, so that it is evaluated once for all fields.
    return F.transform(F.array(read), lambda r: F.struct(*[plain(r[f]).alias(f) for f in fields]))[0]


def integer_text(text: Column) -> Column:
    """``text`` as an int when it is an optionally signed run of digits that fits;
    null otherwise."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
