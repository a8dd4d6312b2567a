"""Text rendering helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lathe.functions.time import utc_text

# Layout used when a time is rendered inside a label.
LABEL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def or_null_text(c: Column) -> Column:
    """Render a possibly-null value as text the way string concatenation on the
    JVM does: a null operand becomes the word ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def label(name: Column, ts: Column, sep: str = "-") -> Column:
    """``name`` + sep + ``ts`` formatted to whole seconds in UTC."""
    return F.concat(or_null_text(name), F.lit(sep),
                    or_null_text(utc_text(ts, LABEL_TIME_FORMAT)))
