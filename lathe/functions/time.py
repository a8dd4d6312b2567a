"""Time helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of source commit times in the CDC envelope, UTC.
OP_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def parse_op_ts(text: Column) -> Column:
    """Parse envelope commit-time text (UTC); null when missing or malformed.
    The zone is spelled out, so the session time zone does not matter."""
    return F.call_function("try_to_timestamp", F.concat(text, F.lit(" +0000")),
                           F.lit(OP_TS_FORMAT + " Z"))


def session_zone() -> str:
    """The active session's time zone (UTC without a session)."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def utc_text(ts: Column, pattern: str) -> Column:
    """Format an instant as UTC wall-clock text whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, session_zone()), pattern)


def tumbling_start(ts: Column, size_seconds: int, offset_seconds: int = 0) -> Column:
    """Start of the tumbling window of ``size_seconds`` containing ``ts``; windows
    start at epoch seconds ``s`` with ``s mod size == offset``."""
    size = size_seconds * 1_000_000
    off = offset_seconds * 1_000_000
    us = F.unix_micros(ts)
    start = us - F.pmod(us - F.lit(off), F.lit(size))
    return F.timestamp_micros(start)
