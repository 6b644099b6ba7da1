"""Shift durations in seconds and as HH:mm:ss text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def wrapped_seconds(start: Column, end: Column) -> Column:
    """Seconds from start to end, wrapped into [0, 24h); NULL if either is NULL.

    An exit recorded before the entry on the same date (a night shift) wraps
    around midnight instead of going negative.
    """
    return F.pmod(F.timestamp_diff("SECOND", start, end), F.lit(SECONDS_PER_DAY))


def hms_text(seconds: Column) -> Column:
    """Seconds within a day as zero-padded HH:mm:ss; NULL reads as 00:00:00."""
    s = F.coalesce(seconds, F.lit(0)).cast("long")
    return F.concat_ws(
        ":",
        F.lpad((s / 3600).cast("long").cast("string"), 2, "0"),
        F.lpad(((s % 3600) / 60).cast("long").cast("string"), 2, "0"),
        F.lpad((s % 60).cast("string"), 2, "0"),
    )
