"""Dates taken from timestamp text, week starts and ledger day labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_text(ts_text: ColumnOrName) -> Column:
    """The day written in the first ten characters of timestamp text.

    Any time of day or UTC offset after them is ignored, so the day is the
    one the source wrote. NULL or unreadable text gives NULL.
    """
    return F.try_to_date(F.substring(_col(ts_text), 1, 10), "yyyy-MM-dd")


def time_of_text(ts_text: ColumnOrName) -> Column:
    """Characters 12 to 19 of timestamp text (the time of day), as written."""
    return F.substring(_col(ts_text), 12, 8)


def text_in_day_range(ts_text: ColumnOrName, start: dt.date, end: dt.date) -> Column:
    """True where the text's day lies in ``start..end`` inclusive.

    The first conjunct is a plain string range that the Parquet scan can use
    against row-group statistics: text whose first ten characters are a day in
    the range always sorts between ``start`` and the day after ``end``. The
    second conjunct checks the parsed day exactly.
    """
    c = _col(ts_text)
    after_end = (end + dt.timedelta(days=1)).isoformat()
    coarse = (c >= F.lit(start.isoformat())) & (c < F.lit(after_end))
    return coarse & day_of_text(c).between(F.lit(start), F.lit(end))


def iso_week_start(day: ColumnOrName) -> Column:
    """The Monday on or before the day."""
    return F.trunc(_col(day), "week")


def day_label(day: ColumnOrName) -> Column:
    """Workbook column label of a day: day of month unpadded, '-', English
    three-letter month, e.g. '5-Mar'. It carries no year."""
    return F.date_format(_col(day), "d-MMM")


def wall_clock(value: dt.datetime) -> Column:
    """A naive wall-clock timestamp literal (``timestamp_ntz``).

    Built from text, so it compares with naive timestamp columns the same way
    whatever the session time zone is.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def days_before(as_of: dt.date | str, n: int) -> dt.date:
    """The run date minus ``n`` days, folded on the driver as a constant."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return as_of - dt.timedelta(days=n)


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value
