"""Keeping one row per key of a source that re-delivers exact copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.dates import day_of_text


def one_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key value, carrying ``columns`` (all columns if omitted).

    The sources promise that rows equal in their key are exact copies, so
    ``distinct`` over the key and the columns a report needs keeps exactly one
    row per key. It plans as a hash aggregate with no aggregate buffers:
    copies in one partition collapse before the shuffle, the shuffle is
    spread over a high-cardinality key so a hot material or customer does not
    skew it, and only the named columns are read from the scan. (Keeping the
    first row per key instead would need a sort-based aggregate for text
    columns.)
    """
    keep = list(dict.fromkeys([*keys, *(columns if columns else df.columns)]))
    return df.select(*keep).distinct()


def unique_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Invoice lines, each ``line_id`` once, with the given columns."""
    return one_per_key(lines, ["line_id"], columns or None)


def unique_dated_lines(lines: DataFrame, *columns: str, keep_undated: bool = False) -> DataFrame:
    """Invoice lines, each once, with ``day`` (the day written in the
    timestamp text) in place of the text itself.

    The day is derived before the de-duplicating shuffle, so the shuffle
    carries a 4-byte date instead of the text and, unless ``keep_undated``,
    lines without a readable day are dropped before they move.
    """
    dated = lines.withColumn("day", day_of_text("invoice_ts"))
    if not keep_undated:
        dated = dated.filter(F.col("day").isNotNull())
    return one_per_key(dated, ["line_id"], ["day", *columns])


def unique_wastage(records: DataFrame, *columns: str) -> DataFrame:
    """Wastage records, each ``waste_id`` once, with the given columns."""
    return one_per_key(records, ["waste_id"], columns or None)
