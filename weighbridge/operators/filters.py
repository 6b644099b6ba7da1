"""Row filters shared by the reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.dates import as_date, days_before, text_in_day_range
from weighbridge.functions.text import has_defect_name

DEFAULT_PLANTS = ("P101", "P102")
SALESMAN_ORDER = "Salesman Order"


def window_bounds(as_of: dt.date | str, from_days: int, to_days: int) -> tuple[dt.date, dt.date]:
    """Inclusive day range ``as_of - from_days .. as_of - to_days``."""
    return days_before(as_of, from_days), days_before(as_of, to_days)


def in_plants(df: DataFrame, plants: Iterable[str] | None = DEFAULT_PLANTS,
              column: str = "plant") -> DataFrame:
    """Keep rows of the given plants; ``None`` keeps every plant."""
    if plants is None:
        return df
    return df.filter(F.col(column).isin(list(plants)))


def in_text_day_window(df: DataFrame, as_of: dt.date | str, from_days: int, to_days: int,
                       ts_column: str = "invoice_ts") -> DataFrame:
    """Keep rows whose timestamp text falls on a day of the window before ``as_of``."""
    start, end = window_bounds(as_of, from_days, to_days)
    return df.filter(text_in_day_range(ts_column, start, end))


def on_text_day(df: DataFrame, day: dt.date | str, ts_column: str = "invoice_ts") -> DataFrame:
    """Keep rows whose timestamp text falls on one day."""
    d = as_date(day)
    return df.filter(text_in_day_range(ts_column, d, d))


def defect_named(df: DataFrame, column: str = "material_name") -> DataFrame:
    """Keep rows whose name contains 'defect' in any case."""
    return df.filter(has_defect_name(column))


def salesman_orders(df: DataFrame, channel: str = SALESMAN_ORDER) -> DataFrame:
    """Keep orders taken by salesmen (exact channel text)."""
    return df.filter(F.col("channel") == F.lit(channel))


def report_params(df: DataFrame, params: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """AND of optional equality filters.

    Each entry maps a column to the values it may take. A filter given without
    values (``None`` or empty) keeps every row, NULLs included.
    """
    for column, values in params.items():
        if values:
            df = df.filter(F.col(column).isin(list(values)))
    return df
