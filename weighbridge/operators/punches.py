"""Typing and classifying clock punches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact texts of the punch sheet (composed Unicode): direction in/out and the
# two sites, market and depot.
ENTRY, EXIT = "Entrée", "Sortie"
MARKET, DEPOT = "Marché", "Dépôt"
SLOTS = ("market_in", "market_out", "depot_in", "depot_out")

DATE_PATTERN = "d/M/yyyy"
TIME_PATTERN = "H:mm:ss"


def punch_date(date_text: Column) -> Column:
    """Day/month/year text, padded or not, as a date; NULL if unreadable."""
    return F.try_to_date(date_text, DATE_PATTERN)


def punch_time_valid(time_text: Column) -> Column:
    """True where the text reads as hour:minute:second (hour padding optional)."""
    return (F.regexp_like(time_text, F.lit(r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$"))
            & F.try_to_timestamp(time_text, F.lit(TIME_PATTERN)).isNotNull())


def seconds_of_day(time_text: Column) -> Column:
    parts = F.split(time_text, ":")
    return (parts.getItem(0).cast("int") * 3600 + parts.getItem(1).cast("int") * 60
            + parts.getItem(2).cast("int"))


def slot_of(direction: Column, site: Column) -> Column:
    """Site slot of a punch by exact text; any other punch fills no slot."""
    return (F.when((direction == ENTRY) & (site == MARKET), "market_in")
            .when((direction == EXIT) & (site == MARKET), "market_out")
            .when((direction == ENTRY) & (site == DEPOT), "depot_in")
            .when((direction == EXIT) & (site == DEPOT), "depot_out"))


def typed_punches(punches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw punches into typed punches and a quarantine.

    Typed: ``seq, employee, work_date, punch_at, time_text, direction, site,
    slot, recorded_at``; ``punch_at`` is the naive wall-clock time of the
    punch. Quarantine: the raw punch with a ``reason``.
    """
    d = punch_date(F.col("date_text"))
    t_ok = punch_time_valid(F.col("time_text"))
    checked = punches.withColumn("work_date", d).withColumn("_time_ok", t_ok)
    ok = F.col("work_date").isNotNull() & F.col("_time_ok")
    valid = checked.filter(ok).select(
        "seq", "employee", "work_date",
        F.timestamp_add("SECOND", seconds_of_day(F.col("time_text")),
                        F.col("work_date").cast("timestamp_ntz")).alias("punch_at"),
        "time_text", "direction", "site",
        slot_of(F.col("direction"), F.col("site")).alias("slot"), "recorded_at")
    reason = (F.when(F.col("work_date").isNull(), F.lit("unreadable date_text"))
              .otherwise(F.lit("unreadable time_text")))
    quarantine = checked.filter(~ok).select(*punches.columns, reason.alias("reason"))
    return valid, quarantine
