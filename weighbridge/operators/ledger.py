"""The daily ledger as a long table ``(section, day, pos, item, value)``.

A workbook grid has one column per day and row bands per section. Stored
long and partitioned by ``section`` and ``day``, posting a day replaces
exactly the ``(section, day)`` slices written, and the grid view is a pivot.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weighbridge.functions.dates import day_label

LEDGER_COLUMNS = ("section", "day", "pos", "item", "value")
DAY_HEADER = re.compile(r"^[0-9]{1,2}-[A-Za-z]{3}$")


def ledger_schema(value_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("pos", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("value", value_type),
        T.StructField("section", T.StringType()),
        T.StructField("day", T.DateType()),
    ])


def post_slices(rows: DataFrame, ledger_path: str) -> None:
    """Write ``rows``, replacing only the ``(section, day)`` slices they contain.

    Dynamic partition overwrite leaves every other slice untouched. Posting
    an empty frame would leave a stale slice in place, so callers post the
    zero-filled roster rather than only the rows with data.
    """
    (rows.select(*LEDGER_COLUMNS)
     .hint("rebalance", "section", "day")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("section", "day")
     .parquet(ledger_path))


def read_ledger(spark: SparkSession, ledger_path: str, value_type: T.DataType) -> DataFrame:
    """The posted ledger, read back with its declared types."""
    return (spark.read.schema(ledger_schema(value_type)).parquet(ledger_path)
            .select(*LEDGER_COLUMNS))


def sections_with_roster(measures: DataFrame, rosters: DataFrame, day: dt.date,
                         sections: list[str]) -> DataFrame:
    """Lay measures ``(section, item, value)`` on the rosters of ``sections`` for one day.

    Every roster row of those sections gets a row, 0 where that item has no
    value; a section with no roster rows gets nothing, so a measure addressed
    to a section without a place in the ledger is skipped.
    """
    roster = rosters.filter(F.col("section").isin(sections))
    m = measures.select(F.col("section").alias("_s"), F.col("item").alias("_i"),
                        F.col("value").alias("_v"))
    value_type = measures.schema["value"].dataType
    return (roster.join(m, (roster["section"] == m["_s"]) & (roster["item"] == m["_i"]), "left")
            .select("section", F.lit(day).cast("date").alias("day"), "pos", "item",
                    F.coalesce(F.col("_v"), F.lit(0)).cast(value_type).alias("value")))


def post_sections(measures: DataFrame, rosters: DataFrame, day: dt.date, sections: list[str],
                  ledger_path: str) -> DataFrame:
    """Post measures for several sections of one day in a single write.

    Sections without roster rows are skipped; only the posted
    ``(section, day)`` slices are replaced. Returns the rows posted.
    """
    rows = sections_with_roster(measures, rosters, day, sections)
    post_slices(rows, ledger_path)
    return rows


def pivot_days(ledger: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The ledger as a grid: one row per ``section, pos, item`` and one column
    per day of ``start..end`` labelled like '5-Mar'.

    Labels carry no year, so a range whose labels repeat is rejected. The
    labels are passed to ``pivot`` explicitly so no extra job collects them.
    """
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    labels = [f"{d.day}-{d.strftime('%b')}" for d in days]
    if len(set(labels)) != len(labels):
        raise ValueError("day labels repeat within the range; use a range shorter than a year")
    bounded = ledger.filter(F.col("day").between(F.lit(start), F.lit(end)))
    return (bounded.withColumn("label", day_label("day"))
            .groupBy("section", "pos", "item").pivot("label", labels).agg(F.first("value")))


def day_columns(grid: DataFrame) -> list[str]:
    """Names of the grid's columns that are day headers such as '7-Mar'."""
    return [c for c in grid.columns if DAY_HEADER.match(c)]


def unpivot_days(grid: DataFrame, year: int, ids: tuple[str, ...] = ("section", "pos", "item"),
                 value_type: str | None = None) -> DataFrame:
    """Read a wide grid back as one cell per row and day column.

    Day headers like '7-Mar' resolve to dates of ``year``; other columns are
    labels. NULL cells are kept.
    """
    cols = day_columns(grid)
    if not cols:
        raise ValueError("the grid has no day columns")
    if value_type:
        grid = grid.select(*ids, *[F.col(f"`{c}`").cast(value_type).alias(c) for c in cols])
    long = grid.unpivot(list(ids), cols, "label", "value")
    day = F.try_to_date(F.concat(F.col("label"), F.lit(f"-{year}")), "d-MMM-yyyy")
    return long.select(*ids, day.alias("day"), "value")
