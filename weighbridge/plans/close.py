"""The daily close: every report and load of one run date, written to its target."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.dates import as_date, days_before
from weighbridge.operators.ledger import post_slices
from weighbridge.operators.punches import typed_punches
from weighbridge.operators.sinks import append_run, computed
from weighbridge.plans import attendance, ingest, rebuild, sales, secondary
from weighbridge.plans.publish import OVERVIEW_LEVELS, replace_overview_tables
from weighbridge.session import fresh_folder
from weighbridge.sources.tables import table_reader

DEFAULT_AS_OF = dt.date(2026, 3, 20)
MANIFEST = "target string, day date, rows bigint, total decimal(38,6)"


def _counted(rows: DataFrame, target: Column, day: Column, total: Column) -> DataFrame:
    return rows.groupBy(target.alias("target"), day.cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(total).cast("decimal(38,6)").alias("total"))


def post_ledger(spark: SparkSession, data_dir: str, as_of: dt.date, path: str) -> DataFrame:
    """Post the run date's five sections and, once more, the kg and value of the day before."""
    value = F.col("value").cast(rebuild.VALUE_TYPE).alias("value")
    today = rebuild.run_ledger_rebuild(spark, data_dir, as_of, as_of)
    day_before = secondary.run_secondary_sales_daily(spark, data_dir, as_of)
    columns = ["section", "day", "pos", "item", value]
    rows = computed(today.select(columns).unionByName(day_before.select(columns)))
    post_slices(rows, path)
    return _counted(rows, F.col("section"), F.col("day"), F.col("value"))


def load_attendance(spark: SparkSession, data_dir: str, as_of: dt.date, path: str) -> DataFrame:
    """Write the typed punches, set unreadable ones aside and add the run's timesheet to the history."""
    punches = table_reader(spark, data_dir)("punches")
    typed, rejects = typed_punches(punches)
    ingest.upsert_days(typed, f"{path}/punches", "seq", "work_date")
    ingest.write_quarantine(rejects, f"{path}/punches-quarantine")
    sheet = computed(attendance.daily_timesheet(punches))
    append_run(sheet, f"{path}/timesheet-history", as_of.isoformat())
    none = F.lit(None)
    parts = [_counted(rows, F.lit(target), none, none) for target, rows in
             (("punches", typed), ("punches quarantine", rejects), ("timesheet history", sheet))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def daily_close(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Run one day's reporting, write every target under the folder ``target`` and list what was written.

    The manifest has one row per target and day, also where nothing was written.
    Ledger slices, overview tables and the run's part of each history are replaced,
    so closing a day again over the same input changes nothing.
    """
    run_day = as_date(as_of)
    path = target or fresh_folder(spark, "daily-close")
    ledger = post_ledger(spark, data_dir, run_day, f"{path}/ledger")
    overview = replace_overview_tables(spark, data_dir, run_day, f"{path}/overview")
    levels = _counted(overview, F.concat(F.lit("overview "), F.col("level")), F.lit(None), F.col("amount"))
    written = ledger.unionByName(levels).unionByName(load_attendance(spark, data_dir, run_day, path))

    before = days_before(run_day, 1)
    slots = [*[(s, run_day, True) for s in rebuild.SECTIONS],
             (secondary.KG_SECTION, before, True), (secondary.VALUE_SECTION, before, True),
             *[(f"overview {level}", None, True) for level in OVERVIEW_LEVELS],
             *[(name, None, False) for name in ("punches", "punches quarantine", "timesheet history")]]
    expected = spark.createDataFrame(slots, "_target string, _day date, has_total boolean")
    match = (F.col("target") == F.col("_target")) & F.col("day").eqNullSafe(F.col("_day"))
    total = F.when(F.col("has_total"), F.coalesce("total", F.lit(0).cast("decimal(38,6)")))
    manifest = expected.join(written, match, "left").select(
        F.col("_target").alias("target"), F.col("_day").alias("day"), F.coalesce("rows", F.lit(0)).alias("rows"),
        total.alias("total"))
    return computed(manifest.to(spark.createDataFrame([], MANIFEST).schema))


# Reference SQL -----------------------------------------------------------------

DAILY_CLOSE_SQL = f"""
WITH w AS (
  SELECT section AS target, day, value FROM ({rebuild.LEDGER_REBUILD_SQL}) WHERE day = DATE '2026-03-20'
  UNION ALL SELECT section, day, value FROM ({secondary.SECONDARY_SALES_DAILY_SQL})
  UNION ALL SELECT 'overview ' || level, NULL, amount FROM ({sales.WEEKLY_OVERVIEW_SQL})
)
SELECT target, day, count(*) AS rows, CAST(coalesce(sum(value), 0) AS DECIMAL(38,6)) AS total FROM w GROUP BY target, day
UNION ALL SELECT 'punches', NULL, count(*), NULL FROM ({attendance.INGEST_PUNCHES_SQL})
UNION ALL SELECT 'punches quarantine', NULL, (SELECT count(*) FROM punches) - count(*), NULL
FROM ({attendance.INGEST_PUNCHES_SQL})
UNION ALL SELECT 'timesheet history', NULL, count(*), NULL FROM ({attendance.DAILY_TIMESHEET_SQL})
"""
