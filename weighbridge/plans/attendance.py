"""Attendance: daily timesheets from clock punches.

Per employee and date, the last entry and exit at the market and at the
depot (last to arrive, not latest in time), the time spent at each site and
the day's last recorded stamp. One conditional aggregate per employee-day
replaces a filter pass per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions.durations import hms_text, wrapped_seconds
from weighbridge.operators.punches import ENTRY, EXIT, SLOTS, typed_punches
from weighbridge.sources.tables import table_reader

TIMESHEET_COLUMNS = ("employee", "work_date", "market_in", "market_out", "market_duration",
                     "depot_in", "depot_out", "depot_duration", "recorded_at")


def valid_punches(punches: DataFrame) -> DataFrame:
    return typed_punches(punches)[0]


def day_summary(valid: DataFrame) -> DataFrame:
    """One row per employee and date with punches: each slot's winning time
    text and timestamp (largest seq), durations in seconds, the last stamp
    and punch counts."""
    aggs = []
    for slot in SLOTS:
        order = F.when(F.col("slot") == slot, F.col("seq"))
        aggs += [F.max_by("time_text", order).alias(slot), F.max_by("punch_at", order).alias(f"{slot}_at")]
    aggs += [F.max_by("recorded_at", "seq").alias("recorded_at"),
             F.count(F.lit(1)).alias("punches"),
             F.count("slot").alias("slot_punches")]
    s = valid.groupBy("employee", "work_date").agg(*aggs)
    for site in ("market", "depot"):
        s = s.withColumn(f"{site}_seconds",
                         F.coalesce(wrapped_seconds(F.col(f"{site}_in_at"), F.col(f"{site}_out_at")),
                                    F.lit(0)))
    return s


def employee_dates(valid: DataFrame) -> DataFrame:
    """Every employee with a punch paired with every date with a punch.

    The grid is the timesheet's row frame, so its size is the output's. The
    batch's dates are bounded by the calendar of four-digit years: they are
    gathered once by a scalar subquery, merged map-side from per-partition
    sets, and each employee row is exploded over that list, so no join is needed.
    """
    date_list = valid.select(F.sort_array(F.collect_set("work_date"))).scalar()
    return (valid.select("employee").distinct()
            .select("employee", F.explode(date_list).alias("work_date")))


def timesheet_rows(summary: DataFrame) -> DataFrame:
    return summary.select(
        "employee", "work_date", "market_in", "market_out",
        hms_text(F.col("market_seconds")).alias("market_duration"),
        "depot_in", "depot_out", hms_text(F.col("depot_seconds")).alias("depot_duration"),
        "recorded_at")


def daily_timesheet(punches: DataFrame, dense: bool = True) -> DataFrame:
    """The 9-column timesheet. With ``dense``, every employee gets a row for
    every date of the batch (NULL times, zero durations where absent)."""
    valid = valid_punches(punches)
    summary = day_summary(valid)
    if dense:
        summary = employee_dates(valid).join(summary, ["employee", "work_date"], "left")
    return timesheet_rows(summary)


def pair_entry_exit(punches: DataFrame) -> DataFrame:
    """Per employee and date with punches: the winning (largest seq) entry and
    exit timestamps at each site, either possibly missing."""
    s = day_summary(valid_punches(punches))
    return s.select("employee", "work_date", "market_in_at", "market_out_at", "depot_in_at",
                    "depot_out_at")


def sort_report_rows(timesheet: DataFrame) -> DataFrame:
    """Timesheet rows in report order: by date, then employee (a range-partitioned
    sort, so the order holds across output files)."""
    return timesheet.orderBy("work_date", "employee")


def _next_punches(punches: DataFrame) -> DataFrame:
    """Punches with a slot, each beside the next and the previous one of its employee and site in time."""
    order = Window.partitionBy("employee", "site").orderBy("punch_at", "seq")
    this = F.struct("seq", "punch_at", "direction")
    return (valid_punches(punches).filter(F.col("slot").isNotNull())
            .withColumn("_next", F.lead(this).over(order)).withColumn("_last", F.lag(this).over(order)))


def _is_shift(entry: Column, exit_: Column) -> Column:
    """True for an entry and the punch after it, if that is an exit within 24 hours."""
    return F.coalesce((entry["direction"] == ENTRY) & (exit_["direction"] == EXIT)
                      & (exit_["punch_at"] < entry["punch_at"] + F.expr("INTERVAL 24 HOURS")), F.lit(False))


def work_shifts(punches: DataFrame) -> DataFrame:
    """Time really worked: each entry with the exit that follows it at the same site.

    Night and split shifts are whole; after a double tap the later entry and the
    earlier exit count. An employee's punches at one site are ordered together.
    """
    p = _next_punches(punches)
    return p.filter(_is_shift(F.struct("direction", "punch_at"), F.col("_next"))).select(
        F.col("seq").alias("entry_seq"), F.col("_next.seq").alias("exit_seq"), "employee", "site", "work_date",
        F.col("punch_at").alias("started_at"), F.col("_next.punch_at").alias("ended_at"),
        F.timestamp_diff("SECOND", F.col("punch_at"), F.col("_next.punch_at")).alias("seconds"))


def unpaired_punches(punches: DataFrame) -> DataFrame:
    """Punches with a slot that belong to no shift."""
    this = F.struct("direction", "punch_at")
    return _next_punches(punches).filter(
        ~_is_shift(this, F.col("_next")) & ~_is_shift(F.col("_last"), this)).drop("_next", "_last")


def last_punch_per_day(punches: DataFrame) -> DataFrame:
    """Per employee and date, the last punch to arrive, whatever its kind."""
    last = F.max_by(F.struct("seq", "time_text", "direction", "site", "recorded_at"), "seq")
    return (valid_punches(punches).groupBy("employee", "work_date").agg(last.alias("p"))
            .select("employee", "work_date", "p.seq", "p.time_text", "p.direction", "p.site",
                    "p.recorded_at"))


def employee_day_grid(punches: DataFrame) -> DataFrame:
    """The employee x date frame with the number of valid punches of each pair."""
    valid = valid_punches(punches)
    counts = valid.groupBy("employee", "work_date").agg(F.count(F.lit(1)).alias("punches"))
    return (employee_dates(valid).join(counts, ["employee", "work_date"], "left")
            .select("employee", "work_date", F.coalesce("punches", F.lit(0)).alias("punches")))


def punch_anomalies(punches: DataFrame) -> DataFrame:
    """Employee-days with a missing entry or exit, an exit before the entry,
    or punches of which none fills a slot; one row per issue."""
    s = day_summary(valid_punches(punches))
    checks = []
    for site in ("market", "depot"):
        i, o = F.col(f"{site}_in"), F.col(f"{site}_out")
        checks += [
            F.when(i.isNotNull() & o.isNull(), F.lit(f"{site}_no_out")),
            F.when(i.isNull() & o.isNotNull(), F.lit(f"{site}_no_in")),
            F.when(F.col(f"{site}_out_at") < F.col(f"{site}_in_at"), F.lit(f"{site}_wrapped")),
        ]
    checks.append(F.when((F.col("punches") > 0) & (F.col("slot_punches") == 0), F.lit("no_slot")))
    return (s.select("employee", "work_date", F.explode(F.array_compact(F.array(*checks))).alias("issue")))


def employee_hours_monthly(punches: DataFrame) -> DataFrame:
    """Per employee and month: days with punches and seconds at each site."""
    valid = valid_punches(punches)
    summary = day_summary(valid)
    grid = employee_dates(valid).join(summary, ["employee", "work_date"], "left")
    return grid.groupBy("employee", F.trunc("work_date", "month").alias("month")).agg(
        F.count("punches").alias("days_present"),
        F.coalesce(F.sum("market_seconds"), F.lit(0)).cast("bigint").alias("market_seconds"),
        F.coalesce(F.sum("depot_seconds"), F.lit(0)).cast("bigint").alias("depot_seconds"))


# Jobs over a data folder -------------------------------------------------------

def run_daily_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_timesheet(table_reader(spark, data_dir)("punches"))


def run_ingest_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_punches(table_reader(spark, data_dir)("punches"))


def run_pair_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_entry_exit(table_reader(spark, data_dir)("punches"))


def run_sort_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_report_rows(daily_timesheet(table_reader(spark, data_dir)("punches")))


def run_work_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return work_shifts(table_reader(spark, data_dir)("punches"))


def run_last_punch_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_punch_per_day(table_reader(spark, data_dir)("punches"))


def run_employee_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_day_grid(table_reader(spark, data_dir)("punches"))


def run_punch_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return punch_anomalies(table_reader(spark, data_dir)("punches"))


def run_employee_hours_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_hours_monthly(table_reader(spark, data_dir)("punches"))


# Reference SQL (DuckDB) over views named like the tables.

_VALID_PUNCHES = """
WITH v AS (
  SELECT seq, employee, CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) AS work_date,
         CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE)::TIMESTAMP
           + to_seconds(CAST(split_part(time_text, ':', 1) AS INT) * 3600
                        + CAST(split_part(time_text, ':', 2) AS INT) * 60
                        + CAST(split_part(time_text, ':', 3) AS INT)) AS punch_at,
         time_text, direction, site,
         CASE WHEN direction = 'Entrée' AND site = 'Marché' THEN 'market_in'
              WHEN direction = 'Sortie' AND site = 'Marché' THEN 'market_out'
              WHEN direction = 'Entrée' AND site = 'Dépôt' THEN 'depot_in'
              WHEN direction = 'Sortie' AND site = 'Dépôt' THEN 'depot_out' END AS slot,
         recorded_at
  FROM punches
  WHERE try_strptime(date_text, '%d/%m/%Y') IS NOT NULL
    AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(time_text, '%H:%M:%S') IS NOT NULL
)
"""

INGEST_PUNCHES_SQL = _VALID_PUNCHES + "SELECT * FROM v"

_DAY_SUMMARY = _VALID_PUNCHES + """
, s AS (
  SELECT employee, work_date,
         arg_max(time_text, seq) FILTER (WHERE slot = 'market_in') AS market_in,
         arg_max(time_text, seq) FILTER (WHERE slot = 'market_out') AS market_out,
         arg_max(time_text, seq) FILTER (WHERE slot = 'depot_in') AS depot_in,
         arg_max(time_text, seq) FILTER (WHERE slot = 'depot_out') AS depot_out,
         arg_max(punch_at, seq) FILTER (WHERE slot = 'market_in') AS mi,
         arg_max(punch_at, seq) FILTER (WHERE slot = 'market_out') AS mo,
         arg_max(punch_at, seq) FILTER (WHERE slot = 'depot_in') AS di,
         arg_max(punch_at, seq) FILTER (WHERE slot = 'depot_out') AS do_,
         arg_max_null(recorded_at, seq) AS recorded_at,
         count(*) AS punches, count(slot) AS slot_punches
  FROM v GROUP BY employee, work_date
), s2 AS (
  SELECT *,
    coalesce(((CAST(epoch(mo) - epoch(mi) AS BIGINT) % 86400) + 86400) % 86400, 0) AS msec,
    coalesce(((CAST(epoch(do_) - epoch(di) AS BIGINT) % 86400) + 86400) % 86400, 0) AS dsec
  FROM s
), g AS (
  SELECT e.employee, d.work_date
  FROM (SELECT DISTINCT employee FROM v) e CROSS JOIN (SELECT DISTINCT work_date FROM v) d
), dense AS (
  SELECT g.employee, g.work_date, s2.* EXCLUDE (employee, work_date),
         coalesce(s2.msec, 0) AS market_seconds, coalesce(s2.dsec, 0) AS depot_seconds
  FROM g LEFT JOIN s2 ON g.employee = s2.employee AND g.work_date = s2.work_date
)
"""


def _hms(c: str) -> str:
    return (f"lpad(CAST({c} // 3600 AS VARCHAR), 2, '0') || ':' || "
            f"lpad(CAST(({c} % 3600) // 60 AS VARCHAR), 2, '0') || ':' || "
            f"lpad(CAST({c} % 60 AS VARCHAR), 2, '0')")


DAILY_TIMESHEET_SQL = _DAY_SUMMARY + f"""
SELECT employee, work_date, market_in, market_out, {_hms('market_seconds')} AS market_duration,
       depot_in, depot_out, {_hms('depot_seconds')} AS depot_duration, recorded_at
FROM dense
"""

LAST_PUNCH_PER_DAY_SQL = _VALID_PUNCHES + """
SELECT employee, work_date, max(seq) AS seq,
       arg_max_null(time_text, seq) AS time_text, arg_max_null(direction, seq) AS direction,
       arg_max_null(site, seq) AS site, arg_max_null(recorded_at, seq) AS recorded_at
FROM v GROUP BY employee, work_date
"""

EMPLOYEE_DAY_GRID_SQL = _VALID_PUNCHES + """
SELECT e.employee, d.work_date, count(v.seq) AS punches
FROM (SELECT DISTINCT employee FROM v) e CROSS JOIN (SELECT DISTINCT work_date FROM v) d
LEFT JOIN v ON v.employee = e.employee AND v.work_date = d.work_date
GROUP BY 1, 2
"""

PUNCH_ANOMALIES_SQL = _DAY_SUMMARY + """
, i AS (
  SELECT employee, work_date, 'market_no_out' AS issue FROM s2 WHERE market_in IS NOT NULL AND market_out IS NULL
  UNION ALL SELECT employee, work_date, 'market_no_in' FROM s2 WHERE market_in IS NULL AND market_out IS NOT NULL
  UNION ALL SELECT employee, work_date, 'market_wrapped' FROM s2 WHERE mo < mi
  UNION ALL SELECT employee, work_date, 'depot_no_out' FROM s2 WHERE depot_in IS NOT NULL AND depot_out IS NULL
  UNION ALL SELECT employee, work_date, 'depot_no_in' FROM s2 WHERE depot_in IS NULL AND depot_out IS NOT NULL
  UNION ALL SELECT employee, work_date, 'depot_wrapped' FROM s2 WHERE do_ < di
  UNION ALL SELECT employee, work_date, 'no_slot' FROM s2 WHERE punches > 0 AND slot_punches = 0
)
SELECT * FROM i
"""

EMPLOYEE_HOURS_MONTHLY_SQL = _DAY_SUMMARY + """
SELECT employee, CAST(date_trunc('month', work_date) AS DATE) AS month,
       count(punches) AS days_present, CAST(sum(market_seconds) AS BIGINT) AS market_seconds,
       CAST(sum(depot_seconds) AS BIGINT) AS depot_seconds
FROM dense GROUP BY 1, 2
"""

PAIR_ENTRY_EXIT_SQL = _DAY_SUMMARY + """
SELECT employee, work_date, mi AS market_in_at, mo AS market_out_at, di AS depot_in_at,
       do_ AS depot_out_at
FROM s
"""

SORT_REPORT_ROWS_SQL = DAILY_TIMESHEET_SQL

WORK_SHIFTS_SQL = f"""
WITH v AS (
  SELECT *, lead(seq) OVER w AS exit_seq, lead(punch_at) OVER w AS ended_at, lead(direction) OVER w AS next_direction
  FROM ({INGEST_PUNCHES_SQL}) WHERE slot IS NOT NULL
  WINDOW w AS (PARTITION BY employee, site ORDER BY punch_at, seq)
)
SELECT seq AS entry_seq, exit_seq, employee, site, work_date, punch_at AS started_at, ended_at,
       date_diff('second', punch_at, ended_at) AS seconds
FROM v WHERE direction = 'Entrée' AND next_direction = 'Sortie' AND ended_at < punch_at + INTERVAL 24 HOUR
"""
