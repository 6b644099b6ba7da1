"""Daily ledgers of material quantities: defect-grade kg sold and wasted kg,
laid on the ledger section rosters, plus the daily extracts they start from."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.dates import (
    as_date, day_label, day_of_text, days_before, iso_week_start, text_in_day_range, wall_clock,
)
from weighbridge.operators.dedup import unique_dated_lines, unique_lines, unique_wastage
from weighbridge.operators.filters import DEFAULT_PLANTS, defect_named, in_plants, on_text_day
from weighbridge.operators.ledger import pivot_days, post_slices
from weighbridge.operators.roster import align_to_roster, section_roster
from weighbridge.sources.tables import table_reader

DEFAULT_AS_OF = dt.date(2026, 3, 20)
DEFECT_SECTION = "Defect (Kg)"
DUMP_SECTION = "Dump (Kg)"
KG_TYPE = "decimal(28,3)"


def wastage_on_day(records: DataFrame, day: dt.date) -> DataFrame:
    """Wastage records whose waste time falls on the day, each record once."""
    start = dt.datetime.combine(day, dt.time())
    on_day = records.filter((F.col("waste_ts") >= wall_clock(start))
                            & (F.col("waste_ts") < wall_clock(start + dt.timedelta(days=1))))
    return unique_wastage(on_day, "material_id", "wastage_kg")


def defect_ledger(lines: DataFrame, rosters: DataFrame, as_of=DEFAULT_AS_OF,
                  plants: Iterable[str] | None = DEFAULT_PLANTS, lag_days: int = 2,
                  post_lag_days: int = 0) -> DataFrame:
    """Defect kg per roster material of the read day, posted under the run date."""
    read_day = days_before(as_of, lag_days)
    sales = unique_lines(defect_named(on_text_day(in_plants(lines, plants), read_day)),
                         "material_id", "weight_kg")
    totals = sales.groupBy("material_id").agg(F.sum("weight_kg").alias("kg"))
    rows = align_to_roster(section_roster(rosters, DEFECT_SECTION), totals, "material_id", "kg",
                           KG_TYPE)
    return rows.select("section", F.lit(days_before(as_of, post_lag_days)).alias("day"),
                       "pos", "item", "value")


def defect_ledger_range(lines: DataFrame, rosters: DataFrame, first_as_of, last_as_of,
                        plants: Iterable[str] | None = DEFAULT_PLANTS,
                        lag_days: int = 2) -> DataFrame:
    """The defect section as posted on every run date of ``first..last``, in one pass.

    Lines of all read days are scanned once (a pushed-down day range) and
    summed per read day and material; each roster row is repeated for every
    posting day with ``explode(sequence(...))`` over the literal range.
    """
    first, last = as_date(first_as_of), as_date(last_as_of)
    read_first, read_last = days_before(first, lag_days), days_before(last, lag_days)
    sales = unique_lines(defect_named(in_plants(lines, plants).filter(
        text_in_day_range("invoice_ts", read_first, read_last))),
        "invoice_ts", "material_id", "weight_kg")
    totals = (sales.groupBy(F.date_add(day_of_text("invoice_ts"), lag_days).alias("_day"),
                            F.col("material_id").alias("_mid"))
              .agg(F.sum("weight_kg").alias("_kg")))
    roster = section_roster(rosters, DEFECT_SECTION).withColumn(
        "day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    j = roster.join(totals, (roster["item"] == totals["_mid"]) & (roster["day"] == totals["_day"]),
                    "left")
    return j.select("section", "day", "pos", "item",
                    F.coalesce(F.col("_kg"), F.lit(0)).cast(KG_TYPE).alias("value"))


def defect_ledger_grid(lines: DataFrame, rosters: DataFrame, first_as_of, last_as_of,
                       plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """The defect section as the workbook shows it: one column per posting day."""
    first, last = as_date(first_as_of), as_date(last_as_of)
    return pivot_days(defect_ledger_range(lines, rosters, first, last, plants), first, last)


def wastage_ledger(records: DataFrame, rosters: DataFrame, as_of=DEFAULT_AS_OF,
                   lag_days: int = 2, post_lag_days: int = 0) -> DataFrame:
    """Wasted kg per roster material of the read day, posted under the run date."""
    read_day = days_before(as_of, lag_days)
    totals = (wastage_on_day(records, read_day).groupBy("material_id")
              .agg(F.sum("wastage_kg").alias("kg")))
    rows = align_to_roster(section_roster(rosters, DUMP_SECTION), totals, "material_id", "kg",
                           KG_TYPE)
    return rows.select("section", F.lit(days_before(as_of, post_lag_days)).alias("day"),
                       "pos", "item", "value")


def dump_roster_totals(records: DataFrame, rosters: DataFrame) -> DataFrame:
    """Total wasted kg per material over the whole table, on the dump roster."""
    totals = (unique_wastage(records, "material_id", "wastage_kg")
              .groupBy("material_id").agg(F.sum("wastage_kg").alias("kg")))
    return align_to_roster(section_roster(rosters, DUMP_SECTION), totals, "material_id", "kg",
                           KG_TYPE)


def ledger_day_labels(records: DataFrame, lag_days: int = 2) -> DataFrame:
    """Each wastage day, its posting day and the posting day's column label."""
    days = records.select(F.to_date("waste_ts").alias("read_day")).distinct()
    post = F.date_add("read_day", lag_days)
    return days.select("read_day", post.alias("post_day"), day_label(post).alias("label"))


def material_sales_daily(lines: DataFrame,
                         plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """Weight and amount sold per day and material, plants summed together."""
    l = unique_dated_lines(in_plants(lines, plants), "material_id", "material_name",
                           "weight_kg", "amount")
    return (l.groupBy("day", "material_id", "material_name")
            .agg(F.sum("weight_kg").alias("kg"), F.sum("amount").alias("value")))


def material_wastage_daily(records: DataFrame) -> DataFrame:
    """Wasted kg per day and material across all plants."""
    return (unique_wastage(records, "waste_ts", "material_id", "wastage_kg")
            .groupBy(F.to_date("waste_ts").alias("day"), "material_id")
            .agg(F.sum("wastage_kg").alias("kg")))


def wastage_by_reason(records: DataFrame) -> DataFrame:
    """Wasted kg, records and distinct materials per plant, week and reason."""
    w = (unique_wastage(records, "plant", "waste_ts", "reason", "material_id", "wastage_kg")
         .withColumn("week", iso_week_start(F.to_date("waste_ts"))))
    return w.groupBy("plant", "week", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.sum("wastage_kg").alias("kg"),
        F.count_distinct("material_id").alias("materials"))


def wastage_rate_by_material_week(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Per week and material, wasted kg against sold kg.

    Both sides are reduced to one row per week and material before they meet,
    so the full outer join is between two small aggregates.
    """
    sold = (unique_dated_lines(lines, "material_id", "weight_kg")
            .groupBy(iso_week_start("day").alias("week"), "material_id")
            .agg(F.sum("weight_kg").alias("sold_kg")))
    wasted = (unique_wastage(records, "waste_ts", "material_id", "wastage_kg")
              .filter(F.col("material_id").isNotNull())
              .groupBy(iso_week_start(F.to_date("waste_ts")).alias("week"), "material_id")
              .agg(F.sum("wastage_kg").alias("wasted_kg")))
    j = sold.join(wasted, ["week", "material_id"], "full_outer")
    sold_kg = F.coalesce("sold_kg", F.lit(0)).cast(KG_TYPE)
    wasted_kg = F.coalesce("wasted_kg", F.lit(0)).cast(KG_TYPE)
    out = j.select("week", "material_id", sold_kg.alias("sold_kg"), wasted_kg.alias("wasted_kg"))
    total = F.col("sold_kg") + F.col("wasted_kg")
    return out.withColumn("waste_rate", F.when(total != 0, F.col("wasted_kg").cast("double")
                                               / total.cast("double")))


def return_rate_by_material_week(lines: DataFrame) -> DataFrame:
    """Per week and material, returned kg against sold kg, all plants."""
    l = unique_dated_lines(lines, "material_id", "weight_kg", "return_kg")
    agg = l.groupBy(iso_week_start("day").alias("week"), "material_id").agg(
        F.sum("weight_kg").alias("sold_kg"), F.sum("return_kg").alias("returned_kg"))
    rate = F.when(F.col("sold_kg") != 0,
                  F.col("returned_kg").cast("double") / F.col("sold_kg").cast("double"))
    return agg.withColumn("return_rate", rate)


def post_defect_ledger(lines: DataFrame, rosters: DataFrame, ledger_path: str,
                       as_of=DEFAULT_AS_OF, plants=DEFAULT_PLANTS) -> DataFrame:
    """Post the defect section for the run date; returns the rows posted."""
    rows = defect_ledger(lines, rosters, as_of, plants)
    post_slices(rows, ledger_path)
    return rows


def post_wastage_ledger(records: DataFrame, rosters: DataFrame, ledger_path: str,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Post the dump section for the run date; returns the rows posted."""
    rows = wastage_ledger(records, rosters, as_of)
    post_slices(rows, ledger_path)
    return rows


# Jobs over a data folder -------------------------------------------------------

def run_defect_ledger(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = table_reader(spark, data_dir)
    return defect_ledger(t("invoice_lines"), t("ledger_rosters"), as_date(as_of))


def run_ledger_pivot_days(spark: SparkSession, data_dir: str,
                          first_as_of=dt.date(2026, 3, 14), last_as_of=DEFAULT_AS_OF) -> DataFrame:
    t = table_reader(spark, data_dir)
    return defect_ledger_grid(t("invoice_lines"), t("ledger_rosters"), first_as_of, last_as_of)


def run_wastage_ledger(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = table_reader(spark, data_dir)
    return wastage_ledger(t("wastage_records"), t("ledger_rosters"), as_date(as_of))


def run_align_to_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    t = table_reader(spark, data_dir)
    return dump_roster_totals(t("wastage_records"), t("ledger_rosters"))


def run_ledger_day_labels(spark: SparkSession, data_dir: str, lag_days: int = 2) -> DataFrame:
    return ledger_day_labels(table_reader(spark, data_dir)("wastage_records"), lag_days)


def run_ledger_section_roster(spark: SparkSession, data_dir: str,
                              section: str = DEFECT_SECTION) -> DataFrame:
    return section_roster(table_reader(spark, data_dir)("ledger_rosters"), section).select("pos", "item")


def run_material_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return material_sales_daily(table_reader(spark, data_dir)("invoice_lines"))


def run_material_wastage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return material_wastage_daily(table_reader(spark, data_dir)("wastage_records"))


def run_wastage_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return wastage_by_reason(table_reader(spark, data_dir)("wastage_records"))


def run_return_rate_by_material_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_rate_by_material_week(table_reader(spark, data_dir)("invoice_lines"))


def run_wastage_rate_by_material_week(spark: SparkSession, data_dir: str) -> DataFrame:
    t = table_reader(spark, data_dir)
    return wastage_rate_by_material_week(t("invoice_lines"), t("wastage_records"))


# Reference SQL (DuckDB) over views named like the tables, default parameters.

DEFECT_LEDGER_SQL = """
WITH l AS (
  SELECT DISTINCT ON (line_id) * FROM invoice_lines
  WHERE plant IN ('P101', 'P102')
    AND try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE = DATE '2026-03-18'
    AND coalesce(lower(material_name) LIKE '%defect%', false)
), t AS (SELECT material_id, sum(weight_kg) AS kg FROM l GROUP BY material_id)
SELECT r.section, DATE '2026-03-20' AS day, r.pos, r.item,
       CAST(coalesce(t.kg, 0) AS DECIMAL(28,3)) AS value
FROM ledger_rosters r LEFT JOIN t ON r.item = t.material_id
WHERE r.section = 'Defect (Kg)'
"""

WASTAGE_LEDGER_SQL = """
WITH w AS (
  SELECT DISTINCT ON (waste_id) * FROM wastage_records
  WHERE CAST(waste_ts AS DATE) = DATE '2026-03-18'
), t AS (SELECT material_id, sum(wastage_kg) AS kg FROM w GROUP BY material_id)
SELECT r.section, DATE '2026-03-20' AS day, r.pos, r.item,
       CAST(coalesce(t.kg, 0) AS DECIMAL(28,3)) AS value
FROM ledger_rosters r LEFT JOIN t ON r.item = t.material_id
WHERE r.section = 'Dump (Kg)'
"""

ALIGN_TO_ROSTER_SQL = """
WITH w AS (SELECT DISTINCT ON (waste_id) * FROM wastage_records),
t AS (SELECT material_id, sum(wastage_kg) AS kg FROM w GROUP BY material_id)
SELECT r.section, r.pos, r.item, CAST(coalesce(t.kg, 0) AS DECIMAL(28,3)) AS value
FROM ledger_rosters r LEFT JOIN t ON r.item = t.material_id
WHERE r.section = 'Dump (Kg)'
"""

LEDGER_DAY_LABELS_SQL = """
SELECT DISTINCT CAST(waste_ts AS DATE) AS read_day,
       CAST(CAST(waste_ts AS DATE) + INTERVAL 2 DAY AS DATE) AS post_day,
       strftime(CAST(waste_ts AS DATE) + INTERVAL 2 DAY, '%-d-%b') AS label
FROM wastage_records
"""

LEDGER_SECTION_ROSTER_SQL = "SELECT pos, item FROM ledger_rosters WHERE section = 'Defect (Kg)'"

MATERIAL_SALES_DAILY_SQL = """
WITH l AS (
  SELECT DISTINCT ON (line_id) *, try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS day
  FROM invoice_lines WHERE plant IN ('P101', 'P102')
)
SELECT day, material_id, material_name, CAST(sum(weight_kg) AS DECIMAL(28,3)) AS kg,
       CAST(sum(amount) AS DECIMAL(28,2)) AS value
FROM l WHERE day IS NOT NULL GROUP BY day, material_id, material_name
"""

MATERIAL_WASTAGE_DAILY_SQL = """
WITH w AS (SELECT DISTINCT ON (waste_id) * FROM wastage_records)
SELECT CAST(waste_ts AS DATE) AS day, material_id, CAST(sum(wastage_kg) AS DECIMAL(28,3)) AS kg
FROM w GROUP BY 1, 2
"""

WASTAGE_BY_REASON_SQL = """
WITH w AS (SELECT DISTINCT ON (waste_id) * FROM wastage_records)
SELECT plant, CAST(date_trunc('week', CAST(waste_ts AS DATE)) AS DATE) AS week, reason,
       count(*) AS records, CAST(sum(wastage_kg) AS DECIMAL(28,3)) AS kg,
       count(DISTINCT material_id) AS materials
FROM w GROUP BY 1, 2, 3
"""

WASTAGE_RATE_BY_MATERIAL_WEEK_SQL = """
WITH l AS (
  SELECT DISTINCT ON (line_id) *, try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS day
  FROM invoice_lines
), s AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week, material_id, sum(weight_kg) AS sold_kg
  FROM l WHERE day IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT CAST(date_trunc('week', CAST(waste_ts AS DATE)) AS DATE) AS week, material_id,
         sum(wastage_kg) AS wasted_kg
  FROM (SELECT DISTINCT ON (waste_id) * FROM wastage_records)
  WHERE material_id IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT coalesce(s.week, w.week) AS week, coalesce(s.material_id, w.material_id) AS material_id,
         CAST(coalesce(s.sold_kg, 0) AS DECIMAL(28,3)) AS sold_kg,
         CAST(coalesce(w.wasted_kg, 0) AS DECIMAL(28,3)) AS wasted_kg
  FROM s FULL OUTER JOIN w ON s.week = w.week AND s.material_id = w.material_id
)
SELECT *, CASE WHEN sold_kg + wasted_kg <> 0
               THEN CAST(wasted_kg AS DOUBLE) / CAST(sold_kg + wasted_kg AS DOUBLE) END AS waste_rate
FROM j
"""


def _ledger_pivot_days_sql(first: dt.date, last: dt.date) -> str:
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    cols = ",\n       ".join(
        f"""max(CASE WHEN day = DATE '{d.isoformat()}' THEN value END) AS "{d.day}-{d.strftime('%b')}\""""
        for d in days)
    return f"""
WITH d AS (
  SELECT CAST(x AS DATE) AS day
  FROM range(DATE '{first.isoformat()}', DATE '{(last + dt.timedelta(days=1)).isoformat()}', INTERVAL 1 DAY) t(x)
), l AS (
  SELECT DISTINCT ON (line_id) *, try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS read_day
  FROM invoice_lines
  WHERE plant IN ('P101', 'P102') AND coalesce(lower(material_name) LIKE '%defect%', false)
), t AS (SELECT read_day, material_id, sum(weight_kg) AS kg FROM l GROUP BY 1, 2),
g AS (
  SELECT r.section, r.pos, r.item, d.day, CAST(coalesce(t.kg, 0) AS DECIMAL(28,3)) AS value
  FROM ledger_rosters r CROSS JOIN d
  LEFT JOIN t ON t.material_id = r.item AND t.read_day = d.day - INTERVAL 2 DAY
  WHERE r.section = 'Defect (Kg)'
)
SELECT section, pos, item,
       {cols}
FROM g GROUP BY section, pos, item
"""


LEDGER_PIVOT_DAYS_SQL = _ledger_pivot_days_sql(dt.date(2026, 3, 14), DEFAULT_AS_OF)

RETURN_RATE_BY_MATERIAL_WEEK_SQL = """
WITH l AS (
  SELECT DISTINCT ON (line_id) *, try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS day
  FROM invoice_lines
), a AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week, material_id,
         CAST(sum(weight_kg) AS DECIMAL(28,3)) AS sold_kg,
         CAST(sum(return_kg) AS DECIMAL(28,3)) AS returned_kg
  FROM l WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN sold_kg <> 0 THEN CAST(returned_kg AS DOUBLE) / CAST(sold_kg AS DOUBLE) END
       AS return_rate
FROM a
"""
