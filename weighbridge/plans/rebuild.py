"""All sections of the daily ledger over a period: rebuilt in one pass, and
compared with what each day's posts could know."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.dates import as_date, text_in_day_range, wall_clock
from weighbridge.operators.dedup import unique_dated_lines, unique_wastage
from weighbridge.operators.filters import DEFAULT_PLANTS, defect_named, in_plants
from weighbridge.plans.ledgers import DEFECT_SECTION, DUMP_SECTION
from weighbridge.plans.secondary import (
    COGS_SECTION, KG_SECTION, PNL_SECTIONS, VALUE_SECTION, defect_map, priced_bases,
)
from weighbridge.sources.tables import table_reader

FIRST_DAY, LAST_DAY = dt.date(2026, 1, 1), dt.date(2026, 4, 2)
SECTIONS = [DEFECT_SECTION, DUMP_SECTION, *PNL_SECTIONS]
VALUE_TYPE = "decimal(38,6)"
# Sums of kg narrow enough that kg x price keeps all seven decimals.
SUM_TYPE = "decimal(23,3)"
# The material sections post a day's goods two days later; the secondary-sales kg
# and value of a day are posted again on the day after.
READ_LAG, REPOST_LAG = 2, 1


def _period(first_day: dt.date | str, last_day: dt.date | str) -> tuple[dt.date, dt.date]:
    first, last = as_date(first_day), as_date(last_day)
    if last < first:
        raise ValueError(f"the period ends on {last}, before it starts on {first}")
    return first, last


def _sums(column: str, name: str, lags: Iterable[int]) -> list[Column]:
    """The column's sum, and for each lag the part that had arrived so many days after ``day``."""
    known = [F.sum(F.when(F.col("arrived") <= F.date_add("day", lag), F.col(column))).cast(SUM_TYPE)
             .alias(f"{name}_{lag}") for lag in lags]
    return [F.sum(column).cast(SUM_TYPE).alias(name), *known]


def _cells(totals: DataFrame, section: str, item: str, post_lag: int, current: str,
           posted: str) -> DataFrame:
    return totals.select(
        F.lit(section).alias("section"), F.date_add("day", post_lag).alias("day"),
        F.col(item).alias("item"), F.col(current).cast(VALUE_TYPE).alias("current"),
        F.col(posted).cast(VALUE_TYPE).alias("posted"))


def ledger_measures(lines: DataFrame, records: DataFrame, category_map: DataFrame, bridge: DataFrame,
                    purchase_prices: DataFrame, first: dt.date, last: dt.date,
                    plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """``section, day, item, current, posted``: each measure posted on a day of the period,
    from all rows and from those that had arrived by the end of its last posting date.

    Lines and records are summed per day and material before they meet a lookup
    sheet, so a sheet row that matches twice multiplies a few sums, not the lines.
    """
    read_first = first - dt.timedelta(days=READ_LAG)
    sales = unique_dated_lines(
        defect_named(in_plants(lines, plants).filter(text_in_day_range("invoice_ts", read_first, last)))
        .withColumn("arrived", F.to_date("loaded_at")),
        "material_id", "weight_kg", "amount", "arrived")
    sold = sales.groupBy("day", "material_id").agg(
        *_sums("weight_kg", "kg", [0, REPOST_LAG, READ_LAG]), *_sums("amount", "value", [REPOST_LAG]))

    start, end = (wall_clock(dt.datetime.combine(d, dt.time())) for d in (read_first, last))
    wasted = (unique_wastage(records.filter((F.col("waste_ts") >= start) & (F.col("waste_ts") < end))
                             .withColumn("day", F.to_date("waste_ts"))
                             .withColumn("arrived", F.to_date("recorded_at")),
                             "day", "material_id", "wastage_kg", "arrived")
              .groupBy("day", "material_id").agg(*_sums("wastage_kg", "kg", [READ_LAG])))

    cmap, prices = defect_map(category_map), priced_bases(purchase_prices)
    bases = bridge.select(F.col("defect_id").alias("_defect_id"), "base_id")
    priced = (sold.join(cmap, F.col("material_id") == F.col("_map_id"), "left")
              .join(bases, F.col("material_id") == F.col("_defect_id"), "left")
              .join(prices, F.col("base_id") == F.col("_price_base"), "left"))
    per_category = priced.groupBy("day", "sub_category").agg(
        *[F.sum(c).alias(c) for c in ("kg", f"kg_{REPOST_LAG}", "value", f"value_{REPOST_LAG}")],
        F.sum(F.col("price") * F.col("kg")).alias("cost"),
        F.sum(F.col("price") * F.col("kg_0")).alias("cost_0"))

    parts = [_cells(sold, DEFECT_SECTION, "material_id", READ_LAG, "kg", f"kg_{READ_LAG}"),
             _cells(wasted, DUMP_SECTION, "material_id", READ_LAG, "kg", f"kg_{READ_LAG}"),
             _cells(per_category, KG_SECTION, "sub_category", 0, "kg", f"kg_{REPOST_LAG}"),
             _cells(per_category, VALUE_SECTION, "sub_category", 0, "value", f"value_{REPOST_LAG}"),
             _cells(per_category, COGS_SECTION, "sub_category", 0, "cost", "cost_0")]
    measures = parts[0]
    for part in parts[1:]:
        measures = measures.unionByName(part)
    return measures.filter(F.col("day").between(F.lit(first), F.lit(last)))


def _on_rosters(measures: DataFrame, rosters: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every roster row on every day of the period, with its item's measures or 0."""
    cells = (rosters.filter(F.col("section").isin(SECTIONS)).select("section", "pos", "item").distinct()
             .withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last)))))
    zero = F.lit(0).cast(VALUE_TYPE)
    return cells.join(measures, ["section", "day", "item"], "left").select(
        "section", "day", "pos", "item", F.coalesce("current", zero).alias("current"),
        F.coalesce("posted", zero).alias("posted"))


def ledger_rebuild(lines: DataFrame, records: DataFrame, category_map: DataFrame, bridge: DataFrame,
                   purchase_prices: DataFrame, rosters: DataFrame, first_day=FIRST_DAY, last_day=LAST_DAY,
                   plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """The five sections as their daily posts would fill them today, for every day of the period.

    One scan covers the period; a day without goods gets its roster with zeros.
    """
    first, last = _period(first_day, last_day)
    measures = ledger_measures(lines, records, category_map, bridge, purchase_prices, first, last, plants)
    return (_on_rosters(measures, rosters, first, last)
            .select("section", "day", "pos", "item", F.col("current").alias("value")))


def ledger_restatement(lines: DataFrame, records: DataFrame, category_map: DataFrame, bridge: DataFrame,
                       purchase_prices: DataFrame, rosters: DataFrame, first_day=FIRST_DAY, last_day=LAST_DAY,
                       plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """Cells of the period whose posted value late lines or records have made out of date.

    ``posted`` is what the last post of the cell could see, by the day each row
    arrived; lookup sheets and rosters count as they are now.
    """
    first, last = _period(first_day, last_day)
    measures = ledger_measures(lines, records, category_map, bridge, purchase_prices, first, last, plants)
    changed = _on_rosters(measures, rosters, first, last).filter(F.col("posted") != F.col("current"))
    return changed.select("section", "day", "pos", "item", "posted", "current",
                          (F.col("current") - F.col("posted")).cast(VALUE_TYPE).alias("difference"))


# Jobs over a data folder -------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    t = table_reader(spark, data_dir)
    return [t(name) for name in ("invoice_lines", "wastage_records", "category_map", "defect_bridge",
                                 "purchase_prices", "ledger_rosters")]


def run_ledger_rebuild(spark: SparkSession, data_dir: str, first_day=FIRST_DAY, last_day=LAST_DAY) -> DataFrame:
    return ledger_rebuild(*_inputs(spark, data_dir), first_day, last_day)


def run_ledger_restatement(spark: SparkSession, data_dir: str, first_day=FIRST_DAY, last_day=LAST_DAY) -> DataFrame:
    return ledger_restatement(*_inputs(spark, data_dir), first_day, last_day)


# Reference SQL -----------------------------------------------------------------

_LEDGER_CELLS = r"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-04-03', INTERVAL 1 DAY) t(d)
), l AS (
  SELECT DISTINCT ON (line_id) material_id, weight_kg, amount, CAST(loaded_at AS DATE) AS arrived,
         try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS day
  FROM invoice_lines
  WHERE plant IN ('P101', 'P102') AND coalesce(lower(material_name) LIKE '%defect%', false)
), w AS (
  SELECT DISTINCT ON (waste_id) material_id, wastage_kg, CAST(recorded_at AS DATE) AS arrived,
         CAST(waste_ts AS DATE) AS day
  FROM wastage_records
), p AS (
  SELECT base_id, CASE WHEN regexp_full_match(trim(price_text), '[0-9]+(\.[0-9]{1,4})?')
                       THEN CAST(trim(price_text) AS DECIMAL(14,4)) END AS price
  FROM purchase_prices
), c AS (
  SELECT l.*, m.sub_category, p.price
  FROM l LEFT JOIN (SELECT * FROM category_map WHERE lower(material_name) LIKE '%defect%') m
         ON l.material_id = m.material_id
       LEFT JOIN defect_bridge b ON l.material_id = b.defect_id
       LEFT JOIN p ON b.base_id = p.base_id
), v AS (
  SELECT 'Defect (Kg)' AS section, day + 2 AS day, material_id AS item, arrived,
         CAST(weight_kg AS DECIMAL(38,7)) AS v, day + 2 AS seen FROM l
  UNION ALL SELECT 'Dump (Kg)', day + 2, material_id, arrived, wastage_kg, day + 2 FROM w
  UNION ALL SELECT 'Secondary Sales (kg)', day, sub_category, arrived, weight_kg, day + 1 FROM c
  UNION ALL SELECT 'Secondary Sales (value)', day, sub_category, arrived, amount, day + 1 FROM c
  UNION ALL SELECT 'Secondary Sales COGS', day, sub_category, arrived,
                   CAST(price AS DECIMAL(18,4)) * CAST(weight_kg AS DECIMAL(18,3)), day FROM c
), s AS (
  SELECT section, day, item, CAST(sum(v) AS DECIMAL(38,6)) AS cur,
         CAST(sum(v) FILTER (arrived <= seen) AS DECIMAL(38,6)) AS old
  FROM v GROUP BY section, day, item
), cells AS (
  SELECT r.section, d.day, r.pos, r.item, CAST(coalesce(s.cur, 0) AS DECIMAL(38,6)) AS cur,
         CAST(coalesce(s.old, 0) AS DECIMAL(38,6)) AS old
  FROM ledger_rosters r CROSS JOIN days d
  LEFT JOIN s ON r.section = s.section AND r.item = s.item AND d.day = s.day
  WHERE r.section IN ('Defect (Kg)', 'Dump (Kg)', 'Secondary Sales (kg)', 'Secondary Sales (value)',
                      'Secondary Sales COGS')
)
"""

LEDGER_REBUILD_SQL = _LEDGER_CELLS + "SELECT section, day, pos, item, cur AS value FROM cells"

LEDGER_RESTATEMENT_SQL = _LEDGER_CELLS + """
SELECT section, day, pos, item, old AS posted, cur AS current, CAST(cur - old AS DECIMAL(38,6)) AS difference
FROM cells WHERE cur <> old
"""
