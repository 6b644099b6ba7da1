"""Selling price levels per plant and SKU: the archive, level changes and
the level in effect on each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions.dates import as_date
from weighbridge.operators.asof import daily_levels
from weighbridge.operators.dedup import one_per_key
from weighbridge.sources.tables import table_reader


def scan_price_archive(prices: DataFrame, plant: str = "P101",
                       start: dt.date | str = dt.date(2026, 3, 1), days: int = 7) -> DataFrame:
    """Price levels set at one plant on the ``days`` days from ``start``.

    A level set before ``start`` is not carried in. Both predicates reach the
    Parquet scan.
    """
    s = as_date(start)
    e = s + dt.timedelta(days=days - 1)
    return prices.filter((F.col("plant") == plant) & F.col("price_date").between(F.lit(s), F.lit(e)))


def price_changes(prices: DataFrame) -> DataFrame:
    """Each level with the one just before it and the relative change."""
    levels = one_per_key(prices, ["plant", "material_id", "price_date"])
    w = Window.partitionBy("plant", "material_id").orderBy("price_date")
    prev = (levels.withColumn("previous_date", F.lag("price_date").over(w))
            .withColumn("previous_price", F.lag("price").over(w))
            .filter(F.col("previous_date").isNotNull()))
    change = F.when(F.col("previous_price") != 0,
                    F.col("price").cast("double") / F.col("previous_price").cast("double") - 1)
    return prev.select("plant", "material_id", "price_date", "price", "previous_date",
                       "previous_price", change.alias("change"))


def price_in_effect_daily(prices: DataFrame, start: dt.date | str = dt.date(2026, 1, 1),
                          end: dt.date | str = dt.date(2026, 3, 31)) -> DataFrame:
    """The level in effect for every plant, material and day of the range."""
    return daily_levels(prices, as_date(start), as_date(end))


def run_scan_price_archive(spark: SparkSession, data_dir: str, plant: str = "P101",
                           start=dt.date(2026, 3, 1), days: int = 7) -> DataFrame:
    return scan_price_archive(table_reader(spark, data_dir)("price_history"), plant, start, days)


def run_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_changes(table_reader(spark, data_dir)("price_history"))


def run_price_in_effect_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_in_effect_daily(table_reader(spark, data_dir)("price_history"))


# Reference SQL (DuckDB) over views named like the tables, default parameters.

SCAN_PRICE_ARCHIVE_SQL = """
SELECT * FROM price_history
WHERE plant = 'P101' AND price_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-07'
"""

PRICE_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT * FROM price_history),
q AS (
  SELECT *, lag(price_date) OVER w AS previous_date, lag(price) OVER w AS previous_price
  FROM p WINDOW w AS (PARTITION BY plant, material_id ORDER BY price_date)
)
SELECT plant, material_id, price_date, price, previous_date, previous_price,
       CASE WHEN previous_price <> 0
            THEN CAST(price AS DOUBLE) / CAST(previous_price AS DOUBLE) - 1 END AS change
FROM q WHERE previous_date IS NOT NULL
"""

PRICE_IN_EFFECT_DAILY_SQL = """
WITH p AS (SELECT DISTINCT * FROM price_history),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
pairs AS (SELECT DISTINCT plant, material_id FROM p),
j AS (
  SELECT pairs.plant, pairs.material_id, days.day,
         (SELECT max(price_date) FROM p WHERE p.plant = pairs.plant
            AND p.material_id = pairs.material_id AND p.price_date <= days.day) AS since
  FROM pairs CROSS JOIN days
)
SELECT j.plant, j.material_id, j.day, p.price, j.since
FROM j JOIN p ON p.plant = j.plant AND p.material_id = j.material_id AND p.price_date = j.since
"""
