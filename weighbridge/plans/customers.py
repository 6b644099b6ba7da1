"""Customers over time: who comes back after a first purchase, and who will order next."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.dates import as_date, day_of_text, iso_week_start
from weighbridge.functions.text import is_blank
from weighbridge.operators.filters import DEFAULT_PLANTS, in_plants
from weighbridge.sources.tables import table_reader

DEFAULT_AS_OF = dt.date(2026, 3, 25)
# Weeks of average behaviour that count beside a customer's own: used while one week
# of history cannot show how customers differ, and the most that a long history gives.
USUAL_WEEKS, MOST_WEEKS = 50.0, 500.0


def customer_days(lines: DataFrame, plants: Iterable[str] | None = None) -> DataFrame:
    """``plant, customer_id, day`` of every line with a known customer and a readable day."""
    known = in_plants(lines, plants).filter(~is_blank("customer_id"))
    return (known.select("plant", "customer_id", day_of_text("invoice_ts").alias("day"))
            .filter(F.col("day").isNotNull()))


def customer_retention_weekly(lines: DataFrame) -> DataFrame:
    """Per plant and week of first purchase, the customers who bought again in each later week.

    A customer's weeks are gathered as a set, bounded by the calendar, so one
    shuffle gives both the first week and all later ones.
    """
    weeks = (customer_days(lines).groupBy("plant", "customer_id")
             .agg(F.collect_set(iso_week_start("day")).alias("weeks")))
    active = weeks.select("plant", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    since = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = (active.groupBy("plant", "cohort_week", since.alias("weeks_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    sizes = (counts.filter(F.col("weeks_since") == 0)
             .select("plant", "cohort_week", F.col("customers").alias("cohort_size")))
    return counts.join(sizes, ["plant", "cohort_week"]).select(
        "plant", "cohort_week", "weeks_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"))


def customer_order_forecast(lines: DataFrame, as_of=DEFAULT_AS_OF,
                            plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """Each customer's chance of an order within the seven days from ``as_of``.

    The share of past weeks in which the customer ordered is drawn towards the
    plant's share of last week. How far depends on how much more customers
    differ than chance alone would make them (a beta-binomial fit by moments).
    """
    run_day = F.lit(as_date(as_of))
    days = customer_days(lines, plants).filter(F.col("day") < run_day)
    weeks_ago = F.floor((F.date_diff(run_day, "day") - 1) / 7)
    per_customer = days.groupBy("plant", "customer_id").agg(
        F.max("day").alias("last_day"), F.min("day").alias("first_day"),
        F.count_distinct("day").alias("order_days"), F.collect_set(weeks_ago).alias("weeks"))
    spans = per_customer.groupBy("plant").agg(
        F.greatest(F.lit(1), F.floor(F.date_diff(run_day, F.min("first_day")) / 7)).alias("span"))
    own = (per_customer.join(F.broadcast(spans), "plant")
           .withColumn("own", F.size(F.filter("weeks", lambda w: w < F.col("span")))))

    share = F.col("own") / F.col("span")
    plant_rates = own.groupBy("plant", "span").agg(
        F.avg(share).alias("m"), F.var_pop(share).alias("v"),
        F.avg(F.array_contains("weeks", F.lit(0).cast("bigint")).cast("int")).alias("recent"))
    chance = F.col("m") * (1 - F.col("m")) / F.col("span")
    alike = (F.try_divide(F.col("v"), chance) - 1) / F.nullif(F.col("span") - 1, F.lit(0))
    weight = (F.when(alike.isNull(), USUAL_WEEKS).when(alike <= 1 / MOST_WEEKS, MOST_WEEKS)
              .otherwise(F.greatest(F.lit(0.0), 1 / alike - 1)))
    rates = plant_rates.select("plant", "recent", weight.alias("weight"))
    p = (F.col("own") + F.col("recent") * F.col("weight")) / (F.col("span") + F.col("weight"))
    return own.join(F.broadcast(rates), "plant").select("plant", "customer_id", "last_day", "order_days",
                                                        p.alias("p_order"))


# Jobs over a data folder -------------------------------------------------------

def run_customer_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_retention_weekly(table_reader(spark, data_dir)("invoice_lines"))


def run_customer_order_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customer_order_forecast(table_reader(spark, data_dir)("invoice_lines"), as_of)


# Reference SQL -----------------------------------------------------------------

CUSTOMER_RETENTION_WEEKLY_SQL = r"""
WITH l AS (
  SELECT DISTINCT plant, customer_id,
         date_trunc('week', try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d'))::DATE AS week
  FROM invoice_lines
  WHERE NOT regexp_full_match(customer_id, '\s*') AND try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d') IS NOT NULL
), f AS (SELECT *, min(week) OVER (PARTITION BY plant, customer_id) AS cohort_week FROM l
), n AS (SELECT plant, cohort_week, count(DISTINCT customer_id) AS cohort_size FROM f GROUP BY ALL
)
SELECT plant, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, count(*) AS customers,
       cohort_size, count(*) / cohort_size AS retention
FROM f JOIN n USING (plant, cohort_week) GROUP BY plant, cohort_week, week, cohort_size
"""
