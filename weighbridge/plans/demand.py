"""Demand: the kg each plant will sell of each material in the coming days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.dates import as_date
from weighbridge.operators.dedup import unique_dated_lines
from weighbridge.operators.filters import DEFAULT_PLANTS, in_plants
from weighbridge.sources.tables import table_reader

DEFAULT_AS_OF = dt.date(2026, 3, 25)
HORIZON_DAYS = 7


def demand_forecast_daily(lines: DataFrame, as_of=DEFAULT_AS_OF,
                          plants: Iterable[str] | None = DEFAULT_PLANTS,
                          horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """``kg_forecast`` per plant, material and day from ``as_of`` on, learnt from the days before it.

    Most materials sell too rarely for a pattern of their own, so a forecast is
    the product of two pooled parts:

    - the pair's mean kg a day, drawn towards its plant's mean over all materials.
      The pull is strong where days vary more than materials differ, and fades as the
      history grows (an empirical Bayes estimate);
    - the weekday's level at the plant, over all its materials.

    Credits can make a mean negative; the forecast is then 0.
    """
    run_day = F.lit(as_date(as_of))
    sales = unique_dated_lines(in_plants(lines, plants), "plant", "material_id", "weight_kg")
    daily = (sales.filter(F.col("day") < run_day).groupBy("plant", "material_id", "day")
             .agg(F.coalesce(F.sum("weight_kg"), F.lit(0)).cast("double").alias("kg")))
    pairs = daily.groupBy("plant", "material_id").agg(
        F.sum("kg").alias("kg"), F.sum(F.col("kg") * F.col("kg")).alias("squares"), F.min("day").alias("first_day"))

    # the calendar runs from the first day of the whole history; each weekday's number of days follows from it
    start = pairs.agg(F.min("first_day")).scalar()
    span = F.date_diff(run_day, start)
    mean = F.col("kg") / span
    plant_means = pairs.groupBy("plant").agg(
        F.avg(mean).alias("plant_mean"), F.var_pop(mean).alias("between"),
        F.avg(F.col("squares") / span - mean * mean).alias("within"))
    differ = F.col("between") - F.col("within") / span
    pull = F.when(differ > 0, F.col("within") / differ).otherwise(span)

    weekday = F.weekday("day")
    one_weekday = F.floor((span + F.pmod(F.weekday(start) - F.col("weekday") - 1, F.lit(7))) / 7)
    levels = daily.groupBy("plant", weekday.alias("weekday")).agg(F.sum("kg").alias("kg"))
    totals = levels.groupBy("plant").agg(F.sum("kg").alias("all_kg"))
    seasons = levels.join(totals, "plant").select(
        "plant", "weekday", F.try_divide(F.col("kg") / one_weekday, F.col("all_kg") / span).alias("season"))

    days = F.sequence(run_day, F.date_add(run_day, horizon_days - 1))
    level = (F.col("kg") + F.col("plant_mean") * F.col("pull")) / (span + F.col("pull"))
    rows = (pairs.join(plant_means.withColumn("pull", pull), "plant")
            .select("plant", "material_id", level.alias("level"), F.explode(days).alias("day"))
            .withColumn("weekday", weekday))
    # a plant that never sold on a weekday the history has seen sells nothing then
    unseen = F.when(span < 7, 1.0).otherwise(0.0)
    return rows.join(seasons, ["plant", "weekday"], "left").select(
        "plant", "material_id", "day",
        F.greatest(F.lit(0.0), F.col("level") * F.coalesce("season", unseen)).alias("kg_forecast"))


def run_demand_forecast_daily(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return demand_forecast_daily(table_reader(spark, data_dir)("invoice_lines"), as_of)
