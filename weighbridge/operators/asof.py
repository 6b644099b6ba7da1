"""Price levels: a level holds from its date until the next level's date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.operators.dedup import one_per_key

LEVEL_KEYS = ("plant", "material_id")


def level_intervals(prices: DataFrame) -> DataFrame:
    """Each price level with the day its successor starts (NULL for the last).

    Copies of a level are dropped first. The window is partitioned by plant
    and material, a few dozen levels each.
    """
    levels = one_per_key(prices, ["plant", "material_id", "price_date"])
    w = Window.partitionBy(*LEVEL_KEYS).orderBy("price_date")
    return levels.withColumn("next_date", F.lead("price_date").over(w))


def daily_levels(prices: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per plant, material and day of ``start..end`` on which a level
    exists, with the price of the latest level on or before the day.

    Each level expands to the days it covers within the range, so no join is
    needed and the work is proportional to the output.
    """
    iv = level_intervals(prices)
    first = F.greatest(F.col("price_date"), F.lit(start))
    last = F.least(F.coalesce(F.date_sub("next_date", 1), F.lit(end)), F.lit(end))
    return (iv.filter(first <= last)
            .select("plant", "material_id", "price", F.col("price_date").alias("since"),
                    F.explode(F.sequence(first, last)).alias("day"))
            .select("plant", "material_id", "day", "price", "since"))


def price_on_day(facts: DataFrame, prices: DataFrame, plant: str, material: str,
                 day: str) -> DataFrame:
    """Attach ``list_price``: the level in effect on the fact's day for its
    plant and material; facts without one are dropped.

    The level table is a fixed-size lookup: the planner broadcasts it when its
    size is under the broadcast threshold, so the facts are not shuffled and a
    hot material does not skew the join; a larger table is range-joined after
    a shuffle on plant and material.
    """
    iv = level_intervals(prices).select(
        F.col("plant").alias("_plant"), F.col("material_id").alias("_material"),
        F.col("price_date").alias("_from"), F.col("next_date").alias("_until"),
        F.col("price").alias("list_price"))
    iv = iv
    cond = ((facts[plant] == iv["_plant"]) & (facts[material] == iv["_material"])
            & (iv["_from"] <= facts[day])
            & (iv["_until"].isNull() | (facts[day] < iv["_until"])))
    return facts.join(iv, cond, "inner").drop("_plant", "_material", "_from", "_until")
