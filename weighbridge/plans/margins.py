"""Gross margin: sales less the purchase cost of what was sold and what was wasted."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.dates import iso_week_start
from weighbridge.operators.dedup import unique_dated_lines, unique_wastage
from weighbridge.operators.filters import DEFAULT_PLANTS, in_plants
from weighbridge.plans.secondary import priced_bases
from weighbridge.sources.tables import table_reader

KG_TYPE, MONEY_TYPE, COST_TYPE = "decimal(28,3)", "decimal(28,2)", "decimal(38,7)"
# Narrow enough that products and differences keep all seven decimals.
FACTOR_TYPE, TERM_TYPE = "decimal(23,3)", "decimal(36,7)"
GOODS = ("kg", "value", "wasted")


def unit_costs(bridge: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """``cost_id`` and ``unit_cost`` of every material with one unambiguous purchase price.

    A material on the bridge is priced by its base SKUs, any other by itself. A
    material whose prices are missing, unreadable or different is left out, so
    joining these costs never multiplies a line.
    """
    prices = priced_bases(purchase_prices).filter(F.col("price").isNotNull())
    bases = bridge.select(F.col("defect_id").alias("cost_id"), "base_id")
    bridged = bases.join(prices, F.col("base_id") == F.col("_price_base")).select("cost_id", "price")
    own = (prices.join(bases, F.col("_price_base") == F.col("cost_id"), "left_anti")
           .select(F.col("_price_base").alias("cost_id"), "price"))
    return (bridged.unionByName(own).groupBy("cost_id")
            .agg(F.min("price").alias("unit_cost"), F.max("price").alias("_max"))
            .filter(F.col("unit_cost") == F.col("_max")).drop("_max"))


def goods_moved(lines: DataFrame, records: DataFrame, period: Column,
                plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """Kg sold, amount and kg wasted per plant, period and material; ``period`` is a function of ``day``."""
    sold = (unique_dated_lines(in_plants(lines, plants), "plant", "material_id", "weight_kg", "amount")
            .select("plant", period.alias("period"), "material_id", F.col("weight_kg").alias("kg"),
                    F.col("amount").alias("value"), F.lit(None).cast("decimal(18,3)").alias("wasted")))
    wasted = (unique_wastage(in_plants(records, plants).filter(F.col("material_id").isNotNull())
                             .withColumn("day", F.to_date("waste_ts")),
                             "plant", "day", "material_id", "wastage_kg")
              .select("plant", period.alias("period"), "material_id", F.lit(None).cast("decimal(18,3)").alias("kg"),
                      F.lit(None).cast("decimal(18,2)").alias("value"), F.col("wastage_kg").alias("wasted")))
    return sold.unionByName(wasted).groupBy("plant", "period", "material_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(FACTOR_TYPE).alias(c) for c in GOODS])


def with_costs(goods: DataFrame, master: DataFrame, bridge: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Each material's sub-category from the master and its unit cost, NULL where unknown."""
    categories = master.select(F.col("material_id").alias("_mid"), "sub_category")
    return (goods.join(categories, F.col("material_id") == F.col("_mid"), "left")
            .join(unit_costs(bridge, purchase_prices), F.col("material_id") == F.col("cost_id"), "left")
            .drop("_mid", "cost_id"))


def gross_margin_daily(lines: DataFrame, records: DataFrame, master: DataFrame, bridge: DataFrame,
                       purchase_prices: DataFrame, plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """Sales, purchase costs and gross margin per plant, day and sub-category.

    Goods of unknown cost add nothing to the costs; their kg are shown as ``unpriced_kg``.
    """
    goods = with_costs(goods_moved(lines, records, F.col("day"), plants), master, bridge, purchase_prices)
    unpriced = F.when(F.col("unit_cost").isNull(), F.col("kg")).otherwise(F.lit(0))
    cost = F.coalesce("unit_cost", F.lit(0).cast("decimal(14,4)"))
    sums = goods.groupBy("plant", F.col("period").alias("day"), "sub_category").agg(
        F.sum("kg").cast(KG_TYPE).alias("sales_kg"), F.sum("value").cast(MONEY_TYPE).alias("sales_value"),
        F.sum("wasted").cast(KG_TYPE).alias("wasted_kg"),
        F.sum(F.col("kg") * cost).cast(COST_TYPE).alias("sales_cost"),
        F.sum(F.col("wasted") * cost).cast(COST_TYPE).alias("waste_cost"),
        F.sum(unpriced).cast(KG_TYPE).alias("unpriced_kg"))
    value, sold, wasted = (F.col(c).cast(TERM_TYPE) for c in ("sales_value", "sales_cost", "waste_cost"))
    return sums.withColumn("margin", (value - (sold + wasted).cast(TERM_TYPE)).cast(COST_TYPE))


def _half_up_cents(kg: Column, amount: Column, per_kg: Column) -> Column:
    """kg x amount / per_kg, rounded half away from zero to cents, in whole numbers throughout."""
    thousandths = (F.abs(kg) * 1000).cast("decimal(18,0)") * (F.abs(amount) * 100).cast("decimal(18,0)")
    whole = (per_kg * 1000).cast("decimal(18,0)")
    cents = F.call_function("div", (thousandths * 2 + whole), whole * 2)
    return (F.signum(kg.cast("double")) * F.signum(amount.cast("double"))).cast("int") * (
        cents.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(2,2)"))


def margin_change_weekly(lines: DataFrame, records: DataFrame, master: DataFrame, bridge: DataFrame,
                         purchase_prices: DataFrame, plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """Each whole week's change in gross margin, split by what caused it.

    A material sold in both weeks changes the margin by its volume at the earlier
    price and by the change of price; one sold in a single week by its whole
    margin (range). Waste counts at cost. Only whole weeks between the first
    and the last day with goods are compared.
    """
    days = goods_moved(lines, records, F.col("day"), plants)
    week = iso_week_start("period")
    weekly = days.groupBy("plant", week.alias("week"), "material_id").agg(
        *[F.sum(c).cast(FACTOR_TYPE).alias(c) for c in GOODS])
    first, last = F.min("period"), F.max("period")
    whole = days.agg(iso_week_start(F.date_add(first, 6)).alias("first_week"),
                        F.date_sub(iso_week_start(F.date_add(last, 1)), 7).alias("last_week"))
    # each week's goods count for that week and, as the earlier ones, for the next
    sides = [F.struct(F.date_add("week", 7 * lag).alias("week"),
                      *[F.when(F.lit(lag == side), F.col(c)).otherwise(F.lit(0)).cast(FACTOR_TYPE).alias(f"{c}{side}")
                        for side in (0, 1) for c in GOODS]) for lag in (0, 1)]
    pairs = (weekly.select("plant", "material_id", F.inline(F.array(*sides)))
             .groupBy("plant", "week", "material_id")
             .agg(*[F.sum(f"{c}{side}").cast(FACTOR_TYPE).alias(f"{c}{side}") for side in (0, 1) for c in GOODS]))
    pairs = pairs.join(F.broadcast(whole), F.col("week").between(F.date_add("first_week", 7), F.col("last_week")))

    c = F.coalesce("unit_cost", F.lit(0).cast("decimal(14,4)"))
    kg, value, wasted = ((F.col(f"{g}0") - F.col(f"{g}1")).cast(FACTOR_TYPE) for g in GOODS)
    both = (F.col("kg0") > 0) & (F.col("kg1") > 0)
    at_old_price = F.when(both, _half_up_cents(kg, F.col("value1"), F.col("kg1"))).otherwise(F.lit(0)).cast(TERM_TYPE)
    goods_cost, zero = (kg * c).cast(TERM_TYPE), F.lit(0).cast(TERM_TYPE)
    effects = with_costs(pairs, master, bridge, purchase_prices).select(
        "plant", "week", "sub_category",
        F.when(both, at_old_price - goods_cost).otherwise(zero).alias("volume_effect"),
        F.when(both, value.cast(TERM_TYPE) - at_old_price).otherwise(zero).alias("price_effect"),
        F.when(both, zero).otherwise(value.cast(TERM_TYPE) - goods_cost).alias("range_effect"),
        (-wasted * c).cast(TERM_TYPE).alias("waste_effect"))
    names = ["volume_effect", "price_effect", "range_effect", "waste_effect"]
    sums = effects.groupBy("plant", "week", "sub_category").agg(*[F.sum(n).cast(COST_TYPE).alias(n) for n in names],
                                                                F.sum(sum((F.col(n) for n in names[1:]), F.col(names[0]))
                                                                      .cast(TERM_TYPE)).cast(COST_TYPE).alias("margin_change"))
    return sums.withColumn("price_effect", F.col("price_effect").cast("decimal(38,2)"))


# Jobs over a data folder -------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    t = table_reader(spark, data_dir)
    return [t(name) for name in ("invoice_lines", "wastage_records", "material_master", "defect_bridge",
                                 "purchase_prices")]


def run_gross_margin_daily(spark: SparkSession, data_dir: str, plants=DEFAULT_PLANTS) -> DataFrame:
    return gross_margin_daily(*_inputs(spark, data_dir), plants)


def run_margin_change_weekly(spark: SparkSession, data_dir: str, plants=DEFAULT_PLANTS) -> DataFrame:
    return margin_change_weekly(*_inputs(spark, data_dir), plants)


# Reference SQL -----------------------------------------------------------------

_PRICED_GOODS = r"""
WITH p AS (
  SELECT base_id, CAST(trim(price_text) AS DECIMAL(14,4)) AS price FROM purchase_prices
  WHERE regexp_full_match(trim(price_text), '[0-9]+(\.[0-9]{1,4})?')
), goods AS (
  SELECT plant, try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS day, material_id,
         coalesce(weight_kg, 0) AS kg, coalesce(amount, 0) AS val, 0 AS wst
  FROM (SELECT DISTINCT ON (line_id) * FROM invoice_lines WHERE plant IN ('P101', 'P102'))
  WHERE try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d') IS NOT NULL
  UNION ALL
  SELECT plant, CAST(waste_ts AS DATE), material_id, 0, 0, coalesce(wastage_kg, 0)
  FROM (SELECT DISTINCT ON (waste_id) * FROM wastage_records WHERE plant IN ('P101', 'P102'))
  WHERE material_id IS NOT NULL
), used AS (SELECT DISTINCT material_id FROM goods
), costs AS (
  SELECT u.material_id, CASE WHEN count(DISTINCT p.price) = 1 THEN min(p.price) END AS cost
  FROM used u LEFT JOIN defect_bridge b ON b.defect_id = u.material_id
  LEFT JOIN p ON p.base_id = CASE WHEN b.defect_id IS NULL THEN u.material_id ELSE b.base_id END
  GROUP BY u.material_id
), g AS (
  SELECT goods.*, m.sub_category, costs.cost, coalesce(costs.cost, 0) AS c
  FROM goods JOIN costs USING (material_id) LEFT JOIN material_master m ON m.material_id = goods.material_id
)
"""

GROSS_MARGIN_DAILY_SQL = _PRICED_GOODS + """
SELECT plant, day, sub_category, CAST(sum(kg) AS DECIMAL(28,3)) AS sales_kg,
       CAST(sum(val) AS DECIMAL(28,2)) AS sales_value, CAST(sum(wst) AS DECIMAL(28,3)) AS wasted_kg,
       CAST(sum(CAST(kg AS DECIMAL(18,3)) * c) AS DECIMAL(38,7)) AS sales_cost,
       CAST(sum(CAST(wst AS DECIMAL(18,3)) * c) AS DECIMAL(38,7)) AS waste_cost,
       CAST(coalesce(sum(kg) FILTER (cost IS NULL), 0) AS DECIMAL(28,3)) AS unpriced_kg,
       CAST(sum(CAST(val AS DECIMAL(30,7))) - sum(CAST((kg + wst) AS DECIMAL(18,3)) * c) AS DECIMAL(38,7)) AS margin
FROM g GROUP BY plant, day, sub_category
"""

MARGIN_CHANGE_WEEKLY_SQL = _PRICED_GOODS + """
, whole AS (
  SELECT date_trunc('week', min(day) + 6)::DATE AS week0, date_trunc('week', max(day) + 1)::DATE - 7 AS week1 FROM g
), m AS (
  SELECT plant, date_trunc('week', day)::DATE AS week, material_id, sub_category, c,
         CAST(sum(kg) AS DECIMAL(18,3)) AS q, CAST(sum(val) AS DECIMAL(18,2)) AS v,
         CAST(sum(wst) AS DECIMAL(18,3)) AS w
  FROM g GROUP BY ALL
), b AS (
  SELECT plant, week, material_id, sub_category, c, q, v, w, 0 AS q1, 0 AS v1, 0 AS w1 FROM m
  UNION ALL SELECT plant, week + 7, material_id, sub_category, c, 0, 0, 0, q, v, w FROM m
), d AS (
  SELECT plant, week, material_id, sub_category, c, CAST(sum(q) - sum(q1) AS DECIMAL(18,3)) AS dq,
         CAST(sum(v) - sum(v1) AS DECIMAL(18,2)) AS dv, CAST(sum(w) - sum(w1) AS DECIMAL(18,3)) AS dw,
         sum(q) > 0 AND sum(q1) > 0 AS both_weeks,
         CAST(sum(q1) * 1000 AS HUGEINT) AS k, CAST(sum(v1) * 100 AS HUGEINT) AS cents
  FROM b, whole WHERE week BETWEEN week0 + 7 AND week1 GROUP BY ALL
), e AS (
  SELECT *, CASE WHEN both_weeks THEN CAST(sign(dq) * sign(cents)
            * ((abs(CAST(dq * 1000 AS HUGEINT)) * abs(cents) * 2 + k) // (2 * k)) AS DECIMAL(20,0)) * 0.01 END AS a
  FROM d
), f AS (
  SELECT plant, week, sub_category,
         CAST(CASE WHEN both_weeks THEN a - dq * c ELSE 0 END AS DECIMAL(38,7)) AS ve,
         CAST(CASE WHEN both_weeks THEN dv - a ELSE 0 END AS DECIMAL(38,7)) AS pe,
         CAST(CASE WHEN both_weeks THEN 0 ELSE dv - dq * c END AS DECIMAL(38,7)) AS re,
         CAST(-dw * c AS DECIMAL(38,7)) AS we
  FROM e
)
SELECT plant, week, sub_category, CAST(sum(ve) AS DECIMAL(38,7)) AS volume_effect,
       CAST(sum(pe) AS DECIMAL(38,2)) AS price_effect, CAST(sum(re) AS DECIMAL(38,7)) AS range_effect,
       CAST(sum(we) AS DECIMAL(38,7)) AS waste_effect, CAST(sum(ve + pe + re + we) AS DECIMAL(38,7)) AS margin_change
FROM f GROUP BY plant, week, sub_category
"""
