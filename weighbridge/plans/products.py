"""Products: what is bought together, how sales react to prices, and missing links of defect SKUs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions.numbers import EDGE_SPACE
from weighbridge.functions.text import is_blank
from weighbridge.operators.asof import level_intervals
from weighbridge.operators.dedup import unique_dated_lines, unique_lines
from weighbridge.operators.filters import DEFAULT_PLANTS, in_plants
from weighbridge.plans.secondary import priced_bases
from weighbridge.sources.tables import table_reader


def materials_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of materials in the same order, and how much more often than chance (``lift``).

    An order's materials are made distinct first, so a pair appears once for each order;
    orders are joined with themselves by number.
    """
    bought = (lines.filter((F.col("weight_kg") > 0) & ~is_blank("order_no"))
              .select("order_no", "material_id").distinct())
    each = bought.groupBy("material_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (bought.withColumnRenamed("material_id", "material_a")
             .join(bought.withColumnRenamed("material_id", "material_b"), "order_no")
             .filter(F.col("material_a") < F.col("material_b"))
             .groupBy("material_a", "material_b").agg(F.count(F.lit(1)).alias("orders_both")))
    all_orders = bought.agg(F.count_distinct("order_no")).scalar()
    sides = [each.select(F.col("material_id").alias(f"material_{s}"), F.col("orders").alias(f"orders_{s}")) for s in "ab"]
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(sides[0], "material_a").join(sides[1], "material_b").select(
        "material_a", "material_b", "orders_both", "orders_a", "orders_b",
        (F.col("orders_both") * all_orders / chance).alias("lift"))


def price_response(lines: DataFrame, price_history: DataFrame, master: DataFrame,
                   plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """Price elasticity of the kg sold per sub-category, with its standard error.

    Each price level of a plant and material gives a point: its price and the mean kg a
    day while it held, both as logarithms. A sub-category's points share one slope
    while every plant and material has its own level (a fixed-effects fit).
    """
    pair = ["plant", "material_id"]
    sales = unique_dated_lines(in_plants(lines, plants), *pair, "weight_kg")
    daily = sales.groupBy(*pair, "day").agg(F.sum("weight_kg").alias("kg"))
    first, last = (daily.agg(f("day")).scalar() for f in (F.min, F.max))
    levels = (level_intervals(in_plants(price_history, plants))
              .withColumn("first_day", F.greatest("price_date", first))
              .withColumn("last_day", F.least(F.date_sub("next_date", 1), last))
              .filter((F.col("first_day") <= F.col("last_day")) & (F.col("price") > 0)))
    held = F.col("day").between(F.col("first_day"), F.col("last_day"))
    days = F.date_diff("last_day", "first_day") + 1
    points = (levels.join(daily, pair).filter(held).groupBy(*pair, "price", "first_day", "last_day")
              .agg(F.sum("kg").cast("double").alias("kg")).filter(F.col("kg") > 0)
              .select(*pair, F.log("price").alias("x"), F.log(F.col("kg") / days).alias("y")))
    own = Window.partitionBy(*pair)
    centred = points.select(*pair, (F.col("x") - F.avg("x").over(own)).alias("x"), (F.col("y") - F.avg("y").over(own)).alias("y"),
                            (F.max("x").over(own) > F.min("x").over(own)).alias("moved"))
    categories = master.select("material_id", "sub_category")
    grouped = centred.join(categories, "material_id", "left")
    slopes = grouped.groupBy("sub_category").agg(
        F.count(F.lit(1)).alias("points"), F.count_distinct(*pair).alias("pairs"), F.max("moved").alias("moved"),
        F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("y")).alias("xy")).filter("moved")
    slopes = slopes.select(F.col("sub_category").alias("_category"), "points", "pairs", "xx", (F.col("xy") / F.col("xx")).alias("elasticity"))
    residual = F.col("y") - F.col("elasticity") * F.col("x")
    fitted = (grouped.join(slopes, F.col("sub_category").eqNullSafe(F.col("_category")))
              .groupBy("sub_category", "points", "pairs", "xx", "elasticity").agg(F.sum(residual * residual).alias("squares")))
    freedom = F.nullif(F.col("points") - F.col("pairs") - 1, F.lit(0))
    return fitted.select("sub_category", "points", "elasticity",
                         F.sqrt(F.col("squares") / freedom / F.col("xx")).alias("std_error"))


def propose_defect_bases(master: DataFrame, bridge: DataFrame, purchase_prices: DataFrame, lines: DataFrame) -> DataFrame:
    """For defect SKUs without a base on the bridge, the normal SKU whose name begins theirs.

    The longest such name counts. If several SKUs bear it, a person has to choose and
    ``base_id`` is NULL. ``missing_cost`` is the purchase cost that reports leave out.
    """
    named = master.select("material_id", "grade", F.lower(F.regexp_replace("material_name", EDGE_SPACE, "")).alias("name"))
    linked = bridge.filter(F.col("base_id").isNotNull()).select(F.col("defect_id").alias("material_id"))
    open_skus = named.filter(F.col("grade") == "B").join(linked, "material_id", "left_anti")
    # every beginning of a name that ends before a space
    words = F.split("name", " ")
    beginnings = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
                             lambda k: F.when(k < F.size(words), F.array_join(F.slice(words, 1, k), " ")))
    normal = (named.filter((F.col("grade") == "A")).groupBy(F.col("name").alias("beginning"))
              .agg(F.count(F.lit(1)).alias("found"), F.min("material_id").alias("base")))
    best = (open_skus.select("material_id", F.explode(beginnings).alias("beginning")).join(normal, "beginning")
            .groupBy("material_id").agg(F.max_by(F.struct("found", "base"), F.length("beginning")).alias("best")))
    prices = (priced_bases(purchase_prices).filter(F.col("price").isNotNull()).groupBy("_price_base")
              .agg(F.min("price").alias("price"), F.max("price").alias("_max")).filter("price = _max"))
    sold = (unique_lines(lines, "material_id", "weight_kg").groupBy("material_id")
            .agg(F.sum("weight_kg").cast("decimal(23,3)").alias("sold")))
    kg = F.coalesce("sold", F.lit(0).cast("decimal(23,3)"))
    base = F.when(F.col("best.found") == 1, F.col("best.base"))
    rows = (open_skus.select("material_id").join(best, "material_id", "left").join(sold, "material_id", "left")
            .select("material_id", F.coalesce("best.found", F.lit(0)).alias("candidates"), base.alias("base_id"), kg.alias("kg")))
    return rows.join(prices, F.col("base_id") == F.col("_price_base"), "left").select(
        "material_id", "candidates", "base_id", F.col("kg").cast("decimal(28,3)").alias("kg"),
        (F.col("kg") * F.col("price")).cast("decimal(38,7)").alias("missing_cost"))


# Jobs over a data folder -------------------------------------------------------

def run_materials_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return materials_bought_together(table_reader(spark, data_dir)("invoice_lines"))


def run_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    t = table_reader(spark, data_dir)
    return price_response(t("invoice_lines"), t("price_history"), t("material_master"))


def run_propose_defect_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    t = table_reader(spark, data_dir)
    return propose_defect_bases(t("material_master"), t("defect_bridge"), t("purchase_prices"), t("invoice_lines"))


# Reference SQL -----------------------------------------------------------------

MATERIALS_BOUGHT_TOGETHER_SQL = r"""
WITH b AS (
  SELECT DISTINCT order_no, material_id FROM invoice_lines WHERE weight_kg > 0 AND NOT regexp_full_match(order_no, '\s*')
), n AS (SELECT material_id, count(*) AS orders FROM b GROUP BY 1), o AS (SELECT count(DISTINCT order_no) AS total FROM b)
SELECT x.material_id AS material_a, y.material_id AS material_b, count(*) AS orders_both, na.orders AS orders_a,
       nb.orders AS orders_b,
       count(*) * o.total / (CAST(na.orders AS DOUBLE) * nb.orders) AS lift
FROM b x JOIN b y ON x.order_no = y.order_no AND x.material_id < y.material_id
JOIN n na ON na.material_id = x.material_id JOIN n nb ON nb.material_id = y.material_id, o
GROUP BY x.material_id, y.material_id, na.orders, nb.orders, o.total
"""

PRICE_RESPONSE_SQL = r"""
WITH s AS (
  SELECT plant, material_id, weight_kg, try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS day
  FROM (SELECT DISTINCT ON (line_id) * FROM invoice_lines WHERE plant IN ('P101', 'P102'))
), w AS (SELECT min(day) AS d0, max(day) AS d1 FROM s
), l AS (
  SELECT plant, material_id, price, greatest(price_date, d0) AS a,
         least(coalesce(lead(price_date) OVER (PARTITION BY plant, material_id ORDER BY price_date) - 1, d1), d1) AS z
  FROM (SELECT DISTINCT * FROM price_history WHERE plant IN ('P101', 'P102')), w
), p AS (
  SELECT l.plant, l.material_id, ln(CAST(price AS DOUBLE)) AS x, ln(CAST(sum(weight_kg) AS DOUBLE) / (z - a + 1)) AS y
  FROM l JOIN s ON s.plant = l.plant AND s.material_id = l.material_id AND s.day BETWEEN a AND z
  WHERE price > 0 GROUP BY l.plant, l.material_id, price, a, z HAVING sum(weight_kg) > 0
), c AS (
  SELECT p.plant, p.material_id, sub_category, x - avg(x) OVER o AS x, y - avg(y) OVER o AS y,
         max(x) OVER o > min(x) OVER o AS moved
  FROM p LEFT JOIN material_master m ON m.material_id = p.material_id WINDOW o AS (PARTITION BY p.plant, p.material_id)
), f AS (
  SELECT sub_category, count(*) AS points, count(DISTINCT (plant, material_id)) AS pairs, sum(x * x) AS xx,
         sum(x * y) / sum(x * x) AS b FROM c GROUP BY 1 HAVING bool_or(moved)
)
SELECT f.sub_category, points, b AS elasticity,
       CASE WHEN points - pairs > 1 THEN sqrt(sum((y - b * x) * (y - b * x)) / (points - pairs - 1) / xx) END AS std_error
FROM f JOIN c ON f.sub_category IS NOT DISTINCT FROM c.sub_category GROUP BY f.sub_category, points, pairs, xx, b
"""

PROPOSE_DEFECT_BASES_SQL = r"""
WITH m AS (SELECT material_id, grade, lower(trim(material_name)) AS name FROM material_master
), d AS (
  SELECT * FROM m WHERE grade = 'B' AND material_id NOT IN
    (SELECT defect_id FROM defect_bridge WHERE base_id IS NOT NULL AND defect_id IS NOT NULL)
), c AS (
  SELECT d.material_id, a.material_id AS base, rank() OVER (PARTITION BY d.material_id ORDER BY length(a.name) DESC) AS r
  FROM d JOIN m a ON a.grade = 'A' AND starts_with(d.name, a.name || ' ')
), p AS (
  SELECT base_id, min(CAST(trim(price_text) AS DECIMAL(14,4))) AS price FROM purchase_prices
  WHERE regexp_full_match(trim(price_text), '[0-9]+(\.[0-9]{1,4})?')
  GROUP BY 1 HAVING count(DISTINCT CAST(trim(price_text) AS DECIMAL(14,4))) = 1
), k AS (
  SELECT material_id, sum(weight_kg) AS kg FROM (SELECT DISTINCT ON (line_id) * FROM invoice_lines) GROUP BY 1
), g AS (
  SELECT d.material_id, count(c.base) AS candidates, CASE WHEN count(c.base) = 1 THEN min(c.base) END AS base_id
  FROM d LEFT JOIN c ON c.material_id = d.material_id AND c.r = 1 GROUP BY 1
)
SELECT g.material_id, candidates, g.base_id, CAST(coalesce(kg, 0) AS DECIMAL(28,3)) AS kg,
       CAST(CAST(coalesce(kg, 0) AS DECIMAL(23,3)) * price AS DECIMAL(38,7)) AS missing_cost
FROM g LEFT JOIN k ON k.material_id = g.material_id LEFT JOIN p ON p.base_id = g.base_id
"""
