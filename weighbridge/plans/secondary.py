"""Secondary sales: defect-grade goods sold under their own SKUs.

The daily P&L posts, per sub-category, the kg sold as defect grade, the value
realised and the purchase cost of the base (normal-grade) SKU it came from.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.dates import as_date, days_before
from weighbridge.functions.numbers import parse_price_text
from weighbridge.functions.text import has_defect_name
from weighbridge.operators.asof import price_on_day
from weighbridge.operators.dedup import unique_dated_lines, unique_lines
from weighbridge.operators.filters import DEFAULT_PLANTS, defect_named, in_plants, on_text_day
from weighbridge.operators.ledger import sections_with_roster
from weighbridge.sources.tables import table_reader

DEFAULT_AS_OF = dt.date(2026, 3, 20)
KG_SECTION = "Secondary Sales (kg)"
VALUE_SECTION = "Secondary Sales (value)"
COGS_SECTION = "Secondary Sales COGS"
PNL_SECTIONS = [KG_SECTION, VALUE_SECTION, COGS_SECTION]


def defect_map(category_map: DataFrame) -> DataFrame:
    """Sub-category of defect SKUs, from the map's defect-named rows only."""
    return (defect_named(category_map)
            .select(F.col("material_id").alias("_map_id"), "sub_category"))


def priced_bases(purchase_prices: DataFrame) -> DataFrame:
    """Purchase prices with the typed text parsed leniently."""
    return purchase_prices.select(F.col("base_id").alias("_price_base"), "price_text",
                                  parse_price_text("price_text").alias("price"))


def defect_sales(lines: DataFrame, plants: Iterable[str] | None) -> DataFrame:
    """Defect-named lines of the plants, each line once (no day filter)."""
    return unique_dated_lines(defect_named(in_plants(lines, plants)),
                              "plant", "material_id", "weight_kg", "amount", keep_undated=True)


def cost_lines_of(sales: DataFrame, category_map: DataFrame, bridge: DataFrame,
                  purchase_prices: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each defect line with its sub-category, base SKU, price and cost.

    Three left joins to lookups: every matching row multiplies the line (a
    repeated lookup key counts twice, as the sheet merge does), NULL never
    matches. Cost is price x kg, NULL if either is missing.
    """
    cmap = defect_map(category_map)
    br = bridge.select(F.col("defect_id").alias("_defect_id"), "base_id")
    pr = priced_bases(purchase_prices)
    sales = sales.drop("sub_category")
    j = (sales.join(cmap, sales["material_id"] == cmap["_map_id"], "left")
         .join(br, F.col("material_id") == br["_defect_id"], "left")
         .join(pr, F.col("base_id") == pr["_price_base"], "left"))
    return j.select("line_id", *extra, "material_id", "sub_category", "base_id", "price_text",
                    "price", "weight_kg", "amount",
                    (F.col("price") * F.col("weight_kg")).alias("cogs"))


def defect_cost_lines(lines: DataFrame, category_map: DataFrame, bridge: DataFrame,
                      purchase_prices: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                      plants: Iterable[str] | None = DEFAULT_PLANTS, lag_days: int = 0) -> DataFrame:
    """Line-level audit of one day's secondary-sales cost."""
    day = days_before(as_of, lag_days)
    sales = unique_lines(defect_named(on_text_day(in_plants(lines, plants), day)),
                         "material_id", "weight_kg", "amount")
    return cost_lines_of(sales, category_map, bridge, purchase_prices)


def secondary_sales_measures(lines: DataFrame, category_map: DataFrame, bridge: DataFrame,
                             purchase_prices: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                             plants: Iterable[str] | None = DEFAULT_PLANTS,
                             lag_days: int = 0) -> DataFrame:
    """Day T's defect kg, value and cost per sub-category as ledger measures
    ``(section, item, value)``, one section per measure."""
    cost = defect_cost_lines(lines, category_map, bridge, purchase_prices, as_of, plants, lag_days)
    vt = "decimal(38,6)"
    per_cat = cost.groupBy("sub_category").agg(
        F.sum("weight_kg").cast(vt).alias(KG_SECTION),
        F.sum("amount").cast(vt).alias(VALUE_SECTION),
        F.coalesce(F.sum("cogs"), F.lit(0)).cast(vt).alias(COGS_SECTION))
    return (per_cat.unpivot(["sub_category"], PNL_SECTIONS, "section", "value")
            .withColumnRenamed("sub_category", "item"))


def secondary_sales_pnl(lines: DataFrame, category_map: DataFrame, bridge: DataFrame,
                        purchase_prices: DataFrame, rosters: DataFrame,
                        as_of: dt.date | str = DEFAULT_AS_OF,
                        plants: Iterable[str] | None = DEFAULT_PLANTS,
                        lag_days: int = 0) -> DataFrame:
    """Day T's kg, value and cost of defect sales on the three ledger sections.

    Columns ``section, day, pos, item, value``: one row per roster row of the
    kg, value and COGS sections, 0 where the sub-category sold nothing.
    """
    measures = secondary_sales_measures(lines, category_map, bridge, purchase_prices, as_of,
                                        plants, lag_days)
    return sections_with_roster(measures, rosters, days_before(as_of, lag_days), PNL_SECTIONS)


def secondary_sales_totals(lines: DataFrame, category_map: DataFrame,
                           as_of: dt.date | str = DEFAULT_AS_OF,
                           plants: Iterable[str] | None = DEFAULT_PLANTS,
                           lag_days: int = 1) -> DataFrame:
    """Defect kg and value per sub-category of one day, before they are laid
    on the ledger rosters (lines off the map form a NULL group)."""
    day = days_before(as_of, lag_days)
    sales = unique_lines(defect_named(on_text_day(in_plants(lines, plants), day)),
                         "material_id", "weight_kg", "amount")
    cmap = defect_map(category_map)
    return (sales.join(cmap, sales["material_id"] == cmap["_map_id"], "left")
            .groupBy("sub_category")
            .agg(F.sum("weight_kg").alias("kg"), F.sum("amount").alias("value")))


def secondary_sales_cogs(lines: DataFrame, category_map: DataFrame, bridge: DataFrame,
                         purchase_prices: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                         plants: Iterable[str] | None = DEFAULT_PLANTS,
                         lag_days: int = 0) -> DataFrame:
    """Day T's defect kg, value and purchase cost per sub-category, before
    roster alignment; missing costs add nothing and an empty cost sum is 0."""
    cost = defect_cost_lines(lines, category_map, bridge, purchase_prices, as_of, plants, lag_days)
    return cost.groupBy("sub_category").agg(
        F.sum("weight_kg").alias("kg"), F.sum("amount").alias("value"),
        F.coalesce(F.sum("cogs"), F.lit(0)).cast("decimal(38,7)").alias("cogs"))


def secondary_sales_daily(lines: DataFrame, category_map: DataFrame, rosters: DataFrame,
                          as_of: dt.date | str = DEFAULT_AS_OF,
                          plants: Iterable[str] | None = DEFAULT_PLANTS,
                          lag_days: int = 1) -> DataFrame:
    """The day before the run date: defect kg and value per sub-category, each
    on its own ledger section's roster."""
    day = days_before(as_of, lag_days)
    sales = unique_lines(defect_named(on_text_day(in_plants(lines, plants), day)),
                         "material_id", "weight_kg", "amount")
    cmap = defect_map(category_map)
    vt = "decimal(28,3)"
    sales = sales.drop("sub_category")
    per_cat = (sales.join(cmap, sales["material_id"] == cmap["_map_id"], "left")
               .groupBy("sub_category")
               .agg(F.sum("weight_kg").cast(vt).alias(KG_SECTION),
                    F.sum("amount").cast(vt).alias(VALUE_SECTION)))
    measures = (per_cat.unpivot(["sub_category"], [KG_SECTION, VALUE_SECTION], "section", "value")
                .withColumnRenamed("sub_category", "item"))
    return sections_with_roster(measures, rosters, day, [KG_SECTION, VALUE_SECTION])


def secondary_sales_trend(lines: DataFrame, category_map: DataFrame,
                          plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """Defect kg and value per day and sub-category over the whole history."""
    sales = defect_sales(lines, plants).filter(F.col("day").isNotNull())
    cmap = defect_map(category_map)
    return (sales.join(cmap, sales["material_id"] == cmap["_map_id"], "left")
            .groupBy("day", "sub_category")
            .agg(F.sum("weight_kg").alias("kg"), F.sum("amount").alias("value")))


def defect_share_by_subcategory(lines: DataFrame,
                                plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """Per day and sub-category, the share of kg sold as defect grade."""
    l = unique_dated_lines(in_plants(lines, plants), "sub_category", "material_name", "weight_kg")
    agg = l.groupBy("day", "sub_category").agg(
        F.sum("weight_kg").alias("total_kg"),
        F.coalesce(F.sum(F.when(has_defect_name("material_name"), F.col("weight_kg"))),
                   F.lit(0)).cast("decimal(28,3)").alias("defect_kg"))
    share = F.when(F.col("total_kg") != 0,
                   F.col("defect_kg").cast("double") / F.col("total_kg").cast("double"))
    return agg.withColumn("defect_share", share)


def unmapped_defect_skus(lines: DataFrame, category_map: DataFrame, bridge: DataFrame,
                         purchase_prices: DataFrame,
                         plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """Defect SKUs sold whose sub-category, base SKU or purchase price is
    missing, so their sales or cost fall out of the ledger."""
    totals = (defect_sales(lines, plants).groupBy("material_id")
              .agg(F.sum("weight_kg").alias("kg"), F.sum("amount").alias("value")))
    has_cat = (defect_named(category_map).filter(F.col("sub_category").isNotNull())
               .select(F.col("material_id").alias("_cat_id")).distinct()
               .withColumn("_has_cat", F.lit(True)))
    based = bridge.filter(F.col("base_id").isNotNull())
    has_base = (based.select(F.col("defect_id").alias("_base_id")).distinct()
                .withColumn("_has_base", F.lit(True)))
    parsed = (priced_bases(purchase_prices).filter(F.col("price").isNotNull())
              .select("_price_base").distinct())
    has_price = (based.join(parsed, based["base_id"] == parsed["_price_base"], "left_semi")
                 .select(F.col("defect_id").alias("_price_id")).distinct()
                 .withColumn("_has_price", F.lit(True)))
    flagged = (totals
               .join(has_cat, totals["material_id"] == F.col("_cat_id"), "left")
               .join(has_base, totals["material_id"] == F.col("_base_id"), "left")
               .join(has_price, totals["material_id"] == F.col("_price_id"), "left")
               .select("material_id", "kg", "value",
                       F.col("_has_cat").isNull().alias("no_category"),
                       F.col("_has_base").isNull().alias("no_base"),
                       F.col("_has_price").isNull().alias("no_price")))
    return flagged.filter(F.col("no_category") | F.col("no_base") | F.col("no_price"))


def defect_price_realisation(lines: DataFrame, bridge: DataFrame, price_history: DataFrame,
                             plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """Per defect SKU and day, the amount realised against the base SKU's
    selling price in effect that day at that plant."""
    sales = defect_sales(lines, plants).filter(F.col("day").isNotNull())
    br = (bridge.filter(F.col("base_id").isNotNull())
          .select(F.col("defect_id").alias("_defect_id"), "base_id"))
    bridged = sales.join(br, sales["material_id"] == br["_defect_id"], "inner")
    priced = price_on_day(bridged, price_history, "plant", "base_id", "day")
    agg = priced.groupBy("material_id", "day").agg(
        F.sum("weight_kg").alias("kg"), F.sum("amount").alias("value"),
        F.round(F.sum(F.col("weight_kg") * F.col("list_price")), 2)
        .cast("decimal(38,2)").alias("list_value"))
    return agg.withColumn(
        "realisation",
        F.when(F.col("list_value") != 0,
               F.col("value").cast("double") / F.col("list_value").cast("double")))


def secondary_sales_cost_trend(lines: DataFrame, category_map: DataFrame, bridge: DataFrame,
                               purchase_prices: DataFrame,
                               plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """The daily P&L measures over the whole history: per day and
    sub-category, defect kg, value and purchase cost (lookup joins as in the
    daily post; sub-categories off the map form a NULL group)."""
    sales = defect_sales(lines, plants).filter(F.col("day").isNotNull())
    cost = cost_lines_of(sales.select("line_id", "day", "material_id", "weight_kg", "amount"),
                         category_map, bridge, purchase_prices, extra=("day",))
    return cost.groupBy("day", "sub_category").agg(
        F.sum("weight_kg").alias("kg"), F.sum("amount").alias("value"),
        F.coalesce(F.sum("cogs"), F.lit(0)).cast("decimal(38,7)").alias("cogs"))


def coerce_purchase_prices(purchase_prices: DataFrame) -> DataFrame:
    """Hand-typed purchase prices as numbers, leniently; repeats kept."""
    price = parse_price_text("price_text")
    return purchase_prices.select("base_id", "price_text", price.alias("price"),
                                  price.isNotNull().alias("parsed"))


# Jobs over a data folder -------------------------------------------------------

def run_secondary_sales_pnl(spark: SparkSession, data_dir: str,
                            as_of: dt.date | str = DEFAULT_AS_OF,
                            plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    t = table_reader(spark, data_dir)
    return secondary_sales_pnl(t("invoice_lines"), t("category_map"), t("defect_bridge"),
                               t("purchase_prices"), t("ledger_rosters"), as_date(as_of), plants)


def run_defect_cost_lines(spark: SparkSession, data_dir: str,
                          as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    t = table_reader(spark, data_dir)
    return defect_cost_lines(t("invoice_lines"), t("category_map"), t("defect_bridge"),
                             t("purchase_prices"), as_date(as_of))


def run_secondary_sales_daily(spark: SparkSession, data_dir: str,
                              as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    t = table_reader(spark, data_dir)
    return secondary_sales_daily(t("invoice_lines"), t("category_map"), t("ledger_rosters"),
                                 as_date(as_of))


def run_secondary_sales_totals(spark: SparkSession, data_dir: str,
                               as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    t = table_reader(spark, data_dir)
    return secondary_sales_totals(t("invoice_lines"), t("category_map"), as_date(as_of))


def run_secondary_sales_cogs(spark: SparkSession, data_dir: str,
                             as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    t = table_reader(spark, data_dir)
    return secondary_sales_cogs(t("invoice_lines"), t("category_map"), t("defect_bridge"),
                                t("purchase_prices"), as_date(as_of))


def run_secondary_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = table_reader(spark, data_dir)
    return secondary_sales_trend(t("invoice_lines"), t("category_map"))


def run_defect_share_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    return defect_share_by_subcategory(table_reader(spark, data_dir)("invoice_lines"))


def run_unmapped_defect_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    t = table_reader(spark, data_dir)
    return unmapped_defect_skus(t("invoice_lines"), t("category_map"), t("defect_bridge"),
                                t("purchase_prices"))


def run_defect_price_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = table_reader(spark, data_dir)
    return defect_price_realisation(t("invoice_lines"), t("defect_bridge"), t("price_history"))


def run_secondary_sales_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = table_reader(spark, data_dir)
    return secondary_sales_cost_trend(t("invoice_lines"), t("category_map"), t("defect_bridge"),
                                      t("purchase_prices"))


def run_coerce_purchase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_purchase_prices(table_reader(spark, data_dir)("purchase_prices"))


# Reference SQL (DuckDB) of the reports above, over views named like the
# tables, with the default parameters. Tests compare each report with it.

DEFECT_LINES_OF_DAY_SQL = """
WITH l AS (
  SELECT DISTINCT ON (line_id) * FROM invoice_lines
  WHERE plant IN ('P101', 'P102')
    AND try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE = DATE '{day}'
    AND coalesce(lower(material_name) LIKE '%defect%', false)
), m AS (
  SELECT material_id AS map_id, sub_category FROM category_map
  WHERE coalesce(lower(material_name) LIKE '%defect%', false)
), p AS (
  SELECT base_id AS price_base, price_text,
         CASE WHEN regexp_full_match(trim(price_text), '[0-9]+(\\.[0-9]{{1,4}})?')
              THEN CAST(trim(price_text) AS DECIMAL(14,4)) END AS price
  FROM purchase_prices
), c AS (
  SELECT l.line_id, l.material_id, m.sub_category, b.base_id, p.price_text, p.price,
         l.weight_kg, l.amount, CAST(p.price * l.weight_kg AS DECIMAL(33,7)) AS cogs
  FROM l LEFT JOIN m ON l.material_id = m.map_id
         LEFT JOIN defect_bridge b ON l.material_id = b.defect_id
         LEFT JOIN p ON b.base_id = p.price_base
)
"""

DEFECT_COST_LINES_SQL = DEFECT_LINES_OF_DAY_SQL.format(day="2026-03-20") + "SELECT * FROM c"

SECONDARY_SALES_PNL_SQL = DEFECT_LINES_OF_DAY_SQL.format(day="2026-03-20") + """
, s AS (
  SELECT sub_category,
         CAST(sum(weight_kg) AS DECIMAL(38,6)) AS kg,
         CAST(sum(amount) AS DECIMAL(38,6)) AS val,
         CAST(coalesce(sum(cogs), 0) AS DECIMAL(38,6)) AS cogs
  FROM c GROUP BY sub_category
), m2 AS (
  SELECT 'Secondary Sales (kg)' AS section, sub_category AS item, kg AS v FROM s
  UNION ALL SELECT 'Secondary Sales (value)', sub_category, val FROM s
  UNION ALL SELECT 'Secondary Sales COGS', sub_category, cogs FROM s
)
SELECT r.section, DATE '2026-03-20' AS day, r.pos, r.item,
       CAST(coalesce(m2.v, 0) AS DECIMAL(38,6)) AS value
FROM ledger_rosters r LEFT JOIN m2 ON r.section = m2.section AND r.item = m2.item
WHERE r.section IN ('Secondary Sales (kg)', 'Secondary Sales (value)', 'Secondary Sales COGS')
"""

_DEFECT_LINES_ALL_DAYS = """
WITH l AS (
  SELECT DISTINCT ON (line_id) *, try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS day
  FROM invoice_lines
  WHERE plant IN ('P101', 'P102') AND coalesce(lower(material_name) LIKE '%defect%', false)
), m AS (
  SELECT material_id AS map_id, sub_category AS map_sub FROM category_map
  WHERE coalesce(lower(material_name) LIKE '%defect%', false)
)
"""

SECONDARY_SALES_DAILY_SQL = """
WITH l AS (
  SELECT DISTINCT ON (line_id) * FROM invoice_lines
  WHERE plant IN ('P101', 'P102')
    AND try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE = DATE '2026-03-19'
    AND coalesce(lower(material_name) LIKE '%defect%', false)
), m AS (
  SELECT material_id AS map_id, sub_category AS map_sub FROM category_map
  WHERE coalesce(lower(material_name) LIKE '%defect%', false)
), s AS (
  SELECT m.map_sub AS item, CAST(sum(l.weight_kg) AS DECIMAL(28,3)) AS kg,
         CAST(sum(l.amount) AS DECIMAL(28,3)) AS val
  FROM l LEFT JOIN m ON l.material_id = m.map_id GROUP BY m.map_sub
), v AS (
  SELECT 'Secondary Sales (kg)' AS section, item, kg AS v FROM s
  UNION ALL SELECT 'Secondary Sales (value)', item, val FROM s
)
SELECT r.section, DATE '2026-03-19' AS day, r.pos, r.item,
       CAST(coalesce(v.v, 0) AS DECIMAL(28,3)) AS value
FROM ledger_rosters r LEFT JOIN v ON r.section = v.section AND r.item = v.item
WHERE r.section IN ('Secondary Sales (kg)', 'Secondary Sales (value)')
"""

SECONDARY_SALES_TREND_SQL = _DEFECT_LINES_ALL_DAYS + """
SELECT l.day, m.map_sub AS sub_category, CAST(sum(l.weight_kg) AS DECIMAL(28,3)) AS kg,
       CAST(sum(l.amount) AS DECIMAL(28,2)) AS value
FROM l LEFT JOIN m ON l.material_id = m.map_id
WHERE l.day IS NOT NULL GROUP BY 1, 2
"""

DEFECT_SHARE_BY_SUBCATEGORY_SQL = """
WITH l AS (
  SELECT DISTINCT ON (line_id) *, try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS day
  FROM invoice_lines WHERE plant IN ('P101', 'P102')
), a AS (
  SELECT day, sub_category, CAST(sum(weight_kg) AS DECIMAL(28,3)) AS total_kg,
         CAST(coalesce(sum(CASE WHEN coalesce(lower(material_name) LIKE '%defect%', false)
                                THEN weight_kg END), 0) AS DECIMAL(28,3)) AS defect_kg
  FROM l WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN total_kg <> 0 THEN CAST(defect_kg AS DOUBLE) / CAST(total_kg AS DOUBLE) END
       AS defect_share
FROM a
"""

UNMAPPED_DEFECT_SKUS_SQL = r"""
WITH l AS (
  SELECT DISTINCT ON (line_id) * FROM invoice_lines
  WHERE plant IN ('P101', 'P102') AND coalesce(lower(material_name) LIKE '%defect%', false)
), t AS (
  SELECT material_id, CAST(sum(weight_kg) AS DECIMAL(28,3)) AS kg,
         CAST(sum(amount) AS DECIMAL(28,2)) AS value
  FROM l GROUP BY material_id
), f AS (
  SELECT t.*,
    NOT EXISTS (SELECT 1 FROM category_map c WHERE c.material_id = t.material_id
                AND coalesce(lower(c.material_name) LIKE '%defect%', false)
                AND c.sub_category IS NOT NULL) AS no_category,
    NOT EXISTS (SELECT 1 FROM defect_bridge b WHERE b.defect_id = t.material_id
                AND b.base_id IS NOT NULL) AS no_base,
    NOT EXISTS (SELECT 1 FROM defect_bridge b JOIN purchase_prices p ON b.base_id = p.base_id
                WHERE b.defect_id = t.material_id
                  AND regexp_full_match(trim(p.price_text), '[0-9]+(\.[0-9]{1,4})?')) AS no_price
  FROM t
)
SELECT * FROM f WHERE no_category OR no_base OR no_price
"""

DEFECT_PRICE_REALISATION_SQL = _DEFECT_LINES_ALL_DAYS + """
, b AS (SELECT defect_id, base_id FROM defect_bridge WHERE base_id IS NOT NULL),
p AS (SELECT DISTINCT * FROM price_history),
j AS (
  SELECT l.material_id, l.day, l.weight_kg, l.amount,
         (SELECT p.price FROM p WHERE p.plant = l.plant AND p.material_id = b.base_id
            AND p.price_date <= l.day ORDER BY p.price_date DESC LIMIT 1) AS list_price
  FROM l JOIN b ON l.material_id = b.defect_id
  WHERE l.day IS NOT NULL
), a AS (
  SELECT material_id, day, CAST(sum(weight_kg) AS DECIMAL(28,3)) AS kg,
         CAST(sum(amount) AS DECIMAL(28,2)) AS value,
         CAST(round(sum(weight_kg * list_price), 2) AS DECIMAL(38,2)) AS list_value
  FROM j WHERE list_price IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN list_value <> 0 THEN CAST(value AS DOUBLE) / CAST(list_value AS DOUBLE) END
       AS realisation
FROM a
"""

COERCE_PURCHASE_PRICES_SQL = r"""
SELECT base_id, price_text, p AS price, p IS NOT NULL AS parsed
FROM (SELECT *, CASE WHEN regexp_full_match(trim(price_text), '[0-9]+(\.[0-9]{1,4})?')
                     THEN CAST(trim(price_text) AS DECIMAL(14,4)) END AS p
      FROM purchase_prices)
"""

SECONDARY_SALES_COST_TREND_SQL = _DEFECT_LINES_ALL_DAYS + r"""
, p AS (
  SELECT base_id AS price_base,
         CASE WHEN regexp_full_match(trim(price_text), '[0-9]+(\.[0-9]{1,4})?')
              THEN CAST(trim(price_text) AS DECIMAL(14,4)) END AS price
  FROM purchase_prices
)
SELECT l.day, m.map_sub AS sub_category, CAST(sum(l.weight_kg) AS DECIMAL(28,3)) AS kg,
       CAST(sum(l.amount) AS DECIMAL(28,2)) AS value,
       CAST(coalesce(sum(p.price * l.weight_kg), 0) AS DECIMAL(38,7)) AS cogs
FROM l LEFT JOIN m ON l.material_id = m.map_id
       LEFT JOIN defect_bridge b ON l.material_id = b.defect_id
       LEFT JOIN p ON b.base_id = p.price_base
WHERE l.day IS NOT NULL
GROUP BY 1, 2
"""

SECONDARY_SALES_TOTALS_SQL = """
WITH l AS (
  SELECT DISTINCT ON (line_id) * FROM invoice_lines
  WHERE plant IN ('P101', 'P102')
    AND try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE = DATE '2026-03-19'
    AND coalesce(lower(material_name) LIKE '%defect%', false)
), m AS (
  SELECT material_id AS map_id, sub_category FROM category_map
  WHERE coalesce(lower(material_name) LIKE '%defect%', false)
)
SELECT m.sub_category, CAST(sum(l.weight_kg) AS DECIMAL(28,3)) AS kg,
       CAST(sum(l.amount) AS DECIMAL(28,2)) AS value
FROM l LEFT JOIN m ON l.material_id = m.map_id GROUP BY m.sub_category
"""

SECONDARY_SALES_COGS_SQL = DEFECT_LINES_OF_DAY_SQL.format(day="2026-03-20") + """
SELECT sub_category, CAST(sum(weight_kg) AS DECIMAL(28,3)) AS kg,
       CAST(sum(amount) AS DECIMAL(28,2)) AS value,
       CAST(coalesce(sum(cogs), 0) AS DECIMAL(38,7)) AS cogs
FROM c GROUP BY sub_category
"""
