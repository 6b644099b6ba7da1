"""Sketch-based and ranked summaries over the whole sales history.

Distinct customers use HyperLogLog++ and weight quantiles the Greenwald-Khanna
sketch of ``percentile_approx``; both merge partial sketches map-side, so a
hot customer or SKU costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions.dates import iso_week_start
from weighbridge.functions.text import blank_to_null
from weighbridge.operators.dedup import unique_dated_lines, unique_lines
from weighbridge.sources.tables import table_reader

# Relative standard deviation of the distinct-count sketch: 2% gives
# estimates well inside a 10% bound.
DISTINCT_RSD = 0.02
# Accuracy of the quantile sketch: rank error at most 1/accuracy (0.01%).
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_plant_week(lines: DataFrame) -> DataFrame:
    """Per plant and week: exact distinct lines and estimated distinct customers.

    Lines are de-duplicated first, so the line count is a plain count and the
    only distinct measure left is the mergeable sketch.
    """
    l = unique_dated_lines(lines, "plant", "customer_id")
    return l.groupBy("plant", iso_week_start("day").alias("week")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(blank_to_null("customer_id"), DISTINCT_RSD)
        .cast("double").alias("customers_est"))


def approx_weight_quantiles_by_subcategory(lines: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of line weight per sub-category."""
    l = unique_lines(lines, "sub_category", "weight_kg").filter(F.col("weight_kg").isNotNull())
    q = F.percentile_approx("weight_kg", [0.5, 0.9], QUANTILE_ACCURACY)
    return (l.groupBy("sub_category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("sub_category", "lines", F.col("q")[0].cast("decimal(18,3)").alias("p50"),
                    F.col("q")[1].cast("decimal(18,3)").alias("p90")))


def top_materials_by_kg(lines: DataFrame, k: int = 20) -> DataFrame:
    """Per plant, the k materials with the most kg sold, ranked.

    The rank filter is applied within each partition before the window's
    shuffle (window group limit), so only k rows per plant and partition move.
    """
    totals = (unique_lines(lines, "plant", "material_id", "weight_kg").groupBy("plant", "material_id")
              .agg(F.sum("weight_kg").alias("kg")).filter(F.col("kg").isNotNull()))
    w = Window.partitionBy("plant").orderBy(F.col("kg").desc(), F.col("material_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("plant", "rank", "material_id", "kg"))


def run_approx_distinct_customers_by_plant_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_customers_by_plant_week(table_reader(spark, data_dir)("invoice_lines"))


def run_approx_weight_quantiles_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_weight_quantiles_by_subcategory(table_reader(spark, data_dir)("invoice_lines"))


def run_top_materials_by_kg(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return top_materials_by_kg(table_reader(spark, data_dir)("invoice_lines"), k)


TOP_MATERIALS_BY_KG_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM invoice_lines),
t AS (
  SELECT plant, material_id, CAST(sum(weight_kg) AS DECIMAL(28,3)) AS kg
  FROM l GROUP BY 1, 2 HAVING sum(weight_kg) IS NOT NULL
), r AS (
  SELECT plant, CAST(row_number() OVER (PARTITION BY plant ORDER BY kg DESC, material_id ASC) AS INT)
         AS rank, material_id, kg
  FROM t
)
SELECT * FROM r WHERE rank <= 20
"""
