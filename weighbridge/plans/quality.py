"""Data-quality reports on the extracts and the hand-kept lookup sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions.dates import day_of_text
from weighbridge.operators.columns import union_extracts
from weighbridge.functions.text import is_blank
from weighbridge.operators.dedup import unique_dated_lines, unique_lines
from weighbridge.sources.tables import table_reader

# Lookup sheets and the key each is joined on.
LOOKUP_KEYS = (
    ("category_map", "material_id"),
    ("defect_bridge", "defect_id"),
    ("purchase_prices", "base_id"),
    ("salesman_managers", "salesman_id"),
)


def row_fingerprints(df: DataFrame) -> list[Column]:
    """Two independent hashes of the whole row (96 bits). Each field is hashed
    beside its NULL flag, so NULL and a shifted value never hash alike."""
    parts = []
    for c in df.columns:
        parts += [F.col(c), F.col(c).isNull()]
    return [F.xxhash64(*parts), F.hash(*parts)]


def duplicate_invoice_lines(lines: DataFrame) -> DataFrame:
    """Line ids delivered more than once, with their number of copies and
    whether all copies are equal in every column.

    Equality is judged on row fingerprints, so the aggregate carries three
    narrow columns per line through one shuffle instead of whole rows.
    """
    h1, h2 = row_fingerprints(lines)
    agg = (lines.select("line_id", h1.alias("h1"), h2.alias("h2"))
           .groupBy("line_id")
           .agg(F.count(F.lit(1)).alias("copies"),
                F.min("h1").alias("a1"), F.max("h1").alias("b1"),
                F.min("h2").alias("a2"), F.max("h2").alias("b2")))
    return agg.filter(F.col("copies") >= 2).select(
        "line_id", "copies",
        ((F.col("a1") == F.col("b1")) & (F.col("a2") == F.col("b2"))).alias("identical"))


def late_invoice_lines(lines: DataFrame) -> DataFrame:
    """Per invoice day, lines and kg that reached the extract after the day
    following the invoice day had ended."""
    l = (unique_dated_lines(lines, "loaded_at", "weight_kg")
         .withColumn("days_late", F.datediff(F.to_date("loaded_at"), F.col("day"))))
    late = F.col("days_late") > 1
    return l.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.col("weight_kg"))), F.lit(0)).cast("decimal(28,3)")
        .alias("late_kg"),
        F.max("days_late").cast("int").alias("max_days_late"))


def key_conflicts(lookup: DataFrame, name: str, key: str) -> DataFrame:
    """Keys occurring in two or more rows of one lookup, with how many
    distinct whole rows share each key (NULLs equal, text exact)."""
    per_row = lookup.groupBy(*lookup.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(key)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("rows") >= 2)
            .select(F.lit(name).alias("lookup"), F.col(key).cast("string").alias("key"),
                    F.col("rows").cast("bigint").alias("rows"), "distinct_rows"))


def lookup_key_conflicts(lookups: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys of every lookup sheet, which multiply measures when joined."""
    return union_extracts(key_conflicts(lookups[name], name, key) for name, key in LOOKUP_KEYS)


def salesman_name_conflicts(lines: DataFrame) -> DataFrame:
    """Salesman ids used under more than one name, with each name's line count
    and first and last day."""
    l = (unique_lines(lines, "salesman_id", "salesman_name", "invoice_ts")
         .filter(F.col("salesman_id").isNotNull() & ~is_blank("salesman_id")
                 & F.col("salesman_name").isNotNull())
         .withColumn("day", day_of_text("invoice_ts")))
    per_name = l.groupBy("salesman_id", "salesman_name").agg(
        F.count(F.lit(1)).alias("lines"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"))
    names = F.count(F.lit(1)).over(Window.partitionBy("salesman_id"))
    return per_name.withColumn("_names", names).filter(F.col("_names") >= 2).drop("_names")


def run_duplicate_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_invoice_lines(table_reader(spark, data_dir)("invoice_lines"))


def run_late_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_invoice_lines(table_reader(spark, data_dir)("invoice_lines"))


def run_lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = table_reader(spark, data_dir)
    return lookup_key_conflicts({name: t(name) for name, _ in LOOKUP_KEYS})


def run_salesman_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return salesman_name_conflicts(table_reader(spark, data_dir)("invoice_lines"))


# Reference SQL (DuckDB) over views named like the tables.

DUPLICATE_INVOICE_LINES_SQL = """
WITH r AS (SELECT line_id, count(*) AS n FROM invoice_lines GROUP BY ALL),
d AS (SELECT DISTINCT * FROM invoice_lines)
SELECT line_id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT d.line_id, (SELECT n FROM r WHERE r.line_id = d.line_id) AS n FROM d)
GROUP BY line_id HAVING max(n) >= 2
"""

LATE_INVOICE_LINES_SQL = """
WITH l AS (
  SELECT DISTINCT ON (line_id) *, try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS day
  FROM invoice_lines
), d AS (
  SELECT *, date_diff('day', day, CAST(loaded_at AS DATE)) AS days_late FROM l WHERE day IS NOT NULL
)
SELECT day, count(*) AS lines, count(*) FILTER (WHERE days_late > 1) AS late_lines,
       CAST(coalesce(sum(weight_kg) FILTER (WHERE days_late > 1), 0) AS DECIMAL(28,3)) AS late_kg,
       CAST(max(days_late) AS INT) AS max_days_late
FROM d GROUP BY day
"""

LOOKUP_KEY_CONFLICTS_SQL = """
SELECT 'category_map' AS lookup, material_id AS key, count(*) AS rows,
       count(DISTINCT (material_id, material_name, sub_category)) AS distinct_rows
FROM category_map GROUP BY material_id HAVING count(*) >= 2
UNION ALL
SELECT 'defect_bridge', defect_id, count(*), count(DISTINCT (defect_id, base_id, base_name))
FROM defect_bridge GROUP BY defect_id HAVING count(*) >= 2
UNION ALL
SELECT 'purchase_prices', base_id, count(*), count(DISTINCT (base_id, price_text))
FROM purchase_prices GROUP BY base_id HAVING count(*) >= 2
UNION ALL
SELECT 'salesman_managers', salesman_id, count(*), count(DISTINCT (salesman_id, manager))
FROM salesman_managers GROUP BY salesman_id HAVING count(*) >= 2
"""

SALESMAN_NAME_CONFLICTS_SQL = r"""
WITH l AS (
  SELECT DISTINCT ON (line_id) *, try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS day
  FROM invoice_lines
  WHERE salesman_id IS NOT NULL AND NOT regexp_full_match(salesman_id, '\s*')
    AND salesman_name IS NOT NULL
), p AS (
  SELECT salesman_id, salesman_name, count(*) AS lines, min(day) AS first_day, max(day) AS last_day
  FROM l GROUP BY 1, 2
)
SELECT * FROM p
WHERE salesman_id IN (SELECT salesman_id FROM p GROUP BY 1 HAVING count(*) >= 2)
"""
