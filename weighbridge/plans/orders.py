"""Raw order lines: the fixed 34-column export and order fill rates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.dates import as_date, day_of_text, time_of_text
from weighbridge.functions.text import is_blank
from weighbridge.operators.columns import conform_columns
from weighbridge.operators.dedup import unique_lines
from weighbridge.operators.filters import DEFAULT_PLANTS, in_plants, in_text_day_window
from weighbridge.operators.sinks import replace_table
from weighbridge.sources.tables import table_reader

DEFAULT_AS_OF = dt.date(2026, 3, 20)

# Column layout of the order-line export, in order.
EXPORT_COLUMNS = (
    "order_number", "order_date_text", "order_time", "delivery_date", "customer_id",
    "customer_name", "material_code", "material_name", "category", "sub_category", "moq",
    "order_set", "total_order_quantity", "item_price", "item_amount", "total_order_amount",
    "invoice_number", "invoice_quantity", "discount_amount", "item_invoice_price",
    "item_invoice_amount", "invoice_amount", "partial_invoice_remark", "uom", "customer_mobile",
    "customer_pincode", "customer_region", "customer_zone", "customer_latitude",
    "customer_longitude", "so_source", "salesman_name", "salesman_id", "order_status",
)


def split_timestamp_text(raw: DataFrame) -> DataFrame:
    """Order day and time of day taken from the text; the offset never moves the day."""
    day = day_of_text("order_date")
    return raw.select("order_item_id", day.alias("order_day"),
                      time_of_text("order_date").alias("order_time"),
                      F.date_format(day, "dd-MM-yyyy").alias("order_day_text"))


def normalize_order_items(raw: DataFrame, as_of=DEFAULT_AS_OF, from_days: int = 7,
                          to_days: int = 1,
                          plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """Order lines of a window of order days in the fixed export layout."""
    kept = in_text_day_window(in_plants(raw, plants), as_of, from_days, to_days, "order_date")
    derived = {
        "order_date_text": F.date_format(day_of_text("order_date"), "dd-MM-yyyy"),
        "order_time": time_of_text("order_date"),
        "delivery_date": F.date_format(day_of_text("delivery_date"), "dd-MM-yyyy"),
        "item_amount": "total_order_amount",
        "item_invoice_price": "invoice_amount",
        "item_invoice_amount": "invoice_amount",
        "invoice_number": F.coalesce(F.col("invoice_number"), F.lit("--")),
    }
    return conform_columns(kept, {c: derived.get(c, c) for c in EXPORT_COLUMNS})


def order_fill_rate(raw: DataFrame) -> DataFrame:
    """Per plant and order day: ordered against invoiced quantity and amount."""
    l = raw.withColumn("order_day", day_of_text("order_date")).filter(F.col("order_day").isNotNull())
    agg = l.groupBy("plant", "order_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("invoice_number").isNull(), 1)).alias("uninvoiced_lines"),
        F.sum("total_order_quantity").alias("ordered_kg"),
        F.coalesce(F.sum("invoice_quantity"), F.lit(0)).cast("decimal(28,3)").alias("invoiced_kg"),
        F.coalesce(F.sum("invoice_amount"), F.lit(0)).cast("decimal(28,2)").alias("invoiced_amount"))
    rate = F.when(F.col("ordered_kg") != 0,
                  F.col("invoiced_kg").cast("double") / F.col("ordered_kg").cast("double"))
    return agg.select("plant", "order_day", "lines", "uninvoiced_lines", "ordered_kg",
                      "invoiced_kg", rate.alias("fill_rate"), "invoiced_amount")


def order_invoice_reconciliation(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders that the order system and the sales extract invoice differently.

    Each side is summed to one row per order before they meet. Order numbers
    match as written; blank ones are left out. ``difference`` is sales less
    orders, a missing side counting as 0.
    """
    def per_order(rows: DataFrame, key: str, amount: str, name: str) -> DataFrame:
        return (rows.filter(~is_blank(key)).groupBy(F.col(key).alias("order_no"))
                .agg(F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias(name)))

    ordered = per_order(raw.filter(F.col("invoice_number").isNotNull()), "order_number", "invoice_amount",
                        "order_amount")
    sold = per_order(unique_lines(lines, "order_no", "amount"), "order_no", "amount", "sales_amount")
    issue = (F.when(F.col("sales_amount").isNull(), "orders_only").when(F.col("order_amount").isNull(), "sales_only")
             .when(F.col("order_amount") != F.col("sales_amount"), "amount_differs"))
    zero = F.lit(0).cast("decimal(28,2)")
    return (ordered.join(sold, "order_no", "full_outer").withColumn("issue", issue)
            .filter(F.col("issue").isNotNull())
            .select("order_no", "issue", "order_amount", "sales_amount",
                    (F.coalesce("sales_amount", zero) - F.coalesce("order_amount", zero))
                    .cast("decimal(28,2)").alias("difference")))


def export_order_items(items: DataFrame, path: str) -> None:
    """Replace the export table, leaving no rows of an earlier run."""
    replace_table(items, path)


def run_normalize_order_items(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return normalize_order_items(table_reader(spark, data_dir)("order_lines_raw"), as_date(as_of))


def run_split_timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_timestamp_text(table_reader(spark, data_dir)("order_lines_raw"))


def run_order_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_fill_rate(table_reader(spark, data_dir)("order_lines_raw"))


def run_order_invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = table_reader(spark, data_dir)
    return order_invoice_reconciliation(t("order_lines_raw"), t("invoice_lines"))


# Reference SQL (DuckDB) over views named like the tables, default parameters.

_ORDER_DAY = "try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE"

NORMALIZE_ORDER_ITEMS_SQL = f"""
SELECT order_number, strftime({_ORDER_DAY}, '%d-%m-%Y') AS order_date_text,
       substr(order_date, 12, 8) AS order_time,
       strftime(try_strptime(substr(delivery_date, 1, 10), '%Y-%m-%d')::DATE, '%d-%m-%Y') AS delivery_date,
       customer_id, customer_name, material_code, material_name, category, sub_category, moq,
       order_set, total_order_quantity, item_price, total_order_amount AS item_amount,
       total_order_amount, coalesce(invoice_number, '--') AS invoice_number, invoice_quantity,
       discount_amount, invoice_amount AS item_invoice_price, invoice_amount AS item_invoice_amount,
       invoice_amount, partial_invoice_remark, uom, customer_mobile, customer_pincode,
       customer_region, customer_zone, customer_latitude, customer_longitude, so_source,
       salesman_name, salesman_id, order_status
FROM order_lines_raw
WHERE plant IN ('P101', 'P102') AND {_ORDER_DAY} BETWEEN DATE '2026-03-13' AND DATE '2026-03-19'
"""

SPLIT_TIMESTAMP_TEXT_SQL = f"""
SELECT order_item_id, {_ORDER_DAY} AS order_day, substr(order_date, 12, 8) AS order_time,
       strftime({_ORDER_DAY}, '%d-%m-%Y') AS order_day_text
FROM order_lines_raw
"""

ORDER_FILL_RATE_SQL = f"""
WITH a AS (
  SELECT plant, {_ORDER_DAY} AS order_day, count(*) AS lines,
         count(*) FILTER (WHERE invoice_number IS NULL) AS uninvoiced_lines,
         CAST(sum(total_order_quantity) AS DECIMAL(28,3)) AS ordered_kg,
         CAST(coalesce(sum(invoice_quantity), 0) AS DECIMAL(28,3)) AS invoiced_kg,
         CAST(coalesce(sum(invoice_amount), 0) AS DECIMAL(28,2)) AS invoiced_amount
  FROM order_lines_raw WHERE {_ORDER_DAY} IS NOT NULL GROUP BY 1, 2
)
SELECT plant, order_day, lines, uninvoiced_lines, ordered_kg, invoiced_kg,
       CASE WHEN ordered_kg <> 0 THEN CAST(invoiced_kg AS DOUBLE) / CAST(ordered_kg AS DOUBLE) END
         AS fill_rate, invoiced_amount
FROM a
"""

ORDER_INVOICE_RECONCILIATION_SQL = r"""
WITH o AS (
  SELECT order_number AS order_no, CAST(coalesce(sum(invoice_amount), 0) AS DECIMAL(28,2)) AS a
  FROM order_lines_raw WHERE invoice_number IS NOT NULL AND NOT regexp_full_match(order_number, '\s*') GROUP BY 1
), s AS (
  SELECT order_no, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS b
  FROM (SELECT DISTINCT ON (line_id) * FROM invoice_lines) WHERE NOT regexp_full_match(order_no, '\s*') GROUP BY 1
)
SELECT order_no, CASE WHEN b IS NULL THEN 'orders_only' WHEN a IS NULL THEN 'sales_only' ELSE 'amount_differs' END AS issue,
       a AS order_amount, b AS sales_amount, CAST(coalesce(b, 0) - coalesce(a, 0) AS DECIMAL(28,2)) AS difference
FROM o FULL JOIN s USING (order_no) WHERE a IS DISTINCT FROM b
"""
