"""Sales KPIs: distinct customers, distinct orders, kg and amount, per plant,
manager, sub-category and salesman, and the weekly overview that sets the
last week beside the week before."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions.dates import as_date, day_of_text, text_in_day_range
from weighbridge.functions.text import blank_to_null
from weighbridge.operators.dedup import unique_dated_lines, unique_lines
from weighbridge.operators.filters import (
    DEFAULT_PLANTS, in_plants, in_text_day_window, report_params, salesman_orders, window_bounds,
)
from weighbridge.operators.kpis import four_kpis, kpi_columns
from weighbridge.operators.sinks import replace_export
from weighbridge.session import fresh_folder
from weighbridge.sources.tables import table_reader

DEFAULT_AS_OF = dt.date(2026, 3, 20)
KG_TYPE, AMOUNT_TYPE = "decimal(28,3)", "decimal(28,2)"


KPI_COLUMNS = ("customer_id", "order_no", "weight_kg", "amount")
SALESMAN_COLUMNS = ("channel", "salesman_id", "salesman_name", *KPI_COLUMNS)


def window_lines(lines: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, from_days: int = 7,
                 to_days: int = 1, plants: Iterable[str] | None = DEFAULT_PLANTS,
                 columns: Sequence[str] = ()) -> DataFrame:
    """Lines of the plants whose day lies in the window, each line once.

    The plant and day-range predicates reach the Parquet scan, so only the
    window's row groups are read before the de-duplicating shuffle.
    """
    return unique_lines(in_text_day_window(in_plants(lines, plants), as_of, from_days, to_days),
                        *columns)


def window_dated_lines(lines: DataFrame, as_of=DEFAULT_AS_OF, from_days: int = 7,
                       to_days: int = 1, plants: Iterable[str] | None = DEFAULT_PLANTS,
                       columns: Sequence[str] = ()) -> DataFrame:
    """Like :func:`window_lines`, with the invoice ``day`` in place of the text."""
    return unique_dated_lines(in_text_day_window(in_plants(lines, plants), as_of, from_days, to_days),
                              *columns)


def manager_lines(lines: DataFrame, managers: DataFrame) -> DataFrame:
    """Lines joined to every manager row of their salesman (a salesman listed
    twice doubles his lines), manager trimmed; unmatched or blank dropped."""
    m = managers.select(F.col("salesman_id").alias("_sid"),
                        F.regexp_replace("manager", r"^\s+|\s+$", "").alias("manager"))
    m = m.filter(F.col("manager") != "")
    return lines.join(m, lines["salesman_id"] == m["_sid"], "inner").drop("_sid")


def kpi_by_plant(lines: DataFrame, as_of=DEFAULT_AS_OF, from_days=7, to_days=1,
                 plants=DEFAULT_PLANTS) -> DataFrame:
    win = window_lines(lines, as_of, from_days, to_days, plants, ("plant", *KPI_COLUMNS))
    return four_kpis(win, ["plant"])


def enrich_manager(lines: DataFrame, managers: DataFrame, as_of=DEFAULT_AS_OF, from_days=7,
                   to_days=1, plants=DEFAULT_PLANTS) -> DataFrame:
    """Window lines with the manager of their salesman: every manager row of
    that salesman (repeats multiply the line); lines with no manager keep a
    NULL one."""
    win = window_lines(lines, as_of, from_days, to_days, plants,
                       ("plant", "invoice_ts", "salesman_id", "salesman_name", *KPI_COLUMNS))
    m = managers.select(F.col("salesman_id").alias("_sid"),
                        F.regexp_replace("manager", r"^\s+|\s+$", "").alias("manager"))
    j = win.join(m.filter(F.col("manager") != ""), win["salesman_id"] == F.col("_sid"), "left")
    return j.select("line_id", "plant", "invoice_ts", "salesman_id", "salesman_name", "manager",
                    *KPI_COLUMNS)


def kpi_by_manager(lines: DataFrame, managers: DataFrame, as_of=DEFAULT_AS_OF, from_days=7,
                   to_days=1, plants=DEFAULT_PLANTS) -> DataFrame:
    win = window_lines(lines, as_of, from_days, to_days, plants, ("salesman_id", *KPI_COLUMNS))
    joined = manager_lines(win, managers)
    return four_kpis(joined, ["manager"])


def kpi_by_manager_day(lines: DataFrame, managers: DataFrame,
                       plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """Daily trend of the four KPIs per salesman's manager over the whole history."""
    l = unique_dated_lines(in_plants(lines, plants), "salesman_id", *KPI_COLUMNS)
    return four_kpis(manager_lines(l, managers), ["manager", "day"])


def kpi_by_subcategory(lines: DataFrame, as_of=DEFAULT_AS_OF, from_days=7, to_days=1,
                       plants=DEFAULT_PLANTS) -> DataFrame:
    win = window_lines(lines, as_of, from_days, to_days, plants, ("sub_category", *KPI_COLUMNS))
    return four_kpis(win, ["sub_category"])


def salesman_day_kpis(lines: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Four KPIs per salesman id, name and invoice day, salesman orders only."""
    s = salesman_orders(lines).withColumn("salesman_id", blank_to_null("salesman_id"))
    if "day" not in s.columns:
        s = s.withColumn("day", day_of_text("invoice_ts"))
    return four_kpis(s, [*extra_keys, "salesman_id", "salesman_name", "day"])


def sum_daily(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums of daily KPIs: customer-days and order-days, kg and amount."""
    return daily.groupBy(*keys).agg(
        F.sum("customers").cast("bigint").alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("kg").cast(KG_TYPE).alias("kg"),
        F.sum("amount").cast(AMOUNT_TYPE).alias("amount"))


def kpi_by_salesman_day(lines: DataFrame, as_of=DEFAULT_AS_OF, from_days=7, to_days=1,
                        plants=DEFAULT_PLANTS) -> DataFrame:
    return salesman_day_kpis(window_dated_lines(lines, as_of, from_days, to_days, plants,
                                                SALESMAN_COLUMNS))


def kpi_by_salesman(lines: DataFrame, as_of=DEFAULT_AS_OF, from_days=7, to_days=1,
                    plants=DEFAULT_PLANTS) -> DataFrame:
    daily = kpi_by_salesman_day(lines, as_of, from_days, to_days, plants)
    return sum_daily(daily, ["salesman_id", "salesman_name"])


def salesman_unique_customers(lines: DataFrame, as_of=DEFAULT_AS_OF, from_days=7, to_days=1,
                              plants=DEFAULT_PLANTS) -> DataFrame:
    """kpi_by_salesman beside the true distinct customers of each salesman id."""
    win = window_dated_lines(lines, as_of, from_days, to_days, plants, SALESMAN_COLUMNS)
    per_name = sum_daily(salesman_day_kpis(win), ["salesman_id", "salesman_name"])
    uniq = (salesman_orders(win).withColumn("_sid", blank_to_null("salesman_id"))
            .groupBy("_sid")
            .agg(F.count_distinct(blank_to_null("customer_id")).alias("unique_customers")))
    j = per_name.join(uniq, per_name["salesman_id"].eqNullSafe(uniq["_sid"]), "left")
    return j.select("salesman_id", "salesman_name", "customers", "unique_customers", "orders",
                    "kg", "amount")


def returns_by_material(lines: DataFrame, as_of=DEFAULT_AS_OF, from_days=7, to_days=1,
                        plants=DEFAULT_PLANTS) -> DataFrame:
    win = window_lines(lines, as_of, from_days, to_days, plants,
                       ("material_id", "material_name", "return_kg"))
    return (win.groupBy("material_id", "material_name")
            .agg(F.sum("return_kg").alias("return_kg")))


def kpi_by_master_subcategory(lines: DataFrame, master: DataFrame, as_of=DEFAULT_AS_OF,
                              from_days=7, to_days=1, plants=DEFAULT_PLANTS) -> DataFrame:
    """The four KPIs per sub-category of the material master (one row per SKU)."""
    win = window_lines(lines, as_of, from_days, to_days, plants, ("material_id", *KPI_COLUMNS))
    m = master.select(F.col("material_id").alias("_mid"), "sub_category")
    return four_kpis(win.join(m, win["material_id"] == m["_mid"], "left"), ["sub_category"])


def kpi_by_plant_day(lines: DataFrame, plants: Iterable[str] | None = None) -> DataFrame:
    """Daily trend of the four KPIs per plant over the whole history.

    Lines are first summed per customer and order, as distinct counts hold every row that they
    are given several times in memory.
    """
    l = unique_dated_lines(in_plants(lines, plants), "plant", *KPI_COLUMNS)
    orders = l.groupBy("plant", "day", *[blank_to_null(c).alias(c) for c in ("customer_id", "order_no")]).agg(
        F.sum("weight_kg").alias("weight_kg"), F.sum("amount").alias("amount"), F.count("line_id").alias("lines"))
    return (orders.groupBy("plant", "day").agg(*kpi_columns(), F.sum("lines").alias("lines"))
            .withColumns({"kg": F.col("kg").cast(KG_TYPE), "amount": F.col("amount").cast(AMOUNT_TYPE)}))


def filter_report_params(lines: DataFrame, as_of=DEFAULT_AS_OF, from_days: int = 7,
                         to_days: int = 1,
                         params: Mapping[str, Sequence[str] | None] | None = None) -> DataFrame:
    """Lines of a day window narrowed by optional equality filters."""
    if params is None:
        params = {"plant": list(DEFAULT_PLANTS), "channel": ["Salesman Order"],
                  "sub_category": None, "material_id": None}
    narrowed = report_params(in_text_day_window(lines, as_of, from_days, to_days), params)
    return unique_lines(narrowed)


def managers_by_salesman(managers: DataFrame) -> DataFrame:
    """Each salesman's manager names (trimmed, blanks dropped), repeats kept so
    a salesman listed twice still counts twice; one row per salesman."""
    m = managers.select(F.col("salesman_id").alias("_sid"),
                        F.regexp_replace("manager", r"^\s+|\s+$", "").alias("_manager"))
    return (m.filter(F.col("_manager") != "").groupBy("_sid")
            .agg(F.collect_list("_manager").alias("_managers")))


def weekly_overview(lines: DataFrame, managers: DataFrame, as_of=DEFAULT_AS_OF,
                    plants=DEFAULT_PLANTS, current: tuple[int, int] = (7, 1),
                    prior: tuple[int, int] = (14, 9)) -> DataFrame:
    """The four KPIs at plant, manager, sub-category and salesman level for the
    current window beside the prior one, in a single pass over the lines.

    One pruned scan covers both windows and one shuffle removes re-sent
    copies. Each line then becomes one row per level it belongs to (plant,
    sub-category, each of its salesman's managers, and the salesman-day for
    salesman orders), and one aggregate computes every level's distinct
    counts and sums. Salesman counts are sums of daily distinct counts; in the
    prior period they are per id and day, whatever name was used.
    """
    cs, ce = window_bounds(as_of, *current)
    ps, pe = window_bounds(as_of, *prior)
    ts = "invoice_ts"
    both = in_plants(lines, plants).filter(text_in_day_range(ts, cs, ce) | text_in_day_range(ts, ps, pe))
    tagged = unique_dated_lines(both, "plant", "sub_category", "salesman_id", "salesman_name",
                                "channel", *KPI_COLUMNS).select(
        F.when(F.col("day") >= F.lit(cs), "current").otherwise("prior").alias("period"),
        "plant", "sub_category", blank_to_null("salesman_id").alias("salesman_id"),
        "salesman_name", "day", "channel",
        blank_to_null("customer_id").alias("customer"), blank_to_null("order_no").alias("order"),
        "weight_kg", "amount")
    mgr = managers_by_salesman(managers)
    joined = tagged.join(mgr, tagged["salesman_id"] == mgr["_sid"], "left")

    def level_row(level: str, key, name=None, on_day=None) -> F.Column:
        return F.struct(F.lit(level).alias("level"), key.cast("string").alias("key"),
                        (name if name is not None else F.lit(None)).cast("string").alias("name"),
                        (on_day if on_day is not None else F.lit(None)).cast("date").alias("on_day"))

    fixed = F.array(
        level_row("plant", F.col("plant")),
        level_row("sub_category", F.col("sub_category")),
        F.when(F.col("channel") == F.lit("Salesman Order"),
               level_row("salesman", F.col("salesman_id"),
                         F.when(F.col("period") == "current", F.col("salesman_name")), F.col("day"))))
    manager_rows = F.transform(F.coalesce(F.col("_managers"), F.array().cast("array<string>")),
                               lambda m: level_row("manager", m))
    rows = F.filter(F.concat(fixed, manager_rows), lambda r: r.isNotNull())
    exploded = joined.select("period", "customer", "order", "weight_kg", "amount",
                             F.inline(rows))
    per_day = exploded.groupBy("period", "level", "key", "name", "on_day").agg(
        F.count_distinct("customer").alias("customers"), F.count_distinct("order").alias("orders"),
        F.sum("weight_kg").alias("kg"), F.sum("amount").alias("amount"))

    cur, pri = F.col("period") == "current", F.col("period") == "prior"
    kinds = (("customers", "bigint"), ("orders", "bigint"), ("kg", KG_TYPE), ("amount", AMOUNT_TYPE))
    rolled = per_day.groupBy("level", "key", "name").agg(
        F.count(F.when(cur, 1)).alias("_n_cur"), F.count(F.when(pri, 1)).alias("_n_pri"),
        *[F.sum(F.when(cur, F.col(k))).cast(t).alias(k) for k, t in kinds],
        *[F.sum(F.when(pri, F.col(k))).alias(f"_{k}_pri") for k, _ in kinds])
    by_key = Window.partitionBy("level", "key")
    has_prior = F.sum("_n_pri").over(by_key) > 0
    with_prior = rolled.select(
        "level", "key", "name", "_n_cur", *[k for k, _ in kinds],
        *[F.when(has_prior, F.sum(f"_{k}_pri").over(by_key)).cast(t).alias(f"{k}_prior")
          for k, t in kinds])
    return with_prior.filter(F.col("_n_cur") > 0).drop("_n_cur")


def export_ready(df: DataFrame) -> DataFrame:
    """Missing text becomes ''; numbers keep their types and NULLs, so they
    export as empty fields."""
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
                       if f.dataType.typeName() == "string" else F.col(f.name)
                       for f in df.schema.fields])


def write_csv_export(df: DataFrame, path: str) -> None:
    """Replace the export with headered UTF-8 CSV files of ``df``: text as it is, quotes doubled."""
    replace_export(df, path, fmt="csv", header="true", encoding="UTF-8", escape='"',
                   ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")


# Jobs over a data folder -------------------------------------------------------

def run_kpi_by_plant(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_days=7,
                     to_days=1, plants=DEFAULT_PLANTS) -> DataFrame:
    t = table_reader(spark, data_dir)
    return kpi_by_plant(t("invoice_lines"), as_date(as_of), from_days, to_days, plants)


def run_enrich_manager(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = table_reader(spark, data_dir)
    return enrich_manager(t("invoice_lines"), t("salesman_managers"), as_date(as_of))


def run_kpi_by_manager(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = table_reader(spark, data_dir)
    return kpi_by_manager(t("invoice_lines"), t("salesman_managers"), as_date(as_of))


def run_kpi_by_manager_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t = table_reader(spark, data_dir)
    return kpi_by_manager_day(t("invoice_lines"), t("salesman_managers"))


def run_kpi_by_subcategory(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return kpi_by_subcategory(table_reader(spark, data_dir)("invoice_lines"), as_date(as_of))


def run_kpi_by_salesman_day(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return kpi_by_salesman_day(table_reader(spark, data_dir)("invoice_lines"), as_date(as_of))


def run_kpi_by_salesman(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return kpi_by_salesman(table_reader(spark, data_dir)("invoice_lines"), as_date(as_of))


def run_salesman_unique_customers(spark: SparkSession, data_dir: str,
                                  as_of=DEFAULT_AS_OF) -> DataFrame:
    return salesman_unique_customers(table_reader(spark, data_dir)("invoice_lines"), as_date(as_of))


def run_returns_by_material(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return returns_by_material(table_reader(spark, data_dir)("invoice_lines"), as_date(as_of))


def run_kpi_by_master_subcategory(spark: SparkSession, data_dir: str,
                                  as_of=DEFAULT_AS_OF) -> DataFrame:
    t = table_reader(spark, data_dir)
    return kpi_by_master_subcategory(t("invoice_lines"), t("material_master"), as_date(as_of))


def run_kpi_by_plant_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_by_plant_day(table_reader(spark, data_dir)("invoice_lines"))


def run_filter_report_params(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return filter_report_params(table_reader(spark, data_dir)("invoice_lines"), as_date(as_of))


def run_weekly_overview(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        plants=DEFAULT_PLANTS) -> DataFrame:
    t = table_reader(spark, data_dir)
    return weekly_overview(t("invoice_lines"), t("salesman_managers"), as_date(as_of), plants)


def run_export_ready_table(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           export_path: str | None = None) -> DataFrame:
    """Write the export-ready weekly overview as CSV and return its rows."""
    ready = export_ready(run_weekly_overview(spark, data_dir, as_of))
    write_csv_export(ready, export_path or fresh_folder(spark, "weekly-overview-export"))
    return ready


# Reference SQL (DuckDB) over views named like the tables, default parameters.

_WINDOW_LINES = r"""
WITH w AS (
  SELECT DISTINCT ON (line_id) * EXCLUDE (customer_id, order_no, salesman_id),
         CASE WHEN NOT regexp_full_match(customer_id, '\s*') THEN customer_id END AS customer_id,
         CASE WHEN NOT regexp_full_match(order_no, '\s*') THEN order_no END AS order_no,
         CASE WHEN NOT regexp_full_match(salesman_id, '\s*') THEN salesman_id END AS salesman_id,
         try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS day
  FROM invoice_lines
  WHERE plant IN ('P101', 'P102')
    AND try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE
        BETWEEN DATE '2026-03-13' AND DATE '2026-03-19'
)
"""

_KPIS = """count(DISTINCT customer_id) AS customers, count(DISTINCT order_no) AS orders,
  CAST(sum(weight_kg) AS DECIMAL(28,3)) AS kg, CAST(sum(amount) AS DECIMAL(28,2)) AS amount"""

KPI_BY_PLANT_SQL = _WINDOW_LINES + f"SELECT plant, {_KPIS} FROM w GROUP BY plant"

KPI_BY_SUBCATEGORY_SQL = _WINDOW_LINES + f"SELECT sub_category, {_KPIS} FROM w GROUP BY sub_category"

KPI_BY_MANAGER_SQL = _WINDOW_LINES.replace(
    "SELECT DISTINCT ON (line_id) * EXCLUDE (customer_id, order_no, salesman_id)",
    "SELECT DISTINCT ON (line_id) * EXCLUDE (customer_id, order_no, salesman_id), salesman_id AS raw_sid",
) + rf"""
, m AS (
  SELECT salesman_id AS sid, regexp_replace(manager, '^\s+|\s+$', '', 'g') AS manager
  FROM salesman_managers
)
SELECT m.manager, {_KPIS}
FROM w JOIN m ON w.raw_sid = m.sid
WHERE m.manager <> ''
GROUP BY m.manager
"""

_SALESMAN_DAY = _WINDOW_LINES + f"""
, d AS (
  SELECT salesman_id, salesman_name, day, {_KPIS}
  FROM w WHERE channel = 'Salesman Order' GROUP BY salesman_id, salesman_name, day
)
"""

KPI_BY_SALESMAN_DAY_SQL = _SALESMAN_DAY + "SELECT * FROM d"

_SALESMAN = _SALESMAN_DAY + """
, s AS (
  SELECT salesman_id, salesman_name, CAST(sum(customers) AS BIGINT) AS customers,
         CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(kg) AS DECIMAL(28,3)) AS kg,
         CAST(sum(amount) AS DECIMAL(28,2)) AS amount
  FROM d GROUP BY salesman_id, salesman_name
)
"""

KPI_BY_SALESMAN_SQL = _SALESMAN + "SELECT * FROM s"

SALESMAN_UNIQUE_CUSTOMERS_SQL = _SALESMAN + """
, u AS (
  SELECT salesman_id AS sid, count(DISTINCT customer_id) AS unique_customers
  FROM w WHERE channel = 'Salesman Order' GROUP BY salesman_id
)
SELECT s.salesman_id, s.salesman_name, s.customers, u.unique_customers, s.orders, s.kg, s.amount
FROM s LEFT JOIN u ON s.salesman_id IS NOT DISTINCT FROM u.sid
"""

RETURNS_BY_MATERIAL_SQL = _WINDOW_LINES + """
SELECT material_id, material_name, CAST(sum(return_kg) AS DECIMAL(28,3)) AS return_kg
FROM w GROUP BY material_id, material_name
"""

KPI_BY_MASTER_SUBCATEGORY_SQL = _WINDOW_LINES + f"""
SELECT m.sub_category, {_KPIS}
FROM w LEFT JOIN material_master m ON w.material_id = m.material_id
GROUP BY m.sub_category
"""

KPI_BY_PLANT_DAY_SQL = r"""
WITH l AS (
  SELECT DISTINCT ON (line_id) *,
         CASE WHEN NOT regexp_full_match(customer_id, '\s*') THEN customer_id END AS cust,
         CASE WHEN NOT regexp_full_match(order_no, '\s*') THEN order_no END AS ord,
         try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS day
  FROM invoice_lines
)
SELECT plant, day, count(DISTINCT cust) AS customers, count(DISTINCT ord) AS orders,
       CAST(sum(weight_kg) AS DECIMAL(28,3)) AS kg, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       count(DISTINCT line_id) AS lines
FROM l WHERE day IS NOT NULL GROUP BY plant, day
"""

FILTER_REPORT_PARAMS_SQL = """
SELECT DISTINCT ON (line_id) * FROM invoice_lines
WHERE try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE
      BETWEEN DATE '2026-03-13' AND DATE '2026-03-19'
  AND plant IN ('P101', 'P102') AND channel IN ('Salesman Order')
"""

WEEKLY_OVERVIEW_SQL = r"""
WITH t AS (
  SELECT DISTINCT ON (line_id) * EXCLUDE (customer_id, order_no, salesman_id),
         salesman_id AS raw_sid,
         CASE WHEN NOT regexp_full_match(customer_id, '\s*') THEN customer_id END AS customer_id,
         CASE WHEN NOT regexp_full_match(order_no, '\s*') THEN order_no END AS order_no,
         CASE WHEN NOT regexp_full_match(salesman_id, '\s*') THEN salesman_id END AS salesman_id,
         try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS day
  FROM invoice_lines WHERE plant IN ('P101', 'P102')
), w AS (
  SELECT *, CASE WHEN day BETWEEN DATE '2026-03-13' AND DATE '2026-03-19' THEN 'current'
                 WHEN day BETWEEN DATE '2026-03-06' AND DATE '2026-03-11' THEN 'prior' END AS period
  FROM t
), w2 AS (SELECT * FROM w WHERE period IS NOT NULL),
m AS (
  SELECT salesman_id AS sid, regexp_replace(manager, '^\s+|\s+$', '', 'g') AS manager
  FROM salesman_managers
), wm AS (
  SELECT w2.*, m.manager FROM w2 JOIN m ON w2.salesman_id = m.sid WHERE m.manager <> ''
), g AS (
  SELECT 'plant' AS level, period, plant AS key, count(DISTINCT customer_id) AS customers,
         count(DISTINCT order_no) AS orders, sum(weight_kg) AS kg, sum(amount) AS amount
  FROM w2 GROUP BY period, plant
  UNION ALL
  SELECT 'manager', period, manager, count(DISTINCT customer_id), count(DISTINCT order_no),
         sum(weight_kg), sum(amount)
  FROM wm GROUP BY period, manager
  UNION ALL
  SELECT 'sub_category', period, sub_category, count(DISTINCT customer_id),
         count(DISTINCT order_no), sum(weight_kg), sum(amount)
  FROM w2 GROUP BY period, sub_category
), d AS (
  SELECT period, salesman_id, salesman_name, day, count(DISTINCT customer_id) AS customers,
         count(DISTINCT order_no) AS orders, sum(weight_kg) AS kg, sum(amount) AS amount
  FROM w2 WHERE channel = 'Salesman Order' GROUP BY period, salesman_id, salesman_name, day
), sc AS (
  SELECT salesman_id, salesman_name, sum(customers) AS customers, sum(orders) AS orders,
         sum(kg) AS kg, sum(amount) AS amount
  FROM d WHERE period = 'current' GROUP BY salesman_id, salesman_name
), sp AS (
  SELECT salesman_id, sum(customers) AS customers, sum(orders) AS orders,
         sum(kg) AS kg, sum(amount) AS amount
  FROM (SELECT salesman_id, day, count(DISTINCT customer_id) AS customers,
               count(DISTINCT order_no) AS orders, sum(weight_kg) AS kg, sum(amount) AS amount
        FROM w2 WHERE channel = 'Salesman Order' AND period = 'prior' GROUP BY salesman_id, day)
  GROUP BY salesman_id
), u AS (
  SELECT c.level, c.key, CAST(NULL AS VARCHAR) AS name, c.customers, c.orders, c.kg, c.amount,
         p.customers AS customers_prior, p.orders AS orders_prior, p.kg AS kg_prior,
         p.amount AS amount_prior
  FROM (SELECT * FROM g WHERE period = 'current') c
  LEFT JOIN (SELECT * FROM g WHERE period = 'prior') p
    ON c.level = p.level AND c.key IS NOT DISTINCT FROM p.key
  UNION ALL
  SELECT 'salesman', sc.salesman_id, sc.salesman_name, sc.customers, sc.orders, sc.kg, sc.amount,
         sp.customers, sp.orders, sp.kg, sp.amount
  FROM sc LEFT JOIN sp ON sc.salesman_id IS NOT DISTINCT FROM sp.salesman_id
)
SELECT level, key, name, CAST(customers AS BIGINT) AS customers, CAST(orders AS BIGINT) AS orders,
       CAST(kg AS DECIMAL(28,3)) AS kg, CAST(amount AS DECIMAL(28,2)) AS amount,
       CAST(customers_prior AS BIGINT) AS customers_prior,
       CAST(orders_prior AS BIGINT) AS orders_prior,
       CAST(kg_prior AS DECIMAL(28,3)) AS kg_prior, CAST(amount_prior AS DECIMAL(28,2)) AS amount_prior
FROM u
"""

EXPORT_READY_TABLE_SQL = f"""
SELECT coalesce(level, '') AS level, coalesce(key, '') AS key, coalesce(name, '') AS name,
       customers, orders, kg, amount, customers_prior, orders_prior, kg_prior, amount_prior
FROM ({WEEKLY_OVERVIEW_SQL})
"""

KPI_BY_MANAGER_DAY_SQL = r"""
WITH l AS (
  SELECT DISTINCT ON (line_id) *,
         CASE WHEN NOT regexp_full_match(customer_id, '\s*') THEN customer_id END AS cust,
         CASE WHEN NOT regexp_full_match(order_no, '\s*') THEN order_no END AS ord,
         try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS day
  FROM invoice_lines WHERE plant IN ('P101', 'P102')
), m AS (
  SELECT salesman_id AS sid, regexp_replace(manager, '^\s+|\s+$', '', 'g') AS manager
  FROM salesman_managers
)
SELECT m.manager, l.day, count(DISTINCT cust) AS customers, count(DISTINCT ord) AS orders,
       CAST(sum(weight_kg) AS DECIMAL(28,3)) AS kg, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM l JOIN m ON l.salesman_id = m.sid
WHERE m.manager <> '' AND l.day IS NOT NULL
GROUP BY 1, 2
"""

ENRICH_MANAGER_SQL = _WINDOW_LINES.replace(
    "SELECT DISTINCT ON (line_id) * EXCLUDE (customer_id, order_no, salesman_id)",
    "SELECT DISTINCT ON (line_id) * EXCLUDE (customer_id, order_no, salesman_id), salesman_id AS raw_sid",
) + r"""
, m AS (
  SELECT salesman_id AS sid, regexp_replace(manager, '^\s+|\s+$', '', 'g') AS manager
  FROM salesman_managers
)
SELECT w.line_id, w.plant, w.invoice_ts, w.raw_sid AS salesman_id, w.salesman_name, m.manager,
       invoice_lines.customer_id, invoice_lines.order_no, w.weight_kg, w.amount
FROM w LEFT JOIN (SELECT * FROM m WHERE manager <> '') m ON w.raw_sid = m.sid
JOIN (SELECT DISTINCT ON (line_id) line_id, customer_id, order_no FROM invoice_lines) invoice_lines
  ON invoice_lines.line_id = w.line_id
"""
