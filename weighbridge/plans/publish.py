"""Reports and loads that end in a stored table.

Each job computes its rows once, writes them where the next reader expects them
and returns them. ``target`` is the ledger, table or folder written to; without
one, a new folder of the session's shared working storage is used. Input tables
are only read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.dates import as_date
from weighbridge.operators.filters import DEFAULT_PLANTS, in_plants
from weighbridge.operators.ledger import post_slices
from weighbridge.operators.punches import typed_punches
from weighbridge.operators.sinks import append_history, computed, read_replaced, replace_table
from weighbridge.plans import attendance, ingest, ledgers, orders, rebuild, sales, secondary
from weighbridge.session import fresh_folder
from weighbridge.sources.tables import table_reader

DEFAULT_AS_OF = dt.date(2026, 3, 20)
OVERVIEW_LEVELS = ("plant", "manager", "sub_category", "salesman")


def _posted(rows: DataFrame, target: str | None) -> DataFrame:
    """Post ledger rows, replacing only their sections and days."""
    rows = computed(rows)
    post_slices(rows, target or fresh_folder(rows.sparkSession, "ledger"))
    return rows


def post_secondary_sales_pnl(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             target: str | None = None) -> DataFrame:
    """Post the run date's kg, value and cost of defect-grade sales into their ledger sections."""
    return _posted(secondary.run_secondary_sales_pnl(spark, data_dir, as_of), target)


def post_secondary_sales_daily(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                               target: str | None = None) -> DataFrame:
    """Post the previous day's kg and value of defect-grade sales into their ledger sections."""
    return _posted(secondary.run_secondary_sales_daily(spark, data_dir, as_of), target)


def post_defect_section(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        target: str | None = None) -> DataFrame:
    """Post the ledger's defect section for the run date."""
    return _posted(ledgers.run_defect_ledger(spark, data_dir, as_of), target)


def post_dump_section(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                      target: str | None = None) -> DataFrame:
    """Post the ledger's dump section for the run date."""
    return _posted(ledgers.run_wastage_ledger(spark, data_dir, as_of), target)


def rebuild_ledger(spark: SparkSession, data_dir: str, first_day=rebuild.FIRST_DAY, last_day=rebuild.LAST_DAY,
                   target: str | None = None) -> DataFrame:
    """Write all five sections of every day of the period into the ledger; other days stay."""
    return _posted(rebuild.run_ledger_rebuild(spark, data_dir, first_day, last_day), target)


def replace_overview_tables(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            target: str | None = None) -> DataFrame:
    """Replace the weekly overview's tables, one per level, in the folder ``target``."""
    rows = computed(sales.run_weekly_overview(spark, data_dir, as_of))
    target = target or fresh_folder(spark, "weekly-overview")
    for level in OVERVIEW_LEVELS:
        replace_table(rows.filter(F.col("level") == level), f"{target}/{level}")
    return rows


def replace_order_export(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         target: str | None = None) -> DataFrame:
    """Replace the order export table."""
    target = target or fresh_folder(spark, "order-items")
    items = orders.run_normalize_order_items(spark, data_dir, as_of)
    orders.export_order_items(items, target)
    return read_replaced(spark, target)


def append_timesheet(spark: SparkSession, data_dir: str, target: str | None = None,
                     quarantine: str | None = None) -> DataFrame:
    """Append the punches' timesheet to the history and set unreadable punches aside."""
    punches = table_reader(spark, data_dir)("punches")
    ingest.write_quarantine(typed_punches(punches)[1], quarantine or fresh_folder(spark, "punches-quarantine"))
    sheet = computed(attendance.daily_timesheet(punches))
    append_history(sheet, target or fresh_folder(spark, "timesheet-history"))
    return sheet


def list_shifts(spark: SparkSession, data_dir: str, unpaired: str | None = None) -> DataFrame:
    """The shifts worked; punches that belong to none are listed in the table ``unpaired``."""
    punches = table_reader(spark, data_dir)("punches")
    replace_table(attendance.unpaired_punches(punches), unpaired or fresh_folder(spark, "unpaired-punches"))
    return attendance.work_shifts(punches)


def load_punches(spark: SparkSession, data_dir: str, target: str | None = None,
                 quarantine: str | None = None) -> DataFrame:
    """Load typed punches into a table by work date, each ``seq`` once, and return the table."""
    target = target or fresh_folder(spark, "punches")
    typed, rejects = typed_punches(table_reader(spark, data_dir)("punches"))
    ingest.upsert_days(typed, target, "seq", "work_date")
    ingest.write_quarantine(rejects, quarantine or fresh_folder(spark, "punches-quarantine"))
    return spark.read.schema(typed.schema).parquet(target).select(*typed.columns)


def load_sales_lines(spark: SparkSession, data_dir: str, target: str | None = None,
                     quarantine: str | None = None) -> DataFrame:
    """Load the sales extract into the fact table by invoice day and return the table."""
    target = target or fresh_folder(spark, "invoice-lines")
    ingest.load_invoice_lines(table_reader(spark, data_dir)("invoice_lines"), target,
                              quarantine or fresh_folder(spark, "invoice-lines-quarantine"))
    return ingest.read_fact_lines(spark, target)


def load_wastage(spark: SparkSession, data_dir: str, target: str | None = None,
                 quarantine: str | None = None) -> DataFrame:
    """Load wastage records into their table by waste day and return the table."""
    target = target or fresh_folder(spark, "wastage")
    records = table_reader(spark, data_dir)("wastage_records")
    ingest.load_wastage_records(records, target, quarantine or fresh_folder(spark, "wastage-quarantine"))
    schema = ingest.ingest_wastage_records(records).schema
    return spark.read.schema(schema).parquet(target).select(*schema.names)


def load_month_before(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                      target: str | None = None) -> DataFrame:
    """Load the previous month's lines of the default plants into the fact table and return them."""
    target = target or fresh_folder(spark, "invoice-lines")
    ingest.load_previous_month(table_reader(spark, data_dir)("invoice_lines"), target, as_of)
    last = as_date(as_of).replace(day=1) - dt.timedelta(days=1)
    return in_plants(ingest.read_fact_lines(spark, target), DEFAULT_PLANTS).filter(
        F.col("invoice_date").between(F.lit(last.replace(day=1)), F.lit(last)))
