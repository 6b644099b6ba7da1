"""Loading raw extracts into typed, de-duplicated fact tables.

Invalid rows are set aside in a quarantine with a reason instead of failing
the load. Fact tables are partitioned by day and written with dynamic
partition overwrite, so a rerun over the same input rewrites the same day
partitions with the same rows and changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge import schemas
from weighbridge.functions.dates import as_date, day_of_text, text_in_day_range, time_of_text
from weighbridge.functions.text import blank_to_null, is_blank
from weighbridge.operators.dedup import one_per_key
from weighbridge.operators.filters import DEFAULT_PLANTS, in_plants
from weighbridge.session import fresh_folder
from weighbridge.sources.tables import table_reader

DEFAULT_AS_OF = dt.date(2026, 3, 20)
FACT_COLUMNS = tuple(f.name for f in schemas.FACT_INVOICE_LINES.fields)


def _line_problem() -> F.Column:
    return (F.when(F.col("invoice_ts").isNull(), F.lit("missing invoice_ts"))
            .when(day_of_text("invoice_ts").isNull(), F.lit("unreadable invoice day"))
            .when(F.col("weight_kg").isNull(), F.lit("missing weight_kg"))
            .when(F.col("amount").isNull(), F.lit("missing amount")))


def typed_invoice_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid lines as typed fact rows (one per ``line_id``) and the quarantine.

    ``invoice_date`` is the day written in the timestamp text and
    ``invoice_time`` its time of day when it reads as HH:mm:ss; blank customer
    and salesman ids become NULL; everything else is kept as written.
    """
    checked = lines.withColumn("_problem", _line_problem())
    valid = checked.filter(F.col("_problem").isNull())
    t = time_of_text("invoice_ts")
    typed = valid.select(
        "line_id", "plant", day_of_text("invoice_ts").alias("invoice_date"),
        F.when(F.regexp_like(t, F.lit(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"))
               & F.try_to_timestamp(t, F.lit("HH:mm:ss")).isNotNull(), t).alias("invoice_time"),
        "order_no", blank_to_null("customer_id").alias("customer_id"), "material_id",
        "material_name", "sub_category", "weight_kg", "amount", "return_kg", "channel",
        blank_to_null("salesman_id").alias("salesman_id"), "salesman_name", "loaded_at")
    quarantine = (checked.filter(F.col("_problem").isNotNull())
                  .select(*lines.columns, F.col("_problem").alias("reason")))
    return one_per_key(typed, ["line_id"]), quarantine


def ingest_invoice_lines(lines: DataFrame) -> DataFrame:
    return typed_invoice_lines(lines)[0]


def typed_wastage_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid wastage records (one per ``waste_id``) with their waste day and
    how many days late they were entered, and the quarantine."""
    problem = (F.when(F.col("material_id").isNull() | is_blank("material_id"),
                      F.lit("missing material_id"))
               .when(F.col("wastage_kg").isNull(), F.lit("missing wastage_kg")))
    checked = records.withColumn("_problem", problem)
    waste_date = F.to_date("waste_ts")
    typed = checked.filter(F.col("_problem").isNull()).select(
        "waste_id", "plant", waste_date.alias("waste_date"), "waste_ts", "material_id",
        "wastage_kg", "reason", "recorded_by", "recorded_at",
        F.datediff(F.to_date("recorded_at"), waste_date).cast("int").alias("days_late"))
    quarantine = (checked.filter(F.col("_problem").isNotNull())
                  .select(*records.columns, F.col("_problem").alias("reason_rejected")))
    return one_per_key(typed, ["waste_id"]), quarantine


def ingest_wastage_records(records: DataFrame) -> DataFrame:
    return typed_wastage_records(records)[0]


def write_day_partitions(rows: DataFrame, path: str, day_column: str) -> None:
    """Write rows partitioned by day, replacing only the days they contain.

    The rebalance hint groups rows by day before the write and lets adaptive
    execution split a large day over several tasks and merge small ones, so
    files come out evenly sized and a busy day does not land in one task.
    """
    (rows.hint("rebalance", day_column).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(day_column).parquet(path))


def _staged(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once into a new folder, from which later steps read only the columns they need."""
    path = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _rewrite_days(rows: DataFrame, days: DataFrame, path: str, day_column: str) -> None:
    """Make ``rows`` the whole content of ``days``, also of those left without rows.

    The rows may come from the days themselves: old files go only when all new ones are written.
    """
    emptied = days.join(rows.select(day_column), day_column, "left_anti").distinct().collect()
    write_day_partitions(rows, path, day_column)
    empty = rows.sparkSession.createDataFrame([], rows.drop(day_column).schema)
    for (day,) in emptied:
        empty.write.mode("overwrite").parquet(f"{path}/{day_column}={day.isoformat()}")


def upsert_days(typed: DataFrame, path: str, key: str, day_column: str) -> None:
    """Put rows into a day-partitioned table: a known ``key`` is replaced, all other rows stay.

    Only days that hold or receive one of the keys are rewritten. The search for known
    keys is limited to the batch's range of keys, so row groups outside it are skipped.
    Stored rows are compared only with the keys found, which are few in most batches.
    """
    spark = typed.sparkSession
    try:
        stored = spark.read.schema(typed.schema).parquet(path).select(*typed.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return write_day_partitions(typed, path, day_column)
    typed = _staged(typed, "batch")
    low, high = typed.agg(F.min(key), F.max(key)).first()
    held = _staged(stored.filter(F.col(key).between(low, high)).select(key, day_column)
                   .join(typed.select(key), key, "left_semi"), "known-keys")
    days = _staged(held.select(day_column).union(typed.select(day_column)).distinct(), "days")
    kept = stored.join(days, day_column, "left_semi").join(held.select(key), key, "left_anti")
    return _rewrite_days(kept.select(*typed.columns).unionByName(typed), days, path, day_column)


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Keep rejects under a key made from their content, so the same load replaces its own."""
    total = rejects.agg(F.sum(F.xxhash64(*rejects.columns).cast("decimal(38,0)"))).first()[0]
    if total is not None:
        (rejects.withColumn("load_key", F.lit(str(total))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("load_key").parquet(path))


def load_invoice_lines(lines: DataFrame, fact_path: str, quarantine_path: str) -> None:
    """Load an extract: typed lines into the fact table, rejects into the quarantine.

    Stored lines that the extract does not repeat stay, so late lines add to their day.
    """
    typed, quarantine = typed_invoice_lines(lines)
    upsert_days(typed, fact_path, "line_id", "invoice_date")
    write_quarantine(quarantine, quarantine_path)


def load_wastage_records(records: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Load wastage records like invoice lines, by ``waste_id`` and waste day."""
    typed, quarantine = typed_wastage_records(records)
    upsert_days(typed, table_path, "waste_id", "waste_date")
    write_quarantine(quarantine, quarantine_path)


def read_fact_lines(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.schema(schemas.FACT_INVOICE_LINES).parquet(fact_path).select(*FACT_COLUMNS)


def merge_invoice_lines(spark: SparkSession, fact_path: str, batch: DataFrame,
                        quarantine_path: str | None = None) -> None:
    """Upsert a batch of raw lines into the fact table by ``line_id``.

    Batch lines with a new id are inserted and lines whose id exists replace
    the stored row, also when the line moved to another day. Only the days
    touched are rewritten. Merging the same batch again changes nothing.
    """
    typed, quarantine = typed_invoice_lines(batch)
    if quarantine_path:
        write_quarantine(quarantine, quarantine_path)
    upsert_days(typed.select(*FACT_COLUMNS), fact_path, "line_id", "invoice_date")


def backfill_previous_month(lines: DataFrame, as_of=DEFAULT_AS_OF,
                            plants: Iterable[str] | None = DEFAULT_PLANTS) -> DataFrame:
    """Typed lines of the calendar month before the run date's month, in one
    contiguous, partition-pruned load (not one request per day)."""
    a = as_date(as_of)
    first = (a.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    last = a.replace(day=1) - dt.timedelta(days=1)
    month = in_plants(lines, plants).filter(text_in_day_range("invoice_ts", first, last))
    return ingest_invoice_lines(month)


def load_previous_month(lines: DataFrame, fact_path: str, as_of=DEFAULT_AS_OF,
                        plants: Iterable[str] | None = DEFAULT_PLANTS) -> None:
    """Write the previous month into the fact table, replacing only the chosen plants' lines of its days."""
    month = _staged(backfill_previous_month(lines, as_of, plants), "month")
    days = _staged(month.select("invoice_date").distinct(), "days")
    try:
        stored = read_fact_lines(lines.sparkSession, fact_path).join(days, "invoice_date", "left_semi")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return write_day_partitions(month, fact_path, "invoice_date")
    others = stored.filter(~F.coalesce(F.col("plant").isin(*plants), F.lit(False))) if plants else stored.limit(0)
    rows = others.select(*FACT_COLUMNS).unionByName(month.select(*FACT_COLUMNS))
    return _rewrite_days(rows, days, fact_path, "invoice_date")


def run_ingest_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_invoice_lines(table_reader(spark, data_dir)("invoice_lines"))


def run_ingest_wastage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_wastage_records(table_reader(spark, data_dir)("wastage_records"))


def run_backfill_previous_month(spark: SparkSession, data_dir: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    return backfill_previous_month(table_reader(spark, data_dir)("invoice_lines"), as_date(as_of))


# Reference SQL (DuckDB) over views named like the tables, default parameters.

INGEST_INVOICE_LINES_SQL = r"""
SELECT DISTINCT ON (line_id) line_id, plant,
       try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d')::DATE AS invoice_date,
       CASE WHEN regexp_full_match(substr(invoice_ts, 12, 8), '[0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(substr(invoice_ts, 12, 8), '%H:%M:%S') IS NOT NULL
            THEN substr(invoice_ts, 12, 8) END AS invoice_time,
       order_no, CASE WHEN NOT regexp_full_match(customer_id, '\s*') THEN customer_id END AS customer_id,
       material_id, material_name, sub_category, weight_kg, amount, return_kg, channel,
       CASE WHEN NOT regexp_full_match(salesman_id, '\s*') THEN salesman_id END AS salesman_id,
       salesman_name, loaded_at
FROM invoice_lines
WHERE invoice_ts IS NOT NULL AND try_strptime(substr(invoice_ts, 1, 10), '%Y-%m-%d') IS NOT NULL
  AND weight_kg IS NOT NULL AND amount IS NOT NULL
"""

INGEST_WASTAGE_RECORDS_SQL = r"""
SELECT DISTINCT ON (waste_id) waste_id, plant, CAST(waste_ts AS DATE) AS waste_date, waste_ts,
       material_id, wastage_kg, reason, recorded_by, recorded_at,
       CAST(date_diff('day', CAST(waste_ts AS DATE), CAST(recorded_at AS DATE)) AS INT) AS days_late
FROM wastage_records
WHERE material_id IS NOT NULL AND NOT regexp_full_match(material_id, '\s*')
  AND wastage_kg IS NOT NULL
"""

BACKFILL_PREVIOUS_MONTH_SQL = f"""
SELECT * FROM ({INGEST_INVOICE_LINES_SQL})
WHERE plant IN ('P101', 'P102') AND invoice_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'
"""
