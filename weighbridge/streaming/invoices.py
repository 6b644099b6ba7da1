"""Streams of invoice lines: continuous ingest into the fact table and the
running sales totals per plant and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from weighbridge import schemas
from weighbridge.functions.dates import day_of_text
from weighbridge.plans.ingest import typed_invoice_lines
from weighbridge.streaming.keyed_store import (
    append_unseen, batch_days, overwrite_partitions, read_or_empty, record_new_keys,
)

LINE_STORE = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("plant", T.StringType()),
    T.StructField("weight_kg", schemas.KG), T.StructField("amount", schemas.MONEY),
    T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType()),
])
PLANT_DAY_DELTA = T.StructType([
    T.StructField("plant", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("lines", T.LongType()), T.StructField("kg", T.DecimalType(28, 3)),
    T.StructField("amount", T.DecimalType(28, 2)), T.StructField("batch_id", T.LongType()),
])
PLANT_DAY = T.StructType([
    T.StructField("plant", T.StringType()), T.StructField("lines", T.LongType()),
    T.StructField("kg", T.DecimalType(28, 3)), T.StructField("amount", T.DecimalType(28, 2)),
    T.StructField("day", T.DateType()),
])


def line_stream(spark: SparkSession, source_path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.INVOICE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def _start(df: DataFrame, handler, checkpoint_path: str, available_now: bool,
           name: str) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
              .queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_invoice_ingest(spark: SparkSession, source_path: str, fact_path: str,
                         quarantine_path: str, checkpoint_path: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Ingest lines as they arrive into the day-partitioned fact table.

    Each batch is validated like a batch load; rejects go to the quarantine,
    partitioned by batch id so a replay overwrites its own rejects; a line id
    already in the fact table is not written again however late its copy.
    Lines are spread by their id once, for finding copies both in the batch and in the table.
    """
    fact_schema = schemas.FACT_INVOICE_LINES

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = batch_days(batch.select(day_of_text("invoice_ts").alias("day")).filter("day IS NOT NULL"), "day")
        typed, quarantine = typed_invoice_lines(batch.repartition("line_id"))
        overwrite_partitions(quarantine.withColumn("batch_id", F.lit(batch_id)), quarantine_path, "batch_id")
        append_unseen(typed, fact_path, "line_id", "invoice_date", fact_schema, days)

    return _start(line_stream(spark, source_path, max_files_per_trigger), handle,
                  checkpoint_path, available_now, "invoice_ingest")


def start_sales_by_plant_day(spark: SparkSession, source_path: str, store_path: str,
                             result_path: str, checkpoint_path: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Keep kg, amount and line counts per plant and day current as lines arrive.

    Each batch records its new line ids (see ``record_new_keys``), writes the
    totals of just those lines as its own delta partition, and replaces the
    result rows of the days it touched with the sum of all deltas of those
    days. Every step overwrites what the batch itself wrote, so a replayed
    batch counts nothing twice, and late lines simply update their day. Only
    the key column of earlier batches and the small deltas are read back.
    """
    delta_path = f"{store_path.rstrip('/')}-deltas"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.withColumn("day", day_of_text("invoice_ts")).filter(F.col("day").isNotNull())
                .select("line_id", "plant", "weight_kg", "amount", "day").distinct().persist())
        new, days = record_new_keys(rows, store_path, "line_id", "day", LINE_STORE, batch_id)
        if days:
            delta = new.groupBy("plant", "day").agg(
                F.count("line_id").alias("lines"), F.sum("weight_kg").alias("kg"),
                F.sum("amount").alias("amount")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            overwrite_partitions(delta.select(*PLANT_DAY_DELTA.fieldNames()), delta_path, "day", "batch_id")
            deltas = read_or_empty(spark, delta_path, PLANT_DAY_DELTA).filter(F.col("day").isin(days))
            totals = deltas.groupBy("plant", "day").agg(
                F.sum("lines").cast("bigint").alias("lines"),
                F.sum("kg").cast("decimal(28,3)").alias("kg"),
                F.sum("amount").cast("decimal(28,2)").alias("amount"))
            overwrite_partitions(totals.select(*PLANT_DAY.fieldNames()), result_path, "day")
            new.unpersist()
        rows.unpersist()

    return _start(line_stream(spark, source_path, max_files_per_trigger), handle,
                  checkpoint_path, available_now, "sales_by_plant_day")


def read_plant_day_totals(spark: SparkSession, result_path: str) -> DataFrame:
    return (read_or_empty(spark, result_path, PLANT_DAY)
            .select("plant", "day", "lines", "kg", "amount"))
