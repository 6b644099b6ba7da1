"""Stream of wastage records: wasted kg per material and day, kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from weighbridge import schemas
from weighbridge.streaming.keyed_store import overwrite_partitions, read_or_empty, record_new_keys

RECORD_STORE = T.StructType([
    T.StructField("waste_id", T.LongType()), T.StructField("material_id", T.StringType()),
    T.StructField("wastage_kg", schemas.KG), T.StructField("day", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])
MATERIAL_DAY_DELTA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("material_id", T.StringType()),
    T.StructField("kg", T.DecimalType(28, 3)), T.StructField("batch_id", T.LongType()),
])
MATERIAL_DAY = T.StructType([
    T.StructField("material_id", T.StringType()), T.StructField("kg", T.DecimalType(28, 3)),
    T.StructField("day", T.DateType()),
])


def start_wastage_daily(spark: SparkSession, source_path: str, store_path: str,
                        result_path: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Wasted kg per material and day, each record counted once however often
    it arrives and however late; no record is dropped for lateness.

    Batches record their new record ids, write the totals of just those
    records as their own delta partition, and replace the result rows of the
    days they touched with the sum of all deltas of those days; every step is
    idempotent per batch.
    """
    delta_path = f"{store_path.rstrip('/')}-deltas"
    reader = spark.readStream.schema(schemas.WASTAGE_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.withColumn("day", F.to_date("waste_ts"))
                .select("waste_id", "material_id", "wastage_kg", "day").distinct().persist())
        new, days = record_new_keys(rows, store_path, "waste_id", "day", RECORD_STORE, batch_id)
        if days:
            delta = (new.groupBy("day", "material_id").agg(F.sum("wastage_kg").alias("kg"))
                     .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
            overwrite_partitions(delta.select(*MATERIAL_DAY_DELTA.fieldNames()), delta_path, "day", "batch_id")
            deltas = (read_or_empty(spark, delta_path, MATERIAL_DAY_DELTA)
                      .filter(F.col("day").isin(days)))
            totals = deltas.groupBy("day", "material_id").agg(
                F.sum("kg").cast("decimal(28,3)").alias("kg"))
            overwrite_partitions(totals.select(*MATERIAL_DAY.fieldNames()), result_path, "day")
            new.unpersist()
        rows.unpersist()

    writer = (reader.parquet(source_path).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint_path).queryName("wastage_daily"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_material_day_totals(spark: SparkSession, result_path: str) -> DataFrame:
    return read_or_empty(spark, result_path, MATERIAL_DAY).select("day", "material_id", "kg")
