"""Streams of clock punches: draining the inbox into the timesheet history,
and one final timesheet row per employee-day once the day has closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weighbridge import schemas
from weighbridge.functions.durations import hms_text, wrapped_seconds
from weighbridge.operators.punches import SLOTS, punch_date, typed_punches
from weighbridge.plans.attendance import TIMESHEET_COLUMNS, daily_timesheet
from weighbridge.streaming.keyed_store import overwrite_partitions


DAYS_AHEAD = 2


def punch_stream(spark: SparkSession, source_path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PUNCHES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def start_punch_drain(spark: SparkSession, source_path: str, history_path: str,
                      checkpoint_path: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Consume each punch once and append each batch's timesheet to the history.

    The batch's rows are tagged with its id and replace that id's partition,
    so a replayed batch rewrites its own rows instead of adding copies. A day
    split over two batches gives two partial rows. Input files are never
    deleted; the checkpoint records what has been consumed.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        sheet = daily_timesheet(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        overwrite_partitions(sheet, history_path, "batch_id")
        batch.unpersist()

    writer = (punch_stream(spark, source_path, max_files_per_trigger).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint_path)
              .queryName("punch_drain"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.parquet(history_path).select("batch_id", *TIMESHEET_COLUMNS)


def wall_clock_instant(ts_ntz: F.Column) -> F.Column:
    """A naive wall-clock timestamp as the instant with the same UTC reading,
    so day windows fall on wall-clock midnights whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts_ntz))


def dated_ahead(days: int = DAYS_AHEAD) -> F.Column:
    """Whether a punch read from a file is dated more than ``days`` after the file was written."""
    written = F.to_date("_metadata.file_modification_time")
    return F.coalesce(punch_date(F.col("date_text")) > F.date_add(written, days), F.lit(False))


def punches_dated_ahead(spark: SparkSession, source_path: str, days: int = DAYS_AHEAD) -> DataFrame:
    """The raw punches that the closed-day timesheet leaves out for their date, to be corrected and sent again."""
    return spark.read.schema(schemas.PUNCHES).parquet(source_path).filter(dated_ahead(days))


def start_dated_ahead_quarantine(spark: SparkSession, source_path: str, quarantine_path: str, checkpoint_path: str,
                                 days: int = DAYS_AHEAD, available_now: bool = True) -> StreamingQuery:
    """Keep the punches that the closed-day timesheet leaves out for their date, each once, in a table of their own.

    So they can still be corrected when their source files are gone.
    """
    writer = (punch_stream(spark, source_path).filter(dated_ahead(days)).writeStream.outputMode("append")
              .format("parquet").option("checkpointLocation", checkpoint_path).queryName("punches_dated_ahead"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(quarantine_path)


def closed_day_timesheet(punches: DataFrame, watermark: str = "1 day") -> DataFrame:
    """Streaming timesheet: one row per employee and date with punches, emitted
    once the watermark passes the end of that day.

    Punches arriving after their day has closed are dropped. State holds one
    row per employee and open day.
    """
    valid = typed_punches(punches)[0].withColumn("event_at", wall_clock_instant(F.col("punch_at")))
    aggs = []
    for slot in SLOTS:
        order = F.when(F.col("slot") == slot, F.col("seq"))
        aggs += [F.max_by("time_text", order).alias(slot),
                 F.max_by("punch_at", order).alias(f"{slot}_at")]
    aggs.append(F.max_by("recorded_at", "seq").alias("recorded_at"))
    days = (valid.withWatermark("event_at", watermark)
            .groupBy("employee", "work_date", F.window("event_at", "1 day").alias("day_window"))
            .agg(*aggs))
    market = F.coalesce(wrapped_seconds(F.col("market_in_at"), F.col("market_out_at")), F.lit(0))
    depot = F.coalesce(wrapped_seconds(F.col("depot_in_at"), F.col("depot_out_at")), F.lit(0))
    return days.select("employee", "work_date", "market_in", "market_out",
                       hms_text(market).alias("market_duration"), "depot_in", "depot_out",
                       hms_text(depot).alias("depot_duration"), "recorded_at")


def start_closed_day_timesheet(spark: SparkSession, source_path: str, output_path: str,
                               checkpoint_path: str, watermark: str = "1 day",
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True, days_ahead: int = DAYS_AHEAD) -> StreamingQuery:
    """Append each closed employee-day's final row to a Parquet table.

    A mistyped future date would close every open day, so punches dated more than
    ``days_ahead`` days after their file was written are left out; run
    :func:`start_dated_ahead_quarantine` beside this stream to keep them.
    """
    punches = punch_stream(spark, source_path, max_files_per_trigger).filter(~dated_ahead(days_ahead))
    stream = closed_day_timesheet(punches, watermark)
    writer = (stream.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint_path).queryName("closed_day_timesheet"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_path)
