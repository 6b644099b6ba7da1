"""A day-partitioned store of keys already written, for de-duplicating
streams without unbounded in-memory state.

A re-sent copy of a row carries the same day as the original, so only the
store partitions of the batch's days have to be read to recognise it; the
store grows with the data on shared storage rather than in state memory.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` with ``schema``, or an empty frame if nothing has
    been written there yet (a stream's first batch)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def batch_days(rows: DataFrame, day_column: str) -> list:
    """The distinct days of one micro-batch: a handful of values, used to
    prune the store to the partitions the batch can collide with."""
    return [r[0] for r in rows.select(day_column).distinct().collect()]


def append_unseen(rows: DataFrame, store_path: str, key: str, day_column: str,
                  schema: T.StructType, days: list | None = None) -> list:
    """Append the rows whose key is not yet in the store; return the batch's days.

    Rows must already be one per key. A caller that knows the days can give them, which
    saves computing the rows just for that. Replaying a batch finds all its keys
    stored and appends nothing. Rows are gathered by day first, so a batch adds few
    files to each day.
    """
    spark = rows.sparkSession
    if days is None:
        days = batch_days(rows, day_column)
    if not days:
        return days
    seen = (read_or_empty(spark, store_path, schema)
            .filter(F.col(day_column).isin(days)).select(key))
    (rows.join(seen, key, "left_anti").select(*schema.fieldNames()).hint("rebalance", day_column)
     .write.mode("append").partitionBy(day_column).parquet(store_path))
    return days


def overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Replace the partitions (of ``columns``) present in ``rows``."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))


def record_new_keys(rows: DataFrame, store_path: str, key: str, day_column: str,
                    schema: T.StructType, batch_id: int) -> tuple[DataFrame, list]:
    """Store this batch's keys not seen in earlier batches; return them and the batch's days.

    The store is partitioned by day and batch. Keys are compared only with the
    store partitions of the batch's days written by *other* batches, and the
    batch's own partitions are overwritten, so replaying a batch finds the same
    new keys and rewrites the same files: the step is idempotent.
    """
    spark = rows.sparkSession
    days = batch_days(rows, day_column)
    if not days:
        return rows.limit(0), days
    seen = (read_or_empty(spark, store_path, schema)
            .filter(F.col(day_column).isin(days) & (F.col("batch_id") != F.lit(batch_id)))
            .select(key))
    new = (rows.join(seen, key, "left_anti")
           .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
           .select(*schema.fieldNames()).persist())
    overwrite_partitions(new, store_path, day_column, "batch_id")
    return new, days
