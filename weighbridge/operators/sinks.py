"""Table sinks: whole-table replacement, exports, and histories that grow run by run."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.session import shared_root

VERSIONS = "turn bigint, folder string"


def computed(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared working folder, so that
    writing them and returning them does not run the report twice."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def _current_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    try:
        log = spark.read.schema(VERSIONS).parquet(f"{path}/versions")
        return log.agg(F.max(F.struct("turn", "folder"))).first()[0]
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the table's whole contents in one step.

    The rows go to a new folder under ``path``. Only when all of them are there does
    one line in the table's list of versions, a single file, turn readers to
    them; a write that fails anywhere before leaves the old rows in use. Read the
    table with :func:`read_replaced`. Folders of earlier versions stay for readers
    that are still busy with them, until someone clears them away.
    """
    spark = df.sparkSession
    folder = f"rows-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    last = _current_version(spark, path)
    turn = spark.range(1).select(F.lit(last[0] + 1 if last else 1).cast("bigint").alias("turn"),
                                 F.lit(folder).alias("folder"))
    turn.coalesce(1).write.mode("append").parquet(f"{path}/versions")


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the last complete :func:`replace_table`."""
    version = _current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table has been written to {path}")
    return spark.read.parquet(f"{path}/{version[1]}")


def replace_export(df: DataFrame, path: str, fmt: str, **options: str) -> None:
    """Replace the files of an export that other programs read in place.

    The rows are computed and checkpointed before the old files are touched, so a
    job that fails to compute them leaves the old export.
    """
    computed(df).write.mode("overwrite").format(fmt).options(**options).save(path)


def append_history(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows after the existing history without deduplication.

    Files become visible only when the job commits, so a failed append leaves
    the history as it was.
    """
    df.write.mode("append").format(fmt).save(path)


def append_run(df: DataFrame, path: str, run: str) -> None:
    """Append one run's rows to a history that keeps every run apart.

    Rows are stored under ``run``; a run that is repeated replaces its own rows
    and no others.
    """
    (df.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").parquet(path))
