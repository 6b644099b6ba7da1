"""Parquet tables of a data folder, read lazily with their declared schema."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weighbridge import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of ``data_dir``.

    Known tables are read with their declared schema, so a file with other types
    fails loudly; a column that a file lacks reads as NULL. Filters and column
    selections applied later reach the Parquet scan.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def table_reader(spark: SparkSession, data_dir: str) -> Callable[[str], DataFrame]:
    """A function reading tables of ``data_dir`` by name."""
    return functools.partial(read_table, spark, data_dir)
