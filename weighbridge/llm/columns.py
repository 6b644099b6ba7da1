"""Columns that travel with a document while an operator adds its own."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READ = ("doc_id", "text", "source")


def set_apart(docs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with neutral names for the columns that no operator reads, and a function
    that brings back exactly the columns of ``docs``. So their names clash with nothing."""
    names = {c: c if c in READ else f"_column{i}" for i, c in enumerate(docs.columns)}

    def back(rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(new).alias(old) for old, new in names.items()])

    return docs.select(*[F.col(f"`{old}`").alias(new) for old, new in names.items()]), back
