"""The four sales KPIs: distinct customers, distinct orders, kg and amount."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.text import blank_to_null


def kpi_columns(customer: str = "customer_id", order: str = "order_no",
                kg: str = "weight_kg", amount: str = "amount") -> list[Column]:
    """Aggregate columns of the four KPIs.

    Blank IDs are not customers or orders. Counts are exact distinct counts:
    they cannot be rolled up from finer levels, so every level is aggregated
    from the lines.
    """
    return [
        F.count_distinct(blank_to_null(customer)).alias("customers"),
        F.count_distinct(blank_to_null(order)).alias("orders"),
        F.sum(kg).alias("kg"),
        F.sum(amount).alias("amount"),
    ]


def four_kpis(lines: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """The four KPIs per key; NULL keys form their own group."""
    return lines.groupBy(*keys).agg(*kpi_columns())
