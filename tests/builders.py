"""Small, made-up input tables for hand-worked cases, with the library's schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from weighbridge import schemas

LOADED = dt.datetime(2026, 3, 21, 6, 0, 0)


def invoice_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Invoice lines from partial dicts; unspecified columns get plain defaults."""
    defaults = {"plant": "P101", "invoice_ts": "2026-03-20 10:00:00", "order_no": "SO1",
                "customer_id": "C1", "material_id": "M1", "material_name": "Item",
                "sub_category": "Veg", "weight_kg": Decimal("1.000"), "amount": Decimal("10.00"),
                "return_kg": Decimal("0.000"), "channel": "Salesman Order", "salesman_id": "S1",
                "salesman_name": "Rep 1", "loaded_at": LOADED}
    full = []
    for i, r in enumerate(rows, start=1):
        row = {**defaults, "line_id": i, **r}
        for k in ("weight_kg", "return_kg"):
            if isinstance(row[k], (int, float, str)):
                row[k] = Decimal(str(row[k])).quantize(Decimal("0.001"))
        if isinstance(row["amount"], (int, float, str)):
            row["amount"] = Decimal(str(row["amount"])).quantize(Decimal("0.01"))
        full.append(tuple(row[f.name] for f in schemas.INVOICE_LINES.fields))
    return spark.createDataFrame(full, schemas.INVOICE_LINES)


def table(spark: SparkSession, schema, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def punches(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Punches as (seq, employee, date_text, time_text, direction, site, recorded_at)."""
    return spark.createDataFrame(rows, schemas.PUNCHES)
