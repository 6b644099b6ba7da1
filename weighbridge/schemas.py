"""Explicit schemas of the raw inputs and of the typed tables the library writes.

Readers of text formats use these so that no type is ever inferred: IDs stay
text with their leading zeros, weights are decimal(18,3) and money decimal(18,2).
"""

from pyspark.sql import types as T

KG = T.DecimalType(18, 3)
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S = T.StringType()

INVOICE_LINES = _schema(
    ("line_id", T.LongType()), ("plant", S), ("invoice_ts", S), ("order_no", S),
    ("customer_id", S), ("material_id", S), ("material_name", S), ("sub_category", S),
    ("weight_kg", KG), ("amount", MONEY), ("return_kg", KG), ("channel", S),
    ("salesman_id", S), ("salesman_name", S), ("loaded_at", T.TimestampNTZType()),
)

ORDER_LINES_RAW = _schema(
    ("order_item_id", T.LongType()), ("plant", S), ("order_number", S), ("order_date", S),
    ("delivery_date", S), ("customer_id", S), ("customer_name", S), ("material_code", S),
    ("material_name", S), ("category", S), ("sub_category", S), ("invoice_number", S),
    ("partial_invoice_remark", S), ("uom", S), ("customer_mobile", S), ("customer_pincode", S),
    ("customer_region", S), ("customer_zone", S), ("customer_latitude", T.DoubleType()),
    ("customer_longitude", T.DoubleType()), ("so_source", S), ("salesman_name", S),
    ("salesman_id", S), ("order_status", S), ("moq", KG), ("order_set", KG),
    ("total_order_quantity", KG), ("invoice_quantity", KG), ("item_price", MONEY),
    ("total_order_amount", MONEY), ("discount_amount", MONEY), ("invoice_amount", MONEY),
)

WASTAGE_RECORDS = _schema(
    ("waste_id", T.LongType()), ("plant", S), ("waste_ts", T.TimestampNTZType()),
    ("material_id", S), ("wastage_kg", KG), ("reason", S), ("recorded_by", S),
    ("recorded_at", T.TimestampNTZType()),
)

PUNCHES = _schema(
    ("seq", T.LongType()), ("employee", S), ("date_text", S), ("time_text", S),
    ("direction", S), ("site", S), ("recorded_at", S),
)

MATERIAL_MASTER = _schema(
    ("material_id", S), ("material_name", S), ("category", S), ("sub_category", S),
    ("uom", S), ("unit_weight_kg", KG), ("grade", S), ("status", S), ("brand", S),
    ("created_at", T.TimestampNTZType()), ("updated_at", T.TimestampNTZType()),
)

CATEGORY_MAP = _schema(("material_id", S), ("material_name", S), ("sub_category", S))
DEFECT_BRIDGE = _schema(("defect_id", S), ("base_id", S), ("base_name", S))
PURCHASE_PRICES = _schema(("base_id", S), ("price_text", S))
SALESMAN_MANAGERS = _schema(("salesman_id", S), ("manager", S))
LEDGER_ROSTERS = _schema(("section", S), ("pos", T.IntegerType()), ("item", S))
PRICE_HISTORY = _schema(
    ("plant", S), ("material_id", S), ("price_date", T.DateType()), ("price", MONEY),
)

# Typed fact table of invoiced lines, one row per line_id, partitioned by day.
FACT_INVOICE_LINES = _schema(
    ("line_id", T.LongType()), ("plant", S), ("invoice_date", T.DateType()),
    ("invoice_time", S), ("order_no", S), ("customer_id", S), ("material_id", S),
    ("material_name", S), ("sub_category", S), ("weight_kg", KG), ("amount", MONEY),
    ("return_kg", KG), ("channel", S), ("salesman_id", S), ("salesman_name", S),
    ("loaded_at", T.TimestampNTZType()),
)

TABLES = {
    "invoice_lines": INVOICE_LINES,
    "order_lines_raw": ORDER_LINES_RAW,
    "wastage_records": WASTAGE_RECORDS,
    "punches": PUNCHES,
    "material_master": MATERIAL_MASTER,
    "category_map": CATEGORY_MAP,
    "defect_bridge": DEFECT_BRIDGE,
    "purchase_prices": PURCHASE_PRICES,
    "salesman_managers": SALESMAN_MANAGERS,
    "ledger_rosters": LEDGER_ROSTERS,
    "price_history": PRICE_HISTORY,
}
