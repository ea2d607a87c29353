"""Schemas of the store's tables.

``RAW`` is each table as the store delivers it (money as DOUBLE). ``TYPED``
is the stored form the store's own tables keep: money as decimal(18,2),
percent as decimal(5,2), rating as decimal(2,1). Columns are always matched
by name, never by position.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
PERCENT = DecimalType(5, 2)
RATING = DecimalType(2, 1)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW: dict[str, StructType] = {
    "products": _struct(
        ("id", StringType()), ("name", StringType()), ("brand", StringType()),
        ("category", StringType()), ("cost_price", DoubleType()), ("selling_price", DoubleType()),
        ("discount", DoubleType()), ("quantity", IntegerType()), ("rating", DoubleType()),
        ("image", StringType()), ("flash_sale", BooleanType()), ("trending", BooleanType()),
    ),
    "customers": _struct(
        ("customer_id", StringType()), ("name", StringType()), ("email", StringType()),
        ("phone", StringType()), ("city", StringType()), ("segment", StringType()),
        ("joined_date", TimestampType()), ("total_orders", IntegerType()),
        ("total_spent", DoubleType()), ("last_order_ts", TimestampType()),
        ("loyalty_points", IntegerType()),
    ),
    "order_lines": _struct(
        ("order_id", StringType()), ("product_id", StringType()), ("product_name", StringType()),
        ("category", StringType()), ("quantity", IntegerType()), ("unit_price", DoubleType()),
        ("unit_cost", DoubleType()), ("total", DoubleType()), ("profit", DoubleType()),
        ("is_return", BooleanType()), ("manual", BooleanType()), ("ts", TimestampType()),
        ("customer_id", StringType()), ("delivery_date", TimestampType()),
        ("confirmation_no", StringType()), ("payment_method", StringType()),
    ),
    "visits": _struct(
        ("visit_id", LongType()), ("ts", TimestampType()), ("customer_id", StringType()),
        ("device", StringType()),
    ),
    "cart_events": _struct(
        ("event_id", LongType()), ("cart_id", LongType()), ("customer_id", StringType()),
        ("action", StringType()), ("product_id", StringType()), ("quantity", IntegerType()),
        ("ts", TimestampType()), ("payment_method", StringType()), ("eta_minutes", IntegerType()),
    ),
    "return_requests": _struct(
        ("request_id", LongType()), ("order_id", StringType()), ("ts", TimestampType()),
        ("reason", StringType()),
    ),
    "restocks": _struct(
        ("restock_id", LongType()), ("product_id", StringType()), ("ts", TimestampType()),
        ("units", IntegerType()),
    ),
    "product_edits": _struct(
        ("edit_id", LongType()), ("product_id", StringType()), ("ts", TimestampType()),
        ("selling_price", DoubleType()), ("cost_price", DoubleType()), ("discount", DoubleType()),
        ("quantity", IntegerType()), ("flash_sale", BooleanType()),
    ),
    "price_nudges": _struct(
        ("nudge_id", LongType()), ("product_id", StringType()), ("ts", TimestampType()),
        ("pct_change", DoubleType()),
    ),
    "flash_starts": _struct(
        ("start_id", LongType()), ("product_id", StringType()), ("ts", TimestampType()),
        ("duration_ticks", IntegerType()),
    ),
    "messages": _struct(
        ("message_id", LongType()), ("channel", StringType()), ("customer_id", StringType()),
        ("ts", TimestampType()), ("text", StringType()),
    ),
    "image_pools": _struct(("category", StringType()), ("urls", ArrayType(StringType()))),
}

# Columns whose stored type differs from the delivered one.
TYPED_OVERRIDES: dict[str, dict[str, object]] = {
    "products": {"cost_price": MONEY, "selling_price": MONEY, "discount": PERCENT, "rating": RATING},
    "customers": {"total_spent": MONEY},
    "order_lines": {"unit_price": MONEY, "unit_cost": MONEY, "total": MONEY, "profit": MONEY},
    "product_edits": {"selling_price": MONEY, "cost_price": MONEY, "discount": PERCENT},
    "price_nudges": {"pct_change": DecimalType(6, 4)},
}


def typed_schema(table: str) -> StructType:
    """The stored schema of ``table``: the raw one with money as decimals."""
    overrides = TYPED_OVERRIDES.get(table, {})
    return StructType(
        [StructField(f.name, overrides.get(f.name, f.dataType), True) for f in RAW[table].fields]
    )


# The stored order-line table also carries its partition column.
ORDER_LINE_TABLE = StructType(
    typed_schema("order_lines").fields + [StructField("order_date", DateType(), True)]
)

TABLES = tuple(RAW)
