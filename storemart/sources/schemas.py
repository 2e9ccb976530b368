"""Declared schemas of the raw shop tables and the two lookups.

Keys are bigint, money is decimal(10,2), counts are int, dates are dates and
audit times are timestamps without time zone.  Reading with these schemas
keeps types stable whatever the file writer chose, and lets Spark prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
AMOUNT = DecimalType(18, 2)   # derived money: line totals and sums
TS = TimestampNTZType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "categories": _struct(
        ("id", LongType()), ("name", StringType()), ("parent_category_id", LongType()),
        ("description", StringType()), ("created_at", TS)),
    "suppliers": _struct(
        ("id", LongType()), ("name", StringType()), ("contact_email", StringType()),
        ("country", StringType()), ("is_active", BooleanType()), ("created_at", TS)),
    "products": _struct(
        ("id", LongType()), ("name", StringType()), ("category_id", LongType()),
        ("supplier_id", LongType()), ("price", MONEY), ("cost", MONEY), ("created_at", TS)),
    "customers": _struct(
        ("id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
        ("email", StringType()), ("country", StringType()), ("created_at", TS)),
    "shop_orders": _struct(
        ("id", LongType()), ("customer_id", LongType()), ("status", StringType()),
        ("order_date", DateType()), ("shipping_date", DateType()), ("created_at", TS)),
    "order_items": _struct(
        ("id", LongType()), ("order_id", LongType()), ("product_id", LongType()),
        ("quantity", IntegerType()), ("unit_price", MONEY)),
    "payments": _struct(
        ("id", LongType()), ("order_id", LongType()), ("amount", MONEY),
        ("method", StringType()), ("status", StringType()), ("created_at", TS)),
    "inventory": _struct(
        ("id", LongType()), ("product_id", LongType()), ("warehouse_location", StringType()),
        ("quantity_on_hand", IntegerType()), ("quantity_reserved", IntegerType()),
        ("reorder_point", IntegerType()), ("last_restocked_at", TS), ("updated_at", TS)),
    "reviews": _struct(
        ("id", LongType()), ("product_id", LongType()), ("customer_id", LongType()),
        ("rating", IntegerType()), ("title", StringType()), ("body", StringType()),
        ("is_verified_purchase", BooleanType()), ("created_at", TS)),
    "order_events": _struct(
        ("id", LongType()), ("order_id", LongType()), ("event_type", StringType()),
        ("event_data", StringType()), ("created_at", TS)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

SEED_SCHEMAS: dict[str, StructType] = {
    "payment_methods": _struct(
        ("payment_method", StringType()), ("payment_method_label", StringType()),
        ("is_digital", BooleanType())),
    "order_statuses": _struct(
        ("order_status", StringType()), ("status_label", StringType()),
        ("is_active", BooleanType()), ("is_terminal", BooleanType())),
}

# Column defaults the source database declares; a column missing from an
# extract takes these.  Audit timestamps default to the load time.
RAW_DEFAULTS: dict[str, dict[str, object]] = {
    "suppliers": {"is_active": True},
    "inventory": {"quantity_reserved": 0, "reorder_point": 10},
    "reviews": {"is_verified_purchase": False},
}
LOAD_TIME_DEFAULTS: dict[str, tuple[str, ...]] = {
    "categories": ("created_at",),
    "suppliers": ("created_at",),
    "products": ("created_at",),
    "customers": ("created_at",),
    "shop_orders": ("created_at",),
    "payments": ("created_at",),
    "inventory": ("updated_at",),
    "reviews": ("created_at",),
    "order_events": ("created_at",),
}

# Tables whose exact repeats (same id, same row) occur in extracts.
TABLES_WITH_REPEATS: tuple[str, ...] = ("payments", "order_events")
