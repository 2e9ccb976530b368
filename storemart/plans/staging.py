"""Staging models: one per raw table, renamed to business names.

Every staging model keeps each source row (payments and order events keep
one row per id, since their repeated ids are exact copies of a row), renames
``id`` to the entity key and derives a few columns.  Text is passed through
exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.macros import days_between, money
from storemart.operators.joins import distinct_by_key


def stg_categories(categories: DataFrame) -> DataFrame:
    return categories.select(
        F.col("id").alias("category_id"),
        F.col("name").alias("category_name"),
        "parent_category_id",
        F.col("description").alias("category_description"),
        "created_at",
    )


def stg_suppliers(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        F.col("id").alias("supplier_id"),
        F.col("name").alias("supplier_name"),
        "contact_email", "country", "is_active", "created_at",
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Products with ``margin`` = price minus cost (NULL when either is)."""
    return products.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        "category_id", "supplier_id", "price", "cost",
        money(F.col("price") - F.col("cost")).alias("margin"),
        "created_at",
    )


def stg_customers(customers: DataFrame) -> DataFrame:
    """Customers with ``full_name``: both parts joined by one space, NULL if
    either part is NULL."""
    return customers.select(
        F.col("id").alias("customer_id"),
        "first_name", "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email", "country", "created_at",
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with ``days_to_ship`` (negative when shipped before ordered)."""
    return orders.select(
        F.col("id").alias("order_id"),
        "customer_id",
        F.col("status").alias("order_status"),
        "order_date", "shipping_date",
        days_between("order_date", "shipping_date").alias("days_to_ship"),
        "created_at",
    )


def stg_order_items(order_items: DataFrame) -> DataFrame:
    """Order lines with ``line_total`` = quantity times unit price, exactly."""
    return order_items.select(
        F.col("id").alias("order_item_id"),
        "order_id", "product_id", "quantity", "unit_price",
        money(F.col("quantity") * F.col("unit_price")).alias("line_total"),
    )


def stg_payments(payments: DataFrame, columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """Payment attempts, one row per payment id, with the named ``columns`` beside it.

    Only the named columns are read and shuffled to remove repeated rows.
    """
    staged = payments.select(
        F.col("id").alias("payment_id"),
        "order_id", "amount",
        F.col("method").alias("payment_method"),
        F.col("status").alias("payment_status"),
        "created_at",
    )
    return distinct_by_key(staged, "payment_id", columns)


def stg_inventory(inventory: DataFrame) -> DataFrame:
    """Stock rows with ``quantity_available`` (on hand minus reserved) and
    ``is_below_reorder_point`` (on hand at or below the reorder point)."""
    return inventory.select(
        F.col("id").alias("inventory_id"),
        "product_id", "warehouse_location", "quantity_on_hand", "quantity_reserved",
        (F.col("quantity_on_hand") - F.col("quantity_reserved")).alias("quantity_available"),
        "reorder_point",
        (F.col("quantity_on_hand") <= F.col("reorder_point")).alias("is_below_reorder_point"),
        "last_restocked_at", "updated_at",
    )


def stg_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        F.col("id").alias("review_id"),
        "product_id", "customer_id", "rating",
        F.col("title").alias("review_title"),
        F.col("body").alias("review_body"),
        "is_verified_purchase",
        F.col("created_at").alias("reviewed_at"),
    )


def stg_order_events(order_events: DataFrame, columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """Order lifecycle events, one row per event id, with the named ``columns``
    beside it; payloads stay as text."""
    staged = order_events.select(
        F.col("id").alias("event_id"),
        "order_id", "event_type", "event_data",
        F.col("created_at").alias("event_timestamp"),
    )
    return distinct_by_key(staged, "event_id", columns)


STAGING_MODELS = {
    "stg_categories": ("categories", stg_categories),
    "stg_suppliers": ("suppliers", stg_suppliers),
    "stg_products": ("products", stg_products),
    "stg_customers": ("customers", stg_customers),
    "stg_orders": ("shop_orders", stg_orders),
    "stg_order_items": ("order_items", stg_order_items),
    "stg_payments": ("payments", stg_payments),
    "stg_inventory": ("inventory", stg_inventory),
    "stg_reviews": ("reviews", stg_reviews),
    "stg_order_events": ("order_events", stg_order_events),
}
