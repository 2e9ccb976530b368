"""The data-quality reports stated in DuckDB SQL over the raw tables."""

from __future__ import annotations


_IDS = ("categories", "suppliers", "products", "customers", "shop_orders", "order_items",
        "payments", "inventory", "reviews", "order_events")


def _unique(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST({column} AS VARCHAR) AS value, count(*) AS occurrences FROM {table} "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1")


DQ_UNIQUE_SQL = "\nUNION ALL\n".join(
    [_unique(t, "id") for t in _IDS] + [_unique("customers", "email"),
                                         _unique("categories", "name")])

_NOT_NULL = {
    "categories": ("id", "name"), "suppliers": ("id",),
    "products": ("id", "category_id", "supplier_id", "price"), "customers": ("id", "email"),
    "shop_orders": ("id", "customer_id", "status"),
    "order_items": ("id", "order_id", "product_id", "quantity"),
    "payments": ("id", "order_id", "method", "status"), "inventory": ("id", "product_id"),
    "reviews": ("id", "rating"), "order_events": ("id", "order_id", "event_type"),
}

DQ_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, id AS row_id "
    f"FROM {t} WHERE {c} IS NULL"
    for t, cols in _NOT_NULL.items() for c in cols)

_VALUES = (
    ("shop_orders", "status", "'completed','processing','returned','cancelled'", False),
    ("payments", "method",
     "'credit_card','debit_card','paypal','bank_transfer','cash_on_delivery'", True),
    ("payments", "status", "'success','pending','failed','refunded'", True),
    ("order_events", "event_type", "'placed','confirmed','processing','shipped',"
     "'out_for_delivery','delivered','cancelled','refunded'", True),
)

DQ_ACCEPTED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS occurrences "
    f"FROM {'(SELECT DISTINCT * FROM ' + t + ')' if dedupe else t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({v}) GROUP BY {c}"
    for t, c, v, dedupe in _VALUES)

_REFS = (("products", "category_id", "categories"), ("products", "supplier_id", "suppliers"),
         ("shop_orders", "customer_id", "customers"), ("order_items", "order_id", "shop_orders"),
         ("order_items", "product_id", "products"), ("payments", "order_id", "shop_orders"),
         ("inventory", "product_id", "products"), ("order_events", "order_id", "shop_orders"))


def _missing(child: str, col: str, parent: str, dedupe: bool) -> str:
    src = f"(SELECT DISTINCT * FROM {child})" if dedupe else child
    return (f"SELECT '{child}' AS child_table, '{col}' AS child_column, {col} AS missing_key, "
            f"count(*) AS occurrences FROM {src} c WHERE {col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.id = c.{col}) GROUP BY {col}")


DQ_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(
    _missing(c, col, p, c in ("payments", "order_events")) for c, col, p in _REFS)

DQ_ACCEPTED_RANGE_SQL = """
SELECT 'products' AS table_name, 'price' AS column_name, id AS row_id,
       CAST(price AS DECIMAL(18,2)) AS value FROM products WHERE price <= 0
UNION ALL
SELECT 'order_items', 'quantity', id, CAST(quantity AS DECIMAL(18,2)) FROM order_items
WHERE quantity < 1
UNION ALL
SELECT 'reviews', 'rating', id, CAST(rating AS DECIMAL(18,2)) FROM reviews
WHERE rating < 1 OR rating > 5"""

DQ_COMPLETED_WITHOUT_PAYMENT_SQL = """
SELECT id AS order_id, status AS order_status, CAST(NULL AS VARCHAR) AS payment_status
FROM shop_orders o WHERE status = 'completed'
AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.id AND p.status = 'success')"""

DQ_NEGATIVE_TOTALS_SQL = "SELECT order_id, order_total FROM fct_orders WHERE order_total < 0"

_FRESH = (("categories", "created_at"), ("suppliers", "created_at"), ("products", "created_at"),
          ("customers", "created_at"), ("shop_orders", "created_at"), ("payments", "created_at"),
          ("inventory", "updated_at"), ("reviews", "created_at"),
          ("order_events", "created_at"))

DQ_FRESHNESS_SQL = "SELECT *, CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' " \
    "WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status FROM (\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{f}' AS loaded_at_field, max({f}) AS latest_loaded_at, "
        f"date_diff('microsecond', max({f}), TIMESTAMP '2025-01-01 00:00:00') / 3600000000.0 "
        f"AS age_hours FROM {t}" for t, f in _FRESH) + ")"

_LENGTHS = (("categories", "name", 100), ("suppliers", "name", 150),
            ("suppliers", "contact_email", 150), ("suppliers", "country", 60),
            ("products", "name", 100), ("customers", "first_name", 50),
            ("customers", "last_name", 50), ("customers", "email", 100),
            ("customers", "country", 60), ("shop_orders", "status", 20),
            ("payments", "method", 20), ("payments", "status", 20),
            ("inventory", "warehouse_location", 50), ("reviews", "title", 200),
            ("order_events", "event_type", 30))


def _row(table, column, kind, expr):
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"'{kind}' AS constraint_type, CAST(({expr}) AS BIGINT) AS violations")


DQ_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    [_row(t, "id", "primary_key",
          f"SELECT count(*) FROM {t} x WHERE x.id IS NULL OR "
          f"(SELECT count(*) FROM {t} y WHERE y.id = x.id) > 1") for t in _IDS]
    + [_row(c, col, "foreign_key",
            f"SELECT count(*) FROM {c} x WHERE x.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {p} y WHERE y.id = x.{col})")
       for c, col, p in _REFS + (("categories", "parent_category_id", "categories"),)]
    + [_row("categories", "name", "not_null", "SELECT count(*) FROM categories WHERE name IS NULL"),
       _row("suppliers", "name", "not_null", "SELECT count(*) FROM suppliers WHERE name IS NULL"),
       _row("customers", "email", "unique",
            "SELECT count(*) FROM customers x WHERE x.email IS NOT NULL AND "
            "(SELECT count(*) FROM customers y WHERE y.email = x.email) > 1"),
       _row("reviews", "rating", "check",
            "SELECT count(*) FROM reviews WHERE rating < 1 OR rating > 5")]
    + [_row(t, c, "length", f"SELECT count(*) FROM {t} WHERE length({c}) > {n}")
       for t, c, n in _LENGTHS])

CHECKS_SQL = {
    "dq_unique": DQ_UNIQUE_SQL,
    "dq_not_null": DQ_NOT_NULL_SQL,
    "dq_accepted_values": DQ_ACCEPTED_VALUES_SQL,
    "dq_relationships": DQ_RELATIONSHIPS_SQL,
    "dq_accepted_range": DQ_ACCEPTED_RANGE_SQL,
    "dq_completed_without_payment": DQ_COMPLETED_WITHOUT_PAYMENT_SQL,
    "dq_negative_totals": DQ_NEGATIVE_TOTALS_SQL,
    "dq_freshness": DQ_FRESHNESS_SQL,
    "dq_constraints": DQ_CONSTRAINTS_SQL,
}

CHECKS_KEYS = {
    "dq_unique": ["table_name", "column_name", "value"],
    "dq_not_null": ["table_name", "column_name", "row_id"],
    "dq_accepted_values": ["table_name", "column_name", "value"],
    "dq_relationships": ["child_table", "child_column", "missing_key"],
    "dq_accepted_range": ["table_name", "column_name", "row_id"],
    "dq_completed_without_payment": ["order_id"],
    "dq_negative_totals": ["order_id"],
    "dq_freshness": ["table_name"],
    "dq_constraints": ["table_name", "column_name", "constraint_type"],
}
