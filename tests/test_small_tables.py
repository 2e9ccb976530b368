"""Every query with a SQL statement, run on a small hand-built shop whose
rows hit the edge cases real extracts rarely combine.  All names, emails and
texts below are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shop_testing import compare, duck_for
from storemart import jobs
from storemart.oracles import REPORT_KEYS, REPORT_SQL
from storemart.sources.schemas import RAW_SCHEMAS, SEED_SCHEMAS

TS = dt.datetime


def _arrow_type(dtype: str):
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
            "boolean": pa.bool_(), "date": pa.date32(), "timestamp_ntz": pa.timestamp("us"),
            "decimal(10,2)": pa.decimal128(10, 2)}[dtype]


def _write(folder: str, name: str, schema, rows) -> None:
    fields = [pa.field(f.name, _arrow_type(f.dataType.simpleString())) for f in schema.fields]
    cols = list(zip(*rows)) if rows else [[] for _ in fields]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(fields, cols)})
    pq.write_table(table, f"{folder}/{name}.parquet")


CATEGORIES = [
    (1, "Home", None, "root", TS(2023, 1, 1)),
    (2, "Kitchen", 1, None, TS(2023, 1, 1)),
    (3, "Knives", 2, "x" * 300, TS(2023, 1, 1)),
    (4, "Lost", 99, None, TS(2023, 1, 1)),
    (5, "Loop A", 6, None, None),
    (6, "Loop B", 5, None, None),
    (7, "Kitchen", 1, None, TS(2023, 1, 1)),
]
SUPPLIERS = [(1, "Acme", "SALES@ACME.TEST", "Chile", True, TS(2023, 1, 1)),
             (2, "B" * 160, None, None, None, TS(2023, 1, 1))]
PRODUCTS = [
    (1, "Pan", 2, 1, D("10.00"), D("4.00"), TS(2023, 1, 1)),
    (2, "Knife", 3, 1, D("9.99"), D("12.00"), TS(2023, 1, 1)),
    (3, "Mystery", 42, 7, D("5.00"), None, TS(2023, 1, 1)),
    (4, "Rootware", 1, 2, D("0.00"), D("1.00"), TS(2023, 1, 1)),
    (5, "Never sold", 4, 1, D("20.00"), D("8.00"), TS(2023, 1, 1)),
    (6, " Looped é ", 5, None, None, D("1.00"), None),
]
CUSTOMERS = [
    (1, "Ann", "Bee", "ann@example.test", "Chile", TS(2023, 1, 1)),
    (2, "Cid", None, " ANN@example.test", "chile ", TS(2023, 1, 1)),
    (3, "Dee", "Eff", None, None, None),
    (4, "Gus", "Hal", "gus@example.test", "Peru", TS(2023, 1, 1)),
    (5, "Ivy", "Jay", "ivy@example.test", "Peru", TS(2023, 1, 1)),
]
ORDERS = [
    (1, 1, "completed", dt.date(2024, 2, 29), dt.date(2024, 3, 2), TS(2024, 2, 29)),
    (2, 1, "completed", dt.date(2024, 2, 29), None, TS(2024, 2, 29)),
    (3, 1, "returned", dt.date(2024, 3, 1), dt.date(2024, 2, 28), TS(2024, 3, 1)),
    (4, 2, "cancelled", dt.date(2023, 3, 1), None, None),
    (5, 4, "completed", dt.date(2024, 12, 30), dt.date(2024, 12, 31), TS(2024, 12, 30)),
    (6, 4, "completed", dt.date(2024, 12, 31), None, TS(2024, 12, 31)),
    (7, 4, "COMPLETED", dt.date(2024, 1, 1), None, TS(2024, 1, 1)),
    (8, 4, "processing", dt.date(2024, 1, 2), None, TS(2024, 1, 2)),
    (9, None, "completed", dt.date(2024, 1, 3), None, TS(2024, 1, 3)),
    (10, 77, None, dt.date(2024, 1, 3), None, TS(2024, 1, 3)),
    (11, 5, "completed", dt.date(2023, 3, 15), None, TS(2023, 3, 15)),
]
ITEMS = [
    (1, 1, 1, 1, D("9.99")),
    (2, 2, 1, 1, D("10.00")),
    (3, 3, 2, 3, D("9.99")),
    (4, 3, 3, 2, D("6.00")),
    (5, 4, 1, 5, D("10.00")),
    (6, 5, 2, 2, D("20.00")),
    (7, 6, 1, -3, D("10.00")),
    (8, 7, 4, 4, D("5.00")),
    (9, 8, 99, 1, D("30.00")),
    (10, 9, 1, None, D("10.00")),
    (11, 9, 6, 2, None),
    (12, 10, 1, 2, D("10.00")),
    (13, 123, 1, 1, D("10.00")),
    (14, None, 2, 1, D("9.99")),
    (15, 11, 2, 2, D("10.00")),
]
PAYMENTS = [
    (1, 1, D("9.99"), "paypal", "failed", TS(2024, 2, 29, 10)),
    (2, 1, D("9.99"), "credit_card", "success", TS(2024, 2, 29, 10, 5)),
    (2, 1, D("9.99"), "credit_card", "success", TS(2024, 2, 29, 10, 5)),
    (3, 2, D("5.00"), "debit_card", "success", TS(2024, 2, 29)),
    (4, 2, D("6.00"), "gift_card", "success", TS(2024, 3, 1)),
    (5, 3, D("50.00"), "CREDIT_CARD", "refunded", TS(2024, 3, 1)),
    (6, 3, D("50.00"), None, "success", TS(2024, 3, 2)),
    (7, 5, None, "bank_transfer", None, None),
    (8, 88, D("1.00"), "cash_on_delivery", "chargeback", TS(2024, 1, 1)),
    (9, 7, D("20.00"), "paypal", "failed", TS(2024, 1, 1, 8)),
    (10, 7, D("20.00"), "paypal", "success", TS(2024, 1, 1, 8)),
]
INVENTORY = [
    (1, 1, "North", 10, 1, 10, TS(2024, 1, 1), TS(2024, 12, 31, 23)),
    (2, 1, "north ", 5, 6, 10, None, TS(2024, 12, 31)),
    (3, 2, "North", 9, 0, 10, None, None),
    (4, 5, "South", 3, None, 2, None, TS(2024, 12, 1)),
    (5, 5, None, None, 2, 10, None, TS(2024, 12, 1)),
    (6, 3, "South", 10, 10, 10, None, TS(2024, 12, 1)),
    (7, 44, "South", 1, 0, 1, None, TS(2024, 12, 1)),
]
REVIEWS = [
    (1, 1, 1, 5, "Great", "x" * 100, True, TS(2024, 3, 1)),
    (2, 1, 1, 4, None, "x" * 101, False, TS(2024, 2, 1)),
    (3, 2, 1, 3, "Ok", "é" * 500, True, TS(2024, 3, 2)),
    (4, 2, 4, None, "No rating", "é" * 501, None, TS(2024, 3, 2)),
    (5, 5, 2, 1, "Never sold", None, True, TS(2024, 3, 2)),
    (6, 3, 1, 0, "Zero", "", False, None),
    (7, 99, 3, 6, "t" * 250, "  padded  ", True, TS(2024, 5, 5)),
]
EVENTS = [
    (1, 1, "placed", '{"channel": "web"}', TS(2024, 2, 29, 9)),
    (2, 1, "confirmed", "{}", TS(2024, 2, 29, 9, 0, 0, 500000)),
    (3, 1, "shipped", None, TS(2024, 2, 29, 9, 0, 0, 500000)),
    (4, 1, "delivered", None, TS(2024, 3, 2)),
    (5, 1, "shipped", None, TS(2024, 3, 3)),
    (6, 2, "placed", None, None),
    (7, 2, "Placed", None, TS(2024, 2, 29)),
    (8, 3, "refunded", '{"reason": "broken"}', TS(2024, 3, 5)),
    (8, 3, "refunded", '{"reason": "broken"}', TS(2024, 3, 5)),
    (9, 555, "placed", "{broken", TS(2024, 1, 1)),
    (10, None, None, None, TS(2024, 1, 1)),
    (11, 4, "cancelled", None, TS(2023, 3, 2)),
    (12, 5, "placed", None, TS(2024, 12, 30)),
    (13, 5, "delivered", None, TS(2024, 12, 31, 23, 59)),
    (14, 8, "processing", None, TS(2024, 1, 2)),
]
METHODS = [("credit_card", "Credit Card", True), ("debit_card", "Debit Card", True),
           ("paypal", "PayPal", True), ("bank_transfer", "Bank Transfer", True),
           ("cash_on_delivery", "Cash on Delivery", False)]
STATUSES = [("processing", "Processing", True, False), ("completed", "Completed", False, True),
            ("returned", "Returned", False, True), ("cancelled", "Cancelled", False, True)]


def write_small_shop() -> str:
    """Store the shop's tables in a new folder."""
    folder = tempfile.mkdtemp(prefix="small-shop-")
    for name, rows in (("categories", CATEGORIES), ("suppliers", SUPPLIERS),
                       ("products", PRODUCTS), ("customers", CUSTOMERS),
                       ("shop_orders", ORDERS), ("order_items", ITEMS),
                       ("payments", PAYMENTS), ("inventory", INVENTORY),
                       ("reviews", REVIEWS), ("order_events", EVENTS)):
        _write(folder, name, RAW_SCHEMAS[name], rows)
    _write(folder, "payment_methods", SEED_SCHEMAS["payment_methods"], METHODS)
    _write(folder, "order_statuses", SEED_SCHEMAS["order_statuses"], STATUSES)
    return folder


@pytest.fixture(scope="module")
def small_duck(spark, small_shop):
    return duck_for(small_shop, spark)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_query_matches_sql_on_small_shop(spark, small_shop, small_duck, name):
    df = getattr(jobs, name)(spark, small_shop)
    compare(df, small_duck, REPORT_SQL[name], REPORT_KEYS[name])


def test_small_shop_spot_values(spark, small_shop):
    orders = {r.order_id: r for r in jobs.fct_orders(spark, small_shop).collect()}
    assert 1 not in orders and orders[2].order_total == D("10.00")
    assert (orders[2].payment_method, orders[2].payment_method_label) == ("gift_card", None)
    assert orders[2].amount_paid == D("11.00") and orders[2].amount_outstanding == D("-1.00")
    assert orders[3].category_count == 1 and orders[3].margin_pct is not None
    customers = {r.customer_id: r for r in jobs.dim_customers(spark, small_shop).collect()}
    assert customers[2].full_name is None and customers[3].customer_segment == "prospect"
    ancestry = {r.category_id: r for r in jobs.category_ancestry(spark, small_shop).collect()}
    assert ancestry[3].path == "Home > Kitchen > Knives" and ancestry[3].depth == 2
    assert ancestry[4].broken and ancestry[4].root_category_id == 4
    assert ancestry[5].root_category_id is None and ancestry[6].broken
    daily = jobs.fct_daily_sales(spark, small_shop).collect()
    assert len(daily) == 365 and daily[-1].sale_date == dt.date(2024, 12, 30)
