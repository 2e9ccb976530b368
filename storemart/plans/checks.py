"""Data-quality reports over the raw tables, staging models and marts.

The column-level tests of one table are evaluated together in a single
aggregation (``count_if`` per test), and the uniqueness of all whole-number keys in one
grouped aggregation.  Reports list missing references by pre-aggregated anti joins; the suite,
which only counts them, looks them up in the same pass as the column-level tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from storemart.functions.classifiers import LIFECYCLE_EVENT_TYPES
from storemart.functions.macros import hours_between, ntz_literal
from storemart.operators.joins import distinct_by_key
from storemart.operators.keysets import key_set, repeated_keys, with_membership
from storemart.operators.quality import (
    accepted_range_violations,
    range_condition,
    relationship_violations,
    unique_violations,
)
from storemart.plans.intermediate import PAYMENT_SUMMARY_INPUT
from storemart.plans.marts import fct_orders as build_fct_orders
from storemart.session import stash
from storemart.sources.raw import RawTables
from storemart.sources.schemas import RAW_TABLES, TABLES_WITH_REPEATS

# Accepted values of the status-like columns.
ORDER_STATUSES = ("completed", "processing", "returned", "cancelled")
PAYMENT_METHODS = ("credit_card", "debit_card", "paypal", "bank_transfer", "cash_on_delivery")
PAYMENT_STATUSES = ("success", "pending", "failed", "refunded")
EVENT_TYPES = LIFECYCLE_EVENT_TYPES
CUSTOMER_SEGMENTS = ("prospect", "new", "returning", "loyal")
REVENUE_TIERS = ("none", "low", "medium", "high")
STOCK_STATUSES = ("in_stock", "low_stock", "out_of_stock")
RATING_TIERS = ("excellent", "good", "average", "poor", "no_reviews")
SENTIMENTS = ("positive", "neutral", "negative")
NPS_CATEGORIES = ("promoter", "passive", "detractor")

# Foreign keys of the raw tables: (child table, column, parent table).
RAW_REFERENCES = (
    ("products", "category_id", "categories"),
    ("products", "supplier_id", "suppliers"),
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("payments", "order_id", "shop_orders"),
    ("inventory", "product_id", "products"),
    ("order_events", "order_id", "shop_orders"),
)

# Maximum lengths, in characters, that the source schema declares.
DECLARED_LENGTHS = (
    ("categories", "name", 100),
    ("suppliers", "name", 150),
    ("suppliers", "contact_email", 150),
    ("suppliers", "country", 60),
    ("products", "name", 100),
    ("customers", "first_name", 50),
    ("customers", "last_name", 50),
    ("customers", "email", 100),
    ("customers", "country", 60),
    ("shop_orders", "status", 20),
    ("payments", "method", 20),
    ("payments", "status", 20),
    ("inventory", "warehouse_location", 50),
    ("reviews", "title", 200),
    ("order_events", "event_type", 30),
)


def _distinct_rows(raw: RawTables, table: str) -> DataFrame:
    df = raw(table)
    return distinct_by_key(df, "id") if table in TABLES_WITH_REPEATS else df


def _union(frames: list[DataFrame]) -> DataFrame:
    """Union by name, paired up as a balanced tree so that building a report
    of many parts stays cheap for the planner."""
    while len(frames) > 1:
        frames = [frames[i].unionByName(frames[i + 1]) if i + 1 < len(frames) else frames[i]
                  for i in range(0, len(frames), 2)]
    return frames[0]


def _raw_table_at(place: str) -> Column:
    """Name of the raw table at a place, counted from 0."""
    return F.get(F.array(*[F.lit(t) for t in RAW_TABLES]), F.col(place))


def dq_unique(raw: RawTables) -> DataFrame:
    """Values that must be unique but occur in several rows: every raw id,
    customer emails and category names.  Exact repeats count each time."""
    ids = repeated_keys([(raw(t), "id") for t in RAW_TABLES]).select(
        _raw_table_at("place").alias("table_name"), F.lit("id").alias("column_name"),
        F.col("key").cast("string").alias("value"), "occurrences")
    return _union([ids, *[unique_violations(raw(t), c, t) for t, c in (("customers", "email"), ("categories", "name"))]])


# Columns that must not be NULL, by raw table.
NOT_NULL_COLUMNS = {
    "categories": ("id", "name"),
    "suppliers": ("id",),
    "products": ("id", "category_id", "supplier_id", "price"),
    "customers": ("id", "email"),
    "shop_orders": ("id", "customer_id", "status"),
    "order_items": ("id", "order_id", "product_id", "quantity"),
    "payments": ("id", "order_id", "method", "status"),
    "inventory": ("id", "product_id"),
    "reviews": ("id", "rating"),
    "order_events": ("id", "order_id", "event_type"),
}


def dq_not_null(raw: RawTables) -> DataFrame:
    """One row per checked column and row where the column is NULL.

    Each table is scanned once: the names of its NULL columns are exploded
    from one array per row.
    """
    frames = []
    for table, cols in NOT_NULL_COLUMNS.items():
        df = _distinct_rows(raw, table)
        flagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
        frames.append(
            df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))
            .select(F.col("id").alias("row_id"), F.explode(flagged).alias("column_name"))
            .where(F.col("column_name").isNotNull())
            .select(F.lit(table).alias("table_name"), "column_name", "row_id"))
    return _union(frames)


ACCEPTED_VALUES = (
    ("shop_orders", "status", ORDER_STATUSES),
    ("payments", "method", PAYMENT_METHODS),
    ("payments", "status", PAYMENT_STATUSES),
    ("order_events", "event_type", EVENT_TYPES),
)


def dq_accepted_values(raw: RawTables) -> DataFrame:
    """Status, method and event-type values outside their accepted lists,
    with the number of rows holding each (exact repeats once)."""
    frames = []
    for table in dict.fromkeys(t for t, _, _ in ACCEPTED_VALUES):
        checks = [(c, v) for t, c, v in ACCEPTED_VALUES if t == table]
        bad = F.array(*[
            F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(v)),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for c, v in checks])
        frames.append(
            _distinct_rows(raw, table)
            .select(F.explode(bad).alias("bad")).where(F.col("bad").isNotNull())
            .groupBy("bad.column_name", "bad.value").agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "occurrences"))
    return _union(frames)


def dq_relationships(raw: RawTables) -> DataFrame:
    """Foreign keys that point to no parent row, with the child rows holding
    each missing key (exact repeats once)."""
    return _union([
        relationship_violations(_distinct_rows(raw, child), col, raw(parent), "id", child)
        for child, col, parent in RAW_REFERENCES])


def dq_accepted_range(raw: RawTables) -> DataFrame:
    """Prices that are not positive, quantities below 1 and ratings outside
    1 to 5; NULL passes."""
    return _union([
        accepted_range_violations(raw.products, "price", "products", min_value=0,
                                  inclusive=False),
        accepted_range_violations(raw.order_items, "quantity", "order_items", min_value=1),
        accepted_range_violations(raw.reviews, "rating", "reviews", min_value=1, max_value=5),
    ])


def completed_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Completed orders with no successful payment (staged inputs)."""
    paid = payments.where(F.col("payment_status") == "success").select("order_id")
    return (orders.where(F.col("order_status") == "completed")
            .join(paid, "order_id", "left_anti")
            .select("order_id", "order_status",
                    F.lit(None).cast("string").alias("payment_status")))


def negative_order_totals(orders_fact: DataFrame) -> DataFrame:
    """Stored orders whose total is below zero."""
    return orders_fact.where(F.col("order_total") < 0).select("order_id", "order_total")


# Load-time column per raw table; order lines have none.
FRESHNESS_FIELDS = {
    "categories": "created_at", "suppliers": "created_at", "products": "created_at",
    "customers": "created_at", "shop_orders": "created_at", "payments": "created_at",
    "inventory": "updated_at", "reviews": "created_at", "order_events": "created_at",
}


def dq_freshness(raw: RawTables, as_of: dt.datetime | str = "2025-01-01 00:00:00",
                 warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Per raw table: latest load time, its age in hours at ``as_of`` and
    'pass', 'warn' (over ``warn_hours``) or 'error' (over ``error_hours``,
    or no load time at all)."""
    stamp = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    frames = []
    for table, field in FRESHNESS_FIELDS.items():
        frames.append(raw(table).agg(F.max(field).alias("latest_loaded_at")).select(
            F.lit(table).alias("table_name"), F.lit(field).alias("loaded_at_field"),
            "latest_loaded_at",
            hours_between(F.col("latest_loaded_at"), ntz_literal(stamp))
            .alias("age_hours")))
    age = F.col("age_hours")
    return _union(frames).withColumn(
        "status",
        F.when(age.isNull() | (age > error_hours), "error")
        .when(age > warn_hours, "warn").otherwise("pass"))


def _constraint_row(table: str, column: str, kind: str, violations: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit(kind).alias("constraint_type"),
                    violations.cast("bigint").alias("violations"))


def dq_constraints(raw: RawTables) -> DataFrame:
    """Violations of every constraint the source schema declares, one row per
    constraint, zero counts included.  Exact repeats count each time."""
    frames = []
    # primary keys: NULL ids plus every row of an id shared with another row
    unkeyed = [raw(table).agg(F.count_if(F.col("id").isNull()).alias("n")).select(F.lit(place).alias("place"), "n")
               for place, table in enumerate(RAW_TABLES)]
    repeats = repeated_keys([(raw(table), "id") for table in RAW_TABLES])
    frames.append(_union([*unkeyed, repeats.select("place", F.col("occurrences").alias("n"))])
                  .groupBy("place").agg(F.sum("n").alias("violations"))
                  .select(_raw_table_at("place").alias("table_name"), F.lit("id").alias("column_name"),
                          F.lit("primary_key").alias("constraint_type"), "violations"))
    # foreign keys: non-NULL child values without a parent row
    refs = RAW_REFERENCES + (("categories", "parent_category_id", "categories"),)
    for child, col, parent in refs:
        missing = relationship_violations(raw(child), col, raw(parent), "id", child)
        frames.append(missing.agg(F.sum("occurrences").alias("v")).select(
            F.inline(F.array(_constraint_row(child, col, "foreign_key",
                                             F.coalesce("v", F.lit(0)))))))
    # unique email: rows whose non-NULL email is shared
    per_email = (raw.customers.where(F.col("email").isNotNull())
                 .groupBy("email").agg(F.count(F.lit(1)).alias("n")))
    frames.append(per_email.agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0))
                                .alias("v")).select(
        F.inline(F.array(_constraint_row("customers", "email", "unique",
                                         F.coalesce("v", F.lit(0)))))))
    # per-row checks, one pass per table: not null, rating check, lengths
    row_checks: dict[str, list[tuple[str, str, Column]]] = {}
    for table, column in (("categories", "name"), ("suppliers", "name")):
        row_checks.setdefault(table, []).append((column, "not_null", F.col(column).isNull()))
    row_checks.setdefault("reviews", []).append(
        ("rating", "check", range_condition("rating", 1, 5)))
    for table, column, limit in DECLARED_LENGTHS:
        row_checks.setdefault(table, []).append(
            (column, "length", F.length(F.col(column)) > limit))
    for table, checks in row_checks.items():
        frames.append(raw(table).select(F.inline(F.array(*[
            _constraint_row(table, c, kind, F.count_if(cond)) for c, kind, cond in checks]))))
    return _union(frames)


# --------------------------------------------------------------------------
# The declared test suite


@dataclass(frozen=True)
class DataTest:
    table: str
    column: str
    test: str
    arg: object = None


def _suite_tests() -> list[DataTest]:
    t: list[DataTest] = []

    def key(table, column):
        t.extend([DataTest(table, column, "unique"), DataTest(table, column, "not_null")])

    for raw_table in RAW_TABLES:
        key(raw_table, "id")
    key("stg_customers", "customer_id")
    key("stg_customers", "email")
    key("stg_products", "product_id")
    t += [DataTest("stg_products", "category_id", "not_null"),
          DataTest("stg_products", "category_id", "relationships",
                   ("stg_categories", "category_id")),
          DataTest("stg_products", "supplier_id", "not_null"),
          DataTest("stg_products", "supplier_id", "relationships",
                   ("stg_suppliers", "supplier_id")),
          DataTest("stg_products", "price", "not_null"),
          DataTest("stg_products", "price", "accepted_range", (0, None, False))]
    key("stg_orders", "order_id")
    t += [DataTest("stg_orders", "customer_id", "not_null"),
          DataTest("stg_orders", "customer_id", "relationships", ("stg_customers", "customer_id")),
          DataTest("stg_orders", "order_status", "not_null"),
          DataTest("stg_orders", "order_status", "accepted_values", ORDER_STATUSES)]
    key("stg_order_items", "order_item_id")
    t += [DataTest("stg_order_items", "order_id", "not_null"),
          DataTest("stg_order_items", "order_id", "relationships", ("stg_orders", "order_id")),
          DataTest("stg_order_items", "product_id", "not_null"),
          DataTest("stg_order_items", "product_id", "relationships",
                   ("stg_products", "product_id")),
          DataTest("stg_order_items", "quantity", "not_null"),
          DataTest("stg_order_items", "quantity", "accepted_range", (1, None, True))]
    key("stg_payments", "payment_id")
    t += [DataTest("stg_payments", "order_id", "not_null"),
          DataTest("stg_payments", "order_id", "relationships", ("stg_orders", "order_id")),
          DataTest("stg_payments", "payment_method", "not_null"),
          DataTest("stg_payments", "payment_method", "accepted_values", PAYMENT_METHODS),
          DataTest("stg_payments", "payment_status", "not_null"),
          DataTest("stg_payments", "payment_status", "accepted_values", PAYMENT_STATUSES)]
    key("stg_categories", "category_id")
    key("stg_categories", "category_name")
    key("stg_suppliers", "supplier_id")
    key("stg_inventory", "inventory_id")
    t += [DataTest("stg_inventory", "product_id", "not_null"),
          DataTest("stg_inventory", "product_id", "relationships", ("stg_products", "product_id"))]
    key("stg_reviews", "review_id")
    t += [DataTest("stg_reviews", "rating", "not_null"),
          DataTest("stg_reviews", "rating", "accepted_range", (1, 5, True))]
    key("stg_order_events", "event_id")
    t += [DataTest("stg_order_events", "order_id", "not_null"),
          DataTest("stg_order_events", "order_id", "relationships", ("stg_orders", "order_id")),
          DataTest("stg_order_events", "event_type", "not_null"),
          DataTest("stg_order_events", "event_type", "accepted_values", EVENT_TYPES)]
    key("dim_dates", "date_key")
    key("dim_customers", "customer_id")
    t += [DataTest("dim_customers", "customer_segment", "accepted_values", CUSTOMER_SEGMENTS),
          DataTest("dim_customers", "revenue_tier", "accepted_values", REVENUE_TIERS)]
    key("dim_products", "product_id")
    t += [DataTest("dim_products", "stock_status", "accepted_values", STOCK_STATUSES),
          DataTest("dim_products", "rating_tier", "accepted_values", RATING_TIERS)]
    key("fct_orders", "order_id")
    t += [DataTest("fct_orders", "customer_id", "not_null"),
          DataTest("fct_orders", "customer_id", "relationships", ("dim_customers", "customer_id")),
          DataTest("fct_orders", "order_total", "not_null"),
          DataTest("fct_orders", "order_total", "accepted_range", (0, None, True)),
          DataTest("fct_orders", "order_status", "accepted_values", ORDER_STATUSES)]
    key("fct_reviews", "review_id")
    t += [DataTest("fct_reviews", "sentiment", "accepted_values", SENTIMENTS),
          DataTest("fct_reviews", "nps_category", "accepted_values", NPS_CATEGORIES)]
    key("fct_order_events", "event_id")
    key("monthly_revenue", "month")
    key("fct_daily_sales", "sale_date")
    t += [DataTest("stg_orders", "order_id", "completed_orders_have_payment"),
          DataTest("fct_orders", "order_total", "no_negative_order_totals")]
    return t


SUITE_TESTS = tuple(_suite_tests())


def run_suite(tables: dict[str, DataFrame], tests: tuple[DataTest, ...] = SUITE_TESTS) -> DataFrame:
    """Run data tests over named tables and report failures per test.

    Output columns: table, column, test, failures, status ('pass' when no
    row fails).  ``unique`` counts repeated values, ``accepted_values``
    distinct bad values, the others offending rows.  Row-level tests of one
    table share one aggregation.  So do its reference tests: they look keys up in
    bitmaps of the parents' keys, each of which is built once for all tests.
    """
    frames: list[DataFrame] = []
    keys: list[tuple[int, DataTest]] = []
    by_table: dict[str, list[tuple[int, DataTest, Column]]] = {}
    parents: dict[tuple[str, str], DataFrame] = {}
    looked_up = dict(tables)
    for i, test in enumerate(tests):
        c = F.col(test.column)
        if test.test == "not_null":
            by_table.setdefault(test.table, []).append((i, test, F.count_if(c.isNull())))
        elif test.test == "accepted_values":
            by_table.setdefault(test.table, []).append(
                (i, test, F.count_distinct(F.when(~c.isin(list(test.arg)), c))))
        elif test.test == "accepted_range":
            lo, hi, inclusive = test.arg
            by_table.setdefault(test.table, []).append(
                (i, test, F.count_if(range_condition(test.column, lo, hi, inclusive))))
        elif test.test == "relationships":
            if test.arg not in parents:
                parent, field = test.arg
                parents[test.arg] = stash(key_set(tables[parent], field), f"keys-{parent}")
            looked_up[test.table] = with_membership(looked_up[test.table], test.column, parents[test.arg],
                                                    {"known": f"_known{i}"})
            by_table.setdefault(test.table, []).append(
                (i, test, F.count_if(c.isNotNull() & ~F.col(f"_known{i}"))))
        elif test.test == "unique" and isinstance(tables[test.table].schema[test.column].dataType, IntegralType):
            keys.append((i, test))
        else:
            frames.append(_standalone_test(tables, i, test))
    if keys:
        frames.append(_unique_key_tests(tables, keys))
    for table, items in by_table.items():
        frames.append(looked_up[table].select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("seq"), F.lit(t.table).alias("table"),
                     F.lit(t.column).alias("column"), F.lit(t.test).alias("test"),
                     agg.cast("bigint").alias("failures"))
            for i, t, agg in items]))))
    return (_union(frames)
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
            .orderBy("seq").drop("seq"))


def _unique_key_tests(tables: dict[str, DataFrame], tests: list[tuple[int, DataTest]]) -> DataFrame:
    """The ``unique`` tests of whole-number columns, all in one pass."""
    found = repeated_keys([(tables[t.table], t.column) for _, t in tests]).groupBy("place").agg(
        F.count(F.lit(1)).alias("repeated"))
    names = found.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(place).alias("place"), F.lit(seq).alias("seq"), F.lit(t.table).alias("table"),
                 F.lit(t.column).alias("column"), F.lit(t.test).alias("test"))
        for place, (seq, t) in enumerate(tests)])))
    return names.join(found, "place", "left").select(
        "seq", "table", "column", "test", F.coalesce("repeated", F.lit(0)).cast("bigint").alias("failures"))


def _standalone_test(tables: dict[str, DataFrame], seq: int, test: DataTest) -> DataFrame:
    df = tables[test.table]
    if test.test == "unique":
        failing = unique_violations(df, test.column, test.table)
    elif test.test == "completed_orders_have_payment":
        failing = completed_without_payment(df, tables["stg_payments"])
    elif test.test == "no_negative_order_totals":
        failing = negative_order_totals(df)
    else:
        raise ValueError(f"unknown test {test.test}")
    return failing.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(seq).alias("seq"), F.lit(test.table).alias("table"),
        F.lit(test.column).alias("column"), F.lit(test.test).alias("test"), "failures")


def suite_tables(raw: RawTables, models, stored: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The tables the declared suite reads: raw tables, staging models and marts.  Marts
    in ``stored`` are taken from there, and their models are not built again."""
    tables = {t: raw(t) for t in RAW_TABLES} | (stored or {})
    for name in ("stg_categories", "stg_suppliers", "stg_products", "stg_customers",
                 "stg_orders", "stg_order_items", "stg_payments", "stg_inventory",
                 "stg_reviews", "stg_order_events", "dim_dates", "fct_orders",
                 "dim_customers", "dim_products", "fct_reviews", "fct_order_events",
                 "fct_daily_sales", "monthly_revenue"):
        if name not in tables:
            tables[name] = getattr(models, name)
    return tables


def negative_totals_report(models, min_order_amount: float) -> DataFrame:
    """Orders with a negative total in the order fact built with the given minimum."""
    fact = build_fct_orders(models.stg_orders, models.int_order_items_enriched,
                            models.payments_with(*PAYMENT_SUMMARY_INPUT), models.payment_methods,
                            min_order_amount)
    return negative_order_totals(fact)
