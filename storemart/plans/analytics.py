"""Analytics over the star schema: the reports a shop's data team runs on
top of the marts.

Every report is declared with DataFrame operations over the model graph
(:class:`storemart.plans.models.ShopModels`), so it shares the marts'
pruning, map-side aggregation and adaptive joins.  Child rows are always
aggregated before they are joined; per-group rankings use window limits that
Spark applies before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.classifiers import LIFECYCLE_EVENT_TYPES, event_sequence
from storemart.functions.macros import (
    days_between,
    hours_between,
    mean,
    minutes_between,
    money_sum,
    month_start,
    safe_divide,
)
from storemart.operators.hierarchy import resolve_ancestry
from storemart.operators.windows import ordered_previous
from storemart.plans.customer_master import normalized_email
from storemart.plans.intermediate import (
    PAYMENT_SUMMARY_INPUT,
    _reconcile,
    lines_with_status,
    order_line_metrics,
    order_payment_metrics,
)
from storemart.plans.marts import completed_orders, first_purchases
from storemart.session import stash

def _zero_money():
    return F.lit(0).cast("decimal(18,2)")


def _zero_long():
    return F.lit(0).cast("bigint")


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# Category hierarchy ---------------------------------------------------------

def category_ancestry(categories: DataFrame) -> DataFrame:
    """Every category's full chain of parents up to its root (staged input).

    Links follow ids only.  A link to a missing category ends the chain at the
    last existing one (reported as root, ``broken`` true); a chain caught in a
    cycle has NULL root, depth and path and ``broken`` true.
    """
    return resolve_ancestry(categories, node="category_id", parent="parent_category_id",
                            label="category_name").select(
        F.col("node_id").alias("category_id"),
        F.col("root_id").alias("root_category_id"),
        "depth", "path", "broken")


def revenue_by_root_category_month(m, ancestry: DataFrame | None = None) -> DataFrame:
    """Monthly revenue, margin, units and orders of completed orders per
    top-level category."""
    ancestry = ancestry if ancestry is not None else category_ancestry(m.stg_categories)
    roots = ancestry.select(F.col("category_id").alias("a_cat"),
                                              "root_category_id")
    names = m.stg_categories.select(
        F.col("category_id").alias("r_id"), F.col("category_name").alias("root_category_name"))
    return (m.completed_order_lines
            .join(roots, F.col("category_id") == F.col("a_cat"), "left")
            .join(names, F.col("root_category_id") == F.col("r_id"), "left")
            .groupBy(month_start("order_date").alias("month"), "root_category_id",
                     "root_category_name")
            .agg(money_sum("line_total").alias("revenue"),
                 money_sum("line_margin").alias("margin"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.count_distinct("order_id").alias("orders")))


# Suppliers and stock ---------------------------------------------------------

def supplier_scorecard(m) -> DataFrame:
    """Per supplier: catalogue size, units, revenue, margin and return rate
    over lines of existing orders, and review count and mean rating."""
    product_supplier = m.stg_products.select("product_id", F.col("supplier_id").alias("p_sup"))
    catalogue = m.stg_products.groupBy(F.col("supplier_id").alias("p_sup")).agg(
        F.count(F.lit(1)).alias("products"))
    returned = F.col("order_status") == "returned"
    sales = (lines_with_status(m.int_order_items_enriched, m.stg_orders)
             .groupBy(F.col("supplier_id").alias("p_sup")).agg(
                 F.sum("quantity").cast("bigint").alias("s_units"),
                 money_sum("line_total").alias("s_revenue"),
                 money_sum("line_margin").alias("s_margin"),
                 F.sum(F.when(returned, F.col("quantity")).otherwise(0)).alias("s_returned")))
    rated = (m.stg_reviews.join(product_supplier, "product_id")
             .groupBy("p_sup").agg(F.count(F.lit(1)).alias("r_count"),
                                   mean("rating").alias("avg_rating")))
    units = F.coalesce("s_units", _zero_long())
    return (m.stg_suppliers
            .join(catalogue, F.col("supplier_id") == F.col("p_sup"), "left").drop("p_sup")
            .join(sales, F.col("supplier_id") == F.col("p_sup"), "left").drop("p_sup")
            .join(rated, F.col("supplier_id") == F.col("p_sup"), "left")
            .select("supplier_id", "supplier_name",
                    F.coalesce("products", _zero_long()).alias("products"),
                    units.alias("units_sold"),
                    F.coalesce("s_revenue", _zero_money()).alias("revenue"),
                    F.coalesce("s_margin", _zero_money()).alias("margin"),
                    safe_divide(F.coalesce("s_returned", _zero_long()), units).alias("return_rate"),
                    F.coalesce("r_count", _zero_long()).alias("review_count"),
                    "avg_rating"))


def warehouse_stock_summary(m) -> DataFrame:
    """Stock totals per warehouse location (exact text; NULL is one group)."""
    inv = m.stg_inventory
    both = F.col("quantity_on_hand").isNotNull() & F.col("quantity_reserved").isNotNull()
    return inv.groupBy("warehouse_location").agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.count_distinct("product_id").alias("products"),
        F.coalesce(F.sum("quantity_on_hand"), _zero_long()).cast("bigint").alias("on_hand"),
        F.coalesce(F.sum("quantity_reserved"), _zero_long()).cast("bigint").alias("reserved"),
        F.coalesce(F.sum(F.when(both, F.col("quantity_available"))), _zero_long())
        .cast("bigint").alias("available"),
        F.count_if(F.col("is_below_reorder_point")).alias("reorder_rows"),
        F.count_if(F.col("quantity_available") < 0).alias("negative_rows"))


def reorder_recommendations(m) -> DataFrame:
    """Stock rows at or below their reorder point, with product and supplier."""
    prod = m.stg_products.select("product_id", "product_name",
                                 F.col("supplier_id").alias("p_sup"))
    sup = m.stg_suppliers.select("supplier_id", "supplier_name")
    return (m.stg_inventory.where(F.col("is_below_reorder_point"))
            .join(prod, "product_id", "left")
            .join(sup, F.col("p_sup") == F.col("supplier_id"), "left")
            .select("inventory_id", "product_id", "product_name", "supplier_id",
                    "supplier_name", "warehouse_location", "quantity_on_hand",
                    "quantity_reserved", "reorder_point",
                    (F.col("reorder_point") - F.col("quantity_on_hand")).alias("gap")))


def stock_cover_days(m, as_of: dt.date | str = "2025-01-01", window_days: int = 30) -> DataFrame:
    """Days of stock left per stocked product at the completed-sales rate of
    the ``window_days`` days before ``as_of``."""
    day = _as_date(as_of)
    stock = (m.stg_inventory.where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(
                 F.coalesce(F.sum("quantity_available"), _zero_long()).cast("bigint")
                 .alias("available")))
    recent = (m.completed_order_lines
              .where((F.col("order_date") >= F.lit(day - dt.timedelta(days=window_days)))
                     & (F.col("order_date") <= F.lit(day - dt.timedelta(days=1))))
              .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("u")))
    units = F.coalesce("u", _zero_long())
    return (stock.join(recent, "product_id", "left")
            .select("product_id", "available", units.alias("units_30d"),
                    F.when(units > 0, F.col("available").cast("double")
                           / (units.cast("double") / float(window_days)))
                    .alias("cover_days")))


def unsold_products_with_stock(m) -> DataFrame:
    """Catalogue products never sold on an existing order but holding stock."""
    sold = (m.stg_order_items.select("order_id", "product_id")
            .join(m.stg_orders.select("order_id"), "order_id")
            .select("product_id").distinct())
    stock = m.stg_inventory.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.sum("quantity_on_hand").cast("bigint").alias("on_hand"))
    reviews = m.stg_reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    return (m.stg_products.join(sold, "product_id", "left_anti")
            .join(stock.where(F.col("on_hand") > 0), "product_id")
            .join(reviews, "product_id", "left")
            .select("product_id", "product_name",
                    F.col("created_at").alias("product_created_at"), "stock_rows", "on_hand",
                    F.coalesce("n_reviews", _zero_long()).alias("review_count")))


# Customers -------------------------------------------------------------------

def customer_cohort_retention(m) -> DataFrame:
    """Of the customers whose first stored order fell in a month, how many
    ordered again k calendar months later.

    Orders are first reduced to distinct (customer, month) pairs, so a
    customer with thousands of orders contributes a handful of rows.  Orders
    without a date belong to no month and are left out.
    """
    active = (m.order_values.where(F.col("customer_id").isNotNull()
                                 & F.col("order_date").isNotNull())
              .select("customer_id", month_start("order_date").alias("order_month"))
              .distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    offset = ((F.year("order_month") - F.year("cohort_month")) * 12
              + F.month("order_month") - F.month("cohort_month")).cast("int")
    counts = (active.join(cohorts, "customer_id")
              .groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def customer_order_gaps(m) -> DataFrame:
    """Each stored order of a known customer with its sequence number and the
    days since that customer's previous order; orders without a date come
    last."""
    known = m.order_values.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", "order_date")
    ranked = ordered_previous(known, "customer_id", [("order_date", True), ("order_id", False)],
                              ["order_date"], number="order_number")
    return ranked.select("customer_id", "order_id", "order_date", "order_number",
                         "previous_order_date",
                         days_between("previous_order_date", "order_date")
                         .alias("days_since_previous"))


def customer_country_revenue(m) -> DataFrame:
    """Yearly completed-order revenue, orders and customers per customer country."""
    cust = m.stg_customers.select("customer_id", "country")
    return (m.order_values.where(F.col("order_status") == "completed")
            .join(cust, "customer_id")
            .groupBy("country", F.year("order_date").alias("year")).agg(
                F.count_distinct("customer_id").alias("customers"),
                F.count(F.lit(1)).alias("orders"),
                money_sum("order_total").alias("revenue"),
                mean("order_total").alias("avg_order_value")))


def customer_email_duplicates(m) -> DataFrame:
    """Accounts sharing an email once case and surrounding white space are
    ignored.  The id list is bounded by the accounts sharing one address."""
    return (m.stg_customers.select("customer_id", "email", normalized_email("email").alias("normalized_email"))
            .where(F.col("normalized_email").isNotNull() & (F.col("normalized_email") != ""))
            .groupBy("normalized_email").agg(
                F.count(F.lit(1)).alias("accounts"),
                F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
                F.min("customer_id").alias("first_customer_id"),
                F.count_distinct("email").alias("variants"))
            .where(F.col("accounts") >= 2))


def customer_segment_summary(m) -> DataFrame:
    """Customers, revenue and recency per segment and revenue tier."""
    return m.dim_customers.groupBy("customer_segment", "revenue_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum("lifetime_revenue").alias("lifetime_revenue"),
        mean("lifetime_revenue").alias("avg_lifetime_revenue"),
        mean("lifetime_orders").alias("avg_orders"),
        F.count_if(F.col("days_since_last_order") <= 90).alias("recent_customers"))


# Revenue ----------------------------------------------------------------------

def monthly_revenue_yoy(m) -> DataFrame:
    """Each month's completed revenue against the same month a year earlier."""
    cur = (completed_orders(m.order_values).groupBy(month_start("order_date").alias("month"))
           .agg(money_sum("order_total").alias("gross_revenue")))
    prior = cur.select(F.add_months("month", 12).alias("month"),
                       F.col("gross_revenue").alias("prior_year_revenue"))
    p = F.col("prior_year_revenue")
    return (cur.join(prior, "month", "left")
            .select("month", "gross_revenue", "prior_year_revenue",
                    safe_divide(F.col("gross_revenue") - p, p, F.lit(None)).alias("yoy_growth")))


def daily_sales_by_category(m) -> DataFrame:
    """Daily completed-order revenue, units and orders per category."""
    return (m.completed_order_lines
            .groupBy(F.col("order_date").alias("sale_date"), "category_id", "category_name")
            .agg(money_sum("line_total").alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.count_distinct("order_id").alias("orders")))


def top_products_by_month(m, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest completed-order revenue per month,
    ties broken by product id.  Spark keeps only the top rows of each month
    per task before the window's shuffle."""
    per_product = (m.completed_order_lines
                   .where(F.col("product_id").isNotNull() & F.col("line_total").isNotNull())
                   .groupBy(month_start("order_date").alias("month"), "product_id")
                   .agg(money_sum("line_total").alias("revenue"),
                        F.sum("quantity").cast("bigint").alias("units")))
    w = Window.partitionBy("month").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = m.stg_products.select("product_id", "product_name")
    return (ranked.join(names, "product_id", "left")
            .select("month", F.col("rank").cast("int").alias("rank"), "product_id",
                    "product_name", "revenue", "units"))


def discount_impact_by_category(m) -> DataFrame:
    """Revenue, margin and mean discount by price class within each category,
    over lines of stored orders of any status."""
    cp, up = F.col("current_price"), F.col("unit_price")
    discount = F.when(cp.isNotNull() & up.isNotNull() & (cp > 0),
                      (cp - up).cast("double") / cp.cast("double"))
    return m.stored_order_lines.groupBy("category_id", "price_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("line_total").alias("revenue"),
        money_sum("line_margin").alias("margin"),
        F.avg(discount).alias("avg_discount"))


def weekly_sales(m) -> DataFrame:
    """Completed sales per Monday-starting week of the calendar spine."""
    return (m.fct_daily_sales
            .groupBy(F.date_trunc("week", "sale_date").cast("date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("orders_count").cast("bigint").alias("orders"),
                 money_sum("gross_revenue").alias("gross_revenue"),
                 money_sum("collected_revenue").alias("collected_revenue"),
                 money_sum("gross_margin").alias("gross_margin"),
                 F.sum("items_sold").cast("bigint").alias("items_sold")))


def returns_by_category_month(m) -> DataFrame:
    """Returned units, return rate and returned revenue per category and
    order month, over lines of existing orders."""
    returned = F.col("order_status") == "returned"
    units = F.sum("quantity").cast("bigint")
    back = F.coalesce(F.sum(F.when(returned, F.col("quantity")).otherwise(0)), _zero_long())
    return (lines_with_status(m.int_order_items_enriched, m.stg_orders)
            .groupBy("category_id", month_start("order_date").alias("month"))
            .agg(units.alias("units"), back.cast("bigint").alias("returned_units"),
                 F.coalesce(money_sum(F.when(returned, F.col("line_total"))), _zero_money())
                 .alias("returned_revenue"))
            .select("category_id", "month", "units", "returned_units",
                    safe_divide("returned_units", F.nullif(F.col("units"), F.lit(0)))
                    .alias("return_rate"), "returned_revenue"))


def negative_margin_orders(m) -> DataFrame:
    """Stored orders sold below cost."""
    return (m.fct_orders.where(F.col("gross_margin") < 0)
            .select("order_id", "customer_id", "order_status", "order_total", "total_cost",
                    "gross_margin", "margin_pct", "discounted_items"))


def category_cooccurrence(m) -> DataFrame:
    """How often two categories are bought in the same stored order.

    Orders are first reduced to their sorted set of categories and identical
    baskets are counted together; pairs are then expanded once per distinct
    basket (never per order), each weighted by its order count.  A basket
    holds at most as many categories as the catalogue has.
    """
    baskets = (m.stored_order_lines.where(F.col("category_id").isNotNull())
               .groupBy("order_id").agg(F.sort_array(F.collect_set("category_id"))
                                        .alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    baskets = stash(baskets, "baskets")
    # the number of orders with a categorised line: one scalar for the driver
    total_orders = baskets.agg(F.sum("n")).first()[0] or 0
    singles = (baskets.select(F.explode("basket").alias("category_id"), "n")
               .groupBy("category_id").agg(F.sum("n").alias("with_category")))
    pairs_expr = F.expr(
        "flatten(transform(sequence(0, size(basket) - 2), i -> "
        "transform(slice(basket, i + 2, size(basket) - i - 1), b -> "
        "named_struct('category_a', basket[i], 'category_b', b))))")
    pairs = (baskets.where(F.size("basket") >= 2)
             .select(F.explode(pairs_expr).alias("p"), "n")
             .groupBy("p.category_a", "p.category_b").agg(F.sum("n").alias("orders")))
    sa = singles.select(F.col("category_id").alias("category_a"),
                        F.col("with_category").alias("n_a"))
    sb = singles.select(F.col("category_id").alias("category_b"),
                        F.col("with_category").alias("n_b"))
    t = F.lit(float(total_orders))
    support = F.col("orders").cast("double") / t
    return (pairs.join(sa, "category_a").join(sb, "category_b")
            .select("category_a", "category_b", F.col("orders").cast("bigint").alias("orders"),
                    support.alias("support"),
                    (support / ((F.col("n_a") / t) * (F.col("n_b") / t))).alias("lift")))


def approx_daily_unique_customers(m, lg_config_k: int = 12) -> DataFrame:
    """Distinct customers per day of completed orders, estimated with a
    mergeable HyperLogLog sketch (about 1.6% error at the default size)."""
    return (m.order_values.where(F.col("order_status") == "completed")
            .groupBy(F.col("order_date").alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
                 .alias("approx_customers")))


def daily_customer_sketches(m, lg_config_k: int = 12) -> DataFrame:
    """Per day, the binary HyperLogLog sketch of completed-order customers;
    ``hll_union_agg`` merges days into weeks or months without rescanning."""
    return (m.order_values.where(F.col("order_status") == "completed")
            .groupBy(F.col("order_date").alias("sale_date"))
            .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("customer_sketch")))


def order_value_quantiles_monthly(m, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per month of
    completed orders (rank error about n / ``accuracy``)."""
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy)
    return (m.order_values.where(F.col("order_status") == "completed")
            .groupBy(month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("month", "orders",
                    F.col("q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(18,2)").alias("p90"),
                    F.col("q")[2].cast("decimal(18,2)").alias("p99")))


# Payments ----------------------------------------------------------------------

def payment_reconciliation(m) -> DataFrame:
    """Orders whose successful payments differ from their line total, classed
    as unpaid, partial or overpaid."""
    paid = order_payment_metrics(m.payments_with(*PAYMENT_SUMMARY_INPUT)).select(
        "order_id", "amount_paid", "successful_payments")
    rec = _reconcile(m.stg_orders, order_line_metrics(m.stg_order_items), paid,
                     extra_paid_cols=("successful_payments",))
    total, got = F.col("order_total"), F.col("amount_paid")
    return (rec.where(got != total)
            .select("order_id", "order_status", "order_total", "amount_paid",
                    "amount_outstanding",
                    F.coalesce("successful_payments", _zero_long()).alias("successful_payments"),
                    F.when((got == 0) & (total > 0), "unpaid")
                    .when((got > 0) & (got < total), "partial")
                    .when(got > total, "overpaid").alias("reconciliation")))


def payment_method_monthly_mix(m) -> DataFrame:
    """Monthly attempts, successes, failures and collected amount per method."""
    ok = F.col("payment_status") == "success"
    failed = F.count_if(F.col("payment_status") == "failed")
    return (m.payments_with("payment_method", "payment_status", "amount", "created_at").where(F.col("created_at").isNotNull())
            .groupBy(month_start("created_at").alias("month"),
                     F.col("payment_method").alias("method"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(ok).alias("successful"),
                 failed.alias("failed"),
                 F.coalesce(money_sum(F.when(ok, F.col("amount"))), _zero_money())
                 .alias("success_amount"))
            .withColumn("failure_rate", F.col("failed") / F.col("attempts")))


def payment_retry_recoveries(m) -> DataFrame:
    """Orders whose first failed payment was followed by a successful one,
    with the minutes it took to recover."""
    pay = (m.payments_with("order_id", "payment_method", "payment_status", "created_at")
           .where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull()
                  & F.col("payment_status").isin("failed", "success")))
    attempt = F.struct("created_at", "payment_id", "payment_method")
    first_failed = F.min(F.when(F.col("payment_status") == "failed", attempt))
    recovered = (pay.withColumn("f", first_failed.over(Window.partitionBy("order_id")))
                 .where((F.col("payment_status") == "success")
                        & (F.col("created_at") > F.col("f.created_at")))
                 .groupBy("order_id").agg(F.min(attempt).alias("r"), F.first("f").alias("f")))
    return recovered.select(
        "order_id",
        F.col("f.created_at").alias("failed_at"),
        F.col("f.payment_method").alias("failed_method"),
        F.col("r.created_at").alias("recovered_at"),
        F.col("r.payment_method").alias("recovered_method"),
        minutes_between(F.col("f.created_at"), F.col("r.created_at"))
        .alias("minutes_to_recover"))


# Order lifecycle --------------------------------------------------------------

def order_fulfillment_times(m) -> DataFrame:
    """Per order, hours from placement to shipping, shipping to delivery and
    placement to delivery, from the earliest event of each type."""
    ev = m.events_with("order_id", "event_type", "event_timestamp").where(
        F.col("order_id").isNotNull() & F.col("event_timestamp").isNotNull())
    t = F.col("event_type")

    def first_of(kind: str):
        return F.min(F.when(t == kind, F.col("event_timestamp")))

    return (ev.groupBy("order_id")
            .agg(first_of("placed").alias("placed_at"), first_of("shipped").alias("shipped_at"),
                 first_of("delivered").alias("delivered_at"))
            .select("order_id", "placed_at", "shipped_at", "delivered_at",
                    hours_between("placed_at", "shipped_at").alias("hours_to_ship"),
                    hours_between("shipped_at", "delivered_at").alias("hours_to_deliver"),
                    hours_between("placed_at", "delivered_at").alias("hours_total")))


def order_lifecycle_funnel(m) -> DataFrame:
    """Per order month, how many orders reached each lifecycle stage, and
    their share of the month's orders with any event."""
    reached = (m.events_with("order_id", "event_type")
               .join(m.stg_orders.select("order_id", month_start("order_date").alias("month")),
                     "order_id")
               .select("month", "order_id", "event_type").distinct())
    per_month = reached.groupBy("month").agg(F.count_distinct("order_id").alias("with_events"))
    stages = (reached.where(F.col("event_type").isin(*LIFECYCLE_EVENT_TYPES))
              .groupBy("month", "event_type").agg(F.count(F.lit(1)).alias("orders")))
    return (stages.join(per_month.withColumnRenamed("month", "m"),
                        F.col("month").eqNullSafe(F.col("m")))
            .select("month", "event_type", "orders",
                    (F.col("orders") / F.col("with_events")).alias("share")))


def event_sequence_anomalies(m) -> DataFrame:
    """Lifecycle events that step backwards within an order, such as a
    shipment after a delivery.  Unknown types, cancellations and refunds are
    never anomalies."""
    ev = ordered_previous(m.events_with("order_id", "event_type", "event_timestamp"), "order_id",
                          [("event_timestamp", True), ("event_id", False)],
                          ["event_type", "event_timestamp"])
    seq, prev_seq = event_sequence("event_type"), event_sequence("previous_event_type")
    return (ev.where((seq > 0) & (prev_seq > 0) & (seq < prev_seq))
            .select("event_id", "order_id", "event_type", "event_timestamp",
                    "previous_event_type", "previous_event_timestamp"))


# Expected stored status for each latest lifecycle event type.
EXPECTED_STATUS = {"delivered": "completed", "refunded": "returned", "cancelled": "cancelled"}


def order_status_event_mismatch(m) -> DataFrame:
    """Orders whose stored status contradicts their latest lifecycle event
    (greatest time, then greatest id)."""
    latest = (m.events_with("order_id", "event_type", "event_timestamp")
              .where(F.col("event_timestamp").isNotNull()
                     & F.col("event_type").isin(*LIFECYCLE_EVENT_TYPES))
              .groupBy("order_id")
              .agg(F.max(F.struct("event_timestamp", "event_id", "event_type")).alias("e")))
    t = F.col("e.event_type")
    expected = F.when(t == "delivered", EXPECTED_STATUS["delivered"]) \
        .when(t == "refunded", EXPECTED_STATUS["refunded"]) \
        .when(t == "cancelled", EXPECTED_STATUS["cancelled"]).otherwise("processing")
    return (m.stg_orders.select("order_id", "order_status").join(latest, "order_id")
            .select("order_id", "order_status", t.alias("latest_event_type"),
                    F.col("e.event_timestamp").alias("latest_event_at"),
                    expected.alias("expected_status"))
            .where(~F.col("order_status").eqNullSafe(F.col("expected_status"))))


# Reviews -------------------------------------------------------------------------

def review_verification_audit(m) -> DataFrame:
    """Reviews whose verified-purchase flag disagrees with the order history."""
    first = first_purchases(m.stg_order_items, m.stg_orders, m.stg_reviews)
    has = F.coalesce(F.col("first_purchase_date") <= F.to_date("reviewed_at"), F.lit(False))
    flag = F.col("is_verified_purchase")
    return (m.stg_reviews.where(flag.isNotNull())
            .join(first, ["customer_id", "product_id"], "left")
            .select("review_id", "customer_id", "product_id", "is_verified_purchase",
                    has.alias("has_purchase"))
            .where(F.col("is_verified_purchase") != F.col("has_purchase"))
            .withColumn("issue", F.when(F.col("is_verified_purchase"), "verified_without_purchase")
                        .otherwise("purchase_not_verified")))


def review_rating_trend_monthly(m) -> DataFrame:
    """Monthly review count and mean rating per product."""
    rated = F.count("rating")
    return (m.stg_reviews.where(F.col("reviewed_at").isNotNull())
            .groupBy("product_id", month_start("reviewed_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), rated.alias("rated"),
                 mean("rating").alias("avg_rating"),
                 F.count_if(F.col("rating") >= 4).alias("positive"))
            .select("product_id", "month", "reviews", "rated", "avg_rating",
                    safe_divide("positive", "rated", F.lit(None)).alias("positive_share")))


def review_sentiment_by_category(m) -> DataFrame:
    """Review sentiment mix and mean rating per product category."""
    per = m.fct_reviews.groupBy("product_category", "sentiment").agg(
        F.count(F.lit(1)).alias("reviews"),
        mean("rating").alias("avg_rating"),
        F.count_if(F.col("is_verified_purchase")).alias("verified"))
    share = F.col("reviews") / F.sum("reviews").over(Window.partitionBy("product_category"))
    return per.withColumn("share", share)
