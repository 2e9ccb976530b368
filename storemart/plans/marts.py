"""Marts: the stored dimensions, facts and aggregates of the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemart.functions.classifiers import (
    customer_segment,
    event_sequence,
    is_successful_completion,
    is_terminal_negative,
    nps_category,
    rating_tier,
    review_depth,
    revenue_tier,
    sentiment,
    stock_status,
)
from storemart.functions.macros import (
    days_between,
    hours_between,
    mean,
    money,
    money_sum,
    month_start,
    safe_divide,
)
from storemart.operators.calendar import dim_dates
from storemart.operators.windows import ordered_previous
from storemart.plans.intermediate import (
    _reconcile,
    int_order_items_enriched,
    order_payment_metrics,
)

DEFAULT_MIN_ORDER_AMOUNT = 10
DEFAULT_SPINE_START = dt.date(2024, 1, 1)
DEFAULT_SPINE_END = dt.date(2024, 12, 31)
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def order_fact_line_metrics(items_enriched: DataFrame) -> DataFrame:
    """Per order, in one aggregation over enriched lines: count, units,
    total, distinct categories, discounted lines, cost and margin.

    The distinct category count is the size of a set bounded by the
    category catalogue, so it needs no second shuffle.  Line ids are unique,
    so discounted lines are counted directly.

    An order has few lines, and after the product join they are far apart.  So single
    lines are shuffled, which are smaller than unfinished sums and sets.  Lines without
    an order leave before that.
    """
    discounted = (F.col("price_type") == "discounted") & F.col("order_item_id").isNotNull()
    lines = (items_enriched.where(F.col("order_id").isNotNull())
             .select("order_id", "quantity", "line_total", "category_name", "line_cost", "line_margin",
                     discounted.alias("_discounted")).repartition("order_id"))
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_sum("line_total").alias("order_total"),
        F.size(F.collect_set("category_name")).cast("bigint").alias("category_count"),
        F.count_if("_discounted").alias("discounted_items"),
        money_sum("line_cost").alias("line_cost_sum"),
        money_sum("line_margin").alias("line_margin_sum"),
    )


def order_values(orders: DataFrame, order_items: DataFrame,
                 min_order_amount: float = DEFAULT_MIN_ORDER_AMOUNT) -> DataFrame:
    """The orders of the order fact with their line total alone, for reports
    that need neither payments nor margins (staged inputs)."""
    totals = order_items.groupBy("order_id").agg(money_sum("line_total").alias("lines_total"))
    total = F.coalesce("lines_total", F.lit(0).cast("decimal(18,2)"))
    return (orders.join(totals, "order_id", "left")
            .select("order_id", "customer_id", "order_status", "order_date", total.alias("order_total"))
            .where(F.col("order_total") >= F.lit(min_order_amount)))


def stored_order_lines(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                       categories: DataFrame,
                       min_order_amount: float = DEFAULT_MIN_ORDER_AMOUNT) -> DataFrame:
    """Enriched lines of the orders in the order fact, with the order's
    customer, status and date (staged inputs).

    The order total is summed over the lines in place, so they are read and
    shuffled by order once.  Lines without an order leave before that.
    """
    per_order = Window.partitionBy("order_id")
    total = F.coalesce(money(F.sum("line_total").over(per_order)), F.lit(0).cast("decimal(18,2)"))
    kept = (order_items.where(F.col("order_id").isNotNull()).withColumn("order_total", total)
            .where(F.col("order_total") >= F.lit(min_order_amount))
            .join(orders.select("order_id", "customer_id", "order_status", "order_date"), "order_id"))
    return int_order_items_enriched(kept, products, categories,
                                    keep=("customer_id", "order_status", "order_date"))


def fct_orders(orders: DataFrame, items_enriched: DataFrame, payments: DataFrame,
               payment_methods: DataFrame,
               min_order_amount: float = DEFAULT_MIN_ORDER_AMOUNT) -> DataFrame:
    """Order fact: reconciled totals, payment summary, margin and category
    counts, for orders (any status) whose total reaches ``min_order_amount``.

    Inputs are staged orders and payments, enriched lines and the payment
    method lookup.  Both child aggregates come out hash-partitioned on
    ``order_id``, so they join the orders without another shuffle.
    """
    lines = order_fact_line_metrics(items_enriched)
    paid = order_payment_metrics(payments).select(
        "order_id", "amount_paid", "payment_method", "payment_status")
    base = _reconcile(orders, lines, paid,
                      extra_line_cols=("category_count", "discounted_items",
                                       "line_cost_sum", "line_margin_sum"),
                      extra_paid_cols=("payment_method", "payment_status"))
    # One row for each method, stated so that Spark can leave out this join, and the
    # payments under it, wherever a reader needs no payment column.
    methods = payment_methods.dropDuplicates(["payment_method"]).select(
        "payment_method", "payment_method_label",
        F.col("is_digital").alias("is_digital_payment"))
    zero = F.lit(0).cast("decimal(18,2)")
    return (base.where(F.col("order_total") >= F.lit(min_order_amount))
            .join(methods, "payment_method", "left")
            .select(
                "order_id", "customer_id", "order_status", "order_date", "shipping_date",
                "days_to_ship", "item_count", "total_quantity", "order_total", "amount_paid",
                "amount_outstanding", "payment_method", "payment_method_label",
                "is_digital_payment", "payment_status",
                F.coalesce("category_count", F.lit(0)).cast("bigint").alias("category_count"),
                F.coalesce("discounted_items", F.lit(0)).cast("bigint").alias("discounted_items"),
                F.coalesce("line_cost_sum", zero).alias("total_cost"),
                F.coalesce("line_margin_sum", zero).alias("gross_margin"),
                safe_divide("line_margin_sum", "order_total")
                .alias("margin_pct"),
                "created_at",
            ))


ORDER_SUMS = ("order_total", "amount_paid", "gross_margin", "total_quantity")


def summed_orders(orders_fact: DataFrame) -> DataFrame:
    """Orders summed by customer, status and day, with their number as ``order_count``.

    The customer, daily and monthly marts take these rows in place of single orders.
    """
    sums = [F.sum(c).cast(orders_fact.schema[c].dataType).alias(c) for c in ORDER_SUMS]
    return orders_fact.groupBy("customer_id", "order_status", "order_date").agg(
        _order_count(orders_fact).alias("order_count"), *sums)


def _order_count(orders: DataFrame) -> Column:
    """Number of orders in a group, over single or summed orders."""
    return F.sum("order_count") if "order_count" in orders.columns else F.count(F.lit(1))


def _mean_total(orders: DataFrame) -> Column:
    """Mean order total in a group; the order fact has no NULL totals."""
    return F.sum("order_total").cast("double") / _order_count(orders).cast("double")


def dim_customers(customers: DataFrame, orders_fact: DataFrame,
                  as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension: lifetime value over stored orders of any status,
    segment, revenue tier and days since the last order as of ``as_of``.

    A customer's active months are few, so they are counted as a set, without a second
    shuffle."""
    life = orders_fact.groupBy("customer_id").agg(
        _order_count(orders_fact).alias("lifetime_orders"),
        money_sum("order_total").alias("lifetime_revenue"),
        money_sum("gross_margin").alias("lifetime_margin"),
        _mean_total(orders_fact).alias("avg_order_value"),
        F.sum("total_quantity").cast("bigint").alias("lifetime_items"),
        F.size(F.collect_set(month_start("order_date"))).cast("bigint").alias("active_months"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    zero_l = F.lit(0).cast("bigint")
    zero_m = F.lit(0).cast("decimal(18,2)")
    orders_n = F.coalesce("lifetime_orders", zero_l)
    revenue = F.coalesce("lifetime_revenue", zero_m)
    return (customers.join(life, "customer_id", "left")
            .select(
                "customer_id", "full_name", "email", "country",
                F.col("created_at").alias("customer_since"),
                orders_n.alias("lifetime_orders"),
                revenue.alias("lifetime_revenue"),
                F.coalesce("lifetime_margin", zero_m).alias("lifetime_margin"),
                F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
                F.coalesce("lifetime_items", zero_l).alias("lifetime_items"),
                F.coalesce("active_months", zero_l).alias("active_months"),
                "first_order_date", "last_order_date",
                customer_segment(orders_n).alias("customer_segment"),
                revenue_tier(revenue).alias("revenue_tier"),
                days_between("last_order_date", F.lit(_as_date(as_of)))
                .alias("days_since_last_order"),
            ))


def dim_products(products: DataFrame, categories: DataFrame, suppliers: DataFrame,
                 performance: DataFrame, inventory: DataFrame) -> DataFrame:
    """Product dimension: catalogue, category and its parent, supplier,
    lifetime sales, ratings and stock status.

    Category and supplier fields come from the joined rows, so an unknown
    category or supplier shows as NULL.  Sales and ratings come from the
    product performance model, so a product that never sold shows no
    reviews.
    """
    cats = categories.select("category_id", "category_name", "parent_category_id")
    cat = cats.select(
        F.col("category_id").alias("c_id"), F.col("category_name").alias("c_name"),
        F.col("parent_category_id").alias("c_parent"))
    parent = cats.select(
        F.col("category_id").alias("pc_id"),
        F.col("category_name").alias("parent_category_name"))
    sup = suppliers.select(
        F.col("supplier_id").alias("s_id"), "supplier_name",
        F.col("country").alias("supplier_country"),
        F.col("is_active").alias("supplier_is_active"))
    perf = performance.select(
        "product_id", "total_orders", "total_units_sold", "total_revenue", "total_margin",
        "avg_selling_price", "completed_revenue", "return_rate", "review_count",
        "avg_rating", "positive_reviews", "negative_reviews").where(
        F.col("product_id").isNotNull())
    stock = inventory.groupBy("product_id").agg(
        F.sum("quantity_available").cast("bigint").alias("inv_available"),
        F.sum("quantity_on_hand").cast("bigint").alias("inv_on_hand"),
        F.sum("quantity_reserved").cast("bigint").alias("inv_reserved"),
    )
    zero_l = F.lit(0).cast("bigint")
    zero_m = F.lit(0).cast("decimal(18,2)")
    available = F.coalesce("inv_available", zero_l)
    return (products
            .join(cat, F.col("category_id") == F.col("c_id"), "left")
            .join(parent, F.col("c_parent") == F.col("pc_id"), "left")
            .join(sup, F.col("supplier_id") == F.col("s_id"), "left")
            .join(perf, "product_id", "left")
            .join(stock, "product_id", "left")
            .select(
                "product_id", "product_name",
                F.col("price").alias("current_price"),
                F.col("cost").alias("unit_cost"),
                F.col("margin").alias("unit_margin"),
                F.col("c_id").alias("category_id"),
                F.col("c_name").alias("category_name"),
                "parent_category_name",
                F.col("s_id").alias("supplier_id"),
                "supplier_name", "supplier_country", "supplier_is_active",
                F.coalesce("total_orders", zero_l).alias("lifetime_orders"),
                F.coalesce("total_units_sold", zero_l).alias("lifetime_units_sold"),
                F.coalesce("total_revenue", zero_m).alias("lifetime_revenue"),
                F.coalesce("total_margin", zero_m).alias("lifetime_margin"),
                "avg_selling_price",
                F.coalesce("completed_revenue", zero_m).alias("completed_revenue"),
                "return_rate",
                F.coalesce("review_count", zero_l).alias("review_count"),
                "avg_rating",
                F.coalesce("positive_reviews", zero_l).alias("positive_reviews"),
                F.coalesce("negative_reviews", zero_l).alias("negative_reviews"),
                available.alias("inventory_available"),
                F.coalesce("inv_on_hand", zero_l).alias("inventory_on_hand"),
                F.coalesce("inv_reserved", zero_l).alias("inventory_reserved"),
                stock_status(available).alias("stock_status"),
                rating_tier("avg_rating").alias("rating_tier"),
                F.col("created_at").alias("product_created_at"),
            ))


def first_purchases(order_items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Earliest order date per (customer, product) over lines of existing
    orders of any status, for the pairs that have a review.

    Reviews are few beside order lines, so lines of other pairs leave before
    the aggregation, and orders of customers without a review before the join.
    """
    reviewed = reviews.select("customer_id", "product_id")
    return (order_items.select("order_id", "product_id")
            .join(orders.select("order_id", "customer_id", "order_date")
                  .join(reviewed.select("customer_id"), "customer_id", "left_semi"), "order_id")
            .join(reviewed, ["customer_id", "product_id"], "left_semi")
            .groupBy("customer_id", "product_id")
            .agg(F.min("order_date").alias("first_purchase_date")))


def fct_reviews(reviews: DataFrame, products: DataFrame, categories: DataFrame,
                customers: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Review fact: sentiment and promoter class from the rating, length class
    from the body, and days since the customer first bought the product
    (negative when the review came first, NULL without a purchase).

    Names and purchases are looked up per customer and product, so that the texts of
    the reviews are shuffled only once."""
    prod = products.select("product_id", "product_name", F.col("category_id").alias("p_cat"))
    cats = categories.select(
        F.col("category_id").alias("c_id"), F.col("category_name").alias("product_category"))
    cust = customers.select("customer_id", F.col("full_name").alias("customer_name"))
    first = first_purchases(order_items, orders, reviews)
    pair = ["customer_id", "product_id"]
    context = (reviews.select(*pair).distinct()
               .join(prod, "product_id", "left")
               .join(cats, F.col("p_cat") == F.col("c_id"), "left")
               .join(cust, "customer_id", "left")
               .join(first, pair, "left")
               .withColumnsRenamed({c: f"_{c}" for c in pair}))
    same_pair = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in pair]
    return (reviews.join(context, same_pair, "left")
            .select(
                "review_id", "product_id", "product_name", "product_category",
                "customer_id", "customer_name", "rating", "review_title", "review_body",
                "is_verified_purchase", "reviewed_at",
                sentiment("rating").alias("sentiment"),
                nps_category("rating").alias("nps_category"),
                F.length("review_body").alias("review_length"),
                review_depth("review_body").alias("review_depth"),
                "first_purchase_date",
                days_between("first_purchase_date", "reviewed_at").alias("days_since_purchase"),
            ))


EVENT_FACT_COLUMNS = [
    "event_id", "order_id", "event_type", "event_timestamp", "event_data", "customer_id",
    "customer_name", "customer_email", "current_order_status", "order_date", "order_total",
    "event_sequence", "is_terminal_negative", "is_successful_completion",
    "previous_event_type", "previous_event_timestamp", "hours_since_previous_event",
]


def order_context(orders: DataFrame, customers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per order: customer, name, email, status, date and line total (0
    without lines, no minimum)."""
    totals = order_items.groupBy("order_id").agg(money_sum("line_total").alias("lines_total"))
    cust = customers.select("customer_id", F.col("full_name").alias("customer_name"),
                            F.col("email").alias("customer_email"))
    return (orders.select("order_id", "customer_id",
                          F.col("order_status").alias("current_order_status"), "order_date")
            .join(cust, "customer_id", "left")
            .join(totals, "order_id", "left")
            .select("order_id", "customer_id", "customer_name", "customer_email",
                    "current_order_status", "order_date",
                    F.coalesce("lines_total", F.lit(0).cast("decimal(18,2)"))
                    .alias("known_order_total")))


def fct_order_events(events: DataFrame, orders: DataFrame, customers: DataFrame,
                     order_items: DataFrame) -> DataFrame:
    """Order-event fact: each event with its order context, sequence number,
    outcome flags and the time since the order's previous event.

    Within an order, events are ordered by time (NULL times last) and then by
    event id, so ties resolve the same way on every run.  The window runs on
    even slices of the events alone (events of unknown orders share the NULL id
    and may be many); the order context joins afterwards.
    """
    ctx = order_context(orders, customers, order_items)
    with_prev = ordered_previous(events, "order_id",
                                 [("event_timestamp", True), ("event_id", False)],
                                 ["event_type", "event_timestamp"])
    prev_ts = F.col("previous_event_timestamp")
    unknown_total = F.lit(0).cast("decimal(18,2)")
    return (with_prev.join(ctx, "order_id", "left")
            .select(
                "event_id", "order_id", "event_type", "event_timestamp", "event_data",
                "customer_id", "customer_name", "customer_email", "current_order_status",
                "order_date",
                F.coalesce("known_order_total", unknown_total).alias("order_total"),
                event_sequence("event_type").alias("event_sequence"),
                is_terminal_negative("event_type").alias("is_terminal_negative"),
                is_successful_completion("event_type").alias("is_successful_completion"),
                "previous_event_type", "previous_event_timestamp",
                hours_between(prev_ts, F.col("event_timestamp"))
                .alias("hours_since_previous_event"),
            ))


def completed_orders(orders_fact: DataFrame) -> DataFrame:
    return orders_fact.where(F.col("order_status") == "completed")


def fct_daily_sales(spark: SparkSession, orders_fact: DataFrame,
                    start: dt.date | str = DEFAULT_SPINE_START,
                    end: dt.date | str = DEFAULT_SPINE_END) -> DataFrame:
    """Daily sales of completed orders on every spine day ``[start, end)``,
    zero-filled, with rolling seven-day and cumulative revenue.

    Only orders inside the spine are aggregated (the filter reaches the scan);
    the windows then run over one row per calendar day.
    """
    first, stop = _as_date(start), _as_date(end)
    in_spine = (F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.lit(stop))
    return calendar_sales(spark, day_totals(orders_fact.where(in_spine)), first, stop)


def day_totals(orders_fact: DataFrame) -> DataFrame:
    """Completed orders by day, for the days that have any."""
    return completed_orders(orders_fact).groupBy("order_date").agg(
        _order_count(orders_fact).alias("d_orders"),
        F.count_distinct("customer_id").alias("d_customers"),
        money_sum("order_total").alias("d_revenue"),
        money_sum("amount_paid").alias("d_collected"),
        money_sum("gross_margin").alias("d_margin"),
        F.sum("total_quantity").cast("bigint").alias("d_items"),
        _mean_total(orders_fact).alias("d_aov"))


def calendar_sales(spark: SparkSession, daily: DataFrame, first: dt.date, stop: dt.date) -> DataFrame:
    """The daily sales mart over :func:`day_totals`, one row for each day in ``[first, stop)``."""
    spine = dim_dates(spark, first, stop).select(F.col("date_key").alias("sale_date"))
    zero_l = F.lit(0).cast("bigint")
    zero_m = F.lit(0).cast("decimal(18,2)")
    filled = (spine.join(daily, F.col("sale_date") == F.col("order_date"), "left")
              .select(
                  "sale_date",
                  F.coalesce("d_orders", zero_l).alias("orders_count"),
                  F.coalesce("d_customers", zero_l).alias("unique_customers"),
                  F.coalesce("d_revenue", zero_m).alias("gross_revenue"),
                  F.coalesce("d_collected", zero_m).alias("collected_revenue"),
                  F.coalesce("d_margin", zero_m).alias("gross_margin"),
                  F.coalesce("d_items", zero_l).alias("items_sold"),
                  F.coalesce("d_aov", F.lit(0.0)).alias("avg_order_value")))
    last7 = Window.orderBy("sale_date").rowsBetween(-6, Window.currentRow)
    to_date = Window.orderBy("sale_date").rowsBetween(Window.unboundedPreceding,
                                                      Window.currentRow)
    return filled.select(
        "*",
        money(F.sum("gross_revenue").over(last7)).alias("rolling_7d_revenue"),
        F.avg("orders_count").over(last7).cast("double").alias("rolling_7d_avg_orders"),
        money(F.sum("gross_revenue").over(to_date)).alias("cumulative_revenue"),
    )


def monthly_revenue(orders_fact: DataFrame) -> DataFrame:
    """Monthly revenue, margin and order counts of completed orders, sorted by
    month; every month with a completed order, inside the spine or not."""
    return (completed_orders(orders_fact)
            .groupBy(month_start("order_date").alias("month")).agg(
                _order_count(orders_fact).alias("total_orders"),
                F.count_distinct("customer_id").alias("unique_customers"),
                money_sum("order_total").alias("gross_revenue"),
                money_sum("amount_paid").alias("collected_revenue"),
                money_sum("gross_margin").alias("total_margin"),
                _mean_total(orders_fact).alias("avg_order_value"),
                F.sum("total_quantity").cast("bigint").alias("items_sold"))
            .withColumn("margin_pct", safe_divide("total_margin",
                                                  F.nullif(F.col("gross_revenue"), F.lit(0))))
            .orderBy(F.asc_nulls_last("month")))
