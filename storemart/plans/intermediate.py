"""Intermediate models: business logic shared by the marts, never stored.

Child tables are always aggregated to the parent's grain before they are
joined, so a join never multiplies rows and every aggregation is combined
map-side before its shuffle (a hot product or a reseller customer costs one
partial row per task, not one row per line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.classifiers import price_type
from storemart.functions.macros import mean, money, money_sum, safe_divide


# The columns of staged payments that the payment summary of an order needs.
PAYMENT_SUMMARY_INPUT = ("order_id", "amount", "payment_method", "payment_status")


def order_line_metrics(order_lines: DataFrame) -> DataFrame:
    """Per order: line count, units and line total.  Works on staged or
    enriched lines; lines without an order form a NULL group that joins
    nothing."""
    return order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_sum("line_total").alias("order_total"),
    )


def order_payment_metrics(payments: DataFrame) -> DataFrame:
    """Per order, over staged payments (one row per payment id): the amount
    of successful payments, their number, and the greatest method and status
    text.  One aggregation serves both the reconciliation and the order
    fact.  Greatest means binary string order; NULLs are ignored."""
    ok = F.col("payment_status") == "success"
    return payments.groupBy("order_id").agg(
        money_sum(F.when(ok, F.col("amount"))).alias("amount_paid"),
        F.count_if(ok).alias("successful_payments"),
        F.max("payment_method").alias("payment_method"),
        F.max("payment_status").alias("payment_status"),
    )


def _reconcile(orders: DataFrame, lines: DataFrame, paid: DataFrame,
               extra_line_cols: tuple[str, ...] = (),
               extra_paid_cols: tuple[str, ...] = ()) -> DataFrame:
    zero = F.lit(0).cast("decimal(18,2)")
    joined = (orders.join(lines, "order_id", "left").join(paid, "order_id", "left"))
    order_total = F.coalesce(F.col("order_total"), zero)
    amount_paid = F.coalesce(F.col("amount_paid"), zero)
    return joined.select(
        "customer_id", "order_id", "order_status", "order_date", "shipping_date",
        "days_to_ship",
        F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce(F.col("total_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        order_total.alias("order_total"),
        amount_paid.alias("amount_paid"),
        money(order_total - amount_paid).alias("amount_outstanding"),
        "created_at",
        *extra_line_cols, *extra_paid_cols,
    )


def int_customer_orders(orders: DataFrame, order_items: DataFrame,
                        payments: DataFrame) -> DataFrame:
    """Every order with its line totals reconciled against successful payments.

    Inputs are the staged orders, order lines and payments.  Lines and
    payments of unknown orders drop out; an order without lines or payments
    shows zeros.
    """
    paid = order_payment_metrics(payments).select("order_id", "amount_paid")
    return _reconcile(orders, order_line_metrics(order_items), paid)


def int_order_items_enriched(order_items: DataFrame, products: DataFrame,
                             categories: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every order line with its product, category, cost, margin and price class,
    and the columns of the lines named in ``keep``.

    The joins are left to adaptive execution: broadcast when the catalogue is
    small, otherwise a shuffled join with the best-selling product's partition
    split.
    """
    prod = products.select(
        "product_id", "product_name", "category_id", "supplier_id",
        F.col("price").alias("current_price"), F.col("cost").alias("unit_cost"))
    cats = categories.select("category_id", "category_name", "parent_category_id")
    line_cost = money(F.col("quantity") * F.col("unit_cost"))
    return (order_items.join(prod, "product_id", "left")
            .join(cats, "category_id", "left")
            .select(
                "order_item_id", "order_id", "product_id", "product_name", "category_id",
                "category_name", "parent_category_id", "supplier_id", "quantity",
                "unit_price", "current_price", "unit_cost", "line_total",
                line_cost.alias("line_cost"),
                money(F.col("line_total") - line_cost).alias("line_margin"),
                price_type("unit_price", "current_price").alias("price_type"),
                *keep,
            ))


def lines_with_status(items_enriched: DataFrame, orders: DataFrame) -> DataFrame:
    """Enriched lines of existing orders with the order's status and date;
    lines of unknown orders drop out."""
    return items_enriched.join(orders.select("order_id", "order_status", "order_date",
                                             "customer_id"), "order_id")


def product_review_metrics(reviews: DataFrame) -> DataFrame:
    """Per product: review count, mean rating and positive, negative and
    verified counts."""
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        mean("rating").alias("avg_rating"),
        F.count_if(F.col("rating") >= 4).alias("positive_reviews"),
        F.count_if(F.col("rating") <= 2).alias("negative_reviews"),
        F.count_if(F.col("is_verified_purchase")).alias("verified_reviews"),
    )


def int_product_performance(items_enriched: DataFrame, orders: DataFrame,
                            reviews: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sales, review and stock metrics for every product sold at least once.

    Sales count lines of existing orders of any status.  A product that was
    reviewed or stocked but never sold has no row here.

    Lines travel with a hash in place of the product's texts, which come back once per
    product.  Distinct orders are counted in as many slices of the orders as there are
    shuffle partitions, so that no task holds the orders of many lines.
    """
    texts = F.xxhash64(F.col("product_name").isNull(), "product_name", "category_name")
    items = items_enriched.where(F.col("order_id").isNotNull()).withColumn("_texts", texts)
    named = items.select(F.col("product_id").alias("_product"), F.col("_texts").alias("_named"), "product_name",
                         "category_name").distinct()
    slices = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    measures = items.select("order_id", "product_id", "_texts", "quantity", "unit_price", "line_total", "line_cost",
                            "line_margin", (F.col("price_type") == "discounted").alias("_discounted"))
    lines = lines_with_status(measures.repartition(slices, "order_id"), orders)
    status = F.col("order_status")
    sales = lines.groupBy("product_id", "_texts").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        money_sum("line_total").alias("total_revenue"),
        money_sum("line_cost").alias("total_cost"),
        money_sum("line_margin").alias("total_margin"),
        mean("unit_price").alias("avg_selling_price"),
        money_sum(F.when(status == "completed", F.col("line_total")).otherwise(0))
        .alias("completed_revenue"),
        money_sum(F.when(F.col("_discounted"), F.col("line_total")).otherwise(0))
        .alias("discounted_revenue"),
        safe_divide(F.sum(F.when(status == "returned", F.col("quantity")).otherwise(0)),
                    F.nullif(F.sum("quantity"), F.lit(0))).alias("return_rate"),
    )
    stock = inventory.groupBy("product_id").agg(
        F.sum("quantity_available").cast("bigint").alias("inventory_available"),
        F.sum("quantity_reserved").cast("bigint").alias("inventory_reserved"),
        F.bool_or("is_below_reorder_point").alias("needs_reorder"),
    )
    zero = F.lit(0).cast("bigint")
    return (sales.join(named, F.col("product_id").eqNullSafe(F.col("_product")) & (F.col("_texts") == F.col("_named")))
            .join(product_review_metrics(reviews), "product_id", "left")
            .join(stock, "product_id", "left")
            .select(
                "product_id", "product_name", "category_name", "total_orders",
                "total_units_sold", "total_revenue", "total_cost", "total_margin",
                "avg_selling_price", "completed_revenue", "discounted_revenue", "return_rate",
                F.coalesce("review_count", zero).alias("review_count"),
                "avg_rating",
                F.coalesce("positive_reviews", zero).alias("positive_reviews"),
                F.coalesce("negative_reviews", zero).alias("negative_reviews"),
                F.coalesce("verified_reviews", zero).alias("verified_reviews"),
                F.coalesce("inventory_available", zero).alias("inventory_available"),
                F.coalesce("inventory_reserved", zero).alias("inventory_reserved"),
                F.coalesce("needs_reorder", F.lit(False)).alias("needs_reorder"),
            ))
