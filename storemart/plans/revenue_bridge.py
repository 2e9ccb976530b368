"""From the value of all order lines to the revenue of the daily sales mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.macros import money_sum


def revenue_bridge(m) -> DataFrame:
    """Order lines, orders and value by the first reason that keeps a line out
    of the reported revenue (``reported`` when nothing does) and order status.

    Every reason but a missing quantity or price concerns the whole order, so
    lines are summed per order first; lines without an order cost one row per task.
    """
    valued = F.col("line_total").isNotNull()
    per_order = m.stg_order_items.groupBy("order_id").agg(
        F.count_if(valued).alias("valued_lines"), F.count_if(~valued).alias("other_lines"),
        money_sum("line_total").alias("total"))
    orders = m.stg_orders.select(F.col("order_id").alias("known_id"), "order_status", "order_date")
    day = F.col("order_date")
    reason = (F.when(F.col("known_id").isNull(), "unknown_order")
              .when(F.coalesce("total", F.lit(0)) < F.lit(m.min_order_amount), "below_minimum")
              .when(~F.col("order_status").eqNullSafe("completed"), "not_completed")
              .when(day.isNull() | (day < F.lit(m.spine_start)) | (day >= F.lit(m.spine_end)), "outside_calendar")
              .otherwise("reported"))
    parts = F.array(
        F.struct(F.lit("no_value").alias("reason"), F.col("other_lines").alias("lines"),
                 F.lit(None).cast("decimal(18,2)").alias("amount")),
        F.struct(reason.alias("reason"), F.col("valued_lines").alias("lines"), F.col("total").alias("amount")))
    return (per_order.join(orders, F.col("order_id") == F.col("known_id"), "left")
            .select("order_id", "order_status", F.inline(parts)).where(F.col("lines") > 0)
            .groupBy("reason", "order_status").agg(
                F.sum("lines").alias("lines"), F.count("order_id").alias("orders"),
                money_sum("amount").alias("amount")))
