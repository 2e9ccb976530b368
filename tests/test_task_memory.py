"""Tasks stay small however many order lines there are."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from storemart import jobs
from storemart.plans.checks import DataTest, run_suite, suite_tables
from storemart.plans.intermediate import int_product_performance


def sliced(mart) -> bool:
    """Whether order lines are dealt by order into as many slices as there are shuffle partitions."""
    plan = mart._jdf.queryExecution().executedPlan().toString()
    slices = mart.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return bool(re.search(rf"hashpartitioning\(order_id#\d+L?, {slices}\), REPARTITION_BY_NUM", plan))


def test_product_dimension_counts_orders_in_slices(spark, small_shop):
    assert sliced(jobs.dim_products(spark, small_shop))


def test_products_that_share_an_id_keep_their_own_names(spark, small_shop):
    m = jobs.models(spark, small_shop)
    lines = spark.createDataFrame(
        [(1, 7, "a", None), (1, 7, "a", None), (2, 7, None, "a"), (2, 7, "a", ""), (3, None, None, None), (9, 7, "a", None)],
        "order_id long, product_id long, product_name string, category_name string")
    cents = F.lit(1).cast("decimal(18,2)")
    lines = lines.select("*", F.lit(2).alias("quantity"), F.lit("regular").alias("price_type"), *[
        cents.alias(c) for c in ("unit_price", "line_total", "line_cost", "line_margin")])
    orders = spark.sql("select id order_id, 'completed' order_status, date'2024-01-01' order_date, 1L customer_id "
                       "from values (1L), (2L), (3L) as o(id)")
    found = int_product_performance(lines, orders, m.stg_reviews, m.stg_inventory)
    rows = found.select("product_id", "product_name", "category_name", "total_orders", "total_units_sold").collect()
    assert {tuple(r) for r in rows} == {(7, "a", None, 1, 4), (7, None, "a", 1, 2), (7, "a", "", 1, 2),
                                        (None, None, None, 1, 2)} and len(rows) == 4


def test_product_performance_counts_orders_in_slices(spark, small_shop):
    assert sliced(jobs.int_product_performance(spark, small_shop))


def test_quality_suite_reads_products_whose_orders_were_counted_in_slices(spark, small_shop):
    m = jobs.models(spark, small_shop)
    assert sliced(suite_tables(m.raw, m)["dim_products"])


def test_unique_keys_are_not_held_one_by_one(spark):
    keys = spark.range(1000)
    suite = run_suite({"t": keys}, (DataTest("t", "id", "unique"),))
    assert [tuple(r) for r in suite.collect()] == [("t", "id", "unique", 0, "pass")]
    assert "keys=[id#" not in suite._jdf.queryExecution().executedPlan().toString()


def test_review_texts_are_shuffled_once(spark, small_shop):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")   # as with large tables
    try:
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plan = jobs.fct_reviews(spark, small_shop)._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert len(shuffled) > 1 and sum("review_body" in columns for columns in shuffled) == 1
