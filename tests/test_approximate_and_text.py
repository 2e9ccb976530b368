"""Queries without an exact statement, checked against brute-force answers."""

from __future__ import annotations

import bisect
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shop_testing import folder
from storemart import jobs


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_daily_unique_customers_within_error(spark, data):
    completed = jobs.fct_orders(spark, folder(data)).where(F.col("order_status") == "completed")
    exact = {r.order_date: r for r in completed.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c")).collect()}
    got = {r.sale_date: r for r in jobs.approx_daily_unique_customers(spark, folder(data))
           .collect()}
    assert set(got) == set(exact)
    for day, row in got.items():
        truth = exact[day].c
        assert row.orders == exact[day].n
        allowed = 1 if truth < 10 else 0.1 * truth
        assert abs(row.approx_customers - truth) <= allowed, (day, row.approx_customers, truth)


def test_order_value_quantiles_rank_error(spark):
    months = defaultdict(list)
    for r in jobs.fct_orders(spark, folder("sf0.1")).where("order_status = 'completed'") \
            .select("order_date", "order_total").collect():
        months[r.order_date.replace(day=1)].append(r.order_total)
    got = {r.month: r for r in jobs.order_value_quantiles_monthly(spark, folder("sf0.1"))
           .collect()}
    assert set(got) == set(months)
    for month, values in months.items():
        values.sort()
        n = len(values)
        assert got[month].orders == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[month], col)
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            slack = max(1.0, 0.01 * n)
            assert lo <= q * n + slack and hi >= q * n - slack, (month, col, v)


def test_email_duplicates_match_brute_force(spark):
    rows = jobs.stg_customers(spark, folder("odd")).select("customer_id", "email").collect()
    groups = defaultdict(list)
    for r in rows:
        if r.email is None:
            continue
        key = re.sub(r"^\s+|\s+$", "", r.email).lower()
        if key:
            groups[key].append((r.customer_id, r.email))
    expected = {k: v for k, v in groups.items() if len(v) >= 2}
    got = {r.normalized_email: r for r in jobs.customer_email_duplicates(spark, folder("odd"))
           .collect()}
    assert set(got) == set(expected)
    for key, members in expected.items():
        row = got[key]
        ids = sorted(i for i, _ in members)
        assert row.accounts == len(members) and list(row.customer_ids) == ids
        assert row.first_customer_id == ids[0]
        assert row.variants == len({e for _, e in members})


def test_daily_sketches_merge_to_monthly_counts(spark):
    sketches = jobs.daily_customer_sketches(spark, folder("sf0.01"))
    merged = {r.month: r.n for r in sketches.groupBy(F.trunc("sale_date", "month").alias("month"))
              .agg(F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias("n")).collect()}
    exact = {r.month: r.n for r in jobs.fct_orders(spark, folder("sf0.01"))
             .where(F.col("order_status") == "completed")
             .groupBy(F.trunc("order_date", "month").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(merged) == set(exact)
    for month, n in exact.items():
        assert abs(merged[month] - n) <= max(1, 0.1 * n)


def test_sentiment_scores_cover_every_review(spark):
    scores = jobs.review_sentiment_scores(spark, folder("sf0.01"))
    reviews = jobs.stg_reviews(spark, folder("sf0.01"))
    assert scores.count() == reviews.count()
    assert scores.where(F.col("predicted").isNull()).count() == 0
    assert {r.predicted for r in scores.select("predicted").distinct().collect()} <= \
        {"positive", "neutral", "negative"}


def test_monthly_revenue_equals_daily_sales_inside_the_spine(spark):
    daily = jobs.fct_daily_sales(spark, folder("sf0.01"))
    # December 2024 is cut short by the spine's excluded end date
    per_month = {r.month: r for r in daily.groupBy(F.trunc("sale_date", "month").alias("month"))
                 .agg(F.sum("orders_count").alias("orders"), F.sum("gross_revenue").alias("gross"),
                      F.sum("collected_revenue").alias("collected"),
                      F.sum("gross_margin").alias("margin"), F.sum("items_sold").alias("items"))
                 .collect()}
    monthly = {r.month: r for r in jobs.monthly_revenue(spark, folder("sf0.01")).collect()}
    months = [m for m in per_month if m.month != 12]
    assert len(months) == 11
    for month in months:
        d, m = per_month[month], monthly[month]
        assert (d.orders, d.gross, d.collected, d.margin, d.items) == \
            (m.total_orders, m.gross_revenue, m.collected_revenue, m.total_margin, m.items_sold)


def test_weekly_sales_add_up_to_the_spine(spark):
    weekly = jobs.weekly_sales(spark, folder("sf0.01")).collect()
    daily = jobs.fct_daily_sales(spark, folder("sf0.01"))
    total = daily.agg(F.sum("gross_revenue"), F.count(F.lit(1))).first()
    assert sum(r.gross_revenue for r in weekly) == total[0]
    assert sum(r.days for r in weekly) == total[1] == 365
    assert all(r.week_start.weekday() == 0 for r in weekly)
