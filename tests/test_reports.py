"""Reports that follow single orders, accounts and events, against plain
Python over the same rows; and what their plans may read."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from shop_testing import folder
from storemart import jobs
from storemart.operators.hierarchy import resolve_ancestry
from storemart.plans.backlog import OPEN_STAGES
from storemart.functions.classifiers import LIFECYCLE_EVENT_TYPES
from storemart.session import new_work_dir
from storemart.sources.raw import SchemaMismatch, check_file_schema
from storemart.sources.schemas import RAW_SCHEMAS

SHOP = "sf0.001"
WITHOUT_PAYMENTS = (
    "daily_sales_by_category", "top_products_by_month", "discount_impact_by_category", "stock_cover_days",
    "product_demand_forecast", "customer_country_revenue", "approx_daily_unique_customers",
    "order_value_quantiles_monthly", "daily_customer_sketches", "negative_margin_orders", "dim_customers",
    "customer_segment_summary", "monthly_revenue_yoy", "dq_negative_totals")


def scans(df, table: str) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


@pytest.mark.parametrize("name", WITHOUT_PAYMENTS)
def test_reports_without_payment_columns_leave_payments_unread(spark, name):
    assert not scans(getattr(jobs, name)(spark, folder(SHOP)), "payments")


def test_line_reports_read_lines_once_and_event_reports_skip_payloads(spark):
    assert len(scans(jobs.daily_sales_by_category(spark, folder(SHOP)), "order_items")) == 1
    events = scans(jobs.order_lifecycle_funnel(spark, folder(SHOP)), "order_events")
    assert events and not any("event_data" in line for line in events)


def test_revenue_bridge_adds_up(spark):
    rows = jobs.revenue_bridge(spark, folder(SHOP)).collect()
    lines = jobs.stg_order_items(spark, folder(SHOP)).collect()
    assert sum(r.lines for r in rows) == len(lines)
    assert sum(r.amount or 0 for r in rows) == sum(line.line_total or 0 for line in lines)
    shown = jobs.fct_daily_sales(spark, folder(SHOP)).collect()
    assert sum(r.amount for r in rows if r.reason == "reported") == sum(r.gross_revenue for r in shown)


def test_customer_master_merges_accounts(spark):
    accounts = jobs.stg_customers(spark, folder(SHOP)).collect()
    people = defaultdict(list)
    for a in accounts:
        people[(a.email or "").strip().lower() or a.customer_id].append(a.customer_id)
    got = jobs.customer_master(spark, folder(SHOP)).collect()
    assert {r.master_customer_id: r.accounts for r in got} == {min(ids): len(ids) for ids in people.values()}
    single = jobs.dim_customers(spark, folder(SHOP)).collect()
    assert sum(r.lifetime_revenue for r in got) == sum(r.lifetime_revenue for r in single)
    assert sum(r.lifetime_orders for r in got) == sum(r.lifetime_orders for r in single)


def test_daily_backlog_equals_a_replay_of_every_day(spark):
    known = {o.order_id for o in jobs.stg_orders(spark, folder(SHOP)).collect()}
    per_order = defaultdict(list)
    for e in jobs.stg_order_events(spark, folder(SHOP)).collect():
        if e.order_id in known and e.event_timestamp and e.event_type in LIFECYCLE_EVENT_TYPES:
            per_order[e.order_id].append((e.event_timestamp, e.event_id, e.event_type))
    got = {(r.day, r.stage): r for r in jobs.daily_order_backlog(spark, folder(SHOP)).collect()}
    assert len(got) == 365 * len(OPEN_STAGES)
    for day in (dt.date(2024, 1, 1), dt.date(2024, 6, 30), dt.date(2024, 12, 30)):
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        waits = defaultdict(list)
        for events in per_order.values():
            before = [e for e in events if e[0] < midnight]
            if before:
                at, _, stage = max(before)
                waits[stage].append((midnight - at).total_seconds() / 3600)
        for stage in OPEN_STAGES:
            row, expected = got[(day, stage)], waits[stage]
            assert row.orders == len(expected)
            assert row.mean_wait_hours == (pytest.approx(sum(expected) / len(expected)) if expected else None)


def test_forecast_is_as_good_as_a_flat_rate_and_never_negative(spark):
    weeks = jobs.product_demand_forecast_accuracy(spark, folder("sf0.01")).collect()
    assert Counter(w.week for w in weeks) == Counter([1, 2, 3, 4])
    assert sum(w.rmse ** 2 for w in weeks) <= 1.03 ** 2 * sum(w.baseline_rmse ** 2 for w in weeks)
    assert jobs.product_demand_forecast(spark, folder("sf0.01")).where("forecast_units < 0").count() == 0


def test_nodes_leading_into_a_loop_build_no_paths(spark):
    chain = [(i, i + 1, "n" * 50) for i in range(1, 1500)] + [(1500, 1499, "loop"), (2000, None, "root"), (2001, 2000, "leaf")]
    got = {r.node_id: r for r in resolve_ancestry(
        spark.createDataFrame(chain, "id long, parent_id long, name string")).collect()}
    assert len(got) == 1502 and all(got[i].broken and got[i].path is None for i in range(1, 1501))
    assert (got[2001].path, got[2001].root_id, got[2001].depth) == ("root > leaf", 2000, 1)


def test_strict_reads_check_every_part_file(spark):
    schema = RAW_SCHEMAS["order_items"]
    rows = spark.createDataFrame([], schema)
    for bad in (rows.withColumn("quantity", rows.quantity.cast("bigint")), rows.drop("quantity")):
        path = new_work_dir(spark, "parts")
        bad.write.parquet(path)
        with pytest.raises(SchemaMismatch):
            check_file_schema(spark, path, schema)
    mixed = new_work_dir(spark, "parts")
    rows.write.parquet(mixed)
    check_file_schema(spark, mixed, schema)
    rows.withColumn("quantity", rows.quantity.cast("string")).write.mode("append").parquet(mixed)
    with pytest.raises(SchemaMismatch):
        check_file_schema(spark, mixed, schema)


def test_run_parameters_change_the_marts(spark):
    few = jobs.fct_orders(spark, folder(SHOP), min_order_amount=500)
    assert few.where("order_total < 500").count() == 0
    assert jobs.fct_daily_sales(spark, folder(SHOP), spine_start="2024-03-01", spine_end="2024-03-08").count() == 7
    later = jobs.dim_customers(spark, folder(SHOP), as_of="2025-01-11").agg({"days_since_last_order": "min"})
    usual = jobs.dim_customers(spark, folder(SHOP)).agg({"days_since_last_order": "min"})
    assert later.first()[0] == usual.first()[0] + 10
