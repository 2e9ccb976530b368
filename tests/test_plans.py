"""Plan shape: no query pairs every row with every row, runs Python per row,
or reads columns it does not need."""

from __future__ import annotations

import pytest

from shop_testing import folder
from storemart import jobs
from storemart.oracles import REPORT_SQL

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_no_pairs_and_no_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, folder("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.monthly_revenue(spark, folder("sf0.001")))
    payments_scan = [line for line in plan.splitlines()
                     if "FileScan parquet" in line and "payments.parquet" in line]
    assert payments_scan and all("amount" in line for line in payments_scan)
    events_free = "order_events.parquet" not in plan and "reviews.parquet" not in plan
    assert events_free


def test_filters_reach_the_scan(spark):
    plan = _plan(jobs.fct_daily_sales(spark, folder("sf0.001")))
    orders_scan = [line for line in plan.splitlines()
                   if "FileScan parquet" in line and "shop_orders.parquet" in line]
    assert any("GreaterThanOrEqual(order_da" in line for line in orders_scan), orders_scan
    assert all("created_at" not in line.split("ReadSchema")[-1] for line in orders_scan)
