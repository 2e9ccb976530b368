"""Every query that has a SQL statement returns exactly what the statement
returns, on the regular data and on the data set with nulls and repeats."""

from __future__ import annotations

import pytest

from shop_testing import compare, duck_for, folder
from storemart import jobs
from storemart.oracles import REPORT_KEYS, REPORT_SQL



@pytest.fixture(scope="module")
def duck_regular(spark):
    return duck_for(folder("sf0.01"), spark)


@pytest.fixture(scope="module")
def duck_odd(spark):
    return duck_for(folder("odd"), spark)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_query_matches_sql(spark, duck_regular, name):
    df = getattr(jobs, name)(spark, folder("sf0.01"))
    assert compare(df, duck_regular, REPORT_SQL[name], REPORT_KEYS[name]) >= 0


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_query_matches_sql_on_odd_rows(spark, duck_odd, name):
    df = getattr(jobs, name)(spark, folder("odd"))
    assert compare(df, duck_odd, REPORT_SQL[name], REPORT_KEYS[name]) >= 0


def test_suite_reports_all_declared_tests(spark, duck_regular):
    rows = jobs.dq_suite(spark, folder("sf0.01")).collect()
    assert len(rows) == 103
    got = {(r.table, r.column, r.test): (r.failures, r.status) for r in rows}
    assert len(got) == 103
    repeated_ids = duck_regular.execute(
        "SELECT count(*) FROM (SELECT id FROM payments GROUP BY id HAVING count(*) > 1)"
    ).fetchall()[0][0]
    assert got[("payments", "id", "unique")] == (repeated_ids, "fail" if repeated_ids else "pass")
    assert got[("stg_payments", "payment_id", "unique")] == (0, "pass")
    assert got[("dim_dates", "date_key", "unique")] == (0, "pass")
    unpaid = duck_regular.execute(
        "SELECT count(*) FROM shop_orders o WHERE status = 'completed' AND NOT EXISTS "
        "(SELECT 1 FROM payments p WHERE p.order_id = o.id AND p.status = 'success')"
    ).fetchall()[0][0]
    assert got[("stg_orders", "order_id", "completed_orders_have_payment")][0] == unpaid
