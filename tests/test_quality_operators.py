"""The generic data tests on small, deliberately broken tables."""

from __future__ import annotations

from decimal import Decimal
from storemart.plans.checks import DataTest, run_suite


def _table(spark):
    # made-up rows: a repeated id, a NULL id, a NULL and an unknown status
    return spark.createDataFrame(
        [(1, "a", "ok", 5), (1, "b", "ok", 0), (2, "a", None, -3), (None, "c", "BAD", 7),
         (3, "c", "bad ", None)], "id long, code string, status string, qty int")


def test_suite_counts_like_data_tests(spark):
    tables = {"t": _table(spark), "p": spark.createDataFrame([(1,), (2,)], "id long")}
    tests = (DataTest("t", "id", "unique"), DataTest("t", "id", "not_null"),
             DataTest("t", "status", "accepted_values", ("ok", "bad")),
             DataTest("t", "qty", "accepted_range", (1, None, True)),
             DataTest("t", "id", "relationships", ("p", "id")),
             DataTest("p", "id", "unique"))
    got = [(r.test, r.failures, r.status) for r in run_suite(tables, tests).collect()]
    assert got == [("unique", 1, "fail"), ("not_null", 1, "fail"),
                   ("accepted_values", 2, "fail"), ("accepted_range", 2, "fail"),
                   ("relationships", 1, "fail"), ("unique", 0, "pass")]
