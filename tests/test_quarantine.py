"""Enforced constraints, on a small shop of edge cases and on data with NULLs and repeats."""

from __future__ import annotations

import pytest

from shop_testing import folder
from storemart.plans.quarantine import REFERENCES, quarantine_invalid_rows
from storemart.session import new_work_dir
from storemart.sources.raw import RawTables
from storemart.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def plain_rejections(tables: dict[str, dict[int, dict]]) -> set[tuple]:
    """The rules, applied row by row until nothing changes."""
    from storemart.plans.checks import DECLARED_LENGTHS
    found: dict[tuple, str] = {}
    for table, rows in tables.items():
        for i, row in rows.items():
            long = any(t == table and row[c] is not None and len(row[c]) > n for t, c, n in DECLARED_LENGTHS)
            unnamed = table in ("categories", "suppliers") and row["name"] is None
            rating = row.get("rating")
            if long or unnamed or (rating is not None and not 1 <= rating <= 5):
                found[table, i] = "value"
    emails = set()
    for i, row in sorted(tables["customers"].items()):
        if ("customers", i) not in found and row["email"] is not None:
            if row["email"] in emails:
                found["customers", i] = "value"
            emails.add(row["email"])
    for reason in ("missing_parent", "rejected_parent"):
        changed = True
        while changed:
            changed = False
            for child, column, parent in REFERENCES:
                for i, row in tables[child].items():
                    key = row[column]
                    bad = key is not None and (key not in tables[parent] if reason == "missing_parent"
                                               else (parent, key) in found)
                    if bad and (child, i) not in found:
                        found[child, i], changed = reason, True
    return {(table, i, reason) for (table, i), reason in found.items()}


@pytest.mark.parametrize("place", ["small shop", "odd", "sf0.001"])
def test_rejections_and_their_laws(spark, small_shop, place):
    raw = RawTables(spark, small_shop if place == "small shop" else folder(place))
    target = new_work_dir(spark, "quarantine")
    found = [tuple(r) for r in quarantine_invalid_rows(raw, target).collect()]
    tables = {t: {r["id"]: r.asDict() for r in raw(t).collect()} for t in RAW_TABLES}
    assert len(found) == len(set(found)) and set(found) == plain_rejections(tables)
    accepted = RawTables(spark, f"{target}/accepted")
    for table in RAW_TABLES:
        out = spark.read.parquet(f"{target}/rejected/{table}.parquet")
        assert accepted(table).unionByName(out.drop("reason")).exceptAll(raw(table)).isEmpty()
        assert accepted(table).count() + out.count() == raw(table).count()
        assert {("x", *r) for r in out.select("id", "reason").collect()} == {
            ("x", i, reason) for t, i, reason in found if t == table}
    assert quarantine_invalid_rows(accepted, new_work_dir(spark, "again")).isEmpty()


def test_rejections_spread_down_a_deep_tree_but_not_around_a_loop(spark):
    made = new_work_dir(spark, "made-up-shop")
    rows = [(1, "x" * 101, None, None, None), *[(i, "below", i - 1, None, None) for i in range(2, 9)],
            (20, "loop", 21, None, None), (21, "loop", 20, None, None), (22, "gone", 99, None, None),
            (23, "under gone", 22, None, None)]
    for table, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows if table == "categories" else [], schema).write.parquet(f"{made}/{table}.parquet")
    found = quarantine_invalid_rows(RawTables(spark, made), new_work_dir(spark, "quarantine")).collect()
    assert {(r["id"], r["reason"]) for r in found} == {
        (1, "value"), *((i, "rejected_parent") for i in range(2, 9)), (22, "missing_parent"), (23, "rejected_parent")}
