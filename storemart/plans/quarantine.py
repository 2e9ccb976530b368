"""Enforcing the constraints of the source schema on files, which enforce none.

Tables are judged parents first, so each is read once with all rejections of its
parents known.  Only where a table refers to itself do rejections spread in rounds, and
each round looks at the rows under the latest rejections alone.  Whether a parent exists
and whether it was rejected comes from bitmaps of its ids, so no child table is shuffled
for a parent whose ids fit into a broadcast.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.operators.keysets import key_set, with_membership
from storemart.operators.quality import range_condition
from storemart.plans.checks import DECLARED_LENGTHS, RAW_REFERENCES
from storemart.session import stash
from storemart.sources.raw import RawTables
from storemart.sources.schemas import RAW_TABLES, TABLES_WITH_REPEATS

VALUE, MISSING, REJECTED = "value", "missing_parent", "rejected_parent"

REFERENCES = (*RAW_REFERENCES, ("categories", "parent_category_id", "categories"),
              ("reviews", "product_id", "products"), ("reviews", "customer_id", "customers"))
NAMED_TABLES = ("categories", "suppliers")   # their names must not be NULL


def breaks_value_rule(table: str) -> Column:
    """Whether a row breaks a rule about its own columns; NULL breaks only not-null rules."""
    rules = [F.length(column) > limit for t, column, limit in DECLARED_LENGTHS if t == table]
    if table in NAMED_TABLES:
        rules.append(F.col("name").isNull())
    if table == "reviews":
        rules.append(range_condition("rating", 1, 5))
    return reduce(lambda a, b: a | b, [F.coalesce(rule, F.lit(False)) for rule in rules], F.lit(False))


def later_holders(rows: DataFrame, column: str) -> DataFrame:
    """Ids of rows whose non-NULL ``column`` a row with a lower id holds too."""
    first = (rows.where(F.col(column).isNotNull()).groupBy(column)
             .agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1"))
    return rows.join(first, column).where(F.col("id") > F.col("_first")).select("id")


def rejected_ids(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``id`` and ``reason`` of the rows of a table that break a rule.

    ``parents`` holds the key sets ``known`` and ``rejected`` of the tables before it.
    """
    own = [column for child, column, parent in REFERENCES if child == table and parent == table]
    others = [(column, parent) for child, column, parent in REFERENCES if child == table and parent != table]
    kept = ["id", *own, *(column for column, _ in others), *(["email"] if table == "customers" else [])]
    judged = rows.select(*kept, breaks_value_rule(table).alias("_bad"))
    judged = judged.distinct() if table in TABLES_WITH_REPEATS else judged
    missing, refused = F.lit(False), F.lit(False)
    known = key_set(rows, "id")
    for i, (column, parent) in enumerate([*others, *((column, table) for column in own)]):
        names = {"known": f"_known{i}"} if parent == table else {"known": f"_known{i}", "rejected": f"_rejected{i}"}
        judged = with_membership(judged, column, known if parent == table else parents[parent], names)
        missing = missing | (F.col(column).isNotNull() & ~F.col(f"_known{i}"))
        refused = refused | (F.col(f"_rejected{i}") if parent != table else F.lit(False))
    reason = F.when(F.col("_bad"), VALUE).when(missing, MISSING).when(refused, REJECTED)
    found = judged.select("id", reason.alias("reason")).where("reason is not null")
    if table == "customers":
        others_kept = judged.where(~F.col("_bad")).select("id", "email")
        found = found.unionByName(later_holders(others_kept, "email").withColumn("reason", F.lit(VALUE)))
    for column in own:
        found = _spread(rows.select("id", F.col(column).alias("_parent")), found)
    return found


def _spread(links: DataFrame, found: DataFrame) -> DataFrame:
    """Add the rows under rejected rows, at any depth."""
    found = latest = stash(found, "spread")
    while not latest.isEmpty():
        below = links.join(latest.select(F.col("id").alias("_parent")), "_parent").select("id")
        latest = stash(below.join(found, "id", "left_anti").distinct().withColumn("reason", F.lit(REJECTED)), "spread")
        found = found.unionByName(latest)
    return found


def quarantine_invalid_rows(raw: RawTables, target: str) -> DataFrame:
    """Split every raw table into valid rows and rows set aside.

    ``{target}/accepted/{table}.parquet`` holds the valid rows, in the layout that
    :class:`RawTables` reads; ``{target}/rejected/{table}.parquet`` holds the others with
    their ``reason``.  A row is rejected if it breaks a rule about its own columns
    ('value'; of several customers with one email, the lowest id keeps it), if a row it
    refers to does not exist ('missing_parent') or was rejected ('rejected_parent').
    Accepted rows therefore refer to accepted rows only.  Exact repeats share their fate
    and stay repeated.  Returns ``table_name``, ``id`` and ``reason`` of each rejected id.
    """
    parents: dict[str, DataFrame] = {}
    report = []
    for table in RAW_TABLES:   # parents stand before their children
        rows = raw(table)
        found = stash(rejected_ids(rows, table, parents), f"rejected-{table}")
        accepted, rejected = (os.path.join(target, kind, f"{table}.parquet") for kind in ("accepted", "rejected"))
        rows.join(found, "id", "left_anti").select(*rows.columns).write.mode("overwrite").parquet(accepted)
        rows.join(found, "id").select(*rows.columns, "reason").write.mode("overwrite").parquet(rejected)
        if any(parent == table for _, _, parent in REFERENCES):
            ids = rows.select("id", F.lit(False).alias("_out")).unionByName(found.select("id", F.lit(True).alias("_out")))
            parents[table] = stash(key_set(ids, "id", known=F.lit(True), rejected=F.col("_out")), f"ids-{table}")
        report.append(found.select(F.lit(table).alias("table_name"), "id", "reason"))
    return reduce(DataFrame.unionByName, report)
