"""Grouping at scale: members of unbounded groups met block by block, and the
connected components of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.session import stash


def block_pairs(rows: DataFrame, group: str, item: str, payload: list[str],
                block_rows: int, size: Column | None = None, block_size: int = 1) -> DataFrame:
    """Bring every two members of a group together without gathering the group.

    ``rows`` holds one row per (group, item).  A group of ``n`` members is cut
    into ``ceil(n / block_rows)`` blocks, and each pair of blocks becomes one
    row whose ``members`` array holds ``(block, item, *payload)`` structs, so
    no row holds more than about twice ``block_rows`` members however large
    the group is.  Where members differ much in ``size``, a group is cut into
    more blocks, so that one holds about ``block_size`` in all.  ``low`` and ``high`` name the two blocks: where they are
    equal, all pairs inside are new; where they differ, the pairs across are.
    Groups of one member give no row.
    """
    total = F.sum(F.lit(0) if size is None else size)
    sizes = (rows.groupBy(group)
             .agg(F.count("*").alias("_members"),
                  F.ceil(F.greatest(F.count("*") / block_rows, total / block_size)).cast("int").alias("_blocks"))
             .where("_members > 1"))
    placed = (rows.join(sizes, group)
              .withColumn("block", F.pmod(F.xxhash64(F.col(item), F.lit(7)), F.col("_blocks")).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    return (placed.groupBy(group, F.least("block", "_other").alias("low"),
                           F.greatest("block", "_other").alias("high"))
            .agg(F.collect_list(F.struct("block", item, *payload)).alias("members"))
            .where(F.size("members") > 1))


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id: columns ``node``, ``label``.

    ``links`` has two bigint columns ``a`` and ``b``.  Each round maps every id
    to the first of itself and its neighbours and contracts the links.  What
    comes first is the smallest id in one round, which settles stars at once,
    and in the next the smallest hash, which shortens chains by a constant
    factor also where ids ascend along them.  So few rounds suffice for links of
    any shape.  Only distributed joins and minima run; rounds are stored, which
    keeps plans short and survives lost executors.
    """
    edges = stash(links.where("a <> b").select(F.least("a", "b").alias("a"),
                                               F.greatest("a", "b").alias("b")).distinct(), "links")
    maps: list[DataFrame] = []
    while not edges.isEmpty():
        def place(name: str, turn: int = len(maps)) -> Column:
            return F.xxhash64(name, F.lit(turn)) if turn % 2 else F.col(name)

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min_by("b", place("b")).alias("_near"), F.min(place("b")).alias("_place"))
        nearest = stash(first.select(F.col("a").alias("node"), F.when(F.col("_place") < place("a"), F.col("_near"))
                                     .otherwise(F.col("a")).alias("label")), "nearest")
        maps.append(nearest)
        left = nearest.select(F.col("node").alias("a"), F.col("label").alias("_a"))
        right = nearest.select(F.col("node").alias("b"), F.col("label").alias("_b"))
        edges = stash(edges.join(left, "a").join(right, "b").where("_a <> _b")
                      .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
                      .distinct(), "links")
    if not maps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    rounds, final = len(maps), maps.pop()
    while maps:
        later = final.select(F.col("node").alias("label"), F.col("label").alias("_final"))
        final = maps.pop().join(later, "label", "left").select(
            "node", F.coalesce("_final", "label").alias("label"))
    if rounds == 1:
        return final
    smallest = final.groupBy("label").agg(F.min("node").alias("_smallest"))
    return final.join(smallest, "label").select("node", F.col("_smallest").alias("label"))
