"""Resolving parent links of an adjacency list to full ancestor chains.

Pointer doubling: every node keeps the highest ancestor reached so far and
the path down from it.  Each round joins a node to the state of that
ancestor, so the distance covered at least doubles and a chain of depth d
resolves in about log2(d) rounds of one shuffle join each, independent of
how many nodes there are.  Every round is stored in the shared folder,
which keeps the plan short and lets a lost executor recompute only one
round.

Chains that never reach a root (cycles) are recognised once a node has
followed more links than there are nodes.  Ids are therefore followed first,
and paths of labels are built only for chains that end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.session import stash

OPEN, ROOT, BROKEN, CYCLE = "open", "root", "broken", "cycle"


def resolve_ancestry(nodes: DataFrame, node: str = "id", parent: str = "parent_id",
                     label: str = "name", separator: str = " > ") -> DataFrame:
    """Full ancestor chain of every node.

    Output: ``node_id``, ``root_id``, ``depth`` (links followed), ``path``
    (labels from the root down to the node, joined by ``separator``) and
    ``broken``.  A link to a missing node ends the chain at the last existing
    node, reported as root with ``broken`` true.  Nodes on or leading into a
    cycle get NULL root, depth and path, and ``broken`` true.
    """
    base = nodes.select(F.col(node).alias("node_id"), F.col(parent).alias("parent_id"),
                        F.coalesce(F.col(label).cast("string"), F.lit("")).alias("label"))
    ids = _follow(base.withColumn("label", F.lit(None).cast("string")), separator)
    caught = ids.where(F.col("status") == CYCLE)
    ended = _follow(base.join(caught.select("node_id"), "node_id", "left_anti"), separator)
    return ended.unionByName(caught).select(
        "node_id",
        F.when(F.col("status") != CYCLE, F.col("top_id")).cast("bigint").alias("root_id"),
        F.when(F.col("status") != CYCLE, F.col("depth")).cast("int").alias("depth"),
        "path", F.col("status").isin(BROKEN, CYCLE).alias("broken"))


def _follow(base: DataFrame, separator: str) -> DataFrame:
    """State of every node once no chain is open.  Without labels, paths stay NULL."""
    total = base.count()
    known = base.select(F.col("node_id").alias("next_id"), F.lit(True).alias("next_known"))
    state = (base.join(known, F.col("parent_id") == F.col("next_id"), "left")
             .select(
                 "node_id",
                 F.col("node_id").alias("top_id"),
                 F.col("label").alias("path"),
                 F.lit(0).alias("depth"),
                 F.col("parent_id").alias("next_id"),
                 F.when(F.col("parent_id").isNull(), F.lit(ROOT))
                  .when(F.col("next_known").isNull(), F.lit(BROKEN))
                  .otherwise(F.lit(OPEN)).alias("status")))
    state = stash(state, "ancestry")

    while True:
        open_rows = state.where(F.col("status") == OPEN).limit(1).count()
        if open_rows == 0:
            break
        up = state.select(
            F.col("node_id").alias("u_node"), F.col("top_id").alias("u_top"),
            F.col("path").alias("u_path"), F.col("depth").alias("u_depth"),
            F.col("next_id").alias("u_next"), F.col("status").alias("u_status"))
        stepped = state.join(
            up, (F.col("status") == OPEN) & (F.col("next_id") == F.col("u_node")), "left")
        moving = F.col("status") == OPEN
        new_depth = F.col("depth") + F.lit(1) + F.col("u_depth")
        state = stepped.select(
            "node_id",
            F.when(moving, F.col("u_top")).otherwise(F.col("top_id")).alias("top_id"),
            F.when(moving, F.concat(F.col("u_path"), F.lit(separator), F.col("path")))
             .otherwise(F.col("path")).alias("path"),
            F.when(moving, new_depth).otherwise(F.col("depth")).alias("depth"),
            F.when(moving, F.col("u_next")).otherwise(F.col("next_id")).alias("next_id"),
            F.when(moving & (new_depth > F.lit(total)), F.lit(CYCLE))
             .when(moving, F.col("u_status"))
             .otherwise(F.col("status")).alias("status"),
        )
        state = stash(state, "ancestry")
    return state
