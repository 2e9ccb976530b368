"""Near-duplicate embeddings by randomised-rotation binary codes.

A unit vector is rotated at random and reduced to the signs of its components.
With a stored correction factor, the inner product of such a code with another
rotated vector estimates the cosine without bias, within a known confidence
bound.  Runs of code bits also serve as bucket keys: vectors that share one
are compared, the bound dismisses most pairs, and only the rest are recomputed
exactly in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.llm.grouping import block_pairs, components
from storemart.llm.vectors import usable
from storemart.session import stash

# A pair at cosine 0.98 shares one 16-bit key with probability 0.35, and at
# least one of the 24 with probability 0.9999.
KEY_BITS, KEYS = 16, 24
BOUND_DEVIATIONS = 4.0
BLOCK_ROWS = 512


@lru_cache(maxsize=8)
def rotations(size: int) -> np.ndarray:
    """Random orthogonal matrices, as many as the bucket keys need bits."""
    rng = np.random.default_rng(size)
    count = -(-KEY_BITS * KEYS // size)
    return np.stack([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(count)])


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign codes of the first rotation, their correction factors, bucket keys."""
    turned = np.einsum("rij,nj->nri", rotations(units.shape[1]), units)
    signs = turned > 0
    factors = np.abs(turned[:, 0]).sum(axis=1) / np.sqrt(units.shape[1])
    bits = signs.reshape(len(units), -1)[:, :KEY_BITS * KEYS].reshape(len(units), KEYS, KEY_BITS)
    keys = (bits * (1 << np.arange(KEY_BITS))).sum(axis=2) + (np.arange(KEYS) << KEY_BITS)
    return np.packbits(signs[:, 0], axis=1), factors, keys


def _codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for _, part in batch.groupby(batch["vector"].map(len)):
            rows = np.stack(part["vector"].to_numpy()).astype(np.float64)
            rows /= np.abs(rows).max(axis=1, keepdims=True)  # so squares neither vanish nor overflow
            units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            codes, factors, keys = encode(units)
            out.append(pd.DataFrame({"rep": part["rep"].to_numpy(), "label": part["label"].to_numpy(),
                                     "copies": part["copies"].to_numpy(),
                                     "unit": [u.tobytes() for u in units],
                                     "code": [c.tobytes() for c in codes], "factor": factors,
                                     "keys": list(keys)}))
        if out:
            yield pd.concat(out)


def _compare(cosine: float):
    """Per block pair: the number of links of each member, and joined members."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for bucket, low, high, members in zip(batch["key"], batch["low"], batch["high"], batch["members"]):
                ids = np.array([m["rep"] for m in members], np.int64)
                sizes = np.array([len(m["unit"]) for m in members])
                for size in np.unique(sizes):
                    own = np.flatnonzero(sizes == size)
                    out += _links([members[i] for i in own], ids[own], bucket, low != high, cosine)
            yield pd.DataFrame(out, columns=["rep", "n_links", "linked"]).astype("int64")

    return run


def _links(members: list, ids: np.ndarray, bucket: int, across: bool, cosine: float) -> list:
    units = np.frombuffer(b"".join(m["unit"] for m in members)).reshape(len(members), -1)
    size = units.shape[1]
    codes = np.frombuffer(b"".join(m["code"] for m in members), np.uint8).reshape(len(members), -1)
    signs = (np.unpackbits(codes, axis=1)[:, :size] * 2.0 - 1) / np.sqrt(size)
    factors = np.array([m["factor"] for m in members])
    keys = np.array([m["keys"] for m in members])
    copies = np.array([m["copies"] for m in members])
    blocks = np.array([m["block"] for m in members])
    estimate = signs @ (units @ rotations(size)[0].T).T / factors[:, None]
    # The error of the estimate, for a pair just at the threshold.
    bound = (BOUND_DEVIATIONS * np.sqrt((1 - factors**2).clip(0) / factors**2 * (1 - cosine**2)
                                        / max(size - 1, 1)))
    open_pairs = np.triu(estimate + bound[:, None] >= cosine, 1)
    if across:
        open_pairs &= blocks[:, None] != blocks
    i, j = np.nonzero(open_pairs)
    exact = np.einsum("nd,nd->n", units[i], units[j]) >= cosine
    i, j = i[exact], j[exact]
    # A pair that shares several buckets counts in the first of them only.
    first = (keys[i] == keys[j]).argmax(axis=1) == (bucket >> KEY_BITS) if len(i) else np.empty(0, bool)
    i, j = i[first], j[first]
    counts = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    nearest = ids.copy()
    np.minimum.at(nearest, i, ids[j])
    np.minimum.at(nearest, j, ids[i])
    touched = np.flatnonzero(counts)
    chains = _spanning(len(ids), i, j)
    rows = [(ids[k], counts[k], nearest[k]) for k in touched]
    return rows + [(ids[a], 0, ids[b]) for a, b in chains]


def _spanning(count: int, i: np.ndarray, j: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same members as all of ``(i, j)``, one per member at most."""
    parent = list(range(count))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for a, b in zip(i.tolist(), j.tolist()):
        x, y = root(a), root(b)
        if x != y:
            parent[x] = y
            kept.append((a, b))
    return kept


def vector_duplicates(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link embeddings of one label whose cosine is at least ``cosine``.

    ``vectors`` needs ``vec_id`` (bigint), ``embedding`` (array of numbers) and
    ``label``; other columns are ignored.  Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked with it directly),
    ``component_id`` (smallest vec_id reachable by links) and ``kept``.
    Vectors that are NULL, empty, zero or hold a NULL or non-finite component,
    rows without label and vectors of different lengths are linked with
    nothing.  Equal vectors are linked, also where a vec_id repeats; a row
    without vec_id is kept, with a NULL component, and links with nothing.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", "label", F.when(
        usable(vector) & F.exists(vector, lambda x: x != 0) & F.col("label").isNotNull()
        & F.col("vec_id").isNotNull(), vector).alias("vector"))
    same = ["label", "vector"]
    classes = stash(rows.where("vector is not null").groupBy(*same)
                    .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                    .withColumn("rep", F.xxhash64("label", "vector")), "vector-classes")
    coded = stash(classes.withColumn("label", F.xxhash64("label")).mapInPandas(
        _codes, "rep long, label long, copies long, unit binary, code binary, factor double, keys array<long>"),
        "vector-codes")
    keyed = coded.select("rep", "label", F.explode("keys").alias("key"))
    shared = keyed.groupBy("label", "key").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    met = (keyed.join(shared, ["label", "key"])
           .join(coded.drop("label"), "rep")
           .withColumn("bucket", F.struct("label", "key")))
    found = stash(block_pairs(met, "bucket", "rep", ["copies", "unit", "code", "factor", "keys"], BLOCK_ROWS)
                  .select(F.col("bucket.key").alias("key"), "low", "high", "members")
                  .mapInPandas(_compare(cosine), "rep long, n_links long, linked long"), "vector-links")
    counts = found.groupBy("rep").agg(F.sum("n_links").alias("_links"))
    names = classes.select("rep", F.col("first_id").alias("a"))
    links = (found.select("rep", "linked").join(names, "rep")
             .join(names.select(F.col("rep").alias("linked"), F.col("a").alias("b")), "linked").select("a", "b"))
    own = rows.where("vector is not null").join(classes, same).select("vec_id", "rep", "copies", "first_id")
    # A vec_id with several vectors ties their classes together.
    labels = components(links.unionByName(own.select(F.col("vec_id").alias("a"), F.col("first_id").alias("b"))))
    placed = (own.join(counts, "rep", "left")
              .join(labels.select(F.col("node").alias("vec_id"), "label"), "vec_id", "left")
              .select("vec_id", (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("label", "vec_id").alias("component_id")))
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                F.col("vec_id").alias("component_id"))
    return placed.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings, within each label."""
    return vector_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
