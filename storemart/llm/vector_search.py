"""Exact search for the vectors with the largest inner products.

Vectors are grouped by length.  For each query and bucket, the score still to
be beaten divided by the largest length in the bucket gives a local cosine
threshold.  Above 1 it rules the bucket out; when it is high, the query's
leading coordinate rules out most vectors; otherwise their lengths do.  Only
the remaining products are computed, in exact integer arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemart.llm.vectors import usable
from storemart.session import stash

QUERY_BLOCK = 16384   # queries sent to every task at once
BUCKET_ROWS = 1024
COORDINATE_FROM = 0.7  # local cosine threshold from which coordinates prune better than lengths


class _Best:
    """The ``k`` best (score, id) found so far for every query."""

    def __init__(self, queries: int, k: int) -> None:
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        scores, ids = np.append(self.scores[query], scores), np.append(self.ids[query], ids)
        top = np.lexsort((ids, -scores))[:k]
        self.scores[query], self.ids[query] = scores[top], ids[top]


def search_bucket(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  best: _Best) -> None:
    """Offer the vectors of one bucket, longest first, to every query."""
    lengths = np.linalg.norm(rows, axis=1)
    query_lengths = np.linalg.norm(queries, axis=1)
    floor = best.scores[:, -1]
    with np.errstate(divide="ignore", invalid="ignore"):
        local = np.where(query_lengths * lengths[0] > 0, floor / (query_lengths * lengths[0]),
                         np.where(floor > 0, np.inf, -np.inf))
        directions = np.where(lengths[:, None] > 0, rows / lengths[:, None], 0.0)
    slack = 1e-9
    focus = np.abs(queries).argmax(axis=1)
    for q in np.flatnonzero(local <= 1 + slack):
        if local[q] >= COORDINATE_FROM:
            near, lead = min(local[q], 1.0), queries[q, focus[q]] / query_lengths[q]
            spread = math.sqrt(max(0.0, (1 - near**2) * (1 - lead**2)))
            # Vectors within the angle of the threshold have this coordinate at least.
            side = directions[:, focus[q]] * np.sign(lead)
            chosen = np.flatnonzero(side >= abs(lead) * near - spread - slack)
        elif local[q] > 0:
            chosen = np.arange(np.searchsorted(-lengths, -(floor[q] / query_lengths[q] * (1 - slack)), "right"))
        else:
            chosen = np.arange(len(rows))
        chosen = chosen[ids[chosen] != query_ids[q]]
        if len(chosen):
            scores = rows[chosen] @ queries[q]
            keep = scores >= floor[q]
            best.add(q, scores[keep], ids[chosen][keep])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query.

    Both frames have ``vec_id`` (bigint) and ``vector`` (array of whole
    numbers, small enough for products below 2**53).  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller vec_id.
    Candidates with the query's own vec_id, rows without vec_id or vector and
    vectors of another length are left out; a vec_id that repeats among the
    queries is asked once, with its smallest vector.

    Every block of queries is a broadcast of at most about ``QUERY_BLOCK``
    rows and meets each candidate once, where it is stored.  Blocks follow one
    another, and each is released before the next is sent.
    """
    spark = vectors.sparkSession
    asked = (queries.where("vec_id is not null and vector is not null").groupBy("vec_id")
             .agg(F.min("vector").alias("vector")))
    sizes = {r["_size"]: r["_n"] for r in asked.groupBy(F.size("vector").alias("_size"))
             .agg(F.count("*").alias("_n")).collect()}
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for size, count in sorted(sizes.items()):
        blocks = -(-count // QUERY_BLOCK)
        for block in range(blocks):
            part = asked.where((F.size("vector") == size)
                               & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toPandas()
            if not len(part):
                continue
            sent = spark.sparkContext.broadcast((part["vec_id"].to_numpy(np.int64),
                                                 np.stack(part["vector"].to_numpy()).astype(np.float64)))

            def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
                query_ids, rows = sent.value
                best = _Best(len(query_ids), k)
                for batch in batches:
                    members = np.stack(batch["vector"].to_numpy()).astype(np.float64)
                    ids = batch["vec_id"].to_numpy(np.int64)
                    longest = np.argsort(-np.linalg.norm(members, axis=1), kind="stable")
                    for at in range(0, len(ids), BUCKET_ROWS):
                        bucket = longest[at:at + BUCKET_ROWS]
                        search_bucket(rows, query_ids, members[bucket], ids[bucket], best)
                query, place = np.nonzero(np.isfinite(best.scores))
                yield pd.DataFrame({"query_id": query_ids[query], "vec_id": best.ids[query, place],
                                    "score": best.scores[query, place].astype(np.int64)})

            found = found.unionByName(stash(
                vectors.where((F.size("vector") == size) & F.col("vec_id").isNotNull())
                .select("vec_id", "vector").mapInPandas(search, "query_id long, vec_id long, score long"), "matches"))
            sent.destroy()  # the matches are stored, so no lost executor asks for the block again
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth stored embedding among all others."""
    vector = F.col("embedding").cast("array<double>")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(usable(vector)).select(
        "vec_id", F.transform(vector, lambda x: F.floor(x * 1024)).alias("vector"))
    return top_products(rows, rows.where("vec_id % 100 = 0"))
