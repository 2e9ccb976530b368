"""Hard negatives for contrastive training: vectors of another label that score
nearly as high with an anchor as its positives do.

Anchors are sent to all tasks in blocks of bounded size.  Two passes over the
vectors follow for each block: the first finds the positives, the second the best
scores inside the window that each positive's score opens.  Scores come from exact
matrix products in residues (see :mod:`residues`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemart.llm.residues import products
from storemart.llm.vectors import usable
from storemart.session import stash

BLOCK_COMPONENTS = 1 << 22   # numbers in the anchors sent to every task at once
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 2048, 512
NONE = -(2**63 - 1)          # below every score that counts

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


class TopLists:
    """The ``k`` highest (score, id) of each list; ties go to the smaller id."""

    def __init__(self, lists: int, k: int) -> None:
        self.scores = np.full((lists, k), NONE)
        self.ids = np.zeros((lists, k), np.int64)

    def offer(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Add one row of scores for each list from ``first`` on; NONE is left out."""
        own, k = slice(first, first + len(scores)), self.scores.shape[1]
        floor = self.scores[own, -1]
        if scores.shape[1] > k:
            floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero((scores >= floor[:, None]) & (scores > NONE))
        if not len(row):
            return
        row = np.concatenate([np.repeat(np.arange(len(scores)), k), row])
        score = np.concatenate([self.scores[own].ravel(), scores[row[len(scores) * k:], column]])
        vec_id = np.concatenate([self.ids[own].ravel(), ids[column]])
        order = np.lexsort((vec_id, -score, row))
        row, score, vec_id = row[order], score[order], vec_id[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = place < k
        self.scores[first + row[kept], place[kept]] = score[kept]
        self.ids[first + row[kept], place[kept]] = vec_id[kept]


class Anchors:
    """Anchors of one vector length with the score windows of their lists.

    A list holds the positives of one anchor, or the negatives of one anchor and
    positive.  ``lists`` has the columns anchor_id, low and high (scores allowed).
    """

    def __init__(self, rows: pd.DataFrame, lists: pd.DataFrame) -> None:
        rows = rows.sort_values("vec_id")
        self.ids, self.labels = rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
        self.vectors = np.stack(rows["vector"].to_numpy()).astype(np.int64)
        self.lists = lists[lists["anchor_id"].isin(self.ids)].sort_values("anchor_id", kind="stable")
        self.anchor = np.searchsorted(self.ids, self.lists["anchor_id"].to_numpy(np.int64))
        self.low, self.high = self.lists["low"].to_numpy(np.int64), self.lists["high"].to_numpy(np.int64)

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool,
               best: TopLists) -> None:
        for at in range(0, len(self.ids), ANCHORS_AT_ONCE):
            own = slice(at, at + ANCHORS_AT_ONCE)
            scores = products(self.vectors[own], vectors)
            fits = (self.labels[own, None] == labels) == same_label
            scores[~fits | (self.ids[own, None] == ids)] = NONE
            first, end = np.searchsorted(self.anchor, [at, at + ANCHORS_AT_ONCE])
            for start in range(first, end, ANCHORS_AT_ONCE):
                some = slice(start, min(start + ANCHORS_AT_ONCE, end))
                offered = scores[self.anchor[some] - at]
                offered[(offered < self.low[some, None]) | (offered > self.high[some, None])] = NONE
                best.offer(start, offered, ids)


def _by_length(batch: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
    return iter(batch.groupby(batch["vector"].map(len)))


def _best_in_task(blocks: dict[int, Anchors], same_label: bool, k: int) -> Callable:
    """The best ``k`` rows of each list among the rows of one task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {length: TopLists(len(block.lists), k) for length, block in blocks.items()}
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                for length, rows in _by_length(batch.iloc[at:at + ROWS_AT_ONCE]):
                    if length in blocks:
                        blocks[length].search(rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64),
                                              np.stack(rows["vector"].to_numpy()).astype(np.int64), same_label,
                                              best[length])
        for length, block in blocks.items():
            row, place = np.nonzero(best[length].scores > NONE)
            found = block.lists.iloc[row][["anchor_id", "positive_id", "positive_score"]]
            yield found.assign(vec_id=best[length].ids[row, place], score=best[length].scores[row, place])

    return run


def _search(rows: DataFrame, anchors: pd.DataFrame, lists: pd.DataFrame, same_label: bool, k: int,
            purpose: str) -> DataFrame:
    """The best ``k`` rows of every list, stored, with their ``rank`` from 1."""
    context = rows.sparkSession.sparkContext
    sent = context.broadcast({length: Anchors(own, lists) for length, own in _by_length(anchors)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _best_in_task(sent.value, same_label, k)(batches)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    found = stash(rows.mapInPandas(run, FOUND).withColumn("rank", F.row_number().over(order))
                  .where(F.col("rank") <= k), purpose)
    sent.destroy()  # the result is stored, so no lost executor asks for the block again
    return found


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """The best negatives for every anchor and each of its positives.

    Both frames have ``vec_id`` (bigint), ``label`` (a whole number) and
    ``vector`` (array of whole numbers whose inner products fit into 64 bits);
    other columns are ignored.  An anchor's positives are the ``positives`` other
    rows of its label with the highest inner products.  The negatives of each are
    the ``negatives`` highest-scoring rows of other labels whose score is at least
    ``low_percent`` and at most ``high_percent`` of the positive's.  Ties go to the
    smaller vec_id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; anchors without a positive, or
    without a negative in the window, give no row.  Rows with a NULL in any of the
    three columns take no part, only vectors of equal length meet, and a vec_id
    that repeats counts once, with its smallest label and vector.
    """
    def prepared(rows: DataFrame, purpose: str) -> DataFrame:
        complete = rows.where("vec_id is not null and label is not null and size(vector) > 0")
        return stash(complete.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"),
                                                                   "vector")).alias("_row"))
                     .select("vec_id", "_row.label", "_row.vector"), purpose)

    rows, asked = prepared(vectors, "vectors"), prepared(anchors, "anchors")
    size = asked.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks, found = -(-size // BLOCK_COMPONENTS), []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if not len(own):
            continue
        everything = own[["vec_id"]].set_axis(["anchor_id"], axis=1).assign(
            positive_id=0, positive_score=0, low=NONE, high=2**63 - 1)
        best = _search(rows, own, everything, True, positives, "positives").toPandas()
        pairs = pd.DataFrame({"anchor_id": best["anchor_id"], "positive_id": best["vec_id"],
                              "positive_score": best["score"]})
        pairs["low"] = [-(-low_percent * score // 100) for score in pairs["positive_score"].tolist()]
        pairs["high"] = [high_percent * score // 100 for score in pairs["positive_score"].tolist()]
        found.append(_search(rows, own, pairs, False, negatives, "negatives"))
    result = rows.sparkSession.createDataFrame([], FOUND + ", rank int")
    for part in found:
        result = result.unionByName(part)
    return result.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                         F.col("score").alias("negative_score"))


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth of the given embeddings, in steps of 1/256.

    ``embeddings`` needs ``vec_id``, ``embedding`` and ``label``; rows with a NULL
    label or an unusable vector (NULL, or with a NULL or infinite component) take no part.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.where(usable(vector)).select(
        "vec_id", "label", F.transform(vector, lambda x: F.floor(x * 256)).alias("vector"))
    return hard_negatives(rows, rows.where("vec_id % 50 = 0"))
