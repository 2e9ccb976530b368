"""Text quality by a byte-level convolutional network.

Learned filters slide over the bytes of a text and over a second channel that
marks bytes repeating what stood shortly before.  Overlapping chunks that cover
the whole text are max-pooled; the mean and the maximum over the chunks are
combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.llm.samples import LONGEST_EXAMPLE, labelled_sample, pieces, remainder, without_copies

SAMPLE_PER_CLASS = 1500
FILTERS, WIDTH, STRIDE = 8, 6, 2
CHUNK = 256           # filter positions pooled together
LONGEST_REPEAT = 32   # bytes between repetitions that the second channel notices
ROUNDS, BATCH, RATE = 10, 64, 0.03
PIECE = 1 << 17


def repeats(data: np.ndarray) -> np.ndarray:
    """For every ``STRIDE``-th byte, whether the eight bytes from it on also stood
    at most ``LONGEST_REPEAT`` bytes before."""
    eight = data.astype(np.uint64)
    for step in (1, 2, 4):
        eight = eight[:-step] | eight[step:] << np.uint64(8 * step)
    places = np.zeros(LONGEST_REPEAT + len(eight), np.uint64)
    places[LONGEST_REPEAT:] = eight
    own = eight[::STRIDE]
    seen = np.zeros(len(own), bool)
    for back in range(1, LONGEST_REPEAT + 1):
        seen |= places[LONGEST_REPEAT - back:][:len(eight):STRIDE] == own
    return seen


class QualityNetwork:
    """Filters as one table of byte responses per position, and a dense layer."""

    def __init__(self) -> None:
        rng = np.random.default_rng(3)
        self.parts = {"bytes": rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
                      "repeat": rng.normal(0, 0.5, FILTERS).astype(np.float32),
                      "shift": np.zeros(FILTERS, np.float32),
                      "dense": rng.normal(0, 0.3, 2 * FILTERS).astype(np.float32),
                      "bias": np.zeros(1, np.float32)}

    def inputs(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of a text, padded to whole chunks, and its repeats."""
        raw = text.encode("utf-8", "replace")
        chunks = max(1, -(-len(raw) // (CHUNK * STRIDE)))
        data = np.full(chunks * CHUNK * STRIDE + 8, 32, np.uint8)
        data[:len(raw)] = np.frombuffer(raw, np.uint8)
        again = repeats(data)[:chunks * CHUNK]
        again[max(0, (len(raw) - 7) // STRIDE):] = False  # padding repeats itself
        return data, again

    def _responses(self, data: np.ndarray, again: np.ndarray) -> np.ndarray:
        """Filter responses by half chunk, place and filter."""
        out = again[:, None] * self.parts["repeat"] + self.parts["shift"]
        for j in range(WIDTH):
            out += self.parts["bytes"][j].take(data[j:j + len(again) * STRIDE:STRIDE], axis=0)
        return out.reshape(-1, CHUNK // 2, FILTERS)

    def pooled(self, text: str) -> np.ndarray:
        """Largest response of each filter in each chunk, at least 0.

        Each chunk begins in the middle of the one before it.
        """
        halves = (self._responses(*self.inputs(part)).max(axis=1) for part in pieces(text, PIECE))
        return np.concatenate([np.maximum(np.maximum(half[1:], half[:-1]), 0) for half in halves]
                              or [np.zeros((1, FILTERS), np.float32)])

    def score(self, text: str | None) -> float:
        chunks = self.pooled(text or "")
        joined = np.concatenate([chunks.mean(axis=0), chunks.max(axis=0)])
        return float(1 / (1 + np.exp(-np.clip(joined @ self.parts["dense"] + self.parts["bias"][0], -30, 30))))

    def _slopes(self, examples: list[tuple[np.ndarray, np.ndarray, float]]) -> dict[str, np.ndarray]:
        slopes = {name: np.zeros_like(part) for name, part in self.parts.items()}
        each = np.arange(FILTERS)
        for data, again, y in examples:
            responses = self._responses(data, again)
            place = responses.argmax(axis=1)
            half = np.arange(len(place))[:, None]
            best, at = responses[half, place, each], half * (CHUNK // 2) + place
            later = best[1:] > best[:-1]
            best, at = np.where(later, best[1:], best[:-1]), np.where(later, at[1:], at[:-1])
            pooled = np.maximum(best, 0)
            top = pooled.argmax(axis=0)
            joined = np.concatenate([pooled.mean(axis=0), pooled[top, each]])
            error = 1 / (1 + np.exp(-np.clip(joined @ self.parts["dense"] + self.parts["bias"][0], -30, 30))) - y
            slopes["dense"] += error * joined
            slopes["bias"] += error
            back = np.tile(error * self.parts["dense"][:FILTERS] / len(best), (len(best), 1))
            back[top, each] += error * self.parts["dense"][FILTERS:]
            back *= best > 0
            slopes["shift"] += back.sum(axis=0)
            slopes["repeat"] += (back * again[at]).sum(axis=0)
            for j in range(WIDTH):
                np.add.at(slopes["bytes"][j], (data[at * STRIDE + j], np.broadcast_to(each, at.shape)), back)
        return slopes

    def fit(self, texts: list[str], good: list[int]) -> QualityNetwork:
        """Gradient descent (Adam) on the log loss.

        Without examples of both kinds every text gets the score 0.5.
        """
        if len(set(good)) < 2:
            self.parts["dense"][:] = 0
            return self
        examples = [(*self.inputs(text), float(y)) for text, y in zip(texts, good)]
        rng = np.random.default_rng(9)
        mean = {name: np.zeros_like(part) for name, part in self.parts.items()}
        square = {name: np.zeros_like(part) for name, part in self.parts.items()}
        step = 0
        for _ in range(ROUNDS):
            order = rng.permutation(len(examples))
            for at in range(0, len(order), BATCH):
                own = order[at:at + BATCH]
                step += 1
                for name, slope in self._slopes([examples[i] for i in own]).items():
                    slope /= len(own)
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.01 * (slope**2 - square[name])
                    self.parts[name] -= (RATE * (mean[name] / (1 - 0.9**step))
                                         / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityNetwork:
    """Learn from at most ``SAMPLE_PER_CLASS`` good and as many bad whole texts.

    Texts of more than ``LONGEST_EXAMPLE`` characters are not chosen.
    """
    chosen = labelled_sample(docs.where(F.length("text") <= LONGEST_EXAMPLE), labels, "quality", SAMPLE_PER_CLASS)
    sample = without_copies(chosen).orderBy("text", "y").toPandas()
    return QualityNetwork().fit(list(sample["text"]), list(sample["y"]))


def quality_scores(docs: DataFrame, model: QualityNetwork, column: str = "quality") -> DataFrame:
    """Probability that each whole text is of good quality, added as ``column``.

    ``docs`` needs ``text``; all its columns are kept, but for one named
    like ``column``, which is replaced.  NULL and empty texts are scored alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(sent.value.score).astype(float)

    return docs.withColumn(column, score("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all stored documents; a fifth of them is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))
