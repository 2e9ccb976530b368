"""Packing of whole texts into as few token sequences as possible.

Texts are encoded once.  Their lengths, at most one count for each length up to
the window, decide a plan of full windows (see :mod:`sequence_plan`).  The plan
deals out places by length; a text takes the place whose number equals its own
number among all texts of its length.  These numbers come from counts per task,
so texts of a very common length are numbered in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemart.llm.bpe import text_ids, tokenizer_path
from storemart.llm.sequence_plan import Filling, plan_windows
from storemart.session import stash

WINDOW = 2048
END_OF_DOCUMENT = 0
ENCODED_AT_ONCE = 512
NUMBER_BITS = 50   # room for the number of a text among those of its length

ENCODED = ("doc_id long, piece int, start long, length int, ids binary, ids_crc32 long, "
           "task int, number_in_task long")


def cut_lengths(tokens: int) -> list[int]:
    """Lengths of a document's pieces: full windows, but for the first piece."""
    first = (tokens - 1) % WINDOW + 1
    return [first, *[WINDOW] * ((tokens - first) // WINDOW)]


class Places:
    """The planned places, found by a text's length and number."""

    def __init__(self, plan: list[Filling]) -> None:
        rows, taken, sequence = [], np.zeros(WINDOW + 1, np.int64), 0
        for filling in plan:
            offset = 0
            for length, count in zip(filling.lengths, filling.counts):
                rows.append(((length << NUMBER_BITS) + int(taken[length]), sequence, filling.windows, offset))
                taken[length] += count * filling.windows
                offset += length * count
            sequence += filling.windows
        self.first, self.sequence, self.windows, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each text."""
        key = (lengths << NUMBER_BITS) + numbers
        row = np.searchsorted(self.first, key, "right") - 1
        turn, window = np.divmod(key - self.first[row], self.windows[row])
        return self.sequence[row] + window, self.offset[row] + turn * lengths


def encoded_pieces(docs: DataFrame, tokenizer: str | None) -> DataFrame:
    """The pieces of all documents, numbered within each task by length."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, task = tokenizer_path(tokenizer), TaskContext.get().partitionId()
        numbers = [0] * (WINDOW + 1)
        for batch in batches:
            for at in range(0, len(batch), ENCODED_AT_ONCE):
                part, rows = batch.iloc[at:at + ENCODED_AT_ONCE], []
                for doc_id, text in zip(part["doc_id"].astype("Int64"), part["text"]):
                    ids, start = np.append(text_ids(text or "", path), END_OF_DOCUMENT).astype("<u4"), 0
                    for piece, length in enumerate(cut_lengths(len(ids))):
                        own = ids[start:start + length].tobytes()
                        rows.append((doc_id, piece, start, length, own, crc32(own), task, numbers[length]))
                        numbers[length] += 1
                        start += length
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "ids_crc32", "task",
                                                  "number_in_task"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(run, ENCODED)


def pack_whole_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack the token ids of all documents into few sequences of at most 2048.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Every text is encoded and followed by id 0; a NULL text counts as empty and
    gives that id alone.  Only documents of more than 2048 ids are cut, into
    pieces of 2048; the first may be shorter.  Repeated rows and doc_ids are
    packed one by one.  Returns one row per piece: ``doc_id``, ``piece`` from 0,
    ``start`` (ids of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit) and their checksum ``ids_crc32``,
    ``sequence_id`` and ``offset`` in the sequence, which has no gaps.
    """
    pieces = stash(encoded_pieces(docs, tokenizer), "pieces")
    counts = stash(pieces.groupBy("length", "task").agg(F.count("*").alias("texts")), "piece-counts")
    texts = np.zeros(WINDOW + 1, np.int64)
    for length, total in counts.groupBy("length").agg(F.sum("texts")).collect():  # at most one row per length
        texts[length] = total
    places = docs.sparkSession.sparkContext.broadcast(Places(plan_windows(texts)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.find(length.to_numpy(np.int64), number.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier_tasks = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("texts").over(earlier_tasks), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["length", "task"]).withColumn(
        "place", place("length", F.col("before") + F.col("number_in_task")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32",
                         "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every stored document lies, with a checksum of its ids."""
    return pack_whole_documents(spark.read.parquet(f"{folder}/documents.parquet")).drop("ids")
