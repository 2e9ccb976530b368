"""Bounded training samples, and texts cut into pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.llm.shingles import mix64, shingle_set

LONGEST_EXAMPLE = 200_000   # characters; longer texts are not chosen for training, which bounds its memory


def remainder(doc_id: str | Column, parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % parts


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one, that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text`` and ``y`` of at most ``per_class`` documents labelled 0 and 1 each.

    Documents of the held-out fold (remainder 0 of 5) never enter.
    """
    usable = (labels.where(F.col(label).isin(0, 1) & (remainder("doc_id", 5) != 0))
              .select(F.col("doc_id").alias("_labelled"), F.col(label).cast("int").alias("y")).distinct())
    ordered = [usable.where(F.col("y") == y).orderBy(F.xxhash64("_labelled"), "_labelled").limit(per_class)
               for y in (0, 1)]
    chosen = F.broadcast(ordered[0].unionByName(ordered[1]))  # at most twice per_class small rows
    return docs.select("doc_id", "text").where("text is not null").join(
        chosen, F.col("doc_id") == F.col("_labelled")).select("text", "y")


def without_copies(sample: DataFrame) -> DataFrame:
    """One of most groups of near copies in a sample with ``text`` and ``y``.

    Copies would make chance words of one text look typical of its label.  Texts
    that share the smallest hash of their shingles, under either of two orders,
    count as copies; unrelated texts never do.
    """
    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, 3) for text in batch["text"]]
            yield batch.assign(_one=[int(s.min() >> 1) if len(s) else -1 for s in sets],
                               _two=[int(mix64(s).min() >> 1) if len(s) else -1 for s in sets])

    rows = sample.select("text", "y").mapInPandas(keyed, "text string, y int, _one long, _two long")
    return rows.dropDuplicates(["y", "_one"]).dropDuplicates(["y", "_two"]).select("text", "y")


def pieces(text: str, size: int) -> Iterator[str]:
    """The text in parts of at most ``size`` characters, cut at a space where there is one."""
    start = 0
    while start < len(text):
        end = start + size
        if end < len(text):
            space = text.rfind(" ", start + 1, end)
            end = space if space > 0 else end
        yield text[start:end]
        start = end
