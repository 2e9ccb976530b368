"""Fill-in-the-middle examples: texts whose middle part is moved to the end.

Texts are handled as UTF-8 bytes.  A rolling hash cuts them into chunks where
their content says so, hence passages that documents share fall into equal
chunks.  Each chunk is looked at once per task: a memo, which compares whole
chunks, keeps how many characters start in it and whether it holds a mark.
Adding up these counts tells which chunk holds a cut; only there characters
are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.llm.bpe import content_chunks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MEMO_CHUNKS = 20_000
ROWS_AT_ONCE = 256

EXAMPLE = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def character_starts(chunk: bytes) -> np.ndarray:
    """Where characters start in UTF-8 bytes: everywhere but at continuation bytes."""
    return np.flatnonzero(np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80)


def marked(data: bytes) -> bool:
    return PREFIX in data or SUFFIX in data or MIDDLE in data


class ChunkMemo:
    """Characters that start in a chunk, and whether it holds a mark, by its content."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, bool]] = {}

    def __getitem__(self, chunk: bytes) -> tuple[int, bool]:
        found = self.known.get(chunk)
        if found is None:
            found = len(character_starts(chunk)), marked(chunk)
            if len(self.known) >= MEMO_CHUNKS:
                del self.known[next(iter(self.known))]
            self.known[chunk] = found
        return found


class MeasuredText:
    """A text with the characters and bytes before each of its chunks."""

    def __init__(self, data: bytes, memo: ChunkMemo) -> None:
        self.data, self.chunks = data, content_chunks(data)
        summaries = [memo[chunk] for chunk in self.chunks]
        self.characters = np.cumsum([0, *(count for count, _ in summaries)])
        self.bytes = np.cumsum([0, *map(len, self.chunks)])
        # A mark can also lie across the border of two chunks.
        self.marked = any(m for _, m in summaries) or any(
            marked(data[max(0, at - 2):at + 2]) for at in self.bytes[1:-1].tolist())

    def __len__(self) -> int:
        return int(self.characters[-1])

    def place(self, character: int) -> int:
        """The byte at which the given character starts."""
        if character == len(self):
            return len(self.data)
        chunk = int(np.searchsorted(self.characters, character, "right")) - 1
        starts = character_starts(self.chunks[chunk])
        return int(self.bytes[chunk] + starts[character - self.characters[chunk]])


def example(data: bytes, draws: list[int], memo: ChunkMemo, plain_from: int, spm_below: int) -> tuple:
    """Length, form, prefix and middle characters and the bytes of one example."""
    text = MeasuredText(data, memo)
    one, two, kept, order = draws
    if not data or text.marked or kept % 100 >= plain_from:
        return len(text), "plain", None, None, data
    first, last = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    start, end = text.place(first), text.place(last)
    prefix, middle, suffix = data[:start], data[start:end], data[end:]
    if order % 100 < spm_below:
        return len(text), "spm", first, last - first, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return len(text), "psm", first, last - first, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Turn every text into a fill-in-the-middle example.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n`` (characters), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.  Both cuts, the form
    and the order are drawn from the hash of ``seed`` and the doc_id, so a
    repeated run or row gives the same example; rows without doc_id share their
    draws.  Of all texts, ``plain_percent`` stay as they are (form 'plain', cuts
    NULL), as do empty and NULL texts (output '') and texts that hold one of the
    marks <P>, <S> and <M>.  The others give prefix, suffix, middle ('psm') or,
    for ``spm_percent`` of them, suffix, prefix, middle ('spm').
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = ChunkMemo()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows = [example(data or b"", own, memo, 100 - plain_percent, spm_percent) for data, own in zip(
                    part.column("text").cast(pa.binary()).to_pylist(), part.column("draws").to_pylist())]
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text", draws.alias("draws")).mapInArrow(run, EXAMPLE)


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of the example made of every stored document."""
    examples = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
