"""Byte-level BPE encoding and decoding with chunks reused across documents.

A rolling hash cuts texts where their content says so, hence passages that
documents share fall into equal chunks, whatever stands before them.  A task
encodes each chunk once.  Next to a cut the tokens can differ from those of the
whole text; there, the text between the last boundary that is certain on the
left and the first that is certain on the right is encoded anew, so that the
ids agree exactly with those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"

# How byte-level BPE splits a text before merging.  Words stand first, as most pieces are
# words; contractions start with another character, so they only have to precede punctuation.
PIECES = r""" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two other characters always starts a piece.
CERTAIN = re.compile(r"(?<=\S) (?=\S)")

CHUNK_BITS, SHORTEST_CHUNK = 10, 256
CACHED_CHUNKS = 20_000


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_symbols() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in the vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level BPE tokenizer file, once per process."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    symbols = _byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i
             for token, i in stored["model"]["vocab"].items() if token not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    order = [stored["model"]["vocab"][a + b] for a, b in merges]
    if order != sorted(order):
        raise ValueError(f"merges of {path} are not in the order of their ids")
    return tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def _plain_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def text_ids(text: str, path: str) -> np.ndarray:
    """The token ids (uint32) of a text that is encoded as a whole."""
    try:
        return load_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a run of white space too long for the split pattern to go back over
        return np.array(_plain_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)


def content_chunks(text: str | bytes) -> list:
    """Cut a text, or its bytes, where the hash of the last 16 of them ends in zeros."""
    if len(text) <= SHORTEST_CHUNK:
        return [text] if text else []
    units = np.frombuffer(text, np.uint8) if isinstance(text, bytes) else \
        np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    rolling = units * np.uint32(0x9E3779B1)
    factor = 0x85EBCA6B
    for span in (1, 2, 4, 8):
        longer = rolling.copy()
        longer[span:] += rolling[:-span] * np.uint32(factor)
        rolling, factor = longer, factor * factor % 2**32
    cuts = np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    chunks, start = [], 0
    for cut in cuts.tolist():
        if cut - start >= SHORTEST_CHUNK:
            chunks.append(text[start:cut])
            start = cut
    return [*chunks, text[start:]] if start < len(text) else chunks


class ChunkEncoder:
    """Encodes texts like the whole-text tokenizer, reusing equal chunks."""

    def __init__(self, path: str) -> None:
        self.path, self.encoding = path, load_encoding(path)
        self.known: dict[str, tuple[str, np.ndarray | None, str]] = {}

    def _ids(self, text: str) -> np.ndarray:
        return text_ids(text, self.path)

    def _parts(self, chunk: str) -> tuple[str, np.ndarray | None, str]:
        """Open start, ids between the outermost certain boundaries, open end."""
        found = self.known.get(chunk)
        if found is None:
            first = CERTAIN.search(chunk)
            if first is None:
                return chunk, None, ""
            last = chunk.rfind(" ")
            while not CERTAIN.match(chunk, last):
                last = chunk.rfind(" ", 0, last)
            found = chunk[:first.start()], self._ids(chunk[first.start():last]), chunk[last:]
            if len(self.known) >= CACHED_CHUNKS:
                del self.known[next(iter(self.known))]
            self.known[chunk] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        ids, open_end = [], []
        for chunk in content_chunks(text or ""):
            start, inner, end = self._parts(chunk)
            open_end.append(start)
            if inner is not None:
                ids += [self._ids("".join(open_end)), inner]
                open_end = [end]
        return np.concatenate([*ids, self._ids("".join(open_end))])

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist(), errors="replace")


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every text and the text they decode to.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``ids`` (array<int>) and
    ``decoded``.  A NULL text counts as empty and has no ids; strings of special
    tokens in a text become these tokens.  ``tokenizer`` is the path of a
    byte-level BPE file that every executor can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_path(tokenizer))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(t) for t in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists, pa.array([encoder.decode(i) for i in ids], pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of all documents."""
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
