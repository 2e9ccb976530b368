"""Packing of token sequences by lexical retrieval.

Windows that one document fills alone are cut off first.  What is left of all
documents is indexed by term: document frequencies are counted over the whole
corpus, and every text gets the terms that tell it best from the others.  Texts
are then sorted by these terms, the most widely shared first, so that related
ones stand next to each other wherever they came from, and the sorted corpus is
cut into shards of a bounded number of texts.  In each shard a BM25 inverted
index over the token ids returns the unused neighbours of a seed document, most
similar first, which fill the seed's window one after the other; the last is cut
to fit and stays available with its rest.  What remains at the end of a task is
cut into sequences whose lengths are powers of two, so that no sequence needs
padding.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Callable, Iterator
from itertools import chain
from struct import pack

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.llm.bpe import text_ids, tokenizer_path
from storemart.session import stash

WINDOW = 2048
END_OF_DOCUMENT = 1
ENCODED_AT_ONCE = 512
SHARD_DOCUMENTS = 2048
RANGE_DOCUMENTS = 4 * SHARD_DOCUMENTS  # related texts that one task packs
MOST_RANGES = 10_000                   # tasks; beyond them, each packs more texts, still shard by shard
BORDER_SAMPLE = 64                     # texts per range that decide where it ends
TELLING_TERMS = 8
SORTED_FIRST = 16                      # neighbours of a seed that are sorted before the others
K1, B = 1.2, 0.75
SHARED_SEQUENCES = 1 << 62  # first number of the sequences that several documents fill

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ids and how often each occurs; quicker on short texts than ``np.unique``."""
    ids = np.sort(ids)
    first = np.empty(len(ids), bool)
    first[:1] = True
    np.not_equal(ids[1:], ids[:-1], out=first[1:])
    starts = np.flatnonzero(first)
    counts = np.empty_like(starts)
    np.subtract(starts[1:], starts[:-1], out=counts[:-1])
    counts[-1:] = len(ids) - starts[-1:]
    return ids[starts], counts


def distinct(ids: np.ndarray) -> np.ndarray:
    """The sorted distinct ids."""
    return counted(ids)[0]


class Corpus:
    """BM25 statistics of all texts: ``found_in`` counts texts by token id."""

    def __init__(self, texts: int, mean_length: float, found_in: np.ndarray) -> None:
        self.mean_length, self.found_in = mean_length, found_in
        self.rarity = np.log((texts - found_in + 0.5) / (found_in + 0.5))
        self.telling = self.rarity > 0
        self.shared = self.telling & (found_in > 1)

    def weights(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        norm = K1 * (1 - B + B * lengths / self.mean_length)
        return self.rarity[terms] * counts * (K1 + 1) / (counts + norm)

    def telling_terms(self, ids: np.ndarray) -> np.ndarray:
        """The terms of greatest weight among those that other texts hold too."""
        terms, counts = counted(ids)
        shared = self.shared[terms]
        terms, counts = terms[shared], counts[shared]
        return terms[np.argsort(-self.weights(terms, counts, len(ids)), kind="stable")[:TELLING_TERMS]]


class LexicalIndex:
    """BM25 over an inverted index of token ids: term -> documents, weights."""

    def __init__(self, texts: list[np.ndarray], corpus: Corpus) -> None:
        self.texts = texts
        lengths = np.array([len(t) for t in texts])
        terms, owners, counts = [], [], []
        for i, text in enumerate(texts):
            own, count = counted(text)
            telling = corpus.telling[own]
            terms.append(own[telling])
            counts.append(count[telling])
            owners.append(np.full(len(terms[-1]), i))
        self.terms = terms
        term, self.owner, count = map(np.concatenate, (terms, owners, counts))
        order = np.argsort(term, kind="stable")
        term, self.owner, count = term[order], self.owner[order], count[order]
        self.ends = np.cumsum(np.bincount(term, minlength=len(corpus.rarity)))
        self.starts = np.append(0, self.ends[:-1])
        self.weight = corpus.weights(term, count, lengths[self.owner])
        self.steps = np.arange(len(term))

    def scores(self, seed: int) -> np.ndarray:
        """How well each document matches the seed."""
        own = self.terms[seed]
        ends = self.ends[own]
        sizes = ends - self.starts[own]
        upto = np.cumsum(sizes)
        places = np.repeat(ends - upto, sizes)
        places += self.steps[:len(places)]
        return np.bincount(self.owner[places], self.weight[places], len(self.texts))

    def neighbours(self, seed: int) -> np.ndarray:
        """All documents, best match of the seed first."""
        return np.argsort(-self.scores(seed), kind="stable")

    def best_first(self, seed: int, among: np.ndarray) -> Iterator[int]:
        """The documents ``among`` these (ascending), best match of the seed first.

        Few of them fill a window, so the best are sorted on their own, and the others
        only when they are asked for.
        """
        against = -self.scores(seed)[among]
        if len(among) > SORTED_FIRST:
            best = against <= np.partition(against, SORTED_FIRST)[SORTED_FIRST]
            yield from among[best][np.argsort(against[best], kind="stable")].tolist()
            among, against = among[~best], against[~best]
        yield from among[np.argsort(against, kind="stable")].tolist()


class Packer:
    """Packs one task's documents; ``rows`` holds the finished pieces."""

    def __init__(self, first_sequence: int) -> None:
        self.sequence = first_sequence
        self.rows: list[tuple] = []
        self.open: list[tuple] = []  # pieces of the window that is being filled
        self.filled = 0

    def _put(self, doc_id: int, start: int, ids: np.ndarray, total: int) -> None:
        self.open.append((doc_id, start, ids, total))
        self.filled += len(ids)
        if self.filled == WINDOW:
            self._close(WINDOW)

    def _close(self, size: int) -> None:
        """Write the first ``size`` open ids as a sequence."""
        offset, rest = 0, []
        for doc_id, start, ids, total in self.open:
            own = ids[:size - offset]
            if len(own):
                self.rows.append((doc_id, start, len(own), own.astype("<u4").tobytes(), total,
                                  self.sequence, offset))
                offset += len(own)
            if len(own) < len(ids):
                rest.append((doc_id, start + len(own), ids[len(own):], total))
        self.sequence += 1
        self.open, self.filled = rest, self.filled - size

    def pack(self, rest: list[tuple[int, int, np.ndarray, int]], corpus: Corpus) -> None:
        """Pack a shard of texts, given as (doc_id, start, ids, ids of the whole document)."""
        index = LexicalIndex([r[2] for r in rest], corpus)
        used = np.zeros(len(rest), np.int64)  # ids of each text that are packed
        sizes = np.array([len(r[2]) for r in rest])
        seed = 0
        while seed < len(rest):
            if used[seed] == sizes[seed]:
                seed += 1
                continue
            unused = np.flatnonzero(used < sizes)
            for i in chain((seed,), index.best_first(seed, unused[unused != seed])):
                doc_id, start, ids, total = rest[i]
                own = ids[used[i]:used[i] + WINDOW - self.filled]
                at, used[i] = start + int(used[i]), used[i] + len(own)
                self._put(doc_id, at, own, total)
                if not self.filled:
                    break

    def finish(self) -> None:
        while self.filled:
            self._close(1 << self.filled.bit_length() - 1)


def _pieces(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=COLUMNS).astype({"doc_id": "Int64"})


def _encoded(tokenizer: str | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Whole windows of each document as sequences of their own, and its rest."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = tokenizer_path(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), ENCODED_AT_ONCE):
                part, rows = batch.iloc[at:at + ENCODED_AT_ONCE], []
                for doc_id, text in zip(part["doc_id"].astype("Int64"), part["text"]):
                    ids = np.append(text_ids(text or "", path), END_OF_DOCUMENT).astype("<u4")
                    for start in range(0, len(ids), WINDOW):
                        own = ids[start:start + WINDOW]
                        rows.append((doc_id, start, len(own), own.tobytes(), len(ids), sequence, 0))
                        sequence += 1
                yield _pieces(rows)

    return run


def _texts_by_term(rest: DataFrame, terms_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """For each token id, in how many texts it is among ``terms_of`` the text.

    Tasks count for themselves first, so at most one row for each entry of the
    vocabulary leaves a task or reaches the driver.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.concatenate([terms_of(np.frombuffer(ids, "<u4")) for ids in batch["ids"]])
                                if len(batch) else np.zeros(0, np.int64), minlength=len(total))
            found[:len(total)] += total
            total = found
        terms = np.flatnonzero(total)
        yield pd.DataFrame({"term": terms, "texts": total[terms]})

    rows = (rest.select("ids").mapInPandas(run, "term long, texts long")
            .groupBy("term").agg(F.sum("texts").alias("texts")).toPandas())
    return np.bincount(rows["term"].to_numpy(np.int64), rows["texts"].to_numpy(np.int64)).astype(np.int64)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 2048.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Every text is encoded and followed by id 1; a NULL text counts as empty and
    gives that id alone.  Returns one row per piece of a document: ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  Sequences are full, but for at most eleven at
    the end of each task, whose lengths are powers of two.
    """
    encoded = stash(docs.select("doc_id", "text").mapInPandas(_encoded(tokenizer), PIECE), "encoded")
    whole, rest = encoded.where(F.col("length") == WINDOW), encoded.where(F.col("length") < WINDOW)
    texts, mean_length = rest.agg(F.count("*"), F.avg("length")).first()
    if not texts:
        return whole
    context = docs.sparkSession.sparkContext
    corpus = context.broadcast(Corpus(texts, mean_length, _texts_by_term(rest, distinct)))
    shared = _texts_by_term(rest, lambda ids: corpus.value.telling_terms(ids))
    places = np.full(len(corpus.value.found_in), len(shared), ">u4")
    places[np.argsort(-shared, kind="stable")] = np.arange(len(shared))
    place = context.broadcast(places)

    def themed(borders: list[bytes]) -> Column:
        """What a text is sorted by, and its range between ``borders``."""
        @F.pandas_udf("theme binary, range int")
        def theme(texts: pd.Series, doc_ids: pd.Series, starts: pd.Series) -> pd.DataFrame:
            # The doc_id spreads texts with equal terms, such as copies, over several tasks.
            themes = [np.sort(place.value[corpus.value.telling_terms(np.frombuffer(ids, "<u4"))]).tobytes()
                      + pack(">qq", doc_id, start) for ids, doc_id, start in zip(texts, doc_ids, starts)]
            return pd.DataFrame({"theme": themes, "range": [bisect(borders, own) for own in themes]})

        return theme("ids", F.coalesce("doc_id", F.lit(0)), "start")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(SHARED_SEQUENCES + (TaskContext.get().partitionId() << 40))
        shard: list[tuple] = []

        def finished() -> pd.DataFrame:
            rows, packer.rows = packer.rows, []
            return _pieces(rows)

        for batch in batches:
            for doc_id, start, ids, total in zip(batch["doc_id"].astype("Int64"), batch["start"], batch["ids"],
                                                 batch["doc_tokens"]):
                shard.append((doc_id, start, np.frombuffer(ids, "<u4"), total))
                if len(shard) == SHARD_DOCUMENTS:
                    packer.pack(shard, corpus.value)
                    shard = []
                    yield finished()
        if shard:
            packer.pack(shard, corpus.value)
        packer.finish()
        yield finished()

    # Borders come from a sample of rows.  Spark's own range partitioning would describe all texts for it.
    ranges = min(-(-texts // RANGE_DOCUMENTS), MOST_RANGES)
    chosen = F.pmod(F.xxhash64("doc_id", "start"), F.lit(max(1, texts // (BORDER_SAMPLE * ranges)))) == 0
    sample = sorted(bytes(row[0]) for row in rest.where(chosen).select(themed([]).getField("theme")).collect())
    borders = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []
    related = (rest.select("doc_id", "start", "ids", "doc_tokens", themed(borders).alias("_placed"))
               .select("*", "_placed.*").drop("_placed")
               .repartitionById(ranges, "range").sortWithinPartitions("theme").drop("theme", "range"))
    return whole.unionByName(related.mapInPandas(run, PIECE))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every stored document lies, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
