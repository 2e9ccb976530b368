"""Near-duplicate documents by MinHash, odd sketches and exact confirmation.

1. Every text becomes a set of word shingles, of which 100 MinHash samples are
   taken.  Equal sets collapse into one class, so copies cost nothing later.
2. Runs of four samples are band keys.  Classes that share a band key are
   compared by odd sketches: parity bitmaps of the samples, whose XOR
   population count estimates high similarities precisely from 64 bytes.
3. Classes joined by estimates clearly below the threshold upwards form coarse
   groups.  Inside these, links are confirmed on the full shingle sets, but only
   for pairs whose sketches are near: pages of one template may form a large
   group in which few pairs are.

Groups of any size are met block by block, so no task holds a whole group and
no pair is written out: tasks return at most one link per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.llm.grouping import block_pairs, components
from storemart.llm.samples import free_name
from storemart.llm.shingles import mix64, shingle_set
from storemart.session import stash

SAMPLES, BAND = 100, 4
SKETCH_BITS = 512
# Estimates for pairs at the threshold stray far downwards: of a million simulated
# pairs 0.8 alike, 311 were estimated below 0.64 and none below 0.56.
MARGIN = 0.26
SKETCH_BLOCK, SET_BLOCK = 512, 256
SET_BLOCK_BYTES = 16 << 20  # sets of very long texts fill a block before its number of rows does

_SAMPLERS = np.random.default_rng(7).integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint16)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the sampling functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for at in range(0, len(low), 4096):
        best = np.minimum(best, (low[at:at + 4096] * _SAMPLERS[:, None]).min(axis=1))
    return best


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bitmap in which each sample flips one bit, as packed bytes."""
    places = mix64(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    flips = np.bincount((places % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8))


def sketch_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Jaccard similarity estimated from the population count of an XOR."""
    share = np.minimum(2.0 * differing_bits / SKETCH_BITS, 0.999999)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log1p(-share)


def _signatures(width: int):
    bands = SAMPLES // BAND
    salts = np.arange(bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, width)
                if not len(shingles):
                    rows.append((doc_id, 0, None, None, None, None))
                    continue
                samples = minhash(shingles)
                keys = salts.copy()
                for part in samples.reshape(bands, BAND).T:
                    keys = mix64(keys + part)
                places = np.arange(1, len(shingles) + 1, dtype=np.uint64)
                rows.append((doc_id, len(shingles),
                             int(mix64(shingles + np.uint64(1)).sum().view(np.int64)),
                             int((mix64(shingles) * places).sum().view(np.int64)),
                             odd_sketch(samples).tobytes(), keys.view(np.int64)))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands"])
            for column in ("doc_id", "set_a", "set_b"):
                out[column] = out[column].astype("Int64")
            yield out

    return run


def _join_members(parent: np.ndarray, i: int, partners: np.ndarray) -> None:
    """Give everything linked to ``i`` the smallest of the labels involved."""
    labels = np.unique(np.append(parent[partners], parent[i]))
    if len(labels) > 1:
        parent[np.isin(parent, labels)] = labels[0]


def _block_links(similar) -> object:
    """Links of each block pair as (member, smallest member joined with it).

    ``similar(members)`` returns a function that gives, for one position and
    an array of others, those of the others that are linked with it.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [], []
            for members in batch["members"]:
                members = sorted(members, key=lambda m: m["rep"])
                ids = np.array([m["rep"] for m in members], np.int64)
                linked_with, parent = similar(members), np.arange(len(ids))
                for i in range(len(ids) - 1):
                    apart = parent != parent[i]
                    if not apart.any():
                        if (parent == parent[0]).all():
                            break
                        continue
                    _join_members(parent, i, linked_with(i, np.flatnonzero(apart)))
                moved = np.flatnonzero(parent != np.arange(len(ids)))
                a.append(ids[parent[moved]])
                b.append(ids[moved])
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)} if a else
                               {"a": np.empty(0, np.int64), "b": np.empty(0, np.int64)})

    return run


def _by_sketch(least: float):
    def similar(members: list):
        bits = np.frombuffer(b"".join(m["sketch"] for m in members), np.uint64).reshape(len(members), -1)

        def linked_with(i: int, others: np.ndarray) -> np.ndarray:
            differing = _ONES[(bits[others] ^ bits[i]).view(np.uint8)].sum(axis=1)
            return others[sketch_similarity(differing) >= least]

        return linked_with

    return similar


def _by_sets(percent: int):
    near = _by_sketch(percent / 100 - MARGIN)

    def similar(members: list):
        near_to = near(members)
        sets = [np.frombuffer(m["shingles"], np.uint64) for m in members]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        known, codes = np.unique(np.concatenate(sets), return_inverse=True)
        mark = np.zeros(len(known), np.int32)

        def linked_with(i: int, others: np.ndarray) -> np.ndarray:
            others = near_to(i, others)
            if not len(others):
                return others
            own = codes[starts[i]:starts[i] + sizes[i]]
            mark[own] = 1
            begins = np.cumsum(sizes[others]) - sizes[others]
            places = np.repeat(starts[others] - begins, sizes[others]) + np.arange(sizes[others].sum())
            common = np.add.reduceat(mark[codes[places]], begins)
            mark[own] = 0
            return others[100 * common >= percent * (sizes[others] + sizes[i] - common)]

        return linked_with

    return similar


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets are at least ``percent`` % alike.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id reachable by links) and ``kept`` (whether
    that is its own).  Texts that are NULL, empty or without words have size 0
    and are linked with nothing.  A row without doc_id is kept, with a NULL
    component.  Rows that share a doc_id count as one document.
    """
    signed = stash(docs.select("doc_id", "text").mapInPandas(
        _signatures(width), "doc_id long, n_shingles long, set_a long, set_b long, "
                            "sketch binary, bands array<long>"), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stash(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                    .agg(F.min("doc_id").alias("rep"), F.max("sketch").alias("sketch"),
                         F.first("bands").alias("bands")), "classes")

    # One row for each band key that several classes share.
    keyed = classes.select("rep", F.explode("bands").alias("band_key"))
    shared = keyed.groupBy("band_key").agg(F.count("*").alias("_n")).where("_n > 1").select("band_key")
    met = (keyed.join(shared, "band_key").distinct()
           .join(classes.select("rep", "sketch"), "rep"))
    near = (block_pairs(met, "band_key", "rep", ["sketch"], SKETCH_BLOCK).select("members")
            .mapInPandas(_block_links(_by_sketch(percent / 100 - MARGIN)), "a long, b long"))
    coarse = stash(components(near), "coarse")

    # Full sets of the classes in coarse groups, each read from its own text once.
    texts = docs.select("doc_id", "text").join(
        coarse.select(F.col("node").alias("doc_id"), F.col("label").alias("coarse_group")), "doc_id")

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in batch["text"]]
            yield pd.DataFrame({"rep": batch["doc_id"], "coarse_group": batch["coarse_group"],
                                "sketch": [odd_sketch(minhash(own)).tobytes() for own in sets],
                                "shingles": [own.tobytes() for own in sets]})

    sets = stash(texts.mapInPandas(full_sets, "rep long, coarse_group long, sketch binary, shingles binary")
                 .where(F.length("shingles") > 0), "sets")
    confirmed = (block_pairs(sets, "coarse_group", "rep", ["sketch", "shingles"], SET_BLOCK,
                             F.length("shingles"), SET_BLOCK_BYTES).select("members")
                 .mapInPandas(_block_links(_by_sets(percent)), "a long, b long"))
    # A doc_id with several texts ties the classes of these texts together.
    copies = signed.where("n_shingles > 0").join(classes.select(*same, "rep"), same)
    repeated = copies.where("doc_id <> rep").select(F.col("rep").alias("a"), F.col("doc_id").alias("b"))
    labels = components(confirmed.unionByName(repeated))

    found = signed.select("doc_id", "n_shingles").join(
        labels.select(F.col("node").alias("doc_id"), F.col("label").alias("_label")), "doc_id", "left")
    component = F.coalesce("_label", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored documents, on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=4)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates of an earlier one (five-word shingles).

    Of each group the document with the smallest doc_id stays, and of rows that share
    a doc_id only one.  Rows without doc_id and texts without words all stay.
    """
    found = stash(near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.min("kept").alias("kept"), F.count(F.lit(1)).alias("rows")), "groups")
    own = free_name(docs, "_own_id")
    leaving = found.where("not kept or rows > 1").select(F.col("doc_id").alias(own))
    repeated = found.where("kept and rows > 1").select(F.col("doc_id").alias(own))
    rest = docs.join(leaving, docs["doc_id"] == F.col(own), "left_anti")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(docs.join(repeated, docs["doc_id"] == F.col(own), "left_semi").dropDuplicates(["doc_id"]))
