"""Fill-in-the-middle examples, few sequences and hard negatives against plain versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storemart.llm.bpe import encode_documents, tokenizer_path
from storemart.llm.fewest_sequences import WINDOW, pack_whole_documents, packed_documents
from storemart.llm.fill_in_middle import document_examples, fill_in_middle, restored_text
from storemart.llm.hard_negatives import embedding_negatives, hard_negatives
from storemart.llm.packing import pack_documents
from storemart.llm.residues import products
from storemart.llm.sequence_plan import plan_windows

TEXTS = [None, "", "a", "é", "日本語です" * 300, "🎉 é" * 900, "x<" + "y" * 2000, "holds <P> itself", "a<S", "<<<>>",
         "w" * 255 + "<M>" + "z" * 3000, " a  b\n\n" * 900, "\x00 nul"]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rng = random.Random(4)
    rows = [(i, text, "x", 7) for i, text in enumerate(TEXTS)] + [(2, "a", "y", 7), (None, "no id", None, 7)]
    rows += [(100 + i, "".join(rng.choices("ab é日 \n", k=rng.randrange(1500))), None, 7) for i in range(300)]
    rows += [(1000 + i, rows[4][1] + str(i % 3), None, 7) for i in range(40)]  # shared passages
    folder = tmp_path_factory.mktemp("documents")
    frame = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    frame.write.parquet(f"{folder}/documents.parquet")
    return str(folder), rows


def plain_example(doc_id: int | None, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_examples_equal_the_plain_version(spark, docs):
    folder, rows = docs
    frame = spark.read.parquet(f"{folder}/documents.parquet")
    found = fill_in_middle(frame).withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
    expected = sorted(((i, *plain_example(i, text or ""), text or "") for i, text, *_ in rows), key=str)
    assert sorted((tuple(r) for r in found), key=str) == expected
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    digests = sorted((tuple(r) for r in document_examples(spark, folder).collect()), key=str)
    assert digests == sorted(((*row[:5], sha(row[5]), sha(row[6])) for row in expected), key=str)
    assert fill_in_middle(frame.limit(0)).collect() == []


def test_few_sequences_hold_every_id_once(spark, docs):
    folder, rows = docs
    plain = Tokenizer.from_file(tokenizer_path())
    frame = spark.read.parquet(f"{folder}/documents.parquet").repartition(5)
    pieces = pack_whole_documents(frame).toPandas()
    ids = {i: [*plain.encode(text or "", add_special_tokens=False).ids, 0] for i, text, *_ in rows}
    assert len(pieces[pieces["doc_id"] == 2]) == 2 and pieces["doc_id"].isna().sum() == 1  # repeated, without id
    for doc_id, own in pieces[pieces["doc_id"] != 2].groupby("doc_id"):
        own = own.sort_values("piece")
        assert own["piece"].tolist() == list(range(len(own)))
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids[doc_id]
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert len(own) == -(-len(ids[doc_id]) // WINDOW) and (own["length"][1:] == WINDOW).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["length"].sum() <= WINDOW
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // WINDOW) + 1
    assert packed_documents(spark, folder).count() == len(pieces)
    assert pack_whole_documents(frame.limit(0)).collect() == []


@pytest.mark.parametrize("kind", ["spread", "few lengths", "ones", "full", "large"])
def test_plans_hold_every_text_in_few_windows(kind):
    rng = np.random.default_rng(2)
    texts = np.zeros(WINDOW + 1, np.int64)
    if kind == "spread":
        texts += np.bincount(np.clip(rng.lognormal(6.3, 0.9, 20_000), 1, WINDOW).astype(int), minlength=WINDOW + 1)
    elif kind == "few lengths":  # pairs that fill windows only in one way
        texts[[1500, 548, 1100, 948, 700, 674]] = [500, 500, 300, 300, 400, 800]
    else:
        texts[{"ones": 1, "full": WINDOW, "large": 1100}[kind]] = 5000
    plan = plan_windows(texts)
    held = np.zeros(WINDOW + 1, np.int64)
    for filling in plan:
        assert np.dot(filling.lengths, filling.counts) <= WINDOW
        held[list(filling.lengths)] += np.array(filling.counts) * filling.windows
    assert (held == texts).all()
    fewest = {"few lengths": 1200, "large": 5000}.get(kind, -(-np.dot(texts, np.arange(WINDOW + 1)) // WINDOW))
    assert sum(filling.windows for filling in plan) <= 1.002 * fewest + 1


def test_long_white_space_is_encoded(spark):
    text = "a" + " " * 1_000_000 + "b"
    ids = Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = encode_documents(docs).first()
    assert row["ids"] == ids and row["decoded"] == text
    for pack, end in ((pack_whole_documents, 0), (pack_documents, 1)):
        pieces = pack(docs).toPandas().sort_values("start")
        assert np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist() == [*ids, end]


@pytest.mark.parametrize("width, size", [(1, 2**31), (64, 300), (64, 2**28), (5000, 1000), (300, 2**20)])
def test_products_are_exact(width, size):
    rng = np.random.default_rng(width)
    left, right = rng.integers(-size, size + 1, (7, width)), rng.integers(-size, size + 1, (9, width))
    left[0], right[0], right[1] = size, size, -size
    assert (products(left, right) == left @ right.T).all()
    assert products(left[:0], right).shape == (0, 9)


def brute_force(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    found = []
    for a, a_label, a_vector in (r for r in rows if r[0] in anchors):
        scored = sorted((-int(np.dot(a_vector, v)), i, label) for i, label, v in rows
                        if i != a and len(v) == len(a_vector))
        for positive, p, _ in [s for s in scored if s[2] == a_label][:5]:
            fits = [s for s in scored if s[2] != a_label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            found += [(a, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fits, 1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12)) * 40
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=12) * 30).astype(int).tolist())
            for i in range(700)]
    rows += [(700 + i, i % 2, rows[0][2]) for i in range(60)]                       # ties
    rows += [(800, 1, [0] * 12), (801, 1, [3, 4]), (802, 2, [2, 2]), (803, 2, [9])]  # no direction, other lengths
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, vector array<long>, score int")
    odd = spark.createDataFrame([(900, None, rows[0][2], 0), (901, 1, None, 0), (None, 1, rows[0][2], 0),
                                 (902, 1, [], 0), (*rows[0], 0)], frame.schema)  # the last row repeats
    anchors = {i for i, *_ in rows if i % 20 == 0 or i > 800}
    everything = frame.unionByName(odd).repartition(6)
    found = hard_negatives(everything, everything.where(F.col("vec_id").isin(*anchors) | F.col("vec_id").isNull()))
    expected = brute_force(rows, anchors)
    assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) > 300
    assert hard_negatives(frame.limit(0), frame.limit(0)).collect() == []
    assert hard_negatives(frame, frame.limit(0)).collect() == []


def test_negatives_of_embeddings_skip_unusable_rows(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist(), i % 3) for i in range(300)]
    odd = [(350, [float("nan")] * 8, 1), (400, [None] * 8, 1), (450, None, 1), (500, rows[0][1], None)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    whole = [(i, label, np.floor(np.array(v, np.float64) * 256).astype(int).tolist()) for i, v, label in rows]
    assert sorted(tuple(r) for r in embedding_negatives(frame).collect()) == brute_force(whole, set(range(0, 300, 50)))
