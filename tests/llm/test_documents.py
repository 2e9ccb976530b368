"""Encoding, packing, secrets, duplicates and URL rules against plain versions."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from storemart.llm.bpe import ChunkEncoder, encode_documents, text_ids, tokenizer_path
from storemart.llm.near_duplicates import (MARGIN, SAMPLES, near_duplicates, odd_sketch, one_of_each_group,
                                           sketch_similarity)
from storemart.llm.packing import WINDOW, Corpus, LexicalIndex, pack_documents
from storemart.llm.secret_scan import redact_secrets, scan_secrets, secrets_in
from storemart.llm.url_filters import judge_urls

ODD_TEXTS = [None, "", " ", "a", "x" * 5000, " a  b\n\n" * 400, "hi <|endoftext|> it's 12three" * 40, "日本語です" * 300,
             "🎉 é" * 500, "".join(chr(i) + "a" for i in range(1, 0x2100))]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(3, "a", "y"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_encoding_equals_the_whole_text_tokenizer(odd_docs):
    plain = Tokenizer.from_file(tokenizer_path())
    rows = encode_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for row, (_, text, _) in zip(rows, odd_docs.collect()):
        assert row["ids"] == plain.encode(text or "", add_special_tokens=False).ids
        assert row["decoded"] == (text or "")
    assert encode_documents(odd_docs.limit(0)).collect() == []


def test_shared_chunks_are_encoded_once():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(4000)]
    shared = " ".join(words)
    encoder = ChunkEncoder(tokenizer_path())
    encoder.encode("one start " + shared)
    before = len(encoder.known)
    encoder.encode("quite another and longer start " + shared)
    assert before > 10 and len(encoder.known) <= before + 2


def test_packing_keeps_every_id_once(odd_docs):
    plain = Tokenizer.from_file(tokenizer_path())
    pieces = pack_documents(odd_docs.where("doc_id <> 3")).toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.sort_values("start")["ids"]), "<u4").tolist()
        assert ids == [*plain.encode(ODD_TEXTS[doc_id] or "", add_special_tokens=False).ids, 1]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        size = own["length"].sum()
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert size <= WINDOW and size & (size - 1) == 0
    assert pack_documents(odd_docs.limit(0)).collect() == []


def test_related_documents_share_sequences_wherever_they_stand(spark):
    rng = random.Random(3)
    themes = [["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(12)] for _ in range(40)]
    rows = [(i, " ".join(rng.choices(themes[i % 40], k=60))) for i in range(40 * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(8, "doc_id")
    pieces = pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    theme, sequence = pieces["doc_id"].to_numpy() % 40, pieces["sequence_id"].to_numpy()
    together = sequence[1:] == sequence[:-1]
    assert together.sum() > 100 and (theme[1:] == theme[:-1])[together].mean() > 0.7


def test_secrets(spark):
    # Made-up credentials.
    key, random_key = "AKIA" + "Q7" * 8, "q9XfT2mZ0bLw8RvKc4Yh6NsJd1Pg3uEa"
    text = f"é Password = 'hunter22' then {key} and {random_key} but thisisonlyaverylongordinaryword"
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0), (1, "token=ab", 0)] + [
        (i, f"{random_key[i % 9:]}x{i}", 0) for i in range(10, 30)], "doc_id long, text string, secrets int")
    found = scan_secrets(docs).collect()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in found[0]["secrets"]] == [
        ("assign", "Password = 'hunter22"), ("access", key), ("random", random_key)]
    assert [r["secrets"] for r in found[1:4]] == [[], [], []]
    clean = redact_secrets(docs).collect()
    assert clean[0]["text"] == "é [SECRET]' then [SECRET] and [SECRET] but thisisonlyaverylongordinaryword"
    assert clean[1]["text"] is None and clean[0]["secrets"] == 0


def test_secrets_next_to_known_ones_and_in_long_runs(spark):
    # Made-up credentials.
    rng = random.Random(8)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(symbols, k=40)) for _ in range(30)]
    access = "AKIA" + "Q7" * 8
    plain_ends = "z" * 3000 + "".join(rng.choices(symbols, k=4096)) + "z" * 3000
    texts = [f"{access}/{keys[0]} end", f"{keys[1]}/{access}", plain_ends, *keys]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[(s["kind"], text[s["start"]:s["end"]]) for s in row["secrets"]]
             for row, text in zip(scan_secrets(docs).collect(), texts)]
    assert found[0] == [("access", access), ("random", keys[0])]
    assert found[1] == [("random", keys[1]), ("access", access)]
    assert found[2] == []
    assert redact_secrets(docs).first()["text"] == "[SECRET]/[SECRET] end"


def shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(6)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "Two words", 3: "two  WORDS", 4: " \n"}
    for base in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 60, 400]))]
        for _ in range(8):
            copy = [w if rng.random() > rng.choice([0, 0.01, 0.03]) else f"n{rng.randrange(99)}" for w in words]
            texts[len(texts)] = " ".join(copy)
    sets = {i: shingles(t, 4) for i, t in texts.items()}
    label = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = sorted((label[i], label[j]))[::-1]
                label = {k: new if v == old else v for k, v in label.items()}
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, kept long")
    rows = near_duplicates(docs, width=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in texts}
    assert len({v for v in label.values()}) < len(texts)


def test_sketches_keep_pairs_at_the_threshold():
    rng = np.random.default_rng(5)
    for _ in range(20_000):
        one, other = rng.integers(0, 2**32, (2, SAMPLES), dtype=np.uint32)
        other = np.where(rng.random(SAMPLES) < 0.8, one, other)
        differing = np.unpackbits(odd_sketch(one) ^ odd_sketch(other)).sum()
        assert sketch_similarity(differing) >= 0.8 - MARGIN


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_duplicates(odd_docs.limit(0)).collect() == []
    kept = one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id is null").count() == 1


def test_one_row_of_each_document_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text, 0), (1, text, 0), (2, text + " end", 0), (3, None, 0), (3, None, 0), (4, "alone", 0), (None, text, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _own_id int")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "3", "4", "None"]


def test_many_secrets_in_one_text_take_linear_time():
    rng = random.Random(2)
    line = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(50_000)]   # made-up hashes
    started = time.process_time()
    assert len(secrets_in("\n".join(line), {})) == len(line)
    assert time.process_time() - started < 30


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("org/", "block"), ("a.org/x/", "allow"), ("b.a.org/x/y/", "block")],
                                  "key string, verdict string")
    cases = {"http://q.org/": "org/", "https://A.ORG/x/1?u=http://q.net/": "a.org/x/", "http://b.a.org/x/y/": "b.a.org/x/y/",
             "http://ba.org/x/": "org/", "http://a.org": None, "http://a.org?x/": None, "a.org/x/": None, "": None,
             None: None, "http://norg/": None, "http://" + "a." * 3000 + "org/" + "x/" * 3000: "a.org/x/"}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    verdicts = {None: "allow", "org/": "block", "a.org/x/": "allow", "b.a.org/x/y/": "block"}
    rows = sorted(judge_urls(pages, rules).collect())
    assert [(r["rule"], r["verdict"]) for r in rows] == [(rule, verdicts[rule]) for rule in cases.values()]
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_pieces_of_contractions_and_white_space_equal_the_whole_text_tokenizer():
    rng, plain = random.Random(4), Tokenizer.from_file(tokenizer_path())
    for _ in range(3000):
        text = "".join(rng.choice("ab'sdmtlvre  \n\t12é中.,!\u3000\u00a0") for _ in range(rng.randint(0, 16)))
        assert text_ids(text, tokenizer_path()).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_best_neighbours_come_first_in_the_order_of_all():
    rng = np.random.default_rng(5)
    texts = [rng.integers(0, 40, 6).astype(np.uint32) for _ in range(90)]
    texts += texts[:60]  # equal texts have equal scores
    index = LexicalIndex(texts, Corpus(150, 6, np.bincount(np.concatenate([np.unique(text) for text in texts]))))
    for among in (np.arange(150), np.arange(0, 150, 3), np.arange(5), np.arange(0)):
        for seed in range(0, 150, 7):
            order = index.neighbours(seed)
            assert list(index.best_first(seed, among)) == order[np.isin(order, among)].tolist()


def test_neighbours_equal_plain_bm25():
    rng = np.random.default_rng(9)
    texts = [rng.integers(0, 300, rng.integers(1, 80)).astype(np.uint32) ** 2 // 300 for _ in range(60)]
    found_in = np.array([sum(term in text for text in texts) for term in range(300)])
    mean_length = np.mean([len(text) for text in texts])
    index = LexicalIndex(texts, Corpus(len(texts), mean_length, found_in))
    for seed in range(60):
        scores = np.zeros(60)
        for term in set(texts[seed].tolist()):
            rarity = np.log((60 - found_in[term] + 0.5) / (found_in[term] + 0.5))
            for i, text in enumerate(texts):
                count = (text == term).sum()
                if rarity > 0 and count:
                    scores[i] += rarity * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(text) / mean_length))
        found = index.neighbours(seed)
        assert sorted(found) == list(range(60)) and np.allclose(scores[found], np.sort(scores)[::-1])
