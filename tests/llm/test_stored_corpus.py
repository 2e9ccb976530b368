"""The jobs over a stored corpus, and the pipeline, against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from storemart.llm import (bpe, grouping, language_id, near_duplicates, packing, quality, secret_scan, toxicity,
                           url_filters, vector_duplicates, vector_search)

NAN = float("nan")
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
ENGLISH = "the house of their mother was warm with light and they were reading there".split()
GERMAN = "das haus der mutter ist warm und wir schreiben nicht über die schule nachts".split()
# Made-up credentials.
SECRETS = ["é API_KEY='abc123' token = x secret:\"s3cr3t/value", "AKIA" + "Q7" * 9 + " AKIAQ7", "0af" * 9 + " 0af0",
           "password=password=hunter22 Token:" + "ab12" * 7, "pa\u017f\u017fword=hunter22 to\u212aen=hunter22",
           "tokentoken=short1 secret=\n=hidden99"]
URLS = [None, "", "no scheme.net/", "http://A.Example.NET/en/x?y#z", "https://example.net/en", "http://x.net",
        "http://example.com/de/1", "http://example.com/dex/", "http://a.org/fr/?q", "http://borg/fr/", "a://b://c.net/",
        "http://org/fr/#http://x.net/", "://net/", "http://\u00c9.net?/en/"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A made-up corpus: copies, insults, shouting, secrets, odd rows and columns named like results."""
    rng = random.Random(11)
    texts: list[tuple] = [(i, text, "en") for i, text in enumerate([None, "", " \n", "12 !?", "x" * 9000, *SECRETS])]
    labels = []
    for i in range(100, 500):
        words = rng.choices(GERMAN if i % 5 == 1 else ENGLISH, k=60)
        words[::4] = [f"{w}{rng.randrange(999)}" for w in words[::4]]
        toxic, good = i % 4 == 0, i % 3 != 0
        if toxic:
            words[7], words[30] = "nitwit", "nitwit"
        text = " ".join(words if good else [w.upper() + "!!" for w in words])
        texts.append((i, text, "de" if i % 5 == 1 else "en"))
        labels.append((i, int(good), int(toxic)))
    copied = [row for row in texts if row[0] in (101, 103, 107)]
    texts += [(1000 + 10 * k + i, text + " end" * (k % 2), lang) for k in range(6) for i, text, lang in copied]
    texts.append((2000, "their mother was reading there with light " + SECRETS[1], None))
    vectors = [(i, rng.choices([-1.5, 0.3, 1.1, 2.7], k=6), i % 3) for i in range(400)]
    vectors += [(400 + i, [x * 1.001 for x in vectors[i][1]], i % 3) for i in range(50)]
    vectors += [(500, None, 1), (600, [NAN] * 6, 1), (601, [None] * 6, 1), (602, vectors[0][1], None), (603, [0.0] * 6, 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    for name, rows, schema in (
            ("documents", [(*row, 5, len(row[1] or ""), None) for row in texts],
             "doc_id long, text string, lang string, score int, n_chars int, secrets string"),
            ("labels", labels + labels[:9], "doc_id long, quality int, toxic int"),
            ("pages", [(i, url, "x") for i, url in enumerate(URLS)] + [(1, "", "x")], "page_id long, url string, host string"),
            ("embeddings", vectors, "vec_id long, embedding array<double>, label int")):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder, {i: text or "" for i, text, _ in texts}, vectors


def by_id(frame, key: str = "doc_id") -> dict:
    rows = frame.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_pages_are_judged_by_the_longest_rule(spark, corpus):
    for row in url_filters.judged_pages(spark, corpus[0]).collect():
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", (URLS[row["page_id"]] or "").partition("://")[2], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [rule for rule in RULES for own, slash, folder in [rule.partition("/")]
                if f".{host}".endswith(f".{own}") and path.startswith(slash + folder)]
        rule = max(fits, key=len, default=None)
        assert tuple(row)[1:5] == (host, path, rule, RULES.get(rule, "allow")), URLS[row["page_id"]]


def test_languages_of_held_out_documents(spark, corpus):
    folder, texts, _ = corpus
    found = by_id(language_id.document_languages(spark, folder))
    assert found.keys() == texts.keys()
    for i, row in found.items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[i]))
    own = [i for i in range(100, 500) if found[i]["held_out"]]
    assert np.mean([(found[i]["lang_pred"] == "de") == (i % 5 == 1) for i in own]) > 0.97


def test_token_digests_and_packed_pieces(spark, corpus):
    folder, texts, _ = corpus
    plain = Tokenizer.from_file(bpe.tokenizer_path())
    ids = {i: plain.encode(text, add_special_tokens=False).ids for i, text in texts.items()}
    for i, row in by_id(bpe.token_digests(spark, folder)).items():
        assert tuple(row)[1:] == (len(ids[i]), sha(",".join(map(str, ids[i]))),
                                  sha(plain.decode(ids[i], skip_special_tokens=False)))
    pieces = packing.packed_pieces(spark, folder).toPandas().sort_values(["doc_id", "start"])
    assert set(pieces["doc_id"]) == set(texts)
    for row in pieces.itertuples():
        own = np.array([*ids[row.doc_id], 1], "<u4")
        assert row.doc_tokens == len(own)
        assert row.ids_crc32 == zlib.crc32(own[row.start:row.start + row.length].tobytes())
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == {i: len(own) + 1 for i, own in ids.items()}


def plain_secrets(text: str) -> list[tuple[int, int, int, str]]:
    kinds = [("assign", r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6, re.I),
             ("access", r"AKIA[A-Z0-9]+", 20, 0), ("hex", r"[0-9a-f]+", 24, 0)]
    return sorted((m.start(), order, m.end(), kind) for order, (kind, pattern, least, flag) in enumerate(kinds)
                  for m in re.finditer(pattern, text, flag | re.A) if len(m[2] if kind == "assign" else m[0]) >= least)


def test_secrets_equal_plain_patterns(spark, corpus):
    folder, texts, _ = corpus
    found = by_id(secret_scan.document_secrets(spark, folder))
    assert found.keys() == texts.keys()
    for i, row in found.items():
        base = plain_secrets(texts[i])
        spans = [f"{kind}:{start}:{end}" for start, _, end, kind in base]
        counts = Counter(kind for *_, kind in base)
        assert tuple(row)[1:5] == (counts["assign"], counts["access"], counts["hex"], sha(",".join(spans))), texts[i]
        assert [s for s in row["spans"].split(",") if s and not s.startswith("random")] == spans


def test_best_matches_of_embeddings(spark, corpus):
    folder, _, vectors = corpus
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v, _ in vectors if v and np.isfinite(
        np.array(v, float)).all()}
    expected = []
    for q in sorted(i for i in whole if i % 100 == 0):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in vector_search.nearest_embeddings(spark, folder).collect()) == expected


@pytest.mark.parametrize("job, label, least", [(toxicity.document_toxicity, "toxic", 0.5),
                                               (quality.document_quality, "quality", 0.3)])
def test_scores_of_held_out_documents(spark, corpus, job, label, least):
    folder, texts, _ = corpus
    found = by_id(job(spark, folder))
    assert found.keys() == texts.keys()
    for i, row in found.items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= least)
    own = [i for i in range(100, 500) if found[i]["held_out"]]
    marked = {"toxic": lambda i: i % 4 == 0, "quality": lambda i: i % 3 != 0}[label]
    assert np.mean([found[i]["predicted"] == marked(i) for i in own]) > 0.95


def classes_of(ids: list[int], linked) -> dict[int, int]:
    """The smallest id reachable from each by links."""
    label = {i: i for i in ids}
    for i in ids:
        for j in ids:
            if j < i and label[i] != label[j] and linked(i, j):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_groups_of_documents_and_embeddings(spark, corpus):
    folder, texts, vectors = corpus
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text.lower()) for i, text in texts.items()}
    sets = {i: {tuple(own[k:k + 4]) for k in range(max(1, len(own) - 3))} if own else set() for i, own in words.items()}
    label = classes_of(list(texts), lambda i, j: sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    found = by_id(near_duplicates.document_groups(spark, folder))
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (len(sets[i]), label[i], label[i] == i) for i in texts}

    units = {i: np.array(v) / np.linalg.norm(v) for i, v, kind in vectors
             if v and kind is not None and None not in v and np.isfinite(v).all() and any(v)}
    kinds = {i: kind for i, _, kind in vectors}
    near = {i: {j for j in units if j != i and kinds[i] == kinds[j] and units[i] @ units[j] >= 0.98} for i in units}
    label = classes_of([i for i, *_ in vectors], lambda i, j: j in near.get(i, ()))
    found = by_id(vector_duplicates.embedding_groups(spark, folder), "vec_id")
    assert {i: tuple(r)[1:] for i, r in found.items()} == {
        i: (len(near.get(i, ())), label[i], label[i] == i) for i, *_ in vectors}


def test_pipeline_keeps_clean_documents_once_and_hides_secrets(spark, corpus):
    folder, texts, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.schema == before.schema, name
        assert stage(spark, before.limit(0), folder).collect() == [], name
    pieces = corpus_pipeline.run(spark, folder).toPandas().sort_values(["doc_id", "start"])
    kept = set(pieces["doc_id"])
    clean = {i for i in range(100, 500) if i % 4 and i % 3}
    assert len(kept & clean) > 0.97 * len(clean) and len(kept & set(range(100, 500)) - clean) < 10
    assert not any(1000 <= i < 2000 for i in kept)                      # copies
    plain = Tokenizer.from_file(bpe.tokenizer_path())
    for i in (2000, 101):
        ids = np.frombuffer(b"".join(pieces[pieces["doc_id"] == i]["ids"]), "<u4").tolist()
        assert ids[-1] == 1 and plain.decode(ids[:-1]) == texts[i].replace("AKIA" + "Q7" * 9, "[SECRET]")


def test_pages_of_one_template_stay_apart(spark):
    """Neighbours in a long chain share most words, the ends none; few pairs are near."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join(words[i * 9:i * 9 + 60])) for i in range(200)]        # 17 of 20 words shared, too few for a link
    rows += [(1000 + i, " ".join(words[i * 4:i * 4 + 60])) for i in range(60)]  # chain of links
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    label = classes_of(sorted(sets), lambda i, j: 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    found = by_id(near_duplicates.near_duplicates(docs))
    assert {i: r["component_id"] for i, r in found.items()} == label and len(set(label.values())) > 100


def test_components_of_chains_and_stars_take_few_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(grouping, "stash", lambda df, name, stash=grouping.stash: stored.append(name) or stash(df, name))
    star = spark.range(1, 500).selectExpr("0L as a", "id as b")
    assert {tuple(r) for r in grouping.components(star).collect()} == {(i, 0) for i in range(500)}
    assert stored.count("nearest") == 1
    chain = spark.range(1000, 3000).selectExpr("id as a", "id + 1 as b")
    pairs = spark.range(5000, 5100).selectExpr("id + 100 as a", "id as b")
    found = {tuple(r) for r in grouping.components(chain.union(pairs)).collect()}
    assert found == {(i, 1000) for i in range(1000, 3001)} | {(i, 5000 + i % 100) for i in range(5000, 5200)}
    assert stored.count("nearest") < 25
