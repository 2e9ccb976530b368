"""Classifiers on small corpora made up for the tests: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storemart.llm.language_id import LanguageModel, fit_language_model, identify_languages
from storemart.llm.quality import CHUNK, QualityNetwork, fit_quality_model, quality_scores
from storemart.llm.toxicity import Lexicon, ToxicityModel, fit_toxicity_model, quotations, toxicity_scores

ENGLISH = "the house of their mother was warm with light and they were reading there".split()
GERMAN = "das haus der mutter ist warm und wir schreiben nicht über die schule nachts".split()


def sentence(words: list[str], rng: random.Random, size: int = 40) -> str:
    return " ".join(rng.choice(words) for _ in range(size))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: some insulting, some shouting."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(400):
        toxic, good = i % 4 == 0, i % 3 != 0
        words = sentence(ENGLISH, rng).split()
        if toxic:
            words[rng.randrange(40)] = "nitwit"
            words[rng.randrange(40)] = "grumb" + rng.choice(["el", "ott", "ik", "ash"])
        text = " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)
        docs.append((i, text, "extra"))
        labels.append((i, int(good), int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string, y string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def accuracy(scored, labels, score: str, label: str, least: float) -> float:
    held_out = scored.where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0).join(labels, "doc_id")
    return held_out.agg(F.avg(((F.col(score) >= least) == (F.col(label) == 1)).cast("double"))).first()[0]


def test_toxicity_on_held_out_documents(labelled):
    docs, labels = labelled
    model = fit_toxicity_model(docs, labels)
    assert "nitwit" in model.terms and any(t.startswith("grumb") and t.endswith("*") for t in model.terms)
    scored = toxicity_scores(docs, model)
    assert scored.columns == [*docs.columns, "toxicity"]
    assert accuracy(scored, labels, "toxicity", "toxic", 0.5) >= 0.98


def test_automaton_finds_one_edit_and_stems():
    lexicon = Lexicon({"nitwit": 3.0, "oaf": 2.0, "grumb*": 4.0})
    for word in ("nitwit", "nitwt", "nittwit", "natwit", "itwit", "nitwits"):
        assert lexicon.match(word) == (3.0, int(word != "nitwit")), word
    assert lexicon.match("grumbling") == (4.0, 0)
    assert lexicon.match("oaf") == (2.0, 0)
    for word in ("oak", "oa", "nit", "wit", "natwat", "rumbling", ""):
        assert lexicon.match(word) is None, word


def test_misspelled_stems_are_found(labelled):
    lexicon = Lexicon({"grumbo*": 4.0, "grumbolt": 3.0})
    for word in ("gumbolish", "grumbbolish", "grambolish", "gumbolt"):
        assert lexicon.match(word) == (4.0, 1), word
    assert lexicon.match("grumbolish") == (4.0, 0) and lexicon.match("gambolish") is None
    model = fit_toxicity_model(*labelled)
    assert model.lexicon.match("grumbott")[1] == 0 and model.lexicon.match("grmbott")[1] == 1


def test_quoted_abuse_scores_lower():
    model = ToxicityModel({"nitwit": 3.0})
    assert model.score("you nitwit") > model.score('he said "you nitwit" once') < 0.5
    assert model.score(None) == model.score("") == model.score("good day")


def test_long_quotations_end_where_they_close():
    model = ToxicityModel({"nitwit": 3.0})
    for left, right in ('""', "“”", "„“", "«»"):
        long = f"{left}you nitwit {'and so on ' * 60}\n\n{left}still a nitwit{right}"
        assert model.score(f"he said {long} once") < model.score("good day")
        direct = f"he said {long} but you are a nitwit, and then {left}good day{right}"
        assert model.features(direct)[3:5].tolist() == model.features('nitwit "nitwit nitwit"')[3:5].tolist()
        assert model.score(direct) > model.score(f"he said {long} once")
    assert quotations('a 5" nail, "one" and "two') == [(11, 16)]
    assert quotations('"a «b» c" «d "e» f"') == [(0, 9), (10, 19)]


def test_quality_on_held_out_documents(labelled):
    docs, labels = labelled
    scored = quality_scores(docs, fit_quality_model(docs, labels), "score")
    assert accuracy(scored, labels, "score", "quality", 0.3) >= 0.95


def test_models_without_labels_or_rows(spark, labelled):
    docs, labels = labelled
    none = labels.limit(0)
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "word " * 60000), (2, "")], "doc_id long, text string")
    for fit, score, name in ((fit_toxicity_model, toxicity_scores, "toxicity"),
                             (fit_quality_model, quality_scores, "quality")):
        model = fit(docs, none)
        rows = score(odd, model).collect()
        assert len(rows) == 4 and all(0 <= r[name] <= 1 for r in rows)
        assert score(odd.limit(0), model).collect() == []
    assert QualityNetwork().fit([], []).score("anything") == 0.5


def test_languages_with_switches_and_odd_rows(spark):
    rng = random.Random(2)
    texts = [sentence(w, rng) for _ in range(60) for w in (ENGLISH, GERMAN)]
    model = LanguageModel(["de", "en"]).fit(texts, ["en", "de"] * 60)
    mixed = sentence(GERMAN, rng, 300) + " " + sentence(ENGLISH, rng, 60)
    docs = spark.createDataFrame(
        [(1, sentence(ENGLISH, rng), "de"), (2, mixed, "en"), (3, None, None), (4, "12 34 !?", "en"), (5, "", "x"),
         (None, "das haus und die schule", "en"), (1, "mother " * 100000, "de")],
        "doc_id long, text string, lang_pred string")
    found = identify_languages(docs, model).collect()
    assert [r["lang_pred"] for r in found] == ["en", "de", "und", "und", "und", "de", "en"]
    assert all(0 <= r["score"] <= 1 for r in found) and 0.6 < found[1]["score"] < 0.95
    assert {r[1] for r in identify_languages(docs, LanguageModel([])).collect()} == {"und"}


def test_rare_languages_are_learned_from_whole_texts(spark):
    rng = random.Random(3)
    rare = "huset deres mor var varmt og de leste der inne om natten".split()
    rows = [(sentence(ENGLISH, rng, 60), "en") for _ in range(600)] + [(None, "xx"), ("no label", None)]
    rows += [("1 2 3 " * 100 + sentence(rare, rng, 60), "no") for _ in range(5)]   # telling words come late
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = fit_language_model(docs)
    assert model.languages == ["en", "no"]
    assert model.predict(sentence(rare, rng))[0] == "no" and model.predict(sentence(ENGLISH, rng))[0] == "en"
    assert fit_language_model(docs.limit(0)).languages == []


def test_quality_pools_over_chunks_that_overlap():
    network = QualityNetwork()
    text = "".join(random.Random(1).choices("abcdefgh ", k=5000))
    data, again = network.inputs(text)
    responses = np.concatenate(list(network._responses(data, again)))
    chunks = [responses[at:at + CHUNK] for at in range(0, len(responses) - CHUNK // 2, CHUNK // 2)]
    assert np.allclose(network.pooled(text), [np.maximum(chunk.max(axis=0), 0) for chunk in chunks])
