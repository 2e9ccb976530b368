"""Toxicity scores from a learned lexicon, matched through Levenshtein automata.

The lexicon holds words and stems that set toxic documents apart.  It is kept as a
trie; an automaton that follows all paths of the trie within one edit reads each
word once and so also finds misspelled terms.  Hits are weighed with the hits
around them, and apart from hits inside quotation marks, so that text which quotes
abuse differs from text which is abusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.llm.samples import labelled_sample, remainder, without_copies

SAMPLE_PER_CLASS = 3000
STEM_LENGTHS = range(3, 8)
LEAST_RATIO = 3.0
MISSPELLED_FROM = 5   # shortest word that is matched with an edit
MISSPELLED_STEM = 6   # shortest stem that is
CONTEXT_WORDS = 8
CACHED_WORDS = 300_000

WORD = re.compile(r"[^\W\d_]+")
MARK = re.compile('["“”„«»]')
OPENING = '"“„«'
CLOSES = {'"': '"', "”": "“„", "“": "„", "»": "«"}  # the opening marks each mark can answer

# Where the sample says nothing (quoted abuse may be absent), these weights hold.
PRIOR = np.array([-3.0, 2.0, 1.0, 0.5, -1.0, 0.5])


def quotations(text: str) -> list[tuple[int, int]]:
    """Spans between paired quotation marks of any distance, in order and disjoint.

    A mark that never gets its partner quotes nothing.  A second opening mark
    replaces the first, unless it begins a line: long quotations repeat the mark
    at each paragraph.  Straight marks after a digit, as in inches, do not open.
    """
    opened: dict[str, int] = {}
    spans: list[tuple[int, int]] = []
    for mark in MARK.finditer(text):
        at, sign = mark.start(), mark[0]
        before, after = text[max(at - 1, 0):at], text[at + 1:at + 2]
        answered = [o for o in CLOSES.get(sign, "") if o in opened]
        if answered and not (sign == '"' and before.isspace() and after.isalnum()):
            start = opened.pop(max(answered, key=opened.__getitem__))
            while spans and spans[-1][0] >= start:
                spans.pop()
            if spans and spans[-1][1] > start:
                start = spans.pop()[0]
            spans.append((start, at + 1))
        elif sign in OPENING and not (sign == '"' and before.isdigit()) and (sign not in opened or before != "\n"):
            opened[sign] = at
    return spans


class Lexicon:
    """Terms with weights, and a lazily built automaton over their trie.

    A term that ends in ``*`` is a stem and matches every word it starts, also
    with an edit inside the stem if that is long enough.
    """

    def __init__(self, terms: dict[str, float]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[float, int]] = {}
        self.stems: dict[int, tuple[float, int]] = {}
        for term, weight in terms.items():
            node = 0
            for c in term.removesuffix("*"):
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            if term.endswith("*"):
                self.stems[node] = weight, len(term) - 1
            else:
                self.ends[node] = weight, len(term)
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.accepted: list[tuple[float, int] | None] = []
        self.absorbed: list[float | None] = []
        self.misspelled: list[float | None] = []  # weight of a stem read with an edit
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        # Skipping a letter of the term costs one edit and reads nothing.
        places |= {(child, 1) for node, edits in places if not edits for child in self.children[node].values()}
        exact = {node for node, edits in places if not edits}
        key = frozenset(p for p in places if not p[1] or p[0] not in exact)
        if not key:
            return -1
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            ends = [(edits, -self.ends[node][0]) for node, edits in key
                    if node in self.ends and (not edits or self.ends[node][1] >= MISSPELLED_FROM)]
            self.accepted.append((-min(ends)[1], min(ends)[0]) if ends else None)
            self.absorbed.append(max((self.stems[n][0] for n in exact if n in self.stems), default=None))
            self.misspelled.append(max((self.stems[n][0] for n, edits in key if edits and n in self.stems
                                        and self.stems[n][1] >= MISSPELLED_STEM), default=None))
        return self.states[key]

    def match(self, word: str) -> tuple[float, int] | None:
        """Weight of the best matching term and the edits it took."""
        state, stem = self.start, None
        for c in word:
            following = self.steps[state].get(c)
            if following is None:
                places = set()
                for node, edits in self.sets[state]:
                    if c in self.children[node]:
                        places.add((self.children[node][c], edits))
                    if not edits:
                        places.add((node, 1))
                        places |= {(child, 1) for child in self.children[node].values()}
                following = self.steps[state][c] = self._state(places)
            if following < 0:
                return stem
            state = following
            if self.absorbed[state] is not None:
                return self.absorbed[state], 0
            if self.misspelled[state] is not None:
                stem = max(stem or (0.0, 1), (self.misspelled[state], 1))
        whole = self.accepted[state]
        return whole if stem is None or whole and (not whole[1] or whole > stem) else stem


class ToxicityModel:
    """A lexicon and the weights of what its hits say about a document."""

    def __init__(self, terms: dict[str, float]) -> None:
        self.terms = terms
        self.weights = PRIOR.copy()
        self._prepare()

    def _prepare(self) -> None:
        self.lexicon = Lexicon(self.terms)
        self.known: dict[str, tuple[float, int] | None] = {}

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "weights": self.weights}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _match(self, word: str) -> tuple[float, int] | None:
        if word not in self.known:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[word] = self.lexicon.match(word)
        return self.known[word]

    def features(self, text: str | None) -> np.ndarray:
        """Constant, strongest context, exact hits, misspelled hits, quoted hits, density."""
        out = np.array([1.0, 0.0, 0.0, 0.0, 0.0, 0.0])
        lowered = (text or "").lower()
        hits = {w: m for w in set(WORD.findall(lowered)) if (m := self._match(w))}
        if not hits:
            return out
        quotes = quotations(lowered)
        recent: list[tuple[int, float]] = []
        misspelled = quoted = at_quote = place = 0
        exact = 0.0
        for place, word in enumerate(WORD.finditer(lowered)):
            if word[0] not in hits:
                continue
            weight, edits = hits[word[0]]
            while at_quote < len(quotes) and quotes[at_quote][1] <= word.start():
                at_quote += 1
            if at_quote < len(quotes) and quotes[at_quote][0] <= word.start():
                quoted += 1
                continue
            exact, misspelled = exact + weight * (not edits), misspelled + bool(edits)
            recent = [r for r in recent if place - r[0] <= CONTEXT_WORDS] + [(place, weight * 0.5**(2 * edits))]
            out[1] = max(out[1], min(3.0, sum(w for _, w in recent) / 5))
        out[2:] = (math.log1p(exact), math.log1p(misspelled), math.log1p(quoted),
                   math.log1p(100 * exact / (place + 20)))
        return out

    def fit(self, features: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
        """Logistic regression by Newton's method, drawn to the prior weights."""
        for _ in range(25):
            chance = 1 / (1 + np.exp(-features @ self.weights))
            slope = features.T @ (toxic - chance) - (self.weights - PRIOR)
            bend = (features * (chance * (1 - chance))[:, None]).T @ features + np.eye(len(PRIOR))
            self.weights = self.weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
        return self

    def score(self, text: str | None) -> float:
        return float(1 / (1 + math.exp(-max(-500.0, min(500.0, float(self.features(text) @ self.weights))))))


def learn_terms(sample: DataFrame) -> dict[str, float]:
    """Words and stems that occur in toxic documents far more often than elsewhere.

    ``sample`` has ``text`` and ``y``.  A form must be ``LEAST_RATIO`` times as
    frequent in toxic documents, beyond what chance brings about among all forms
    tried.  Of stems that start alike, the most telling one is taken; words stay
    beside their stem, so that they are known when the stem is misspelled.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))

    def stems(size: int) -> Column:
        return F.transform(F.filter("words", lambda w: F.length(w) > size),
                           lambda w: F.concat(F.left(w, F.lit(size)), F.lit("*")))

    forms = (sample.select("y", words.alias("words"))
             .select("y", F.explode(F.array_distinct(F.concat("words", *map(stems, STEM_LENGTHS)))).alias("form"))
             .groupBy("form").agg(F.sum("y").alias("toxic"), F.count("*").alias("documents")))
    totals = sample.agg(F.sum("y"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    if not toxic or not clean:
        return {}
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("documents") - F.col("toxic") + 0.5) / (clean + 1)))
    share, usual = F.col("toxic") / F.col("documents"), toxic / (toxic + clean)
    surprise = F.col("documents") * (share * F.log(share / usual) + F.when(
        share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0))
    tried = math.log(max(2, forms.count()))
    found = forms.withColumns({"weight": ratio, "surprise": surprise}).where(
        (F.col("toxic") > 0) & (F.col("weight") >= math.log(LEAST_RATIO)) & (F.col("surprise") >= tried)).collect()
    terms: dict[str, float] = {}
    covered: set[str] = set()  # every start of an accepted term
    for row in sorted(found, key=lambda r: (-round(r["surprise"], 6), -len(r["form"].removesuffix("*")), r["form"])):
        letters = row["form"].removesuffix("*")
        starts = {letters[:n] for n in range(1, len(letters) + 1)}
        if not row["form"].endswith("*") or letters not in covered and not any(s + "*" in terms for s in starts):
            terms[row["form"]] = row["weight"]
            covered |= starts
    return terms


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from at most ``SAMPLE_PER_CLASS`` toxic and as many clean documents."""
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_PER_CLASS).cache()
    model = ToxicityModel(learn_terms(without_copies(sample)))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"y": batch["y"], "features": [sent.value.features(t) for t in batch["text"]]})

    rows = sample.mapInPandas(measured, "y int, features array<double>").toPandas()
    sample.unpersist()
    if len(rows):
        model.fit(np.stack(rows["features"].to_numpy()), rows["y"].to_numpy(float))
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Probability that each whole text is toxic, added as ``column``.

    ``docs`` needs ``text``; all its columns are kept, but for one named
    like ``column``, which is replaced.  NULL and empty texts get the score of a
    text without any hit.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(sent.value.score).astype(float)

    return docs.withColumn(column, score("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all stored documents; a fifth of them is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
