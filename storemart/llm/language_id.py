"""Language identification by a linear-chain conditional random field.

Every word of a text is labelled.  Its affixes, its letter trigrams and the word
itself vote for languages; learned transitions between neighbouring words tie the
labels together, so that single borrowed words follow their surroundings while
switched passages keep their own language.  Forward-backward gives each word its
probabilities, and their sum over the whole text names the document's language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.llm.samples import LONGEST_EXAMPLE, pieces, remainder
from storemart.llm.shingles import mix64

TEXTS_PER_LANGUAGE = 100
ROUNDS, RATE, DECAY = 30, 0.5, 1e-3
CHAIN_WORDS, SWITCH_WORDS = 64, 16
SLOTS = 1 << 16  # weights for each kind of feature
PIECE = 1 << 18
LETTER = re.compile(r"[^\W\d_]")

_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_IS_LETTER = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


class Words:
    """Features of the words of some texts, as places in the weight table."""

    def __init__(self, texts: list[str]) -> None:
        lowered = [t.lower().encode("utf-8", "replace") for t in texts]
        joined = np.frombuffer(b" ".join([b"  ", *lowered, b"   "]), np.uint8)
        letter = _IS_LETTER[joined]
        joined = np.where(letter, joined, 32)
        edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
        self.starts, ends = edges[::2], edges[1::2]
        bounds = np.cumsum([3, *(len(t) + 1 for t in lowered)])
        self.text = np.searchsorted(bounds, self.starts, "right") - 1
        codes = joined.astype(np.uint32)
        trigrams = (codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(16)
        inside = letter[1:-1]  # a trigram belongs to the word its middle letter is in
        self.trigrams = trigrams[inside].astype(np.int64)
        self.lengths = ends - self.starts
        self.offsets = np.cumsum(self.lengths) - self.lengths
        first = codes[self.starts] | codes[self.starts + 1] << 8 | codes[self.starts + 2] << 16
        last = codes[ends - 1] | codes[ends - 2] << 8 | codes[ends - 3] << 16
        steps = np.arange(len(self.trigrams)) - np.repeat(self.offsets, self.lengths)
        spelled = _BYTE_CODES[joined[1:-1][inside]] * (2 * steps.astype(np.uint64) + np.uint64(1))
        whole = np.add.reduceat(spelled, self.offsets) if len(self.offsets) else np.empty(0, np.uint64)
        self.others = np.stack([
            (first * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype(np.int64) + SLOTS,
            (last * np.uint32(0xC2B2AE35) >> np.uint32(16)).astype(np.int64) + 2 * SLOTS,
            (mix64(whole) % np.uint64(SLOTS)).astype(np.int64) + 3 * SLOTS])

    def __len__(self) -> int:
        return len(self.starts)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """How much each word speaks for each language."""
        grams = np.add.reduceat(weights[self.trigrams], self.offsets, axis=0) / self.lengths[:, None]
        return grams + weights[self.others].sum(axis=0)

    def gradient(self, of_words: np.ndarray) -> np.ndarray:
        of_grams = np.repeat(of_words / self.lengths[:, None], self.lengths, axis=0)
        places = np.concatenate([self.trigrams, *self.others])
        values = np.concatenate([of_grams, of_words, of_words, of_words])
        return np.stack([np.bincount(places, values[:, k], 4 * SLOTS) for k in range(values.shape[1])], axis=1)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities for chains of words, and expected transition counts.

    ``scores`` is chains x words x labels; a chain ends after its length.
    """
    step = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0]
    for t in range(1, local.shape[1]):
        ahead[:, t - 1] /= ahead[:, t - 1].sum(axis=1, keepdims=True)
        ahead[:, t] = (ahead[:, t - 1] @ step) * local[:, t]
    expected = np.zeros_like(step)
    for t in range(local.shape[1] - 1, 0, -1):
        live = (t < lengths)[:, None]
        to = local[:, t] * behind[:, t]
        back = to @ step.T
        pairs = (ahead[:, t - 1] / np.maximum((ahead[:, t - 1] * back).sum(axis=1, keepdims=True), 1e-300) * live)
        expected += step * (pairs.T @ to)
        behind[:, t - 1] = np.where(live, back / back.sum(axis=1, keepdims=True), 1.0)
    both = ahead * behind
    return both / np.maximum(both.sum(axis=2, keepdims=True), 1e-300), expected


class LanguageModel:
    """Languages, feature weights and transitions."""

    def __init__(self, languages: list[str]) -> None:
        self.languages = languages
        self.weights = np.zeros((4 * SLOTS, len(languages)))
        self.transitions = np.zeros((len(languages), len(languages)))

    def fit(self, texts: list[str], labels: list[str]) -> LanguageModel:
        """Learn from texts of one language each.

        Chains for training join words of a text with words of the same or of
        another text, so that the model sees where languages change.
        """
        words = Words(texts)
        counts = np.bincount(words.text, minlength=len(texts))
        starts, size = np.concatenate(([0], np.cumsum(counts)[:-1])), 2 * SWITCH_WORDS
        full = np.flatnonzero(counts >= size)
        if len(full):   # runs of ``size`` words that cover each text; the last two may overlap
            runs = -(-counts[full] // size)
            own = np.repeat(full, runs)
            number = np.arange(len(own)) - np.repeat(np.cumsum(runs) - runs, runs)
            first, room = starts[own] + np.minimum(number * size, counts[own] - size), np.full(len(own), size)
        else:
            own = np.flatnonzero(counts)
            first, room = starts[own], counts[own]
        if not len(own):
            return self
        rng = np.random.default_rng(5)
        each = np.arange(len(own))
        partner = np.where(rng.random(len(own)) < 0.5, each, rng.permutation(each))
        step = np.arange(SWITCH_WORDS)
        chains = np.concatenate([
            first[:, None] + step % room[:, None],
            first[partner][:, None] + (SWITCH_WORDS + step) % room[partner][:, None]], axis=1)
        gold = np.array([self.languages.index(label) for label in labels])[words.text]
        truth = np.eye(len(self.languages))[gold]
        seen = np.zeros_like(self.transitions)
        np.add.at(seen, (gold[chains[:, :-1]], gold[chains[:, 1:]]), 1)
        lengths = np.full(len(chains), chains.shape[1])
        history, pair_history = np.full(self.weights.shape, 1e-8), np.full(seen.shape, 1e-8)
        for _ in range(ROUNDS):
            chance, expected = forward_backward(words.scores(self.weights)[chains], lengths, self.transitions)
            error = np.zeros((len(words), len(self.languages)))
            np.add.at(error, chains.ravel(), (truth[chains] - chance).reshape(-1, len(self.languages)))
            slope = words.gradient(error) - DECAY * self.weights
            history += slope**2
            self.weights += RATE * slope / np.sqrt(history)
            pair_slope = seen - expected - self.transitions
            pair_history += pair_slope**2
            self.transitions += RATE * pair_slope / np.sqrt(pair_history)
        self.weights = self.weights.astype(np.float32)
        return self

    def totals(self, texts: list[str]) -> np.ndarray:
        """For each text the summed probabilities of its words."""
        out, kinds = np.zeros((len(texts), len(self.languages))), len(self.languages)
        words = Words(texts)
        if not len(words):
            return out
        counts = np.bincount(words.text, minlength=len(texts))
        place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
        new_chain = place % CHAIN_WORDS == 0
        chain = np.cumsum(new_chain) - 1
        scores = np.zeros((chain[-1] + 1, CHAIN_WORDS, kinds), np.float32)
        scores[chain, place % CHAIN_WORDS] = words.scores(self.weights)
        chance, _ = forward_backward(scores, np.bincount(chain), self.transitions.astype(np.float32))
        own = chance[chain, place % CHAIN_WORDS] * words.lengths[:, None]
        for k in range(kinds):
            out[:, k] = np.bincount(words.text, own[:, k], len(texts))
        return out

    def predict(self, text: str | None) -> tuple[str, float]:
        return self.predict_all([text])[0]

    def predict_all(self, texts: list[str | None]) -> list[tuple[str, float]]:
        sums = np.zeros((len(texts), max(1, len(self.languages))))
        held, owners, size = [], [], 0

        def flush() -> None:
            if held and self.languages:
                np.add.at(sums, owners, self.totals(held))
            held.clear()
            owners.clear()

        for i, text in enumerate(texts):
            for part in pieces(text or "", PIECE):
                held.append(part)
                owners.append(i)
                size += len(part)
                if size >= PIECE:
                    flush()
                    size = 0
        flush()
        return [(self.languages[s.argmax()], float(s.max() / s.sum())) if s.sum() > 0 and LETTER.search(t or "")
                else ("und", 0.0) for t, s in zip(texts, sums)]


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from about ``TEXTS_PER_LANGUAGE`` whole texts of every language that occurs.

    Texts of more than ``LONGEST_EXAMPLE`` characters are not chosen.  The others are
    chosen by their hash where they are stored, so few more than needed leave the tasks.
    """
    usable = docs.where(F.col("lang").isNotNull() & (F.length("text") <= LONGEST_EXAMPLE)).select("text", "lang")
    counts = usable.groupBy("lang").count().collect()
    if not counts:
        return LanguageModel([])
    # One row for each language, so the broadcast stays small however many texts there are.
    shares = docs.sparkSession.createDataFrame(
        [(row["lang"], min(1.0, 2 * TEXTS_PER_LANGUAGE / row["count"])) for row in counts], "lang string, share double")
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    chosen = usable.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("text", "lang", place.alias("place"))
    sample = chosen.distinct().toPandas().sort_values(["place", "text", "lang"]).groupby("lang").head(TEXTS_PER_LANGUAGE)
    return LanguageModel(sorted(row["lang"] for row in counts)).fit(list(sample["text"]), list(sample["lang"]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``lang_pred`` and ``score``, the
    language's share of the text.  A text that is NULL or has no letter is
    ``und`` with score 0, and so is every text if nothing was learned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = sent.value.predict_all(list(batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "lang_pred": [f[0] for f in found],
                                "score": [min(1.0, f[1]) for f in found]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all stored documents; a third of them is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(docs.where(remainder("doc_id", 3) != 1))
    return identify_languages(docs, model).select(
        "doc_id", F.coalesce(remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")
