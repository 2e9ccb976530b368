"""Secret scan: known patterns, and a battery of randomness tests for the rest.

Passwords in assignments, access keys and long hex strings are found by
pattern.  Other keys are found by how they look: for every long run of key
characters the encoding is inferred, and its characters are tested for
chi-squared uniformity over that alphabet, for runs above and below the middle
and for serial correlation.  A run is reported when none of the tests rejects
randomness, while ordinary text would hardly be so uniform or change so often
between capitals, small letters and digits.  How unlikely that must be is settled
for each length over all documents, so that the expected share of false reports
stays bounded (Benjamini and Hochberg's procedure).
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
SHORTEST_RUN, SEPARATORS = 20, "+/_-"
KEY_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}" % SHORTEST_RUN)

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ALPHABETS = [{c: i for i, c in enumerate(symbols)} for symbols in (
    DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_")]

FALSE_SHARE = 0.001
DEVIATIONS = 3.3      # beyond which a test rejects randomness
SAME_LETTER = 0.07    # chance that two letters of ordinary text agree
CLASS_CHANGE = 0.08   # chance that the next character of ordinary text is of another class
LENGTH_STEP, LONGEST = 4, 128
TENTHS = 400          # p-values are counted in tenths of a decimal order, down to 1e-40


def base_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the known patterns, by start and kind."""
    lowered = text.lower()
    found = []
    if any(hint in lowered for hint in ASSIGN_HINTS):
        found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _class_changes_unlikely(run: str) -> float:
    """Chernoff's bound for so many changes between classes in ordinary text."""
    classes = [c.isdigit() + 2 * c.isupper() for c in run]
    share = sum(a != b for a, b in zip(classes, classes[1:])) / (len(run) - 1)
    if share <= CLASS_CHANGE:
        return 1.0
    other = 0.0 if share == 1 else (1 - share) * math.log((1 - share) / (1 - CLASS_CHANGE))
    return math.exp(-(len(run) - 1) * (share * math.log(share / CLASS_CHANGE) + other))


def randomness(run: str) -> tuple[bool, int]:
    """Whether the tests let a run of characters pass as random, and how many
    tenths of a decimal order unlikely its uniformity is in ordinary text."""
    codes = next(([a[c] for c in run] for a in ALPHABETS if all(c in a for c in run)), None)
    if codes is None:
        return False, 0
    size = next(len(a) for a in ALPHABETS if all(c in a for c in run))
    n, free = len(codes), size - 1
    uniformity = size / n * sum(codes.count(c) ** 2 for c in set(codes)) - n
    excess = n * max(size * SAME_LETTER - 1, 0.25)
    z = (uniformity - free - excess) / math.sqrt(2 * (free + 2 * excess))
    unlikely = 2 * min(0.5 * math.erfc(-z / math.sqrt(2)), _class_changes_unlikely(run), 0.5)
    tenths = min(TENTHS, int(-10 * math.log10(max(unlikely, 1e-40))))
    if uniformity > free + DEVIATIONS * math.sqrt(2 * free):
        return False, tenths
    high = [2 * c >= size for c in codes]
    above = sum(high)
    below = n - above
    if not above or not below:
        return False, tenths
    expected = 1 + 2 * above * below / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    mean = sum(codes) / n
    variance = sum((c - mean) ** 2 for c in codes)
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:])) / variance * math.sqrt(n)
    return abs(runs - expected) <= DEVIATIONS * spread and abs(serial) <= DEVIATIONS, tenths


def _length_group(run: str) -> int:
    return min(len(run), LONGEST) // LENGTH_STEP


def _key_runs(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, bool]]:
    """Long runs of key characters, cut where known secrets begin and end.

    ``known`` is ordered by start.  Gives start, end and whether the part lies in a known secret.  A separator
    between a known secret and its neighbour belongs to neither.
    """
    starts = [start for _, start, _ in known]
    reach = list(accumulate((end for _, _, end in known), max))   # how far the secrets up to each one go
    for found in KEY_RUN.finditer(text):
        at, last = found.span()
        parts = []
        for _, start, end in known[bisect_right(reach, at):bisect_left(starts, last)]:
            if start < last and at < end:
                parts += [(at, start - (start > at and text[start - 1] in SEPARATORS), False),
                          (max(at, start), min(end, last), True)]
                at = min(end, last)
                at += at < last and text[at] in SEPARATORS
        for start, end, inside in (*parts, (at, last, False)):
            if end - start >= SHORTEST_RUN:
                yield start, end, inside


def discovery_limits(docs: DataFrame) -> dict[int, int]:
    """For each length group the least unlikeliness that counts as a discovery.

    All runs of all documents enter; only counts by length and unlikeliness, of
    which there are a bounded number, reach the driver.
    """
    def tested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[tuple[int, int], int] = {}
            for text in batch["text"]:
                for start, end, _ in _key_runs(text or "", base_secrets(text or "")):
                    run = text[start:end]
                    random, tenths = randomness(run)
                    key = _length_group(run), tenths if random else 0
                    counts[key] = counts.get(key, 0) + 1
            yield pd.DataFrame([(*k, n) for k, n in counts.items()],
                               columns=["length_group", "tenths", "runs"]).astype("int64")

    rows = (docs.select("text").mapInPandas(tested, "length_group long, tenths long, runs long")
            .groupBy("length_group", "tenths").agg(F.sum("runs").alias("runs")).collect())
    limits = {}
    for group in {r["length_group"] for r in rows}:
        own = sorted(((r["tenths"], r["runs"]) for r in rows if r["length_group"] == group), reverse=True)
        total, found = sum(n for _, n in own), 0
        for tenths, n in own:
            found += n
            if tenths and total * 10 ** (-tenths / 10) <= FALSE_SHARE * found:
                limits[group] = tenths
    return limits


def secrets_in(text: str | None, limits: dict[int, int]) -> list[tuple[str, int, int]]:
    """All secrets of a text: the known patterns, and random runs outside them."""
    text = text or ""
    base = base_secrets(text)
    extra = []
    for start, end, known in _key_runs(text, base):
        run = text[start:end]
        if (limit := limits.get(_length_group(run))) and not known:
            random, tenths = randomness(run)
            if random and tenths >= limit:
                extra.append(("random", start, end))
    return sorted(base + extra, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id`` and ``secrets``, an array of structs
    ``(kind, start, end)`` in code points, end exclusive, ordered by start.  A
    NULL or empty text has none.
    """
    limits = discovery_limits(docs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "secrets": [
                [{"kind": k, "start": s, "end": e} for k, s, e in secrets_in(text, limits)]
                for text in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame, column: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns, with every secret of ``column`` replaced by ``mark``."""
    limits = discovery_limits(docs.select(F.col(column).alias("text")))

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            done, parts = 0, []
            for _, start, end in secrets_in(text, limits):
                if end > done:
                    parts += [text[done:start], mark] if start >= done else []
                    done = end
            return "".join([*parts, text[done:]]) if done else text

        return texts.map(clean, na_action="ignore")

    return docs.withColumn(column, redacted(column))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all stored documents, counted, listed and digested."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, KINDS[:3]),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
