"""URL filters by a Bloom filter cascade.

The keys of a URL are its host with every parent domain, each followed by the
leading folders of its path: ``net/``, ``example.net/`` and ``example.net/en/``
are keys of ``https://www.example.net/en/page``.  A cascade answers exactly which
keys of the corpus are listed: the first Bloom filter holds the listed keys, the
second those keys of the corpus that the first one passes wrongly, the third the
listed keys that the second one passes, and so on until no key is wrong.  Pages
are then judged where they are read, without joining them with the list.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.session import stash

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


def url_key(host: Column, path: Column, labels: int, folders: int) -> Column:
    """The last ``labels`` parts of the host with the first ``folders`` folders of
    the path, or NULL where the URL has fewer of either."""
    parts = F.length(host) - F.length(F.replace(host, F.lit("."))) + 1
    slashes = F.length(path) - F.length(F.replace(path, F.lit("/")))
    return F.when((parts >= labels) & (slashes > folders) & path.startswith("/"), F.concat(
        F.substring_index(host, ".", -labels), F.substring_index(path, "/", folders + 1), F.lit("/")))


def _places(key: Column, level: int, hashes: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]


class BloomLevel:
    """One filter of the cascade, stored as a single row of 64-bit words."""

    def __init__(self, keys: DataFrame, level: int, hashes: int, bits: int) -> None:
        self.level, self.hashes, self.bits = level, hashes, bits
        words = -(-bits // 64)
        place = F.explode(F.array(*_places(F.col("key"), level, hashes, bits)))
        marked = keys.select(place.alias("place")).select(
            F.floor(F.col("place") / 64).alias("slot"),
            F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int")).alias("word"))
        empty = keys.sparkSession.range(words).select(F.col("id").alias("slot"), F.lit(0).cast("long").alias("word"))
        slots = marked.unionByName(empty).groupBy("slot").agg(F.bit_or("word").alias("word"))
        self.words = stash(slots.agg(F.transform(F.array_sort(F.collect_list(F.struct("slot", "word"))),
                                                 lambda s: s["word"]).alias("words")), "bloom-level")

    def holds(self, key: Column) -> Column:
        words = self.words.scalar()
        bits = [F.call_function("getbit", F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1
                for p in _places(key, self.level, self.hashes, self.bits)]
        return reduce(lambda a, b: a & b, bits)


class KeyCascade:
    """Exact membership of a corpus's keys in a list.

    ``listed`` and ``universe`` have one column ``key``; answers are exact for
    every key of the universe.  The first filter passes about as many unlisted
    keys as there are listed ones, so all filters together take some
    ``log2(universe / listed)`` bits per listed key, whatever the corpus holds.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        listed = stash(listed.where("key is not null").distinct(), "listed-keys")
        count = listed.count()
        self.levels: list[BloomLevel] = []
        if not count:
            return
        keys = max(universe.agg(F.approx_count_distinct("key")).first()[0], 2 * count)
        hashes = max(1, math.ceil(math.log2(keys / count)))
        self.levels.append(BloomLevel(listed, 0, hashes, math.ceil(count * hashes / math.log(2)) + 64))
        passed = universe.where(self.levels[0].holds(F.col("key"))).distinct()
        wrong, right = stash(passed.join(listed, "key", "left_anti"), "wrong-keys"), listed
        while size := wrong.count():
            level = BloomLevel(wrong, len(self.levels), 1, math.ceil(size / math.log(2)) + 64)
            self.levels.append(level)
            wrong, right = stash(right.where(level.holds(F.col("key"))), "wrong-keys"), wrong

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed; NULL keys are not."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            answer = F.when(~level.holds(key), F.lit(i % 2 == 1)).otherwise(answer)
        return F.coalesce(key.isNotNull() & answer, F.lit(False))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  ``rules``
    has ``key`` (a host, then a path that starts and ends with a slash) and
    ``verdict``.  A rule fits its host and all subdomains where the path starts
    with the rule's.  Returns one row per input row: ``page_id``, ``host``,
    ``path``, ``rule`` (NULL where none fits) and ``verdict`` (``default`` where
    no key of the URL is listed).  NULL URLs and those without ``://`` have an
    empty host and path and fit no rule.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    stored = rules.select("key", "verdict")
    rule_host = F.substring_index("key", "/", 1)
    # Only keys shaped like a rule can be listed: few shapes, however many rules.
    shapes = [tuple(r) for r in stored.where("key is not null").select(
        F.size(F.split(rule_host, r"\.")).alias("labels"),
        (F.size(F.split("key", "/")) - 2).alias("folders")).distinct().collect()]
    keys = [url_key(F.col("host"), F.col("path"), *shape) for shape in sorted(shapes)]
    if not keys:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    universe = urls.select(F.explode(F.array(*keys)).alias("key")).where("key is not null")
    verdicts = [r[0] for r in stored.select("verdict").distinct().collect()]
    lists = {v: KeyCascade(stored.where(F.col("verdict") == v).select("key"), universe) for v in sorted(verdicts)}
    fits = [F.when(cascade.contains(key), F.struct(F.length(key).alias("size"), key.alias("rule"),
                                                   F.lit(verdict).alias("verdict")))
            for key in keys for verdict, cascade in lists.items()]
    found = urls.withColumn("_rule", F.greatest(*fits) if len(fits) > 1 else fits[0])
    return found.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                        F.coalesce("_rule.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the site rules on the URL of every stored page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"),
                      spark.createDataFrame(RULES, "key string, verdict string"))
