"""Judge URLs by lists of hosts and paths, without joining them.

A list is held as a cascade of Bloom filters.  The first encodes the listed
keys; the second those keys of the corpus that the first lets through by
mistake; the third the listed keys that the second catches by mistake; and so
on until no mistake is left.  As every key that the corpus can ask about took
part, the answers are exact.  The filters take a few bytes per listed key,
whatever the size of the corpus, and travel with the query as plain values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


_BITS_PER_KEY = 12
_HASHES = 5


@dataclass
class BloomFilter:
    """Bits in 64-bit words.  All bits of a key lie in one word, so a lookup reads one place."""

    words: list[int]
    level: int

    def has(self, key: Column) -> Column:
        # One text in the plan, which the optimizer turns into an array once.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        place, bits = _place_and_bits(key, len(self.words), self.level)
        return F.get(words, place).bitwiseAND(bits) == bits


def _place_and_bits(key: Column, words: int, level: int) -> tuple[Column, Column]:
    mixed = F.xxhash64(key, F.lit(level), F.lit(1))
    return (F.pmod(F.xxhash64(key, F.lit(level), F.lit(0)), F.lit(words).cast("long")).cast("int"),
            F.get(F.transform(F.array(mixed), lambda m: reduce(Column.bitwiseOR, (
                F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(m, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
                for i in range(_HASHES)))), F.lit(0)))


def build_filter(keys: DataFrame, count: int, level: int = 0, most_words: int = 1 << 22) -> BloomFilter:
    """A filter of the ``key`` column that is seldom wrong about other keys.

    Only its words reach the driver: some bits per listed key, ``most_words`` at most.
    Beyond that, the filter is wrong more often."""
    words = [0] * min(most_words, max(1, math.ceil(count * _BITS_PER_KEY / 64)))
    place, bits = _place_and_bits(F.col("key"), len(words), level)
    for row in keys.select(place.alias("place"), bits.alias("bits")).groupBy("place").agg(F.bit_or("bits").alias("bits")).collect():
        words[row["place"]] = row["bits"]
    return BloomFilter(words, level)


class Cascade:
    """Exact membership in a list, for every key in ``universe``."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        inside = materialize(listed.select("key").distinct(), "url-listed")
        count, outside = inside.count(), universe
        self.filters: list[BloomFilter] = []
        while count:
            level = len(self.filters)
            self.filters.append(build_filter(inside, count, level))
            passed = outside.filter(self.filters[-1].has(F.col("key")))
            if level == 0:
                passed = passed.join(inside, "key", "left_anti")
            passed = materialize(passed, f"url-passed{level}")
            inside, outside, count = passed, inside, passed.count()

    def has(self, key: Column) -> Column:
        answer = F.lit(False)
        for level in reversed(self.filters):
            answer = level.has(key) & ~answer
        return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, _URL, group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def _keys(lengths: list[int]) -> Column:
    """All rules that could fit: each domain the host belongs to, with each beginning of the
    path that is as long as some rule's."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths))
    return F.flatten(F.transform(domains, lambda d: F.transform(F.array_compact(starts), lambda s: F.concat(d, s))))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A rule
    fits its host and all subdomains, for paths that start with its own.  The
    longest rule that fits decides, the one of the longer host where two are
    equally long, and ``block`` where a rule is on both lists.  Without one,
    ``rule`` is null and ``verdict`` is ``otherwise``; so it is for a null URL and
    one without ``://``.  Columns of these names are replaced.  Repeated rows are
    each judged; an empty table gives no rows.
    """
    listed = materialize(rules.filter("host is not null").select(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("key"),
        F.length(F.coalesce("path", F.lit(""))).alias("length"), "verdict"), "url-rules")
    lengths = [r[0] for r in listed.select("length").distinct().sort("length").collect()]
    host, path = url_parts(F.col(url_col))
    rows = pages.withColumns({"_host": host, "_path": path}).drop("host", "path", "rule", "verdict").withColumnsRenamed(
        {"_host": "host", "_path": "path"})
    universe = materialize(rows.select(F.explode(_keys(lengths)).alias("key")).distinct(), "url-universe")
    lists = {v: Cascade(listed.filter(F.col("verdict") == v), universe) for v in (BLOCK, ALLOW)}

    def fitting(key: Column) -> Column:
        verdict = F.when(lists[BLOCK].has(key), F.lit(BLOCK)).when(lists[ALLOW].has(key), F.lit(ALLOW))
        domain = F.length(F.substring_index(key, "/", 1))
        return F.struct(F.length(key).alias("length"), domain.alias("domain"), key.alias("rule"),
                        verdict.alias("verdict"))
    fits = F.filter(F.transform(_keys(lengths), fitting), lambda k: k["verdict"].isNotNull())
    return (rows.withColumn("_best", F.array_max(fits))
            .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(otherwise))})
            .drop("_best"))
