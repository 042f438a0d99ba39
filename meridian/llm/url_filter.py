"""URL filters: path rules per domain, and exact host lists without a join.

A host list is stored as a cascade of Bloom filters. The first level encodes
the listed hosts; the second the corpus's hosts that pass the first although
they aren't listed; the third the listed hosts that pass the second, and so
on until a level has no false positives. As the levels are built over every
host of the corpus, the cascade answers exactly for each of them, and a page
is judged by looking up a few bits instead of joining it with the list.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.storage import stored

# Bits per key and hash functions of each level: one false positive in about
# ten keys at the first level and in three at the others.
BITS_PER_KEY = 5
HASHES = 3
# Each level travels to every task as one array; a list that would need more
# than this many 64-bit words (128 MB, about 200 million hosts) is refused.
MAX_WORDS = 1 << 24


# Words of host names that mark advertising, gambling, adult and spam sites.
SPAM_TERMS = (
    "ads", "adult", "bet", "bets", "betting", "casino", "escort", "lottery", "pills", "poker", "porn",
    "sex", "spam", "viagra", "warez", "xxx",
)


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The longest fitting rule as (name, verdict), else null."""
    fits = lambda r: (F.concat(F.lit("."), host).endswith(f".{r.host}")) & path.startswith(r.path)
    ordered = sorted(rules, key=lambda r: -len(r.name))
    return F.coalesce(
        *(F.when(fits(r), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))) for r in ordered)
    )


def _bits(key: Column, level: int, n_words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(64 * n_words)) for i in range(HASHES)]


def _level(keys: DataFrame, level: int, n_words: int) -> DataFrame:
    """One row with the level's words. Bits are combined per task before the
    shuffle; the result is as large as the filter, whatever the keys."""
    places = keys.select(F.explode(F.array(*_bits(F.col("key"), level, n_words))).alias("bit"))
    words = places.select(
        F.expr("bit div 64").alias("at"), F.expr("shiftleft(1L, cast(bit % 64 as int))").alias("word")
    )
    every = keys.sparkSession.range(n_words).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("word"))
    combined = words.unionByName(every).groupBy("at").agg(F.bit_or("word").alias("word"))
    return combined.agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words")).select(
        F.col("words.word").alias("words")
    )


def _passes(key: Column, level: int, words: DataFrame, n_words: int) -> Column:
    filled = words.scalar()
    hits = [
        F.getbit(F.get(filled, F.shiftright(bit, 6).cast("int")), F.pmod(bit, F.lit(64)).cast("int")) == 1
        for bit in _bits(key, level, n_words)
    ]
    return reduce(Column.__and__, hits)


@dataclass(frozen=True)
class Cascade:
    """Levels of (words, number of words), listed keys first."""

    levels: tuple[tuple[DataFrame, int], ...]

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the first level that lacks
        it decides; passing all of them means what the last one encodes."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(_passes(key, level, *self.levels[level]), answer).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(answer, F.lit(False))


def build_cascade(universe: DataFrame) -> Cascade:
    """A cascade over ``universe``: distinct ``key`` with ``listed`` true or false."""
    levels: list[tuple[DataFrame, int]] = []
    inside, outside = universe.filter("listed").select("key"), universe.filter("NOT listed").select("key")
    n_inside = inside.count()
    while n_inside:
        n_words = n_inside * BITS_PER_KEY // 64 + 1
        if n_words > MAX_WORDS:
            raise ValueError(f"{n_inside} keys need more than {MAX_WORDS} words in one filter")
        level = len(levels)
        words = stored(_level(inside, level, n_words), "url-filter-level")
        levels.append((words, n_words))
        inside, outside = stored(outside.filter(_passes(F.col("key"), level, words, n_words)), "url-filter-passed"), inside
        n_inside = inside.count()
    return Cascade(tuple(levels))


def spam_hosts(pages: DataFrame, terms: Sequence[str] = SPAM_TERMS) -> DataFrame:
    """Every host of ``pages`` once as ``key``; ``listed`` if one of the words of
    its name is among ``terms``."""
    words = F.split("key", "[^a-z0-9]+")
    return (
        pages.select(host_of(F.col("url")).alias("key")).distinct()
        .withColumn("listed", F.arrays_overlap(words, F.array(*(F.lit(t) for t in terms))))
    )


def judge_urls(pages: DataFrame, hosts: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """page_id, host, path, rule, ``listed`` and verdict for each row of ``pages``
    (page_id, url).

    The longest fitting rule decides; where none fits, a page is blocked if
    ``hosts`` (key, listed; every host of the corpus once) lists its host. Null
    URLs and URLs without a scheme have an empty host and path, which is a key
    like any other. Repeated rows are judged alike, other columns ignored."""
    cascade = build_cascade(stored(hosts, "url-filter-hosts"))
    found = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return found.withColumns(
        {"_rule": matching_rule(F.col("host"), F.col("path"), rules), "listed": cascade.contains(F.col("host"))}
    ).select(
        "page_id", "host", "path", F.col("_rule.name").alias("rule"), "listed",
        F.coalesce("_rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
    )
