"""URL filter lists as a cascade of Bloom filters, evaluated without joins.

A rule is a host and the beginning of a path, written together
(``example.org/es/``).  It covers the host, its subdomains and every path that
starts with the rule's.  For one URL the keys a rule could have are therefore
few: each domain suffix of the host, followed by each path prefix that is as
long as some rule's path.

The first filter of a cascade holds the listed keys.  Of all keys in the
corpus that are not listed, some pass it by accident; these are known, because
the corpus is finite, and the second filter holds them.  Listed keys that pass
the second by accident go into a third, and so on until none are left.  Within
the corpus the answer is then exact, and the filters take a few bits a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm.common import read_table, stored

#: (host, path prefix, verdict) of the production list.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
BITS_PER_KEY = 12
HASHES = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def rule_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every key under which a rule could cover this host and path."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]),
                        lambda p: p.isNotNull())
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def _bit(key: Column, level: int, i: int, words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(words * 64))


class BloomLevel:
    """One filter: an array of 64-bit words in a table of one row."""

    def __init__(self, keys: DataFrame, count: int, level: int):
        self.level, self.words = level, -(-count * BITS_PER_KEY // 64)
        bit = F.explode(F.array(*[_bit(F.col("key"), level, i, self.words) for i in range(HASHES)]))
        set_words = (keys.select(bit.alias("bit"))
                     .groupBy((F.col("bit") / 64).cast("long").alias("word"))
                     .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")))
        filled = (keys.sparkSession.range(self.words).join(set_words, F.col("id") == F.col("word"), "left")
                  .select("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))
        row = filled.agg(F.array_sort(F.collect_list(F.struct("id", "bits"))).alias("w"))
        self.table = stored(row.select(F.col("w.bits").alias("bits")), "url-filter")

    def passes(self, key: Column, bits: Column) -> Column:
        """Whether ``key`` passes; ``bits`` holds this filter's words."""
        hit = F.lit(True)
        for i in range(HASHES):
            at = _bit(key, self.level, i, self.words)
            word = F.get(bits, F.shiftright(at, 6).cast("int"))
            hit = hit & (word.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))) != 0)
        return hit


class Cascade:
    """Exact membership of listed keys among all keys of a corpus."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        """``listed`` and ``universe``: tables with a column ``key``, without repeats."""
        inside = stored(listed.select("key").distinct(), "url-keys")
        outside = universe.join(F.broadcast(inside) if inside.count() <= 10_000 else inside, "key", "left_anti")
        self.levels: list[BloomLevel] = []
        encoded, other = inside, outside
        while count := encoded.count():
            level = BloomLevel(encoded, count, len(self.levels) + 1)
            self.levels.append(level)
            wrong = other.filter(level.passes(F.col("key"), level.table.scalar()))
            encoded, other = stored(wrong, "url-keys"), encoded

    def with_filters(self, df: DataFrame, prefix: str) -> DataFrame:
        """``df`` with each filter's words as a column, taken by scalar subquery."""
        return df.withColumns({f"{prefix}{x.level}": x.table.scalar() for x in self.levels})

    def contains(self, key: Column, prefix: str) -> Column:
        """Whether ``key`` is listed, in a table made by ``with_filters``."""
        found = F.lit(len(self.levels) % 2 == 1)
        for x in reversed(self.levels):
            found = F.when(x.passes(key, F.col(f"{prefix}{x.level}")), found).otherwise(F.lit(x.level % 2 == 0))
        return found


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge every page's URL by the longest rule that covers it.

    Adds nothing to and drops nothing from the rows: each gives (page_id,
    host, path, rule, verdict).  ``rule`` is null where no rule fits, and the
    verdict is then ``allow``, as the URL is in no block list.  A null URL has
    an empty host and path.  Repeated pages are judged each.
    """
    spark = pages.sparkSession
    lengths = sorted({len(path) for _, path, _ in rules})
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = parts.withColumn("keys", rule_keys(F.col("host"), F.col("path"), lengths))
    if not rules:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    universe = stored(keyed.select(F.explode("keys").alias("key")).distinct(), "url-universe")
    verdicts = {}
    for verdict in ("allow", "block"):
        listed = [(h + p,) for h, p, v in rules if v == verdict]
        verdicts[verdict] = Cascade(spark.createDataFrame(listed, "key string"), universe)
        keyed = verdicts[verdict].with_filters(keyed, f"{verdict}_")
    def fitting(verdict: str) -> Column:
        listed = F.filter("keys", lambda key: verdicts[verdict].contains(key, f"{verdict}_"))
        return F.transform(listed, lambda key: F.struct(
            F.length(key).alias("length"), key.alias("rule"), F.lit(verdict).alias("verdict")))

    fits = F.concat(*map(fitting, verdicts))
    best = F.array_max(fits)
    return (keyed.withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the production URL list for every crawled page."""
    return filter_urls(read_table(spark, data_dir, "pages"))
