"""Exact URL rules without joins, by a cascade of Bloom filters.

A Bloom filter of the listed keys also accepts some keys that are not listed. Because every
key of the corpus is known, those mistakes can be found and encoded in a second filter, the
second filter's mistakes among the listed keys in a third, and so on until no mistake is
left. A key's membership is then the level at which it first fails, which is exact for every
key of the corpus. The filters are small literals in the plan, so pages are judged while
they are scanned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.llm.storage import Workspace

#: Host and path of each rule; a rule also covers the subdomains of its host.
BLOCK = ("net/", "example.com/de/")
ALLOW = ("example.net/en/", "org/fr/")
#: Sites that are blocked where no rule says otherwise.
BLOCKED_SITES = tuple(f"{site}.example.{domain}/" for site in (
    "adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for domain in ("com", "net", "org"))
#: Listed keys are encoded in the plan itself, so a longer list belongs in a table.
MAX_LISTED = 1_000_000
_HASHES = 2


def url_host(url: str = "url") -> Column:
    """Lower-case host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str = "url") -> Column:
    """From the host's end up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: str, path: str, lengths: list[int]) -> Column:
    """All keys that could list a URL: each parent domain with each path prefix.

    ``lengths`` are the lengths of the listed paths. Longer keys come first.
    """
    labels = F.split(F.col(host), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array_compact(F.array(*(
        F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))))
    return F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))


@dataclass
class BloomLevel:
    """One filter: a bit string of ``bits`` bits, kept as 32-bit words."""

    seed: int
    bits: int
    words: list[int]

    @staticmethod
    def positions(key: Column, seed: int, bits: int) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(seed * _HASHES + i), key), F.lit(bits))
                for i in range(_HASHES)]

    @classmethod
    def build(cls, keys: DataFrame, seed: int, bits: int) -> BloomLevel:
        at = F.explode(F.array(*cls.positions(F.col("key"), seed, bits)))
        found = (keys.select(at.alias("at"))
                 .groupBy(F.floor(F.col("at") / 32).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 32 as int))")).alias("set"))
                 .collect())
        words = [0] * -(-bits // 32)
        for row in found:
            words[row["word"]] = row["set"]
        return cls(seed, bits, words)

    def accepts(self, key: Column) -> Column:
        table = F.array(*map(F.lit, (self.words)))
        hit = None
        for at in self.positions(key, self.seed, self.bits):
            word = F.get(table, F.floor(at / 32).cast("int"))
            bit = F.getbit(word, (at % 32).cast("int")) == 1
            hit = bit if hit is None else hit & bit
        return hit


@dataclass
class BloomCascade:
    """Exact membership of a list for all keys of the universe that it was built over."""

    levels: list[BloomLevel]

    @classmethod
    def build(cls, listed: list[str], universe: DataFrame, seed: int = 0) -> BloomCascade:
        """``universe`` has a column ``key`` and should be stored: every level reads it.

        The first level has room for few mistakes in the whole universe; later levels
        hold about as many keys as the list, or fewer.
        """
        spark = universe.sparkSession
        if not listed:
            return cls([])
        if len(listed) > MAX_LISTED:
            raise ValueError(f"{len(listed)} listed keys; at most {MAX_LISTED} fit into a plan")
        inside = spark.createDataFrame([(k,) for k in set(listed)], "key string")
        outside = universe.where(~F.col("key").isin(*listed))
        levels: list[BloomLevel] = []
        encoded, others = inside, outside
        count, rest = len(set(listed)), outside.count()
        while True:
            # With two hashes, a filter of b bits accepts about (2 n / b)^2 of other keys.
            wrong = min(0.25, max(count / max(rest, 1), 1e-6))
            bits = max(64, int(2 * count / wrong ** 0.5))
            level = BloomLevel.build(encoded, seed * 100 + len(levels), bits)
            levels.append(level)
            mistakes = others.where(level.accepts(F.col("key")))
            found = mistakes.count()
            if not found:
                return cls(levels)
            encoded, others, count, rest = mistakes, encoded, found, count

    def holds(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for keys of the universe.

        A key that fails an odd level (the first, third, ...) is not listed; one that fails an
        even level is. One that passes all levels belongs to what the last level encodes.
        """
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(self.levels[i].accepts(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, block: tuple[str, ...] = BLOCK, allow: tuple[str, ...] = ALLOW,
               blocked_sites: tuple[str, ...] = BLOCKED_SITES) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for the ``url`` of each row.

    The longest rule that covers the URL decides and is returned as ``rule``. Without a rule,
    URLs of blocked sites are blocked and all others allowed. A URL that is null or has no
    ``://`` has an empty host and path and is allowed. Rules that both allow and block the same
    key block it. Other columns stay; equally named ones are replaced.
    """
    work = Workspace(pages.sparkSession, "urls")
    rules = [*block, *allow, *blocked_sites]
    lengths = sorted({len(r) - r.index("/") for r in rules}, reverse=True)
    pages = pages.withColumn("host", url_host()).withColumn("path", url_path())
    universe = work.keep(pages.select("host", "path").distinct()
                         .select(F.explode(rule_keys("host", "path", lengths)).alias("key"))
                         .distinct(), "keys")
    blocked, allowed, sites = (BloomCascade.build(list(keys), universe, i)
                               for i, keys in enumerate((block, allow, blocked_sites)))
    known = F.filter("_keys", lambda k: blocked.holds(k) | allowed.holds(k))
    by_rule = F.when(blocked.holds(F.col("rule")), "block").otherwise("allow")
    otherwise = F.when(F.exists("_keys", sites.holds), "block").otherwise("allow")
    return (pages.withColumn("_keys", rule_keys("host", "path", lengths))
            .withColumn("rule", F.get(known, F.lit(0)))
            .withColumn("verdict", F.when(F.col("rule").isNotNull(), by_rule).otherwise(otherwise))
            .drop("_keys"))
