"""URL filters: host and path rules, and exact blocklist membership by a cascade of Bloom filters.

A Bloom filter finds every listed key, and some others by mistake. When all keys that will
ever be asked about are known, the mistakes can be listed too: a second filter encodes
them, a third the listed keys that the second holds by mistake, and so on until a level makes
none (Larisch et al., "CRLite", 2017). The levels together answer exactly for every known key.
They are a few bits per listed key and become part of an ordinary column expression, so judging
a corpus needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import settled

BITS_PER_KEY = 10
HASHES = 5
MAX_FILTER_BITS = 1 << 29


class UrlRule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Words in a host name that mark advertising, gambling, adult and spam sites.
BLOCKED_WORDS = (
    "ads", "adult", "bet", "bets", "betting", "casino", "gambling", "malware", "phishing", "pills", "poker",
    "porn", "sex", "slots", "spam", "torrent", "track", "tracker", "viagra", "warez", "xxx",
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``name, verdict`` of the longest rule that fits, else null; the longer host wins a tie."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def has_word(host: Column, listed: Sequence[str] = BLOCKED_WORDS) -> Column:
    """Whether a word of the host name, between dots and hyphens, is in ``listed``."""
    return F.arrays_overlap(F.split(host, r"[.-]"), F.array(*map(F.lit, listed)))


class BloomLevel(NamedTuple):
    """A Bloom filter as 64-bit words."""

    seed: int
    words: list[int]

    def holds(self, key: Column) -> Column:
        # One literal text, folded into an array when the query is planned.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        test = lambda at: F.getbit(F.get(words, F.floor(at / 64).cast("int")), F.pmod(at, F.lit(64)).cast("int")) == 1
        return reduce(and_, map(test, _places(key, self.seed, 64 * len(self.words))))


def _places(key: Column, seed: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * HASHES + i)), F.lit(bits)) for i in range(HASHES)]


def _bloom_level(keys: DataFrame, seed: int, count: int) -> BloomLevel:
    bits = 64 * -(-count * BITS_PER_KEY // 64)
    if bits > MAX_FILTER_BITS:
        raise ValueError(f"{count} keys need a filter of {bits} bits; at most {MAX_FILTER_BITS} are sent to every task")
    at = F.col("at")
    found = (
        keys.select(F.explode(F.array(*_places(F.col("key"), seed, bits))).alias("at"))
        .groupBy(F.floor(at / 64).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(at, F.lit(64)).cast("int"))).alias("bits"))
    )
    words = [0] * (bits // 64)
    for row in found.collect():
        words[row["word"]] = row["bits"]
    return BloomLevel(seed, words)


def bloom_cascade(keys: DataFrame) -> list[BloomLevel]:
    """Filters that tell listed keys from all others among ``keys`` (``key, listed``).

    ``keys`` must hold every key that will be looked up. A key that is listed in one row and
    not in another counts as listed; null keys are ignored. Without listed keys there is
    no level. The filters are bounded by ``MAX_FILTER_BITS``, enough for 50 million listed keys.
    """
    known = settled(keys.where("key is not null").groupBy("key").agg(F.max("listed").alias("listed")))
    levels: list[BloomLevel] = []
    # Odd levels encode listed keys, even ones unlisted keys; each only those the last one mistook.
    encoded, mistaken = known.where("listed"), known.where("not listed")
    while count := encoded.count():
        levels.append(_bloom_level(encoded, len(levels), count))
        encoded, mistaken = mistaken.where(levels[-1].holds(F.col("key"))), encoded
    return levels


def in_cascade(key: Column, levels: Sequence[BloomLevel]) -> Column:
    """Whether a key is listed; exact for all keys the cascade was made from."""
    answer = F.lit(len(levels) % 2 == 1)
    for place in range(len(levels), 0, -1):
        answer = F.when(levels[place - 1].holds(key), answer).otherwise(place % 2 == 0)
    return answer


def judged_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, blocked_words: Sequence[str] = BLOCKED_WORDS) -> DataFrame:
    """``page_id, host, path, rule, verdict, listed`` for every row of ``pages``.

    The longest fitting rule decides; where none fits, a page is blocked if its host is on the
    blocklist, which holds the corpus's hosts with a blocked word in their name. A null URL
    or one without ``://`` has an empty host and path and is allowed. Repeated rows stay.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = parts.select(F.col("host").alias("key")).distinct()
    levels = bloom_cascade(hosts.withColumn("listed", has_word(F.col("key"), blocked_words)))
    return (
        parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("listed", in_cascade(F.col("host"), levels))
        .select("page_id", "host", "path", F.col("_rule.name").alias("rule"),
                F.coalesce("_rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")
    )
