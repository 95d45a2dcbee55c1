"""Document fingerprints from prefix polynomial hashes.

The hash of a text is a polynomial in its code points modulo a prime. With the hashes of
all prefixes in an array, the hash of any span takes two look-ups, so any two spans can be
compared without reading them, and a binary search finds how far two texts agree from given
places on.

A fingerprint keeps the prefix array at a few places only. The text itself chooses them, by
the hash of the characters that follow, so a shared passage is cut alike wherever it stands.
Any span between two kept places still has its hash, and two fingerprints tell how much of
their texts is made of the same spans. Short or monotonous texts offer few such places, so
prefixes of regular lengths are kept too, and a binary search finds the longest common one.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 69_621_337)
MARKS = 64
PREFIXES = 16
# Code points that decide whether a text is cut before them.
WINDOW = 12
MAX_LEVEL = 15


class _Powers:
    """Powers of one base modulo PRIME, computed up to the longest text met so far."""

    def __init__(self, base: int):
        self.values = np.array([1, base], np.uint64)

    def upto(self, count: int) -> np.ndarray:
        while len(self.values) < count:
            step = self.values[-1] * self.values[1] % PRIME
            self.values = np.concatenate([self.values, self.values * step % PRIME])
        return self.values[:count]


_POWERS = [_Powers(base) for base in BASES]
_INVERSES = [_Powers(pow(base, -1, PRIME)) for base in BASES]


class PrefixHashes:
    """Prefix hashes of one text; places and lengths count code points."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.length = len(points)
        # Sums of numbers below 2**31 stay exact in 64 bits, so one modulo per look-up is enough.
        self.sums = [
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(points * powers.upto(self.length) % PRIME, dtype=np.uint64)])
            for powers in _POWERS
        ]

    def span(self, start, end):
        """Hash of the code points from ``start`` up to ``end``, whatever stands around them; takes arrays too."""
        first, second = (
            (sums[end] - sums[start]) % PRIME * inverse.upto(self.length + 1)[start] % PRIME
            for sums, inverse in zip(self.sums, _INVERSES)
        )
        return first << np.uint64(31) | second


def longest(agree: Callable[[int], bool], most: int) -> int:
    """The largest n up to ``most`` with ``agree(n)``, where every smaller n agrees too and 0 always does."""
    low, high = 0, most
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if agree(middle) else (low, middle - 1)
    return low


def common_extension(a: PrefixHashes, at_a: int, b: PrefixHashes, at_b: int) -> int:
    """How many code points agree from ``at_a`` in one text and ``at_b`` in the other."""
    same = lambda n: a.span(at_a, at_a + n) == b.span(at_b, at_b + n)
    return longest(same, min(a.length - at_a, b.length - at_b))


_WIDTHS = ("u1", ">u4", ">u4", ">u4")


class Fingerprint(NamedTuple):
    """Prefix hashes of a text at the places where it is cut, its end included.

    A place of level n is one in 2 ** n. Those below ``level`` are left out. ``prefixes`` are
    hashes of the prefixes whose lengths are multiples of a power of two.
    """

    length: int
    whole: int
    level: int
    levels: np.ndarray
    places: np.ndarray
    sums: np.ndarray
    prefixes: np.ndarray

    def __str__(self) -> str:
        """Length, hash and level, then the levels, places, prefix hashes and regular prefixes, all in hexadecimal."""
        lists = zip(_WIDTHS, (self.levels, self.places, self.sums, self.prefixes))
        return f"{self.length:x}:{self.whole:016x}:{self.level:x}:" + ":".join(v.astype(w).tobytes().hex() for w, v in lists)

    @classmethod
    def parse(cls, text: str) -> Fingerprint:
        """The fingerprint that was written as ``text``."""
        length, whole, level, *lists = text.split(":")
        read = (np.frombuffer(bytes.fromhex(v), w).astype(np.int64) for w, v in zip(_WIDTHS, lists))
        return cls(int(length, 16), int(whole, 16), int(level, 16), *read)

    @property
    def step(self) -> int:
        """The distance of the regular prefixes' lengths."""
        return 1 << max(0, (self.length // PREFIXES).bit_length() - 1)

    def common_start(self, other: Fingerprint) -> int:
        """How many code points both texts start with alike, to the distance of two prefixes."""
        step = max(self.step, other.step)
        same = lambda n: self.prefixes[n * step // self.step - 1] == other.prefixes[n * step // other.step - 1]
        return step * longest(same, min(self.length, other.length) // step)

    def spans(self, level: int) -> Counter[int]:
        """The spans between places of at least ``level`` as ``hash << 32 | length``, with how often each occurs."""
        # Levels are kept relative to the fingerprint's own; the end of the text has the highest.
        kept = self.levels >= min(level - self.level, MAX_LEVEL)
        ends, sums = self.places[kept], self.sums[kept].astype(np.uint64)
        starts, before = np.append(0, ends[:-1]), np.append(np.uint64(0), sums[:-1])
        hashes = (sums + np.uint64(PRIME) - before) % PRIME * _INVERSES[0].upto(self.length + 1)[starts] % PRIME
        return Counter((hashes << np.uint64(32) | (ends - starts).astype(np.uint64)).tolist())


def fingerprint(text: str, marks: int = MARKS) -> Fingerprint:
    """The fingerprint of a text with about ``marks`` to ``2 * marks`` places; equal for equal texts.

    A text that repeats itself has at most four times as many.
    """
    hashes = PrefixHashes(text)
    length, first = hashes.length, hashes.sums[0]
    level = max(2, (length // marks).bit_length() - 1)
    at = np.arange(1, max(1, length - WINDOW))
    windows = (first[at + WINDOW] - first[at]) % PRIME * _INVERSES[0].upto(length + 1)[at] % PRIME
    mixed = windows * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    cuts = np.flatnonzero(mixed & np.uint64((1 << level) - 1) == 0)
    # Of places close together only the first stays, or a repeated character could be cut everywhere.
    cuts = cuts[np.diff(at[cuts], prepend=-length - 1) >= 1 << (level - 2)]
    rest = mixed[cuts].astype(np.int64) >> level | 1 << MAX_LEVEL
    levels = np.log2((rest & -rest).astype(np.float64)).astype(np.int64)
    places = np.append(at[cuts], length)
    sums = (first[places] % PRIME).astype(np.int64)
    found = Fingerprint(length, int(hashes.span(0, length)), level, np.append(levels, MAX_LEVEL), places, sums, sums)
    return found._replace(prefixes=(first[found.step :: found.step] % PRIME).astype(np.int64))


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """Share (0 to 1) of the longer text that consists of spans which the other text has too, in any order,
    or the share of the start they have in common, if that is more.

    It is 1 for equal texts, and an empty text is unlike any other. A changed character
    costs the whole span it stands in, about one in a hundred.
    """
    if (a.length, a.whole) == (b.length, b.whole):
        return 1.0
    level = max(a.level, b.level)
    others = b.spans(level)
    shared = sum((span & 0xFFFFFFFF) * min(times, others[span]) for span, times in a.spans(level).items() if span in others)
    return max(shared, a.common_start(b)) / max(a.length, b.length)


def _with_next(docs: DataFrame, buckets: int) -> DataFrame:
    """``bucket, last, doc_id, text`` sorted so that each row's successor in the ring stands below it.

    The ring runs through descending ids and from the last back to the first. Each bucket is
    a range of ids that ends with a copy of the next bucket's first row, marked ``last``, so
    texts are shuffled once and no task needs another's rows.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [i / buckets for i in range(1, buckets)] or [0.5])).first()[0] or []
    above = F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<bigint>"), lambda cut: cut > F.col("doc_id"))
    bucket = F.when(F.col("doc_id").isNull(), F.lit(len(cuts) + 1)).otherwise(F.size(above))
    firsts = dict(docs.groupBy(bucket.alias("bucket")).agg(F.max("doc_id")).collect())
    order = sorted(firsts)
    before = dict(zip(order, order[-1:] + order[:-1]))
    by_bucket = lambda values: F.get(
        F.array(*(F.lit(values.get(b)) for b in range(len(cuts) + 2))).cast("array<bigint>"), F.col("bucket")
    )
    own = F.struct("bucket", F.lit(False).alias("last"))
    copy = F.struct(by_bucket(before).cast("int").alias("bucket"), F.lit(True).alias("last"))
    return (
        docs.select("doc_id", "text", bucket.alias("bucket"))
        .withColumn("place", F.explode(F.when(by_bucket(firsts).eqNullSafe(F.col("doc_id")), F.array(own, copy)).otherwise(F.array(own))))
        .select("place.bucket", "place.last", "doc_id", "text")
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", "last", F.col("doc_id").desc_nulls_last(), "text")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many first code points of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def fingerprints(docs: DataFrame, buckets: int | None = None, marks: int = MARKS) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edited text has its last third replaced by the start of the next document, in
    descending order of the integer ``doc_id``; the first document follows the last. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``
    for every row. A null text counts as empty, null ids come last, and rows that share an id
    are ordered by their text. A single document follows itself. ``buckets`` is the number of
    id ranges, by default that of the session's shuffle partitions.
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for bucket, last, doc_id, text in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                if last and held is None:
                    continue
                text = text.as_py() or ""
                mark = fingerprint(text, marks)
                if held is not None:
                    of, own, own_mark = held
                    changed = edited(own, text)
                    changed_mark = fingerprint(changed, marks)
                    rows.append({
                        "doc_id": of,
                        "n_chars": len(own),
                        "edited_sha256": hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                        "fingerprint": str(own_mark),
                        "edited_fingerprint": str(changed_mark),
                        "near_edited": likeness(own_mark, changed_mark),
                        "near_next": likeness(own_mark, mark),
                    })
                held = None if last else (doc_id, text, mark)
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema({
        "doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
        "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64(),
    })
    return _with_next(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), buckets).mapInArrow(
        compared,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
