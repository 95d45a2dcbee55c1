"""Substring deduplication by sliding spans of sentences.

Every run of consecutive sentences that reaches ``span_words`` words is hashed, and the
hashes of the whole corpus are compared at once. A span that occurred before, in a document
of smaller id or earlier in the same one, is a repeat, and the sentences it covers are
removed. The first occurrence stays, so no sentence disappears from the corpus altogether.

From every sentence the shortest span that starts there and the shortest that ends there
are taken. Together they cover a shared passage of at least ``span_words`` words up to its
first and last sentence, while shorter coincidences are left alone.

Long sentences are cut into parts, which count as sentences. Of every PART_WORDS neighbouring
words, the one with the least hash starts a part (winnowing, Schleimer 2003), and the start of
a sentence is less than any hash. A cut depends on the words around it alone, so a
passage has the same parts wherever it starts: any shared 50 words hold a common span of 30.

Where a script has no spaces, its characters take the place of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quire.session import settled

SPAN_WORDS = 30
PART_WORDS = 7
LEAST_FILTER_BITS, MOST_FILTER_BITS = 20, 30

_SENTENCE_END = re.compile(r"[.!?]\s+|[。！？]\s*|\n\s*")
# Chinese and Japanese characters say about as much as a word each, letters of Thai, Lao, Burmese and Khmer a fifth.
_LETTERS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
_UNSPACED = f"{_LETTERS}\u3001-\u30ff\u3400-\u9fff\uf900-\ufaff\uff01\uff1f\U00020000-\U0003ffff"
_LETTER, _ANY_UNSPACED = re.compile(f"[{_LETTERS}]"), re.compile(f"[{_UNSPACED}]")
_WORD = re.compile(r"\S+\s*")
_WORD_OR_CHARACTER = re.compile(rf"[{_UNSPACED}]\s*|[^\s{_UNSPACED}]+\s*")
WORD_SIZE = 5
# An odd base has an inverse modulo 2**64, which moves a span's hash to offset 0.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Spans(NamedTuple):
    """Spans of one text: a hash, the first sentence and the one after the last."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Parts(NamedTuple):
    """A text cut into parts: the hashes of its words, and the borders of parts counted in words and in size.

    The size of a word is WORD_SIZE.
    """

    hashes: np.ndarray
    words: np.ndarray
    sizes: np.ndarray


def _of_neighbours(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``choose`` over every PART_WORDS neighbouring values."""
    found, width = values, 1
    while width < PART_WORDS:
        step = min(width, PART_WORDS - width)
        found, width = choose(found[:-step], found[step:]), width + step
    return found


def _least_of_neighbours(values: np.ndarray) -> np.ndarray:
    """Which values are the least of some PART_WORDS neighbours."""
    if len(values) < PART_WORDS:
        return values == 0
    around = np.zeros(len(values) + PART_WORDS - 1, np.uint64)
    around[PART_WORDS - 1 : len(values)] = _of_neighbours(np.minimum, values)
    return values == _of_neighbours(np.maximum, around)


def parts_of(text: str) -> Parts:
    """The sentences of a text, long ones in parts."""
    unspaced = _ANY_UNSPACED.search(text)
    words, starts, at = [], [0], 0
    for end in [m.end() for m in _SENTENCE_END.finditer(text)] + [len(text)]:
        words += _WORD_OR_CHARACTER.findall(text, at, end) if unspaced else text[at:end].split()
        starts.append(len(words))
        at = end
    if unspaced:
        words = [w.rstrip() for w in words]
    n = len(words)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, n)
    order = hashes.copy()
    order[1:] += hashes[:-1] * np.uint64(_BASE)
    order = (order ^ order >> np.uint64(32)) * np.uint64(_BASE) | np.uint64(1)
    order[[s for s in starts if s < n]] = 0
    cuts = np.append(np.flatnonzero(_least_of_neighbours(order)), n)
    if not unspaced:
        return Parts(hashes, cuts, cuts * WORD_SIZE)
    sizes = np.fromiter((1 if _LETTER.match(w) else WORD_SIZE for w in words), np.int64, n)
    return Parts(hashes, cuts, np.concatenate([[0], np.cumsum(sizes)])[cuts])


def pieces(text: str, parts: Parts) -> list[str]:
    """The text of every part with the white space after it; joined, they are the text."""
    found = (_WORD_OR_CHARACTER if _ANY_UNSPACED.search(text) else _WORD).finditer(text)
    starts = [m.start() for m in found]
    borders = [0, *(starts[w] for w in parts.words[1:-1]), len(text)]
    return [text[a:b] for a, b in zip(borders, borders[1:])]


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def spans(parts: Parts, span_words: int) -> Spans:
    """All spans over the parts of a text; white space between words does not matter."""
    total, size = parts.sizes, span_words * WORD_SIZE
    n = len(total) - 1
    at = np.arange(n + 1)
    ends = np.searchsorted(total, total + size)
    starts = np.searchsorted(total, total - size, side="right") - 1
    pairs = np.concatenate([(at * (n + 1) + ends)[ends <= n], (starts * (n + 1) + at)[starts >= 0]])
    starts, ends = np.divmod(np.unique(pairs), n + 1)
    count = len(parts.hashes)
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(parts.hashes * _powers(_BASE, count), dtype=np.uint64)])
    first, last = parts.words[starts], parts.words[ends]
    hashes = (prefix[last] - prefix[first]) * _powers(_INVERSE, count + 1)[first]
    return Spans(hashes.view(np.int64), starts, ends)


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """A bitmap with a bit set for the first bits of every ``hash``, up to 16 bits for each while there is room."""
    size = min(max((16 * hashes.count()).bit_length(), LEAST_FILTER_BITS), MOST_FILTER_BITS)
    words = (
        hashes.select(F.shiftrightunsigned("hash", 64 - size).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits"))
        .toArrow()
    )
    found = np.zeros(1 << size - 6, np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found.view(np.uint64)


def _in_filter(wanted: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes.view(np.uint64) >> np.uint64(65 - (64 * len(wanted)).bit_length())
    return wanted[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1


def _span_rows(docs: DataFrame, span_words: int, wanted: np.ndarray | None = None) -> DataFrame:
    """``hash, doc_id, times`` for every different span of every document with an id.

    With the filter ``wanted``, spans that are surely not in it are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = None if wanted is None else docs.sparkSession.sparkContext.broadcast(wanted)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, times = batch.column(0), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in batch.column(1):
                hashes = spans(parts_of(text.as_py() or ""), span_words).hashes
                if shared is not None:
                    hashes = hashes[_in_filter(shared.value, hashes)]
                hashes, count = np.unique(hashes, return_counts=True)
                found.append(hashes)
                times.append(count)
            owner = np.repeat(np.arange(len(ids)), [len(f) for f in found[1:]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), ids.take(pa.array(owner)), pa.array(np.concatenate(times).astype(np.int32))],
                ["hash", "doc_id", "times"],
            )

    named = docs.where("doc_id is not null").select("doc_id", "text")
    return named.mapInArrow(rows, f"hash bigint, doc_id {id_type}, times int")


def repeated_spans(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """``doc_id, hash, first_id`` of every span that an earlier document has, or the same one more than once."""
    # Settled apart from the spans, so that a span found in very many documents can be split over tasks.
    known = settled(
        _span_rows(docs, span_words)
        .groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.sum("times").alias("times"))
        .where("times > 1").select("hash", "first_id")
    )
    # Most spans occur once; the filter keeps them from being sent to the join.
    return (
        _span_rows(docs, span_words, _filter_of(known)).join(known, "hash")
        .where("doc_id != first_id or times > 1")
        .select("doc_id", "hash", "first_id")
    )


def without_spans(text: str | None, hashes, kept_once, span_words: int) -> tuple[str | None, int]:
    """``text`` without the sentences of the given spans, and how many words went.

    Of the spans in ``kept_once``, the first one in the text stays.
    """
    if not text or hashes is None:
        return text, 0
    parts = parts_of(text)
    own = spans(parts, span_words)
    gone = np.isin(own.hashes, hashes)
    _, first = np.unique(own.hashes, return_index=True)
    gone[first[np.isin(own.hashes[first], kept_once)]] = False
    if not gone.any():
        return text, 0
    covered = np.bincount(own.starts[gone], minlength=len(parts.words)) - np.bincount(own.ends[gone], minlength=len(parts.words))
    gone = np.cumsum(covered)[:-1] > 0
    removed = int(np.diff(parts.sizes)[gone].sum()) // WORD_SIZE
    return "".join(p for p, g in zip(pieces(text, parts), gone) if not g), removed


def drop_repeats(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``, and a struct ``_repeats`` about them.

    ``_repeats`` has ``removed_words`` and ``first_ids``, the documents that keep the removed
    passages. Every row of ``docs`` is returned with its other columns unchanged; a text
    that repeats others throughout becomes empty. Texts that are null, empty or shorter than a
    span stay as they are, and so do rows with a null id, which have no place in the
    order. Rows that repeat an id are one document and are treated alike.
    """

    @F.pandas_udf("text string, removed_words bigint")
    def cleaned(text: pd.Series, hashes: pd.Series, kept_once: pd.Series) -> pd.DataFrame:
        rows = [without_spans(*row, span_words) for row in zip(text, hashes, kept_once)]
        return pd.DataFrame(rows, columns=["text", "removed_words"])

    hits = repeated_spans(docs, span_words).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list("hash").alias("_spans"),
        F.collect_list(F.when(F.col("doc_id") == F.col("first_id"), F.col("hash"))).alias("_kept_once"),
        F.collect_set("first_id").alias("_first_ids"),
    )
    # Declared nondeterministic, the function runs once however many columns and filters use it.
    cleaned = cleaned.asNondeterministic()
    joined = docs.join(hits, F.col("doc_id") == F.col("_id"), "left").withColumn("_clean", cleaned("text", "_spans", "_kept_once"))
    return joined.select(
        *(F.col("_clean.text").alias("text") if c == "text" else F.col(c) for c in docs.columns),
        F.struct(
            F.col("_clean.removed_words").alias("removed_words"),
            F.when(F.col("_clean.removed_words") > 0, F.array_sort("_first_ids"))
            .otherwise(F.array().cast(hits.schema["_first_ids"].dataType)).alias("first_ids"),
        ).alias("_repeats"),
    )
