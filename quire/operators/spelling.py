"""Suggest known words for misspelt ones, without comparing every pair.

A known word is cut into one segment more than the edits allowed. However the edits fall, one
segment stays intact, and it is moved by at most that many places. So the segments of all
known words are indexed by the word's length, and a misspelt word looks up its own pieces at
the places where such a segment could stand. Only words that share a segment are compared.
Words shorter than the number of segments have empty ones, which every word of like length
has: such words are all within reach of each other anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.ranking import top_k


def _segments(word_length: Column, max_edits: int) -> Column:
    """array<struct<number, start, size>> of the segments of a word, ``start`` counted from 0."""
    parts = max_edits + 1
    start = lambda i: F.floor(word_length * i / parts).cast("int")
    return F.array(*(F.struct(F.lit(i).alias("number"), start(i).alias("start"), (start(i + 1) - start(i)).alias("size")) for i in range(parts)))


def _key(length: str, word: str, start: Column) -> Column:
    """A hash of a segment's text with the length of the known word and the segment's number, so that long words make short rows."""
    return F.xxhash64(length, "s.number", F.substr(F.col(word), start + 1, F.col("s.size")))


def suggestions(unknown: DataFrame, known: DataFrame, ranks: int = 3, max_edits: int = 2) -> DataFrame:
    """``term, rank, suggestion, distance, df`` for every ``term`` of ``unknown`` with a known word near it.

    ``known`` has ``term, df``. The distance counts inserted, deleted and replaced characters
    (code points). The nearest words come first, then the more frequent, then by code point.
    """
    size = F.char_length("term")
    indexed = known.select(F.col("term").alias("suggestion"), "df", size.alias("length")).select(
        "suggestion", "df", "length", F.explode(_segments(F.col("length"), max_edits)).alias("s")
    ).select(_key("length", "suggestion", F.col("s.start")).alias("key"), "suggestion", "df")
    lengths = F.sequence(F.greatest(size - max_edits, F.lit(1)), size + max_edits)
    looked_up = (
        unknown.select("term", F.explode(lengths).alias("length"))
        .select("term", "length", F.explode(_segments(F.col("length"), max_edits)).alias("s"))
        .select("term", "length", "s", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("moved"))
        .withColumn("start", F.col("s.start") + F.col("moved"))
        .where((F.col("start") >= 0) & (F.col("start") + F.col("s.size") <= size))
        .select("term", _key("length", "term", F.col("start")).alias("key"))
        .distinct()
    )
    near = (
        looked_up.join(indexed, "key")
        .withColumn("distance", F.levenshtein("term", "suggestion", max_edits))
        .where("distance >= 0")
        .select("term", "suggestion", "distance", "df")
        .distinct()
    )
    best = top_k(near, ["term"], ["distance", F.col("df").desc(), "suggestion"], ranks)
    return best.select("term", F.col("rank").cast("int"), "suggestion", "distance", "df")
