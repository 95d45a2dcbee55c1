"""Find words by patterns such as ``merc*`` or ``*fool*``.

A word that matches a pattern holds all runs of up to three characters that the pattern spells
out, its ends included. Each pattern looks up the run that fewest words hold, and only those
words are compared with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 3
_START, _END = "\x02", "\x03"


def _runs(text: Column, size: Column | int) -> Column:
    """The runs of ``size`` characters in ``text``; none if it is shorter."""
    last = F.char_length(text) - size + 1
    places = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.substr(text, at, F.lit(size) if isinstance(size, int) else size))


def _marked(text: str) -> Column:
    return F.concat(F.lit(_START), F.col(text), F.lit(_END))


def matching_terms(patterns: DataFrame, terms: DataFrame) -> DataFrame:
    """``pattern, term`` for every distinct ``pattern`` and the ``terms`` it matches as a whole.

    ``*`` stands for any characters or none, all others for themselves.
    """
    asked = patterns.select("pattern").distinct()
    pieces = asked.select("pattern", F.explode(F.split(_marked("pattern"), r"\*")).alias("piece")).where("piece != ''")
    spelled = pieces.select("pattern", F.explode(_runs(F.col("piece"), F.least(F.char_length("piece"), F.lit(RUN)))).alias("run"))
    wanted = spelled.select("run").distinct()
    held = terms.select("term", F.explode(F.array_distinct(F.flatten(F.array(*(_runs(_marked("term"), n) for n in range(1, RUN + 1)))))).alias("run"))
    held = held.join(wanted, "run", "left_semi")
    words = held.groupBy("run").agg(F.count("*").alias("words"))
    rarest = (
        spelled.join(words, "run", "left")
        .groupBy("pattern").agg(F.min(F.struct(F.coalesce("words", F.lit(0)).alias("words"), "run")).alias("rarest"))
        .select("pattern", "rarest.run")
    )
    escaped = F.regexp_replace("pattern", r"([\\%_])", r"\\$1")
    return rarest.join(held, "run").where(F.like("term", F.replace(escaped, F.lit("*"), F.lit("%")))).select("pattern", "term")


def wildcard_documents(patterns: DataFrame, postings: DataFrame, terms: DataFrame, doc: str = "doc_name") -> DataFrame:
    """``pattern, doc, terms, occurrences`` of every document with a matching word."""
    found = postings.select("term", doc, "tf").join(matching_terms(patterns, terms), "term")
    return found.groupBy("pattern", doc).agg(F.count("*").alias("terms"), F.sum("tf").cast("bigint").alias("occurrences"))
