"""Find the saved queries that a new document answers: search turned round.

Each saved query is filed under one of its words, the one that fewest of the new documents
hold. A document looks up its own words there and meets only queries it could match, and
queries with a word that no new document has are never looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import tokens
from quire.operators.queries import phrase_key


def answered_queries(docs: DataFrame, clauses: DataFrame, doc: str, key: str = "query_id") -> DataFrame:
    """``doc, key`` for every document (``doc, text``) that holds all included phrases of a query and no excluded one.

    A query without included clauses, or with an included clause without terms, is answered by
    none. An excluded clause without terms excludes nothing.
    """
    words = docs.select(doc, F.explode(F.array_distinct(tokens("text"))).alias("term"))
    held = words.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    rarest = (
        clauses.where(~F.col("negated")).select(key, F.explode("terms").alias("term")).distinct()
        .join(held, "term", "left")
        .groupBy(key).agg(F.min(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "term")).alias("rarest"))
        .where("rarest.df > 0").select(key, "rarest.term")
    )
    # Terms hold no white space, so a phrase occurs where its words stand between single spaces.
    padded = lambda text: F.concat(F.lit(" "), text, F.lit(" "))
    phrase, filled = padded(phrase_key()), F.size("terms") > 0
    phrases = clauses.groupBy(key).agg(
        F.collect_set(F.when(~F.col("negated"), phrase)).alias("included"),
        F.collect_set(F.when(F.col("negated") & filled, phrase)).alias("excluded"),
        F.bool_and(F.col("negated") | filled).alias("complete"),
    ).where("complete")
    spelled = docs.select(doc, padded(F.array_join(tokens("text"), " ")).alias("spelled"))
    holds = lambda p: F.contains(F.col("spelled"), p)
    return (
        words.join(rarest, "term").select(doc, key)
        .join(phrases, key)
        .join(spelled, doc)
        .where(F.forall("included", holds) & ~F.exists("excluded", holds))
        .select(doc, key)
    )
