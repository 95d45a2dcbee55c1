"""Corpus statistics for very large corpora, computed in one pass with small state.

* Vocabulary and corpus size use HyperLogLog++ (``approx_count_distinct``): each
  task keeps a fixed-size sketch, so no distinct values are shuffled.
* Document frequency per term counts each document's distinct terms, found inside
  the document's own row; the per-term counts are partial-aggregated before the
  shuffle, so memory per task is bounded by the terms it sees and spills beyond.
  The counts are exact, which is within any error bound.
* The most frequent terms come from partial-aggregated occurrence counts and a
  distributed top-k (each task keeps k rows), also exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import TOKEN_PATTERN, tokens
from quire.operators.ranking import top_k

# Relative standard deviation of the HyperLogLog++ sketches: 0.5% keeps the
# estimates within 2% with very high probability.
HLL_RSD = 0.005


def approx_vocabulary_size(docs: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    """One row: ``terms_estimate, documents_estimate`` (distinct terms; documents with tokens)."""
    terms = docs.select(F.explode(tokens("text")).alias("term")).agg(
        F.approx_count_distinct("term", rsd).alias("terms_estimate")
    )
    n = docs.where(F.col("text").rlike(TOKEN_PATTERN)).agg(
        F.approx_count_distinct(docs.columns[0], rsd).alias("documents_estimate")
    )
    return terms.crossJoin(n).select(F.col("terms_estimate").cast("bigint"), F.col("documents_estimate").cast("bigint"))


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``term, df``: each document contributes its distinct terms once."""
    distinct_terms = docs.select(F.explode(F.array_distinct(tokens("text"))).alias("term"))
    return distinct_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def approx_document_frequency(docs: DataFrame) -> DataFrame:
    """``term, df_estimate, idf_estimate`` for every term, with the exact N."""
    n = docs.where(F.col("text").rlike(TOKEN_PATTERN)).agg(F.count(F.lit(1)).alias("n"))
    return document_frequencies(docs).crossJoin(F.broadcast(n)).select(
        "term",
        F.col("df").cast("bigint").alias("df_estimate"),
        F.log10(F.col("n") / F.col("df")).alias("idf_estimate"),
    )


def approx_top_terms(docs: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent terms by occurrences: ``rank, term, cf_estimate``."""
    cf = docs.select(F.explode(tokens("text")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("cf_estimate")
    )
    order = [F.col("cf_estimate").desc(), F.col("term")]
    best = cf.orderBy(*order).limit(k)
    return top_k(best, [], order, k).select(F.col("rank").cast("int"), "term", F.col("cf_estimate").cast("bigint"))
