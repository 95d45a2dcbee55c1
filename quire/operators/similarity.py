"""Document-level relations: exact duplicates and pseudo-relevance feedback."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import natural_key, tokens
from quire.operators.ranking import rank_results


def duplicate_documents(docs: DataFrame, doc: str = "doc_name") -> DataFrame:
    """Documents whose token sequences are identical, each tied to its group's first
    document in natural order: ``doc, representative, group_size`` (groups of 2+).

    Groups are keyed by a SHA-256 digest of the token sequence (tokens joined by a
    space, which no token contains) together with the token count, so the shuffle
    moves fixed-size keys rather than texts, and a large group of copies is one
    aggregation key handled by partial aggregation.
    """
    t = docs.select(F.col(doc), tokens("text").alias("t")).where(F.size("t") > 0)
    keyed = t.select(doc, F.sha2(F.array_join("t", " "), 256).alias("digest"), F.size("t").alias("n"))
    groups = keyed.groupBy("digest", "n").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct(natural_key(doc).alias("k"), F.col(doc).alias("d"))).alias("first"),
    ).where(F.col("group_size") > 1)
    return keyed.join(groups, ["digest", "n"]).select(
        doc, F.col("first.d").alias("representative"), F.col("group_size").cast("bigint")
    )


def feedback_rerank(
    results: DataFrame,
    qvec: DataFrame,
    weights: DataFrame,
    key: Sequence[str],
    doc: str,
    doc_order: Sequence[Column],
    top: int = 5,
    beta: float = 0.75,
) -> DataFrame:
    """Rerank each query's matches after one round of pseudo-relevance feedback (Rocchio).

    q' = normalized query vector + beta * mean of the normalized vectors of the
    query's top documents (rank <= ``top``), over all their terms. The match set is
    unchanged; the new score is q' . d / |q'|.
    """
    key = list(key)
    fb_docs = results.where(F.col("rank") <= top).select(*key, doc)
    n_fb = fb_docs.groupBy(*key).agg(F.count(F.lit(1)).alias("_nfb"))
    dw = weights.select("term", doc, F.col("normalized").alias("dn"))
    feedback = (
        fb_docs.join(dw, doc)
        .groupBy(*key, "term")
        .agg(F.sum("dn").alias("_sum"))
        .join(n_fb, key)
        .select(*key, "term", (F.lit(beta) * F.col("_sum") / F.col("_nfb")).alias("_fb"))
    )
    q = qvec.select(*key, "term", F.col("normalized").alias("_q"))
    expanded = q.join(feedback, [*key, "term"], "full").select(
        *key, "term", (F.coalesce("_q", F.lit(0.0)) + F.coalesce("_fb", F.lit(0.0))).alias("qw")
    )
    length = expanded.groupBy(*key).agg(F.sqrt(F.sum(F.col("qw") * F.col("qw"))).alias("_len"))
    matched = results.select(*key, doc)
    # Few terms are in the query or its top documents; the others of a match would only be multiplied by its queries.
    wanted = dw.join(expanded.select("term").distinct(), "term", "left_semi")
    dot = (
        matched.join(wanted, doc)
        .join(expanded, [*key, "term"])
        .groupBy(*key, doc)
        .agg(F.sum(F.col("qw") * F.col("dn")).alias("_dot"))
    )
    scores = (
        matched.join(dot, [*key, doc], "left")
        .join(length, key)
        .select(
            *key,
            doc,
            F.when(F.col("_len") > 0, F.coalesce("_dot", F.lit(0.0)) / F.col("_len")).otherwise(0.0).alias("score"),
        )
    )
    return rank_results(scores, key, doc_order).select(*key, doc, "score", "rank")


