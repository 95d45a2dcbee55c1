"""Relevance judgments and ranking quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.ranking import top_k


def consensus_judgments(judgments: DataFrame) -> DataFrame:
    """One grade per (query, document): the mean over judges of each judge's latest grade.

    Redelivered rows count once; skipped (null) grades are ignored; a judge's latest
    grade is the one with the greatest judged_at, then the greater judgment_id.
    """
    graded = judgments.where(F.col("grade").isNotNull()).dropDuplicates(["judgment_id"])
    latest = graded.groupBy("query_id", "doc_name", "judge_id").agg(
        F.max(F.struct("judged_at", "judgment_id", "grade")).alias("v")
    )
    g = F.col("v.grade")
    return latest.groupBy("query_id", "doc_name").agg(
        F.avg(g).alias("grade"),
        F.count(F.lit(1)).alias("judges"),
        (F.max(g) - F.min(g)).cast("int").alias("spread"),
    )


def ranking_evaluation(results: DataFrame, consensus: DataFrame, k: int = 10) -> DataFrame:
    """Precision and nDCG at k per judged query; unjudged documents count as grade 0."""
    doc = "doc_name"
    judged = consensus.groupBy("query_id").agg(F.count(F.lit(1)).alias("judged"))
    matches = results.groupBy("query_id").agg(F.count(F.lit(1)).alias("matches"))
    top = results.where(F.col("rank") <= k).join(consensus.select("query_id", doc, "grade"), ["query_id", doc], "left")
    gain = F.coalesce("grade", F.lit(0.0)) / F.log2(F.col("rank") + 1.0)
    dcg = top.groupBy("query_id").agg(
        F.sum(gain).alias("dcg"), F.count(F.when(F.col("grade") >= 2, 1)).alias("relevant")
    )
    ideal_rows = top_k(consensus, ["query_id"], [F.col("grade").desc(), F.col(doc)], k, "r")
    ideal = ideal_rows.groupBy("query_id").agg(F.sum(F.col("grade") / F.log2(F.col("r") + 1.0)).alias("ideal"))
    return (
        judged.join(matches, "query_id", "left")
        .join(dcg, "query_id", "left")
        .join(ideal, "query_id", "left")
        .select(
            "query_id",
            F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
            F.col("judged").cast("bigint"),
            (F.coalesce("relevant", F.lit(0)) / F.lit(float(k))).alias("precision_10"),
            F.when(F.col("ideal") > 0, F.coalesce("dcg", F.lit(0.0)) / F.col("ideal")).otherwise(0.0).alias("ndcg_10"),
        )
    )


def judged_pool_coverage(results: DataFrame, consensus: DataFrame, k: int = 10) -> DataFrame:
    """Per query with matches: how many of its top k are judged, and which are not."""
    doc = "doc_name"
    top = results.where(F.col("rank") <= k).join(
        consensus.select("query_id", doc, F.lit(True).alias("_judged")), ["query_id", doc], "left"
    )
    return top.groupBy("query_id").agg(
        F.count(F.lit(1)).cast("int").alias("top"),
        F.count("_judged").cast("int").alias("judged_top"),
        F.transform(
            F.sort_array(F.collect_list(F.when(F.col("_judged").isNull(), F.struct("rank", F.col(doc))))),
            lambda x: x[doc],
        ).alias("unjudged_names"),
    )
