"""A learned reranker: a linear model over match features, fitted to consensus grades.

Features of each (query, matched document): the cosine score, the inverse of its
rank, the summed log tf of the query's terms in the document, the summed idf of
the query's terms, and the log of the document's length in tokens. The model is
MLlib's linear regression on the grade of judged matches. Queries are split into
folds by a hash of their id; each fold is ranked by a model fitted on the other
folds, so every query's reported ranking is a held-out one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.matching import postings_of_terms
from quire.operators.ranking import rank_results

FEATURES = ["score", "inv_rank", "query_tf", "query_idf", "log_length"]


def match_features(results: DataFrame, qvec: DataFrame, postings: DataFrame, doc: str = "doc_name") -> DataFrame:
    """``query_id, doc, <FEATURES>`` for every ranked match."""
    q = qvec.select("query_id", "term", F.col("idf").alias("q_idf"))
    log_tf = 1.0 + F.log10(F.col("tf").cast("double"))
    dw = postings_of_terms(postings, q).select("term", doc, log_tf.alias("log_tf"))
    term_feats = (
        results.select("query_id", doc).join(q, "query_id").join(dw, ["term", doc], "left")
        .groupBy("query_id", doc)
        .agg(F.sum(F.coalesce("log_tf", F.lit(0.0))).alias("query_tf"), F.sum("q_idf").alias("query_idf"))
    )
    length = postings.groupBy(doc).agg(F.log1p(F.sum("tf")).alias("log_length"))
    return (
        results.join(term_feats, ["query_id", doc]).join(length, doc)
        .withColumn("inv_rank", 1.0 / F.col("rank"))
        .select("query_id", doc, "rank", *FEATURES)
    )


def cross_fitted_rerank(
    features: DataFrame, grades: DataFrame, doc_order, doc: str = "doc_name", folds: int = 5
) -> DataFrame:
    """``query_id, doc, score, rank, base_rank, fold``: held-out model scores and ranks."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    data = features.withColumn("fold", F.pmod(F.xxhash64("query_id"), F.lit(folds)).cast("int")).join(
        grades.select("query_id", doc, F.col("grade").alias("label")), ["query_id", doc], "left"
    )
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(data).persist()
    parts = []
    for f in range(folds):
        train = assembled.where((F.col("fold") != f) & F.col("label").isNotNull())
        held = assembled.where(F.col("fold") == f)
        if train.isEmpty():
            # Nothing to learn from: equal scores keep the fold in its base order.
            parts.append(held.select("query_id", doc, F.lit(0.0).alias("score"), F.col("rank").alias("base_rank"), "fold"))
            continue
        model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(train)
        parts.append(model.transform(held).select("query_id", doc, F.col("prediction").alias("score"),
                                                  F.col("rank").alias("base_rank"), "fold"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    ranked = rank_results(scored, ["query_id"], [F.col("base_rank"), *doc_order])
    return ranked.select("query_id", doc, "score", "rank", "base_rank", "fold")
