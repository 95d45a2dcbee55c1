"""Query vectors, cosine scores, and ranking.

Scores follow the SMART ltc.ltc scheme: w = (1 + log10 tf) * log10(N / df) on both
sides, each vector divided by its Euclidean length, score = dot product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores are compared after rounding to this many decimals, so the order in which
# Spark happens to sum a document's products cannot break a tie between copies.
SCORE_DECIMALS = 9


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def ranked(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based row number within each ``group`` in ``order``.

    Unlike a plain window, no group has to fit in one task: rows are range-partitioned
    on (group, order), so one huge group spans several partitions. Each partition
    numbers its rows locally, and a small table of per-partition counts (at most one
    row per group and partition) turns local numbers into exact ranks.
    With an empty ``group`` this numbers the whole DataFrame.
    """
    group = list(group)
    order_cols = _cols(order)
    # The partition id must be computed once: a range exchange evaluated twice may
    # sample different bounds. The checkpoint (in the shared checkpoint folder)
    # fixes the partitioned rows for both uses and survives executor loss.
    from quire.session import ensure_local_checkpoint_dir

    ensure_local_checkpoint_dir(df.sparkSession)
    keyed = (
        df.repartitionByRange(*[F.col(g) for g in group], *order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *group).orderBy(*order_cols)))
    counts = keyed.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid") if group else Window.orderBy("_pid")
    offsets = counts.select("_pid", *group, (F.sum("_n").over(before) - F.col("_n")).alias("_offset"))
    return (
        local.join(offsets, ["_pid", *group])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_pid", "_local", "_offset")
    )


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """1-based position of each row in a total order, computed without a single-task sort."""
    return ranked(df, [], order, name)


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int, name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group. The filter on the row number lets Spark keep
    only k rows per group and partition before shuffling (WindowGroupLimit)."""
    w = Window.partitionBy(*group).orderBy(*_cols(order)) if group else Window.orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def score_order(score: str = "score") -> Column:
    return F.round(F.col(score), SCORE_DECIMALS).desc()


def query_vector(query_terms: DataFrame, term_stats: DataFrame, key: Sequence[str]) -> DataFrame:
    """Weights of each query's terms.

    ``query_terms`` holds one row per term occurrence of the included clauses
    (``key..., term``). Returns ``key..., term, tf, log_tf, idf, tf_idf, q_norm,
    normalized``; a term unknown to the corpus has idf 0.
    """
    key = list(key)
    counted = query_terms.groupBy(*key, "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    stats = term_stats.select("term", "idf")
    w = (
        counted.join(stats, "term", "left")
        .withColumn("idf", F.coalesce(F.col("idf"), F.lit(0.0)))
        .withColumn("log_tf", 1.0 + F.log10(F.col("tf").cast("double")))
        .withColumn("tf_idf", F.col("log_tf") * F.col("idf"))
    )
    # A query's terms are few (bounded by its length), so a window over the query is cheap.
    q_norm = F.sqrt(F.sum(F.col("tf_idf") * F.col("tf_idf")).over(Window.partitionBy(*key)))
    return (
        w.withColumn("q_norm", q_norm)
        .withColumn("normalized", F.when(F.col("q_norm") > 0, F.col("tf_idf") / F.col("q_norm")).otherwise(0.0))
        .select(*key, "term", "tf", "log_tf", "idf", "tf_idf", "q_norm", "normalized")
    )


def term_products(matches: DataFrame, qvec: DataFrame, weights: DataFrame, key: Sequence[str], doc: str) -> DataFrame:
    """Each query term's contribution to each matched document's score.

    ``matches``: ``key..., doc``; ``qvec``: from :func:`query_vector`; ``weights``:
    ``term, doc, normalized``. Every query term occurs in every match (a match holds
    all included phrases), so the join to document weights loses nothing; the left
    join keeps that true even for callers that pass wider match sets.
    """
    key = list(key)
    dw = weights.select("term", doc, F.col("normalized").alias("d_normalized"))
    q = qvec.select(*key, "term", F.col("normalized").alias("q_normalized"))
    return (
        matches.select(*key, doc)
        .join(q, key)
        .join(dw, ["term", doc], "left")
        .withColumn("d_normalized", F.coalesce("d_normalized", F.lit(0.0)))
        .withColumn("product", F.col("q_normalized") * F.col("d_normalized"))
    )


def cosine_scores(products: DataFrame, key: Sequence[str], doc: str) -> DataFrame:
    """Sum of the term products per (query, document)."""
    return products.groupBy(*key, doc).agg(F.sum("product").alias("score"))


def rank_results(scores: DataFrame, key: Sequence[str], doc_order: Sequence[Column | str]) -> DataFrame:
    """Rank every match: score descending (at 9 decimals), ties in document order."""
    return ranked(scores, key, [score_order(), *doc_order])
