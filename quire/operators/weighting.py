"""Corpus statistics and TF-IDF weights, kept sparse: a (term, doc) pair without a
posting has weight 0 and no row.

N, df and document lengths always come from the whole corpus; restricting to query
terms happens only afterwards.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("tf", "log_tf", "tf_idf", "normalized")


def corpus_size(postings: DataFrame, doc: str = "doc_name") -> DataFrame:
    """One row, ``n``: documents with at least one token."""
    return postings.agg(F.countDistinct(doc).alias("n"))


def term_stats(postings: DataFrame, doc: str = "doc_name", n: DataFrame | None = None) -> DataFrame:
    """``term, df, cf, idf`` with idf = log10(N / df), unsmoothed (0 for a term in every document).

    df and cf are partial-aggregated per task before the shuffle, so a term found in
    every document costs one row per task, not one per posting. N is a one-row
    table, so attaching it is a broadcast of one row.
    """
    n = corpus_size(postings, doc) if n is None else n
    counts = postings.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum(F.col("tf").cast("bigint")).alias("cf")
    )
    return counts.crossJoin(F.broadcast(n)).select(
        "term", "df", "cf", F.log10(F.col("n") / F.col("df")).alias("idf")
    )


def term_weights(postings: DataFrame, stats: DataFrame, doc: str = "doc_name") -> DataFrame:
    """Every posting with ``tf, log_tf, idf, tf_idf, norm, normalized``.

    Postings meet their term's idf in a join on term (skewed terms are split by
    adaptive execution); the document length is then a window over the document's
    own postings, which bounds every group by one document's vocabulary.
    """
    w = (
        postings.select("term", doc, "tf")
        .join(stats.select("term", "idf"), "term")
        .withColumn("log_tf", 1.0 + F.log10(F.col("tf").cast("double")))
        .withColumn("tf_idf", F.col("log_tf") * F.col("idf"))
    )
    by_doc = Window.partitionBy(doc)
    return w.withColumn("norm", F.sqrt(F.sum(F.col("tf_idf") * F.col("tf_idf")).over(by_doc))).withColumn(
        "normalized", F.when(F.col("norm") > 0, F.col("tf_idf") / F.col("norm")).otherwise(0.0)
    ).select("term", doc, "tf", "log_tf", "idf", "tf_idf", "norm", "normalized")


def doc_norms(weights: DataFrame, doc: str = "doc_name") -> DataFrame:
    """Euclidean length of each indexed document's tf-idf vector over all its terms."""
    return weights.groupBy(doc).agg(F.first("norm").alias("norm"))


def doc_norms_from_postings(postings: DataFrame, stats: DataFrame, doc: str = "doc_name") -> DataFrame:
    """Document lengths by aggregation (partial sums per task), without the per-posting window."""
    w = postings.select("term", doc, "tf").join(stats.select("term", "idf"), "term")
    tf_idf = (1.0 + F.log10(F.col("tf").cast("double"))) * F.col("idf")
    return w.groupBy(doc).agg(F.sqrt(F.sum(tf_idf * tf_idf)).alias("norm"))


def term_doc_matrix(
    weights: DataFrame,
    vocabulary: DataFrame,
    catalog: DataFrame,
    chosen: DataFrame,
    measure: str = "tf",
    doc: str = "doc_name",
) -> DataFrame:
    """Zero-filled term-by-document view of one measure for a chosen list of documents.

    ``chosen``: one column ``doc`` naming the documents wanted (names that are not
    indexed are ignored); the kept ones, in natural order, give ``labels`` and the
    order of ``cells``. Every term of ``vocabulary`` gets a row, even when all its
    cells are 0. The column list is the caller's, so it stays small however large
    the corpus; each row is built by one aggregation over that term's chosen cells.
    """
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    cols = catalog.join(chosen.select(doc).distinct(), doc, "left_semi").select(doc, "label", "sort_rank")
    ordered = cols.agg(F.sort_array(F.collect_list(F.struct("sort_rank", "label", F.col(doc).alias("d")))).alias("c"))
    slots = ordered.select(F.posexplode("c").alias("slot", "s")).select("slot", F.col("s.d").alias(doc))
    labels = ordered.select(F.transform("c", lambda x: x["label"]).alias("labels"))
    cells = (
        weights.join(F.broadcast(slots), doc)
        .groupBy("term")
        .agg(F.map_from_entries(F.collect_list(F.struct("slot", F.col(measure).cast("double")))).alias("m"))
    )
    width = ordered.select(F.size("c").alias("width"))
    return (
        vocabulary.select("term")
        .join(cells, "term", "left")
        .crossJoin(F.broadcast(width.crossJoin(labels)))
        .select(
            "term",
            "labels",
            F.transform(
                F.when(F.col("width") > 0, F.sequence(F.lit(0), F.col("width") - 1)).otherwise(F.array().cast("array<int>")),
                lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0.0)),
            ).alias("cells"),
        )
    )


def doc_stats(docs: DataFrame, postings: DataFrame, norms: DataFrame, doc: str = "doc_name") -> DataFrame:
    """Per document: ``tokens, distinct_terms, max_tf, norm`` (norm null without tokens)."""
    per_doc = postings.groupBy(doc).agg(
        F.sum(F.col("tf").cast("bigint")).alias("tokens"),
        F.count(F.lit(1)).alias("distinct_terms"),
        F.max("tf").alias("max_tf"),
    )
    return (
        docs.select(doc)
        .join(per_doc, doc, "left")
        .join(norms, doc, "left")
        .select(
            doc,
            F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
            F.coalesce("distinct_terms", F.lit(0)).cast("bigint").alias("distinct_terms"),
            F.coalesce("max_tf", F.lit(0)).cast("int").alias("max_tf"),
            F.col("norm").cast("double").alias("norm"),
        )
    )


def top_terms_by_df(stats: DataFrame, n: DataFrame, k: int = 100) -> DataFrame:
    """The k terms in the most documents (ties by cf, then term), with share = df / N."""
    from quire.operators.ranking import top_k

    best = stats.orderBy(F.col("df").desc(), F.col("cf").desc(), F.col("term")).limit(k)
    ranked = top_k(best, [], [F.col("df").desc(), F.col("cf").desc(), F.col("term")], k)
    return ranked.crossJoin(F.broadcast(n)).select(
        F.col("rank").cast("int"), "term", "df", "cf", "idf", (F.col("df") / F.col("n")).alias("share")
    )


def order_columns(doc: str, doc_type: str) -> list[Column]:
    """Tie-break order for documents: natural order for names, numeric order for ids."""
    from quire.functions.text import natural_key

    if doc_type == "string":
        return [natural_key(doc), F.col(doc)]
    return [F.col(doc)]
