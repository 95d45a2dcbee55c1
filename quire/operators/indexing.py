"""Tokenizing and positional postings.

The postings of a document are built inside its own row with array functions:
its (term, position) pairs are sorted, cut into runs of equal terms, and each run
becomes one posting. A document is never split across rows, so building postings
needs no shuffle at all -- the work is a narrow map over the corpus, and no term,
however frequent, concentrates on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import doc_label, natural_key, tokens

POSTING_FIELDS = ["term", "positions", "tf"]


def tokenize(docs: DataFrame, doc: str = "doc_name") -> DataFrame:
    """One row per token occurrence: ``doc, pos int (1-based), term``.

    Positions run on across lines; blank documents give no rows.
    """
    return docs.select(F.col(doc), F.posexplode(tokens("text")).alias("p", "term")).select(
        doc, (F.col("p") + 1).cast("int").alias("pos"), "term"
    )


def with_document_postings(docs: DataFrame, doc: str = "doc_name", out: str = "postings") -> DataFrame:
    """Add ``out``: array<struct<term, positions array<int>, tf int>> of each document, terms ascending.

    Each intermediate array is its own projection, so it is computed once per
    document rather than once per reference inside the lambdas.
    """
    pairs = docs.select(
        F.col(doc),
        F.sort_array(
            F.transform(tokens("text"), lambda t, i: F.struct(t.alias("term"), (i + 1).cast("int").alias("pos")))
        ).alias("_pairs"),
    )
    n = F.size("_pairs")
    # 1-based indexes where a new term starts in the sorted pairs.
    with_starts = pairs.select(
        doc,
        "_pairs",
        F.when(
            n > 0,
            F.filter(
                F.sequence(F.lit(1), n),
                lambda i: (i == 1)
                | (F.element_at("_pairs", i)["term"] != F.element_at("_pairs", i - 1)["term"]),
            ),
        ).alias("_starts"),
    )

    def run(start, k):
        end = F.coalesce(F.get(F.col("_starts"), k + 1), F.size("_pairs") + 1)
        positions = F.transform(F.slice("_pairs", start, end - start), lambda x: x["pos"])
        return F.struct(
            F.element_at("_pairs", start)["term"].alias("term"),
            positions.alias("positions"),
        )

    runs = with_starts.select(doc, F.transform("_starts", run).alias("_runs"))
    return runs.select(
        doc,
        F.transform("_runs", lambda r: F.struct(r["term"].alias("term"), r["positions"].alias("positions"),
                                                F.size(r["positions"]).cast("int").alias("tf"))).alias(out),
    )


def build_postings(docs: DataFrame, doc: str = "doc_name") -> DataFrame:
    """Positional postings: one row per (term, doc) that occurs.

    ``term, doc, positions array<int> (ascending, distinct), tf int``.
    """
    # inline_outer: a plain inline makes the optimizer infer a size filter on the
    # array and push it below the projections, which would build every array twice.
    return (
        with_document_postings(docs, doc)
        .select(F.col(doc), F.inline_outer("postings"))
        .where(F.col("term").isNotNull())
        .select("term", doc, "positions", "tf")
    )


def inverted_index(postings: DataFrame, doc: str = "doc_name") -> DataFrame:
    """One row per term: ``postings array<struct<doc, positions>>`` in document order.

    Document order is plain code-point order of names ('10.txt' before '7.txt'), or
    numeric order for numeric ids. Rows of very frequent terms are as wide as their
    document frequency, so search reads the flat postings instead.
    """
    entry = F.struct(F.col(doc), F.col("positions"))
    return postings.groupBy("term").agg(F.sort_array(F.collect_list(entry)).alias("postings"))


def indexed_documents(postings: DataFrame, doc: str = "doc_name") -> DataFrame:
    """Distinct documents with at least one token; their count is the corpus size N."""
    return postings.select(doc).distinct()


def doc_catalog(indexed: DataFrame, doc: str = "doc_name") -> DataFrame:
    """Indexed documents with display label and 1-based rank in natural order.

    ``indexed`` holds one row per indexed document (see :func:`indexed_documents`).
    """
    from quire.operators.ranking import global_row_number

    keyed = indexed.select(F.col(doc), doc_label(doc).alias("label"))
    ranked = global_row_number(keyed, [natural_key(doc), F.col(doc)], "sort_rank")
    return ranked.select(doc, "label", F.col("sort_rank").cast("bigint"))


def compare_postings(stored: DataFrame, current: DataFrame, doc: str = "doc_name") -> DataFrame:
    """Per document with postings on either side: its terms on both, how many agree, and its state.

    ``state`` is ``missing`` without stored terms, ``left_over`` without current ones, ``fresh``
    when both have the same terms at the same positions, else ``outdated``.
    """
    side = lambda postings, name: postings.select(doc, "term", F.col("positions").alias(name))
    terms = side(stored, "was").join(side(current, "now"), [doc, "term"], "full")
    return terms.groupBy(doc).agg(
        F.count("was").alias("stored_terms"),
        F.count("now").alias("folder_terms"),
        F.count_if(F.col("was") == F.col("now")).alias("same_terms"),
        F.count_if(F.col("was") != F.col("now")).alias("moved_terms"),
    ).withColumn(
        "state",
        F.when(F.col("stored_terms") == 0, "missing")
        .when(F.col("folder_terms") == 0, "left_over")
        .when((F.col("same_terms") == F.col("stored_terms")) & (F.col("same_terms") == F.col("folder_terms")), "fresh")
        .otherwise("outdated"),
    )
