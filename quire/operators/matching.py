"""Term, phrase and boolean matching over positional postings.

Matching works on distinct phrases: the clauses of many queries (or of one query
log) usually share phrases, and each distinct phrase is matched once. A phrase's
terms meet the postings in a join on term; only postings of query terms take part.
The phrase test itself runs inside one (phrase, document) group holding at most
one position array per phrase word: the arrays, each shifted back by its word's
offset, must share a start position. Groups are bounded by a document's size, so a
term found everywhere does not make any group large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.queries import phrase_key


def distinct_phrases(clauses: DataFrame) -> DataFrame:
    """``phrase_key, terms`` for every distinct non-empty phrase among the clauses."""
    return clauses.where(F.size("terms") > 0).select(phrase_key().alias("phrase_key"), "terms").distinct()


def _phrase_words(phrases: DataFrame) -> DataFrame:
    return phrases.select(
        "phrase_key", F.size("terms").alias("k"), F.posexplode("terms").alias("offset", "term")
    )


def postings_of_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of the terms listed in ``terms`` (one column ``term``)."""
    return postings.join(terms.select("term").distinct(), "term", "left_semi")


def phrase_documents(
    phrases: DataFrame, postings: DataFrame, doc: str = "doc_name", term_stats: DataFrame | None = None
) -> DataFrame:
    """``phrase_key, doc`` where the phrase's words occur adjacent and in order.

    One-word phrases are a plain lookup of the word's postings. Longer phrases start
    from their rarest word (smallest document frequency): only documents holding
    it are candidates, and the other words' positions are fetched for those
    candidates alone, so a phrase pairing a rare word with a word found everywhere
    touches the rare word's documents, not the common word's. A repeated word needs
    its own position: each occurrence has its own offset.
    """
    words = _phrase_words(phrases)
    single = words.where(F.col("k") == 1).select("phrase_key", "term")
    single_docs = postings.select("term", doc).join(single, "term").select("phrase_key", doc)

    multi = words.where(F.col("k") > 1)
    if term_stats is None:
        term_stats = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    rated = multi.join(term_stats.select("term", "df"), "term", "left").withColumn(
        "df", F.coalesce("df", F.lit(0))
    )
    anchor = rated.groupBy("phrase_key").agg(
        F.min(F.struct("df", "offset", "term")).alias("a"), F.first("k").alias("k")
    ).select("phrase_key", "k", F.col("a.offset").alias("a_offset"), F.col("a.term").alias("term"))
    # Phase 1, narrow rows: documents of the rarest word that also hold every other word.
    candidates = postings.select("term", doc).join(anchor, "term").select("phrase_key", doc, "k")
    others = rated.join(anchor.select("phrase_key", "a_offset"), "phrase_key").where(
        F.col("offset") != F.col("a_offset")
    ).select("phrase_key", "offset", "term")
    present = postings.select("term", doc)
    complete = (
        candidates.join(others, "phrase_key")
        .join(present, ["term", doc], "left_semi")
        .groupBy("phrase_key", doc, "k")
        .agg(F.count(F.lit(1)).alias("found"))
        .where(F.col("found") == F.col("k") - 1)
        .select("phrase_key", doc, "k")
    )
    # Phase 2: position arrays of every word, for complete candidates only.
    multi_docs = phrase_starts(complete.select("phrase_key", doc), phrases, postings, doc).select("phrase_key", doc)
    return single_docs.unionByName(multi_docs)


def phrase_starts(pairs: DataFrame, phrases: DataFrame, postings: DataFrame, doc: str = "doc_name") -> DataFrame:
    """``phrase_key, doc, starts array<int>``: where the phrases of ``pairs`` (``phrase_key, doc``) begin.

    Pairs whose document does not hold the phrase have no row.
    """
    found = pairs.join(_phrase_words(phrases), "phrase_key").join(postings.select("term", doc, "positions"), ["term", doc])
    grouped = found.groupBy("phrase_key", doc).agg(
        F.first("k").alias("k"), F.collect_list(F.struct("offset", "positions")).alias("w")
    )
    shifted = grouped.select(
        "phrase_key", doc, "k", F.transform("w", lambda x: F.transform(x["positions"], lambda p: p - x["offset"])).alias("s")
    )
    starts = F.aggregate(F.slice("s", 2, 1 << 30), F.element_at("s", 1), lambda acc, x: F.array_intersect(acc, x))
    complete = shifted.where(F.size("s") == F.col("k")).select("phrase_key", doc, starts.alias("starts"))
    return complete.where(F.size("starts") > 0)


def term_documents(phrases: DataFrame, postings: DataFrame, doc: str = "doc_name") -> DataFrame:
    """``phrase_key, doc`` where the document holds every distinct word of the phrase."""
    distinct_words = F.array_distinct("terms")
    words = phrases.select("phrase_key", F.size(distinct_words).alias("k"), F.explode(distinct_words).alias("term"))
    hits = postings.select("term", doc).join(words, "term")
    return (
        hits.groupBy("phrase_key", doc)
        .agg(F.first("k").alias("k"), F.count(F.lit(1)).alias("found"))
        .where(F.col("found") == F.col("k"))
        .select("phrase_key", doc)
    )


def clause_matches(clauses: DataFrame, phrase_docs: DataFrame, key: Sequence[str], doc: str) -> DataFrame:
    """``key..., clause_id, negated, doc`` for every clause and document it matches."""
    key = list(key)
    c = clauses.where(F.size("terms") > 0).select(*key, "clause_id", "negated", phrase_key().alias("phrase_key"))
    return c.join(phrase_docs, "phrase_key").select(*key, "clause_id", "negated", doc)


def _requirements(clauses: DataFrame, key: list[str]) -> DataFrame:
    """Per query: included clauses needed, and whether one of them has no terms."""
    included = clauses.where(~F.col("negated"))
    return included.groupBy(*key).agg(
        F.count(F.lit(1)).alias("need"), F.min(F.size("terms")).alias("shortest")
    )


def boolean_and(clauses: DataFrame, matched: DataFrame, key: Sequence[str], doc: str) -> DataFrame:
    """``key..., doc`` matching every included clause (before exclusions).

    A query with no included clause, or with an included clause without terms, has
    no rows. Clause rows are unique per (query, clause, document), so a plain count
    of matched included clauses is compared with the number needed.
    """
    key = list(key)
    got = matched.where(~F.col("negated")).groupBy(*key, doc).agg(F.count(F.lit(1)).alias("got"))
    need = _requirements(clauses, key).where(F.col("shortest") > 0)
    return got.join(need, key).where(F.col("got") == F.col("need")).select(*key, doc)


def boolean_not(and_matches: DataFrame, matched: DataFrame, key: Sequence[str], doc: str) -> DataFrame:
    """Drop documents matching any excluded clause of the query."""
    key = list(key)
    excluded = matched.where(F.col("negated")).select(*key, doc)
    return and_matches.join(excluded, [*key, doc], "left_anti")


def final_matches(clauses: DataFrame, matched: DataFrame, key: Sequence[str], doc: str) -> DataFrame:
    """AND and AND NOT in one aggregation: ``key..., doc`` holding every included
    phrase and no excluded one. Same rows as :func:`boolean_not` over :func:`boolean_and`."""
    key = list(key)
    need = _requirements(clauses, key).where(F.col("shortest") > 0).select(*key, "need")
    per_doc = matched.groupBy(*key, doc).agg(
        F.count(F.when(~F.col("negated"), 1)).alias("got"), F.max(F.col("negated").cast("int")).alias("excluded")
    )
    return (
        per_doc.join(need, key)
        .where((F.col("got") == F.col("need")) & (F.col("excluded") == 0))
        .select(*key, doc)
    )
