"""``SearchIndex``: postings plus the corpus-wide statistics search needs, as lazy DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import TOKEN_PATTERN
from quire.operators import indexing, matching, ranking, weighting
from quire.operators.batch_search import Answers
from quire.operators.queries import parse_clauses
from quire.session import settled
from quire.sources import tables

# Keys that share one query string and get its results in one task.
ASKERS_PER_BLOCK = 500


class SearchIndex:
    """A positional index over one corpus.

    ``postings`` has ``term, <doc>, positions, tf``; ``doc`` names the document
    column (``doc_name`` for files, ``doc_id`` for id-keyed tables). Everything else
    -- N, term statistics, weights, lengths, the catalog -- derives from it lazily,
    always over the whole corpus.
    """

    def __init__(self, postings: DataFrame, doc: str = "doc_name", n: DataFrame | None = None):
        self.postings = postings
        self.doc = doc
        self.doc_type = dict(postings.dtypes)[doc]
        self.kept = False
        if n is not None:
            self.__dict__["n"] = n

    @classmethod
    def from_corpus(cls, docs: DataFrame, doc: str = "doc_name") -> SearchIndex:
        """Index a corpus DataFrame with columns ``doc`` (unique) and ``text``.

        N is counted on the corpus itself -- documents holding a non-whitespace
        character -- which needs no distinct over the postings.
        """
        named = docs.where(F.col("text").rlike(TOKEN_PATTERN)).select(doc)
        idx = cls(indexing.build_postings(docs, doc), doc, named.agg(F.count(F.lit(1)).alias("n")))
        idx.__dict__["documents"] = named
        return idx

    def _once(self, statistics: DataFrame) -> DataFrame:
        return settled(statistics) if self.kept else statistics

    # --- corpus-wide statistics -------------------------------------------------
    @cached_property
    def n(self) -> DataFrame:
        return weighting.corpus_size(self.postings, self.doc)

    @cached_property
    def term_stats(self) -> DataFrame:
        return self._once(weighting.term_stats(self.postings, self.doc, self.n))

    @cached_property
    def weights(self) -> DataFrame:
        return weighting.term_weights(self.postings, self.term_stats, self.doc)

    @cached_property
    def norms(self) -> DataFrame:
        return self._once(weighting.doc_norms_from_postings(self.postings, self.term_stats, self.doc))

    @cached_property
    def documents(self) -> DataFrame:
        return indexing.indexed_documents(self.postings, self.doc)

    def catalog(self) -> DataFrame:
        return indexing.doc_catalog(self.documents, self.doc)

    def doc_order(self) -> list[Column]:
        return weighting.order_columns(self.doc, self.doc_type)

    def weights_of_terms(self, terms: DataFrame) -> DataFrame:
        """Weights (``term, doc, tf, log_tf, idf, tf_idf, norm, normalized``) of the listed terms only.

        Document lengths still cover every term of the document.
        """
        p = matching.postings_of_terms(self.postings, terms)
        w = (
            p.select("term", self.doc, "tf")
            .join(self.term_stats.select("term", "idf"), "term")
            .withColumn("log_tf", 1.0 + F.log10(F.col("tf").cast("double")))
            .withColumn("tf_idf", F.col("log_tf") * F.col("idf"))
            .join(self.norms, self.doc)
        )
        return w.withColumn(
            "normalized", F.when(F.col("norm") > 0, F.col("tf_idf") / F.col("norm")).otherwise(0.0)
        )

    def weights_of_documents(self, documents: DataFrame) -> DataFrame:
        """``term, doc, normalized`` of every term of the listed documents."""
        p = self.postings.select("term", self.doc, "tf").join(documents.select(self.doc).distinct(), self.doc, "left_semi")
        tf_idf = (1.0 + F.log10(F.col("tf").cast("double"))) * F.col("idf")
        return p.join(self.term_stats.select("term", "idf"), "term").join(self.norms, self.doc).select(
            "term", self.doc, F.when(F.col("norm") > 0, tf_idf / F.col("norm")).otherwise(0.0).alias("normalized")
        )

    def of_terms(self, terms: DataFrame) -> SearchIndex:
        """This index with the postings of the listed terms alone, kept for the many joins of a search.

        N, idf and document lengths stay those of the whole corpus.
        """
        listed = terms.select("term").distinct()
        part = SearchIndex(matching.postings_of_terms(self.postings, listed).persist(), self.doc, self.n)
        part.__dict__["term_stats"] = settled(self.term_stats.join(listed, "term", "left_semi"))
        part.__dict__["norms"] = self.norms
        return part

    # --- matching ---------------------------------------------------------------
    def clause_matches(self, clauses: DataFrame, key: Sequence[str]) -> DataFrame:
        phrases = matching.distinct_phrases(clauses)
        docs = matching.phrase_documents(phrases, self.postings, self.doc, self.term_stats)
        return matching.clause_matches(clauses, docs, key, self.doc)

    def matches(self, clauses: DataFrame, key: Sequence[str]) -> DataFrame:
        """``key..., doc``: documents with every included phrase and no excluded one."""
        return matching.final_matches(clauses, self.clause_matches(clauses, key), key, self.doc)

    def query_vector(self, clauses: DataFrame, key: Sequence[str]) -> DataFrame:
        key = list(key)
        occurrences = clauses.where(~F.col("negated")).select(*key, F.explode("terms").alias("term"))
        return ranking.query_vector(occurrences, self.term_stats, key)

    def products(
        self, clauses: DataFrame, key: Sequence[str], matches: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Per (query, term, matched document): query and document weights and their
        product; also returns the query vector."""
        key = list(key)
        asked = self.of_terms(clauses.select(F.explode("terms").alias("term")))
        matches = asked.matches(clauses, key) if matches is None else matches
        qvec = asked.query_vector(clauses, key)
        dw = asked.weights_of_terms(qvec.select("term"))
        return ranking.term_products(matches, qvec, dw, key, self.doc), qvec

    def search(self, clauses: DataFrame, key: Sequence[str]) -> DataFrame:
        """Ranked matches: ``key..., doc, score, rank`` -- every match, zero scores included."""
        key = list(key)
        products, _ = self.products(clauses, key)
        scores = ranking.cosine_scores(products, key, self.doc)
        return ranking.rank_results(scores, key, self.doc_order()).select(*key, self.doc, "score", "rank")

    def search_strings(self, queries: DataFrame, key: Sequence[str] = ("query_id",), query: str = "query") -> DataFrame:
        """Answer a table of query strings.

        Each distinct string is parsed, matched and ranked once; the results are then
        joined back to every key that asked it, so a string repeated across a log
        costs one search.
        """
        key = list(key)
        asked = queries.where(F.col(query).isNotNull()).select(*key, query)
        distinct = asked.select(query).distinct()
        clauses = parse_clauses(distinct, [query], query)
        return self._to_askers(asked, self.search(clauses, [query]), key, query)

    def _to_askers(self, asked: DataFrame, results: DataFrame, key: list[str], query: str) -> DataFrame:
        """Give every key the results of its query string.

        A string asked very often has its keys dealt over several blocks, each joined with a
        copy of the results, so that its many rows are made by many tasks.
        """
        blocks = asked.groupBy(query).agg(F.ceil(F.count(F.lit(1)) / ASKERS_PER_BLOCK).alias("_blocks"))
        keys = asked.join(blocks, query).withColumn("_block", F.pmod(F.xxhash64(*key), F.col("_blocks")))
        copies = results.join(blocks, query).withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
        return keys.drop("_blocks").join(copies, [query, "_block"]).select(*key, self.doc, "score", "rank")

    def _scores(self, clauses: DataFrame, key: list[str]) -> DataFrame:
        products, _ = self.products(clauses, key)
        return ranking.cosine_scores(products, key, self.doc)

    def search_top_k(self, clauses: DataFrame, key: Sequence[str], k: int) -> DataFrame:
        """The k best matches of every query: ``key..., doc, score, rank``."""
        order = [ranking.score_order(), *self.doc_order()]
        return ranking.top_k(self._scores(clauses, list(key)), key, order, k)

    def answers(self, clauses: DataFrame, key: str, k: int = 0) -> Answers:
        """Numbers of matches and the k best of very many queries, made without a row for every match."""
        return Answers(self, clauses, key, k)

    def search_strings_top_k(
        self, queries: DataFrame, k: int, key: Sequence[str] = ("query_id",), query: str = "query"
    ) -> DataFrame:
        """The k best matches of every query: the same ranks as a full ranking, but only
        the best leave the tasks that find them."""
        key = list(key)
        asked = queries.where(F.col(query).isNotNull()).select(*key, query)
        clauses = parse_clauses(asked.select(query).distinct(), [query], query)
        return self._to_askers(asked, self.answers(clauses, query, k).best(), key, query)

    def search_one(self, query: str) -> DataFrame:
        """Rank the corpus for one query string: ``doc, score, rank``.

        The query's terms (bounded by its length) are read back to the driver and
        pushed into the postings scan as a literal filter, so a stored index sorted
        by term reads only the row groups of those terms.
        """
        spark = self.postings.sparkSession
        q = spark.createDataFrame([(0, query)], "query_id bigint, query string")
        clauses = parse_clauses(q, ["query_id"]).persist()
        terms = sorted({t for r in clauses.select("terms").collect() for t in r.terms})
        narrowed = SearchIndex(self.postings_for(terms), self.doc)
        narrowed.__dict__["term_stats"] = self.term_stats
        narrowed.__dict__["norms"] = self.norms
        return narrowed.search(clauses, ["query_id"]).select(self.doc, "score", "rank")

    def postings_for(self, terms: list[str]) -> DataFrame:
        """Postings of a short literal list of terms, as a filter the Parquet scan can use."""
        return self.postings.where(F.col("term").isin(terms))

    def explain(self, clauses: DataFrame, key: Sequence[str]) -> DataFrame:
        """The product table: per query term and matched document the query-side weights,
        the document's normalized weight and their product; plus one total row per
        document (term null) whose product is the score."""
        key = list(key)
        products, qvec = self.products(clauses, key)
        q = qvec.select(
            *key,
            "term",
            F.col("tf").alias("q_tf"),
            F.col("log_tf").alias("q_log_tf"),
            F.col("idf").alias("q_idf"),
            F.col("tf_idf").alias("q_tf_idf"),
            F.col("normalized").alias("q_normalized"),
        )
        rows = products.select(*key, "term", self.doc, "d_normalized", "product").join(q, [*key, "term"])
        cells = ["q_tf", "q_log_tf", "q_idf", "q_tf_idf", "q_normalized", "d_normalized"]
        # A document has as many rows as the query has terms, so its total joins them without a second search.
        each = rows.groupBy(*key, self.doc).agg(
            F.collect_list(F.struct("term", *cells, "product")).alias("rows"), F.sum("product").alias("score")
        )
        kinds = dict(rows.dtypes)
        total = F.struct(*[F.lit(None).cast(kinds[c]).alias(c) for c in ["term", *cells]], F.col("score").alias("product"))
        return each.select(*key, self.doc, F.inline(F.concat("rows", F.array(total)))).select(
            *key, "term", self.doc, *cells, "product"
        )

    def persist(self) -> SearchIndex:
        """Keep the postings (memory, spilling to disk) for plans that read them several times.

        Term statistics and document lengths are then computed once, when they are first asked for.
        """
        self.postings, self.kept = self.postings.persist(), True
        return self

    # --- storage ----------------------------------------------------------------
    def save(self, path: str) -> None:
        """Publish postings (each file sorted by term, so a term lookup skips unrelated
        row groups), term statistics and document lengths, all at once."""
        parts = {
            "postings": self.postings.sortWithinPartitions("term", self.doc),
            "term_stats": self.term_stats,
            "norms": self.norms,
        }
        tables.publish_parts(parts, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str, doc: str = "doc_name") -> SearchIndex:
        """The index last saved at ``path``; later searches read nothing else."""
        idx = cls(tables.read_current(spark, path, part="postings"), doc)
        idx.__dict__["term_stats"] = tables.read_current(spark, path, part="term_stats")
        idx.__dict__["norms"] = tables.read_current(spark, path, part="norms")
        return idx
