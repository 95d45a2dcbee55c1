"""Named jobs: each reads the tables of one folder (``<tables_dir>/<name>.parquet``) and
returns a DataFrame. Jobs that keep a table write it under the session's shared
output folder (see :func:`quire.session.output_dir`).

Tables used: ``text_files`` (a collected folder of files), ``documents`` (an
id-keyed document table), ``index_lines`` (stored index text), ``query_set``
(benchmark queries), ``search_log``, ``file_changes`` and ``judgments``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import is_document_name
from quire.operators import changes as ch
from quire.operators import evaluation, excerpts, indexing, known_items, matching, search_logs, spelling, weighting, wildcards
from quire.operators.queries import parse_clauses
from quire.plans.engine import SearchIndex
from quire.session import output_dir, settled
from quire.sources import index_text, tables
from quire.sources.corpus import corpus_from_files, corpus_from_table
from quire.sources.postings_store import PostingsStore


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Set to deal a corpus out over so many tasks before it is indexed, where it is stored in few row groups.
INDEX_PARTITIONS_CONF = "quire.index.partitions"


def dealt(docs: DataFrame, doc: str) -> DataFrame:
    """The corpus over as many partitions as the session asks for, or as it is read."""
    partitions = docs.sparkSession.conf.get(INDEX_PARTITIONS_CONF, None)
    return docs.repartition(int(partitions), doc) if partitions else docs


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the folder's file table (``doc_name, text``)."""
    return dealt(corpus_from_files(table(spark, tables_dir, "text_files")), "doc_name")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id-keyed documents with a text (``doc_id, text``)."""
    docs = corpus_from_table(table(spark, tables_dir, "documents"), "doc_id", "text")
    return dealt(docs.where(F.col("text").isNotNull()), "doc_id")


def file_index(spark: SparkSession, tables_dir: str) -> SearchIndex:
    """Index of the folder's documents, its postings kept for the several reads of a search."""
    return SearchIndex.from_corpus(corpus(spark, tables_dir)).persist()


def settled_index(spark: SparkSession, tables_dir: str) -> SearchIndex:
    """Index of the folder's documents for statistics over all postings: the text is read once, and the postings are kept.

    Every document with a token has one posting that starts at its first position, so N needs no distinct count.
    """
    postings = settled(indexing.build_postings(corpus(spark, tables_dir)))
    return SearchIndex(postings, n=postings.agg(F.count_if(F.get("positions", F.lit(0)) == 1).alias("n")))


def sorted_by_term(postings: DataFrame, doc: str) -> DataFrame:
    """Postings laid out for lookups: each file sorted by term, so Parquet row-group
    statistics let a term filter skip everything else. Sorting within the existing
    partitions needs no shuffle, and a term found everywhere stays spread over all
    files instead of filling one."""
    return postings.sortWithinPartitions("term", doc)


def _out(spark: SparkSession, name: str) -> str:
    return f"{output_dir(spark)}/{name}"


# --- corpus and index -----------------------------------------------------------
def read_corpus(spark, tables_dir):
    """Documents of the folder: ``doc_name, text`` (fails when there is none)."""
    return corpus(spark, tables_dir)


def tokenize(spark, tables_dir):
    """One row per token occurrence: ``doc_name, pos, term``."""
    return indexing.tokenize(corpus(spark, tables_dir))


def build_positional_index(spark, tables_dir):
    """Build the postings and publish them as a whole; returns the published table."""
    postings = indexing.build_postings(corpus(spark, tables_dir))
    path = _out(spark, "positional_index")
    tables.publish(sorted_by_term(postings, "doc_name"), path)
    return tables.read_current(spark, path)


def inverted_index(spark, tables_dir):
    """One row per term with its documents and positions, documents in code-point order."""
    return indexing.inverted_index(indexing.build_postings(corpus(spark, tables_dir)))


def doc_catalog(spark, tables_dir):
    """Indexed documents with display label and natural-order rank; the row count is N."""
    idx = SearchIndex.from_corpus(corpus(spark, tables_dir))
    return idx.catalog()


def export_index_text(spark, tables_dir, single_file: bool = False):
    """Write index text (one line per term, in term order) and the rejected names."""
    postings = indexing.build_postings(corpus(spark, tables_dir)).persist()
    lines = index_text.format_lines(postings)
    base = _out(spark, "index_text")
    tables.publish(index_text.ordered_lines(lines, single_file), f"{base}/lines", fmt="text")
    tables.publish(index_text.rejected_names(postings), f"{base}/rejected_names")
    return lines


def load_index_text(spark, tables_dir):
    """Postings loaded from stored index text, malformed parts skipped, repeated terms merged."""
    return index_text.load_postings(table(spark, tables_dir, "index_lines"))


def index_text_audit(spark, tables_dir):
    """Every stored index line classified, with entry counts, bad entries, order and repeat flags."""
    return index_text.audit_lines(table(spark, tables_dir, "index_lines"))


def compact_index_text(spark, tables_dir, single_file: bool = False):
    """Merge the shards into one clean index text, written in term order as ordered part files."""
    postings = index_text.load_postings(table(spark, tables_dir, "index_lines"))
    lines = index_text.format_lines(postings).persist()
    tables.publish(index_text.ordered_lines(lines, single_file), _out(spark, "compact_index_text"), fmt="text")
    return lines


def index_freshness(spark, tables_dir):
    """Which documents the stored index text describes as they are, outdated, not at all, or without a file."""
    stored = index_text.load_postings(table(spark, tables_dir, "index_lines"))
    return indexing.compare_postings(stored, indexing.build_postings(corpus(spark, tables_dir)))


def corpus_validation(spark, tables_dir):
    """Quarantine report of the folder, also written beside the index."""
    files = table(spark, tables_dir, "text_files")
    from quire.sources.validation import validate_files

    report = validate_files(files)
    tables.publish(report, _out(spark, "quarantine"))
    return report


def index_from_documents_table(spark, tables_dir):
    """Postings of the id-keyed documents table, published as a whole; ids stay bigint."""
    postings = indexing.build_postings(documents(spark, tables_dir), "doc_id")
    path = _out(spark, "documents_index")
    tables.publish(sorted_by_term(postings, "doc_id"), path)
    return tables.read_current(spark, path)


# --- statistics -----------------------------------------------------------------
def term_stats(spark, tables_dir):
    """Per term: df, cf and unsmoothed base-10 idf over the whole corpus."""
    return SearchIndex.from_corpus(corpus(spark, tables_dir)).term_stats


def term_weights(spark, tables_dir):
    """Every posting with tf, log tf, idf, tf-idf and length-normalized weight."""
    return settled_index(spark, tables_dir).weights.drop("norm")


def doc_norms(spark, tables_dir):
    """Euclidean length of each indexed document's tf-idf vector."""
    return settled_index(spark, tables_dir).norms


def term_doc_matrix(spark, tables_dir, measure: str = "tf", documents: DataFrame | None = None):
    """Zero-filled view of ``measure`` for ``documents`` (default: the first ten in natural order)."""
    idx = file_index(spark, tables_dir)
    catalog = idx.catalog()
    chosen = documents if documents is not None else catalog.where(F.col("sort_rank") <= 10).select("doc_name")
    return weighting.term_doc_matrix(idx.weights, idx.term_stats, catalog, chosen, measure)


def collection_stats(spark, tables_dir):
    """One-row summary: files, documents, N, tokens, terms, postings, longest document."""
    files = table(spark, tables_dir, "text_files")
    named = files.agg(F.count("*").alias("files"), F.count_if(is_document_name("doc_name")).alias("documents"))
    idx = settled_index(spark, tables_dir)
    per_doc = idx.postings.groupBy("doc_name").agg(F.sum("tf").alias("n"), F.count("*").alias("postings"))
    sizes = per_doc.agg(
        F.count("*").alias("indexed_documents"), F.sum("n").alias("tokens"), F.sum("postings").alias("postings"),
        F.max("n").alias("longest_document_tokens"),
    )
    terms = idx.postings.agg(F.countDistinct("term").alias("terms"))
    return named.crossJoin(sizes).crossJoin(terms).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ["files", "documents", "indexed_documents", "tokens", "terms", "postings", "longest_document_tokens"]],
        (F.col("documents") - F.col("indexed_documents")).cast("bigint").alias("empty_documents"),
    )


def doc_stats(spark, tables_dir):
    """Per document: tokens, distinct terms, largest tf and vector length."""
    docs = corpus(spark, tables_dir)
    idx = SearchIndex.from_corpus(docs).persist()
    return weighting.doc_stats(docs, idx.postings, idx.norms)


def top_terms_by_df(spark, tables_dir):
    """The 100 terms found in the most documents (stop-word and hot-key candidates)."""
    idx = SearchIndex.from_corpus(corpus(spark, tables_dir))
    return weighting.top_terms_by_df(idx.term_stats, idx.n, 100)


# --- benchmark queries ----------------------------------------------------------
def _benchmark_clauses(spark, tables_dir):
    return parse_clauses(table(spark, tables_dir, "query_set"), ["query_id"])


def parse_queries(spark, tables_dir):
    """Clauses of every logged search (each query_id once): negation, phrase and terms."""
    searches = search_logs.distinct_searches(table(spark, tables_dir, "search_log"))
    return parse_clauses(searches.select("query_id", "query"), ["query_id"])


def term_match(spark, tables_dir):
    """Per benchmark clause, documents holding all its words in any order."""
    idx = file_index(spark, tables_dir)
    clauses = _benchmark_clauses(spark, tables_dir)
    docs = matching.term_documents(matching.distinct_phrases(clauses), idx.postings)
    return matching.clause_matches(clauses, docs, ["query_id"], "doc_name").select("query_id", "clause_id", "doc_name")


def phrase_match(spark, tables_dir):
    """Per benchmark clause, documents holding its words adjacent and in order."""
    idx = file_index(spark, tables_dir)
    clauses = _benchmark_clauses(spark, tables_dir)
    return idx.clause_matches(clauses, ["query_id"]).select("query_id", "clause_id", "doc_name")


def boolean_and(spark, tables_dir):
    """Per benchmark query, documents matching every included phrase."""
    idx = file_index(spark, tables_dir)
    clauses = _benchmark_clauses(spark, tables_dir)
    return matching.boolean_and(clauses, idx.clause_matches(clauses, ["query_id"]), ["query_id"], "doc_name")


def boolean_not(spark, tables_dir):
    """Per benchmark query, its final matches: every included phrase and no excluded one."""
    idx = file_index(spark, tables_dir)
    clauses = _benchmark_clauses(spark, tables_dir)
    cm = idx.clause_matches(clauses, ["query_id"])
    both = matching.boolean_and(clauses, cm, ["query_id"], "doc_name")
    return matching.boolean_not(both, cm, ["query_id"], "doc_name")


def wildcard_search(spark, tables_dir):
    """Documents with words that start with, end in or contain a word of the benchmark queries."""
    idx = file_index(spark, tables_dir)
    words = _benchmark_clauses(spark, tables_dir).where(~F.col("negated")).select(F.explode("terms").alias("t"))
    star = F.lit("*")
    patterns = words.select(F.explode(F.array(F.concat("t", star), F.concat(star, "t"), F.concat(star, "t", star))).alias("pattern"))
    return wildcards.wildcard_documents(patterns, idx.postings, idx.term_stats.select("term"))


def query_vector(spark, tables_dir):
    """Weights of each benchmark query's terms and the query's length."""
    idx = SearchIndex.from_corpus(corpus(spark, tables_dir))
    return idx.query_vector(_benchmark_clauses(spark, tables_dir), ["query_id"])


def term_postings_lookup(spark, tables_dir):
    """Postings and df of every term the benchmark queries use."""
    idx = file_index(spark, tables_dir)
    terms = _benchmark_clauses(spark, tables_dir).select(F.explode("terms").alias("term")).distinct()
    p = matching.postings_of_terms(idx.postings, terms)
    return p.join(idx.term_stats.select("term", "df"), "term").select("term", "doc_name", "positions", "tf", "df")


def most_frequent_query(spark, tables_dir) -> DataFrame:
    """One row, ``query``: the string searched under the most distinct query_ids (ties by string)."""
    searches = search_logs.distinct_searches(table(spark, tables_dir, "search_log"))
    return search_logs.top_queries(searches, 1).select("query")


def search_one(spark, tables_dir, query: str | None = None):
    """Rank the corpus for one query string (default: the log's most frequent query)."""
    idx = file_index(spark, tables_dir)
    if query is not None:
        return idx.search_one(query)
    q = most_frequent_query(spark, tables_dir).withColumn("query_id", F.lit(0).cast("bigint"))
    return idx.search_strings(q).select("doc_name", "score", "rank")


def search_query_set(spark, tables_dir):
    """Every benchmark query ranked against the folder in one job."""
    idx = file_index(spark, tables_dir)
    return idx.search_strings(table(spark, tables_dir, "query_set"))


def stored_index(spark, tables_dir, path: str) -> SearchIndex:
    """The search index kept at ``path``, built from the folder and stored there if there is none yet."""
    if tables.current_build(spark, path) is None:
        store_index(spark, tables_dir, path)
    return SearchIndex.open(spark, path)


def store_index(spark, tables_dir, path: str) -> None:
    """Index the folder and store all that a search needs at ``path``, replacing an earlier index as a whole."""
    idx = file_index(spark, tables_dir)
    idx.save(path)
    idx.postings.unpersist()


def search_stored_index(spark, tables_dir):
    """Store the folder's index, then answer every benchmark query from what was stored."""
    path = _out(spark, "search_index")
    store_index(spark, tables_dir, path)
    return SearchIndex.open(spark, path).search_strings(table(spark, tables_dir, "query_set"))


def search_log_results(spark, tables_dir) -> DataFrame:
    """Ranked matches of every logged search (each query_id once), without publishing."""
    idx = file_index(spark, tables_dir)
    searches = search_logs.distinct_searches(table(spark, tables_dir, "search_log"))
    return idx.search_strings(searches.select("query_id", "query"))


def search_log_batch(spark, tables_dir):
    """Replay the log (each query_id once) and write the ranked matches as a table."""
    path = _out(spark, "search_log_results")
    tables.publish(search_log_results(spark, tables_dir), path)
    return tables.read_current(spark, path)


def search_top_k(spark, tables_dir, k: int = 10):
    """The ten best documents of every logged search, ranked as in the full ranking."""
    idx = file_index(spark, tables_dir)
    searches = search_logs.distinct_searches(table(spark, tables_dir, "search_log"))
    return idx.search_strings_top_k(searches.select("query_id", "query"), k)


def results_page(spark, tables_dir, k: int = 10, passage_tokens: int = 20):
    """The ten best documents of every logged query string, each with the passage that shows the match, as a table."""
    docs = corpus(spark, tables_dir)
    idx = SearchIndex.from_corpus(docs).persist()
    strings = table(spark, tables_dir, "search_log").select("query").where(F.col("query").isNotNull()).distinct()
    clauses = parse_clauses(strings, ["query"])
    best = settled(idx.answers(clauses, "query", k).best())
    starts = settled(excerpts.passage_starts(best, clauses, idx.postings, "query", "doc_name", passage_tokens))
    pages = best.join(starts, ["query", "doc_name"])
    shown = excerpts.passages(starts, docs, "doc_name", passage_tokens)
    path = _out(spark, "results_pages")
    tables.publish(
        pages.join(shown, ["doc_name", "start_pos"])
        .select("query", F.col("rank").cast("int"), "doc_name", "score", F.col("start_pos").cast("int"), "passage"),
        path,
    )
    return tables.read_current(spark, path)


def known_item_search(spark, tables_dir):
    """Where every document ranks in a search for its own three most characteristic terms."""
    return known_items.known_item_ranks(SearchIndex.from_corpus(documents(spark, tables_dir), "doc_id").persist())


def explain_scores(spark, tables_dir):
    """The product table of every benchmark query: per-term contributions and per-document totals."""
    idx = file_index(spark, tables_dir)
    return idx.explain(_benchmark_clauses(spark, tables_dir), ["query_id"])


def search_documents_table(spark, tables_dir):
    """Every benchmark query ranked against the documents table (ties by doc_id)."""
    idx = SearchIndex.from_corpus(documents(spark, tables_dir), "doc_id").persist()
    return idx.search_strings(table(spark, tables_dir, "query_set"))


# --- stored index text ----------------------------------------------------------
def _loaded_index(spark, tables_dir) -> SearchIndex:
    postings = index_text.load_postings(table(spark, tables_dir, "index_lines"))
    return SearchIndex(postings, "doc_name").persist()


def loaded_index_weights(spark, tables_dir):
    """Weights computed from stored index text alone."""
    return _loaded_index(spark, tables_dir).weights.drop("norm")


def search_loaded_index(spark, tables_dir):
    """Every benchmark query answered from stored index text alone."""
    return _loaded_index(spark, tables_dir).search_strings(table(spark, tables_dir, "query_set"))


# --- search log -----------------------------------------------------------------
def _searches(spark, tables_dir):
    return search_logs.distinct_searches(table(spark, tables_dir, "search_log"))


def search_log_audit(spark, tables_dir):
    """One clean row per logged search with redelivery, lateness and syntax flags, published."""
    audit = search_logs.search_log_audit(table(spark, tables_dir, "search_log"))
    path = _out(spark, "search_log_clean")
    tables.publish(audit, path)
    return tables.read_current(spark, path)


def top_queries(spark, tables_dir):
    """The 100 most searched strings with searches and distinct users."""
    return search_logs.top_queries(_searches(spark, tables_dir), 100)


def zero_result_queries(spark, tables_dir):
    """Logged strings that find nothing, how often they were searched and why."""
    return search_logs.zero_result_queries(file_index(spark, tables_dir), _searches(spark, tables_dir))


def query_term_coverage(spark, tables_dir):
    """Searched words with how many searches use them and whether the corpus has them."""
    idx = SearchIndex.from_corpus(corpus(spark, tables_dir))
    return search_logs.query_term_coverage(_searches(spark, tables_dir), idx.term_stats)


def spelling_suggestions(spark, tables_dir):
    """Up to three corpus words for every searched word that the corpus lacks."""
    stats = SearchIndex.from_corpus(corpus(spark, tables_dir)).term_stats
    unknown = search_logs.query_term_coverage(_searches(spark, tables_dir), stats).where(~F.col("known"))
    found = spelling.suggestions(unknown, stats).join(unknown.select("term", "searches"), "term")
    return found.select("term", "rank", "suggestion", "distance", "df", "searches")


def failed_search_rewrites(spark, tables_dir):
    """What users searched for with success, later in the session, after a search that found nothing."""
    return search_logs.failed_search_rewrites(file_index(spark, tables_dir), _searches(spark, tables_dir))


def stored_index_replay(spark, tables_dir):
    """Logged queries whose answers differ, or not, between the stored index text and the folder's own index."""
    stored, folder = _loaded_index(spark, tables_dir), file_index(spark, tables_dir)
    return search_logs.compare_answers(stored, folder, _searches(spark, tables_dir))


# --- change feed ----------------------------------------------------------------
def corpus_snapshot_from_changes(spark, tables_dir):
    """The folder as it stands after the change feed."""
    return ch.corpus_snapshot(table(spark, tables_dir, "text_files"), table(spark, tables_dir, "file_changes"))


def _updated_corpus(spark, tables_dir) -> DataFrame:
    snap = corpus_snapshot_from_changes(spark, tables_dir)
    return corpus_from_files(snap, check_empty=False)


def document_versions(spark, tables_dir):
    """Every file's versions through the change feed, numbered in change order."""
    return ch.document_versions(table(spark, tables_dir, "text_files"), table(spark, tables_dir, "file_changes"))


def change_feed_audit(spark, tables_dir):
    """One row per change with redelivery, lateness, clash and unknown-delete flags; flagged ones published."""
    audit = ch.change_feed_audit(table(spark, tables_dir, "text_files"), table(spark, tables_dir, "file_changes"))
    tables.publish(ch.flagged_changes(audit), _out(spark, "change_quarantine"))
    return audit


def search_updated_corpus(spark, tables_dir):
    """Every benchmark query ranked against the folder as changed by the feed."""
    idx = SearchIndex.from_corpus(_updated_corpus(spark, tables_dir)).persist()
    return idx.search_strings(table(spark, tables_dir, "query_set"))


def term_stats_after_changes(spark, tables_dir):
    """df and idf before and after the change feed, per term."""
    before = SearchIndex.from_corpus(corpus(spark, tables_dir)).term_stats
    after = SearchIndex.from_corpus(_updated_corpus(spark, tables_dir)).term_stats
    b = before.select("term", F.col("df").alias("df_before"), F.col("idf").alias("idf_before"))
    a = after.select("term", F.col("df").alias("df_after"), F.col("idf").alias("idf_after"))
    return b.join(a, "term", "full").select(
        "term",
        F.coalesce("df_before", F.lit(0)).cast("bigint").alias("df_before"),
        F.coalesce("df_after", F.lit(0)).cast("bigint").alias("df_after"),
        "idf_before",
        "idf_after",
    )


def index_upsert_from_changes(spark, tables_dir, store_path: str | None = None):
    """Merge the change feed into the stored postings at ``store_path``; a store that is new starts from the snapshot."""
    store = PostingsStore(spark, store_path or _stream_run(spark, "upserted_index"))
    if not store.exists():
        store.create(table(spark, tables_dir, "text_files"))
    store.merge(table(spark, tables_dir, "file_changes"))
    return store.postings()


# --- judgments ------------------------------------------------------------------
def consensus_judgments(spark, tables_dir):
    """One grade per benchmark query and document from repeated, conflicting judgments."""
    return evaluation.consensus_judgments(table(spark, tables_dir, "judgments"))


def _benchmark_grades(spark, tables_dir):
    qs = table(spark, tables_dir, "query_set").select("query_id")
    return consensus_judgments(spark, tables_dir).join(qs, "query_id", "left_semi")


def ranking_evaluation(spark, tables_dir):
    """Precision and nDCG at 10 of the benchmark rankings against consensus grades."""
    return evaluation.ranking_evaluation(search_query_set(spark, tables_dir), _benchmark_grades(spark, tables_dir))


def judged_pool_coverage(spark, tables_dir):
    """How much of each benchmark query's top ten is judged, and which names are not."""
    terms = _benchmark_clauses(spark, tables_dir).select(F.explode("terms").alias("term"))
    idx = file_index(spark, tables_dir).of_terms(terms)
    results = idx.search_strings_top_k(table(spark, tables_dir, "query_set"), 10)
    return evaluation.judged_pool_coverage(results, _benchmark_grades(spark, tables_dir))


# --- document relations and large-corpus statistics ----------------------------
def duplicate_documents(spark, tables_dir):
    """Documents with identical token sequences, each tied to its group's first document."""
    from quire.operators.similarity import duplicate_documents as duplicates

    return duplicates(corpus(spark, tables_dir))


def collocations(spark, tables_dir):
    """Neighbouring words that stand together more often than chance explains."""
    from quire.operators.collocations import collocations as fixed_phrases

    return fixed_phrases(corpus(spark, tables_dir))


def similar_documents(spark, tables_dir, k: int = 10):
    """The ten most similar other documents of every document, by cosine of their tf-idf vectors."""
    from quire.operators import neighbours

    return neighbours.similar_documents(file_index(spark, tables_dir), k)


def feedback_search(spark, tables_dir):
    """Benchmark matches reranked after one round of pseudo-relevance feedback from the top five."""
    from quire.operators.similarity import feedback_rerank

    idx = file_index(spark, tables_dir)
    qs = table(spark, tables_dir, "query_set")
    clauses = parse_clauses(qs, ["query_id"])
    results = settled(idx.search(clauses, ["query_id"]))
    weights = idx.weights_of_documents(results).persist()
    return feedback_rerank(results, idx.query_vector(clauses, ["query_id"]), weights, ["query_id"], "doc_name",
                           idx.doc_order())


def approx_vocabulary_size(spark, tables_dir):
    """Distinct terms and N estimated with HyperLogLog++ sketches."""
    from quire.operators import sketches

    return sketches.approx_vocabulary_size(corpus(spark, tables_dir))


def approx_document_frequency(spark, tables_dir):
    """Every term's df and idf in one pass with partial aggregation."""
    from quire.operators import sketches

    return sketches.approx_document_frequency(corpus(spark, tables_dir))


def approx_top_terms(spark, tables_dir):
    """The 100 most frequent terms by occurrences in one pass."""
    from quire.operators import sketches

    return sketches.approx_top_terms(corpus(spark, tables_dir))


def doc_clusters(spark, tables_dir, k: int = 20):
    """Documents in k topical clusters by spherical k-means run to a fixed point."""
    from quire.operators.clustering import spherical_kmeans

    idx = file_index(spark, tables_dir)
    return spherical_kmeans(idx.weights, k, "doc_name")


def learned_reranker(spark, tables_dir):
    """Held-out rankings of the benchmark queries by a model fitted to consensus grades."""
    from quire.operators import reranking

    idx = file_index(spark, tables_dir)
    clauses = parse_clauses(table(spark, tables_dir, "query_set"), ["query_id"])
    results = settled(idx.search(clauses, ["query_id"]))
    feats = reranking.match_features(results, idx.query_vector(clauses, ["query_id"]), idx.postings)
    grades = consensus_judgments(spark, tables_dir)
    return reranking.cross_fitted_rerank(feats, grades, idx.doc_order())


# --- streaming ------------------------------------------------------------------
def _stream_run(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (its tables, index and checkpoint).

    Streaming jobs take the folder of an earlier run to go on where that one stopped.
    """
    import uuid

    return f"{_out(spark, name)}/run-{uuid.uuid4().hex}"


def streaming_index_updates(spark, tables_dir, run: str | None = None):
    """Start from the folder snapshot and merge the change feed, read as a stream."""
    from quire.streaming.feeds import table_stream
    from quire.streaming.index_updates import start_index_updates

    run = run or _stream_run(spark, "streaming_index_updates")
    store = PostingsStore(spark, f"{run}/store")
    if not store.exists():
        store.create(table(spark, tables_dir, "text_files"))
    start_index_updates(table_stream(spark, tables_dir, "file_changes"), store, f"{run}/checkpoint").awaitTermination()
    return store.postings()


def streaming_search_alerts(spark, tables_dir, run: str | None = None):
    """Every newly written document that answers a saved query, from the change feed read as a stream."""
    from quire.streaming.alerts import start_alerts
    from quire.streaming.feeds import BatchTable, table_stream

    run = run or _stream_run(spark, "streaming_search_alerts")
    alerts = BatchTable(spark, f"{run}/alerts")
    start_alerts(table_stream(spark, tables_dir, "file_changes"), _benchmark_clauses(spark, tables_dir), alerts,
                 f"{run}/checkpoint").awaitTermination()
    if not alerts.exists():
        return spark.createDataFrame([], "change_id bigint, query_id bigint, doc_name string, changed_at timestamp")
    return alerts.read().drop("batch_id")


def streaming_search(spark, tables_dir, run: str | None = None):
    """Answer the log stream against an index built once from the folder."""
    from quire.streaming.feeds import BatchTable, table_stream
    from quire.streaming.search import start_search

    run = run or _stream_run(spark, "streaming_search")
    results, answered = BatchTable(spark, f"{run}/results"), BatchTable(spark, f"{run}/answered")
    q = start_search(stored_index(spark, tables_dir, f"{run}/index"), table_stream(spark, tables_dir, "search_log"), results, answered,
                     f"{run}/checkpoint")
    q.awaitTermination()
    return results.read().drop("batch_id") if results.exists() else search_log_results(spark, tables_dir).limit(0)


def streaming_zero_result_queries(spark, tables_dir, run: str | None = None):
    """Daily failed searches by reason from the log stream, each query_id once."""
    from quire.streaming.feeds import BatchTable, table_stream
    from quire.streaming.search import failed_search_totals, start_failed_search_counts

    run = run or _stream_run(spark, "streaming_zero_result_queries")
    counts, answered = BatchTable(spark, f"{run}/counts"), BatchTable(spark, f"{run}/answered")
    q = start_failed_search_counts(stored_index(spark, tables_dir, f"{run}/index"),
                                   table_stream(spark, tables_dir, "search_log"), counts, answered, f"{run}/checkpoint")
    q.awaitTermination()
    return failed_search_totals(counts)


def streaming_query_volume(spark, tables_dir, run: str | None = None):
    """Hourly searches, users and empty queries per client from the log stream."""
    from quire.streaming.feeds import BatchTable, table_stream
    from quire.streaming.log_metrics import hourly_volume, start_hourly_volume

    run = run or _stream_run(spark, "streaming_query_volume")
    sink = BatchTable(spark, f"{run}/volume")
    start_hourly_volume(table_stream(spark, tables_dir, "search_log"), sink, f"{run}/checkpoint").awaitTermination()
    return hourly_volume(sink)


def daily_top_queries(spark, tables_dir, run: str | None = None):
    """The ten most searched strings per day from the log stream."""
    from quire.streaming import log_metrics
    from quire.streaming.feeds import BatchTable, table_stream

    run = run or _stream_run(spark, "daily_top_queries")
    sink = BatchTable(spark, f"{run}/counts")
    log_metrics.start_daily_query_counts(table_stream(spark, tables_dir, "search_log"), sink,
                                         f"{run}/checkpoint").awaitTermination()
    return log_metrics.daily_top_queries(sink)


__all__ = [name for name in dir() if not name.startswith("_")]
