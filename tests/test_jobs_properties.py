"""Jobs without exact SQL, checked against brute force, round trips or their laws."""

import math
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.operators import sketches
from quire.operators.queries import parse_clauses
from quire.operators.similarity import feedback_rerank
from quire.plans import jobs
from quire.plans.engine import SearchIndex
from quire.sources import tables
from quire.sources.postings_store import PostingsStore


def test_feedback_matches_brute_force(spark, sample_docs):
    idx = SearchIndex.from_corpus(sample_docs).persist()
    q = spark.createDataFrame([(1, "fools"), (2, "mercy AND NOT brutus")], "query_id bigint, query string")
    clauses = parse_clauses(q)
    results = idx.search(clauses, ["query_id"])
    got = {(r.query_id, r.doc_name): r.score for r in feedback_rerank(
        results, idx.query_vector(clauses, ["query_id"]), idx.weights, ["query_id"], "doc_name", idx.doc_order()
    ).collect()}
    w = defaultdict(dict)
    for r in idx.weights.collect():
        w[r.doc_name][r.term] = r.normalized
    qv = defaultdict(dict)
    for r in idx.query_vector(clauses, ["query_id"]).collect():
        qv[r.query_id][r.term] = r.normalized
    ranked = defaultdict(list)
    for r in results.collect():
        ranked[r.query_id].append((r.rank, r.doc_name))
    for qid, rows in ranked.items():
        top = [d for rk, d in sorted(rows) if rk <= 5]
        expanded = dict(qv[qid])
        for d in top:
            for t, x in w[d].items():
                expanded[t] = expanded.get(t, 0.0) + 0.75 * x / len(top)
        length = math.sqrt(sum(x * x for x in expanded.values()))
        for _, d in rows:
            expect = sum(x * w[d].get(t, 0.0) for t, x in expanded.items()) / length
            assert abs(got[(qid, d)] - expect) < 1e-9


def test_vocabulary_estimates_within_two_percent(spark, small_tables):
    docs = jobs.corpus(spark, small_tables)
    est = sketches.approx_vocabulary_size(docs).collect()[0]
    exact = jobs.collection_stats(spark, small_tables).collect()[0]
    assert abs(est.terms_estimate - exact.terms) <= 0.02 * exact.terms
    assert abs(est.documents_estimate - exact.indexed_documents) <= 0.02 * exact.indexed_documents


def test_reranker_ranks_every_match_held_out(spark, small_tables):
    base = {(r.query_id, r.doc_name) for r in jobs.search_query_set(spark, small_tables).collect()}
    rows = jobs.learned_reranker(spark, small_tables).collect()
    assert {(r.query_id, r.doc_name) for r in rows} == base
    per_query = defaultdict(list)
    for r in rows:
        per_query[r.query_id].append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_query.values())


def test_merge_is_idempotent_and_equals_rebuild(spark, odd_tables, tmp_path):
    store = PostingsStore(spark, str(tmp_path / "store"))
    store.create(jobs.table(spark, odd_tables, "text_files"))
    changes = jobs.table(spark, odd_tables, "file_changes")
    store.merge(changes)
    first = sorted(map(tuple, store.postings().collect()))
    assert store.merge(changes) == 0
    assert sorted(map(tuple, store.postings().collect())) == first
    rebuilt = jobs.indexing.build_postings(jobs.corpus_from_files(jobs.corpus_snapshot_from_changes(spark, odd_tables),
                                                                  check_empty=False))
    assert sorted(map(tuple, rebuilt.collect())) == first


def test_publish_replaces_whole_table(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.publish(spark.range(3), path)
    first = tables.current_build(spark, path)
    tables.publish(spark.range(5), path)
    assert tables.read_current(spark, path).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_streaming_search_answers_each_query_once(spark, small_tables):
    streamed = sorted(map(tuple, jobs.streaming_search(spark, small_tables).collect()))
    batch = sorted(map(tuple, jobs.search_log_results(spark, small_tables).collect()))
    assert streamed == batch
