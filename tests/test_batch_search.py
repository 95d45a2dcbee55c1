"""Many queries at once against the plain search, over several blocks and slices."""

import random

import pytest
from pyspark.sql import functions as F

from quire.operators import batch_search, evaluation
from quire.operators.queries import parse_clauses
from quire.plans import jobs
from quire.plans.engine import SearchIndex


@pytest.fixture
def searched(spark, monkeypatch):
    """A made-up corpus with copies, a word found everywhere, and queries with all kinds of clauses."""
    monkeypatch.setattr(batch_search, "TOKENS_PER_BLOCK", 300)
    monkeypatch.setattr(batch_search, "QUERIES_PER_SLICE", 50)
    pick = random.Random(5)
    words = lambda most: " ".join(pick.choices("abcdefg", [9, 7, 5, 3, 2, 1, 1], k=pick.randint(1, most)))
    texts = [f"every {words(25)}" for _ in range(60)]
    docs = spark.createDataFrame([(f"{i}.txt", t) for i, t in enumerate(texts + texts[:20])], "doc_name string, text string")
    clause = lambda: pick.choice(["", "", "NOT "]) + pick.choice(["{}", "'{}'"]).format(words(3))
    asked = {" AND ".join(clause() for _ in range(pick.randint(1, 3))) for _ in range(150)}
    asked |= {"every", "EVERY AND every", "a AND ''", "unknown", "NOT a", "every AND NOT every", ""}
    clauses = parse_clauses(spark.createDataFrame([(q,) for q in asked], "query string"), ["query"])
    return SearchIndex.from_corpus(docs).persist(), clauses


def test_best_and_counts_equal_the_full_ranking(searched):
    index, clauses = searched
    full = index.search(clauses, ["query"]).collect()
    answers = index.answers(clauses, "query", 4)
    row = lambda r: (r["query"], r["rank"], r["doc_name"], round(r["score"], 9))
    assert sorted(map(row, answers.best().collect())) == sorted(row(r) for r in full if r["rank"] <= 4)
    matches = {r["query"]: r["matches"] for r in answers.counts().collect() if r["matches"]}
    assert matches == {q: sum(r["query"] == q for r in full) for q in {r["query"] for r in full}}


def test_only_the_best_leave_the_tasks(searched):
    index, clauses = searched
    rows = index.answers(clauses, "query", 4).by_block
    assert rows.agg(F.max(F.size("places"))).first()[0] == 4
    assert rows.groupBy("form").count().agg(F.max("count")).first()[0] > 1


def test_tokens_that_share_a_position_all_count(spark):
    # Made up: merged lines of a damaged stored index can name one position for several words.
    rows = [("a", "1.txt", [1, 4], 2), ("b", "1.txt", [2], 1), ("c", "1.txt", [2, 5], 2), ("a", "2.txt", [1], 1), ("b", "2.txt", [3], 1)]
    index = SearchIndex(spark.createDataFrame(rows, "term string, doc_name string, positions array<int>, tf int"))
    queries = spark.createDataFrame([(q,) for q in ("a b", "a c", "b a", "a")], "query string")
    counts = index.answers(parse_clauses(queries, ["query"]), "query").counts()
    assert {r["query"]: r["matches"] for r in counts.collect()} == {"a b": 1, "a c": 1, "a": 2}


def test_pool_coverage_needs_no_full_ranking(spark, small_tables, monkeypatch):
    grades = jobs.consensus_judgments(spark, small_tables)
    expected = evaluation.judged_pool_coverage(jobs.search_query_set(spark, small_tables), grades).collect()
    monkeypatch.setattr(SearchIndex, "search", None)
    assert sorted(jobs.judged_pool_coverage(spark, small_tables).collect()) == sorted(expected)
