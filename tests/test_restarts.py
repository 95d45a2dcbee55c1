"""Stopped and resumed runs, late rows, and answers when there is little to learn from."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quire.operators import reranking
from quire.plans import jobs
from quire.plans.engine import SearchIndex

# Made-up searches: a redelivered one, one ten days late, a null query and anonymous users.
DAY = datetime(2026, 3, 1, 12)
LOG = [
    (1, 7, 5, "mercy", "web", DAY, DAY), (2, 7, None, "fools", "web", DAY, DAY), (1, 7, 5, "mercy", "web", DAY, DAY),
    (3, 8, 5, None, None, DAY, DAY), (4, 8, 6, "xyz", "app", DAY + timedelta(days=9), DAY + timedelta(days=9)),
    (5, 8, 6, "mercy", "app", DAY + timedelta(days=9, minutes=1), DAY + timedelta(days=9, minutes=1)),
]
LATE = [(6, 9, 9, "mercy", "web", DAY, DAY + timedelta(days=10)), (1, 7, 5, "mercy", "web", DAY, DAY)]
SCHEMA = ("query_id bigint, session_id bigint, user_id bigint, query string, client string, issued_at timestamp, "
          "arrived_at timestamp")


@pytest.fixture
def folder(spark, sample_docs, tmp_path):
    """Tables of a small folder whose log gets more rows between two runs."""
    files = sample_docs.select(
        "doc_name", F.lit("f").alias("folder"), F.col("text").alias("content"), F.lit(DAY).alias("modified_at")
    )
    files.write.parquet(str(tmp_path / "text_files.parquet"))
    spark.createDataFrame(LOG, SCHEMA).coalesce(1).write.parquet(str(tmp_path / "search_log.parquet"))
    return tmp_path


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize(
    "name", ["daily_top_queries", "streaming_query_volume", "streaming_search", "streaming_zero_result_queries"]
)
def test_resumed_stream_equals_one_run_over_everything(spark, folder, name):
    job = getattr(jobs, name)
    first = rows(job(spark, str(folder), run=str(folder / "run")))
    assert rows(job(spark, str(folder), run=str(folder / "run"))) == first
    spark.createDataFrame(LATE, SCHEMA).coalesce(1).write.mode("append").parquet(str(folder / "search_log.parquet"))
    resumed = rows(job(spark, str(folder), run=str(folder / "run")))
    assert resumed == rows(job(spark, str(folder)))
    if name == "daily_top_queries":
        assert (DAY.date(), 1, "mercy", 2) in resumed


def test_reranker_returns_every_query_with_one_judged(spark):
    rank = [(q, f"{d}.txt", d, 1.0 / d, 1.0 / d, 1.0, 1.0, 1.0) for q in range(12) for d in (1, 2, 3)]
    features = spark.createDataFrame(rank, "query_id bigint, doc_name string, rank int, " + ", ".join(f"{f} double" for f in reranking.FEATURES))
    grades = spark.createDataFrame([(3, "1.txt", 2), (3, "2.txt", 0)], "query_id bigint, doc_name string, grade int")
    found = reranking.cross_fitted_rerank(features, grades, ["doc_name"]).collect()
    assert len(found) == len(rank)
    own_fold = {r.fold for r in found if r.query_id == 3}
    assert all(r.rank == r.base_rank for r in found if r.fold in own_fold)


def test_reranker_learns_what_grades_reward(spark):
    """Made-up features where only the document's length tells its grade."""
    rank = [(q, f"{d}.txt", d, 1.0 / d, 1.0 / d, 1.0, 1.0, float((d * 7 + q) % 5)) for q in range(40) for d in range(1, 6)]
    features = spark.createDataFrame(rank, "query_id bigint, doc_name string, rank int, " + ", ".join(f"{f} double" for f in reranking.FEATURES))
    grades = features.select("query_id", "doc_name", F.col("log_length").alias("grade"))
    best = reranking.cross_fitted_rerank(features, grades, ["doc_name"]).where("rank = 1").join(features.drop("rank", "score"), ["query_id", "doc_name"])
    assert [r.log_length for r in best.collect()] == [4.0] * 40


def test_stored_index_ignores_later_changes(spark, folder):
    spark.createDataFrame([(1, "mercy"), (2, "'angels fools'")], "query_id bigint, query string").write.parquet(str(folder / "query_set.parquet"))
    expected = rows(jobs.search_query_set(spark, str(folder)))
    assert expected and rows(jobs.search_stored_index(spark, str(folder))) == expected
    found = jobs.stored_index(spark, str(folder), str(folder / "idx")).search_strings(jobs.table(spark, str(folder), "query_set"))
    assert "text_files" not in found._jdf.queryExecution().executedPlan().toString()
    assert rows(found) == expected


def test_very_frequent_string_is_answered_for_every_search(spark, sample_docs):
    asked = spark.range(3000).select(F.col("id").alias("query_id"), F.when(F.col("id") % 3 > 0, "mercy").otherwise("fools").alias("query"))
    found = SearchIndex.from_corpus(sample_docs).search_strings(asked)
    per_id = {r.query_id: r.n for r in found.groupBy("query_id").agg(F.count("*").alias("n")).collect()}
    assert per_id == {i: 5 if i % 3 else 4 for i in range(3000)}


def test_failed_searches_and_their_rewrites(spark, folder):
    found = rows(jobs.failed_search_rewrites(spark, str(folder)))
    assert found == [("xyz", "mercy", 1, 1)]


def test_searches_with_numeric_ids(spark):
    """Scores worked out by hand: one word, idf log10(4/3) cancels out of length-one vectors; ties go by number."""
    docs = spark.createDataFrame([(10, "sun"), (9, "sun"), (2, "sun moon"), (3, "sea")], "doc_id bigint, text string")
    found = SearchIndex.from_corpus(docs, "doc_id").search_one("sun").orderBy("rank").collect()
    assert [(r.doc_id, r["rank"]) for r in found] == [(9, 1), (10, 2), (2, 3)]
    sun, moon = 0.12493873660829995, 0.6020599913279624
    assert [r.score for r in found] == pytest.approx([1, 1, sun / (sun**2 + moon**2) ** 0.5])


def test_index_freshness_states(spark):
    from quire.operators.indexing import build_postings, compare_postings

    make = lambda rows: build_postings(spark.createDataFrame(rows, "doc_name string, text string"))
    was = make([("a", "x y"), ("b", "x y"), ("c", "x"), ("e", "x y")])
    now = make([("a", "x y"), ("b", "y x"), ("d", "x"), ("e", "x")])
    assert rows(compare_postings(was, now)) == [
        ("a", 2, 2, 2, 0, "fresh"), ("b", 2, 2, 0, 2, "outdated"), ("c", 1, 0, 0, 0, "left_over"),
        ("d", 0, 1, 0, 0, "missing"), ("e", 2, 1, 1, 0, "outdated"),
    ]
