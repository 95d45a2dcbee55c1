"""Plan shape: the hot path stays in the JVM, and top-k limits rows before shuffling."""

from pyspark.sql import functions as F

from quire.operators import indexing, ranking, reranking
from quire.operators.queries import parse_clauses
from quire.plans import jobs
from quire.plans.engine import SearchIndex

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indexing_and_matching_use_no_python(spark, sample_docs):
    idx = SearchIndex.from_corpus(sample_docs)
    q = spark.createDataFrame([(1, "'angels fools' AND NOT mercy")], "query_id bigint, query string")
    clauses = parse_clauses(q)
    for df in (indexing.build_postings(sample_docs), idx.weights, idx.matches(clauses, ["query_id"])):
        plan = plan_of(df)
        assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_top_k_limits_each_group(spark, sample_docs):
    idx = SearchIndex.from_corpus(sample_docs)
    scores = idx.weights.select(F.col("term").alias("query"), "doc_name", F.col("normalized").alias("score"))
    best = ranking.top_k(scores, ["query"], [ranking.score_order(), *idx.doc_order()], 2)
    best.collect()
    assert "WindowGroupLimit" in plan_of(best)


def clauses_of(spark, query: str):
    return parse_clauses(spark.createDataFrame([(1, query)], "query_id bigint, query string"))


def test_tokens_are_split_without_a_match_object_for_each(sample_docs):
    plan = plan_of(indexing.tokenize(sample_docs))
    assert "split(" in plan and "regexp_extract_all" not in plan


def test_kept_index_computes_its_statistics_once(sample_docs):
    idx = SearchIndex.from_corpus(sample_docs).persist()
    for statistics in (idx.term_stats, idx.norms):
        assert "Aggregate" not in plan_of(statistics)


def test_explained_scores_search_once(spark, sample_docs):
    idx = SearchIndex.from_corpus(sample_docs)
    clauses = clauses_of(spark, "'angels fools' AND in")
    searches = plan_of(idx.matches(clauses, ["query_id"])).count("Union")
    assert searches > 0
    assert plan_of(idx.explain(clauses, ["query_id"])).count("Union") == searches


def test_match_features_need_no_document_lengths_in_weights(spark, sample_docs):
    idx = SearchIndex.from_corpus(sample_docs).persist()
    clauses = clauses_of(spark, "fools AND in")
    results = idx.search(clauses, ["query_id"]).localCheckpoint()
    features = reranking.match_features(results, idx.query_vector(clauses, ["query_id"]), idx.postings)
    assert features.count() == 4
    assert "partitionBy" not in plan_of(features.select("query_tf")) and "norm" not in plan_of(features)


def test_weights_of_documents_are_those_of_the_whole_corpus(sample_docs):
    idx = SearchIndex.from_corpus(sample_docs)
    some = sample_docs.where(F.col("doc_name").isin("1.txt", "9.txt"))
    rows = lambda df: {(r.term, r.doc_name): round(r.normalized, 12) for r in df.collect()}
    expected = rows(idx.weights.where(F.col("doc_name").isin("1.txt", "9.txt")))
    assert rows(idx.weights_of_documents(some)) == expected and len(expected) == 13


def test_compacted_lines_are_made_once(spark, tmp_path):
    lines = [(1, 0, 1, "<mercy : 1.txt: 2 ; 2.txt: 1>"), (2, 0, 2, "<angels : 2.txt: 2>")]
    spark.createDataFrame(lines, "line_id bigint, shard int, line_no int, value string").write.parquet(f"{tmp_path}/index_lines.parquet")
    found = jobs.compact_index_text(spark, str(tmp_path))
    assert "InMemoryTableScan" in plan_of(found)
    assert [r.line for r in found.orderBy("term").collect()] == ["<angels : 2.txt: 2>", "<mercy : 1.txt: 2 ; 2.txt: 1>"]
