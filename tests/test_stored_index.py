"""A saved index answers like the in-memory one, and a one-query search prunes its scan."""

from quire.plans.engine import SearchIndex


def test_saved_index_searches_the_same(spark, sample_docs, tmp_path):
    live = SearchIndex.from_corpus(sample_docs)
    live.save(str(tmp_path / "idx"))
    stored = SearchIndex.open(spark, str(tmp_path / "idx"))
    query = "'angels fools' AND NOT 'mercy'"
    a = [tuple(r) for r in live.search_one(query).orderBy("rank").collect()]
    b = [tuple(r) for r in stored.search_one(query).orderBy("rank").collect()]
    assert a == b and [d for d, _, _ in a] == ["9.txt", "7.txt", "8.txt"]


def test_one_query_filter_reaches_the_scan(spark, sample_docs, tmp_path):
    SearchIndex.from_corpus(sample_docs).save(str(tmp_path / "idx"))
    stored = SearchIndex.open(spark, str(tmp_path / "idx"))
    plan = stored.postings_for(["fear", "fools"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(term, [fear,fools])]" in plan
