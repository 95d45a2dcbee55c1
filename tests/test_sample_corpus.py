"""The sample corpus: its index text, weights and rankings."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quire.operators import indexing
from quire.plans.engine import SearchIndex

# SHA-256 of the sample corpus's index text: 15 lines, 704 bytes, known in advance.
SAMPLE_INDEX_SHA256 = "404b214d204dcc396052af6b22482eadec9ba83ef9fdafd7c641d203a1f84260"


@pytest.fixture(scope="module")
def idx(sample_docs):
    return SearchIndex.from_corpus(sample_docs).persist()


def search(spark, idx, *queries):
    q = spark.createDataFrame(list(enumerate(queries)), "query_id bigint, query string")
    rows = idx.search_strings(q).orderBy("query_id", "rank").collect()
    out = {i: [] for i in range(len(queries))}
    for r in rows:
        out[r.query_id].append((r.doc_name.replace(".txt", ""), round(r.score, 6)))
    return [out[i] for i in range(len(queries))]


def test_term_statistics(idx):
    stats = {r.term: (r.df, round(r.idf, 6)) for r in idx.term_stats.collect()}
    assert len(stats) == 15
    assert stats["calpurnia"] == (1, 1.0)
    assert stats["angels"] == (3, 0.522879)
    assert stats["fools"] == (4, 0.39794)
    assert stats["mercy"] == (5, 0.30103)


def test_document_lengths(idx):
    norms = {r.doc_name: round(r.norm, 6) for r in idx.norms.collect()}
    assert norms["1.txt"] == 1.373462
    assert norms["3.txt"] == 0.498974
    assert norms["7.txt"] == norms["8.txt"] == 1.223496
    assert norms["9.txt"] == norms["10.txt"] == 1.106137


@pytest.mark.parametrize(
    "query, expected",
    [
        ('"fools fear in"', [("10", 0.694479), ("7", 0.627864), ("8", 0.627864)]),
        ("'antony' AND 'brutus'", [("2", 0.577877), ("1", 0.538393)]),
        ("'angels' AND NOT 'fools'", []),
        ("'angels fools' AND NOT 'mercy'", [("9", 0.594034), ("7", 0.537054), ("8", 0.537054)]),
        ("mercy AND NOT brutus", [("3", 0.603298), ("5", 0.516570), ("6", 0.446453)]),
        ("angels AND NOT 'fools fear'", [("9", 0.472707)]),
        ("fools in", [("9", 0.508772)]),
        ("fear fools", []),
        ("antony AND antony AND brutus", [("2", 0.572995), ("1", 0.533844)]),
        ("CAESER AND NOT zzz", [("5", 0.516570), ("6", 0.446453), ("4", 0.384486), ("2", 0.235250), ("1", 0.219176)]),
        ("antony AND NOT ''", [("6", 0.775474), ("2", 0.408621), ("1", 0.380701)]),
        ("antony AND ''", []),
        ("NOT mercy", []),
        ("caesar", []),
        ("antony OR brutus", []),
        ("antony and brutus", []),
    ],
)
def test_rankings(spark, idx, query, expected):
    assert search(spark, idx, query)[0] == expected


def test_product_table(spark, idx):
    q = spark.createDataFrame([(1, '"fools fear in"')], "query_id bigint, query string")
    from quire.operators.queries import parse_clauses

    rows = idx.explain(parse_clauses(q), ["query_id"]).collect()
    terms = {(r.term, r.doc_name): r for r in rows if r.term is not None}
    assert round(terms[("fear", "7.txt")].q_normalized, 6) == 0.680664
    assert round(terms[("fear", "10.txt")].product, 6) == 0.321755
    assert round(terms[("fools", "7.txt")].product, 6) == 0.168486
    totals = {r.doc_name: round(r.product, 6) for r in rows if r.term is None}
    assert totals == {"7.txt": 0.627864, "8.txt": 0.627864, "10.txt": 0.694479}
    for d in totals:
        assert round(sum(r.product for (t, dd), r in terms.items() if dd == d), 6) == totals[d]


def test_one_query_matches_batch(spark, idx):
    query = "'angels fools' AND NOT 'mercy'"
    one = [(r.doc_name, round(r.score, 9), r.rank) for r in idx.search_one(query).orderBy("rank").collect()]
    q = spark.createDataFrame([(7, query)], "query_id bigint, query string")
    batch = [(r.doc_name, round(r.score, 9), r.rank) for r in idx.search_strings(q).orderBy("rank").collect()]
    assert one == batch
    assert [d for d, _, _ in one] == ["9.txt", "7.txt", "8.txt"]


def test_catalog_natural_order(spark):
    names = ["B1.txt", "a.txt", "10.txt", "a10.txt", "2.txt", "a2.txt", "1.txt", "a.txt.txt"]
    docs = spark.createDataFrame([(n, "x") for n in names], "doc_name string, text string")
    cat = indexing.doc_catalog(docs.select("doc_name"))
    got = [r.doc_name for r in cat.orderBy("sort_rank").collect()]
    assert got == ["1.txt", "2.txt", "10.txt", "a2.txt", "a10.txt", "a.txt", "a.txt.txt", "B1.txt"]
    labels = {r.doc_name: r.label for r in cat.collect()}
    assert labels["a.txt.txt"] == "da" and labels["10.txt"] == "d10"
    assert [r.sort_rank for r in cat.orderBy("sort_rank").collect()] == list(range(1, 9))


def test_postings_equal_grouped_tokens(sample_docs, edge_docs):
    for docs in (sample_docs, edge_docs):
        built = {(r.term, r.doc_name): (list(r.positions), r.tf) for r in indexing.build_postings(docs).collect()}
        toks = indexing.tokenize(docs)
        grouped = toks.groupBy("term", "doc_name").agg(F.sort_array(F.collect_list("pos")).alias("p"))
        expect = {(r.term, r.doc_name): (list(r.p), len(r.p)) for r in grouped.collect()}
        assert built == expect
