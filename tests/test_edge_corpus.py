"""Rules the sample corpus cannot show: zero norms, repeated words, punctuation, case."""

import pytest
from pyspark.sql import functions as F

from quire.functions.text import tokens
from quire.operators import indexing
from quire.plans.engine import SearchIndex


@pytest.fixture(scope="module")
def idx(edge_docs):
    return SearchIndex.from_corpus(edge_docs).persist()


def ranking(spark, idx, query):
    q = spark.createDataFrame([(1, query)], "query_id bigint, query string")
    return [(r.doc_name, round(r.score, 6)) for r in idx.search_strings(q).orderBy("rank").collect()]


def test_corpus_size_skips_empty_documents(idx):
    assert idx.n.collect()[0].n == 4
    stats = {r.term: r.idf for r in idx.term_stats.collect()}
    assert stats["be"] == 0.0


def test_norms(idx):
    norms = {r.doc_name: round(r.norm, 6) for r in idx.norms.collect()}
    assert norms == {"1.txt": 0.57847, "2.txt": 0.834927, "3.txt": 0.0, "10.txt": 0.0}


@pytest.mark.parametrize(
    "query, expected",
    [
        ("be", [("1.txt", 0.0), ("2.txt", 0.0), ("3.txt", 0.0), ("10.txt", 0.0)]),
        ("be be", [("3.txt", 0.0)]),
        ("be be be be", []),
        ("be or", [("1.txt", 0.52039)]),
        ("be, or", [("2.txt", 0.806206)]),
        ("not to be", [("1.txt", 0.846714), ("2.txt", 0.586636)]),
        ("to be or not to be", [("1.txt", 1.0)]),
    ],
)
def test_rankings(spark, idx, query, expected):
    assert ranking(spark, idx, query) == expected


def test_whitespace_set(spark):
    # Made-up text with one of each unusual separator, plus U+FEFF which is not whitespace.
    text = "a b\u000bc\u001cd　e f﻿g"
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(tokens("text").alias("t")).collect()[0].t == ["a", "b", "c", "d", "e", "f﻿g"]


def test_full_case_mapping(spark):
    df = spark.createDataFrame([("İSTANBUL ΟΔΟΣ Σ",)], "text string")
    assert df.select(tokens("text").alias("t")).collect()[0].t == ["i̇stanbul", "οδος", "σ"]


def test_positions_are_gapless(edge_docs):
    toks = indexing.tokenize(edge_docs)
    per = toks.groupBy("doc_name").agg(F.count("*").alias("n"), F.max("pos").alias("m"), F.min("pos").alias("lo"))
    for r in per.collect():
        assert r.n == r.m and r.lo == 1


def test_partitioning_does_not_change_results(spark, edge_docs):
    a = sorted(map(tuple, SearchIndex.from_corpus(edge_docs).weights.collect()))
    b = sorted(map(tuple, SearchIndex.from_corpus(edge_docs.repartition(5)).weights.collect()))
    assert a == b
