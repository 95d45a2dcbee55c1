"""Suggestions, results pages, alerts and known-item ranks against brute force, SQL and restarts."""

import fnmatch
import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quire.operators import  spelling, wildcards
from quire.operators.collocations import collocations
from quire.operators.queries import parse_clauses
from quire.operators.saved_queries import answered_queries
from quire.plans import jobs
from quire.plans.engine import SearchIndex


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_suggestions_match_all_pairs(spark, max_edits):
    pick = random.Random(max_edits)
    word = lambda: "".join(pick.choices("abé中", k=pick.randint(1, 9)))
    known = {word(): pick.randint(1, 5) for _ in range(300)}
    unknown = {word() for _ in range(150)} - set(known)
    found = spelling.suggestions(
        spark.createDataFrame([(w,) for w in unknown], "term string"),
        spark.createDataFrame(list(known.items()), "term string, df bigint"), max_edits=max_edits,
    )
    expected = set()
    for term in unknown:
        near = sorted((d, -df, w) for w, df in known.items() if (d := edits(term, w)) <= max_edits)
        expected |= {(term, rank, w, d, -df) for rank, (d, df, w) in enumerate(near[:3], 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_long_words_look_up_few_rows(spark):
    # Made-up blobs like those of encoded attachments.
    blob = "0123456789abcdef" * 625
    known = spark.createDataFrame([(blob, 1), ("x" + blob[1:], 2), (blob[::-1], 1)], "term string, df bigint")
    unknown = spark.createDataFrame([(blob[:-2] + "zz",)], "term string")
    assert [(r.suggestion == blob, r.distance) for r in spelling.suggestions(unknown, known).collect()] == [(True, 2)]


def best_start(text: str, phrases: list[list[str]], length: int) -> int:
    """The start of the best passage, by looking at every one."""
    words = text.lower().split()
    at = lambda p: {i for i in range(len(words)) if words[i : i + len(p)] == p}
    starts = [at(p) for p in phrases]
    rated = [(-sum(any(i <= s < i + length for s in own) for own in starts), i) for i in set().union(*starts)]
    return min(rated)[1] + 1


def test_answered_queries_are_the_search_matches(spark, edge_docs, sample_docs):
    docs = edge_docs.unionByName(sample_docs.withColumn("doc_name", F.concat(F.lit("s"), "doc_name")))
    strings = ["be", "'to be'", "'to be' AND NOT 'not to'", "NOT be", "", "be AND ''", "be AND NOT ''", "mercy AND caeser", "fools AND xyz", "'be be be'"]
    clauses = parse_clauses(spark.createDataFrame(list(enumerate(strings)), "query_id bigint, query string"))
    found = answered_queries(docs, clauses, "doc_name")
    expected = SearchIndex.from_corpus(docs).matches(clauses, ["query_id"])
    rows = lambda df: sorted((r.query_id, r.doc_name) for r in df.collect())
    assert rows(found) == rows(expected) != []


def test_alerts_come_once_whatever_the_batches(spark, tmp_path):
    day = datetime(2026, 3, 1)
    # Made-up changes: one delivered again, a late one, a deletion, an empty file and a name that is no document.
    changes = [
        (1, "a.txt", "put", "Mercy, mercy me", day), (2, "b.txt", "put", "no mercy me", day + timedelta(hours=1)),
        (3, "b.txt", "delete", None, day), (4, "_c.txt", "put", "mercy", day), (5, "d.txt", "put", None, day),
    ]
    later = [changes[1], (6, "a.txt", "put", "mercy", day - timedelta(days=3)), (7, "e.txt", "put", "", day)]
    schema = "change_id bigint, doc_name string, action string, content string, changed_at timestamp"
    write = lambda rows: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "file_changes.parquet"))
    saved = [(1, "mercy"), (2, "'mercy me' AND NOT 'no'"), (3, "'mercy me'")]
    spark.createDataFrame(saved, "query_id bigint, query string").write.parquet(str(tmp_path / "query_set.parquet"))
    run = lambda folder: sorted((r.change_id, r.query_id) for r in jobs.streaming_search_alerts(spark, str(tmp_path), run=str(folder)).collect())
    write(changes)
    assert run(tmp_path / "run") == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 3)]
    write(later)
    assert run(tmp_path / "run") == run(tmp_path / "other") == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 3), (6, 1)]


def test_patterns_match_a_scan_of_all_words(spark):
    words = ["mercy", "mercy,", "merc", "amerce", "a%b", "a_b", "axb", "a\\b", "é", "中文", "x" * 3000 + "y", "*", "ab"]
    patterns = ["merc*", "*merc", "*merc*", "mercy", "a%b", "a_*", "a\\*", "*", "**", "a*b", "*é", "*x*y", "中*", "zz*", "m*c*y"]
    column = lambda values, name: spark.createDataFrame([(v,) for v in values], f"{name} string")
    found = wildcards.matching_terms(column(patterns + patterns[:2], "pattern"), column(words, "term"))
    expected = [(p, w) for p in patterns for w in words if fnmatch.fnmatchcase(w, p)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_collocations_by_hand(spark):
    # 20 pairs: "new york" 5 times, "new" begins 6 and "york" ends 5.
    text = "New york\n" * 5 + "new a b c d e f g h i j"
    rows = collocations(spark.createDataFrame([(text,), ("alone",), ("",), (None,)], "text string"), min_llr=0)
    found = {(r.first, r.second): r for r in rows.collect()}
    r = found["new", "york"]
    cells = [(5, 6, 5), (1, 6, 15), (0, 14, 5), (14, 14, 15)]
    assert (r.together, r.first_count, r.second_count) == (5, 6, 5)
    assert math.isclose(r.llr, 2 * sum(o * math.log(o * 20 / (f * s)) for o, f, s in cells if o))
    assert set(found) == {("new", "york"), ("york", "new")}
