"""Clustering, MinHash groups and the filter audit against brute force and SQL."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows, spark_rows
from quire.llm import centroids, filter_audit, minhash, queries

DOCS = "doc_id bigint, text string, lang string, first boolean, counts string, leader int"
VECTORS = "vec_id bigint, embedding array<double>, cluster string"


def lloyd(vectors: dict[int, list[int]], clusters: int, rounds: int) -> dict[int, tuple]:
    """Plain exact clustering of integer vectors, as ``cluster, distance, cluster_inertia, inertia, hash`` per id."""
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    means = [vectors[i] for i in first]
    away = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    place = lambda v: min((away(v, c), n) for n, c in enumerate(means))
    for _ in range(rounds):
        own = [[v for v in vectors.values() if place(v)[1] == n] for n in range(len(means))]
        means = [[sum(x) // len(o) for x in zip(*o)] if o else m for o, m in zip(own, means)]
    found = {i: place(v) for i, v in vectors.items()}
    inertia = lambda cluster: sum(d for d, n in found.values() if cluster in (None, n))
    named = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in means]
    return {i: (n, d, inertia(n), inertia(None), named[n]) for i, (d, n) in found.items()}


@pytest.mark.parametrize("clusters, spread", [(16, 2), (16, 100), (3, 5), (200, 3)])
def test_clusters_match_plain_assignment(spark, clusters, spread):
    # A small spread makes many equal distances and equal vectors.
    pick = random.Random(clusters)
    vectors = {i: [pick.randint(-spread, spread) for _ in range(4)] for i in range(150)}
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0], "x"), (902, [1.0] * 5, "x"), (903, [float("nan")] * 4, "x"), (904, [float("-inf")] * 4, "x")]
    rows = [(i, [(x + 0.5) / 64 for x in v], "own") for i, v in vectors.items()] + odd
    found = centroids.clustered(spark.createDataFrame(rows, VECTORS), clusters=clusters, dimensions=4)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == lloyd(vectors, clusters, rounds=3)


def test_clusters_of_odd_tables(spark):
    assert centroids.clustered(spark.createDataFrame([], VECTORS)).count() == 0
    rows = [(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (None, [1e300, -1e300], "")]
    found = centroids.clustered(spark.createDataFrame(rows, VECTORS), dimensions=2).collect()
    assert sorted(r.vec_id or 0 for r in found) == [0, 1, 1]
    assert all(r.distance == 0 and r.inertia == 0 for r in found)


def test_few_vectors_are_compared_with_all_centroids():
    pick = np.random.default_rng(1)
    points, opened = pick.integers(-1000, 1000, (512, 2)), []
    tree = centroids.VantageTree(points)
    step = tree._open
    tree._open = lambda at, rows, *more: (opened.append(len(rows)), step(at, rows, *more))
    vectors = pick.integers(-1000, 1000, (300, 2))
    number, distance = tree.nearest(vectors)
    every = ((vectors[:, None] - points) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert sum(opened) < 0.3 * len(vectors) * len(tree.branches)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """``n_shingles, component_id`` by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = words_of(text)
        sets[i] = {tuple(words[at : at + 4]) for at in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def edited(words: list[str], pick: random.Random, changes: int) -> str:
    """The made-up text with some words replaced."""
    words = words.copy()
    for at in pick.sample(range(len(words)), changes):
        words[at] = f"new{pick.random()}"
    return " ".join(words)


@pytest.mark.parametrize("first_leaders", [1, 64])
def test_minhash_groups_match_all_pairs(spark, monkeypatch, first_leaders):
    monkeypatch.setattr(minhash, "FIRST_LEADERS", first_leaders)
    monkeypatch.setattr(minhash, "MORE_LEADERS", 4)
    monkeypatch.setattr(minhash, "MEMBERS_PER_TASK", 3)
    monkeypatch.setattr(minhash, "MEMBERS_PER_BLOCK", 5)
    pick = random.Random(4)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n", 4: "One two", 5: "one\ttwo", 6: "one two three", 7: "a b c d"}
    for base in range(8):
        words = [f"w{pick.randrange(5000)}" for _ in range(200)]
        for copy in range(20):
            texts[len(texts) + 1] = edited(words, pick, pick.choice([0, 1, 2, 4, 6, 8, 10, 12, 15]))
    ids = list(texts)
    pick.shuffle(ids)
    texts = dict(zip(ids, texts.values()))
    rows = [(i, t, "de", True, "own", 1) for i, t in texts.items()]
    found = minhash.minhash_groups(spark.createDataFrame(rows, DOCS).repartition(5))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == overlap_groups(texts)


def test_minhash_groups_of_odd_rows(spark):
    long = " ".join(str(i * i % 1_000_003) for i in range(60_000))
    rows = [(5, long), (3, long + " end"), (None, long), (5, "other words are here now"), (5, long), (9, "Other words are here now"), (None, None)]
    docs = spark.createDataFrame([(*r, None, None, None, None) for r in rows], DOCS)
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in minhash.minhash_groups(docs).collect())
    # Id 5 is the smallest with either text, so its copies belong to one group.
    assert found == [(0, 0), (0, 0), (3, 3), (5, 3), (5, 3), (5, 3), (9, 3)]
    assert minhash.minhash_groups(docs.limit(0)).count() == 0


def test_counts_match_their_definition():
    for text in ["", " ", "a", "Ab ab Ab 中文 # x\t#x\n", "\U0001f600 $%&*| ZZ", "x" * 100_000 + " y" * 50_000]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        expected = (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))
        assert filter_audit.count_text(text) == expected
    assert filter_audit.count_text(None) == (0, 0, 0, 0, 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filter_audit_matches_sql(spark, data_dir, folder):
    found = queries.filter_interactions(spark, str(data_dir / folder))
    columns, expected = duckdb_rows(filter_audit.FILTER_AUDIT_SQL, str(data_dir / folder))
    assert columns == found.columns
    got = spark_rows(found)
    assert got == expected, diff(got, expected)


def test_filter_audit_of_odd_rows(spark):
    rows = [(1, None, None), (2, "", ""), (None, "", "de"), (1, None, None), (3, "#", "de")]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], DOCS)
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    last = filter_audit.filter_audit(docs, labels).where("filter_order = 'BCEDA' and step = 3")
    assert sorted((r.part, r.kept, r.removed, r.good_lost) for r in last.collect()) == [("", 2, 1, 0), ("de", 2, 0, 0)]
    first = filter_audit.filter_audit(docs, labels).where("filter_order = 'ABCDE' and step = 1 and part = ''").first()
    assert (first.removed, first.good_lost, first.toxic_lost, first.unique_fails) == (3, 2, 2, 2)
    assert filter_audit.filter_audit(docs.limit(0), labels).count() == 0


def test_buckets_with_only_the_leader_apart_are_done(spark):
    members = spark.createDataFrame([(7, 4, m, 1) for m in (1, 2, 3, 4)], "bucket bigint, size bigint, member bigint, leader bigint")
    sets = spark.createDataFrame([(i, 10) for i in range(1, 5)], "doc_id bigint, n_shingles bigint")
    groups = lambda rows: spark.createDataFrame(rows, "node bigint, component bigint")
    assert minhash._apart(members, groups([(2, 2), (3, 2), (4, 2)]), sets, 0).isEmpty()
    assert {r.member for r in minhash._apart(members, groups([(3, 2), (2, 2)]), sets, 0).collect()} == {2, 3, 4}
