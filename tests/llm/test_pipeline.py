"""The corpus pipeline over small made-up documents, with odd rows and with none."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int"


def prose(seed, words=80):
    """Made-up sentences that no other seed repeats."""
    pick = random.Random(seed)
    made = ["".join(pick.choices("abcdefghij", k=pick.randint(3, 9))) for _ in range(words)]
    return " ".join(w + "." * (at % 8 == 7) for at, w in enumerate(made, 1))


@pytest.fixture
def tables(spark, tmp_path):
    """Good texts, copies, a shared passage, poor texts, and null, empty and blank ones; ``size`` clashes with an inner name."""
    shared = prose("shared", 64)
    texts = {i: prose(i) for i in range(40)} | {50: prose(1), 51: prose(2), 60: None, 61: "", 62: " \n"}
    texts |= {70: f"{prose(70)}\n{shared}", 71: f"{prose(71)}\n{shared}"} | {80 + i: prose(80 + i).replace("a", "#") for i in range(20)}
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t), 1) for i, t in texts.items()]
    rows.append((None, prose("unnamed"), None, "s0", None, None))
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 80)) for i in texts if i < 40 or i >= 80]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_every_stage_does_its_part(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    seen = []
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, tables)
        seen.append(found.collect())
        docs = spark.createDataFrame(seen[-1], found.schema)
    good, single, clean, mixed, encoded = seen
    assert {r.doc_id for r in good} == {*range(40), 50, 51, 70, 71, None}
    assert {r.doc_id for r in single} == {*range(40), 70, 71, None}
    assert {r.doc_id: r.text for r in clean}[71] == prose(71) + "\n"
    assert all(r.n_chars == len(r.text) for r in clean if r.doc_id is not None)
    assert all(len(r) == 6 for r in [*good, *single, *clean, *mixed])
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in clean}
    assert len(encoded) == len(mixed) and all(r.restored for r in encoded)


def test_no_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, tables)
        assert found.columns == docs.columns and found.count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).count() == 0
