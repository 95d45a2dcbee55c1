"""Reading, auditing and writing index text."""

import pytest

from quire.operators import indexing


def lines_df(spark, values):
    # The index lines in these tests are made up for the test.
    return spark.createDataFrame(
        [(i, "shard-a", i + 1, v) for i, v in enumerate(values)], "line_id bigint, shard string, line_no int, value string"
    )


def test_folder_source(spark, tmp_path):
    from quire.sources.corpus import EmptyCorpusError, read_text_folder

    (tmp_path / "a b+c%.txt").write_text("one two")
    (tmp_path / "_skip.txt").write_text("hidden")
    (tmp_path / "notes.md").write_text("not a document")
    got = {r.doc_name: r.text for r in read_text_folder(spark, str(tmp_path)).collect()}
    assert got == {"a b+c%.txt": "one two"}
    empty = tmp_path / "empty"
    empty.mkdir()
    (empty / "x.md").write_text("nothing")
    with pytest.raises(EmptyCorpusError):
        read_text_folder(spark, str(empty))
