"""Checks on a collected folder before indexing: what indexing skips or should flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import TOKEN_PATTERN


def validate_files(files: DataFrame) -> DataFrame:
    """``doc_name, reasons``: every file with at least one issue, reasons in code-point order.

    not_txt (name does not end in '.txt'), hidden (starts with '_' or '.'), empty
    (content ''), blank (content without tokens), bad_name (contains ': ' or ' ; ',
    which index text cannot hold), size_mismatch (size_bytes differs from the UTF-8
    length of content).
    """
    name, content = F.col("doc_name"), F.col("content")
    checks = [
        ("bad_name", name.contains(": ") | name.contains(" ; ")),
        ("blank", (content != "") & ~content.rlike(TOKEN_PATTERN)),
        ("empty", content == ""),
        ("hidden", name.startswith("_") | name.startswith(".")),
        ("not_txt", ~name.endswith(".txt")),
        ("size_mismatch", F.col("size_bytes") != F.octet_length(content)),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in checks]), lambda x: x.isNotNull())
    return files.select("doc_name", F.sort_array(reasons).alias("reasons")).where(F.size("reasons") > 0)
