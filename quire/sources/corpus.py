"""Corpus sources: a folder of text files, a table of collected files, or any document table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import is_document_name


class EmptyCorpusError(ValueError):
    """Raised when a corpus source holds no document."""


def _require_rows(df: DataFrame, what: str) -> DataFrame:
    # isEmpty() runs a LIMIT 1 job: it reads as little as one row.
    if df.isEmpty():
        raise EmptyCorpusError(f"no .txt document found in {what}")
    return df


def read_text_folder(spark: SparkSession, path: str, check_empty: bool = True) -> DataFrame:
    """Read every ``*.txt`` file under ``path`` as one document named by its base name.

    Returns ``doc_name string, text string`` with the content exactly as stored.
    Spark's file source skips names that start with '_' or '.', matching the
    document-name rule. ``_metadata.file_name`` is percent-encoded except for '+',
    so '+' is escaped before decoding to keep names like 'a b+c%.txt' intact.
    """
    raw = spark.read.option("pathGlobFilter", "*.txt").text(path, wholetext=True)
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    docs = raw.select(name.alias("doc_name"), F.col("value").alias("text"))
    return _require_rows(docs, path) if check_empty else docs


def corpus_from_files(files: DataFrame, check_empty: bool = True) -> DataFrame:
    """Documents of a table of collected files (``doc_name, content, ...``).

    One row per file whose name ends in '.txt' and does not start with '_' or '.';
    ``text`` is ``content`` unchanged. Empty and blank files are documents too --
    they simply yield no tokens. Fails when no file qualifies.
    """
    docs = files.where(is_document_name("doc_name")).select("doc_name", F.col("content").alias("text"))
    return _require_rows(docs, "the file table") if check_empty else docs


def corpus_from_table(table: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Any table with a unique id column and a text column is a corpus; the id keeps its type."""
    return table.select(F.col(doc), F.col(text).alias("text"))
