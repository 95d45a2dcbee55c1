"""Prepare a document corpus for training: filter, deduplicate, mix and tokenize.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and returns what the
next one works on, with the columns of ``documents`` until the last returns token ids.
``run`` applies them to ``documents``, keeping every step's result as Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.mixing import mixed
from quire.llm.passages import drop_repeats
from quire.llm.pieces import encoded, load_segmenter
from quire.llm.quality import keep_good, learn_rules
from quire.llm.queries import piece_model
from quire.llm.simhash import drop_near_copies
from quire.session import output_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or the rules learned from ``labels``."""
    return keep_good(docs, learn_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_copies(docs, shingle_words=3, max_bits=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that an earlier document has, and documents of which nothing is left."""
    cleaned = drop_repeats(docs)
    removed = F.col("_repeats.removed_words") > 0
    left = cleaned.where(~(removed & F.col("text").rlike(r"^\s*$")) | F.col("text").isNull())
    return left.withColumn("n_chars", F.when(removed, F.char_length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources have their target weights."""
    return mixed(docs, share=1.5, weights=(5, 2, 1), max_copies=2)


def pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids."""
    return encoded(docs, load_segmenter(piece_model(), n_best=2))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("pieces", pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; every result is kept in a new folder of the session's output folder."""
    folder = f"{output_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for place, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{place}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
