"""Named jobs over a folder of corpus tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.centroids import clustered
from quire.llm.filter_audit import filter_audit
from quire.llm.fingerprints import fingerprints
from quire.llm.html import extracted
from quire.llm.licenses import license_notices
from quire.llm.minhash import minhash_groups
from quire.llm.mixing import mix_plan
from quire.llm.passages import drop_repeats
from quire.llm.pieces import encoded, load_segmenter
from quire.llm.quality import judged, learn_rules
from quire.llm.shards import read_shards, write_shards
from quire.llm.simhash import simhash_groups
from quire.llm.urls import judged_urls
from quire.session import output_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group (at most two differing bits)."""
    found = simhash_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality statistics and whether it is kept, by rules learned from ``labels``."""
    docs = _table(spark, tables_dir, "documents")
    return judged(docs, learn_rules(docs, _table(spark, tables_dir, "labels")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes: 150% of the corpus, weighted 5, 2, 1."""
    plan = mix_plan(_table(spark, tables_dir, "documents"), share=1.5, weights=(5, 2, 1), max_copies=2)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or itself before, has already."""
    cleaned = drop_repeats(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "text", "_repeats.removed_words", "_repeats.first_ids")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two best SentencePiece segmentations of every document, and whether the best decodes to its text."""
    return encoded(_table(spark, tables_dir, "documents"), load_segmenter(piece_model(), n_best=2))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited version, and how alike they and their neighbours are."""
    return fingerprints(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and the rule that says so."""
    return judged_urls(_table(spark, tables_dir, "pages"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return license_notices(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extracted(_table(spark, tables_dir, "pages"))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents as token ids in training order, and read the written sequences back."""
    path = f"{output_dir(spark)}/shards-{uuid.uuid4().hex}"
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return read_shards(spark, write_shards(_table(spark, tables_dir, "documents"), path, ranks))


def centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster among 16, after three rounds from centroids drawn by a hash of the ids."""
    return clustered(_table(spark, tables_dir, "embeddings"), clusters=16, rounds=3, dimensions=64, scale=64, seed=1)


def minhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group by the overlap of its four-word shingles, and whether it is the one to keep."""
    found = minhash_groups(_table(spark, tables_dir, "documents"), shingle_words=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language's documents, at every step of each of their orders."""
    return filter_audit(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
