"""A stored postings table that is brought up to date by merging changes.

The store is a stack of layers. Layer files are written once and never rewritten:
the first layer holds the postings of a folder snapshot, and each merge adds a
layer holding only the documents whose newest change is newer than the version
the store already has -- their new postings, plus a version row for each (a
delete has a version row and no postings). Reading takes, for every document, the
layer with its newest version. A redelivered or older change is therefore ignored,
merging the same feed again adds nothing, and a merge stopped midway leaves no
trace readers would see (its layer is only listed once its commit marker exists).
Unchanged documents are never copied. Folding layers together is a separate,
explicit maintenance step for the table's owner.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import is_document_name
from quire.operators.changes import CHANGE, SNAPSHOT
from quire.operators.indexing import build_postings
from quire.sources.tables import list_names, mark


class PostingsStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _layers(self) -> list[str]:
        return [n for n in list_names(self.spark, f"{self.path}/_layers", "") if n.isdigit()]

    def exists(self) -> bool:
        return bool(self._layers())

    def _add_layer(self, postings: DataFrame, versions: DataFrame) -> None:
        layer = f"{time.time_ns():020d}"
        base = f"{self.path}/layer={layer}"
        postings.write.mode("errorifexists").parquet(f"{base}/postings")
        versions.write.mode("errorifexists").parquet(f"{base}/versions")
        mark(self.spark, f"{self.path}/_layers/{layer}")

    def _read(self, part: str) -> DataFrame:
        layers = self._layers()
        if not layers:
            raise FileNotFoundError(f"no postings store at {self.path}")
        frames = [self.spark.read.parquet(f"{self.path}/layer={n}/{part}").withColumn("layer", F.lit(n)) for n in layers]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    @staticmethod
    def _postings_of(docs: DataFrame) -> DataFrame:
        """Postings of present documents (``doc_name, text``) under the document-name rule."""
        return build_postings(docs.where(is_document_name("doc_name")), "doc_name")

    def create(self, files: DataFrame) -> None:
        """Start the store from a folder snapshot (``doc_name, content, modified_at``)."""
        if self._layers():
            raise FileExistsError(f"postings store already exists at {self.path}")
        docs = files.select("doc_name", F.col("content").alias("text"))
        versions = files.select(
            "doc_name",
            F.col("modified_at").alias("version_at"),
            F.lit(SNAPSHOT).alias("kind"),
            F.lit(None).cast("bigint").alias("change_id"),
            F.lit("snapshot").alias("action"),
        )
        self._add_layer(self._postings_of(docs), versions)

    def doc_versions(self) -> DataFrame:
        """Newest stored version of every name: ``doc_name, version_at, kind, change_id, action, layer``."""
        best = F.max(F.struct("version_at", "kind", "change_id", "layer", "action")).alias("v")
        return self._read("versions").groupBy("doc_name").agg(best).select("doc_name", "v.*")

    def postings(self) -> DataFrame:
        winners = self.doc_versions().where(F.col("action") != "delete").select("doc_name", "layer")
        return self._read("postings").join(winners, ["doc_name", "layer"], "left_semi").select(
            "term", "doc_name", "positions", "tf"
        )

    def merge(self, changes: DataFrame) -> int:
        """Apply a batch of changes (``change_id, doc_name, action, content, changed_at``).

        Returns the number of documents whose stored version moved forward.
        """
        from quire.session import ensure_local_checkpoint_dir

        ensure_local_checkpoint_dir(self.spark)
        latest = (
            changes.groupBy("doc_name")
            .agg(F.max(F.struct("changed_at", F.lit(CHANGE).alias("kind"), "change_id", "action", "content")).alias("v"))
            .select("doc_name", "v.*")
            .withColumnRenamed("changed_at", "version_at")
        )
        stored = self.doc_versions().select("doc_name", F.struct("version_at", "kind", "change_id").alias("stored"))
        newer = (
            latest.join(stored, "doc_name", "left")
            .where(F.col("stored").isNull() | (F.struct("version_at", "kind", "change_id") > F.col("stored")))
            .drop("stored")
            .checkpoint()
        )
        moved = newer.count()
        if moved == 0:
            return 0
        puts = newer.where(F.col("action") == "put").select("doc_name", F.col("content").alias("text"))
        self._add_layer(
            self._postings_of(puts), newer.select("doc_name", "version_at", "kind", "change_id", "action")
        )
        return moved
