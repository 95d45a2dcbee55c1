"""The change feed: file writes and deletions after a snapshot of the folder.

A file's versions are its snapshot row (dated ``modified_at``) and each distinct
change for its name (dated ``changed_at``); arrival time plays no part. Versions
are ordered by date, the snapshot row before a change on equal dates, then by
change id. The latest version decides the file's current state: a put sets the
content (empty allowed), a delete removes the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import is_document_name, tokens
from quire.operators.ranking import ranked

SNAPSHOT, CHANGE = 0, 1


def versions(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version: ``doc_name, version_at, kind, change_id, action, content``.

    ``changes`` should be deduplicated when versions are counted; the latest
    version does not depend on it, because redelivered rows are identical.
    """
    snap = files.select(
        "doc_name",
        F.col("modified_at").alias("version_at"),
        F.lit(SNAPSHOT).alias("kind"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit("snapshot").alias("action"),
        "content",
    )
    ch = changes.select(
        "doc_name",
        F.col("changed_at").alias("version_at"),
        F.lit(CHANGE).alias("kind"),
        "change_id",
        "action",
        "content",
    )
    return snap.unionByName(ch)


def version_order() -> list[Column]:
    return [F.col("version_at"), F.col("kind"), F.col("change_id")]


def latest_of_changed(files: DataFrame, changes: DataFrame) -> DataFrame:
    """The winning version of every name in the feed, without its content.

    One aggregation with partial results per task, so a name with a huge share of the
    changes costs one row per task.
    """
    changed = changes.select("doc_name").distinct()
    vs = versions(files.join(changed, "doc_name", "left_semi"), changes).drop("content")
    best = F.max(F.struct("version_at", "kind", "change_id", "action")).alias("v")
    return vs.groupBy("doc_name").agg(best).select("doc_name", "v.*")


def corpus_snapshot(files: DataFrame, changes: DataFrame) -> DataFrame:
    """The folder after the feed: ``doc_name, content, version_at, change_id`` of present files.

    Winners are picked from narrow columns; contents are only looked up for them.
    """
    latest = latest_of_changed(files, changes)
    kept = (
        files.join(latest.select("doc_name", "kind"), "doc_name", "left")
        .where(F.coalesce("kind", F.lit(SNAPSHOT)) == SNAPSHOT)
        .select("doc_name", "content", F.col("modified_at").alias("version_at"), F.lit(None).cast("bigint").alias("change_id"))
    )
    written = latest.where((F.col("kind") == CHANGE) & (F.col("action") != "delete")).select("doc_name", "version_at", "change_id")
    put = (
        changes.select("doc_name", "content", F.col("changed_at").alias("version_at"), "change_id")
        .join(written, ["doc_name", "version_at", "change_id"], "left_semi")
        .dropDuplicates(["doc_name"])
    )
    return kept.unionByName(put)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (redelivered rows are identical copies) with its copy count."""
    return changes.groupBy("change_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        *[F.first(c).alias(c) for c in changes.columns if c != "change_id"],
    )


def document_versions(files: DataFrame, changes: DataFrame) -> DataFrame:
    """History of every name: ``doc_name, version, action, change_id, version_at, tokens, current``."""
    vs = versions(files, distinct_changes(changes).drop("copies"))
    vs = vs.withColumn(
        "tokens", F.when(F.col("action") == "delete", F.lit(None)).otherwise(F.size(tokens("content"))).cast("bigint")
    ).drop("content")
    numbered = ranked(vs, ["doc_name"], version_order(), "version")
    last = vs.groupBy("doc_name").agg(F.count(F.lit(1)).alias("_versions"))
    return numbered.join(last, "doc_name").select(
        "doc_name",
        F.col("version").cast("int"),
        "action",
        "change_id",
        "version_at",
        "tokens",
        (F.col("version") == F.col("_versions")).alias("current"),
    )


def lag_seconds(later: str, earlier: str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def change_feed_audit(files: DataFrame, changes: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """One row per distinct change with redelivery, lateness, clash, unknown-delete and name flags."""
    d = distinct_changes(changes)
    clash = d.groupBy("doc_name", "changed_at").agg(F.count(F.lit(1)).alias("_same"))
    first_put = d.where(F.col("action") == "put").groupBy("doc_name").agg(F.min("changed_at").alias("_first_put"))
    known = files.select("doc_name", F.lit(True).alias("_in_snapshot"))
    a = (
        d.join(clash, ["doc_name", "changed_at"])
        .join(first_put, "doc_name", "left")
        .join(known, "doc_name", "left")
        .withColumn("lag_seconds", lag_seconds("arrived_at", "changed_at"))
    )
    unknown = (
        (F.col("action") == "delete")
        & F.col("_in_snapshot").isNull()
        & (F.col("_first_put").isNull() | (F.col("_first_put") > F.col("changed_at")))
    )
    return a.select(
        "change_id",
        "doc_name",
        "copies",
        "lag_seconds",
        (F.col("lag_seconds") > late_after_seconds).alias("late"),
        (F.col("_same") > 1).alias("clash"),
        unknown.alias("unknown_delete"),
        (~is_document_name("doc_name")).alias("not_document"),
    )


def flagged_changes(audit: DataFrame) -> DataFrame:
    """Changes that need attention: any flag set, or delivered more than once."""
    return audit.where(
        (F.col("copies") > 1) | F.col("late") | F.col("clash") | F.col("unknown_delete") | F.col("not_document")
    )
