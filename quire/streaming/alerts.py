"""Alert on saved searches as documents are written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.functions.text import is_document_name
from quire.operators.saved_queries import answered_queries
from quire.streaming.feeds import BatchTable


def _unreported(found: DataFrame, alerts: BatchTable, batch_id: int) -> DataFrame:
    """The rows of ``found`` that no earlier batch reported.

    A change that is delivered again has the same time as before, so only alerts from the
    times of this batch's changes are read.
    """
    earlier = alerts.read(before_batch=batch_id)
    if earlier is None:
        return found
    first, last = found.agg(F.min("changed_at"), F.max("changed_at")).first()
    same_times = earlier.where(F.col("changed_at").between(first, last))
    return found.join(same_times.select("change_id", "query_id"), ["change_id", "query_id"], "left_anti")


def start_alerts(
    changes: DataFrame, saved: DataFrame, alerts: BatchTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append ``change_id, query_id, doc_name, changed_at`` for every written document that answers a saved query.

    ``saved`` holds the clauses of the saved queries. Whether a document alerts depends on its
    own text alone, so the order of arrival and the batches make no difference.
    """

    def alert(batch: DataFrame, batch_id: int) -> None:
        written = batch.where((F.col("action") == "put") & is_document_name("doc_name") & F.col("content").isNotNull())
        written = written.dropDuplicates(["change_id"]).persist()
        docs = written.select("change_id", F.col("content").alias("text"))
        found = answered_queries(docs, saved, "change_id").join(written.select("change_id", "doc_name", "changed_at"), "change_id")
        found = found.select("change_id", "query_id", "doc_name", "changed_at").persist()
        alerts.write(_unreported(found, alerts, batch_id), batch_id)
        found.unpersist()
        written.unpersist()

    w = changes.writeStream.foreachBatch(alert).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
