"""Keep stored postings current from the change feed read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quire.sources.postings_store import PostingsStore


def start_index_updates(
    changes: DataFrame, store: PostingsStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge every micro-batch of ``changes`` into ``store``.

    The store keeps each document's latest applied version, so a late change older
    than the applied one, or a redelivered one, changes nothing; a batch replayed
    after a restart is therefore harmless. Progress is saved in ``checkpoint``.
    """
    writer = changes.writeStream.foreachBatch(lambda df, _batch_id: store.merge(df)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
