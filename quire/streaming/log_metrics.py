"""Search-log monitoring: counts over event time that include every row, however late.

Each batch adds the distinct facts it brings, and the counts are made when they are read. A
row redelivered in another batch adds nothing then, and a late one still counts for the
hour or day it was issued in. No state is kept between batches, and no group is gathered
into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.functions.text import strip_whitespace, utc_date
from quire.operators.ranking import top_k
from quire.streaming.feeds import BatchTable


def _start(facts: DataFrame, sink: BatchTable, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = facts.writeStream.foreachBatch(lambda df, batch_id: sink.write(df.distinct(), batch_id)).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_hourly_volume(log: DataFrame, sink: BatchTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Collect every search with its UTC hour, client and user."""
    empty = F.col("query").isNull() | (strip_whitespace("query") == "")
    facts = log.select(
        F.window("issued_at", "1 hour")["start"].alias("window_start"), "client", "query_id", "user_id", empty.alias("empty")
    )
    return _start(facts, sink, checkpoint, available_now)


def hourly_volume(sink: BatchTable) -> DataFrame:
    """Searches, users and empty queries per (UTC hour, client)."""
    return (
        sink.read().dropDuplicates(["query_id"])
        .groupBy("window_start", "client")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.countDistinct("user_id").alias("users"),
            F.count_if("empty").alias("empty"),
        )
    )


def start_daily_query_counts(log: DataFrame, sink: BatchTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Collect every search with its UTC day and query string."""
    facts = log.where(F.col("query").isNotNull()).select(utc_date("issued_at").alias("day"), "query_id", "query")
    return _start(facts, sink, checkpoint, available_now)


def daily_top_queries(sink: BatchTable, k: int = 10) -> DataFrame:
    """The k most searched strings of every UTC day."""
    counts = sink.read().dropDuplicates(["query_id"]).groupBy("day", "query").agg(F.count(F.lit(1)).alias("searches"))
    return top_k(counts, ["day"], [F.col("searches").desc(), F.col("query")], k).select(
        "day", F.col("rank").cast("int"), "query", F.col("searches").cast("bigint")
    )
