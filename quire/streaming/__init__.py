"""Structured Streaming jobs: index maintenance from the change feed and search-log
monitoring. Every job writes through ``foreachBatch`` into tables that commit each
micro-batch once, so a batch replayed after a restart adds nothing; together with
the checkpointed source offsets this makes each job's effect exactly-once across
restarts."""
