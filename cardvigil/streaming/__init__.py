"""Run the batch loads and rules with Structured Streaming as deliveries arrive.

Transactions can arrive months late and must not be dropped, which rules out watermarks. Without
them, Spark's state store would grow without bound. State is therefore kept in date-partitioned
warehouse tables, and each micro-batch reprocesses only the partitions its transactions affect.
Unfinished micro-batches are replayed from the checkpoint and table writes are idempotent, so
stopping at any point causes no data loss or duplicates.
"""
