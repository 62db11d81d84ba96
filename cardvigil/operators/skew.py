"""Helpers that keep aggregations and joins balanced under data skew."""

from __future__ import annotations

from pyspark.sql import DataFrame

_PARTITION_COUNT_UPPER_BOUND = 2**24


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Let AQE split a skewed join that directly precedes or follows an aggregation on the join key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and
    nothing depends on the output partitioning. An adjacent aggregation would share the join's
    partitioning, leaving the hot key in a single task. Coalescing to more partitions than
    exist moves no data but hides the partitioning from the planner.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)
