"""Sessionize events by inactivity gap.

A session ends when more than ``max_gap`` passes without an event. Rows that start in the same time
bucket of that width always share a session, so they are pre-aggregated map-side and only the buckets
are sorted. The number of buckets per key is bounded by the time range, regardless of row count.
Rows with a null key or timestamp are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from cardvigil.functions.times import epoch_micros, interval_literal, time_bucket
from cardvigil.runtime.frames import aggregate_by


def with_session_no(
    df: DataFrame, keys: Sequence[str], max_gap: timedelta, time_col: str
) -> DataFrame:
    """Add ``session_no``, which numbers each key's sessions starting at 1."""
    bucketed_df = _slotted(df, keys, max_gap, time_col)
    buckets_df = aggregate_by(
        bucketed_df,
        [*keys, "slot"],
        f"min({time_col}) AS since",
        f"max({time_col}) AS until",
    )
    session_numbers_df = _number_sessions(buckets_df, keys, max_gap).drop(
        "since", "until"
    )
    return bucketed_df.join(session_numbers_df, [*keys, "slot"]).drop("slot")


def merge_sessions(
    intervals_df: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    start_col: str,
    end_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge intervals into sessions and sum ``sum_cols``. The result can be merged again with more intervals."""
    sum_exprs = [f"sum({name}) AS {name}" for name in sum_cols]
    bucketed_df = _slotted(intervals_df, keys, max_gap, start_col)
    buckets_df = aggregate_by(
        bucketed_df,
        [*keys, "slot"],
        f"min({start_col}) AS since",
        f"max({end_col}) AS until",
        *sum_exprs,
    )
    bound_exprs = (f"min(since) AS {start_col}", f"max(until) AS {end_col}")
    return aggregate_by(
        _number_sessions(buckets_df, keys, max_gap),
        [*keys, "session_no"],
        *bound_exprs,
        *sum_exprs,
    ).drop("session_no")


def _slotted(
    df: DataFrame, keys: Sequence[str], max_gap: timedelta, time_col: str
) -> DataFrame:
    non_null_df = df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, time_col))
    )
    return non_null_df.selectExpr(
        "*",
        f"{time_bucket(epoch_micros(time_col), max_gap + timedelta(microseconds=1))} AS slot",
    )


def _number_sessions(
    buckets_df: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY slot"
    previous_end = f"max(until) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return buckets_df.selectExpr(
        "*", f"nvl(since - {previous_end} > {interval_literal(max_gap)}, true) AS opens"
    ).selectExpr(
        *buckets_df.columns,
        f"int(count_if(opens) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)) AS session_no",
    )
