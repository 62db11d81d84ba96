"""Detect amount guessing: successively smaller amounts are rejected until one succeeds.

A *chain* is a sequence of consecutive transactions on a card with strictly decreasing amounts, all
within the time window. It *qualifies* if it has enough rejects and ends in a success. Chains can have
any length and can overlap, so they are never enumerated. The first pass keeps the few *runs* of
decreasing amounts that could contain one. The second uses running counts to find where the longest
qualifying chain from each transaction ends. Both passes take linear time after sorting.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from cardvigil.functions.amounts import IS_REJECT, IS_SUCCESS
from cardvigil.functions.times import to_micros, time_bucket
from cardvigil.operators.timeline import Timeline
from cardvigil.specs import TOTAL_TYPE

_WINDOWS_PER_BLOCK = 4
_RUN_ORDER = "PARTITION BY run ORDER BY micros, trans_id"


def flag_amount_guessing(
    facts: DataFrame,
    window: timedelta,
    min_rejects: int,
    keys: Sequence[str] = ("card_key",),
) -> DataFrame:
    """Return the rejects in qualifying chains, and the success that ends the longest chain from each start.

    ``facts`` is scanned more than once, so pass a materialized DataFrame.
    """
    runs = find_decreasing_amount_runs(facts, window, min_rejects, keys)
    return flag_in_runs(runs, window, min_rejects).selectExpr(*facts.columns)


def find_guessing_chains(
    facts: DataFrame, window: timedelta, min_rejects: int
) -> DataFrame:
    """Return one row per qualifying chain that is not contained in a longer one."""
    chain_starts = _with_chain_ends(
        find_decreasing_amount_runs(facts, window, min_rejects), window, min_rejects
    )
    max_previous_end = f"max(chain_end.position) OVER ({_RUN_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        chain_starts.selectExpr(
            "*", f"chain_end.position > coalesce({max_previous_end}, 0) AS is_outermost"
        )
        .filter("is_outermost AND is_home")
        .selectExpr(
            "trans_id AS first_trans_id",
            "chain_end.trans_id AS last_trans_id",
            "card_key",
            "trans_date AS start_dt",
            "chain_end.trans_date AS end_dt",
            "chain_end.position - position + 1 AS attempts",
            "chain_end.rejects_before - rejects_before AS rejects",
            "amt AS first_amt",
            f"CAST(chain_end.taken_before + chain_end.amt - taken_before AS {TOTAL_TYPE}) AS taken_amt",
        )
    )


def find_decreasing_amount_runs(
    facts: DataFrame,
    window: timedelta,
    min_rejects: int,
    keys: Sequence[str] = ("card_key",),
) -> DataFrame:
    """Return the transactions in runs that may contain a qualifying chain, with ``micros`` and a ``run`` ID.

    The result can be reused for any shorter window or higher reject threshold.

    High-volume cards are processed in segments. The first and last run of a segment may continue into
    adjacent segments, so these boundary runs are always kept and merged in a second pass. Such a run can
    span weeks, so that pass is partitioned into time blocks with one window of overlap on each side,
    which covers every row that can affect a transaction's result. To avoid duplicates, a transaction is
    reported only from its primary block, marked by ``is_home``.
    """
    timeline = Timeline(facts, keys, "trans_date", "trans_id")
    partition_keys = ", ".join(keys)
    segment_order = timeline.segment_order
    run_window = f"OVER (PARTITION BY {partition_keys}, segment, run_no)"
    continues_run = f"amt < lag(amt) OVER ({segment_order}) AND micros - lag(micros) OVER ({segment_order}) <= {to_micros(window)}"
    next_continues_run = f"amt > lead(amt) OVER ({segment_order}) AND lead(micros) OVER ({segment_order}) - micros <= {to_micros(window)}"
    candidates = (
        timeline.segmented()
        .selectExpr(
            "*",
            f"({continues_run}) IS NOT TRUE AS opens_run",
            f"{next_continues_run} AS is_followed",
            f"lag(micros) OVER ({segment_order}) IS NULL AS opens_segment",
            f"is_split AND (lag(micros) OVER ({segment_order}) IS NULL OR lead(micros) OVER ({segment_order}) IS NULL) AS at_cut",
        )
        .filter("NOT opens_run OR is_followed OR at_cut")
        .selectExpr(
            "*",
            f"count_if(opens_run) OVER ({segment_order} ROWS UNBOUNDED PRECEDING) AS run_no",
        )
        .selectExpr(
            "*",
            f"bool_or(at_cut) {run_window} AS at_border",
            f"count_if({IS_REJECT}) {run_window} AS run_rejects",
        )
        .filter(f"at_border OR run_rejects >= {min_rejects}")
    )

    block_width = max(_WINDOWS_PER_BLOCK * window, timedelta(microseconds=1))
    primary_block, lookback_block, lookahead_block = (
        time_bucket(f"(micros + {offset * to_micros(window)})", block_width)
        for offset in (0, -1, 1)
    )
    blocks = f"IF(at_border, array_distinct(array({primary_block}, {lookback_block}, {lookahead_block})), array(0L))"
    merge_order = f"PARTITION BY {partition_keys}, piece ORDER BY micros, trans_id"
    return (
        candidates.selectExpr("*", f"posexplode({blocks}) AS (lent, block)")
        .selectExpr(
            "*", "struct(IF(at_border, -1, segment) AS segment, block) AS piece"
        )
        .selectExpr(
            "*",
            f"IF(opens_segment, (amt < lag(amt) OVER ({merge_order})) IS NOT TRUE, opens_run) AS opens",
        )
        .selectExpr(
            *facts.columns,
            "micros",
            "lent = 0 AS is_home",
            f"struct({partition_keys}, piece, count_if(opens) OVER ({merge_order} ROWS UNBOUNDED PRECEDING) AS run_no) AS run",
        )
    )


def flag_in_runs(
    runs: DataFrame, window: timedelta, min_rejects: int | str
) -> DataFrame:
    """Return the flagged rows from the output of `find_decreasing_amount_runs`.

    ``min_rejects`` may name a column that is constant per run.
    """
    # Only the earliest transaction within the window before a success needs checking as a chain start:
    # it has the most rejects before that success, and the least time left for a later one to end the chain.
    earliest_start = (
        "min(struct(position, chain_end.position AS ends_at)) OVER (PARTITION BY run ORDER BY micros DESC"
        f" RANGE BETWEEN UNBOUNDED PRECEDING AND {to_micros(window)} FOLLOWING)"
    )
    return (
        _with_chain_ends(runs, window, min_rejects)
        .selectExpr(
            "*",
            f"max(chain_end.position) OVER ({_RUN_ORDER} ROWS UNBOUNDED PRECEDING) AS covered_until",
            f"{earliest_start} AS earliest_start",
        )
        .filter(
            f"is_home AND ({IS_REJECT} AND covered_until > position OR earliest_start.ends_at = position)"
        )
        .selectExpr(*runs.columns)
    )


def _with_chain_ends(
    runs: DataFrame, window: timedelta, min_rejects: int | str
) -> DataFrame:
    """Add ``chain_end``: the last transaction of the longest qualifying chain starting at each row, or null."""
    preceding_window = (
        f"OVER ({_RUN_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    lookahead_window = f"OVER (PARTITION BY run ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND {to_micros(window)} FOLLOWING)"
    fact_struct = (
        "struct(position, rejects_before, taken_before, trans_id, trans_date, amt)"
    )
    is_qualifying_chain = f"last_success.position > position AND last_success.rejects_before - rejects_before >= {min_rejects}"
    return (
        runs.selectExpr(
            "*",
            f"count(*) {preceding_window} + 1 AS position",
            f"count_if({IS_REJECT}) {preceding_window} AS rejects_before",
            f"coalesce(sum(IF({IS_SUCCESS}, amt, NULL)) {preceding_window}, 0) AS taken_before",
        )
        .selectExpr(
            "*",
            f"max(IF({IS_SUCCESS}, {fact_struct}, NULL)) {lookahead_window} AS last_success",
        )
        .selectExpr("*", f"IF({is_qualifying_chain}, last_success, NULL) AS chain_end")
    )
