"""Detect transactions for the same passport in different cities within a short time window.

To avoid a self-join or a sort by time over all transactions, time is divided into slots as wide as
the window. Transactions are aggregated map-side to a first and last timestamp per passport, slot
and city. A transaction is flagged if and only if its slot contains a second city, or the nearest
transaction in another city in the previous or next slot is within the window. Only the aggregates
are sorted by time, one block of slots at a time, so window partitions do not grow with a passport's
transaction volume or the length of the history.

Most passports are used in a single city for many consecutive slots. A prefilter over hashed keys
finds the time buckets (``stretch``) with multiple cities, and only their transactions are aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from cardvigil.functions.times import epoch_micros, to_micros, time_bucket
from cardvigil.operators.bloom import bloom_prefilter
from cardvigil.operators.skew import allow_skew_split
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize

# A block spans 2^7 slots, plus one slot of overlap on each side.
_BLOCK_BITS = 7

# A prefilter time bucket spans 2^3 slots, plus one slot of overlap on each side.
_TIME_BUCKET_BITS = 3


def flag_different_cities(
    enriched_facts: DataFrame, window: timedelta, keys: Sequence[str] = ("passport",)
) -> DataFrame:
    """Return transactions at most ``window`` before or after another with the same keys in a different city.

    ``enriched_facts`` is scanned twice, so pass a materialized DataFrame.
    """
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in (*keys, "trans_date", "terminal_city")
    )
    slotted_facts = enriched_facts.filter(not_null_filter).selectExpr(
        "*",
        f"{epoch_micros('trans_date')} AS micros",
        f"{time_bucket('micros', window)} AS slot",
    )
    group_keys = [*keys, "slot", "terminal_city"]
    candidates = materialize(_filter_multi_city_candidates(slotted_facts, keys))
    city_intervals = aggregate_by(
        candidates, group_keys, "min(micros) AS first_use", "max(micros) AS last_use"
    )
    flag_bounds = allow_skew_split(
        _with_neighbour_bounds(city_intervals, window, keys)
        .filter("shares_slot OR first_use <= flag_until OR last_use >= flag_from")
        .selectExpr(*group_keys, "shares_slot", "flag_until", "flag_from")
    )
    joined = candidates.join(flag_bounds.hint("merge"), group_keys)
    return joined.filter(
        "shares_slot OR micros <= flag_until OR micros >= flag_from"
    ).selectExpr(*enriched_facts.columns)


def _filter_multi_city_candidates(
    slotted_facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep transactions whose time bucket, including its overlap, contains more than one city.

    The Bloom filter admits a few false positives, but both transactions of a matching pair are kept.
    """
    bucket, prev_slot_bucket, next_slot_bucket = (
        f"shiftright(slot + {offset}, {_TIME_BUCKET_BITS})" for offset in (0, -1, 1)
    )
    overlapping_buckets = f"IF({prev_slot_bucket} = {next_slot_bucket}, array({bucket}), array({prev_slot_bucket}, {next_slot_bucket}))"
    bucket_cities = slotted_facts.selectExpr(
        "*", f"explode({overlapping_buckets}) AS stretch_no"
    ).selectExpr(
        f"xxhash64({', '.join(keys)}, stretch_no) AS stretch",
        "xxhash64(terminal_city) AS city",
    )
    multi_city_buckets = (
        aggregate_by(bucket_cities, ["stretch"], "min(city) != max(city) AS is_mixed")
        .filter("is_mixed")
        .select("stretch")
    )
    bucketed_facts = slotted_facts.selectExpr(
        "*", f"xxhash64({', '.join(keys)}, {bucket}) AS stretch"
    )
    return bloom_prefilter(
        bucketed_facts, materialize(multi_city_buckets), "stretch"
    ).drop("stretch")


def _with_neighbour_bounds(
    city_intervals: DataFrame, window: timedelta, keys: Sequence[str]
) -> DataFrame:
    """Keep intervals that have another in the same or an adjacent slot, and add the time bounds for flagging.

    Transactions up to ``flag_until`` or from ``flag_from`` onward are within ``window`` of one in another city.
    """
    primary_block, *adjacent_blocks = (
        f"shiftright(slot + {offset}, {_BLOCK_BITS})" for offset in (0, -1, 1)
    )
    window_by_end = (
        f"OVER (PARTITION BY {', '.join(keys)}, block ORDER BY last_use, terminal_city)"
    )
    window_by_start = f"OVER (PARTITION BY {', '.join(keys)}, block ORDER BY first_use, terminal_city)"
    return (
        city_intervals.selectExpr(
            "*",
            f"posexplode(array_distinct(array({primary_block}, {', '.join(adjacent_blocks)}))) AS (lent, block)",
        )
        .selectExpr(
            "*",
            f"least(slot - lag(slot) {window_by_end}, lead(slot) {window_by_end} - slot) AS slots_to_nearest",
            f"{_nearest_other_city_sql('lag', 'last_use', window_by_end)} + {to_micros(window)} AS flag_until",
        )
        .filter("slots_to_nearest <= 1")
        .selectExpr(
            "*",
            "slots_to_nearest = 0 AS shares_slot",
            f"{_nearest_other_city_sql('lead', 'first_use', window_by_start)} - {to_micros(window)} AS flag_from",
        )
        .filter("lent = 0")
    )


def _nearest_other_city_sql(offset_fn: str, time_column: str, window_spec: str) -> str:
    """Build the lag or lead expression for the nearest timestamp in another city.

    If the nearest interval is in the same city, the second nearest is in another city or too distant to matter.
    """
    return f"IF({offset_fn}(terminal_city) {window_spec} != terminal_city, {offset_fn}({time_column}) {window_spec}, {offset_fn}({time_column}, 2) {window_spec})"
