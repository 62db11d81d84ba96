"""Skew-resistant window operations over each key's time-ordered rows.

A window partitioned by key puts a hot key, such as a shared corporate card, into a single task.
`Timeline` range-partitions such a key into segments of roughly equal size, and windows then run
per key and segment. Boundaries come from the data distribution rather than fixed time intervals,
so even a burst with one timestamp is split. Other keys are not split, and rows are shuffled once.

Boundaries are estimated from a fixed-size sample. They affect only partitioning, never the results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvigil.functions.times import epoch_micros, to_micros
from cardvigil.runtime.frames import create_local_df, aggregate_by

SEGMENTS_PER_PARTITION = 4
MAX_SEGMENTS = 16_384
SAMPLES_PER_SEGMENT = 16

# Offsets from a row's timestamp, in half microseconds: its own position, and where it enters the trailing windows.
_STANDS, _ENTERS = 0, 1

TrailingSums = Mapping[str, tuple[str, timedelta]]
"""Maps each output column to the non-null expression to sum and its lookback duration."""


class Timeline:
    """Rows ordered per key by a timestamp and a string tiebreaker that is unique within the key.

    Rows with a null key or timestamp cannot be ordered and are dropped. All results include the
    timestamp as ``micros``. The input is scanned to find segment boundaries, so pass a materialized table.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], time: str, tiebreak: str):
        self._keys = list(keys)
        self._tiebreak = tiebreak
        non_null_df = rows.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in (*keys, time))
        )
        self._rows = non_null_df.selectExpr("*", f"{epoch_micros(time)} AS micros")
        self._large_keys = self._probe()

    @property
    def segment_order(self) -> str:
        """The window specification that orders rows within each segment."""
        return f"PARTITION BY {', '.join(self._keys)}, segment ORDER BY micros, {self._tiebreak}"

    def segmented(self) -> DataFrame:
        """Add each row's ``segment`` number and an ``is_split`` flag for keys with multiple segments."""
        return self._locate("segment", [0]).selectExpr(
            *self._rows.columns, "is_split", "segment"
        )

    def with_previous(self, columns: Mapping[str, str]) -> DataFrame:
        """Add values from the key's previous row; ``columns`` maps output names to source columns.

        A boundary is the last row of its segment, so only that row needs to be replicated to the next segment.
        """
        segments_sql = f"IF(get(cuts, home) = {self._position(0)}, array(home, home + 1), array(home))"
        return (
            self._locate("home", [0])
            .selectExpr(
                *self._rows.columns, f"posexplode({segments_sql}) AS (lent, segment)"
            )
            .selectExpr(
                "*",
                *(
                    f"lag({source}) OVER ({self.segment_order}) AS {alias}"
                    for alias, source in columns.items()
                ),
            )
            .filter("lent = 0")
            .drop("lent", "segment")
        )

    def with_trailing_sums(self, sums: TrailingSums) -> DataFrame:
        """Add trailing sums over the key's strictly earlier rows, and their latest time as ``previous_micros``.

        Each sum is the difference of two running totals: values that have entered the lookback window
        and values that have left it. The cost is therefore independent of the window's row count.
        A row is replicated to any other segment in which it enters or leaves a window, and each segment
        starts from the net total of the preceding segments.
        """

        def window_older_than(lookback: timedelta) -> str:
            frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {to_micros(lookback) + 1} PRECEDING"
            return f"OVER (PARTITION BY {', '.join(self._keys)}, segment ORDER BY micros {frame})"

        replicated_df = self._movements(sums)
        preceding_window = window_older_than(timedelta(0))
        # Shuffle and sort before widening the rows with two delta columns per sum.
        sorted_df = replicated_df.repartition(
            *self._keys, "segment"
        ).sortWithinPartitions(*self._keys, "segment", "micros")
        segment_sums_df = (
            _with_sum_deltas(sorted_df, sums)
            .selectExpr(
                "*",
                f"max(entered_at) {preceding_window} AS previous_micros",
                *(
                    f"nvl(sum({name}_in) {preceding_window}, 0) - nvl(sum({name}_out) {window_older_than(lookback)}, 0) AS {name}"
                    for name, (_, lookback) in sums.items()
                ),
            )
            .filter("at_home")
        )
        # Safe to broadcast: there is one balance per segment of a split key, so MAX_SEGMENTS bounds the row count.
        balances_df = F.broadcast(self._opening_balances(replicated_df, sums))
        return segment_sums_df.join(
            balances_df, [*self._keys, "segment"], "left"
        ).selectExpr(
            *self._rows.columns,
            "greatest(previous_micros, opening_micros) AS previous_micros",
            *(f"{name} + nvl(opening_{name}, 0) AS {name}" for name in sums),
        )

    def _movements(self, sums: TrailingSums) -> DataFrame:
        """Emit each row once per segment that contains it or in which it enters or leaves a trailing window.

        ``first_offset`` and ``last_offset`` give the segment's bounds relative to the row.
        """
        offsets = sorted(
            {
                _STANDS,
                _ENTERS,
                *(_window_exit_offset(lookback) for _, lookback in sums.values()),
            }
        )

        def first_offset_after(boundary: str) -> str:
            return f"{boundary}.tick - 2 * micros + IF({boundary}.tiebreak < {self._tiebreak}, 0, 1)"

        # Keep only a row's smallest offset per segment. A filter would be pushed down into the binary search.
        is_min_offset = "previous_offset IS NULL OR previous_offset < first_offset"
        return (
            self._locate("found", offsets)
            .selectExpr(
                "*",
                f"greatest({first_offset_after('get(cuts, found - 1)')}, 0) AS first_offset",
                f"least({first_offset_after('get(cuts, found)')} - 1, {offsets[-1]}) AS last_offset",
            )
            .selectExpr(
                *self._rows.columns,
                "is_split",
                "first_offset",
                "last_offset",
                f"explode(IF({is_min_offset}, array(found), NULL)) AS segment",
            )
        )

    def _opening_balances(
        self, replicated_df: DataFrame, sums: TrailingSums
    ) -> DataFrame:
        keys_sql = ", ".join(self._keys)
        preceding_window = f"OVER (PARTITION BY {keys_sql} ORDER BY segment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return aggregate_by(
            _with_sum_deltas(replicated_df.filter("is_split"), sums),
            [*self._keys, "segment"],
            "max(entered_at) AS entered_at",
            *(f"sum({name}_in) - sum({name}_out) AS {name}" for name in sums),
        ).selectExpr(
            *self._keys,
            "segment",
            f"max(entered_at) {preceding_window} AS opening_micros",
            *(f"sum({name}) {preceding_window} AS opening_{name}" for name in sums),
        )

    def _probe(self) -> dict[tuple, list[tuple[int, str]]]:
        """Return the sampled (timestamp, tiebreaker) pairs of each key that is too large for one segment."""
        num_partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sample_size = (
            min(SEGMENTS_PER_PARTITION * num_partitions, MAX_SEGMENTS)
            * SAMPLES_PER_SEGMENT
        )
        sample_df = self._rows.sample(
            sample_size / max(self._rows.count(), sample_size), seed=0
        )
        samples_by_key = defaultdict(list)
        for *key, micros, tiebreak in sample_df.selectExpr(
            *self._keys, "micros", self._tiebreak
        ).collect():
            samples_by_key[tuple(key)].append((micros, tiebreak))
        return {
            key: samples
            for key, samples in samples_by_key.items()
            if len(samples) > SAMPLES_PER_SEGMENT
        }

    def _position(self, offset: int | str) -> str:
        """Build SQL for a sort position in half microseconds; an odd offset falls strictly between two timestamps."""
        return (
            f"named_struct('tick', 2 * micros + {offset}, 'tiebreak', {self._tiebreak})"
        )

    def _locate(self, segment_col: str, offsets: Sequence[int]) -> DataFrame:
        """Add the boundaries as ``cuts``, ``is_split``, and the segment at each row's ``offset`` as ``segment_col``.

        Rows of a split key are emitted once per offset, along with ``previous_offset``. Offsets must be ascending.
        """
        boundaries = {}
        for key, samples in self._large_keys.items():
            positions = sorted(
                (2 * micros + offset, tiebreak)
                for micros, tiebreak in samples
                for offset in offsets
            )
            boundaries[key] = positions[
                SAMPLES_PER_SEGMENT - 1 : -1 : SAMPLES_PER_SEGMENT
            ]

        column_types = dict(self._rows.dtypes) | {
            "cuts": "array<struct<tick: bigint, tiebreak: string>>"
        }
        schema = {name: column_types[name] for name in (*self._keys, "cuts")}
        boundaries_df = create_local_df(
            self._rows.sparkSession,
            [(*key, bounds) for key, bounds in boundaries.items()],
            schema,
        )
        # Safe to broadcast: at most about MAX_SEGMENTS boundaries per offset across all keys, for any input size.
        df = self._rows.join(F.broadcast(boundaries_df), self._keys, "left").selectExpr(
            "*", "cuts IS NOT NULL AS is_split"
        )
        if len(offsets) > 1:
            offset_pairs = pairwise(["NULL", *offsets])
            offset_structs = [
                f"struct(bigint({previous}) AS previous_offset, {offset}L AS offset)"
                for previous, offset in offset_pairs
            ]
            df = df.selectExpr(
                "*",
                f"inline(IF(is_split, array({', '.join(offset_structs)}), array({offset_structs[0]})))",
            )
        position_sql = self._position("offset" if len(offsets) > 1 else offsets[0])
        passthrough_cols = [*df.columns, "place"]
        df = df.selectExpr("*", f"{position_sql} AS place", f"0 AS {segment_col}")

        # Unroll the binary search so that it stays in whole-stage codegen. A separate search per offset
        # would make the generated code too large for the JVM to compile.
        for power in reversed(
            range(max(map(len, boundaries.values()), default=0).bit_length())
        ):
            step_sql = (
                f"IF(get(cuts, {segment_col} + {2**power - 1}) < place, {2**power}, 0)"
            )
            df = df.selectExpr(
                *passthrough_cols, f"{segment_col} + {step_sql} AS {segment_col}"
            )
        return df


def _window_exit_offset(lookback: timedelta) -> int:
    return 2 * to_micros(lookback) + 1


def _with_sum_deltas(replicated_df: DataFrame, sums: TrailingSums) -> DataFrame:
    """Add columns for the amounts a row adds to and subtracts from each sum within its segment."""

    def is_in_segment(offset: int) -> str:
        return f"first_offset <= {offset} AND last_offset >= {offset}"

    return replicated_df.selectExpr(
        "* EXCEPT (first_offset, last_offset)",
        f"{is_in_segment(_STANDS)} AS at_home",
        f"IF({is_in_segment(_ENTERS)}, micros, NULL) AS entered_at",
        *(
            f"IF({is_in_segment(_ENTERS)}, {expr}, 0) AS {name}_in"
            for name, (expr, _) in sums.items()
        ),
        *(
            f"IF({is_in_segment(_window_exit_offset(lookback))}, {expr}, 0) AS {name}_out"
            for name, (expr, lookback) in sums.items()
        ),
    )
