"""Identify the time slots and partitions that new facts can affect."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame

from cardvigil.functions.times import (
    date_literal,
    date_sequence,
    epoch_micros,
    from_epoch_micros,
    to_micros,
    time_bucket,
)
from cardvigil.operators.bloom import bloom_prefilter
from cardvigil.runtime.frames import collect_distinct_dates, aggregate_by
from cardvigil.runtime.scratch import materialize

MAX_DATE_RANGES = 32

_EPOCH = date(1970, 1, 1)


class AffectedTimeSlots:
    """The time slots within ``reach`` slots of a new fact, per key.

    On ``whole_days``, every key and slot is treated as affected, so individual slots are not enumerated.
    This applies to the `MAX_DATE_RANGES` longest consecutive ranges; the rest are handled like any other day.

    Attributes:
        days: The days that the slots overlap. Only these partitions need to be read or rewritten.
    """

    def __init__(
        self,
        new_facts: DataFrame,
        key: str,
        slot_width: timedelta,
        reach: int,
        whole_days: Collection[date] = (),
    ):
        self._key, self._width = key, slot_width
        date_ranges = _find_consecutive_date_ranges(whole_days)[:MAX_DATE_RANGES]
        self._spans = [self._span(start, end) for start, end in date_ranges]
        is_whole_day = " OR ".join(
            f"trans_day BETWEEN {date_literal(start)} AND {date_literal(end)}"
            for start, end in date_ranges
        )
        partial_day_facts = new_facts.filter(
            f"{key} IS NOT NULL AND trans_date IS NOT NULL AND NOT ({is_whole_day or 'false'})"
        )
        expanded_slots = (
            self._slotted(partial_day_facts, "trans_date")
            .selectExpr(key, "slot", f"explode(sequence({-reach}, {reach})) AS step")
            .selectExpr(key, "slot + step AS slot", "abs(step) AS distance")
        )
        self._slots = materialize(
            aggregate_by(expanded_slots, [key, "slot"], "min(distance) AS distance")
        )

        slot_ranges = self._slots.selectExpr("slot AS low", "slot AS high").distinct()
        for low, high in self._spans:
            slot_ranges = slot_ranges.union(
                new_facts.sparkSession.sql(f"SELECT {low - reach}L, {high + reach}L")
            )
        start_time, end_time = map(
            from_epoch_micros,
            (
                f"low * {to_micros(slot_width)}",
                f"(high + 1) * {to_micros(slot_width)} - 1",
            ),
        )
        self.days = collect_distinct_dates(
            slot_ranges, f"explode({date_sequence(start_time, end_time)})"
        )

    def inside(self, df: DataFrame, time_column: str, reach: int) -> DataFrame:
        """Return rows within ``reach`` slots of a new fact with the same key. Whole days are scanned separately."""
        in_range = self._is_spanned(time_column, reach)
        slots = self._slots.filter(f"distance <= {reach}")
        df = df.filter(f"{self._key} IS NOT NULL")
        remaining_df = self._slotted(df.filter(f"NOT {in_range}"), time_column)
        # Spark would push a semi-join below the Bloom filter. Slots are distinct, so an inner join is equivalent.
        matched_df = bloom_prefilter(
            remaining_df, slots, f"xxhash64({self._key}, slot)"
        ).join(slots, [self._key, "slot"])
        return df.filter(in_range).unionByName(matched_df.select(*df.columns))

    def outside(self, df: DataFrame, time_column: str, reach: int) -> DataFrame:
        """Return the rows that `inside` excludes."""
        in_range = f"{self._key} IS NOT NULL AND {self._is_spanned(time_column, reach)}"
        remaining_df = self._slotted(
            df.filter(f"({in_range}) IS NOT TRUE"), time_column
        )
        return remaining_df.join(
            self._slots.filter(f"distance <= {reach}"), [self._key, "slot"], "left_anti"
        ).drop("slot")

    def _span(self, start_date: date, end_date: date) -> tuple[int, int]:
        """Return the first and last slot of an inclusive date range."""
        end_offset = end_date - _EPOCH + timedelta(days=1, microseconds=-1)
        return (start_date - _EPOCH) // self._width, end_offset // self._width

    def _is_spanned(self, time_column: str, reach: int) -> str:
        def get_slot_start(slot: int) -> str:
            return from_epoch_micros(f"{slot * to_micros(self._width)}L")

        predicates = (
            f"{time_column} >= {get_slot_start(low - reach)} AND {time_column} < {get_slot_start(high + reach + 1)}"
            for low, high in self._spans
        )
        return f"({' OR '.join(predicates) or 'false'})"

    def _slotted(self, df: DataFrame, time_column: str) -> DataFrame:
        return df.selectExpr(
            "*", f"{time_bucket(epoch_micros(time_column), self._width)} AS slot"
        )


def _find_consecutive_date_ranges(days: Collection[date]) -> list[list[date]]:
    """Return the start and end date of each range of consecutive days, longest range first."""
    date_ranges: list[list[date]] = []
    for day in sorted(days):
        if date_ranges and (day - date_ranges[-1][1]).days == 1:
            date_ranges[-1][1] = day
        else:
            date_ranges.append([day, day])
    return sorted(date_ranges, key=lambda date_range: date_range[0] - date_range[1])
