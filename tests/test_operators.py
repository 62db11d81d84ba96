"""Test generic operators against brute-force results on random rows with a hot key and many tied timestamps."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise, product
from random import Random

import pytest

from cardvigil.operators.bloom import BloomFilter
from cardvigil.operators.periods import (
    point_in_time_join,
    merge_adjacent,
    temporal_left_join,
)
from cardvigil.operators.sessions import with_session_no
from cardvigil.operators.similarity import find_one_edit_pairs
from cardvigil.operators.timeline import Timeline
from cardvigil.runtime.frames import create_local_df
from tests.made_up import MICROSECOND, make_timestamp, day
from tests.support import assert_same_rows, collect_row_counts

EVENT_COLUMNS = {
    "key": "string",
    "time": "timestamp_ntz",
    "id": "string",
    "value": "int",
}


@pytest.fixture(scope="module")
def events():
    rng = Random(3)
    return [
        (
            rng.choice(
                ["hot"] * 8 + ["warm"] * 2 + [f"cold {rng.randrange(30)}"] * 3 + [None]
            ),
            make_timestamp(1)
            + rng.choice([0, 0, rng.randrange(60)]) * timedelta(minutes=5)
            + rng.randrange(2) * MICROSECOND,
            str(i) if i else "",
            rng.randrange(100),
        )
        for i in range(1500)
    ] + [("hot", None, "timeless", 1)]


def group_by_key(events):
    grouped = defaultdict(list)
    for key, timestamp, event_id, value in events:
        if key and timestamp:
            grouped[key].append((timestamp, event_id, value))
    return [sorted(rows) for rows in grouped.values()]


@pytest.fixture(scope="module")
def timeline(spark, events):
    return Timeline(
        create_local_df(spark, events, EVENT_COLUMNS), ["key"], "time", "id"
    )


def test_hot_key_is_split_even_within_one_timestamp(timeline, events):
    max_tied_rows = max(
        Counter((key, timestamp) for key, timestamp, *_ in events).values()
    )
    assert (
        max(collect_row_counts(timeline.segmented(), "key", "segment").values())
        < max_tied_rows / 2
    )


def test_lag_crosses_segment_boundaries(timeline, events):
    expected = [
        pair
        for rows in group_by_key(events)
        for pair in pairwise([None, *(event_id for _, event_id, _ in rows)])
    ]
    assert_same_rows(
        collect_row_counts(timeline.with_previous({"earlier": "id"}), "earlier", "id"),
        expected,
    )


def test_trailing_sums_cross_segment_boundaries(timeline, events):
    windows = [timedelta(minutes=5), timedelta(hours=2)]
    expected = [
        (
            event_id,
            *(
                sum(
                    value
                    for other_ts, _, value in rows
                    if event_ts - window <= other_ts < event_ts
                )
                for window in windows
            ),
            min(
                (
                    (event_ts - other_ts) // MICROSECOND
                    for other_ts, _, _ in rows
                    if other_ts < event_ts
                ),
                default=None,
            ),
        )
        for rows in group_by_key(events)
        for event_ts, event_id, _ in rows
    ]
    sums_df = timeline.with_trailing_sums(
        {"short": ("value", windows[0]), "long": ("value", windows[1])}
    )
    assert_same_rows(
        collect_row_counts(sums_df, "id", "short", "long", "micros - previous_micros"),
        expected,
    )


def test_empty_timeline_returns_no_rows(spark):
    timeline = Timeline(
        create_local_df(spark, [], EVENT_COLUMNS), ["key"], "time", "id"
    )
    assert timeline.with_trailing_sums(
        {"total": ("value", timedelta(hours=1))}
    ).isEmpty()


@pytest.mark.parametrize(
    "max_gap", [timedelta(minutes=5), timedelta(minutes=5) - MICROSECOND]
)
def test_sessionization_matches_brute_force(spark, events, max_gap):
    expected = []
    for rows in group_by_key(events):
        session_no = 0
        for prev_row, row in pairwise([None, *rows]):
            session_no += prev_row is None or row[0] - prev_row[0] > max_gap
            expected.append((row[1], session_no))
    sessions_df = with_session_no(
        create_local_df(spark, events, EVENT_COLUMNS), ["key"], max_gap, "time"
    )
    assert_same_rows(collect_row_counts(sessions_df, "id", "session_no"), expected)


def test_one_edit_pairs_match_brute_force(spark):
    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    words = sorted(
        "".join(letters)
        for size in range(1, 5)
        for letters in product("aя🙂", repeat=size)
    )
    words_df = create_local_df(
        spark,
        [*((1, word) for word in words * 2), (2, "a")],
        {"block": "int", "word": "string"},
    )
    expected = [
        pair
        for pair in combinations(words, 2)
        if is_one_edit_apart(*sorted(pair, key=len))
    ]
    assert_same_rows(
        collect_row_counts(
            find_one_edit_pairs(words_df, ["block"], "word"), "text_a", "text_b"
        ),
        expected,
    )


def create_periods_df(spark, value_col, rows):
    columns = {
        "key": "string",
        value_col: "string",
        "effective_from": "date",
        "effective_to": "date",
    }
    return create_local_df(
        spark,
        [(key, value, day(start), day(end)) for key, value, start, end in rows],
        columns,
    )


def test_temporal_left_join_keeps_unmatched_periods(spark):
    left_df = create_periods_df(
        spark,
        "own",
        [
            ("a", "x", 1, 20),
            ("b", "y", 1, 5),
            (None, "z", 1, 5),
            ("a", "dayless", 4, 4),
        ],
    )
    right_df = create_periods_df(
        spark,
        "found",
        [
            ("a", "p", 3, 6),
            ("a", "dayless", 6, 6),
            ("a", "q", 6, 9),
            ("a", "r", 12, 15),
        ],
    )
    periods = [
        (None, 1, 3),
        ("p", 3, 6),
        ("q", 6, 9),
        (None, 9, 12),
        ("r", 12, 15),
        (None, 15, 20),
    ]
    expected = [
        *(("x", *period) for period in periods),
        ("y", None, 1, 5),
        ("z", None, 1, 5),
    ]
    joined_df = temporal_left_join(left_df, right_df, "key")
    assert_same_rows(
        collect_row_counts(
            joined_df, "own", "found", "day(effective_from)", "day(effective_to)"
        ),
        expected,
    )
    merged_df = merge_adjacent(joined_df.filter("found IS NOT NULL"), ["own"])
    assert_same_rows(
        collect_row_counts(merged_df, "day(effective_from)", "day(effective_to)"),
        [(3, 9), (12, 15)],
    )


def test_point_in_time_join_includes_start_and_excludes_end(spark):
    df = create_local_df(
        spark,
        [("a", day(2)), ("a", day(3)), ("a", day(6)), ("a", None)],
        {"key": "string", "on_day": "date"},
    )
    joined_df = point_in_time_join(
        df,
        create_periods_df(spark, "found", [("a", "p", 3, 6)]),
        "key",
        "on_day",
        "left",
    )
    assert_same_rows(
        collect_row_counts(joined_df, "day(on_day)", "found"),
        [(2, None), (3, "p"), (6, None), (None, None)],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(120_000).selectExpr("id", "string(id) AS value")
    bloom_filter = BloomFilter.of(
        values_df.filter("id < 20000"), "value", capacity=20_000
    )
    match_counts = collect_row_counts(
        BloomFilter.from_table(bloom_filter.words).might_contain(values_df, "value"),
        "id < 20000",
    )
    assert match_counts[True,] == 20_000
    assert match_counts[False,] < 300
