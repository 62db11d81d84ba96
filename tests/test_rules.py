from datetime import timedelta
from decimal import Decimal
from itertools import groupby
from random import Random

import pytest

from cardvigil.rules.cities import flag_different_cities
from cardvigil.rules.guessing import flag_amount_guessing, find_guessing_chains
from cardvigil.rules.screening import (
    RULE_LABELS,
    RuleInputs,
    RuleSettings,
    RuleEvaluator,
)
from cardvigil.runtime.frames import create_local_df
from tests.made_up import MICROSECOND, make_timestamp, day, create_df
from tests.support import assert_same_rows, collect_row_counts

WINDOW = timedelta(minutes=20)
HOUR = timedelta(hours=1)
ATTEMPT_COLUMNS = {
    "card_key": "string",
    "trans_date": "timestamp_ntz",
    "trans_id": "string",
    "amt": "decimal(18,2)",
    "oper_result": "string",
}
OPER_RESULT_BY_CODE = {"R": "REJECT", "S": "SUCCESS", "T": "TIMEOUT", "-": None}

# Each case lists attempts as seconds:amount:result, then the 1-based positions expected to be flagged.
AMOUNT_GUESSING_CASES = {
    "exactly in time": ("0:400:R 300:300:R 600:200:R 1200:100:S", "1234"),
    "a microsecond late": ("0:400:R 300:300:R 600:200:R 1200.000001:100:S", ""),
    "equal amounts": ("0:400:R 60:300:R 120:300:R 180:100:S", ""),
    "unknown amount": ("0:500:R 1:400:R 60::R 120:200:R 180:100:S", ""),
    "no success": ("0:400:R 60:300:R 120:200:R 180:100:R", ""),
    "other results inside": ("0:600:R 1:500:T 2:400:R 3:300:- 4:200:R 5:100:S", "1356"),
    "success in the middle": ("0:500:R 60:400:S 120:300:R 180:200:R 240:100:S", "1345"),
    "two final successes": ("0:500:R 60:400:R 120:300:R 180:200:S 240:100:S", "1235"),
    "longer than the window": (
        "0:500:R 900:400:R 1080:300:R 1260:200:R 1440:100:S",
        "2345",
    ),
    "overlapping": (
        "0:600:R 300:500:R 600:400:R 900:300:S 1260:200:R 1320:100:S",
        "123456",
    ),
    "all at once": ("0:400:R 0:300:R 0:200:R 0:100:S", "1234"),
}


def test_amount_guessing_edge_cases(spark):
    rows = []
    for card, (attempts, _) in AMOUNT_GUESSING_CASES.items():
        for position, attempt in enumerate(attempts.split(), start=1):
            seconds, amount, result = attempt.split(":")
            timestamp = make_timestamp(1) + timedelta(seconds=float(seconds))
            rows.append(
                (
                    card,
                    timestamp,
                    str(position),
                    Decimal(amount) if amount else None,
                    OPER_RESULT_BY_CODE[result],
                )
            )
    flagged_df = flag_amount_guessing(
        create_local_df(spark, rows, ATTEMPT_COLUMNS), WINDOW, 3
    )
    expected = [
        (card, position)
        for card, (_, positions) in AMOUNT_GUESSING_CASES.items()
        for position in positions
    ]
    assert_same_rows(collect_row_counts(flagged_df, "card_key", "trans_id"), expected)


@pytest.mark.parametrize(("seed", "min_rejects"), [(1, 3), (2, 1), (3, 5)])
def test_amount_guessing_matches_brute_force(spark, seed, min_rejects):
    rng, rows = Random(seed), []
    for card, n_attempts in (
        ("hot", 2500),
        ("warm", 400),
        *((f"cold {n}", 12) for n in range(20)),
    ):
        timestamp, amount = make_timestamp(1), 100_000
        for _ in range(n_attempts):
            timestamp += timedelta(minutes=rng.choice([0, 0, 0, 1, 2, 5, 10]))
            amount -= rng.random() < 0.9
            nullable_amount = Decimal(amount) if rng.random() < 0.98 else None
            rows.append(
                (
                    card,
                    timestamp,
                    f"{len(rows):05d}",
                    nullable_amount,
                    OPER_RESULT_BY_CODE[rng.choice("RRRRSST-")],
                )
            )

    expected = set()
    for _, attempts in groupby(rows, key=lambda row: row[0]):
        attempts = list(attempts)
        for start, first in enumerate(attempts):
            chain, longest_match = [first], []
            for row in attempts[start + 1 :]:
                if (
                    None in (row[3], chain[-1][3])
                    or row[3] >= chain[-1][3]
                    or row[1] - first[1] > WINDOW
                ):
                    break
                chain.append(row)
                rejected_ids = [
                    attempt[2] for attempt in chain if attempt[4] == "REJECT"
                ]
                if row[4] == "SUCCESS" and len(rejected_ids) >= min_rejects:
                    longest_match = [*rejected_ids, row[2]]
            expected.update(longest_match)

    rng.shuffle(rows)
    flagged_df = flag_amount_guessing(
        create_local_df(spark, rows, ATTEMPT_COLUMNS), WINDOW, min_rejects
    )
    assert len(expected) > 100
    assert_same_rows(
        collect_row_counts(flagged_df, "trans_id"),
        [(trans_id,) for trans_id in expected],
    )


def test_guessing_chain_spans_multiple_segments(spark):
    rows = [
        (
            "card",
            make_timestamp(1),
            f"{n:04d}",
            Decimal(5000 - n),
            "REJECT" if n < 2999 else "SUCCESS",
        )
        for n in range(3000)
    ]
    chains_df = find_guessing_chains(
        create_local_df(spark, rows, ATTEMPT_COLUMNS), WINDOW, 3
    )
    assert_same_rows(
        collect_row_counts(
            chains_df, "first_trans_id", "attempts", "rejects", "taken_amt"
        ),
        [("0000", 3000, 2999, 2001)],
    )


@pytest.mark.parametrize("window", [HOUR, timedelta(minutes=15)])
def test_different_cities_matches_brute_force(spark, window):
    rng = Random(4)
    rows = [
        (
            row_id,
            rng.choice([*"abcdef", None]),
            make_timestamp(1)
            + timedelta(minutes=15 * rng.randrange(400))
            + rng.choice([-1, 0, 0, 1]) * MICROSECOND,
            rng.choice(["Омск"] * 6 + ["ОМСК", "Тула", None]),
        )
        for row_id in range(1500)
    ]
    non_null_rows = [row for row in rows if None not in row]
    expected = [
        (row_id,)
        for row_id, passport, timestamp, city in non_null_rows
        if any(
            passport == other[1]
            and city != other[3]
            and abs(timestamp - other[2]) <= window
            for other in non_null_rows
        )
    ]
    columns = {
        "id": "int",
        "passport": "string",
        "trans_date": "timestamp_ntz",
        "terminal_city": "string",
    }
    assert 100 < len(expected) < len(non_null_rows)
    assert_same_rows(
        collect_row_counts(
            flag_different_cities(create_local_df(spark, rows, columns), window), "id"
        ),
        expected,
    )


@pytest.fixture
def papers(spark):
    """Return rule inputs for three clients who each pay one microsecond before and exactly at the start of day 10."""
    owner_columns = dict.fromkeys(
        ["card_key", "client_id", "passport", "fio", "phone"], "string"
    )
    expiry_by_client = {
        "blocked": {"valid_to": day(10)},
        "expired": {"passport_valid_to": day(10)},
        "both": {"passport_valid_to": day(10)},
    }
    timestamps = [
        make_timestamp(10, "00:00") - MICROSECOND,
        make_timestamp(10, "00:00"),
    ]
    blacklist_entries = [
        ("blocked", day(10)),
        ("blocked", day(10)),
        ("blocked", day(11)),
        ("both", day(25)),
        (None, day(1)),
    ]
    return RuleInputs(
        facts=create_local_df(
            spark,
            [
                (name, timestamp, f"{name} {timestamp}", None, None)
                for name in expiry_by_client
                for timestamp in timestamps
            ],
            ATTEMPT_COLUMNS,
        ),
        owners=create_df(
            spark,
            {**owner_columns, "valid_to": "date", "passport_valid_to": "date"},
            [
                dict.fromkeys(owner_columns, name) | dates
                for name, dates in expiry_by_client.items()
            ],
        ),
        blacklist=create_local_df(
            spark, blacklist_entries, {"passport_num": "string", "entry_dt": "date"}
        ),
    )


@pytest.mark.parametrize(
    ("rule", "settings", "passports"),
    [
        ("expired_contract", RuleSettings(), ["blocked"]),
        ("bad_passport", RuleSettings(), ["blocked", "blocked", "both"]),
        (
            "bad_passport",
            RuleSettings(any_invalid_passport=True),
            ["blocked", "expired", "both"],
        ),
    ],
)
def test_documents_become_invalid_at_midnight(papers, rule, settings, passports):
    report_df = RuleEvaluator.since(papers, day(1), settings).report(day(20), [rule])
    expected = [
        (
            make_timestamp(10, "00:00"),
            passport,
            RULE_LABELS[rule],
            make_timestamp(20, "00:00"),
        )
        for passport in passports
    ]
    assert_same_rows(
        collect_row_counts(
            report_df, "event_dt", "passport", "event_type", "report_dt"
        ),
        expected,
    )


def test_report_excludes_events_before_cutoff(papers):
    assert (
        RuleEvaluator.since(papers, day(11))
        .report(day(20), ["bad_passport", "expired_contract"])
        .isEmpty()
    )
