import json
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from cardvigil.dataset import Dataset
from cardvigil.loads.blacklist import load_blacklist
from cardvigil.loads.dimensions import load_bank_snapshots, load_terminals
from cardvigil.loads.sql import TERMINAL_HISTORY_WITH_REMOVALS_SQL
from cardvigil.loads.staging import overwrite_staging
from cardvigil.loads.transactions import load_transactions
from cardvigil.loads.validation import DeliveryValidationError
from cardvigil.plans.feeds import load_deliveries
from cardvigil.specs import ACCOUNTS, TERMINALS
from cardvigil.warehouse.layout import UnknownFeed
from tests.made_up import (
    make_timestamp,
    day,
    delivered,
    entry,
    create_df,
    make_transaction,
    terminal,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_row_counts,
)


def get_quarantine_reasons(warehouse, key):
    return [
        (json.loads(row.record).get(key), row.reason)
        for row in warehouse.quarantine.read().collect()
    ]


def test_deduplicates_transactions_and_quarantines_invalid_rows(spark, warehouse):
    first_batch = [
        make_transaction("same", make_timestamp(1), 1, "5,0"),
        make_transaction("same", make_timestamp(1), 1, "5.00 RUB"),
        make_transaction("disputed", make_timestamp(1), 1, "1"),
        make_transaction("disputed", make_timestamp(1), 1, "2"),
        make_transaction("disputed", make_timestamp(1), 2, "2"),
        make_transaction("empty", None, 1, None, card_num=None),
        make_transaction("mended", make_timestamp(1), 1, "n/a"),
        make_transaction(None, make_timestamp(1), 1),
        make_transaction("wide", make_timestamp(1), 1, terminal="ЖЖЖЖЖЖ"),
    ]
    second_batch = [
        make_transaction("same", make_timestamp(1), 3, "6"),
        make_transaction("empty", None, 3, None, card_num=None),
        make_transaction("mended", make_timestamp(1), 3),
    ]
    load_transactions(warehouse, delivered(spark, "transactions", first_batch), "first")
    load_transactions(
        warehouse, delivered(spark, "transactions", second_batch), "second"
    )

    expected_facts = [
        ("same", 5, 1),
        ("disputed", 2, 2),
        ("empty", None, 1),
        ("mended", 10, 3),
    ]
    assert_same_rows(
        collect_row_counts(
            warehouse.transactions.read(), "trans_id", "amt", "day(batch_date)"
        ),
        expected_facts,
    )
    assert_same_rows(
        get_quarantine_reasons(warehouse, "transaction_id"),
        [
            *[("disputed", "conflicting_rows")] * 2,
            ("mended", "bad_number:amount"),
            (None, "null_key:transaction_id"),
            ("wide", "too_long:terminal"),
            ("same", "contradicts_fact"),
        ],
    )


def test_blacklist_keeps_duplicates_from_first_batch_only(spark, warehouse):
    first_batch = [
        entry("a", 1, 1),
        entry("a", 1, 1),
        entry(None, None, 1),
        entry("x" * 16, 1, 1),
    ]
    second_batch = [
        entry("a", 1, 2),
        entry("a ", 1, 2),
        entry("a", 2, 2),
        entry(None, None, 2),
    ]
    load_blacklist(warehouse, delivered(spark, "blacklist", first_batch), "first")
    load_blacklist(warehouse, delivered(spark, "blacklist", second_batch), "second")
    stored = collect_row_counts(
        warehouse.blacklist.read(), "passport_num", "day(entry_dt)", "day(batch_date)"
    )
    assert_same_rows(
        stored, [("a", 1, 1), ("a", 1, 1), (None, None, 1), ("a ", 1, 2), ("a", 2, 2)]
    )
    assert get_quarantine_reasons(warehouse, "passport") == [
        ("x" * 16, "too_long:passport")
    ]


@pytest.mark.parametrize("nights_per_load", [3, 1])
def test_incremental_and_bulk_loads_produce_same_history(
    spark, warehouse, nights_per_load
):
    # Each account's (client, last update day) in three consecutive nightly snapshots.
    snapshots_by_account = {
        "back and forth": [("A", None), ("B", 5), ("A", 5)],
        "erased": [("A", 2), (None, 5), ("A", 6)],
        "undated": [("A", 2), ("B", None), ("B", 7)],
        "stale": [("A", 4), ("B", 3), None],
        "latecomer": [None, None, ("A", 1)],
    }
    snapshot_rows = [
        {
            "account": key,
            "client": row[0],
            "update_dt": row[1] and make_timestamp(row[1]),
            "extract_date": day(10 + day_offset),
        }
        for key, rows in snapshots_by_account.items()
        for day_offset, row in enumerate(rows)
        if row
    ]
    for start in range(10, 13, nights_per_load):
        batch = [
            row
            for row in snapshot_rows
            if day(start) <= row["extract_date"] < day(start + nights_per_load)
        ]
        load_bank_snapshots(
            warehouse,
            create_df(
                spark, {**ACCOUNTS.source_columns, "extract_date": "date"}, batch
            ),
            ACCOUNTS,
            str(start),
        )

    low_date = date(1900, 1, 1)
    high_date = date(3000, 1, 1)
    assert_same_rows(
        collect_row_counts(
            warehouse.history(ACCOUNTS).read().drop("valid_to", "end_reason", "load_id")
        ),
        [
            ("back and forth", 1, "A", low_date, day(5), True),
            ("back and forth", 2, "B", day(5), day(5), True),
            ("back and forth", 3, "A", day(5), high_date, False),
            ("erased", 1, "A", day(2), high_date, False),
            ("undated", 1, "A", day(2), day(7), True),
            ("undated", 2, "B", day(7), high_date, False),
            ("stale", 1, "A", day(4), high_date, False),
            ("latecomer", 1, "A", day(1), high_date, False),
        ],
    )
    assert sorted(get_quarantine_reasons(warehouse, "account_num")) == [
        ("stale", "stale_change"),
        ("undated", "undated_change"),
    ]


def test_tracks_removals_across_incremental_loads(spark, warehouse, awkward_folder):
    spec = replace(TERMINALS, track_removals=True)
    snapshots_df = Dataset(spark, awkward_folder).feed("terminals")
    for days in ("12, 13", "14", "15, 16", "17, 18"):
        load_terminals(
            warehouse, snapshots_df.filter(f"day(file_date) IN ({days})"), days, spec
        )
    history_df = warehouse.history(spec).read().drop("load_id")
    assert_matches_sql(
        history_df, connect_duckdb(awkward_folder), TERMINAL_HISTORY_WITH_REMOVALS_SQL
    )


def test_late_snapshot_does_not_overwrite_newer_change(spark, warehouse):
    on_time_rows = [
        terminal("moved", "A", 1),
        terminal("moved", "B", 3),
        terminal("still", "A", 1),
    ]
    load_terminals(warehouse, delivered(spark, "terminals", on_time_rows), "on time")
    load_terminals(
        warehouse,
        delivered(
            spark, "terminals", [terminal("moved", "C", 2), terminal("still", "C", 2)]
        ),
        "late",
    )
    current_df = warehouse.history(TERMINALS).read().filter("NOT deleted_flg")
    assert_same_rows(
        collect_row_counts(
            current_df, "terminal_id", "terminal_city", "day(effective_from)"
        ),
        [("moved", "B", 3), ("still", "C", 2)],
    )
    assert get_quarantine_reasons(warehouse, "terminal_id") == [
        ("moved", "stale_change")
    ]


def test_load_deliveries_is_idempotent(spark, warehouse):
    feeds = {
        "transactions": delivered(
            spark,
            "transactions",
            [
                make_transaction("1", make_timestamp(1), 1),
                make_transaction("2", None, 2, "7,5"),
            ],
        ),
        "terminals": delivered(
            spark, "terminals", [terminal("T1", "A", 1), terminal(None, "A", 1)]
        ),
        "blacklist": delivered(spark, "blacklist", [entry("a", None, 3)]),
    }
    target_tables = (
        warehouse.transactions,
        warehouse.history(TERMINALS),
        warehouse.blacklist,
    )
    load_deliveries(warehouse, feeds)
    assert [warehouse.marks.of(name) for name in feeds] == [day(2), day(1), day(3)]
    assert collect_row_counts(
        warehouse.staging("transactions").read(), "transaction_id", "amount"
    ) == {("2", Decimal("7.5")): 1}
    before = [collect_row_counts(table.read()) for table in target_tables]

    assert not load_deliveries(warehouse, feeds).received
    assert warehouse.quarantine.read().count() == 1
    assert load_deliveries(warehouse, feeds, reload=True).received
    assert [collect_row_counts(table.read()) for table in target_tables] == before


def test_strict_load_fails_validation_before_writing(spark, warehouse):
    rows = [
        make_transaction("1", make_timestamp(1), 1),
        make_transaction("1", make_timestamp(1), 1),
    ]
    with pytest.raises(
        DeliveryValidationError, match="transaction_id: repeated_key in 2 rows"
    ):
        load_deliveries(
            warehouse,
            {"transactions": delivered(spark, "transactions", rows)},
            strict=True,
        )
    assert not any(table.exists() for table in warehouse.tables.values())
    load_deliveries(
        warehouse,
        {"transactions": delivered(spark, "transactions", rows[:1])},
        strict=True,
    )
    assert warehouse.transactions.read().count() == 1


def test_rejects_unknown_feeds(spark, warehouse):
    df = delivered(spark, "blacklist", [entry("a", 1, 1)])
    with pytest.raises(UnknownFeed):
        overwrite_staging(warehouse, "weather", df)
    with pytest.raises(UnknownFeed):
        load_deliveries(warehouse, {"weather": df})
