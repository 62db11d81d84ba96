"""End-to-end nightly pipeline tests: parity with SQL over the parsed inbox, failures, late files and reruns."""

import json
import os
from pathlib import Path
from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException
from cardvigil.loads.validation import DeliveryValidationError
from cardvigil.plans import queries
from cardvigil.plans.backfill import backfill
from cardvigil.plans.bank import sync_bank
from cardvigil.plans.nightly import NightlyOptions, run_nightly
from cardvigil.plans.reporting import report_since, rerun_day
from cardvigil.plans.retraction import IncompleteArchiveError, retract
from cardvigil.plans.sql import DAILY_REPLAY_SQL
from cardvigil.rules.screening import RULE_LABELS
from cardvigil.specs import BANK_DIMENSIONS, CLIENTS, TERMINAL_FEED
from cardvigil.streaming.nightly import start_inbox_stream
from cardvigil.streaming.queries import stream_nightly_run
from cardvigil.warehouse.table import Table
from tests.made_up import (
    TRANSACTION_HEADER,
    make_timestamp,
    day,
    delivered,
    create_files_df,
    create_single_client_bank,
    make_transaction,
    build_workbook,
    write_files,
)
from tests.support import assert_same_rows, connect_duckdb, collect_row_counts

RULE_BY_LABEL = {label: rule for rule, label in RULE_LABELS.items()}


def transactions(day_number, *records, office="office"):
    """Build a single-card transaction file from (id, timestamp, amount, result, terminal) tuples."""
    body = "".join(
        f"\n{trans_id};{timestamp};{amount};card;PAYMENT;{result};{terminal_id}"
        for trans_id, timestamp, amount, result, terminal_id in records
    )
    return {
        f"{office}/transactions_{day(day_number):%d%m%Y}.txt": TRANSACTION_HEADER + body
    }


def terminals(day_number, **cities):
    rows = (
        [terminal_id, "POS", city, "Main St"] for terminal_id, city in cities.items()
    )
    return {
        f"office/terminals_{day(day_number):%d%m%Y}.xlsx": build_workbook(
            list(TERMINAL_FEED.columns), *rows
        )
    }


def collect_alerts(warehouse):
    return sorted(
        (row.batch_date.day, row.event_dt, RULE_BY_LABEL[row.event_type])
        for row in warehouse.report.read().collect()
    )


def writes(warehouse):
    """Return recent writes by table, excluding the bank staging tables, which every run overwrites."""
    bank_staging_tables = {f"stg_{spec.name}" for spec in BANK_DIMENSIONS}
    return {
        name: table.writes
        for name, table in warehouse.tables.items()
        if name not in bank_staging_tables
    }


# An amount-guessing attack and a city change, both spanning midnight, plus an invalid row and an unmatched file.
CROSS_MIDNIGHT_FILES = (
    terminals(1, T1="Омск", T2="Тула")
    | transactions(
        1,
        *(
            (n, make_timestamp(1, f"23:5{n}"), 900 - n, "REJECT", "T1")
            for n in (1, 2, 3)
        ),
        (9, make_timestamp(1), "?", "", ""),
    )
    | transactions(2, (4, make_timestamp(2, "00:05"), 100, "SUCCESS", "T2"))
    | {
        "office/passport_blacklist_02022024.xlsx": build_workbook(
            ["date", "passport"], ["2024-02-09", "pass"]
        ),
        "notes.txt": "x",
    }
)


@pytest.fixture
def night(spark, tmp_path):
    def run(files, **options):
        inbox_df = create_files_df(spark, files)
        location = str(tmp_path / "warehouse")
        return run_nightly(
            spark,
            inbox_df,
            create_single_client_bank(spark),
            location,
            day(20),
            NightlyOptions(**options),
        )

    return run


def test_late_files_and_reruns_affect_only_their_batch_date(night):
    files = CROSS_MIDNIGHT_FILES | transactions(
        4,
        (5, make_timestamp(4), 1, "SUCCESS", "T1"),
        (6, make_timestamp(4), 1, "SUCCESS", "T2"),
    )
    on_time_alerts = [
        (2, make_timestamp(2, "00:05"), "different_cities"),
        (4, make_timestamp(4), "different_cities"),
    ]
    assert collect_alerts(night(files)) == on_time_alerts

    warehouse = night(
        files
        | transactions(
            3,
            (7, make_timestamp(3), 1, "SUCCESS", "T1"),
            (8, make_timestamp(3), 1, "SUCCESS", "T2"),
        )
    )
    late_alerts = [(3, make_timestamp(3), "different_cities")]
    assert collect_alerts(warehouse) == sorted(on_time_alerts + late_alerts)
    for cutoff in (None, day(2)):
        report_since(warehouse, day(21), cutoff)
        assert collect_alerts(warehouse) == sorted(on_time_alerts + late_alerts)

    rerun_day(warehouse, day(1), day(21))
    rerun_day(warehouse, day(1), day(21))
    rerun_alerts = [
        (1, make_timestamp(1, f"23:5{n}"), rule)
        for n in (1, 2, 3)
        for rule in ("amount_guessing", "different_cities")
    ]
    assert collect_alerts(warehouse) == sorted(
        on_time_alerts + late_alerts + rerun_alerts
    )


def test_retries_do_not_lose_or_duplicate_data(night, monkeypatch):
    tables_to_fail = {
        "meta_file_log",
        "dim_cards",
        "quarantine",
        "fact_blacklist",
        "rep_fraud",
        "meta_feed_log",
    }
    original_publish = Table._publish

    def fail_once_per_table(table, version):
        name = Path(table.location).name
        if version.writes and name in tables_to_fail:
            tables_to_fail.discard(name)
            raise ConnectionError(name)
        original_publish(table, version)

    monkeypatch.setattr(Table, "_publish", fail_once_per_table)
    while tables_to_fail:
        with pytest.raises(ConnectionError):
            night(CROSS_MIDNIGHT_FILES)
    warehouse = night(CROSS_MIDNIGHT_FILES)

    assert collect_alerts(warehouse) == [
        (2, make_timestamp(2, "00:05"), "different_cities")
    ]
    assert_same_rows(
        collect_row_counts(warehouse.quarantine.read(), "reason"),
        [("bad_number:amount",), ("unmatched",)],
    )
    assert_same_rows(
        collect_row_counts(
            warehouse.feed_log.read(),
            "feed",
            "day(file_date)",
            "received",
            "stored",
            "rejected",
        ),
        [
            ("transactions", 1, 4, 3, 1),
            ("transactions", 2, 1, 1, 0),
            ("terminals", 1, 2, 2, 0),
            ("blacklist", 2, 1, 1, 0),
        ],
    )
    warehouse.file_log.compact()
    before = writes(warehouse)
    assert writes(night(CROSS_MIDNIGHT_FILES)) == before


@pytest.mark.parametrize("watching", [False, True], ids=["nightly", "watch"])
def test_loads_same_size_correction_and_skips_unchanged_content(
    spark, warehouse, tmp_path, watching
):
    def run(timestamp):
        write_files(
            tmp_path / "inbox",
            transactions(
                5, (1, timestamp, 5, "SUCCESS", "T1"), office=".hidden/_resent"
            ),
        )
        args = (
            spark,
            str(tmp_path / "inbox"),
            create_single_client_bank(spark, day(1)),
            warehouse.location,
            day(20),
        )
        start_inbox_stream(*args).awaitTermination() if watching else run_nightly(*args)

    run("2024-02-35 12:00:00")
    assert collect_alerts(warehouse) == []
    run("2024-02-05 12:00:00")
    assert collect_alerts(warehouse) == [(5, make_timestamp(5), "expired_contract")]
    before = writes(warehouse)
    run("2024-02-05 12:00:00")
    assert {name for name, ids in writes(warehouse).items() if ids != before[name]} == {
        "meta_file_log"
    }


def test_reread_detects_correction_with_same_size_and_mtime(spark, warehouse, tmp_path):
    def run(timestamp, options=None):
        write_files(
            tmp_path / "inbox", transactions(5, (1, timestamp, 5, "SUCCESS", "T1"))
        )
        for path in (tmp_path / "inbox").rglob("*.txt"):
            os.utime(path, (1e9, 1e9))
        run_nightly(
            spark, str(tmp_path / "inbox"), None, warehouse.location, day(20), options
        )
        return writes(warehouse)

    write_files(
        tmp_path / "inbox",
        transactions(5, (2, "2024-02-36 12:00:00", 5, "SUCCESS", "T1"), office="other"),
    )
    initial_writes = run("2024-02-35 12:00:00")
    quarantined = collect_row_counts(warehouse.quarantine.read())
    assert (
        run("2024-02-05 12:00:00", NightlyOptions(reread_since=day(6)))
        == initial_writes
    )
    writes_after_correction = run(
        "2024-02-05 12:00:00", NightlyOptions(reread_since=day(5))
    )
    assert (
        warehouse.transactions.read().count() == 1
        and collect_row_counts(warehouse.quarantine.read()) == quarantined
    )
    assert (
        run("2024-02-05 12:00:00", NightlyOptions(reread_since=day(5)))
        == writes_after_correction
    )


def test_stream_resumes_after_failure_and_processes_new_files(
    spark, warehouse, tmp_path
):
    def start_stream(on_step, trigger_interval=None):
        args = (
            str(tmp_path / "inbox"),
            lambda: create_single_client_bank(spark, day(1)),
            warehouse.location,
            day(20),
        )
        return start_inbox_stream(
            spark, *args, NightlyOptions(on_step=on_step), trigger_interval
        )

    def raise_storage_error(step, load):
        raise ConnectionError("storage is down")

    write_files(
        tmp_path / "inbox", transactions(1, (1, make_timestamp(1), 5, "SUCCESS", "T1"))
    )
    with pytest.raises(StreamingQueryException, match="storage is down"):
        start_stream(raise_storage_error).awaitTermination()

    completed_batches = Queue()
    stream = start_stream(
        lambda step, load: step == "finished" and completed_batches.put(load.days()),
        trigger_interval="1 second",
    )
    try:
        assert completed_batches.get(timeout=120) == [day(1)]
        write_files(
            tmp_path / "inbox",
            transactions(2, (2, make_timestamp(2), 5, "SUCCESS", "T1")),
        )
        assert completed_batches.get(timeout=120) == [day(2)]
    finally:
        stream.stop()
    assert collect_alerts(warehouse) == [
        (day_number, make_timestamp(day_number), "expired_contract")
        for day_number in (1, 2)
    ]


def test_each_sync_merges_current_bank_snapshot(spark, warehouse):
    for phone in ("old", "new", "new", "old"):
        sync_bank(
            warehouse,
            create_single_client_bank(spark, phone=phone, update_dt=make_timestamp(1)),
            day(20),
        )
    versions = collect_row_counts(
        warehouse.history(CLIENTS).read(), "version_no", "phone"
    )
    assert_same_rows(versions, [(1, "old"), (2, "new"), (3, "old")])


def test_backfill_loads_new_rows_for_completed_dates_and_retraction_rolls_back_date(
    spark, warehouse
):
    def make_feeds(*payments):
        return {"transactions": delivered(spark, "transactions", list(payments))}

    bank = create_single_client_bank(spark, day(1))
    initial_rows = [
        make_transaction("a", make_timestamp(1), 1),
        make_transaction("a", make_timestamp(2), 2),
    ]
    backfill(warehouse, make_feeds(*initial_rows), bank, day(20))
    load = backfill(
        warehouse,
        make_feeds(*initial_rows, make_transaction("b", make_timestamp(1), 1)),
        bank,
        day(20),
    )
    assert load.skipped == [("transactions", day(2))]
    assert collect_alerts(warehouse) == [(1, make_timestamp(1), "expired_contract")] * 2

    with pytest.raises(IncompleteArchiveError, match="transactions of 2024-02-02"):
        retract(warehouse, day(1), make_feeds(), day(21))
    retract(warehouse, day(1), make_feeds(*initial_rows), day(21))
    assert (
        collect_alerts(warehouse) == [(2, make_timestamp(2), "expired_contract")]
        and warehouse.quarantine.is_empty()
    )
    before = writes(warehouse)
    retract(warehouse, day(1), make_feeds(*initial_rows), day(21))
    assert writes(
        warehouse
    ) == before and warehouse.retractions.read().first().file_date == day(1)

    assert not backfill(
        warehouse,
        make_feeds(initial_rows[1], make_transaction("c", make_timestamp(1), 1)),
        bank,
        day(22),
        reload=True,
    ).skipped
    assert collect_alerts(warehouse) == [
        (day_number, make_timestamp(day_number), "expired_contract")
        for day_number in (1, 2)
    ]


def test_strict_run_fails_until_file_is_corrected(night, warehouse):
    superseded_file = transactions(
        1, (1, make_timestamp(1), "?", "SUCCESS", "T1"), office="a"
    )
    with pytest.raises(DeliveryValidationError, match="bad_value"):
        night(
            superseded_file
            | transactions(1, (2, "noon", 5, "SUCCESS", "T1"), office="b"),
            strict=True,
            last_file_only=True,
        )
    assert warehouse.transactions.is_empty()
    night(
        superseded_file
        | transactions(1, (2, make_timestamp(1), 5, "SUCCESS", "T1"), office="b"),
        strict=True,
        last_file_only=True,
    )
    assert collect_row_counts(warehouse.transactions.read(), "trans_id") == {("2",): 1}
