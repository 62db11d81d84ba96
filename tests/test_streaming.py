"""Tests for streaming monitors across micro-batches, late-arriving facts and stream failures."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cardvigil.dataset import Dataset
from cardvigil.loads.sql import TERMINAL_HISTORY_SQL, TRANSACTION_FACTS_SQL
from cardvigil.plans.bank import sync_bank
from cardvigil.specs import TERMINALS
from cardvigil.streaming import monitors, sql
from cardvigil.streaming.ingest import write_to_landing, start_ingest
from cardvigil.streaming.progress import get_progress_table, start_progress_stream
from cardvigil.streaming.replay import replay_feeds
from cardvigil.warehouse.layout import FACT_COLUMNS
from tests.made_up import (
    MICROSECOND,
    make_timestamp,
    day,
    delivered,
    entry,
    create_single_client_bank,
    make_transaction,
    terminal,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_row_counts,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes rows to the landing directories and ingests all available data."""

    def run(active_monitors, **rows_by_feed):
        landing_dirs = {
            feed: str(tmp_path / feed)
            for feed in ("transactions", "terminals", "blacklist")
        }
        for feed, rows in rows_by_feed.items():
            write_to_landing(delivered(spark, feed, rows), landing_dirs[feed])
        start_ingest(warehouse, landing_dirs, active_monitors).awaitTermination()

    return run


def collect_trans_ids(df):
    return "".join(sorted(row.trans_id for row in df.collect()))


def test_late_facts_raise_then_retract_guessing_alerts_and_reject_windows(
    deliver, warehouse
):
    guessing_alerts, reject_windows = active_monitors = [
        monitors.AmountGuessingAlerts(),
        monitors.TerminalRejectWindows(),
    ]

    def make_rejected(trans_id, time_of_day, amount, delivery_day):
        return make_transaction(
            trans_id,
            make_timestamp(1, time_of_day),
            delivery_day,
            amount,
            oper_result="REJECT",
        )

    on_time_rows = [
        make_rejected("a", "23:50", "900", 1),
        make_rejected("c", "23:58", "700", 1),
        make_transaction("d", make_timestamp(2, "00:10"), 2, "600"),
    ]
    deliver(active_monitors, transactions=on_time_rows)
    assert collect_trans_ids(guessing_alerts.read(warehouse)) == ""

    deliver(active_monitors, transactions=[make_rejected("b", "23:55", "800", 9)])
    assert collect_trans_ids(guessing_alerts.read(warehouse)) == "abcd"
    actual_windows = collect_row_counts(
        reject_windows.read(warehouse), "window_start", "transactions", "rejected_amt"
    )
    assert_same_rows(
        actual_windows,
        [(make_timestamp(1, "23:00"), 3, 2400), (make_timestamp(1, "23:30"), 4, 2400)],
    )

    deliver(
        active_monitors,
        transactions=[
            make_transaction(trans_id, make_timestamp(1, "23:56"), 90, "5000")
            for trans_id in "wxyz"
        ],
    )
    assert (
        guessing_alerts.read(warehouse).isEmpty()
        and reject_windows.read(warehouse).isEmpty()
    )


def test_single_late_fact_updates_guessing_sequence_across_day_boundary(
    deliver, warehouse
):
    (guessing_alerts,) = active_monitors = [monitors.AmountGuessingAlerts()]
    attempts = [
        ("a", "23:50", 1, "900"),
        ("c", "23:58", 1, "700"),
        ("b", "23:55", 2, "800"),
    ]
    first, second, late = (
        make_transaction(
            trans_id, make_timestamp(1, time_of_day), *rest, oper_result="REJECT"
        )
        for trans_id, time_of_day, *rest in attempts
    )
    deliver(active_monitors, transactions=[first, second])
    deliver(
        active_monitors,
        transactions=[
            late,
            make_transaction("d", make_timestamp(2, "00:10"), 2, "600"),
        ],
    )
    assert collect_trans_ids(guessing_alerts.read(warehouse)) == "abcd"

    deliver(
        active_monitors,
        transactions=[make_transaction("x", make_timestamp(1, "23:56"), 3, "5000")],
    )
    assert guessing_alerts.read(warehouse).isEmpty()


def test_late_fact_merges_sessions_and_raises_different_cities_alerts(
    spark, deliver, warehouse
):
    sessions, city_alerts = active_monitors = [
        monitors.CardSessions(),
        monitors.DifferentCitiesAlerts(),
    ]
    sync_bank(warehouse, create_single_client_bank(spark), day(1))
    late_event_time = make_timestamp(2, "00:00")
    max_gap = timedelta(minutes=20) - MICROSECOND
    event_times = {
        "a": late_event_time - max_gap,
        "c": late_event_time + max_gap,
        "d": late_event_time + 2 * max_gap + MICROSECOND,
        "e": make_timestamp(2, "01:00:01"),
    }

    deliver(
        active_monitors,
        terminals=[terminal("T1", "Омск", 1), terminal("T2", "Тула", 1)],
        transactions=[
            make_transaction(trans_id, event_time, event_time.day)
            for trans_id, event_time in event_times.items()
        ],
    )
    assert (
        sessions.read(warehouse).count() == 4
        and collect_trans_ids(city_alerts.read(warehouse)) == ""
    )

    deliver(
        active_monitors,
        transactions=[
            make_transaction("b", late_event_time, 5, terminal="T2"),
            make_transaction("a", event_times["a"], 5),
        ],
    )
    actual_sessions = collect_row_counts(
        sessions.read(warehouse), "start_dt", "transactions", "success_amt"
    )
    assert_same_rows(
        actual_sessions,
        [
            (event_times["a"], 3, 30),
            (event_times["d"], 1, 10),
            (event_times["e"], 1, 10),
        ],
    )
    assert collect_trans_ids(city_alerts.read(warehouse)) == "abcd"


def test_backdated_blacklist_entry_flags_earlier_transactions_once(
    spark, deliver, warehouse
):
    (passport_alerts,) = active_monitors = [monitors.BadPassportAlerts()]
    sync_bank(warehouse, create_single_client_bank(spark), day(1))
    deliver(
        active_monitors,
        transactions=[
            make_transaction(str(n), make_timestamp(n), n) for n in (1, 2, 3)
        ],
        blacklist=[entry("pass", 3, 1)],
    )
    deliver(active_monitors, blacklist=[entry("pass", 3, 7), entry("pass", 2, 7)])
    assert_same_rows(
        collect_row_counts(passport_alerts.read(warehouse), "trans_id", "detected_on"),
        [("3", day(3)), ("2", day(7))],
    )


def test_failed_micro_batch_completes_on_restart(spark, deliver, warehouse):
    class FailingMonitor(monitors.ExpiredContractAlerts):
        def update(self, warehouse, load_id):
            raise ConnectionError("storage is down")

    sessions = monitors.CardSessions()
    contract_alerts = monitors.ExpiredContractAlerts()
    sync_bank(warehouse, create_single_client_bank(spark, valid_to=day(1)), day(1))
    with pytest.raises(StreamingQueryException, match="storage is down"):
        deliver(
            [sessions, FailingMonitor()],
            transactions=[
                make_transaction("a", make_timestamp(1), 1),
                make_transaction(None, make_timestamp(1), 1),
            ],
        )
    assert (
        collect_trans_ids(warehouse.transactions.read()) == "a"
        and contract_alerts.read(warehouse).isEmpty()
    )

    deliver([sessions, contract_alerts])
    assert (
        collect_trans_ids(warehouse.transactions.read())
        == collect_trans_ids(contract_alerts.read(warehouse))
        == "a"
    )
    assert collect_row_counts(sessions.read(warehouse), "transactions") == {(1,): 1}
    assert warehouse.quarantine.read().count() == warehouse.feed_log.read().count() == 1


def test_progress_counts_include_partial_deliveries_arriving_months_late(
    spark, warehouse, tmp_path
):
    for delivery_days in ([1, 62], [63], [1, 2]):
        write_to_landing(
            delivered(
                spark,
                "transactions",
                [
                    make_transaction("a", make_timestamp(1), delivery_day)
                    for delivery_day in delivery_days
                ],
            ),
            f"{tmp_path}/landing",
        )
        start_progress_stream(warehouse, f"{tmp_path}/landing").awaitTermination()
    actual_progress = collect_row_counts(
        get_progress_table(warehouse).read(), "file_date", "received"
    )
    assert_same_rows(
        actual_progress, [(day(1), 2), (day(2), 1), (day(62), 1), (day(63), 1)]
    )


@pytest.mark.parametrize("instalments", [1, 99], ids=["all at once", "date by date"])
def test_replay_results_are_independent_of_batch_size(
    spark, warehouse, awkward_folder, instalments
):
    reference_queries = {
        monitors.AmountGuessingAlerts(): sql.GUESSING_ALERTS_SQL,
        monitors.BadPassportAlerts(): sql.PASSPORT_ALERTS_SQL,
        monitors.CardSessions(): sql.CARD_SESSIONS_SQL,
        monitors.TerminalRejectWindows(): sql.REJECT_WINDOWS_SQL,
    }
    dataset = Dataset(spark, awkward_folder)
    connection = connect_duckdb(awkward_folder)
    sync_bank(warehouse, dataset.bank(), day(1))
    replay_feeds(warehouse, dataset.feeds(), list(reference_queries), instalments)
    for monitor, query in reference_queries.items():
        assert_matches_sql(monitor.read(warehouse), connection, query)
    assert_matches_sql(
        warehouse.transactions.read().select(*FACT_COLUMNS),
        connection,
        TRANSACTION_FACTS_SQL,
    )
    terminal_history_df = (
        warehouse.history(TERMINALS).read().select(*TERMINALS.version_columns)
    )
    assert_matches_sql(terminal_history_df, connection, TERMINAL_HISTORY_SQL)
