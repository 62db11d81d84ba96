"""Predefined queries that replay the archive through a stream and return the stream's output table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardvigil.dataset import RUN_DATE, Dataset
from cardvigil.loads.dimensions import load_terminals
from cardvigil.plans.bank import sync_bank
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.specs import TERMINALS
from cardvigil.streaming import monitors
from cardvigil.streaming.progress import get_progress_table, start_progress_stream
from cardvigil.streaming.replay import land_in_batches, replay_feeds, replay_inbox
from cardvigil.warehouse.layout import FACT_COLUMNS, Warehouse


def stream_nightly_run(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the fraud report from streaming inbox files in date order, with a restart between batches."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    replay_inbox(warehouse, dataset.inbox_files(), dataset.bank(), run_date)
    return warehouse.report.read()


def stream_transaction_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table built from a stream, with each transaction stored exactly once."""
    warehouse = Warehouse.temporary(spark)
    replay_feeds(
        warehouse, {"transactions": Dataset(spark, sf_dir).feed("transactions")}
    )
    return warehouse.transactions.read().selectExpr(*FACT_COLUMNS)


def stream_terminal_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the terminal history built from a stream of snapshots."""
    warehouse = Warehouse.temporary(spark)
    replay_feeds(warehouse, {"terminals": Dataset(spark, sf_dir).feed("terminals")})
    return warehouse.history(TERMINALS).read().selectExpr(*TERMINALS.version_columns)


def stream_expired_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts raised as transactions arrive on accounts with expired contracts."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    sync_bank(warehouse, dataset.bank(), RUN_DATE)
    return _replay_with_monitor(dataset, warehouse, monitors.ExpiredContractAlerts())


def stream_bad_passport(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts from joining the transaction and blacklist streams. Backdated entries match past transactions."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    sync_bank(warehouse, dataset.bank(), RUN_DATE)
    return _replay_with_monitor(
        dataset, warehouse, monitors.BadPassportAlerts(), ["transactions", "blacklist"]
    )


def stream_different_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for a passport used in two cities within an hour, even across midnight or late deliveries."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda: sync_bank(warehouse, dataset.bank(), RUN_DATE),
        lambda: load_terminals(warehouse, dataset.feed("terminals"), "archive"),
    )
    return _replay_with_monitor(dataset, warehouse, monitors.DifferentCitiesAlerts())


def stream_amount_guessing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final amount-guessing alerts. Late-arriving facts can raise or retract alerts."""
    return _replay_with_monitor(
        Dataset(spark, sf_dir),
        Warehouse.temporary(spark),
        monitors.AmountGuessingAlerts(),
    )


def stream_terminal_reject_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one-hour sliding windows with a high reject rate per terminal, a sign of card testing or a fault."""
    return _replay_with_monitor(
        Dataset(spark, sf_dir),
        Warehouse.temporary(spark),
        monitors.TerminalRejectWindows(),
    )


def stream_card_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each card's sessions, separated by inactivity gaps."""
    return _replay_with_monitor(
        Dataset(spark, sf_dir), Warehouse.temporary(spark), monitors.CardSessions()
    )


def stream_delivery_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return running control totals of transactions per date, which show whether a delivery is complete."""
    warehouse = Warehouse.temporary(spark)
    for landing_paths in land_in_batches(
        warehouse, {"transactions": Dataset(spark, sf_dir).feed("transactions")}
    ):
        start_progress_stream(
            warehouse, landing_paths["transactions"]
        ).awaitTermination()
    return get_progress_table(warehouse).read()


def _replay_with_monitor(
    dataset: Dataset,
    warehouse: Warehouse,
    monitor: monitors.Monitor,
    feed_names: Sequence[str] = ("transactions",),
) -> DataFrame:
    replay_feeds(
        warehouse, {name: dataset.feed(name) for name in feed_names}, [monitor]
    )
    return monitor.read(warehouse)
