"""Entry points for single-table loads. Each loads a temporary warehouse and returns the resulting table."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from cardvigil.dataset import RUN_DATE, Dataset
from cardvigil.functions.times import date_literal, is_in_dates
from cardvigil.loads.blacklist import load_blacklist
from cardvigil.loads.dimensions import load_bank_snapshots, load_terminals
from cardvigil.loads.staging import overwrite_staging
from cardvigil.loads.transactions import (
    load_transactions,
    append_facts,
    build_transaction_facts,
)
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.frames import collect_distinct_dates, union_all
from cardvigil.runtime.scratch import materialize, scratch_scope
from cardvigil.specs import ACCOUNTS, CARDS, CLIENTS, TERMINALS, DimensionSpec
from cardvigil.warehouse.layout import BLACKLIST_COLUMNS, FACT_COLUMNS, Warehouse
from cardvigil.warehouse.table import ROWS_PER_FILE

_MAX_CONCURRENT_WRITES = 8


def load_transaction_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, validate and load all delivered transactions, and return the fact table."""
    warehouse = Warehouse.temporary(spark)
    load_transactions(warehouse, Dataset(spark, sf_dir).feed("transactions"), "archive")
    return warehouse.transactions.read().selectExpr(*FACT_COLUMNS)


def compact_transaction_facts(
    spark: SparkSession, sf_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Append facts per delivery, compact them, and return them with their partition's file counts before and after."""
    warehouse = Warehouse.temporary(spark)
    with scratch_scope(spark):
        facts = build_transaction_facts(Dataset(spark, sf_dir).feed("transactions"))
        facts = materialize(
            facts.hint("rebalance", "batch_date").sortWithinPartitions("batch_date")
        )
        append_tasks = (
            partial(
                append_facts,
                warehouse,
                facts.filter(f"batch_date = {date_literal(day)}"),
                f"delivery-{day}",
            )
            for day in collect_distinct_dates(facts, "batch_date")
        )
        for task_batch in batched(append_tasks, _MAX_CONCURRENT_WRITES):
            run_concurrently(spark, *task_batch)

    table = warehouse.transactions
    join_key_expr = "struct(trans_day) AS day"
    counts_before = materialize(
        table.file_counts().selectExpr(join_key_expr, "files AS files_before")
    )
    table.compact(rows_per_file)
    table.expire()
    file_counts = materialize(
        counts_before.join(
            table.file_counts().selectExpr(join_key_expr, "files AS files_after"), "day"
        )
    )
    return (
        table.read()
        .selectExpr(*FACT_COLUMNS, "trans_day", join_key_expr)
        .join(file_counts, "day")
        .drop("day")
    )


def load_blacklist_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all blacklist deliveries and return the blacklist table."""
    warehouse = Warehouse.temporary(spark)
    load_blacklist(warehouse, Dataset(spark, sf_dir).feed("blacklist"), "archive")
    return warehouse.blacklist.read().selectExpr(*BLACKLIST_COLUMNS)


def scd2_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD2 history of client names, passports and phone numbers."""
    return _load_bank_history(Dataset(spark, sf_dir), CLIENTS)


def scd2_clients_corrected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD2 client history, where a change to or from null also creates a version."""
    return _load_bank_history(
        Dataset(spark, sf_dir), replace(CLIENTS, null_is_a_value=True)
    )


def scd2_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD2 history of account holders and contract end dates."""
    return _load_bank_history(Dataset(spark, sf_dir), ACCOUNTS)


def scd2_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD2 history of the account linked to each card."""
    return _load_bank_history(Dataset(spark, sf_dir), CARDS)


def scd2_terminals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill past snapshots, merge the latest, and return the SCD2 history of terminal types and locations."""
    warehouse = Warehouse.temporary(spark)
    snapshots = Dataset(spark, sf_dir).feed("terminals")
    is_latest = is_in_dates(
        "file_date", collect_distinct_dates(snapshots, "file_date")[-1:]
    )
    load_terminals(warehouse, snapshots.filter(f"NOT {is_latest}"), "archive")
    load_terminals(warehouse, snapshots.filter(is_latest), "tonight")
    return warehouse.history(TERMINALS).read().selectExpr(*TERMINALS.version_columns)


def scd2_terminals_with_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD2 terminal history, where absence from a snapshot closes a version and reappearing opens one."""
    warehouse = Warehouse.temporary(spark)
    spec = replace(TERMINALS, track_removals=True)
    load_terminals(warehouse, Dataset(spark, sf_dir).feed("terminals"), "archive", spec)
    return (
        warehouse.history(spec).read().selectExpr(*spec.version_columns, "end_reason")
    )


def refresh_transaction_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the earliest transaction delivery, overwrite it with the latest, and return the staging table."""
    warehouse = Warehouse.temporary(spark)
    rows = Dataset(spark, sf_dir).feed("transactions")
    staging = warehouse.staging("transactions")
    staging.create()
    days = collect_distinct_dates(rows, "file_date")
    for day in days[:1] + days[-1:]:
        if not staging.is_empty():
            staging.clear()
        overwrite_staging(
            warehouse, "transactions", rows.filter(f"file_date = {date_literal(day)}")
        )
    return staging.read()


def update_load_marks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the load watermarks after recording all deliveries and reseeding as the next run would."""
    watermarks = Warehouse.temporary(spark).marks
    watermarks.seed()
    feeds = Dataset(spark, sf_dir).feeds()
    latest_dates = union_all(
        rows.selectExpr(f"'{name}' AS feed", "max(file_date) AS day")
        for name, rows in feeds.items()
    )
    watermarks.set(dict(latest_dates.filter("day IS NOT NULL").collect()))
    watermarks.seed()
    return watermarks.read()


def _load_bank_history(dataset: Dataset, spec: DimensionSpec) -> DataFrame:
    """Backfill the history from all extracts, then merge in the current snapshot."""
    warehouse = Warehouse.temporary(dataset.spark)
    current_snapshot = dataset.bank_table(spec).selectExpr(
        "*", f"{date_literal(RUN_DATE)} AS extract_date"
    )
    load_bank_snapshots(warehouse, dataset.extracts(spec), spec, "archive")
    load_bank_snapshots(warehouse, current_snapshot, spec, "tonight")
    return warehouse.history(spec).read().selectExpr(*spec.version_columns)
