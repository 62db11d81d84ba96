"""Stage the bank's tables and merge them into their SCD2 history tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardvigil.functions.times import date_literal
from cardvigil.loads.dimensions import load_bank_snapshots
from cardvigil.loads.staging import overwrite_staging
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.frames import rows_digest, aggregate_by, union_all
from cardvigil.sources.database import Database
from cardvigil.specs import BANK_DIMENSIONS, DimensionSpec
from cardvigil.warehouse.layout import Warehouse
from cardvigil.warehouse.table import Table

BANK_TABLES = {spec.name: f"bank_{spec.name}" for spec in BANK_DIMENSIONS}


def read_bank(
    spark: SparkSession, database: Database, tables: Mapping[str, str] = BANK_TABLES
) -> dict[str, DataFrame]:
    """Read the bank's clients, accounts and cards in parallel, each partitioned by key range."""
    read_tasks = (
        partial(database.read, spark, tables[spec.name], spec.source_names[spec.key])
        for spec in BANK_DIMENSIONS
    )
    return {
        spec.name: df
        for spec, df in zip(
            BANK_DIMENSIONS, run_concurrently(spark, *read_tasks), strict=True
        )
    }


def extract_bank(
    warehouse: Warehouse, database: Database, tables: Mapping[str, str] = BANK_TABLES
) -> DataFrame:
    """Overwrite the three staging tables with database snapshots and profile the staged data.

    Returns row, null and distinct counts per table and column, for reconciliation against the source.
    """
    bank = read_bank(warehouse.spark, database, tables)
    run_concurrently(
        warehouse.spark,
        *(partial(overwrite_staging, warehouse, name, df) for name, df in bank.items()),
    )
    return union_all(
        _profile_columns(warehouse.staging(name).read(), tables[name].lower())
        for name in bank
    )


def sync_bank(
    warehouse: Warehouse,
    bank: Mapping[str, DataFrame],
    run_date: date,
    specs: Sequence[DimensionSpec] = BANK_DIMENSIONS,
    load_id: str | None = None,
) -> None:
    """Stage the current snapshots, so the source is read only once, and merge them into the history tables.

    Staging is refreshed on every call, but the merge is skipped if a snapshot matches the one last
    merged for the same date. A restart completes any unfinished work.
    """

    def sync_dimension(spec: DimensionSpec) -> None:
        overwrite_staging(warehouse, spec.name, bank[spec.name])
        snapshot_df = (
            warehouse.staging(spec.name)
            .read()
            .selectExpr("*", f"{date_literal(run_date)} AS extract_date")
        )
        merge_id = load_id or _resolve_merge_id(
            warehouse.history(spec), snapshot_df, run_date
        )
        if f"{merge_id}/{spec.name}" not in warehouse.bank_log.writes:
            load_bank_snapshots(warehouse, snapshot_df, spec, merge_id)

    run_concurrently(
        warehouse.spark, *(partial(sync_dimension, spec) for spec in specs)
    )


def _resolve_merge_id(history: Table, snapshot_df: DataFrame, run_date: date) -> str:
    """Return the ID of the history table's last write if it merged the same snapshot, otherwise a new ID."""
    fingerprint = f"{run_date}-{snapshot_df.selectExpr(rows_digest(snapshot_df.columns)).first()[0]}"
    return next(
        (
            write_id
            for write_id in history.writes[-1:]
            if write_id.endswith(fingerprint)
        ),
        f"bank-{history.version + 1}-{fingerprint}",
    )


def load_extracts(
    warehouse: Warehouse,
    extracts: Mapping[DimensionSpec, DataFrame],
    load_id: str = "extracts",
) -> None:
    """Backfill the history tables from archived snapshots of the bank's tables, all dates in one pass."""
    run_concurrently(
        warehouse.spark,
        *(
            partial(load_bank_snapshots, warehouse, df, spec, load_id)
            for spec, df in extracts.items()
        ),
    )


def _profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    stats_sql = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS row_count, count_if({name} IS NULL) AS null_count,"
        f" count(DISTINCT {name}) AS distinct_count)"
        for name in df.columns
    )
    return aggregate_by(df, [], f"array({stats_sql}) AS columns").selectExpr(
        f"'{table_name}' AS table_name", "inline(columns)"
    )
