"""End-to-end job queries. Each runs against a temporary warehouse and returns the stored results."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardvigil.dataset import RUN_DATE, Dataset
from cardvigil.functions.times import date_literal, is_in_dates
from cardvigil.plans.backfill import backfill
from cardvigil.plans.bank import load_extracts, sync_bank
from cardvigil.plans.feeds import Load, load_deliveries
from cardvigil.plans.nightly import NightlyOptions, run_nightly
from cardvigil.plans.reporting import report_since, rerun_day
from cardvigil.plans.retraction import summarize_changes, read_loaded_rows, retract
from cardvigil.plans.status import (
    get_published_status,
    count_rejection_reasons,
    get_table_status,
)
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.frames import collect_distinct_dates
from cardvigil.runtime.scratch import new_scratch_path
from cardvigil.specs import BANK_DIMENSIONS
from cardvigil.warehouse.layout import Warehouse

PAST_DAY = date(2024, 2, 15)
"""Default date for the rerun, late delivery and retraction queries."""


class _SimulatedFailure(Exception):
    """Failure injected to test recovery."""


def backfill_daily_replay(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the report that the nightly run would have produced for each past delivery date."""
    return _build_backfilled_warehouse(Dataset(spark, sf_dir), run_date).report.read()


def rerun_report_day(
    spark: SparkSession, sf_dir: str, day: date = PAST_DAY, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the backfilled report after rerunning one day against all loaded data on the next run date."""
    warehouse = _build_backfilled_warehouse(Dataset(spark, sf_dir), run_date)
    rerun_day(warehouse, day, run_date + timedelta(days=1))
    return warehouse.report.read()


def load_overdue_date(
    spark: SparkSession, sf_dir: str, day: date = PAST_DAY, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the report for a day whose files arrive after all other dates have been loaded."""
    dataset = Dataset(spark, sf_dir)
    warehouse = _build_loaded_warehouse(
        dataset, run_date, f"file_date != {date_literal(day)}"
    )
    backfill(
        warehouse,
        dataset.feeds(f"file_date = {date_literal(day)}"),
        dataset.bank(),
        run_date,
        overdue=True,
    )
    return warehouse.report.read()


def retract_delivery(
    spark: SparkSession, sf_dir: str, day: date = PAST_DAY, run_date: date = RUN_DATE
) -> DataFrame:
    """Retract one date from a backfilled warehouse and count removed and added rows by table and load date."""
    dataset = Dataset(spark, sf_dir)
    warehouse = _build_backfilled_warehouse(dataset, run_date)
    before = read_loaded_rows(warehouse)
    retract(warehouse, day, dataset.feeds(), run_date)
    return summarize_changes(before, read_loaded_rows(warehouse))


def fraud_report_since_mark(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the report for the latest day only, using the stored watermark as the cutoff."""
    warehouse = _build_loaded_warehouse(Dataset(spark, sf_dir), run_date)
    report_since(warehouse, run_date)
    return warehouse.report.read().drop("batch_date")


def load_daily_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the three feeds and return control totals per delivery: received, stored, rejected and skipped rows."""
    warehouse = Warehouse.temporary(spark)
    load_deliveries(warehouse, Dataset(spark, sf_dir).feeds())
    return warehouse.feed_log.read().drop("load_id", "reported", "digest")


def quarantine_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each delivery's rejected rows by reason, so that senders know what to fix."""
    warehouse = Warehouse.temporary(spark)
    load_deliveries(warehouse, Dataset(spark, sf_dir).feeds())
    return count_rejection_reasons(warehouse)


def sync_bank_dimensions(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return control totals for each bank table snapshot: new, changed, rejected and unchanged keys."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    _load_extracts(warehouse, dataset)
    sync_bank(warehouse, dataset.bank(), run_date, load_id="tonight")
    return warehouse.bank_log.read().selectExpr(
        "dimension",
        "IF(load_id = 'tonight', load_id, CAST(extract_date AS string)) AS load_name",
        "* EXCEPT (dimension, extract_date, load_id)",
    )


def _is_earliest(df: DataFrame, date_column: str) -> str:
    return is_in_dates(date_column, collect_distinct_dates(df, date_column)[:1])


def _load_history(warehouse: Warehouse, dataset: Dataset) -> None:
    run_concurrently(
        dataset.spark,
        lambda: _load_extracts(warehouse, dataset),
        lambda: load_deliveries(warehouse, dataset.feeds()),
    )


def _load_extracts(warehouse: Warehouse, dataset: Dataset) -> None:
    load_extracts(warehouse, {spec: dataset.extracts(spec) for spec in BANK_DIMENSIONS})


def _build_loaded_warehouse(
    dataset: Dataset, run_date: date, delivery_filter: str = "true"
) -> Warehouse:
    """Build a warehouse from the current bank tables and past deliveries, without generating reports."""
    warehouse = Warehouse.temporary(dataset.spark)
    run_concurrently(
        dataset.spark,
        lambda: sync_bank(warehouse, dataset.bank(), run_date),
        lambda: load_deliveries(warehouse, dataset.feeds(delivery_filter)),
    )
    return warehouse


def _build_backfilled_warehouse(dataset: Dataset, run_date: date) -> Warehouse:
    warehouse = Warehouse.temporary(dataset.spark)
    backfill(warehouse, dataset.feeds(), dataset.bank(), run_date)
    return warehouse
