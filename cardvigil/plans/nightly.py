"""Nightly pipeline: load the bank's tables and inbox files into the warehouse and build the fraud reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvigil.loads.validation import DeliveryValidationError
from cardvigil.plans.bank import sync_bank
from cardvigil.plans.feeds import Load, finish_load, start_load, write_load
from cardvigil.plans.intake import (
    FileBatch,
    mark_processed,
    get_processed_dates,
    iter_file_batches,
)
from cardvigil.plans.reporting import report_load
from cardvigil.rules.screening import DEFAULT_SETTINGS, RuleSettings
from cardvigil.runtime.concurrency import memoize, run_concurrently
from cardvigil.runtime.frames import union_all
from cardvigil.runtime.scratch import scratch_scope
from cardvigil.sources.files import parse_feed
from cardvigil.sources.inbox import Inbox, open_inbox
from cardvigil.sources.manifest import with_batches
from cardvigil.specs import BANK_DIMENSIONS, FEEDS, DimensionSpec, FeedSpec
from cardvigil.warehouse.layout import Warehouse

log = logging.getLogger(__name__)


def _log_step(step: str, load: Load) -> None:
    log.info(
        "Load %s %s: %s", load.id, step, ", ".join(map(str, load.days())) or "no rows"
    )


@dataclass(frozen=True)
class NightlyOptions:
    """Configuration for a nightly run.

    Attributes:
        feeds: Per-feed overrides of the default file names, separator, columns, keys, limits and mappings.
        dimensions: The bank tables to merge, and the change detection rules for each.
        last_file_only: Read only the file whose path sorts last for each feed and date. Suitable
            for a single sender that re-sends files; by default all files are combined.
        strict: Fail on a delivery with any violation instead of quarantining its invalid rows.
        dates_per_load: Maximum number of dates per load; unlimited by default. Results are the same,
            but smaller loads repeat less work after a failure.
        reread_since: Compare the content of all files dated on or after this day. This detects corrections
            that preserve both size and modification time, at the cost of reading those files on every run.
        on_step: Callback invoked when a load is ``stored``, ``reported`` and ``finished``.
    """

    rules: RuleSettings = DEFAULT_SETTINGS
    feeds: Mapping[str, FeedSpec] = field(default_factory=FEEDS.copy)
    dimensions: Sequence[DimensionSpec] = BANK_DIMENSIONS
    last_file_only: bool = False
    strict: bool = False
    dates_per_load: int | None = None
    reread_since: date | None = None
    on_step: Callable[[str, Load], None] = _log_step


def run_nightly(
    spark: SparkSession,
    inbox: Inbox | DataFrame | str,
    bank: Mapping[str, DataFrame] | None,
    location: str,
    run_date: date | None = None,
    options: NightlyOptions | None = None,
) -> Warehouse:
    """Incrementally update the warehouse at ``location``. The run is idempotent.

    A file re-sent with different content is treated as late-arriving data, and its date's report is rebuilt.

    Args:
        inbox: A directory, or a DataFrame of ``file_path`` and ``file_bytes``.
        bank: Current snapshots of ``clients``, ``accounts`` and ``cards``. Without them, files are loaded but not reported.
        run_date: The date recorded on the report; defaults to today.
    """
    run_date, options = run_date or date.today(), options or NightlyOptions()
    inbox = open_inbox(spark, inbox)
    warehouse = Warehouse(spark, location, options.feeds)
    warehouse.create()

    # The bank's tables and the watermarks are not needed until reporting, so the files are read concurrently.
    sync_dimensions = partial(
        sync_bank, warehouse, bank, run_date, options.dimensions if bank else ()
    )
    prepare_once = memoize(
        lambda: run_concurrently(spark, sync_dimensions, warehouse.marks.seed)
    )

    def load_inbox() -> None:
        for batch in iter_file_batches(
            warehouse, inbox, options.dates_per_load, options.reread_since
        ):
            with scratch_scope(spark):
                load = _load_files(warehouse, batch, options)
                options.on_step("stored", load)
                prepare_once()
                if bank:
                    report_load(
                        warehouse,
                        load,
                        run_date,
                        options.rules,
                        _find_out_of_order_dates(warehouse, batch),
                        batch.days,
                    )
                    options.on_step("reported", load)
                finish_load(warehouse, load, reported=bool(bank))
                mark_processed(warehouse, batch.files, load.id)
                options.on_step("finished", load)

    with scratch_scope(spark):
        run_concurrently(spark, prepare_once, load_inbox)
    warehouse.tidy()
    return warehouse


def _find_out_of_order_dates(warehouse: Warehouse, batch: FileBatch) -> list[date]:
    """Return the batch dates that arrived after later dates were processed, or were re-sent along with later dates."""
    processed_dates = get_processed_dates(warehouse)
    return [
        day
        for day in batch.days
        if processed_dates
        and (
            day < processed_dates[-1]
            or day == processed_dates[-1]
            and day < batch.newest_day
        )
    ]


def _load_files(
    warehouse: Warehouse, batch: FileBatch, options: NightlyOptions
) -> Load:
    files_df, blocks_df = batch.files.filter("status != 'unchanged'"), batch.blocks
    if options.last_file_only:
        files_df = with_batches(files_df).withColumn(
            "status", F.expr("IF(NOT is_last, 'superseded', status)")
        )
        blocks_df = blocks_df.join(
            files_df.filter("status = 'ready'"), "file_path", "left_semi"
        )
    parse_results = run_concurrently(
        warehouse.spark,
        *(partial(parse_feed, blocks_df, feed) for feed in warehouse.feeds.values()),
    )
    parse_errors_df = union_all(result.rejected for result in parse_results)
    if options.strict and (first_error := parse_errors_df.first()):
        raise DeliveryValidationError(f"{first_error.file_path}: {first_error.reason}")

    feed_dfs = (
        result.rows.withColumnRenamed("batch_date", "file_date")
        for result in parse_results
    )
    load = start_load(
        warehouse,
        dict(zip(warehouse.feeds, feed_dfs, strict=True)),
        batch.load_id,
        options.strict,
    )
    skipped_files_df = files_df.filter("status != 'ready'").selectExpr(
        "file_path", "batch_date", "status AS reason"
    )
    run_concurrently(
        warehouse.spark,
        lambda: write_load(warehouse, load),
        lambda: warehouse.set_aside(
            "inbox", union_all([parse_errors_df, skipped_files_df]), load.id
        ),
    )
    return load
