"""Load and report on already parsed deliveries, for bulk backfills or late-arriving data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from cardvigil.plans.bank import sync_bank
from cardvigil.plans.feeds import Load, finish_load, start_load, write_load
from cardvigil.plans.reporting import report_load
from cardvigil.rules.screening import DEFAULT_SETTINGS, RuleSettings
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.warehouse.layout import Warehouse


def backfill(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    bank: Mapping[str, DataFrame],
    run_date: date,
    settings: RuleSettings = DEFAULT_SETTINGS,
    overdue: bool = False,
    reload: bool = False,
) -> Load:
    """Load all new and changed deliveries and build the report each date's nightly run would have produced.

    All dates are processed in a single pass. Set ``overdue`` for deliveries that arrive after later
    dates were loaded; each report is then limited to its own day. A delivery already loaded with
    identical rows is skipped and listed in the result, unless ``reload`` is set.
    """
    load = start_load(warehouse, feeds, reload=reload)
    run_concurrently(
        warehouse.spark,
        warehouse.marks.seed,
        lambda: sync_bank(warehouse, bank, run_date),
        lambda: write_load(warehouse, load),
    )
    if load.feeds:
        report_load(warehouse, load, run_date, settings, load.days() if overdue else ())
        finish_load(warehouse, load, reported=True)
    return load
