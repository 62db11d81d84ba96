"""Evaluate the fraud rules against the warehouse and overwrite the report table by date partition."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame

from cardvigil.functions.text import quoted
from cardvigil.operators.periods import MIN_DATE, MAX_DATE
from cardvigil.operators.scd2 import get_current_versions
from cardvigil.plans.feeds import Load
from cardvigil.rules.documents import with_blacklist_flag
from cardvigil.rules.owners import (
    join_card_owners,
    select_terminal_cities,
    with_card_key,
)
from cardvigil.rules.screening import (
    DEFAULT_SETTINGS,
    RuleInputs,
    RuleSettings,
    RuleEvaluator,
)
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize, scratch_scope
from cardvigil.specs import ACCOUNTS, CARDS, CLIENTS, TERMINALS
from cardvigil.warehouse.layout import Warehouse


def report_load(
    warehouse: Warehouse,
    load: Load,
    run_date: date,
    settings: RuleSettings = DEFAULT_SETTINGS,
    bounded_days: Collection[date] = (),
    empty_days: Collection[date] = (),
) -> None:
    """Write a point-in-time report for each date in a load that has, or ever had, transactions.

    Each report uses the data stored before the load, plus the load's rows up to that date. A date earlier
    than one already reported is late: like those in ``bounded_days``, its report covers that day only,
    so that later days aren't reported twice. ``empty_days`` are additional dates in the load that had no rows.
    """
    logged_days = _get_transaction_days(warehouse)
    days = sorted(
        {*load.days(), *empty_days} & {*load.days("transactions"), *logged_days}
    )
    latest_day = _get_latest_reported_day(logged_days)
    report_days(
        warehouse,
        days,
        [day for day in days if day < latest_day or day in bounded_days],
        run_date,
        settings,
        load.id,
    )


def report_since(
    warehouse: Warehouse,
    run_date: date,
    cutoff: date | None = None,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> None:
    """Write all alerts since ``cutoff`` (default: the transactions watermark) to that date's partition.

    An alert must not appear in two partitions. If later dates are already reported, an explicit cutoff rebuilds
    each daily report up to the latest, while a watermark moved back by a late load rebuilds only its own day.
    """
    if start_day := cutoff or warehouse.marks.of("transactions"):
        latest_day = max(
            [
                _get_latest_reported_day(_get_transaction_days(warehouse)),
                *warehouse.report.days(),
            ]
        )
        known_days = (
            {*warehouse.transactions.days(), *warehouse.report.days(), latest_day}
            if cutoff
            else set()
        )
        days = [
            start_day,
            *(day for day in known_days if start_day < day <= latest_day),
        ]
        report_days(
            warehouse,
            days,
            [day for day in days if day < latest_day],
            run_date,
            settings,
        )


def rerun_day(
    warehouse: Warehouse,
    day: date,
    run_date: date,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> None:
    """Rebuild one day's report from all current data. Existing rows are deleted even if the result is empty."""
    report_days(warehouse, [day], [day], run_date, settings)


def read_card_owners(warehouse: Warehouse) -> DataFrame:
    """Return each card's owner from the current card, account and client versions."""
    return join_card_owners(
        *(
            get_current_versions(warehouse.history(spec).read())
            for spec in (CARDS, ACCOUNTS, CLIENTS)
        )
    )


def read_terminal_cities(warehouse: Warehouse) -> DataFrame:
    return select_terminal_cities(
        get_current_versions(warehouse.history(TERMINALS).read())
    )


def _get_transaction_days(warehouse: Warehouse) -> dict[date, bool]:
    """Map the date of each completed transaction delivery to whether it was reported."""
    log_df = warehouse.feed_log.read().filter("feed = 'transactions'")
    return dict(aggregate_by(log_df, ["file_date"], "max(reported)").collect())


def _get_latest_reported_day(reported_by_day: Mapping[date, bool]) -> date:
    return max(
        (day for day, is_reported in reported_by_day.items() if is_reported),
        default=date.min,
    )


def report_days(
    warehouse: Warehouse,
    days: Collection[date],
    bounded_days: Collection[date],
    run_date: date,
    settings: RuleSettings,
    load_id: str | None = None,
) -> None:
    """Overwrite the report partitions for ``days``. Rows from ``load_id`` are visible only from their batch date."""
    if not days:
        return
    # Prune transaction partitions that fall outside the rules' time windows.
    max_window = max(settings.city_window, settings.guessing_window) + timedelta(days=1)
    partition_days = [
        day
        for day in warehouse.transactions.days()
        if min(days) - day < max_window
        and (day - max(days) < max_window or len(bounded_days) < len(days))
    ]
    with scratch_scope(warehouse.spark):
        evaluator = RuleEvaluator.daily(
            _evidence(warehouse, partition_days, load_id), days, settings, bounded_days
        )
        warehouse.report.replace_partitions(evaluator.report(run_date), days, load_id)


def _evidence(
    warehouse: Warehouse, partition_days: Collection[date], load_id: str | None
) -> RuleInputs:
    """Build the rule inputs from the warehouse. Rows from ``load_id`` are visible only from their batch date.

    The blacklist grows with the bank and is far larger than its compressed files suggest, so it isn't broadcast.
    """
    is_new = f"load_id = {quoted(load_id)}" if load_id else "false"
    blacklist_df = warehouse.blacklist.read().hint("merge")

    def build_facts() -> DataFrame:
        transactions_df = warehouse.transactions.read_partitions(partition_days)
        return with_card_key(transactions_df).selectExpr(
            "*", f"IF({is_new}, batch_date, NULL) AS known_from"
        )

    def build_cities() -> DataFrame:
        known_from = f"IF({is_new}, effective_from, {MIN_DATE})"
        replaced_on = f"lead({known_from}, 1, {MAX_DATE}) OVER (PARTITION BY terminal_id ORDER BY version_no)"
        versions_df = warehouse.history(TERMINALS).read()
        periods_df = select_terminal_cities(
            versions_df,
            f"{known_from} AS effective_from",
            f"{replaced_on} AS effective_to",
        )
        return materialize(periods_df.filter("effective_from < effective_to"))

    def build_blacklist() -> DataFrame:
        validity_exprs = (
            f"IF({is_new}, batch_date, {MIN_DATE}) AS effective_from",
            f"{MAX_DATE} AS effective_to",
        )
        return blacklist_df.selectExpr("passport_num", "entry_dt", *validity_exprs)

    def build_passport_holders() -> DataFrame:
        cards_df, accounts_df, clients_df = (
            warehouse.history(spec).read() for spec in (CARDS, ACCOUNTS, CLIENTS)
        )
        holders_df = with_blacklist_flag(
            join_card_owners(get_current_versions(cards_df), accounts_df, clients_df),
            blacklist_df,
        )
        return materialize(holders_df.filter("is_listed"))

    def build_owners() -> DataFrame:
        return materialize(read_card_owners(warehouse))

    return RuleInputs(
        *run_concurrently(
            warehouse.spark,
            build_facts,
            build_owners,
            build_cities,
            build_blacklist,
            build_passport_holders,
        )
    )
