"""Run the warehouse's jobs from a shell, from cron or through spark-submit."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardvigil.dataset import Dataset
from cardvigil.plans.backfill import backfill
from cardvigil.plans.bank import BANK_TABLES, read_bank
from cardvigil.plans.nightly import NightlyOptions, run_nightly
from cardvigil.plans.reporting import report_since, rerun_day
from cardvigil.plans.retraction import summarize_changes, read_loaded_rows, retract
from cardvigil.plans.status import get_table_status
from cardvigil.rules.screening import DEFAULT_SETTINGS, RuleSettings
from cardvigil.runtime.session import build_session
from cardvigil.sources.database import Database
from cardvigil.specs import FEEDS
from cardvigil.streaming.nightly import start_inbox_stream
from cardvigil.warehouse.layout import Warehouse
from cardvigil.warehouse.table import ROWS_PER_FILE


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardvigil").setLevel(logging.INFO)
    args.job(build_session(), args)


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Load the bank tables and all new inbox files, and generate reports for the loaded dates."""
    run_nightly(
        spark,
        args.inbox,
        _read_bank_tables(spark, args),
        args.warehouse,
        args.run_date,
        _build_nightly_options(args),
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run the nightly pipeline as a streaming job that watches the inbox."""
    bank_reader = partial(_read_bank_tables, spark, args)
    start_inbox_stream(
        spark,
        args.inbox,
        bank_reader,
        args.warehouse,
        args.run_date,
        _build_nightly_options(args),
        args.every,
    ).awaitTermination()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill archived deliveries and generate a point-in-time report for each date."""
    warehouse = Warehouse(spark, args.warehouse)
    feeds = Dataset(spark, args.archive).feeds()
    backfill(
        warehouse,
        feeds,
        _read_bank_tables(spark, args),
        args.run_date or date.today(),
        _settings(args),
        reload=args.reload,
    )


def _retract(spark: SparkSession, args: Namespace) -> None:
    """Roll back one date's incorrect delivery, reprocess later dates, and show what changed."""
    warehouse = Warehouse(spark, args.warehouse)
    feeds = Dataset(spark, args.archive).feeds()
    rows_before = read_loaded_rows(warehouse)
    retract(warehouse, args.day, feeds, args.run_date or date.today(), _settings(args))
    changes = summarize_changes(rows_before, read_loaded_rows(warehouse)).filter(
        "rows_removed + rows_added > 0"
    )
    changes.orderBy("table_name", "load_date").show(1000, truncate=False)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Register the tables in the catalog, with entries that stay current after later loads."""
    Warehouse(spark, args.warehouse).publish(args.prefix)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Regenerate reports from the warehouse, starting at the load watermark by default."""
    warehouse = Warehouse(spark, args.warehouse)
    run_date = args.run_date or date.today()
    if args.day:
        rerun_day(warehouse, args.day, run_date, _settings(args))
    else:
        report_since(warehouse, run_date, args.since, _settings(args))


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show row counts and load watermarks."""
    get_table_status(Warehouse(spark, args.warehouse)).orderBy("table_name").show(
        truncate=False
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files and print the directories that are no longer needed. Do not run during a load."""
    for table in Warehouse(spark, args.warehouse).tables.values():
        table.compact(args.rows_per_file, args.spare_last)
        for expired_dir in table.expire(keep_versions=args.spare_last + 2):
            print(expired_dir)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, such as rules.fraud_report, on a directory of source tables."""
    package, _, name = args.name.partition(".")
    result = getattr(import_module(f"cardvigil.{package}.queries"), name)(
        spark, args.tables
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _read_bank_tables(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    if not args.bank.startswith("jdbc:"):
        return Dataset(spark, args.bank).bank()
    properties = (
        json.loads(args.bank_properties.read_text()) if args.bank_properties else {}
    )
    return read_bank(
        spark,
        Database(args.bank, properties),
        dict(zip(BANK_TABLES, args.bank_tables, strict=True)),
    )


def _settings(args: Namespace) -> RuleSettings:
    return RuleSettings(
        args.city_minutes,
        args.guessing_minutes,
        args.min_rejects,
        args.any_invalid_passport,
    )


def _build_nightly_options(args: Namespace) -> NightlyOptions:
    feed_overrides = json.loads(args.feeds.read_text()) if args.feeds else {}
    return NightlyOptions(
        rules=_settings(args),
        feeds={
            name: replace(FEEDS[name], **fields)
            for name, fields in feed_overrides.items()
        },
        last_file_only=args.last_file_only,
        strict=args.strict,
        dates_per_load=args.dates_per_load,
        reread_since=args.reread_since,
    )


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_parser() -> ArgumentParser:
    warehouse, rules, bank, inbox, archive = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    archive.add_argument(
        "--archive",
        required=True,
        help="a folder with the rows of the three feeds as Parquet",
    )

    rules.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="stamps the report; today by default",
    )
    rules.add_argument(
        "--city-minutes", type=_parse_minutes, default=DEFAULT_SETTINGS.city_window
    )
    rules.add_argument(
        "--guessing-minutes",
        type=_parse_minutes,
        default=DEFAULT_SETTINGS.guessing_window,
    )
    rules.add_argument("--min-rejects", type=int, default=DEFAULT_SETTINGS.min_rejects)
    rules.add_argument(
        "--any-invalid-passport",
        action="store_true",
        help="report expired passports even if unlisted",
    )

    bank.add_argument(
        "--bank",
        required=True,
        help="a JDBC URL, or a folder with the bank's tables as Parquet",
    )
    bank.add_argument(
        "--bank-properties",
        type=Path,
        help="a JSON file of JDBC properties, such as user and password",
    )
    bank.add_argument(
        "--bank-tables",
        nargs=3,
        default=list(BANK_TABLES.values()),
        metavar=tuple(BANK_TABLES),
    )

    inbox.add_argument(
        "--inbox", required=True, help="the folder into which files are delivered"
    )
    inbox.add_argument(
        "--feeds",
        type=Path,
        help="a JSON file with the fields of each feed's FeedSpec that differ",
    )
    inbox.add_argument(
        "--strict",
        action="store_true",
        help="stop at any violation instead of quarantining",
    )
    inbox.add_argument(
        "--last-file-only", action="store_true", help="read one file per feed and date"
    )
    inbox.add_argument(
        "--dates-per-load", type=int, help="all dates at once by default"
    )
    inbox.add_argument(
        "--reread-since",
        type=date.fromisoformat,
        help="compare all files from this date on by content",
    )

    parser = ArgumentParser(prog="cardvigil", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("nightly", _nightly, warehouse, inbox, bank, rules)
    watch_parser = add_command("watch", _watch, warehouse, inbox, bank, rules)
    watch_parser.add_argument(
        "--every",
        help="an interval such as '10 minutes'; without it, stop when caught up",
    )
    backfill_parser = add_command(
        "backfill", _backfill, warehouse, archive, bank, rules
    )
    backfill_parser.add_argument(
        "--reload",
        action="store_true",
        help="also load and report deliveries that haven't changed",
    )
    retract_parser = add_command("retract", _retract, warehouse, archive, rules)
    retract_parser.add_argument(
        "--day",
        required=True,
        type=date.fromisoformat,
        help="the date that is taken out",
    )
    publish_parser = add_command("publish", _publish, warehouse)
    publish_parser.add_argument(
        "--prefix", default="", help="stands before each table's name, such as 'fraud.'"
    )
    period_group = add_command(
        "report", _report, warehouse, rules
    ).add_mutually_exclusive_group()
    period_group.add_argument(
        "--since", type=date.fromisoformat, help="report everything from this day on"
    )
    period_group.add_argument(
        "--day", type=date.fromisoformat, help="replace the report of this one day"
    )
    add_command("status", _status, warehouse)
    compact_parser = add_command("compact", _compact, warehouse)
    compact_parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    compact_parser.add_argument(
        "--spare-last",
        type=int,
        default=4,
        help="0 is safe once the last load has finished",
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument("name")
    query_parser.add_argument(
        "--tables", required=True, help="the folder of source tables"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    return parser
