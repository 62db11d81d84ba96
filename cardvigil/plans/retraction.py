"""Remove an incorrect delivery date, and all data derived from it, from the warehouse.

Later loads depend on a date in several ways: they are deduplicated against its ids and blacklist entries, changes
are detected against its terminal versions, and its facts feed later reports. The warehouse is therefore rolled
back to just before that date, and later deliveries are replayed in one pass. Earlier dates are unaffected.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvigil.functions.text import quoted
from cardvigil.functions.times import date_literal, is_in_dates
from cardvigil.operators.bloom import bloom_prefilter
from cardvigil.plans.feeds import compute_control_totals, start_load, write_load
from cardvigil.plans.reporting import report_days
from cardvigil.rules.screening import DEFAULT_SETTINGS, RuleSettings
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.frames import row_hash, aggregate_by, union_all
from cardvigil.runtime.scratch import materialize
from cardvigil.specs import MAX_DATE, MIN_DATE, TERMINALS
from cardvigil.warehouse.layout import BLACKLIST_COLUMNS, FACT_COLUMNS, Warehouse

_BUCKETS_PER_DATE = 4096


class IncompleteArchiveError(LookupError):
    """A later delivery can't be replayed, so the retraction would lose rows. Nothing was changed."""


def retract(
    warehouse: Warehouse,
    day: date,
    archive: Mapping[str, DataFrame],
    run_date: date,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> None:
    """Rebuild the warehouse as if ``day`` had never been delivered, replaying feed rows from ``archive``.

    The date is removed from the feed log in the final write, so an interrupted retraction can be retried,
    rerunning a completed one is a no-op, and a corrected delivery can be loaded afterwards.
    """
    log_rows = aggregate_by(
        warehouse.feed_log.read(),
        ["feed", "file_date"],
        "max(received)",
        "max(reported)",
    ).collect()
    if all(row.file_date != day for row in log_rows):
        return
    later_deliveries = [row for row in log_rows if row.file_date > day]
    replay_feeds = {
        name: df.filter(
            is_in_dates(
                "file_date",
                (row.file_date for row in later_deliveries if row.feed == name),
            )
        )
        for name, df in archive.items()
    }
    load = start_load(warehouse, replay_feeds, f"retraction-{uuid4().hex}")
    if missing := [
        f"{feed} of {file_date}"
        for feed, file_date, row_count, _ in later_deliveries
        if load.received.get((feed, file_date), 0) < row_count
    ]:
        raise IncompleteArchiveError(", ".join(sorted(missing)))

    _roll_back(warehouse, day)
    for feed in {
        row.feed for row in log_rows if row.file_date == day
    } - load.feeds.keys():
        warehouse.staging(feed).clear()
    write_load(warehouse, load)
    warehouse.report.delete_where(f"batch_date = {date_literal(day)}")
    reported_days = [
        file_date for _, file_date, _, was_reported in later_deliveries if was_reported
    ]
    report_days(warehouse, reported_days, [], run_date, settings, load.id)

    remaining_deliveries = sorted(
        (row.file_date, row.feed) for row in log_rows if row.file_date != day
    )
    warehouse.marks.set(
        dict.fromkeys(warehouse.feeds, MIN_DATE)
        | {feed: file_date for file_date, feed in remaining_deliveries}
    )
    log_df = warehouse.feed_log.read()
    retracted_df = log_df.filter(f"file_date = {date_literal(day)}").selectExpr(
        "*", f"{date_literal(run_date)} AS retracted_on"
    )
    warehouse.retractions.append(retracted_df, f"{day}-{warehouse.feed_log.version}")
    earlier_log_df = log_df.filter(f"file_date < {date_literal(day)}")
    warehouse.feed_log.replace(
        earlier_log_df.unionByName(
            compute_control_totals(warehouse, load, reported_days)
        ),
        load.id,
    )


def read_loaded_rows(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the business columns of each table populated by deliveries, with each row's ``load_date``."""
    tables = {
        "fact_transactions": warehouse.transactions.read().select(*FACT_COLUMNS),
        "fact_blacklist": warehouse.blacklist.read().select(*BLACKLIST_COLUMNS),
        "dim_terminals": warehouse.history(TERMINALS)
        .read()
        .select(*TERMINALS.version_columns)
        .drop("version_no"),
        "rep_fraud": warehouse.report.read().drop("report_dt"),
    }
    renames = {"batch_date": "load_date", "effective_from": "load_date"}
    return {name: df.withColumnsRenamed(renames) for name, df in tables.items()}


def summarize_changes(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Diff two `read_loaded_rows` snapshots, counting rows before, after, removed and added per table and load date.

    Each date's rows are hashed into buckets, with counts and sums of 64-bit hashes aggregated map-side. Only
    rows in buckets that are non-empty on both sides and differ are shuffled and compared by value.
    """
    bucket_keys = ["table_name", "load_date", "bucket"]
    count_exprs = ("count_if(side < 0) AS old", "count_if(side > 0) AS new")

    def assign_buckets(name: str) -> DataFrame:
        combined_df = (
            before[name]
            .selectExpr("*", "-1 AS side")
            .union(after[name].selectExpr("*", "1"))
        )
        hashed_df = combined_df.selectExpr(
            "*", f"'{name}' AS table_name", f"{row_hash(before[name].columns)} AS hash"
        )
        return hashed_df.selectExpr(
            "*",
            f"xxhash64(load_date, pmod(xxhash64(hash), {_BUCKETS_PER_DATE})) AS bucket",
        )

    bucketed_tables = {name: assign_buckets(name) for name in before}
    checksum_differs = "sum(side) != 0 OR sum(side * (hash & 4294967295)) != 0 OR sum(side * shiftright(hash, 32)) != 0"
    hashes_df = union_all(
        df.select(*bucket_keys, "side", "hash") for df in bucketed_tables.values()
    )
    buckets_df = materialize(
        aggregate_by(
            hashes_df,
            bucket_keys,
            *count_exprs,
            f"min(side) < max(side) AND ({checksum_differs}) AS is_mixed",
        )
    )
    mismatched_df = materialize(
        buckets_df.filter("is_mixed").selectExpr("table_name", "bucket").distinct()
    )

    def compare_rows(name: str) -> DataFrame:
        table_buckets_df = mismatched_df.filter(f"table_name = '{name}'").select(
            "bucket"
        )
        candidates_df = bloom_prefilter(
            bucketed_tables[name], table_buckets_df, "bucket"
        ).join(table_buckets_df, "bucket")
        counts_df = aggregate_by(candidates_df, before[name].columns, *count_exprs)
        return counts_df.selectExpr(
            f"'{name}' AS table_name", "load_date", "old", "new"
        )

    return aggregate_by(
        union_all([buckets_df.filter("NOT is_mixed"), *map(compare_rows, before)]),
        ["table_name", "load_date"],
        "sum(old) AS rows_before",
        "sum(new) AS rows_after",
        "sum(greatest(old - new, 0)) AS rows_removed",
        "sum(greatest(new - old, 0)) AS rows_added",
    )


def _roll_back(warehouse: Warehouse, day: date) -> None:
    """Delete rows stored by deliveries on or after ``day``, and reopen the terminal versions they closed."""
    on_or_after = f">= {date_literal(day)}"
    history = warehouse.history(TERMINALS)
    reopen_exprs = {
        "effective_to": F.expr(
            f"IF(effective_to {on_or_after}, {date_literal(MAX_DATE)}, effective_to)"
        ),
        "deleted_flg": F.expr(f"NOT effective_to {on_or_after}"),
        "end_reason": F.expr(f"IF(effective_to {on_or_after}, NULL, end_reason)"),
    }
    is_feed_source = f"source IN ({', '.join(map(quoted, warehouse.feeds))})"
    run_concurrently(
        warehouse.spark,
        partial(warehouse.transactions.delete_where, f"batch_date {on_or_after}"),
        partial(warehouse.blacklist.delete_where, f"batch_date {on_or_after}"),
        partial(
            warehouse.quarantine.delete_where,
            f"batch_date {on_or_after} AND {is_feed_source}",
        ),
        partial(
            history.replace,
            history.read()
            .filter(f"NOT effective_from {on_or_after}")
            .withColumns(reopen_exprs),
        ),
    )
