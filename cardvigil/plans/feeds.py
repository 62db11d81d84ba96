"""Load deliveries of the three feeds. A load processes any number of dates in one pass.

A load has three steps: `start_load` counts the received rows, `write_load` writes the data, and
`finish_load` advances the watermarks and records the load in the feed log. Reporting runs between the
last two. Every write is tagged with the load ID, so a load can safely be retried after failing at any point.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from cardvigil.functions.text import quoted
from cardvigil.functions.times import date_literal, is_in_dates
from cardvigil.loads.blacklist import load_blacklist
from cardvigil.loads.dimensions import load_terminals
from cardvigil.loads.staging import overwrite_staging
from cardvigil.loads.transactions import load_transactions
from cardvigil.loads.validation import raise_on_violations
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.frames import (
    rows_digest,
    create_local_df,
    aggregate_by,
    union_all,
)
from cardvigil.specs import TERMINALS
from cardvigil.warehouse.layout import UnknownFeed, Warehouse

log = logging.getLogger(__name__)

_LOADERS = {
    "transactions": load_transactions,
    "terminals": load_terminals,
    "blacklist": load_blacklist,
}


@dataclass(frozen=True)
class Load:
    """A batch of deliveries that are loaded together.

    Attributes:
        feeds: The DataFrame of each non-empty feed, including ``file_date``.
        received: Row count per feed and date.
        digests: Content digest per feed and date.
        skipped: The (feed, date) pairs skipped because identical rows were already loaded.
    """

    id: str
    feeds: Mapping[str, DataFrame]
    received: Mapping[tuple[str, date], int]
    digests: Mapping[tuple[str, date], str]
    skipped: Sequence[tuple[str, date]] = ()

    def days(self, feed: str | None = None) -> list[date]:
        """Return the sorted delivery dates of one feed, or of all feeds by default."""
        return sorted({day for name, day in self.received if feed in (None, name)})


def start_load(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    load_id: str | None = None,
    strict: bool = False,
    reload: bool = True,
) -> Load:
    """Compute each delivery's row count and digest without writing. With ``strict``, any violation fails the load.

    Without ``reload``, a feed's date is skipped if the feed log shows that identical rows were loaded; any
    new or changed row causes it to be reloaded. The default load ID is stable across retries.
    """
    if unknown_feeds := feeds.keys() - warehouse.feeds.keys():
        raise UnknownFeed(", ".join(sorted(unknown_feeds)))

    def summarize_feed(name: str) -> DataFrame:
        digest_sql = f"{rows_digest(warehouse.feeds[name].columns)} AS digest"
        return aggregate_by(
            feeds[name],
            ["file_date"],
            f"'{name}' AS feed",
            digest_sql,
            "count(*) AS received",
        )

    summaries = sorted(union_all(map(summarize_feed, feeds)).collect())
    already_loaded = (
        set()
        if reload
        else set(
            warehouse.feed_log.read().select("file_date", "feed", "digest").collect()
        )
    )
    pending = {
        (row.feed, row.file_date): row
        for row in summaries
        if row[:3] not in already_loaded
    }
    skipped = [
        (row.feed, row.file_date) for row in summaries if row[:3] in already_loaded
    ]
    if skipped:
        log.info(
            "Already loaded, and skipped: %s",
            ", ".join(f"{feed} of {day}" for feed, day in skipped),
        )
    pending_feeds = {
        name: feeds[name].filter(
            f"NOT {is_in_dates('file_date', (day for feed, day in skipped if feed == name))}"
        )
        for name in sorted({name for name, _ in pending})
    }
    if strict and pending_feeds:
        raise_on_violations(pending_feeds, warehouse.feeds)
    digests = {delivery: row.digest for delivery, row in pending.items()}
    fingerprint = hashlib.blake2s(repr(digests).encode(), digest_size=6).hexdigest()
    load_id = load_id or f"feeds-{warehouse.feed_log.version + 1}-{fingerprint}"
    return Load(
        load_id,
        pending_feeds,
        {delivery: row.received for delivery, row in pending.items()},
        digests,
        skipped,
    )


def write_load(warehouse: Warehouse, load: Load) -> None:
    """Write facts, terminal versions and quarantined rows, and stage each feed's latest delivery."""
    tasks = []
    for name, df in load.feeds.items():
        latest_df = df.filter(f"file_date = {date_literal(load.days(name)[-1])}")
        tasks += [
            partial(_LOADERS[name], warehouse, df, load.id),
            partial(overwrite_staging, warehouse, name, latest_df, load.id),
        ]
    run_concurrently(warehouse.spark, *tasks)


def finish_load(warehouse: Warehouse, load: Load, reported: bool = False) -> None:
    """Update the watermarks, then commit the load by appending its control totals to the feed log."""
    if load.feeds:
        warehouse.marks.set({name: load.days(name)[-1] for name in load.feeds}, load.id)
        warehouse.feed_log.append(
            compute_control_totals(warehouse, load, load.days() if reported else []),
            load.id,
        )


def load_deliveries(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    *,
    reload: bool = False,
    strict: bool = False,
) -> Load:
    """Load deliveries without building reports. Already loaded deliveries are skipped unless ``reload`` is set."""
    load = start_load(warehouse, feeds, strict=strict, reload=reload)
    if load.feeds:
        run_concurrently(
            warehouse.spark, warehouse.marks.seed, partial(write_load, warehouse, load)
        )
        finish_load(warehouse, load)
    return load


def compute_control_totals(
    warehouse: Warehouse, load: Load, reported_dates: Collection[date]
) -> DataFrame:
    """Build a load's feed log rows. Stored and rejected counts are read from the target tables for reconciliation."""
    new_versions_df = (
        warehouse.history(TERMINALS).read().filter(f"load_id = {quoted(load.id)}")
    )
    target_readers = {
        "transactions": lambda: warehouse.transactions.written_by(load.id),
        "terminals": lambda: new_versions_df.selectExpr("effective_from AS batch_date"),
        "blacklist": lambda: warehouse.blacklist.written_by(load.id),
    }
    received_rows = [
        (*delivery, "received", count, load.digests[delivery])
        for delivery, count in load.received.items()
    ]
    schema = {
        "feed": "string",
        "file_date": "date",
        "fate": "string",
        "received": "bigint",
        "digest": "string",
    }
    outcome_dfs = [create_local_df(warehouse.spark, received_rows, schema)]
    for name in load.feeds:
        for outcome, df in (
            ("stored", target_readers[name]()),
            ("rejected", warehouse.set_aside_by(name, load.id)),
        ):
            outcome_dfs.append(
                df.selectExpr(
                    f"'{name}' AS feed",
                    "batch_date AS file_date",
                    f"'{outcome}' AS fate",
                )
            )
    return aggregate_by(
        union_all(outcome_dfs),
        ["feed", "file_date"],
        "sum(received) AS received",
        "count_if(fate = 'stored') AS stored",
        "count_if(fate = 'rejected') AS rejected",
        "max(digest) AS digest",
    ).selectExpr(
        "*",
        "received - stored - rejected AS skipped",
        f"{quoted(load.id)} AS load_id",
        f"feed = 'transactions' AND {is_in_dates('file_date', reported_dates)} AS reported",
    )
