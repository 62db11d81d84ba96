"""Load blacklist entries. Each batch is a full snapshot of the active entries, so only first occurrences are appended."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardvigil.functions.text import quoted
from cardvigil.loads.validation import get_accepted_rows, to_quarantine_rows, prepare
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.frames import aggregate_by
from cardvigil.specs import BLACKLIST_FEED, FeedSpec
from cardvigil.warehouse.layout import Warehouse

# Null struct fields compare as equal, which makes this a null-safe join key.
_ENTRY = "struct(passport_num, entry_dt) AS entry"


def get_new_blacklist_entries(
    rows: DataFrame, existing: DataFrame | None = None, feed: FeedSpec = BLACKLIST_FEED
) -> DataFrame:
    """Return the rows whose passport number and entry date appear in no earlier batch, keeping within-batch duplicates.

    The blacklist grows with the bank's customer base, so use sort-merge joins instead of broadcasting it.
    """
    entries = get_accepted_rows(prepare(rows, feed), feed).selectExpr(
        _ENTRY, "batch_date"
    )
    first_seen = aggregate_by(entries, ["entry"], "min(batch_date) AS batch_date")
    if existing is not None:
        first_seen = first_seen.join(
            existing.selectExpr(_ENTRY).distinct().hint("merge"), "entry", "left_anti"
        )
    new_entries = entries.join(
        first_seen.hint("merge"), ["entry", "batch_date"], "left_semi"
    )
    return new_entries.selectExpr("entry.*", "batch_date")


def load_blacklist(warehouse: Warehouse, rows: DataFrame, load_id: str) -> None:
    """Append the new entries, and quarantine invalid rows."""
    feed = warehouse.feeds["blacklist"]
    entries = get_new_blacklist_entries(
        rows, warehouse.blacklist.before(load_id), feed
    ).hint("rebalance")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.blacklist.append(
            entries.selectExpr("*", f"{quoted(load_id)} AS load_id"), load_id
        ),
        lambda: warehouse.set_aside(
            feed.name, to_quarantine_rows(prepare(rows, feed)), load_id
        ),
    )
