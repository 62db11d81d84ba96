"""Replay archived deliveries through the streams to backfill a new warehouse and its monitors.

The archive is split into batches of whole dates, which bounds the size of a micro-batch. The stream
stops after each batch and resumes from its checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cardvigil.functions.times import is_in_dates
from cardvigil.runtime.frames import collect_distinct_dates, union_all
from cardvigil.sources.inbox import TableInbox, unpack
from cardvigil.sources.manifest import classify
from cardvigil.streaming.ingest import write_to_landing, start_ingest
from cardvigil.streaming.monitors import Monitor
from cardvigil.streaming.nightly import start_inbox_stream
from cardvigil.warehouse.layout import Warehouse


def replay_feeds(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    monitors: Sequence[Monitor] = (),
    num_batches: int = 2,
) -> None:
    """Ingest the archived feed rows, updating the given monitors after each batch."""
    for landing_paths in land_in_batches(warehouse, feeds, num_batches):
        start_ingest(warehouse, landing_paths, monitors).awaitTermination()


def land_in_batches(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], num_batches: int = 2
) -> Iterator[dict[str, str]]:
    """Write the rows to the warehouse's ``landing/<feed>`` directories, yielding their paths after each batch."""
    landing_paths = {name: f"{warehouse.location}/landing/{name}" for name in feeds}
    dates = collect_distinct_dates(
        union_all(df.selectExpr("file_date") for df in feeds.values()), "file_date"
    )
    for batch_dates in _split_into_batches(dates, num_batches):
        for name, df in feeds.items():
            write_to_landing(
                df.filter(is_in_dates("file_date", batch_dates)), landing_paths[name]
            )
        yield landing_paths


def replay_inbox(
    warehouse: Warehouse,
    files_df: DataFrame,
    bank_tables: Mapping[str, DataFrame],
    run_date: date,
    num_batches: int = 2,
) -> None:
    """Unpack a table of archived files into the warehouse's ``landing/inbox``, then load and report on them."""
    manifest = classify(TableInbox(files_df).listing())
    inbox_path = f"{warehouse.location}/landing/inbox"
    for batch_index, batch_dates in enumerate(
        _split_into_batches(collect_distinct_dates(manifest, "batch_date"), num_batches)
    ):
        unpack(
            manifest.filter(
                f"nvl({is_in_dates('batch_date', batch_dates)}, {batch_index == 0})"
            ),
            inbox_path,
        )
        start_inbox_stream(
            warehouse.spark, inbox_path, bank_tables, warehouse.location, run_date
        ).awaitTermination()


def _split_into_batches(days: Sequence[date], num_batches: int) -> list[Sequence[date]]:
    batch_size = max(-(-len(days) // num_batches), 1)
    return [
        days[start : start + batch_size] for start in range(0, len(days), batch_size)
    ]
