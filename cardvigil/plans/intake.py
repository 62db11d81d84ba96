"""Detect new and modified inbox files and batch them into loads.

Files stay in the inbox. The file log records each file's size, modification stamp and content digest as
last processed. A file whose size or stamp has changed is read once, and is loaded if its digest has changed
too. For senders whose tools preserve modification times, all files from a given date onward can be re-read.

A load starts by claiming its files and ends by recording them in the file log. A run that finds a claim
with no log entry resumes that load, with the same files, before ingesting new ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvigil.functions.times import date_literal, is_in_dates
from cardvigil.runtime.frames import collect_distinct_dates, aggregate_by
from cardvigil.runtime.scratch import materialize
from cardvigil.sources.inbox import Inbox
from cardvigil.sources.manifest import classify, file_patterns
from cardvigil.warehouse.layout import Warehouse

_READY = "status = 'ready'"
_IS_NEW_OR_MODIFIED = "NOT (size_bytes <=> known.size_bytes AND stamp <=> known.stamp)"

# By default Parquet checks its buffer size only after 100 or more rows, but each row here holds a whole file block.
_LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 1 << 24,
}


@dataclass(frozen=True)
class FileBatch:
    """The files processed by one load.

    Attributes:
        files: File metadata to record in the file log.
        blocks: The contents of the ready files.
        days: The batch dates of the ready files.
        newest_day: The latest batch date across all loads in this run.
    """

    load_id: str
    files: DataFrame
    blocks: DataFrame
    days: Sequence[date]
    newest_day: date | None


def iter_file_batches(
    warehouse: Warehouse,
    inbox: Inbox,
    dates_per_load: int | None = None,
    reread_since: date | None = None,
) -> Iterator[FileBatch]:
    """Yield pending batches in date order. Call `mark_processed` for each before the next one claims its files."""
    claims = warehouse.file_claims
    for load_id in claims.writes[-1:]:
        if load_id not in warehouse.file_log.writes:
            pending_dates = collect_distinct_dates(
                claims.read().filter(_READY), "batch_date"
            )
            blocks_df = materialize(
                inbox.contents(claims.read().filter(_READY)),
                _LARGE_VALUE_PARQUET_OPTIONS,
            )
            yield FileBatch(
                load_id,
                claims.read(),
                blocks_df,
                pending_dates,
                max(pending_dates, default=None),
            )

    latest_entry_sql = "max_by(struct(size_bytes, stamp, digest), entry_no) AS known"
    processed_df = aggregate_by(
        warehouse.file_log.read(), ["file_path"], latest_entry_sql
    )
    listing_df = inbox.listing()
    # The file log grows with the inbox, so a broadcast is only worthwhile if it avoids shuffling file contents.
    processed_df = (
        processed_df
        if "file_bytes" in listing_df.columns
        else processed_df.hint("merge")
    )
    classified_df = classify(
        listing_df.join(processed_df, "file_path", "left"),
        file_patterns(warehouse.feeds),
    )
    is_reread = (
        f"{_READY} AND batch_date >= {date_literal(reread_since)}"
        if reread_since
        else "false"
    )
    candidates_df = classified_df.filter(f"{_IS_NEW_OR_MODIFIED} OR {is_reread}")
    blocks_df = materialize(
        inbox.contents(candidates_df.filter(_READY)), _LARGE_VALUE_PARQUET_OPTIONS
    )
    digest_sql = "sha2(to_json(sort_array(collect_list(struct(block_no, sha2(file_bytes, 256))))), 256) AS content"
    files_df = materialize(
        candidates_df.drop("file_bytes")
        .join(
            aggregate_by(blocks_df, ["file_path"], digest_sql).hint("merge"),
            "file_path",
            "left",
        )
        .withColumn("digest", F.expr("nvl(content, string(size_bytes))"))
        .withColumn("status", F.expr("IF(digest = known.digest, 'unchanged', status)"))
        .withColumn("due", F.expr(f"IF({_READY}, batch_date, NULL)"))
        .filter(f"{_IS_NEW_OR_MODIFIED} OR {_READY}")
    )
    status_date_pairs = files_df.select("status", "due").distinct().collect()
    if all(status == "unchanged" for status, _ in status_date_pairs):
        if status_date_pairs:
            mark_processed(warehouse, files_df)
        return
    if reread_since or ("unchanged", None) in status_date_pairs:
        blocks_df = blocks_df.join(files_df.filter(_READY), "file_path", "left_semi")
    pending_dates = sorted(day for _, day in status_date_pairs if day)
    # Files that cannot be loaded, and files whose content is unchanged, are assigned to the first batch.
    for batch_index, batch_dates in enumerate(
        batched(pending_dates, dates_per_load or len(pending_dates))
        if pending_dates
        else [()]
    ):
        load_id = f"inbox-{claims.version + 1}-{warehouse.file_log.version}"
        claims.replace(
            files_df.filter(
                f"IF(due IS NULL, {batch_index == 0}, {is_in_dates('due', batch_dates)})"
            ),
            load_id,
        )
        batch_blocks_df = blocks_df.filter(is_in_dates("batch_date", batch_dates))
        yield FileBatch(
            load_id,
            claims.read(),
            batch_blocks_df,
            batch_dates,
            max(pending_dates, default=None),
        )


def mark_processed(
    warehouse: Warehouse, files_df: DataFrame, load_id: str | None = None
) -> None:
    """Record files in the file log. Call this last, after their data and reports have been written."""
    warehouse.file_log.append(
        files_df.selectExpr("*", f"{warehouse.file_log.version + 1}L AS entry_no"),
        load_id,
    )


def get_processed_dates(warehouse: Warehouse) -> list[date]:
    """Return the sorted batch dates of all ready files processed by earlier loads."""
    return collect_distinct_dates(
        warehouse.file_log.read().filter(_READY), "batch_date"
    )
