"""Streaming version of the nightly run: poll the inbox, then load and report on new or changed files."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardvigil.plans.nightly import NightlyOptions, run_nightly
from cardvigil.runtime.filesystem import Folder
from cardvigil.streaming.ingest import start
from cardvigil.warehouse.layout import Warehouse


def start_inbox_stream(
    spark: SparkSession,
    inbox_path: str,
    bank_tables: Mapping[str, DataFrame] | Callable[[], Mapping[str, DataFrame]],
    location: str,
    run_date: date | None = None,
    options: NightlyOptions | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream that calls `run_nightly` on files not consumed by an earlier batch.

    Spark's file source never rereads a path and skips hidden directories, so it would miss corrected files.
    A rate source therefore only triggers the batches, and the warehouse's file log determines what is new.
    The stream stops once it has caught up, unless ``trigger_interval`` is set (e.g. '10 minutes').
    ``bank_tables`` may be a callable that reloads the bank's tables for each batch.
    """
    Folder(spark, inbox_path).make()

    def process_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        run_nightly(
            spark,
            inbox_path,
            bank_tables() if callable(bank_tables) else bank_tables,
            location,
            run_date,
            options,
        )

    trigger_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start(
        trigger_stream,
        process_batch,
        Warehouse(spark, location),
        "inbox-beats",
        trigger_interval,
    )
