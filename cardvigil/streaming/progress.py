"""Running totals for in-progress deliveries, used to decide when to start the nightly load.

Offices may send a date's data in any number of parts, arbitrarily late. The aggregation has no
watermark, because that would drop late data; its state is one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardvigil.functions.amounts import total
from cardvigil.loads.validation import prepare
from cardvigil.runtime.frames import collect_distinct_dates
from cardvigil.runtime.scratch import materialize, scratch_scope
from cardvigil.specs import TOTAL_TYPE, TRANSACTION_FEED
from cardvigil.streaming.ingest import read_feed_stream, start
from cardvigil.warehouse.layout import Warehouse
from cardvigil.warehouse.table import Table

_COLUMNS = {
    "file_date": "date",
    "received": "bigint",
    "invalid": "bigint",
    "late": "bigint",
    "total_amt": TOTAL_TYPE,
    "latest_dt": "timestamp_ntz",
}


def get_progress_table(warehouse: Warehouse) -> Table:
    """Return the per-date table of received, invalid and late row counts, total amount and latest event time."""
    return warehouse.table("delivery_progress", _COLUMNS, partition_by="file_date")


def start_progress_stream(
    warehouse: Warehouse, landing_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start or resume the stream that aggregates transactions arriving in the landing directory."""
    table = get_progress_table(warehouse)
    stream_df = read_feed_stream(warehouse.spark, TRANSACTION_FEED.name, landing_path)
    aggregates = (
        "count(*) AS received",
        "count(problem) AS invalid",
        "count_if(date(trans_date) < batch_date) AS late",
        f"{total('amt')} AS total_amt",
        "max(trans_date) AS latest_dt",
    )
    by_date = prepare(stream_df, TRANSACTION_FEED).groupBy(
        F.col("batch_date").alias("file_date")
    )
    totals = by_date.agg(*map(F.expr, aggregates))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_df = materialize(batch_df)
            table.replace_partitions(
                batch_df,
                collect_distinct_dates(batch_df, "file_date"),
                f"progress-{batch_id}",
            )

    return start(
        totals,
        write_batch,
        warehouse,
        "progress",
        trigger_interval,
        output_mode="update",
    )
