"""A single streaming query that ingests feeds from landing folders and updates any number of monitors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardvigil.plans.feeds import finish_load, start_load, write_load
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.filesystem import Folder
from cardvigil.runtime.frames import to_ddl, union_all
from cardvigil.runtime.scratch import ZSTD_WRITE_OPTIONS, scratch_scope
from cardvigil.specs import FEEDS
from cardvigil.streaming.monitors import Monitor
from cardvigil.warehouse.layout import Warehouse

# By default Spark ignores files more than a week older than the newest, but late-arriving files must still be ingested.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def write_to_landing(df: DataFrame, landing_dir: str) -> None:
    """Write complete deliveries to a landing folder atomically, so the stream sees all of their files or none.

    Requires storage with atomic directory renames. On other storage, write only while the stream is stopped.
    """
    folder = Folder(df.sparkSession, landing_dir)
    name = f"delivery-{uuid4().hex}"
    df.write.options(**ZSTD_WRITE_OPTIONS).parquet(f"{folder.location}/_{name}")
    folder.publish(f"_{name}", name)


def read_feed_stream(spark: SparkSession, feed: str, landing_dir: str) -> DataFrame:
    """Read a feed's landing folder as a stream with the feed's declared schema."""
    Folder(spark, landing_dir).make()
    return (
        spark.readStream.schema(to_ddl(FEEDS[feed].delivery_columns))
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(landing_dir)
    )


def start_ingest(
    warehouse: Warehouse,
    landing_dirs: Mapping[str, str],
    monitors: Sequence[Monitor] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume ingesting each feed from its landing folder. Deliveries must arrive in ascending date order.

    The query stops after processing all available data, unless a trigger ``interval`` such as '1 minute' is given.
    """
    spark = warehouse.spark
    name = "-".join(["stream", *sorted(landing_dirs)])

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        feeds = {
            feed: batch_df.filter(f"feed = '{feed}'").selectExpr(
                *FEEDS[feed].delivery_columns
            )
            for feed in landing_dirs
        }
        load = start_load(warehouse, feeds, f"{name}-{batch_id}")
        write_load(warehouse, load)
        with scratch_scope(spark):
            monitor_updates = (
                partial(monitor.update, warehouse, load.id) for monitor in monitors
            )
            run_concurrently(
                spark, partial(finish_load, warehouse, load), *monitor_updates
            )
        warehouse.tidy()

    streams = (
        read_feed_stream(spark, feed, landing_dirs[feed]).selectExpr(
            "*", f"'{feed}' AS feed"
        )
        for feed in sorted(landing_dirs)
    )
    return start(union_all(streams), load_batch, warehouse, name, interval)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query with its checkpoint stored in the warehouse, so the two stay in sync."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = f"{warehouse.location}/stream_progress/{name}"
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint_dir)
