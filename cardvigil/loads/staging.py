"""Staging tables holding the latest delivery of each feed, typed and validated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardvigil.loads.validation import get_accepted_rows, prepare
from cardvigil.specs import FEEDS
from cardvigil.warehouse.layout import Warehouse


def overwrite_staging(
    warehouse: Warehouse, name: str, rows: DataFrame, load_id: str | None = None
) -> None:
    """Overwrite a staging table with one feed delivery or one bank table snapshot.

    Raises `UnknownFeed` if ``name`` is neither a feed nor a bank table.
    """
    table = warehouse.staging(name)
    if feed := warehouse.feeds.get(name):
        rows = get_accepted_rows(prepare(rows, feed), feed).withColumnsRenamed(
            FEEDS[name].delivered_names
        )
    table.replace(rows, load_id)
