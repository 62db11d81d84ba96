"""Load watermarks: the date up to which each staging table's feed has been loaded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cardvigil.functions.text import quoted
from cardvigil.runtime.frames import conform_to_schema, create_local_df
from cardvigil.specs import MIN_DATE
from cardvigil.warehouse.table import Table

WATERMARK_COLUMNS = {"table_name": "string", "max_update_dt": "timestamp_ntz"}


class LoadWatermarks:
    """The watermark table, with one row per feed and bank table."""

    def __init__(self, table: Table, feeds: Sequence[str]):
        self._table = table
        self._feeds = feeds

    def read(self) -> DataFrame:
        return self._table.read()

    def of(self, feed: str) -> date | None:
        """Return the feed's watermark, or None if it is not set."""
        watermark_df = self.read().filter(f"table_name = {quoted(f'stg_{feed}')}")
        return watermark_df.selectExpr("CAST(max(max_update_dt) AS date)").first()[0]

    def seed(self) -> None:
        """Initialize missing watermarks to `MIN_DATE`, leaving existing ones unchanged."""
        existing_df = self.read()
        missing_df = self._rows(dict.fromkeys(self._feeds, MIN_DATE)).join(
            existing_df, "table_name", "left_anti"
        )
        if not missing_df.isEmpty():
            self._table.replace(existing_df.unionByName(missing_df).coalesce(1))

    def set(self, watermarks: Mapping[str, date], write_id: str | None = None) -> None:
        """Upsert the given feeds' watermarks, even if that moves them backwards. Unknown feeds are ignored."""
        updates_df = self._rows(
            {feed: day for feed, day in watermarks.items() if feed in self._feeds}
        )
        unchanged_df = self.read().join(updates_df, "table_name", "left_anti")
        self._table.replace(unchanged_df.unionByName(updates_df).coalesce(1), write_id)

    def _rows(self, watermarks: Mapping[str, date]) -> DataFrame:
        rows = [(f"stg_{feed}", day) for feed, day in watermarks.items()]
        return conform_to_schema(
            create_local_df(
                self._table.spark, rows, {**WATERMARK_COLUMNS, "max_update_dt": "date"}
            ),
            WATERMARK_COLUMNS,
        )
