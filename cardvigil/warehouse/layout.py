"""Table definitions for a warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardvigil.functions.text import quoted
from cardvigil.operators.scd2 import history_columns
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.frames import create_empty_df, union_all
from cardvigil.runtime.scratch import new_scratch_path
from cardvigil.specs import (
    AMOUNT_TYPE,
    BANK_DIMENSIONS,
    BLACKLIST_FEED,
    DIMENSIONS,
    FEEDS,
    Columns,
    DimensionSpec,
    FeedSpec,
)
from cardvigil.warehouse.marks import WATERMARK_COLUMNS, LoadWatermarks
from cardvigil.warehouse.table import Table

FACT_COLUMNS = {
    "trans_id": "string",
    "trans_date": "timestamp_ntz",
    "card_num": "string",
    "oper_type": "string",
    "amt": AMOUNT_TYPE,
    "oper_result": "string",
    "terminal": "string",
    "batch_date": "date",
}
BLACKLIST_COLUMNS = {**BLACKLIST_FEED.warehouse_columns, "batch_date": "date"}
REPORT_COLUMNS = {
    "event_dt": "timestamp_ntz",
    "passport": "string",
    "fio": "string",
    "phone": "string",
    "event_type": "string",
    "report_dt": "timestamp_ntz",
    "batch_date": "date",
}
QUARANTINE_COLUMNS = {
    "source": "string",
    "batch_date": "date",
    "file_path": "string",
    "reason": "string",
    "record": "string",
    "load_id": "string",
}
FEED_LOG_COLUMNS = {
    "feed": "string",
    "file_date": "date",
    "received": "bigint",
    "stored": "bigint",
    "rejected": "bigint",
    "skipped": "bigint",
    "load_id": "string",
    "reported": "boolean",
    "digest": "string",
}
BANK_LOG_COLUMNS = {
    "dimension": "string",
    "extract_date": "date",
    "source_rows": "bigint",
    "new_keys": "bigint",
    "changed_keys": "bigint",
    "rejected_changes": "bigint",
    "unchanged_keys": "bigint",
    "load_id": "string",
}
FILE_COLUMNS = {
    "file_path": "string",
    "size_bytes": "bigint",
    "stamp": "string",
    "digest": "string",
    "feed": "string",
    "batch_date": "date",
    "status": "string",
}

RETAINED_VERSIONS = 8
"""Number of table versions retained during cleanup, so that in-flight readers of those versions can finish."""


class UnknownFeed(KeyError):
    """Raised when the warehouse has no feed or bank table with the given name."""


class Warehouse:
    """All tables under one root directory. All state is persisted in that directory.

    Attributes:
        feeds: Specs of the three feeds, used by loads that run on this instance.
        transactions: One fact per transaction, partitioned by transaction date.
        blacklist: Passport blacklist entries.
        report: The fraud report, partitioned by batch date.
        quarantine: Rejected files, rows and changes, each with a reason.
        feed_log: Control totals per feed and date. A load is complete once it is recorded here.
        bank_log: Control totals per bank table snapshot.
        file_claims: Inbox files claimed by the latest load, whether or not it completed.
        file_log: Inbox files consumed by loads, with one entry each time a file is consumed.
        retractions: Entries retracted from the feed log.
        marks: Load watermarks: the date up to which each feed is loaded.
    """

    def __init__(
        self, spark: SparkSession, location: str, feeds: Mapping[str, FeedSpec] = FEEDS
    ):
        if unknown_feeds := feeds.keys() - FEEDS.keys():
            raise UnknownFeed(", ".join(sorted(unknown_feeds)))
        self.spark = spark
        self.feeds = FEEDS | dict(feeds)
        self.location = str(location).rstrip("/")
        self.tables: dict[str, Table] = {}

        staging_schemas = {feed.name: feed.staging_columns for feed in FEEDS.values()}
        staging_schemas |= {spec.name: spec.source_columns for spec in BANK_DIMENSIONS}
        for name, columns in staging_schemas.items():
            self.table(f"stg_{name}", columns)
        for spec in DIMENSIONS:
            self.table(
                f"dim_{spec.name}", history_columns(spec), partition_by="deleted_flg"
            )

        self.transactions = self.table(
            "fact_transactions",
            {
                **FACT_COLUMNS,
                "digest": "bigint",
                "load_id": "string",
                "trans_day": "date",
            },
            partition_by="trans_day",
            sort_by=["trans_id"],
        )
        self.blacklist = self.table(
            "fact_blacklist", {**BLACKLIST_COLUMNS, "load_id": "string"}
        )
        self.report = self.table(
            "rep_fraud", REPORT_COLUMNS, partition_by="batch_date", sort_by=["event_dt"]
        )
        self.quarantine = self.table("quarantine", QUARANTINE_COLUMNS)
        self.feed_log = self.table("meta_feed_log", FEED_LOG_COLUMNS)
        self.bank_log = self.table("meta_bank_log", BANK_LOG_COLUMNS)
        self.file_claims = self.table("meta_file_claims", FILE_COLUMNS)
        self.file_log = self.table(
            "meta_file_log", {**FILE_COLUMNS, "entry_no": "bigint"}
        )
        self.retractions = self.table(
            "meta_retractions", {**FEED_LOG_COLUMNS, "retracted_on": "date"}
        )
        self.marks = LoadWatermarks(
            self.table("meta_load_marks", WATERMARK_COLUMNS), list(staging_schemas)
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in the shared scratch space, deleted when the application ends."""
        return cls(spark, new_scratch_path(spark))

    def table(self, name: str, columns: Columns, **table_options) -> Table:
        """Return the named table, registering it on the first call. Jobs use this to add their own tables."""
        return self.tables.setdefault(
            name, Table(self.spark, f"{self.location}/{name}", columns, **table_options)
        )

    def create(self) -> None:
        """Create any missing tables."""
        run_concurrently(self.spark, *(table.create for table in self.tables.values()))

    def register_views(self) -> None:
        """Register each table's current contents as a temporary view of the same name for ``spark.sql``."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def publish(
        self, prefix: str = "", name_overrides: Mapping[str, str] | None = None
    ) -> dict[str, str]:
        """Register all tables in the catalog, for any session that shares it, and return their SQL names.

        Each SQL name is ``prefix`` (e.g. ``fraud.``) plus the table name, unless set in ``name_overrides``.
        The names are persisted with the tables, so the views reflect later writes without republishing.
        """
        view_names = {name: prefix + name for name in self.tables} | dict(
            name_overrides or {}
        )
        run_concurrently(
            self.spark,
            *(
                partial(self.tables[name].publish_as, view)
                for name, view in view_names.items()
            ),
        )
        return view_names

    def tidy(self) -> None:
        """Compact small directories from earlier loads and expire versions this run superseded. Call between loads."""

        def compact_and_expire(table: Table) -> None:
            if table.version > RETAINED_VERSIONS:
                table.merge_recent()
                table.expire(RETAINED_VERSIONS)

        run_concurrently(
            self.spark,
            *(partial(compact_and_expire, table) for table in self.tables.values()),
        )

    def staging(self, name: str) -> Table:
        """Return the staging table holding a feed's latest delivery or a bank table's latest snapshot."""
        if f"stg_{name}" not in self.tables:
            raise UnknownFeed(name)
        return self.tables[f"stg_{name}"]

    def history(self, spec: DimensionSpec) -> Table:
        return self.tables[f"dim_{spec.name}"]

    def set_aside(self, source: str, rejected_df: DataFrame, load_id: str) -> None:
        """Quarantine rows that have a ``reason`` and, optionally, ``batch_date``, ``file_path`` and ``record``."""
        tagged_df = rejected_df.selectExpr(
            "*", f"{quoted(source)} AS source", f"{quoted(load_id)} AS load_id"
        )
        quarantine_df = union_all(
            [tagged_df, create_empty_df(self.spark, QUARANTINE_COLUMNS)]
        )
        self.quarantine.append(quarantine_df.hint("rebalance"), f"{load_id}/{source}")

    def set_aside_by(self, source: str, load_id: str) -> DataFrame:
        return self.quarantine.written_by(f"{load_id}/{source}")
