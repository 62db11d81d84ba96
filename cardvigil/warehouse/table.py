"""A Parquet table with atomic, idempotent writes.

Plain Parquet has no transactions, so every write goes to a new folder and is then committed by
a small versioned manifest that lists the active folders. A reader sees all of a write or none of
it, a failed write leaves the table unchanged, and a recent write that is retried with the same
id is skipped. Files are never modified in place. Only one process may write at a time.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cached_property
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvigil.functions.text import quoted
from cardvigil.runtime.filesystem import Folder
from cardvigil.runtime.frames import (
    conform_to_schema,
    to_ddl,
    create_empty_df,
    aggregate_by,
)
from cardvigil.runtime.scratch import ZSTD_WRITE_OPTIONS
from cardvigil.specs import Columns
from cardvigil.warehouse.views import define_view

MAX_WRITE_HISTORY = 64
"""Number of versions for which a retried write is detected and the snapshot before it can be read."""

ROWS_PER_FILE = 5_000_000

_DATE_PATTERN = re.compile(r"(?!0000)\d{4}-\d\d-\d\d")
_MERGED_PREFIX = "merged-"
_ROW_FOLDER_EXPR = "url_decode(replace(regexp_extract(_metadata.file_path, '.*/(write=.*)/'), '+', '%2B'))"


@dataclass(frozen=True)
class _VersionManifest:
    """Metadata for one version: recent write ids with their versions, active folders with their writes, and views."""

    number: int = 0
    writes: dict[str, int] = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    views: list[str] = field(default_factory=list)


def _version_file(version: int) -> str:
    return f"_versions/{version:09d}.json"


def _parse_partition_value(folder: str) -> str:
    """Return the partition value in a path such as ``write=.../day=2024-02-01``; empty if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]


class Table:
    """A versioned Parquet table at ``location``. It reads as empty until the first write.

    Args:
        partition_by: A date or boolean column to partition the table by.
        sort_by: The sort order within files, which lets Parquet skip row groups by these columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: Columns,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.columns = columns
        self.location = location
        self._partition_by = [partition_by] if partition_by else []
        self._sort_by = sort_by
        self._known: _VersionManifest | None = None
        self._lock = RLock()

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.location)

    def exists(self) -> bool:
        return self._folder.exists("_versions")

    def create(self) -> None:
        """Create an empty table, or refresh its catalog views if it already exists."""
        with self._lock:
            (self._define_views if self.exists() else self._publish)(self._latest())

    def publish_as(self, view_name: str) -> None:
        """Register the table as a catalog view, which every subsequent writer keeps up to date."""
        with self._lock:
            latest = self._latest()
            updated = replace(
                latest,
                number=latest.number + 1,
                views=sorted({*latest.views, view_name}),
            )
            self._define_views(updated)
            if view_name not in latest.views:
                self._publish(updated)

    @property
    def version(self) -> int:
        """The current version number, incremented by every commit."""
        return self._latest().number

    @property
    def writes(self) -> list[str]:
        """The ids of the recent writes, oldest first."""
        return list(self._latest().writes)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the result until `expire` removes its files."""
        return self._scan(self._latest().folders)

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the given partitions without listing the folders of any others."""
        partitions = {str(value).lower() for value in values}
        return self._scan(
            [
                folder
                for folder in self._latest().folders
                if _parse_partition_value(folder) in partitions
            ]
        )

    def days(self) -> list[date]:
        """Return the sorted dates that have rows in a date-partitioned table."""
        values = {_parse_partition_value(folder) for folder in self._latest().folders}
        return sorted(
            date.fromisoformat(value)
            for value in values
            if _DATE_PATTERN.fullmatch(value)
        )

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def before(self, write_id: str) -> DataFrame:
        """Read the snapshot before a write (the current one for a new id), so a retry starts from the same state."""
        latest = self._latest()
        return self._scan(
            (
                self._load(latest.writes[write_id] - 1)
                if write_id in latest.writes
                else latest
            ).folders
        )

    def written_by(self, write_id: str) -> DataFrame:
        """Read the rows of one write that are still active and haven't been compacted."""
        return self._scan(
            [
                folder
                for folder, origin in self._latest().folders.items()
                if origin == write_id
            ]
        )

    def append(self, rows: DataFrame, write_id: str | None = None) -> None:
        """Append rows. As in all writes, columns are matched by name."""
        self._write(rows, write_id, keeps=lambda folder: True)

    def replace(self, rows: DataFrame, write_id: str | None = None) -> None:
        self._write(rows, write_id, keeps=lambda folder: False)

    def replace_partitions(
        self, rows: DataFrame, values: Collection, write_id: str | None = None
    ) -> None:
        """Overwrite the given partitions. Rows that belong to other partitions are appended."""
        partitions = {str(value).lower() for value in values}
        self._write(
            rows,
            write_id,
            keeps=lambda folder: _parse_partition_value(folder) not in partitions,
        )

    def delete_where(self, condition: str) -> None:
        """Delete the rows that match a condition, rewriting only the folders that contain them."""
        matched_df = self._scan(
            self._latest().folders, f"{_ROW_FOLDER_EXPR} AS folder"
        ).filter(condition)
        if affected_folders := {
            row.folder for row in matched_df.select("folder").distinct().collect()
        }:
            remaining_df = self._scan(affected_folders).filter(
                f"({condition}) IS NOT TRUE"
            )
            self._write(
                remaining_df, None, keeps=lambda folder: folder not in affected_folders
            )

    def clear(self) -> None:
        self._commit({}, lambda folder: False, uuid4().hex)

    def file_counts(self) -> DataFrame:
        """Return the number of ``rows`` and ``files`` for each partition value."""
        return self._file_counts(self._partition_by)

    def compact(self, rows_per_file: int = ROWS_PER_FILE, spare_last: int = 0) -> None:
        """Compact only the partitions that have more files than their row count requires.

        Folders from the last ``spare_last`` writes are excluded: an interrupted load uses them to find its rows.
        """
        folders = self._settled(spare_last)
        counts = self._file_counts(["part"], folders).collect()
        targets = {
            part: target
            for part, rows, files in counts
            if files > (target := -(-rows // rows_per_file))
        }
        if to_compact := {
            folder for folder in folders if _parse_partition_value(folder) in targets
        }:
            num_files_expr = f"map({', '.join(f'{quoted(part)}, {count}' for part, count in targets.items())})[part]"
            bucket = F.expr(
                f"pmod(xxhash64({', '.join(self.columns)}), {num_files_expr})"
            )
            self._rewrite(
                to_compact,
                self._located(to_compact).repartition("part", bucket),
                level=3,
            )

    def merge_recent(self, fan_in: int = 8, spare_last: int = 4) -> None:
        """Run tiered compaction, merging ``fan_in`` folders at a time to keep their count logarithmic in writes."""
        tiers = defaultdict(set)
        for folder, origin in self._settled(spare_last).items():
            level = (
                int(origin.removeprefix(_MERGED_PREFIX))
                if origin.startswith(_MERGED_PREFIX)
                else 0
            )
            tiers[level, _parse_partition_value(folder)].add(folder)
        if full_tiers := [
            (level, folders)
            for (level, _), folders in tiers.items()
            if len(folders) >= fan_in
        ]:
            level = max(level for level, _ in full_tiers)
            to_merge = set().union(
                *(folders for tier, folders in full_tiers if tier == level)
            )
            self._rewrite(
                to_merge,
                self._scan(to_merge).hint("rebalance", *self._partition_by),
                level + 1,
            )

    def obsolete_folders(self, keep_versions: int = 1) -> list[str]:
        """Return the folders of superseded and failed writes that no retained version references."""
        latest_version = self.version
        versions = range(
            max(latest_version - min(keep_versions, MAX_WRITE_HISTORY), 0) + 1,
            latest_version + 1,
        )
        retained = {
            folder for version in versions for folder in self._load(version).folders
        }
        used_writes = {folder.partition("/")[0] for folder in retained}
        obsolete = []
        for write in (
            name for name in self._folder.children() if name.startswith("write=")
        ):
            obsolete += (
                [f for f in self._folders_of(write) if f not in retained]
                if write in used_writes
                else [write]
            )
        return obsolete

    def expire(self, keep_versions: int = 1) -> list[str]:
        """Delete the `obsolete_folders` that this run wrote, and return the others for the storage retention job.

        Must not run concurrently with a write to the table.
        """
        obsolete = self.obsolete_folders(keep_versions)
        return [
            f"{self._folder.location}/{name}"
            for name in obsolete
            if not self._folder.remove_if_own(name)
        ]

    def _settled(self, spare_last: int) -> dict[str, str]:
        latest = self._latest()
        recent_writes = list(latest.writes)[::-1][:spare_last]
        return {
            folder: origin
            for folder, origin in latest.folders.items()
            if origin not in recent_writes
        }

    def _scan(self, folders: Collection[str], *metadata_exprs: str) -> DataFrame:
        if not folders:
            empty_df = create_empty_df(
                self.spark, {**self.columns, "_metadata": "struct<file_path: string>"}
            )
            return empty_df.selectExpr(*self.columns, *metadata_exprs)
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self._folder.location
        )
        df = reader.parquet(*(f"{self._folder.location}/{name}" for name in folders))
        return df.selectExpr(*self.columns, *metadata_exprs)

    def _located(self, folders: Collection[str]) -> DataFrame:
        partition_expr = f"regexp_extract({_ROW_FOLDER_EXPR}, '/[^=]*=(.*)') AS part"
        return self._scan(folders, "_metadata.file_path AS file", partition_expr)

    def _file_counts(
        self, group_by: Sequence[str], folders: Collection[str] | None = None
    ) -> DataFrame:
        df = self._located(self._latest().folders if folders is None else folders)
        return aggregate_by(
            df, group_by, "count(*) AS rows", "count(DISTINCT file) AS files"
        )

    def _write(
        self, rows: DataFrame, write_id: str | None, keeps: Callable[[str], bool]
    ) -> None:
        write_id = write_id or uuid4().hex
        if write_id not in self._latest().writes:
            rows = conform_to_schema(rows, self.columns)
            # Rebalancing gives a small partition one file and spreads a large one over many tasks.
            new_folders = self._write_files(
                rows.hint("rebalance", *self._partition_by)
                if self._partition_by
                else rows
            )
            self._commit(dict.fromkeys(new_folders, write_id), keeps, write_id)

    def _rewrite(self, folders: Collection[str], rows: DataFrame, level: int) -> None:
        new_folders = self._write_files(conform_to_schema(rows, self.columns))
        self._commit(
            dict.fromkeys(new_folders, f"{_MERGED_PREFIX}{level}"),
            lambda folder: folder not in folders,
        )

    def _write_files(self, rows: DataFrame) -> list[str]:
        name = self._folder.new_name("write=w")
        if self._partition_by:
            sorted_df = rows.sortWithinPartitions(*self._partition_by, *self._sort_by)
            writer = sorted_df.write.partitionBy(self._partition_by)
        else:
            writer = rows.write
        writer.options(**ZSTD_WRITE_OPTIONS).parquet(f"{self._folder.location}/{name}")
        return self._folders_of(name)

    def _folders_of(self, write: str) -> list[str]:
        if not self._partition_by:
            return [write]
        return [
            f"{write}/{child}"
            for child in self._folder.children(write)
            if child.startswith(self._partition_by[0])
        ]

    def _commit(
        self,
        new_folders: dict[str, str],
        keeps: Callable[[str], bool],
        write_id: str | None = None,
    ) -> None:
        with self._lock:
            latest = self._latest()
            next_version = latest.number + 1
            writes = {
                name: version
                for name, version in latest.writes.items()
                if version > next_version - MAX_WRITE_HISTORY
            }
            retained = {
                folder: origin
                for folder, origin in latest.folders.items()
                if keeps(folder)
            }
            if write_id:
                writes[write_id] = next_version
            self._publish(
                _VersionManifest(
                    next_version, writes, retained | new_folders, latest.views
                )
            )

    def _latest(self) -> _VersionManifest:
        with self._lock:
            cached = self._known
            # Old manifests are deleted, so the cached version is also stale if its own file is missing.
            if (
                not cached
                or not self._has_version(cached.number)
                or self._has_version(cached.number + 1)
            ):
                names = self._folder.children("_versions")
                versions = [
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ]
                self._known = self._load(max(versions, default=0))
            return self._known

    def _has_version(self, version: int) -> bool:
        return self._folder.exists(_version_file(version))

    def _load(self, version: int) -> _VersionManifest:
        if version == 0:
            return _VersionManifest()
        metadata = json.loads(self._folder.read_text(_version_file(version)))
        writes = metadata["writes"]
        if isinstance(writes, list):
            # The legacy manifest format listed all writes, one per version.
            writes = {
                name: write_version for write_version, name in enumerate(writes, 1)
            }
        return _VersionManifest(
            version, writes, metadata["folders"], metadata.get("views", [])
        )

    def _publish(self, manifest: _VersionManifest) -> None:
        temp_file = self._folder.new_name("_versions/draft-")
        self._folder.write_text(
            temp_file, json.dumps({"schema": to_ddl(self.columns), **asdict(manifest)})
        )
        self._folder.publish(temp_file, _version_file(manifest.number))
        self._known = manifest
        self._define_views(manifest)
        self._folder.remove_if_own(
            _version_file(manifest.number - MAX_WRITE_HISTORY - 1)
        )

    def _define_views(self, manifest: _VersionManifest) -> None:
        for name in manifest.views:
            define_view(
                self.spark,
                name,
                self.columns,
                self._folder.location,
                manifest.folders,
                self._partition_by,
            )
