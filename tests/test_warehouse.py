import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cardvigil.loads.queries import compact_transaction_facts
from cardvigil.loads.sql import TRANSACTION_FACTS_SQL
from cardvigil.runtime.frames import create_local_df, aggregate_by
from cardvigil.runtime.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from cardvigil.warehouse.layout import FACT_COLUMNS, Warehouse
from cardvigil.warehouse.table import MAX_WRITE_HISTORY, Table
from tests.made_up import make_timestamp, day
from tests.support import assert_matches_sql, connect_duckdb, collect_row_counts

COLUMNS = {"name": "string", "on_day": "date"}


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(
        spark, str(tmp_path / "a table"), COLUMNS, partition_by="on_day"
    )


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory taking name=day_number pairs. Column order differs from the table schema."""
    return lambda **days_by_name: create_local_df(
        spark,
        [
            (day_number and day(day_number), name)
            for name, day_number in days_by_name.items()
        ],
        {"on_day": "date", "name": "string"},
    )


def names(df):
    return "".join(sorted(row.name for row in df.collect()))


def test_create_is_idempotent_and_clear_preserves_schema(open_table, rows):
    table = open_table()
    assert not table.exists()
    table.create()
    assert table.exists() and table.is_empty()
    table.append(rows(a=1, b=None))
    open_table().create()
    assert collect_row_counts(table.read()) == {("a", day(1)): 1, ("b", None): 1}
    table.clear()
    assert open_table().is_empty() and open_table().read().dtypes == list(
        COLUMNS.items()
    )


def test_write_is_idempotent_and_retry_reads_same_snapshot(open_table, rows):
    open_table().append(rows(a=1), "first")
    for _ in range(2):
        assert names(open_table().before("second")) == "a"
        open_table().append(rows(b=1), "second")
    assert names(open_table().read()) == "ab"
    assert names(open_table().written_by("second")) == "b"


def test_listed_partitions_are_overwritten_even_without_new_rows(open_table, rows):
    table = open_table()
    table.append(rows(a=1, b=2, c=3))
    snapshot_df = table.read()
    table.replace_partitions(rows(d=1, e=3), [day(1), day(2)])
    assert names(table.read()) == "cde"
    assert names(snapshot_df) == "abc"


def test_failed_write_leaves_table_unchanged(open_table, rows):
    table = open_table()
    table.append(rows(a=1))
    failing_df = materialize(rows(b=1, c=2)).selectExpr(
        "IF(name = 'c', raise_error('lost'), name) AS name", "on_day"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "failing")
    assert names(open_table().read()) == "a"
    assert "failing" not in open_table().writes


def test_compaction_preserves_rows_and_reports_obsolete_directories(open_table, rows):
    table, reader_table = open_table(), open_table()
    for name in "abc":
        table.append(rows(**{name: 1}))
        assert name in names(reader_table.read())
    table.append(rows(d=2, e=None), "tidy")
    table.append(rows(f=2), "recent")
    table.compact(spare_last=1)
    assert names(table.read()) == "abcdef"
    assert names(table.written_by("tidy")) + names(table.written_by("recent")) == "def"
    assert table.days() == [day(1), day(2)]
    assert len(table.read_partitions([day(1)]).inputFiles()) == 1
    assert len(table.obsolete_folders()) == 3

    version = table.version
    orphan_dir = Path(table.location, "write=from an earlier run")
    orphan_dir.mkdir()
    table.compact(spare_last=1)
    assert table.version == version
    assert table.expire() == [f"file:{orphan_dir}"] and table.obsolete_folders() == [
        orphan_dir.name
    ]
    assert names(reader_table.read()) == "abcdef"


def test_compaction_preserves_facts_and_leaves_one_file_per_partition(
    spark, awkward_folder
):
    facts_df = compact_transaction_facts(spark, awkward_folder)
    assert_matches_sql(
        facts_df.select(*FACT_COLUMNS),
        connect_duckdb(awkward_folder),
        TRANSACTION_FACTS_SQL,
    )
    partition_stats = aggregate_by(
        facts_df,
        ["trans_day", "files_before", "files_after"],
        "count(DISTINCT batch_date)",
    ).collect()
    assert all(
        files_before >= batch_count >= files_after == 1
        for _, files_before, files_after, batch_count in partition_stats
    )
    assert any(
        row.trans_day is None and row.files_before > 1 for row in partition_stats
    )


def test_metadata_and_directories_stay_bounded_over_hundreds_of_writes(spark, tmp_path):
    table, stale_table = (
        Table(spark, str(tmp_path), {"id": "bigint"}) for _ in range(2)
    )
    for batch_id in range(200):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
        table.merge_recent()
        if batch_id == 0:
            assert stale_table.version == 1
    assert table.expire() == [] and len(list(tmp_path.glob("write=*"))) < 20
    version_files = list(tmp_path.glob("_versions/*.json"))
    assert (
        len(version_files) <= MAX_WRITE_HISTORY + 1
        and max(file.stat().st_size for file in version_files) < 4000
    )
    assert collect_row_counts(stale_table.read()) == {
        (batch_id,): 1 for batch_id in range(200)
    }
    assert table.written_by("batch-199").count() == 1


def test_delete_rewrites_only_directories_with_matching_rows(open_table, rows):
    table = open_table()
    table.delete_where("true")
    table.append(rows(a=1, b=1, c=2, d=None), "all")
    table.delete_where("name = 'a' OR on_day > DATE '2030-01-01'")
    assert (names(table.read()), names(table.written_by("all"))) == ("bcd", "cd")


def test_published_view_reflects_all_writes_across_sessions(spark, open_table, rows):
    reader_session = spark.newSession()
    open_table().publish_as("published_names")
    assert reader_session.table("published_names").dtypes == list(COLUMNS.items())
    open_table().append(rows(a=1, b=2, c=None))
    assert names(reader_session.table("published_names")) == "abc"
    open_table().replace_partitions(rows(d=1), [day(1)])
    open_table().publish_as("published_names")
    assert collect_row_counts(reader_session.table("published_names")) == {
        ("d", day(1)): 1,
        ("b", day(2)): 1,
        ("c", None): 1,
    }
    spark.sql("DROP VIEW published_names")


def test_legacy_metadata_format_supports_reads_and_writes(open_table, rows):
    open_table().append(rows(a=1), "first")
    version_file = Path(open_table().location, "_versions", "000000001.json")
    version_file.write_text(
        json.dumps(
            {
                "writes": ["first"],
                "folders": json.loads(version_file.read_text())["folders"],
            }
        )
    )
    for write_id in ("first", "second"):
        open_table().append(rows(b=1), write_id)
    assert names(open_table().read()) == "ab"


def test_watermarks_can_be_rewound_but_are_not_reset_by_seeding(spark, warehouse):
    assert warehouse.marks.of("transactions") is None
    warehouse.marks.set({"transactions": day(9), "terminals": day(9)})
    warehouse.marks.set({"transactions": day(4), "weather": day(4)})
    warehouse.marks.seed()
    watermarks = dict(Warehouse(spark, warehouse.location).marks.read().collect())
    assert (watermarks.pop("stg_transactions"), watermarks.pop("stg_terminals")) == (
        make_timestamp(4, "00:00"),
        make_timestamp(9, "00:00"),
    )
    assert list(watermarks.values()) == [datetime(1900, 1, 1)] * 4


def test_all_tables_are_created_and_queryable_with_sql(spark, warehouse):
    warehouse.create()
    warehouse.register_views()
    assert all(table.exists() for table in warehouse.tables.values())
    assert spark.sql(
        "SELECT * FROM fact_transactions JOIN dim_cards ON card_num = cards_num"
    ).isEmpty()


def test_scratch_scope_deletes_only_its_own_tables(spark, rows):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(rows(a=1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(rows(b=1)))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_storing_iteration_deletes_previous_checkpoint(spark, rows):
    checkpointer = IterationCheckpointer(spark)
    first_df = checkpointer.store(rows(a=1))
    checkpoint_file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert names(checkpointer.store(first_df)) == "a" and not checkpoint_file.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        get_checkpoint_dir(cluster_session)
