"""Test the physical plan and execution properties that determine scalability on a large cluster."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from cardvigil.dataset import Dataset
from cardvigil.functions.times import from_epoch_micros
from cardvigil.loads.blacklist import load_blacklist
from cardvigil.loads.transactions import find_existing_facts
from cardvigil.loads.validation import prepare
from cardvigil.models import anomalies
from cardvigil.operators import bloom
from cardvigil.operators.skew import allow_skew_split
from cardvigil.operators.timeline import Timeline
from cardvigil.plans import reporting
from cardvigil.plans.backfill import backfill
from cardvigil.quality.duplicates import find_duplicate_clients
from cardvigil.rules.documents import match_blacklist_entries
from cardvigil.rules.guessing import find_decreasing_amount_runs, flag_in_runs
from cardvigil.runtime.frames import create_local_df, aggregate_by
from cardvigil.runtime.scratch import materialize
from cardvigil.runtime.session import session_settings
from cardvigil.specs import BLACKLIST_FEED, CLIENTS, TRANSACTION_FEED
from tests.made_up import make_timestamp, day
from tests.support import collect_row_counts


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(0, 90_000, numPartitions=12).selectExpr(
        "IF(pmod(id, 3) = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )


def test_existing_facts_shuffle_scales_with_batch_size(spark):
    stored_df = materialize(
        spark.range(200_000).selectExpr(
            "lpad(string(id), 11, '0') AS trans_id", "id AS digest"
        )
    )
    batch = [
        (f"{id_number:011}", make_timestamp(day_number))
        for id_number, day_number in [
            (3, 1),
            *((n, 2) for n in range(199_990, 200_050)),
        ]
    ]
    batch.append(("99999999999", make_timestamp(2)))
    candidates_df = find_existing_facts(
        stored_df,
        create_local_df(
            spark, batch, {"trans_id": "string", "trans_date": "timestamp_ntz"}
        ),
    )
    assert {row.digest for row in candidates_df.collect()} == {
        3,
        *range(199_990, 200_000),
    }

    # Even if one day's IDs span the full history, nearly all non-matching facts are filtered out before any shuffle.
    full_range_df = create_local_df(
        spark,
        [(key, None) for key, _ in batch],
        {"trans_id": "string", "trans_date": "date"},
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        candidates_df = find_existing_facts(stored_df, full_range_df)
        assert 11 <= candidates_df.count() < 1000 and not re.search(
            "SortMergeJoin|ShuffledHashJoin", get_physical_plan(candidates_df)
        )


@pytest.mark.parametrize(
    "words", [1 << 21, 8, 1], ids=["roomy", "crowded", "no filter"]
)
def test_sparse_left_join_matches_left_join_for_any_filter_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_WORDS", words)
    left_df = spark.range(3000).selectExpr("nullif(id DIV 2, 7) AS id")
    right_df = spark.range(0, 2000, 20).selectExpr("id", "-id AS negated")
    assert collect_row_counts(
        bloom.sparse_left_join(left_df, right_df, "id")
    ) == collect_row_counts(left_df.join(right_df, "id", "left"))


def test_long_decreasing_amount_run_is_split_across_tasks(spark):
    facts_df = spark.range(200_000).selectExpr(
        "lpad(string(id), 6, '0') AS trans_id",
        "'card' AS card_key",
        "TIMESTAMP_NTZ '2024-02-01' + id * INTERVAL 10 SECONDS AS trans_date",
        "CAST(200000 - id AS decimal(18,2)) AS amt",
        "IF(id % 500 = 499, 'SUCCESS', 'REJECT') AS oper_result",
    )
    window = timedelta(minutes=20)
    runs_df = materialize(find_decreasing_amount_runs(facts_df, window, 3))
    assert (
        aggregate_by(runs_df, ["run"], "count(*) AS facts")
        .where("facts > 1000")
        .isEmpty()
    )
    flagged = collect_row_counts(flag_in_runs(runs_df, window, 3), "int(trans_id)")
    assert flagged == {
        (trans_id,): 1 for trans_id in range(200_000) if trans_id % 500 >= 499 - 120
    }


def test_join_with_aggregate_splits_hot_key(spark, skewed):
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, large_scale_conf):
        joined_df = skewed.join(
            allow_skew_split(aggregate_by(skewed, ["key"], "max(text) AS greatest")),
            "key",
        )
        partition_counts = collect_row_counts(
            joined_df.where("text <= greatest"), "spark_partition_id()"
        )
    assert (
        partition_counts.total() == 90_000 and max(partition_counts.values()) < 15_000
    )


def test_backfill_prunes_partitions_and_avoids_python_udfs_and_cross_joins(
    spark, warehouse, awkward_folder, monkeypatch
):
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        writes.append((get_physical_plan(writer._df), writer._df.inputFiles()))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    data = Dataset(spark, awkward_folder)
    backfill(warehouse, data.feeds(), data.bank(), day(20))

    all_plans = "\n".join(plan for plan, _ in writes)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas", all_plans
    )
    assert warehouse.transactions.days()[0] == date.min
    report_input_files = [files for plan, files in writes if "report_day" in plan]
    assert "trans_day=2024-02-15" in str(
        report_input_files
    ) and "trans_day=0001" not in str(report_input_files)


def test_duplicate_client_detection_avoids_broadcast(spark, awkward_folder):
    assert "Broadcast" not in get_physical_plan(
        find_duplicate_clients(Dataset(spark, awkward_folder).bank_table(CLIENTS))
    )


def test_owner_join_does_not_broadcast_bank_tables(spark, awkward_folder):
    assert "Broadcast" not in get_physical_plan(Dataset(spark, awkward_folder).owners())


def test_hot_card_scoring_is_split_across_tasks(spark, warehouse, skewed):
    feature_exprs = (
        "'Омск' AS terminal_city",
        "1D AS log_amt",
        "1D AS log_pause",
        "false AS night",
        "false AS reject",
    )
    features_df = skewed.selectExpr(
        "text AS trans_id", "string(key) AS card_key", *feature_exprs
    )
    anomalies.fit_card_profiles(warehouse, features_df)
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_scale_conf):
        scores_df = anomalies.score(warehouse, features_df).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        partition_counts = collect_row_counts(
            scores_df.where("card_key = '0'"), "task", "anomaly_score"
        )
    assert (
        partition_counts.total() == 30_000 and max(partition_counts.values()) < 15_000
    )
    assert len({score for _, score in partition_counts}) == 1


def test_bloom_prefilter_keeps_exempt_unmatched_rows(spark):
    df = spark.range(3000).selectExpr("id AS number", "nullif(id, 2995) AS id")
    row_counts = collect_row_counts(
        bloom.bloom_prefilter(
            df, spark.range(0, 3000, 50), "id", spare="number >= 2900"
        ),
        "number",
    )
    assert (
        all(
            row_counts[number,] == 1
            for number in {*range(0, 3000, 50), *range(2900, 3000)}
        )
        and row_counts.total() < 200
    )


def test_report_joins_stored_blacklist_without_broadcast(spark, warehouse):
    blacklist_df = create_local_df(
        spark, [("made-up", day(1), day(1))], BLACKLIST_FEED.delivery_columns
    )
    load_blacklist(warehouse, blacklist_df, "load")
    columns = {
        "passport": "string",
        "trans_date": "timestamp_ntz",
        "lookup_day": "date",
        "passport_valid_to": "date",
    }
    transactions_df = create_local_df(
        spark,
        [
            ("made-up", make_timestamp(2), day(2), None),
            ("another", make_timestamp(2), day(2), None),
        ],
        columns,
    )
    matches_df = match_blacklist_entries(
        transactions_df, reporting._evidence(warehouse, [], "load").blacklist
    )
    assert "Broadcast" not in get_physical_plan(matches_df) and matches_df.count() == 1


def test_trailing_sums_codegen_stays_under_jit_method_size_limit(spark, skewed, capsys):
    events_df = materialize(
        skewed.selectExpr("*", f"{from_epoch_micros('1000 * crc32(text)')} AS time")
    )
    sum_specs = {
        f"count_{hours}h": ("1", timedelta(hours=hours)) for hours in range(1, 8)
    }
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "200"},
    ):
        Timeline(events_df, ["key"], "time", "text").with_trailing_sums(
            sum_specs
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_amount_is_parsed_once_for_valid_rows(spark, awkward_folder):
    prepared_df = prepare(
        Dataset(spark, awkward_folder).feed("transactions"), TRANSACTION_FEED
    )
    assert (
        get_physical_plan(prepared_df.where("problem IS NULL").select("amt")).count(
            "regexp_replace"
        )
        == 1
    )
