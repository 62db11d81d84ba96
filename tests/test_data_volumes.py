"""Tests for the number of rows that jobs shuffle when no table is small enough to broadcast."""

from datetime import timedelta
from uuid import uuid4

import pytest

from cardvigil.loads.transactions import (
    load_transactions,
    append_facts,
    build_transaction_facts,
)
from cardvigil.models import scoring
from cardvigil.models.features import build_transaction_features
from cardvigil.operators.graphs import personalized_pagerank
from cardvigil.plans.bank import sync_bank
from cardvigil.plans.retraction import summarize_changes
from cardvigil.rules.cities import flag_different_cities
from cardvigil.runtime.session import session_settings
from cardvigil.streaming import monitors
from tests.made_up import day, create_single_client_bank
from tests.support import assert_same_rows, collect_row_counts

NUM_FACTS = 20_000


def count_shuffled_rows(spark, job):
    """Run a job and return the total shuffle write records across its stages."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for info in job_infos
        for stage_id in info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.fixture
def facts(spark):
    """Return synthetic transactions ten seconds apart, each on a different card."""
    return spark.range(0, NUM_FACTS, numPartitions=2).selectExpr(
        "string(id) AS trans_id",
        "TIMESTAMP_NTZ '2024-02-01' + id * INTERVAL 10 SECONDS AS trans_date",
        "'card ' || id AS card_num",
        "'PAYMENT' AS oper_type",
        "CAST(10 AS decimal(18,2)) AS amt",
        "'SUCCESS' AS oper_result",
        "'T1' AS terminal",
        "DATE '2024-02-03' AS batch_date",
    )


def test_facts_without_expired_contracts_are_not_shuffled(spark, warehouse, facts):
    sync_bank(warehouse, create_single_client_bank(spark, valid_to=day(1)), day(1))
    append_facts(warehouse, facts, "load")
    assert (
        count_shuffled_rows(
            spark, lambda: monitors.ExpiredContractAlerts().update(warehouse, "load")
        )
        < NUM_FACTS / 10
    )


def test_summarize_changes_shuffles_few_unchanged_rows(spark):
    ids = spark.range(0, 200_000, numPartitions=2)
    before = ids.selectExpr(
        "id DIV 2 AS value", "IF(id < 10, NULL, DATE '2024-02-01') AS load_date"
    )
    after = before.filter("value != 1").selectExpr(
        "nullif(value, 77) AS value", "load_date"
    )
    expected = [("facts", None, 10, 8, 2, 0), ("facts", day(1), 199_990, 199_990, 2, 2)]

    def check_summary():
        assert_same_rows(
            collect_row_counts(summarize_changes({"facts": before}, {"facts": after})),
            expected,
        )

    assert count_shuffled_rows(spark, check_summary) < 20_000


def test_pagerank_iterations_do_not_shuffle_one_row_per_edge(spark):
    edges = spark.range(0, 90_000, numPartitions=2).selectExpr(
        "'a' || (id % 300) AS a", "'b' || (id DIV 300) AS b"
    )
    ranks = personalized_pagerank(
        edges, spark.sql("SELECT 'a0' AS node, 1D AS rank"), passes=2, damping=0.5
    )
    assert count_shuffled_rows(spark, ranks.collect) < 30_000
    assert ranks.selectExpr("sum(rank)").first()[0] == pytest.approx(1)


def test_entirely_new_days_are_not_filtered_per_time_bucket(spark, warehouse, facts):
    append_facts(warehouse, facts, "load")
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: monitors.AmountGuessingAlerts().update(warehouse, "load")
        )
        < 1.1 * NUM_FACTS
    )


def test_single_transaction_passports_are_not_shuffled_for_candidate_join(spark, facts):
    transactions = facts.selectExpr(
        "trans_id",
        "trans_date",
        "IF(trans_id = '1', '0', trans_id) AS passport",
        "trans_id AS terminal_city",
    )
    flagged = flag_different_cities(transactions, timedelta(hours=1))
    assert count_shuffled_rows(spark, flagged.collect) < NUM_FACTS / 10
    assert_same_rows(collect_row_counts(flagged, "trans_id"), [("0",), ("1",)])


def test_late_arriving_fact_does_not_shuffle_sessions_of_later_days(
    spark, warehouse, facts
):
    sessions = monitors.CardSessions()
    append_facts(warehouse, facts.filter("day(trans_date) > 1"), "load")
    sessions.update(warehouse, "load")
    append_facts(warehouse, facts.filter("trans_id = '0'"), "late")
    assert (
        count_shuffled_rows(spark, lambda: sessions.update(warehouse, "late"))
        < NUM_FACTS / 10
    )
    assert sessions.read(warehouse).count() == warehouse.transactions.read().count()


def test_card_aggregates_are_not_materialized_between_feature_passes(spark, facts):
    cities = spark.sql("SELECT 'T1' AS terminal, 'Омск' AS terminal_city")
    features = build_transaction_features(
        facts.filter("int(trans_id) < 3").selectExpr("*", "'card' AS card_key"), cities
    )
    assert "count_24h" not in spark.read.parquet(*features.inputFiles()).columns
    actual = collect_row_counts(
        features,
        "trans_id",
        "count_24h",
        "earlier_in_city",
        "60 * minutes_since_previous",
    )
    assert_same_rows(
        actual, [("0", 0.0, 0.0, None), ("1", 1.0, 1.0, 10.0), ("2", 2.0, 2.0, 10.0)]
    )


def test_training_does_not_shuffle_unlabeled_features(spark, warehouse, facts):
    labels = spark.range(50).selectExpr(
        "string(id) AS trans_id", "DATE '2024-02-05' review_date", "id < 5 is_fraud"
    )
    assert (
        count_shuffled_rows(
            spark, lambda: scoring.train(warehouse, facts, labels, day(1))
        )
        < NUM_FACTS / 10
    )
    assert_same_rows(
        collect_row_counts(
            scoring.get_model_log(warehouse).read(),
            "held_out_verdicts",
            "held_out_frauds",
        ),
        [(50, 5)],
    )


def test_deduplication_shuffles_only_ids_of_unique_transactions(spark, facts):
    column_mapping = {
        "trans_id": "transaction_id",
        "trans_date": "transaction_date",
        "batch_date": "file_date",
    }
    unique_df = facts.withColumnsRenamed(column_mapping).selectExpr(
        "* EXCEPT (amt)", "string(amt) AS amount"
    )
    raw_df = unique_df.union(unique_df.filter("int(transaction_id) < 100"))

    def build_facts():
        assert build_transaction_facts(raw_df).count() == NUM_FACTS

    assert count_shuffled_rows(spark, build_facts) < 1.1 * NUM_FACTS


def test_transaction_load_shuffles_full_rows_only_on_write(spark, warehouse, facts):
    column_mapping = {
        "trans_id": "transaction_id",
        "trans_date": "transaction_date",
        "batch_date": "file_date",
    }
    unique_df = facts.withColumnsRenamed(column_mapping).selectExpr(
        "* EXCEPT (amt)", "string(amt) AS amount"
    )
    raw_df = unique_df.union(unique_df.filter("int(transaction_id) < 100"))
    assert (
        count_shuffled_rows(spark, lambda: load_transactions(warehouse, raw_df, "load"))
        < 2.2 * NUM_FACTS
    )
    assert (
        warehouse.transactions.read().count() == NUM_FACTS
        and warehouse.quarantine.is_empty()
    )


def test_single_city_passports_are_not_shuffled_per_time_bucket(spark, facts):
    transactions = facts.selectExpr(
        "trans_id",
        "trans_date",
        "int(trans_id) % 100 AS passport",
        "string(trans_id = '2900') AS terminal_city",
    )

    def run_rule():
        flagged = collect_row_counts(
            flag_different_cities(transactions, timedelta(hours=1)), "int(trans_id)"
        )
        assert_same_rows(flagged, [(trans_id,) for trans_id in range(2600, 3300, 100)])

    assert count_shuffled_rows(spark, run_rule) < NUM_FACTS / 10


def test_windows_with_few_rejects_are_not_shuffled(spark, warehouse, facts):
    result_expr = "IF(int(trans_id) < 3, 'REJECT', 'SUCCESS') AS oper_result"
    facts = facts.selectExpr(
        "* EXCEPT (terminal, oper_result)",
        "string(int(trans_id) DIV 4) AS terminal",
        result_expr,
    )
    append_facts(warehouse, facts, "load")
    windows = monitors.TerminalRejectWindows()
    assert (
        count_shuffled_rows(spark, lambda: windows.update(warehouse, "load"))
        < NUM_FACTS / 10
    )
    actual = collect_row_counts(
        windows.read(warehouse), "terminal", "transactions", "rejects", "rejected_amt"
    )
    assert_same_rows(actual, [("0", 4, 3, 30)] * 2)
