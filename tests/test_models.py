"""Test model quality on held-out data and check for data leakage."""

import math
import shutil
from datetime import timedelta

import pytest

from cardvigil.dataset import Dataset
from cardvigil.loads.sql import KEYED_FACTS_SQL
from cardvigil.models import anomalies, queries, scoring, segments
from cardvigil.models.features import FEATURES, build_transaction_features
from cardvigil.models.forecast import forecast_city_volumes
from cardvigil.models.rule_mining import mine_rules
from cardvigil.rules.sql import CARD_OWNERS_SQL, CITIES_SQL
from cardvigil.runtime.scratch import materialize
from tests.made_up import day
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    get_data_dir,
    collect_row_counts,
)


@pytest.fixture(scope="module")
def sample():
    return get_data_dir("sf0.01")


def compute_roc_auc(scores_df, labels_df, score_col):
    labeled_pdf = (
        scores_df.join(labels_df, "trans_id").select(score_col, "is_fraud").toPandas()
    )
    n_fraud = labeled_pdf.is_fraud.sum()
    return (
        (
            labeled_pdf[score_col].rank()[labeled_pdf.is_fraud].sum()
            - n_fraud * (n_fraud + 1) / 2
        )
        / n_fraud
        / (len(labeled_pdf) - n_fraud)
    )


def test_fraud_model_has_high_auc_on_held_out_data(spark, sample):
    scores_df = materialize(queries.fraud_score_model(spark, sample))
    expected_sql = f"SELECT trans_id, trans_date FROM ({KEYED_FACTS_SQL}) WHERE trans_date >= DATE '{queries.SPLIT_DATE}'"
    assert_matches_sql(
        scores_df.where("score BETWEEN 0 AND 1").drop("score"),
        connect_duckdb(sample),
        expected_sql,
    )
    assert compute_roc_auc(scores_df, Dataset(spark, sample).verdicts(), "score") > 0.9


def test_future_facts_and_labels_do_not_leak_into_scores(
    spark, warehouse, awkward_folder
):
    data = Dataset(spark, awkward_folder)
    split_date = day(16)
    facts_df = materialize(data.facts())
    cities_df = materialize(data.cities())
    features_df = materialize(build_transaction_features(facts_df, cities_df))
    train_filter = f"trans_date < '{split_date}'"
    assert collect_row_counts(
        build_transaction_features(facts_df.where(train_filter), cities_df)
    ) == collect_row_counts(features_df.where(train_filter))

    flipped_labels_df = data.verdicts().selectExpr(
        "trans_id",
        "review_date",
        f"is_fraud != (review_date >= '{split_date}') AS is_fraud",
    )
    score_dfs = []
    for labels_df in (flipped_labels_df, data.verdicts()):
        scoring.train(warehouse, features_df, labels_df, split_date)
        score_dfs.append(
            scoring.score(warehouse, features_df.where(f"NOT {train_filter}"))
        )
    assert collect_row_counts(score_dfs[0]) == collect_row_counts(score_dfs[1])

    log = scoring.get_model_log(warehouse)
    logged_auc = log.written_by(log.writes[-1]).first().held_out_auc
    assert logged_auc == pytest.approx(
        compute_roc_auc(score_dfs[1], data.verdicts(), "score"), abs=0.005
    )

    for degenerate_label_filter in ("false", "NOT is_fraud"):
        scoring.train(
            warehouse,
            features_df,
            data.verdicts().where(degenerate_label_filter),
            split_date,
        )
        assert list(
            collect_row_counts(scoring.score(warehouse, features_df), "score")
        ) in ([(0.5,)], [(0.0,)])


def test_anomaly_scores_detect_fraud_without_labels(spark, sample, tmp_path):
    for table in ("card_transactions", "terminal_lists"):
        shutil.copy(f"{sample}/{table}.parquet", tmp_path)
    scores_df = queries.transaction_anomaly_scores(spark, str(tmp_path))
    assert (
        compute_roc_auc(scores_df, Dataset(spark, sample).verdicts(), "anomaly_score")
        > 0.85
    )


def test_stored_profiles_score_new_facts_and_unseen_cards(
    spark, warehouse, awkward_folder
):
    data = Dataset(spark, awkward_folder)
    features_df = anomalies.extract_features(data.facts(), data.cities())
    anomalies.fit_card_profiles(warehouse, features_df.where("card_key = 'card 3'"))
    scores_df = anomalies.score(warehouse, features_df)
    expected_sql = f"SELECT trans_id, card_key FROM ({KEYED_FACTS_SQL}) WHERE card_key || trans_date || amt IS NOT NULL"
    assert_matches_sql(
        scores_df.drop("anomaly_score"), connect_duckdb(awkward_folder), expected_sql
    )
    assert all(
        math.isfinite(score)
        for (score,) in collect_row_counts(scores_df, "anomaly_score")
    )


def test_segments_explain_most_of_the_variance(spark, sample):
    clients_pdf = queries.client_segments(spark, sample).toPandas()
    features_pdf = clients_pdf[list(segments.CLIENT_FEATURES)]
    z_scores = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    squared_errors = (
        z_scores - z_scores.groupby(clients_pdf.segment).transform("mean")
    ) ** 2
    assert set(clients_pdf.segment) == {0, 1, 2, 3}
    assert squared_errors.to_numpy().sum() < 0.5 * (z_scores**2).to_numpy().sum()


def test_client_features_match_reference_sql(spark, awkward_folder):
    expected_sql = f"""
        SELECT client_id, ln(1 + count(*)) AS log_count, ln(1 + avg(amt)) AS log_amt,
               avg(IF(oper_type = 'WITHDRAW', 1, 0)) AS cash_share, avg(IF(hour(trans_date) < 6, 1, 0)) AS night_share
        FROM ({KEYED_FACTS_SQL}) JOIN (SELECT DISTINCT card_key, client_id FROM ({CARD_OWNERS_SQL})) USING (card_key)
        WHERE amt IS NOT NULL AND trans_date IS NOT NULL GROUP BY client_id"""
    assert_matches_sql(
        queries.client_segments(spark, awkward_folder).drop("segment"),
        connect_duckdb(awkward_folder),
        expected_sql,
    )


def test_identical_clients_share_one_segment(spark, warehouse):
    features_df = spark.range(5).selectExpr(
        *(f"0.1D AS {name}" for name in segments.CLIENT_FEATURES)
    )
    segments.fit_segments(warehouse, features_df, segments=4)
    assert collect_row_counts(segments.assign(warehouse, features_df), "segment") == {
        (0,): 5
    }


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample):
    daily_counts_sql = f"""SELECT terminal_city, CAST(trans_date AS DATE), count(*)
                  FROM ({KEYED_FACTS_SQL}) JOIN ({CITIES_SQL}) USING (terminal) GROUP BY ALL"""
    counts = {
        (city, trans_day): count
        for city, trans_day, count in connect_duckdb(sample)
        .execute(daily_counts_sql)
        .fetchall()
    }
    rows = queries.city_volume_forecast(spark, sample).collect()
    assert all(
        actual == counts.get((city, trans_day), 0) and forecast >= 0
        for city, trans_day, actual, forecast in rows
    )
    baseline_error = sum(
        abs(actual - counts.get((city, trans_day - timedelta(7)), 0))
        for city, trans_day, actual, _ in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) < baseline_error

    data = Dataset(spark, sample)
    train_only_forecast_df = forecast_city_volumes(
        data.facts().where(f"trans_date < '{day(22)}'"),
        data.cities(),
        day(1),
        day(21),
        7,
    )
    assert set(collect_row_counts(train_only_forecast_df)) == {
        (city, trans_day, 0, forecast) for city, trans_day, _, forecast in rows
    }


def test_mined_rules_generalize_to_held_out_data(spark, sample):
    rules = queries.fraud_rule_mining(spark, sample).collect()
    assert all(rule.rule.count(" AND ") < 3 for rule in rules)
    assert sum(rule.held_out_frauds for rule in rules) > 0.6 * sum(
        rule.held_out_matches for rule in rules
    )
    assert max(rule.held_out_recall_so_far for rule in rules) > 0.5


def test_rule_mining_recovers_known_rules_and_ignores_noise(spark):
    feature_exprs = dict.fromkeys(FEATURES, "CAST(NULL AS double)") | {
        "amt": "pmod(hash(id, 1), 9000)",
        "hour": "pmod(hash(id, 2), 24)",
        "elsewhere_1h": "int(pmod(hash(id, 3), 30) = 0)",
    }
    features_df = spark.range(5000).selectExpr(
        "id",
        "TIMESTAMP_NTZ'2024-02-01' + INTERVAL 8 MINUTE * id AS trans_date",
        *(f"{v} AS {k}" for k, v in feature_exprs.items()),
    )
    expected_rules = ["amt >= 5000 AND hour < 6", "elsewhere_1h >= 1"]
    rules_df = mine_rules(
        features_df.selectExpr("*", f"{' OR '.join(expected_rules)} AS is_fraud"),
        day(22),
    )
    assert set(collect_row_counts(rules_df, "rule", "held_out_precision")) == {
        (rule, 1.0) for rule in expected_rules
    }
    assert mine_rules(
        features_df.selectExpr("*", "pmod(hash(id, 4), 5) = 0 AS is_fraud"), day(22)
    ).isEmpty()
