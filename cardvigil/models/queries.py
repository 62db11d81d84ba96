"""Entry points for model training. Fitted models are stored in a temporary warehouse and applied from there."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardvigil.dataset import Dataset
from cardvigil.functions.times import midnight_literal
from cardvigil.models import anomalies, forecast, scoring, segments
from cardvigil.models.features import build_transaction_features
from cardvigil.models.rule_mining import mine_rules
from cardvigil.operators.bloom import bloom_prefilter
from cardvigil.rules.screening import RuleInputs, RuleEvaluator
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.scratch import materialize, materialize_all
from cardvigil.warehouse.layout import Warehouse

SPLIT_DATE = date(2024, 2, 22)
"""Default train/test split date: the first day of the holdout period."""


def fraud_score_model(
    spark: SparkSession, sf_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Train a fraud model on verdicts issued before ``split_date``, and score transactions from that date on."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    is_holdout = f"trans_date >= {midnight_literal(split_date)}"
    features = build_transaction_features(
        dataset.facts(), materialize(dataset.cities())
    )
    features = materialize(
        bloom_prefilter(features, dataset.verdicts(), "trans_id", spare=is_holdout)
    )
    scoring.train(warehouse, features, dataset.verdicts(), split_date)
    return scoring.score(warehouse, features.filter(is_holdout))


def transaction_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit card profiles and return each transaction's anomaly score relative to its card."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    features = anomalies.extract_features(
        dataset.facts(), materialize(dataset.cities())
    )
    anomalies.fit_card_profiles(warehouse, features)
    return anomalies.score(warehouse, features)


def client_segments(
    spark: SparkSession, sf_dir: str, num_segments: int = 4
) -> DataFrame:
    """Return each client's behavioral features and segment, so that thresholds can be set per segment."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    features = materialize(
        segments.build_client_features(dataset.facts(), dataset.owners())
    )
    segments.fit_segments(warehouse, features, num_segments)
    return segments.assign(warehouse, features)


def city_volume_forecast(
    spark: SparkSession,
    sf_dir: str,
    first_day: date = date(2024, 2, 1),
    last_day: date = date(2024, 2, 21),
    horizon_days: int = 7,
) -> DataFrame:
    """Return forecast and actual daily transaction counts per city, to help detect incomplete deliveries."""
    dataset = Dataset(spark, sf_dir)
    return forecast.forecast_city_volumes(
        dataset.facts(),
        materialize(dataset.cities()),
        first_day,
        last_day,
        horizon_days,
    )


def fraud_rule_mining(
    spark: SparkSession, sf_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Mine candidate rules for confirmed fraud that all four fixed rules miss, and report their holdout metrics."""
    dataset = Dataset(spark, sf_dir)
    inputs = RuleInputs(
        *materialize_all(
            dataset.facts(), dataset.owners(), dataset.cities(), dataset.blacklist()
        )
    )
    hits, features = run_concurrently(
        spark,
        RuleEvaluator.since(inputs).hits,
        lambda: build_transaction_features(inputs.facts, inputs.cities),
    )
    unflagged = materialize(dataset.verdicts().join(hits, "trans_id", "left_anti"))
    return mine_rules(
        bloom_prefilter(features, unflagged, "trans_id").join(unflagged, "trans_id"),
        split_date,
    )
