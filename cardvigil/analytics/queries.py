"""Predefined analytics queries over all transactions and their rule hits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardvigil.analytics import activity, exposure, investigation, tuning
from cardvigil.dataset import RUN_DATE, Dataset
from cardvigil.rules.screening import DEFAULT_SETTINGS, RuleEvaluator

_TIME_WINDOW_RULES = ("different_cities", "amount_guessing")


def fraud_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize hits by day and rule, with subtotals."""
    return investigation.build_daily_summary(Dataset(spark, sf_dir).hits())


def client_risk_ranking(spark: SparkSession, sf_dir: str, top: int = 100) -> DataFrame:
    """Rank the highest-risk clients so that investigators can contact them first."""
    rule_inputs = Dataset(spark, sf_dir).evidence()
    return investigation.rank_clients_by_risk(
        RuleEvaluator.since(rule_inputs).hits(), rule_inputs.owners, top
    )


def terminal_fraud_hotspots(
    spark: SparkSession, sf_dir: str, top: int = 5
) -> DataFrame:
    """Return the terminals with the most amount-guessing and different-cities hits in each city."""
    rule_inputs = Dataset(spark, sf_dir).evidence(_TIME_WINDOW_RULES)
    hits = RuleEvaluator.since(rule_inputs).hits(_TIME_WINDOW_RULES)
    return investigation.find_terminal_hotspots(
        hits, rule_inputs.facts, rule_inputs.cities, top
    )


def fraud_cases(
    spark: SparkSession, sf_dir: str, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Group each client's hits into cases so that related hits are investigated together."""
    return investigation.group_hits_into_cases(Dataset(spark, sf_dir).hits(), max_gap)


def review_sample(spark: SparkSession, sf_dir: str, size: int = 10) -> DataFrame:
    """Return a reproducible sample of hits for analyst review, stratified by day and rule."""
    return investigation.stratified_sample(Dataset(spark, sf_dir).hits(), size)


def rule_threshold_sweep(
    spark: SparkSession,
    sf_dir: str,
    city_minutes: Sequence[int] = (15, 30, 60, 120),
    guessing_minutes: Sequence[int] = (10, 20, 40),
    min_rejects: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Count the alerts the two time-window rules would raise under alternative thresholds."""
    rule_inputs = Dataset(spark, sf_dir).evidence(_TIME_WINDOW_RULES)
    return tuning.sweep_thresholds(
        rule_inputs, city_minutes, guessing_minutes, min_rejects
    )


def rule_review_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against the analysts' review labels."""
    dataset = Dataset(spark, sf_dir)
    rule_inputs = dataset.evidence()
    return tuning.evaluate_rules(
        RuleEvaluator.since(rule_inputs).hits(), rule_inputs.facts, dataset.verdicts()
    )


def card_velocity_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute card velocity features for each transaction, as input for new rules and scoring."""
    return activity.compute_velocity_features(Dataset(spark, sf_dir).facts())


def city_hop_matrix(
    spark: SparkSession, sf_dir: str, within: timedelta = DEFAULT_SETTINGS.city_window
) -> DataFrame:
    """Aggregate city-to-city hops within a time window (default: one hour), which may indicate cloned cards."""
    dataset = Dataset(spark, sf_dir)
    return activity.aggregate_city_hops(
        dataset.facts(), dataset.owners(), dataset.cities(), within
    )


def common_purchase_points(
    spark: SparkSession,
    sf_dir: str,
    look_back: timedelta = timedelta(days=14),
    min_victims: int = 3,
) -> DataFrame:
    """Find the terminals where cards were most likely skimmed."""
    dataset = Dataset(spark, sf_dir)
    return activity.find_common_purchase_points(
        dataset.facts(), dataset.verdicts(), look_back, min_victims
    )


def blacklist_backdated_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum client spending between a passport being blacklisted and the bank receiving the entry."""
    dataset = Dataset(spark, sf_dir)
    return exposure.compute_backdated_exposure(
        dataset.facts(), dataset.owners(), dataset.blacklist()
    )


def expiring_documents(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE, horizon_days: int = 30
) -> DataFrame:
    """List cards whose passport or contract expires soon, with their recent transaction counts."""
    dataset = Dataset(spark, sf_dir)
    return exposure.find_expiring_documents(
        dataset.facts(), dataset.owners(), run_date, horizon_days
    )
