"""Predefined network analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardvigil.dataset import Dataset
from cardvigil.network import identity, rings, risk
from cardvigil.rules.screening import RuleEvaluator
from cardvigil.specs import CLIENTS


def linked_client_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group clients linked transitively by shared passports or phones, current or historical."""
    return identity.find_client_groups(_read_client_rows(Dataset(spark, sf_dir)))


def blacklist_link_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the hops, via shared passports or phones, from each client to the nearest blacklisted client."""
    dataset = Dataset(spark, sf_dir)
    return identity.compute_blacklist_distances(
        _read_client_rows(dataset), dataset.blacklist()
    )


def risk_propagation(
    spark: SparkSession, sf_dir: str, passes: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score each card and terminal by propagating risk from cards with confirmed fraud."""
    dataset = Dataset(spark, sf_dir)
    return risk.propagate_risk(dataset.facts(), dataset.verdicts(), passes, damping)


def fraud_ring_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group flagged clients and their cards, phones and terminals into potential fraud rings."""
    evidence = Dataset(spark, sf_dir).evidence()
    return rings.detect_ring_communities(
        RuleEvaluator.since(evidence).hits(), evidence.owners
    )


def _read_client_rows(dataset: Dataset) -> DataFrame:
    return (
        dataset.extracts(CLIENTS)
        .drop("extract_date")
        .unionByName(dataset.bank_table(CLIENTS))
    )
