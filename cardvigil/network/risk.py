"""Propagate risk from cards with confirmed fraud through the card-terminal graph using personalized PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardvigil.operators.graphs import personalized_pagerank
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize


def propagate_risk(
    facts: DataFrame, labels: DataFrame, passes: int, damping: float
) -> DataFrame:
    """Return a risk score per card and terminal. Scores sum to 1, or are all 0 if there is no confirmed fraud."""
    transactions = facts.filter("card_key IS NOT NULL AND terminal IS NOT NULL")
    labelled = transactions.join(labels.filter("is_fraud"), "trans_id", "left")
    pairs = labelled.selectExpr(
        "'card:' || card_key AS a", "'terminal:' || terminal AS b", "is_fraud"
    )
    edges = materialize(
        aggregate_by(pairs, ["a", "b"], "bool_or(is_fraud) AS saw_fraud")
    )
    seed_nodes = edges.filter("saw_fraud").selectExpr("a AS node").distinct()
    seed_ranks = seed_nodes.selectExpr(
        "node", f"1 / {max(seed_nodes.count(), 1)} AS rank"
    )
    return personalized_pagerank(edges, seed_ranks, passes, damping).selectExpr(
        "substring_index(node, ':', 1) AS node_type",
        "substr(node, instr(node, ':') + 1) AS node_id",
        "rank AS risk",
    )
