"""Detect groups of flagged clients who share terminals, cards or phones more than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardvigil.operators.communities import communities
from cardvigil.operators.skew import allow_skew_split
from cardvigil.runtime.frames import aggregate_by, union_all
from cardvigil.runtime.scratch import materialize

# A shared card or phone has the same weight as 8 to 15 rule hits at one terminal.
PERSONAL_EDGE_WEIGHT = 4


def detect_ring_communities(hits: DataFrame, owners: DataFrame) -> DataFrame:
    """Return one row per flagged client and per card, phone and terminal involved in their rule hits.

    ``community_id`` is the community's minimum client ID. Community metrics are the number of ``clients``;
    ``shared_nodes``, the number of nodes used by two or more of them; ``density``, the edge density between
    clients and shared nodes (1 if fully connected); and ``cohesion``, the fraction of the clients' edge
    weight inside the community. A likely fraud ring has several clients and high density and cohesion.
    """
    edges = materialize(_build_weighted_edges(materialize(hits), owners))
    tie_degrees = materialize(
        aggregate_by(edges, ["tie"], "count(*) AS users", "min(member) AS member")
    )

    # Nodes used by a single client carry no clustering signal, so they inherit that client's label.
    member_labels, tie_labels = communities(
        edges.join(tie_degrees.filter("users > 1"), "tie", "left_semi")
    )
    all_members = (
        edges.selectExpr("member").distinct().join(member_labels, "member", "left")
    )
    member_labels = materialize(
        all_members.selectExpr("member", "nvl(label, member) AS label")
    )
    tie_labels = union_all(
        [
            tie_labels,
            tie_degrees.filter("users = 1")
            .join(member_labels, "member")
            .selectExpr("tie", "label"),
        ]
    )

    nodes = union_all(
        [
            member_labels.selectExpr("'client:' || member AS node", "label"),
            tie_labels.selectExpr("tie AS node", "label"),
        ]
    )
    return nodes.join(
        allow_skew_split(_summarize_communities(edges, member_labels, tie_labels)),
        "label",
    ).selectExpr(
        "substring_index(node, ':', 1) AS node_type",
        "substr(node, instr(node, ':') + 1) AS node_id",
        "* EXCEPT (node, label)",
    )


def _build_weighted_edges(hits: DataFrame, owners: DataFrame) -> DataFrame:
    """Link clients to terminals, cards and phones. Terminal weights are log-scaled so volume doesn't dominate."""
    terminal_hits = aggregate_by(
        hits, ["client_id", "terminal"], "count(DISTINCT trans_id) AS hits"
    )
    cards = hits.selectExpr("client_id", "card_key").distinct()
    personal_edges = cards.join(owners, ["client_id", "card_key"]).selectExpr(
        "client_id AS member",
        "explode(array('card:' || card_key, 'phone:' || phone)) AS tie",
    )
    return union_all(
        [
            terminal_hits.selectExpr(
                "client_id AS member",
                "'terminal:' || terminal AS tie",
                "1 + int(log2(hits)) AS weight",
            ),
            personal_edges.distinct().selectExpr(
                "*", f"{PERSONAL_EDGE_WEIGHT} AS weight"
            ),
        ]
    ).filter("tie IS NOT NULL")


def _summarize_communities(
    edges: DataFrame, member_labels: DataFrame, tie_labels: DataFrame
) -> DataFrame:
    tie_stats = aggregate_by(
        edges.join(member_labels, "member"),
        ["label", "tie"],
        "count(*) AS users",
        "sum(weight) AS weight",
    )
    community_stats = aggregate_by(
        tie_stats.join(
            tie_labels.selectExpr("*", "true AS inside"), ["label", "tie"], "left"
        ),
        ["label"],
        "count_if(inside AND users > 1) AS shared_nodes",
        "sum(IF(inside AND users > 1, users, 0)) AS shared_ties",
        "sum(IF(inside, weight, 0)) / sum(weight) AS cohesion",
    )
    return (
        aggregate_by(
            member_labels,
            ["label"],
            "min(member) AS community_id",
            "count(*) AS clients",
        )
        .join(community_stats, "label")
        .selectExpr(
            "label",
            "community_id",
            "clients",
            "shared_nodes",
            "nvl(try_divide(shared_ties / clients, shared_nodes), 0) AS density",
            "cohesion",
        )
    )
