"""Community detection on a bipartite graph of members and their shared attributes (ties).

Maximises bipartite modularity (Barber, 2007): the edge weight within communities minus the weight
expected from node degrees alone. Subtracting the expected weight stops a hub from collapsing the
graph into one community. As in Liu and Murata's LPAb+ (2010), label propagation alternates between
the two sides, and communities are merged when that increases modularity further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardvigil.operators.skew import allow_skew_split
from cardvigil.runtime.frames import rows_digest, aggregate_by, union_all
from cardvigil.runtime.scratch import IterationCheckpointer, materialize

PAIRED_COMMUNITIES = 100
"""Maximum candidate count for pairwise merging, which gives the best merges but can take one iteration per community."""


def communities(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign community labels given distinct edges with ``member``, ``tie`` and an integer ``weight``.

    Returns (``member``, ``label``) and (``tie``, ``label``) DataFrames. Each label is a member ID.
    Modularity never decreases, and iteration stops when a labelling repeats.
    """
    members, ties = (
        allow_skew_split(aggregate_by(edges, [side], f"sum(weight) AS {side}_degree"))
        for side in ("member", "tie")
    )
    edges = materialize(edges.join(members, "member").join(ties, "tie"))
    total = edges.selectExpr("sum(weight)").first()[0] or 1
    members = edges.selectExpr("member", "member_degree", "member AS label").distinct()
    checkpointer = IterationCheckpointer(edges.sparkSession, keep=4)
    seen_digests = set()
    while True:
        ties = checkpointer.store(_best_labels(edges, members, "member", "tie", total))
        if (
            digest := members.selectExpr(rows_digest(["member", "label"])).first()[0]
        ) in seen_digests:
            return members.selectExpr("member", "label"), ties.selectExpr(
                "tie", "label"
            )
        seen_digests.add(digest)
        relabelled = checkpointer.store(
            _best_labels(edges, ties, "tie", "member", total)
        )
        candidates = checkpointer.store(
            _find_merge_candidates(edges, relabelled, ties, total)
        )
        merges = (
            _merge_groups(candidates, total)
            if candidates.count() > PAIRED_COMMUNITIES
            else _merge_mutual_pairs(candidates)
        )
        merged = relabelled.join(merges, "label", "left")
        members = checkpointer.store(
            merged.selectExpr("member", "member_degree", "nvl(merged, label) AS label")
        )


def _best_labels(
    edges: DataFrame,
    neighbour_labels: DataFrame,
    known: str,
    target_side: str,
    total: int,
) -> DataFrame:
    """Assign each ``target_side`` node the neighbouring label with the highest modularity gain."""
    node_columns = [target_side, f"{target_side}_degree"]
    label_weights = aggregate_by(
        edges.join(allow_skew_split(neighbour_labels), known),
        [*node_columns, "label"],
        "sum(weight) AS pull",
    )
    volumes = allow_skew_split(
        aggregate_by(neighbour_labels, ["label"], f"sum({known}_degree) AS volume")
    )
    best_label_expr = f"min(struct({target_side}_degree / {total} * volume - pull, label)).label AS label"
    return aggregate_by(
        label_weights.join(volumes, "label"), node_columns, best_label_expr
    )


def _find_merge_candidates(
    edges: DataFrame, members: DataFrame, ties: DataFrame, total: int
) -> DataFrame:
    """Return each community with a positive merge ``gain``, its volume per side and its best partner (``other``)."""
    cross_edges = (
        edges.join(members.selectExpr("member", "label AS a"), "member")
        .join(ties.selectExpr("tie", "label AS b"), "tie")
        .filter("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (label, other)", "weight")
    )
    volume_exprs = (
        "nvl(sum(member_degree), 0) AS members",
        "nvl(sum(tie_degree), 0) AS ties",
    )
    volumes = allow_skew_split(
        aggregate_by(union_all([members, ties]), ["label"], *volume_exprs)
    )
    gains = (
        aggregate_by(cross_edges, ["label", "other"], "sum(weight) AS weight")
        .join(volumes, "label")
        .join(volumes.toDF("other", "other_members", "other_ties"), "other")
        .selectExpr(
            "*",
            f"weight - (members / {total} * other_ties + other_members / {total} * ties) AS gain",
        )
        .filter("gain > 0")
    )
    best_partner_expr = "min(struct(-gain, other)).other AS other"
    return aggregate_by(
        gains, ["label", "members", "ties"], best_partner_expr, "max(gain) AS gain"
    )


def _merge_mutual_pairs(candidates: DataFrame) -> DataFrame:
    """Return a ``label`` to ``merged`` mapping for communities that are each other's best merge partner."""
    pairs = candidates.selectExpr(
        "greatest(label, other) AS label", "least(label, other) AS merged"
    )
    return aggregate_by(pairs, ["label", "merged"], "count(*) AS wishes").filter(
        "wishes = 2"
    )


def _merge_groups(candidates: DataFrame, total: int) -> DataFrame:
    """Return a ``label`` to ``merged`` mapping that merges any number of source communities into each target.

    A source is the smaller of a mutual pair, or a community that is no other's best partner. Each target's sources
    are ranked by gain, and one is merged only if its gain stays positive assuming no edges to higher-ranked sources.
    """
    partners = candidates.selectExpr(
        "label AS other", "other AS onward", "members + ties AS other_size"
    )
    is_smaller = (
        "members + ties < other_size OR members + ties = other_size AND label > other"
    )
    proposals = candidates.join(partners, "other").filter(
        f"onward != label OR {is_smaller}"
    )
    mutual_sources = proposals.filter("onward = label").select(*candidates.columns)
    non_targets = candidates.join(
        candidates.selectExpr("other AS label").distinct(), "label", "left_anti"
    )
    sources = mutual_sources.unionByName(
        non_targets.join(
            mutual_sources.selectExpr("label AS other"), "other", "left_anti"
        )
    )
    window = "OVER (PARTITION BY other ORDER BY gain DESC, label ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    penalty_expr = f"nvl(members / {total} * sum(ties) {window} + ties / {total} * sum(members) {window}, 0) AS crowding"
    return (
        sources.selectExpr("*", penalty_expr)
        .filter("gain > crowding")
        .selectExpr("label", "other AS merged")
    )
