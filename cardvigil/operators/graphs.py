"""Graph algorithms implemented with joins and aggregations.

Neighbours are reduced map-side or stored in bounded adjacency lists to avoid skew from high-degree nodes.
Iterations are checkpointed to shared storage to truncate lineage and survive executor loss.

*Memberships* are distinct (``member``, ``tie``) rows, where a tie is a shared attribute that links all
its members to each other. This represents a clique of any size without enumerating its edges.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from cardvigil.operators.skew import allow_skew_split
from cardvigil.runtime.frames import aggregate_by, union_all
from cardvigil.runtime.scratch import IterationCheckpointer, materialize

ROWS_PER_TASK = 200_000
TARGETS_PER_LIST = 2_000
CHECKPOINT_INTERVAL = 5


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return ``member`` and ``component`` for every member transitively linked to one with a smaller ID.

    A component is identified by its minimum member, which is omitted from the output. Uses the alternating
    large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014),
    whose iteration count is logarithmic in chain length.
    """
    min_members = allow_skew_split(
        aggregate_by(memberships, ["tie"], "min(member) AS low")
    )
    checkpointer = IterationCheckpointer(memberships.sparkSession)
    edges = checkpointer.store(
        memberships.join(min_members, "tie")
        .filter("member != low")
        .selectExpr("member AS high", "low")
    )
    while True:
        edges = checkpointer.store(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS member", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    parents = allow_skew_split(
        aggregate_by(edges, ["high"], "min(low) AS parent").withColumnRenamed(
            "high", "low"
        )
    )
    return edges.join(parents, "low", "left").selectExpr(
        "high", "nvl(parent, low) AS low", "parent IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the minimum node in its neighbourhood."""
    parents = allow_skew_split(aggregate_by(edges, ["high"], "min(low) AS parent"))
    reconnected = edges.join(parents, "high").selectExpr(
        "IF(low = parent, high, low) AS high",
        "parent AS low",
        "moved OR low != parent AS moved",
    )
    return aggregate_by(reconnected, ["high", "low"], "bool_or(moved) AS moved")


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``member``, its hop ``distance`` and nearest ``source`` (the smallest if equidistant).

    ``sources`` holds distinct ``member`` rows. Members and shared ties form the nodes of one graph, and
    each iteration propagates improved distances to neighbours. Along chains of degree-2 nodes, each
    iteration also doubles the length of shortcut edges, or *jumps* (pointer jumping), so the iteration
    count is logarithmic in chain length.
    """
    spark = memberships.sparkSession
    member_expr = "'m' || member"
    shared_ties = allow_skew_split(
        aggregate_by(memberships, ["tie"], "count(*) AS members").filter("members > 1")
    )
    base_edges = materialize(
        memberships.join(shared_ties, "tie", "left_semi").selectExpr(
            f"stack(2, {member_expr}, 't' || tie, 't' || tie, {member_expr}) AS (node, target)"
        )
    )
    jump_checkpointer = IterationCheckpointer(spark)
    edge_checkpointer = IterationCheckpointer(spark)
    path_checkpointer = IterationCheckpointer(spark)
    jumps = _build_initial_jumps(base_edges)
    edges = base_edges.selectExpr("*", "1L AS length")
    max_jump_length = base_edges.count()
    paths = sources.selectExpr(
        f"{member_expr} AS node",
        "struct(0L AS length, member AS source) AS way",
        "true AS is_new",
    )
    for iteration in count(1):
        paths = path_checkpointer.store(_relax_edges(_relax_edges(paths, edges), edges))
        if paths.filter("is_new").isEmpty():
            return paths.filter("startswith(node, 'm')").selectExpr(
                "substr(node, 2) AS member",
                "int(way.length DIV 2) AS distance",
                "way.source",
            )
        # Jumps around a cycle would double indefinitely, and no useful jump exceeds the graph size.
        if 2**iteration < max_jump_length and not jumps.isEmpty():
            jumps = jump_checkpointer.store(_double_jumps(jumps))
            edges = edge_checkpointer.store(edges.union(jumps.select(*edges.columns)))


def _build_initial_jumps(edges: DataFrame) -> DataFrame:
    """Build length-1 jumps: ``via`` is the first hop and ``onward`` the node after a degree-2 target, else null."""
    neighbour_stats = aggregate_by(
        edges,
        ["target"],
        "count(*) AS degree",
        "min(node) AS one",
        "max(node) AS other",
    )
    return edges.join(
        allow_skew_split(neighbour_stats.filter("degree = 2")), "target", "left"
    ).selectExpr(
        "node",
        "target AS via",
        "target",
        "IF(node = one, other, one) AS onward",
        "1L AS length",
    )


def _double_jumps(jumps: DataFrame) -> DataFrame:
    next_jumps = jumps.selectExpr(
        "node AS target", "via AS onward", "target AS end", "onward AS beyond"
    )
    return jumps.join(next_jumps, ["target", "onward"]).selectExpr(
        "node", "via", "end AS target", "beyond AS onward", "2 * length AS length"
    )


def _relax_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax edges from updated nodes and keep each node's best path. Only strict improvements set ``is_new``."""
    extended_path_expr = "struct(way.length + length AS length, way.source AS source)"
    candidates = (
        paths.filter("is_new")
        .join(edges, "node")
        .selectExpr("target", extended_path_expr, "true")
    )
    current = paths.selectExpr("node", "way", "false AS is_new")
    return aggregate_by(
        current.union(candidates), ["node"], "min(struct(way, is_new)) AS best"
    ).select("node", "best.*")


def personalized_pagerank(
    edges: DataFrame,
    seed_ranks: DataFrame,
    passes: int,
    damping: float,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return ``node`` and ``rank`` after ``passes`` PageRank iterations with restart distribution ``seed_ranks``.

    ``edges`` is a materialized table of distinct undirected edges (``a``, ``b``). ``seed_ranks`` holds
    ``node`` and ``rank`` for nodes with a positive initial rank.

    Nodes get numeric IDs and adjacency lists, so each iteration joins one row per node rather than per edge.
    A high-degree node's list is split into shards of about min(`TARGETS_PER_LIST`, ``rows_per_task``) entries,
    and its rank is replicated to each. Iterations between two checkpoints reuse one shuffle of the lists.
    """
    nodes = materialize(
        aggregate_by(
            edges.selectExpr("explode(array(a, b)) AS node"),
            ["node"],
            "count(*) AS degree",
        )
        .join(seed_ranks, "node", "left")
        .selectExpr(
            "node",
            "monotonically_increasing_id() AS number",
            "degree",
            "nvl(rank, 0D) AS base",
        )
    )
    for endpoint in "ab":
        edges = edges.join(
            nodes.selectExpr(
                f"node AS {endpoint}",
                f"number AS {endpoint}_no",
                f"degree AS {endpoint}_degree",
            ),
            endpoint,
        )
    directed_edges = edges.selectExpr(
        "stack(2, a_no, a_degree, b_no, b_no, b_degree, a_no) AS (number, degree, target)"
    )
    shard_keys = ["number", "shard"]
    last_shard = f"degree DIV {min(rows_per_task, TARGETS_PER_LIST)}"
    sharded = directed_edges.selectExpr(
        "number", f"pmod(xxhash64(target), {last_shard} + 1) AS shard", "target"
    )
    adjacency = materialize(
        aggregate_by(
            sharded.repartition(*shard_keys),
            shard_keys,
            "collect_list(target) AS targets",
        )
    )

    restart = nodes.selectExpr("number", "degree", f"{1 - damping}D * base AS share")
    ranks = nodes.selectExpr("number", "degree", "base AS rank")
    for iteration in range(1, passes + 1):
        contributions = ranks.selectExpr(
            "number",
            f"explode(sequence(0, {last_shard})) AS shard",
            f"{damping}D * rank / degree AS share",
        )
        incoming = adjacency.join(
            contributions.hint("shuffle_hash"), shard_keys
        ).selectExpr("explode(targets) AS number", "share")
        ranks = aggregate_by(
            union_all([restart, incoming]),
            ["number"],
            "max(degree) AS degree",
            "sum(share) AS rank",
        )
        if iteration % CHECKPOINT_INTERVAL == 0 and iteration < passes:
            ranks = materialize(ranks)
    return ranks.join(nodes.hint("shuffle_hash"), "number").select("node", "rank")
