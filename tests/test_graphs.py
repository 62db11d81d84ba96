"""Tests that compare the graph algorithms with brute-force results on graphs with a long chain and a hub."""

from collections import Counter, defaultdict
from random import Random

from cardvigil.network import queries, rings
from cardvigil.operators import communities
from cardvigil.operators.graphs import (
    connected_components,
    find_nearest_sources,
    personalized_pagerank,
)
from cardvigil.runtime.frames import create_local_df
from cardvigil.runtime.scratch import materialize
from tests.support import assert_same_rows, get_data_dir, collect_row_counts

MEMBERSHIP_COLUMNS = {"member": "string", "tie": "string"}


def generate_mixed_graph(chain_length):
    """Return the edges of a shuffled chain, a hub with a tail and random clusters, plus one endpoint of the chain."""
    rng = Random(5)
    nodes = [f"m{i}" for i in range(chain_length + 200)]
    rng.shuffle(nodes)
    chain_nodes = nodes[:chain_length]
    hub_nodes = nodes[chain_length:-100]
    cluster_nodes = nodes[-100:]
    edges = {
        (node, f"chain {position + offset}")
        for position, node in enumerate(chain_nodes)
        for offset in (0, 1)
    }
    edges |= {(node, "hub") for node in hub_nodes} | {
        (hub_nodes[0], "tail"),
        (cluster_nodes[0], "tail"),
    }
    edges |= {
        (rng.choice(cluster_nodes), f"clump {rng.randrange(60)}") for _ in range(90)
    }
    return sorted(edges), chain_nodes[0]


def compute_shortest_distances(source, memberships):
    distances, frontier = {}, {source}
    for distance in range(len(memberships)):
        distances |= dict.fromkeys(frontier, distance)
        ties = {tie for member, tie in memberships if member in frontier}
        frontier = {
            member for member, tie in memberships if tie in ties
        } - distances.keys()
        if not frontier:
            break
    return distances


def test_connected_components(spark):
    memberships, _ = generate_mixed_graph(chain_length=300)
    component_ids = {}
    for member, _ in memberships:
        if member not in component_ids:
            component_ids |= dict.fromkeys(
                compute_shortest_distances(member, memberships), member
            )
    expected = [
        (member, component)
        for member, component in component_ids.items()
        if member != component
    ]
    assert_same_rows(
        collect_row_counts(
            connected_components(
                create_local_df(spark, memberships, MEMBERSHIP_COLUMNS)
            )
        ),
        expected,
    )


def test_nearest_sources(spark):
    memberships, chain_end = generate_mixed_graph(chain_length=300)
    non_chain_members = sorted(
        {member for member, tie in memberships if not tie.startswith("chain")}
    )
    memberships += [
        (f"seat {i}", f"ring {(i + offset) % 11}")
        for i in range(11)
        for offset in (0, 1)
    ]
    sources = [chain_end, "alone", "seat 3", *Random(6).sample(non_chain_members, 25)]
    candidates_by_member = defaultdict(list)
    for source in sources:
        for member, distance in compute_shortest_distances(source, memberships).items():
            candidates_by_member[member].append((distance, source))
    actual = find_nearest_sources(
        create_local_df(spark, memberships, MEMBERSHIP_COLUMNS),
        create_local_df(spark, [[source] for source in sources], {"member": "string"}),
    )
    assert_same_rows(
        collect_row_counts(actual),
        [
            (member, *min(candidates))
            for member, candidates in candidates_by_member.items()
        ],
    )


def test_pagerank_is_unchanged_when_hubs_are_sharded(spark):
    rng = Random(7)
    edges = {
        (f"card {n}", rng.choice(["hub", f"shop {rng.randrange(9)}"]))
        for n in [*range(60)] * 2
    }
    directed_edges = [*edges, *((b, a) for a, b in edges)]
    degree = Counter(a for a, _ in directed_edges)
    seed_rank = Counter({"card 1": 0.5, "card 2": 0.5})
    rank = seed_rank
    for _ in range(7):
        rank = {
            node: 0.2 * seed_rank[node]
            + 0.8 * sum(rank[a] / degree[a] for a, b in directed_edges if b == node)
            for node in degree
        }
    actual = personalized_pagerank(
        create_local_df(spark, edges, {"a": "string", "b": "string"}),
        create_local_df(spark, seed_rank.items(), {"node": "string", "rank": "double"}),
        passes=7,
        damping=0.8,
        rows_per_task=5,
    )
    assert_same_rows(collect_row_counts(actual), list(rank.items()))


def test_detects_planted_rings_despite_shared_hub_terminal(spark):
    rng = Random(8)
    planted_rings = [
        {f"client {ring_id}-{i}" for i in range(6)} for ring_id in range(4)
    ]
    visits = [
        (client, f"atm {ring_id}-{atm_id}")
        for ring_id, ring in enumerate(planted_rings)
        for client in sorted(ring)
        for atm_id in rng.sample(range(4), 3) * 2
    ]
    clients = [
        *sorted(set().union(*planted_rings)),
        *(f"bystander {i}" for i in range(12)),
    ]
    visits += [(client, "supermarket") for client in clients] + [
        ("loner", "kiosk"),
        ("loner", None),
    ]
    hits = create_local_df(
        spark,
        [
            (str(i), client, f"card of {client}", terminal)
            for i, (client, terminal) in enumerate(visits)
        ],
        {
            "trans_id": "string",
            "client_id": "string",
            "card_key": "string",
            "terminal": "string",
        },
    )
    owners = hits.selectExpr(
        "client_id",
        "card_key",
        "nullif('phone of ' || client_id, 'phone of loner') AS phone",
    )

    nodes = rings.detect_ring_communities(hits, owners.distinct()).collect()

    assert (
        len(nodes)
        == len({(node.node_type, node.node_id) for node in nodes})
        == 3 * 37 - 1 + 18
    )
    for ring in planted_rings:
        members = [node for node in nodes if node.community_id == min(ring)]
        assert {node.node_id for node in members if node.node_type == "client"} == ring
        assert (members[0].clients, members[0].shared_nodes, members[0].density) == (
            6,
            4,
            0.75,
        )
    assert {node.node_id for node in nodes if node.community_id == "loner"} == {
        "loner",
        "card of loner",
        "kiosk",
    }


def test_community_detection_converges_on_sample_data(spark, monkeypatch):
    captured = []

    def capture_communities(edges):
        captured.extend((materialize(edges), *communities.communities(edges)))
        return captured[1:]

    monkeypatch.setattr(rings, "communities", capture_communities)
    assert not queries.fraud_ring_communities(spark, get_data_dir("sf0.01")).isEmpty()
    edges = captured[0].collect()
    member_labels = dict(captured[1].collect())
    tie_labels = dict(captured[2].collect())
    total_weight = sum(edge.weight for edge in edges)
    degrees, label_weights, member_volumes, tie_volumes, pair_weights = (
        Counter() for _ in range(5)
    )
    for edge in edges:
        degrees[edge.member] += edge.weight
        label_weights[edge.member, tie_labels[edge.tie]] += edge.weight
        member_volumes[member_labels[edge.member]] += edge.weight
        tie_volumes[tie_labels[edge.tie]] += edge.weight
        pair_weights[
            frozenset((member_labels[edge.member], tie_labels[edge.tie]))
        ] += edge.weight

    def modularity_gain(member, label):
        return (
            total_weight * label_weights[member, label]
            - degrees[member] * tie_volumes[label]
        )

    assert all(
        modularity_gain(member, label) <= modularity_gain(member, member_labels[member])
        for member, label in label_weights
    )
    for (a, b), weight in (item for item in pair_weights.items() if len(item[0]) == 2):
        assert (
            total_weight * weight
            <= member_volumes[a] * tie_volumes[b] + member_volumes[b] * tie_volumes[a]
        )


def test_hub_community_converges_in_few_iterations(spark, monkeypatch):
    edges = [("hub", "plaza", 2000), ("stranger", "far away", 100_000)]
    for i in range(300):
        edges += [(f"client {i}", f"shop {i}", 3), (f"client {i}", "plaza", 1)]
    calls = []
    original_best_labels = communities._best_labels

    def spy_best_labels(*args):
        calls.append(args)
        assert len(calls) <= 9
        return original_best_labels(*args)

    monkeypatch.setattr(communities, "_best_labels", spy_best_labels)
    member_labels, _ = communities.communities(
        create_local_df(spark, edges, {**MEMBERSHIP_COLUMNS, "weight": "int"})
    )
    assert sorted(collect_row_counts(member_labels, "label").values()) == [1, 301]
