"""Tests for graph and similarity operators against brute force, on hubs, chains and skewed buckets."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from random import Random

import pytest

from lastro.network import queries
from lastro.operators import similarity
from lastro.operators.communities import detect_communities
from lastro.operators.components import connected_components
from lastro.operators.pagerank import pagerank
from lastro.operators.paths import find_directed_triangles, temporal_reachability
from tests.compare import collect_sorted_rows

WEIGHTED_EDGE_SCHEMA = "src string, dst string, weight bigint"


def generate_random_edges(n_nodes: int, n_edges: int) -> list[tuple[str, str]]:
    """Return distinct random edges, including self-loops, skewed toward one hub node."""
    rng = Random(n_edges)
    nodes = ["hub"] * (n_nodes // 2) + [f"n{i}" for i in range(n_nodes)]
    return sorted({(rng.choice(nodes), rng.choice(nodes)) for _ in range(n_edges)})


def find_min_reachable_nodes(edges) -> dict[str, str]:
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def modularity(edges, community_by_node: dict[str, str]) -> float:
    total_weight = sum(weight for _, _, weight in edges)
    internal_weight = sum(
        weight for a, b, weight in edges if community_by_node[a] == community_by_node[b]
    )
    degrees = Counter()
    for a, b, weight in edges:
        degrees[community_by_node[a]] += weight
        degrees[community_by_node[b]] += weight
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in degrees.values()
    )


def test_connected_components_converge_on_long_chain(spark):
    chain = [f"link {i}" for i in Random(2).sample(range(400), 400)]
    edges = [*pairwise(chain), *generate_random_edges(120, 90)]
    components_df = connected_components(
        spark.createDataFrame(edges, "src string, dst string")
    )
    expected = {
        (node, root)
        for node, root in find_min_reachable_nodes(edges).items()
        if node != root
    }
    assert collect_sorted_rows(components_df) == sorted(expected)


def test_pagerank_matches_reference_power_iteration(spark):
    edges = [(a, b, len(a + b)) for a, b in generate_random_edges(30, 45)]
    nodes = {node for a, b, _ in edges for node in (a, b)}
    out_weight = {
        node: sum(weight for a, _, weight in edges if a == node) for node in nodes
    }
    assert 0 in out_weight.values()
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(6):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_weight[n]) / len(nodes)
        )
        for a, b, weight in edges:
            contributions[b] += scores[a] * weight / out_weight[a]
        scores = {
            node: 0.3 / len(nodes) + 0.7 * contribution
            for node, contribution in contributions.items()
        }
    ranks_df = pagerank(
        spark.createDataFrame(edges, WEIGHTED_EDGE_SCHEMA), iterations=6, damping=0.7
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores, rel=1e-12)


def test_each_directed_triangle_is_found_once(spark):
    edges_by_day = {
        1: set(generate_random_edges(14, 120)),
        2: set(generate_random_edges(14, 80)),
    }
    expected = [
        (day, a, b, c)
        for day, edges in edges_by_day.items()
        for a, b, c in permutations({node for edge in edges for node in edge}, 3)
        if a < min(b, c) and {(a, b), (b, c), (c, a)} <= edges
    ]
    rows = [(day, *edge, 0) for day, edges in edges_by_day.items() for edge in edges]
    edges_df = spark.createDataFrame(rows, "day int, src string, dst string, edge int")
    assert collect_sorted_rows(
        find_directed_triangles(edges_df, "day").select("day", "nodes.*")
    ) == sorted(expected)


def test_temporal_reachability_matches_exhaustive_search(spark):
    rng = Random(3)
    edges = [(a, b, rng.randrange(8)) for a, b in generate_random_edges(40, 100)]
    frontier, arrivals = [("n1", -1), ("n2", -1)], defaultdict(list)
    for hops in (1, 2, 3):
        frontier = [
            (b, t)
            for node, arrived_at in frontier
            for a, b, t in edges
            if a == node and t > arrived_at
        ]
        for node, time in frontier:
            arrivals[node].append((hops, time))
    expected = [
        (n, *map(min, zip(*visits)))
        for n, visits in arrivals.items()
        if n not in ("n1", "n2")
    ]
    edges_df = spark.createDataFrame(edges, "src string, dst string, time int")
    origins_df = spark.createDataFrame([("n1",), ("n2",)], "node string")
    assert {hops for _, hops, _ in expected} == {1, 2, 3}
    assert collect_sorted_rows(
        temporal_reachability(edges_df, origins_df, max_hops=3)
    ) == sorted(expected)


def test_community_detection_separates_ring_of_cliques(spark):
    cliques = [[f"{letter}{i}" for i in range(6)] for letter in "abcde"]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [
        (left[1], right[2], 1) for left, right in pairwise([*cliques, cliques[0]])
    ]
    expected = [(node, clique[0], 6) for clique in cliques for node in clique]
    assert (
        collect_sorted_rows(
            detect_communities(spark.createDataFrame(edges, WEIGHTED_EDGE_SCHEMA))
        )
        == expected
    )


def test_similarity_join_finds_all_pairs_in_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_SIZE", 7)
    rng = Random(4)
    sets = {f"near {i}": {*range(40), 100 + i} for i in range(60)}
    sets |= {f"far {i}": set(rng.sample(range(80), 30)) for i in range(120)}
    pairs = combinations(sorted(sets), 2)
    exact = [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs]
    rows = [(name, list(items)) for name, items in sets.items()]
    matches_df = similarity.find_similar_sets(
        spark.createDataFrame(rows, "id string, items array<int>"), 0.8
    )
    ordered_pairs_df = matches_df.selectExpr(
        "least(id_a, id_b)", "greatest(id_a, id_b)", "similarity"
    )
    assert collect_sorted_rows(ordered_pairs_df) == [
        pair for pair in exact if pair[2] >= 0.8
    ]
