"""Test graph algorithms against brute-force results, with explicit edges and with cohorts."""

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from shelfkin.functions.jaccard import DistanceLimit
from shelfkin.operators.graphs.communities import label_communities
from shelfkin.operators.graphs.components import connected_components, density_clusters
from shelfkin.operators.graphs.graph import Graph
from shelfkin.operators.graphs.traversal import compute_hop_distances, page_rank
from shelfkin.sources.literal import create_literal_df
from tests import brute_force
from tests.support import to_multiset, to_tuples

DISTANCE_LIMIT = DistanceLimit.at_most(0.5)
SETS = brute_force.make_skewed_sets()
CLOSE_PAIRS = {
    (a, b)
    for (_, a, b), (intersection, union) in brute_force.compute_overlaps(SETS).items()
    if a != b and 2 * intersection >= union
}
ADJACENCY = {node: {b for a, b in CLOSE_PAIRS if a == node} for _, node in SETS}


@pytest.fixture(scope="module", params=brute_force.TUNINGS)
def graph(spark, request):
    sets = brute_force.make_item_sets(spark, SETS, brute_force.TUNINGS[request.param])
    graph = Graph.of_close_sets(sets, [], DISTANCE_LIMIT)
    assert bool(graph.cohorts) == (request.param == "strained")
    return graph


def make_ungrouped_graph(spark, weighted_edges):
    rows = [
        (*endpoints, weight)
        for a, b, weight in weighted_edges
        for endpoints in ((a, b), (b, a))
    ]
    edges = create_literal_df(spark, rows, "src string, dst string, weight double")
    return Graph((), edges.select("src").toDF("node").distinct(), edges)


def test_connected_components(graph):
    component_by_node = brute_force.find_components(ADJACENCY)
    sizes = Counter(component_by_node.values())
    assert to_multiset(connected_components(graph)) == to_multiset(
        (node, component, sizes[component])
        for node, component in component_by_node.items()
    )


@pytest.mark.parametrize("min_links", [3, 7])
def test_density_clusters(graph, min_links):
    expected = brute_force.find_density_clusters(ADJACENCY, min_links)
    actual = density_clusters(graph, min_links)
    assert to_multiset(actual) == to_multiset(
        (node, *assignment, len(ADJACENCY[node]))
        for node, assignment in expected.items()
    )


def test_page_rank(graph):
    actual = to_tuples(page_rank(graph))
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (node, len(neighbours)) for node, neighbours in ADJACENCY.items()
    )
    assert {node: score for node, _, score in actual} == pytest.approx(
        brute_force.solve_page_rank(ADJACENCY), rel=0.001
    )


def test_hop_distances(spark, graph):
    seeds = {"bare", "near5", "near6", "loner", "m7"}
    actual = compute_hop_distances(
        graph, create_literal_df(spark, [(seed,) for seed in seeds], "node string")
    )
    assert to_multiset(actual) == to_multiset(
        (node, *hops_and_seed)
        for node, hops_and_seed in brute_force.compute_seed_distances(
            ADJACENCY, seeds
        ).items()
    )


def test_communities_converge_within_components_regardless_of_tuning(spark):
    sets_per_tuning = (
        brute_force.make_item_sets(spark, SETS, tuning)
        for tuning in brute_force.TUNINGS.values()
    )
    default_rows, stress_rows = (
        sorted(
            to_tuples(label_communities(Graph.of_close_sets(sets, [], DISTANCE_LIMIT)))
        )
        for sets in sets_per_tuning
    )
    assert default_rows == stress_rows

    labels = {node: community for node, community, _ in default_rows}
    weights = Counter()
    for (_, a, b), (intersection, union) in brute_force.compute_overlaps(SETS).items():
        weights[a, b] = max(weights[a, b], math.ceil(intersection / union * 1000))
    for node, neighbours in ADJACENCY.items():
        votes = sum(
            (
                Counter({labels[neighbour]: weights[node, neighbour]})
                for neighbour in neighbours
            ),
            Counter(),
        )
        assert votes[labels[node]] == max(votes.values(), default=0)

    members = defaultdict(list)
    component_by_node = brute_force.find_components(ADJACENCY)
    for node, community, _ in default_rows:
        members[community].append(node)
    assert sorted(node for node, _, _ in default_rows) == sorted(ADJACENCY)
    for node, community, size in default_rows:
        assert (community, size) == (min(members[community]), len(members[community]))
        assert component_by_node[node] == component_by_node[community]


def test_communities_separate_cliques_at_bridge_edges(spark):
    cliques = [[f"{letter}{i}" for i in range(5)] for letter in "abcd"]
    clique_edges = [
        (a, b, 1.0) for clique in cliques for a, b in combinations(clique, 2)
    ]
    bridge_edges = [(left[-1], right[0], 0.5) for left, right in pairwise(cliques)]
    actual = label_communities(make_ungrouped_graph(spark, clique_edges + bridge_edges))
    assert to_multiset(actual) == to_multiset(
        (node, clique[0], 5) for clique in cliques for node in clique
    )


def test_long_chain_forms_single_component(spark):
    chain = [f"{i:04d}" for i in range(600)]
    actual = connected_components(
        make_ungrouped_graph(spark, [(a, b, 1.0) for a, b in pairwise(chain)])
    )
    assert to_multiset(actual) == to_multiset((node, "0000", 600) for node in chain)


def test_hop_distances_cover_entire_chain_and_break_ties_by_seed(spark):
    chain = [f"{i:02d}" for i in range(25)]
    graph = make_ungrouped_graph(spark, [(a, b, 1.0) for a, b in pairwise(chain)])
    actual = compute_hop_distances(
        graph, create_literal_df(spark, [("00",), ("24",)], "node string")
    )
    assert to_multiset(actual) == to_multiset(
        (node, *min((i, "00"), (24 - i, "24"))) for i, node in enumerate(chain)
    )
