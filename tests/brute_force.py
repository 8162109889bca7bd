"""Brute-force reference implementations of the set and graph algorithms, and test data for them."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
from pyspark.sql import SparkSession

from shelfkin.operators.sets.item_sets import ItemSets, Tuning
from shelfkin.sources.literal import create_literal_df
from tests.support import to_multiset

# Item sets keyed by (group, entity), and neighbour sets keyed by node.
Sets = dict[tuple[str, str], set[str]]
AdjacencyMap = dict[object, set]

# These thresholds are low enough for a few dozen sets to exercise every code path for hot items and large sets.
STRESS_TUNING = Tuning(tile_rows=6, popular_holders=5, large_set=5, wide_profile=2)
TUNINGS = {"default": Tuning(), "strained": STRESS_TUNING}


def make_skewed_sets() -> Sets:
    """Generate two groups, each with popular items, duplicate and near-duplicate sets, and very large sets."""
    rng = random.Random(3)
    sets = {}
    for group in ("g", "h"):
        tail_items = [f"item{i}" for i in range(70)]
        for member in range(40):
            popular_items = {
                name for name in ("hit", "smash", "craze") if rng.random() < 0.3
            }
            sets[group, f"m{member}"] = (
                set(rng.sample(tail_items, rng.choice([1, 1, 2, 3, 6]))) | popular_items
            )
        for member in rng.sample(range(40), 7):
            sets[group, f"m{member}"] = {"p", "q"}
        for member in range(7):
            sets[group, f"near{member}"] = {"x", "y", "z", f"own{member // 2}"}
        sets[group, "bare"] = {"hit"}
        sets[group, "loner"] = {"nobody else"}
        sets[group, "house"] = {*tail_items, "hit", "p"}
        sets[group, "other house"] = {*tail_items[10:], "smash"}
    return sets


def make_item_sets(spark: SparkSession, sets: Sets, tuning: Tuning) -> ItemSets:
    rows = [(*key, item) for key, items in sets.items() for item in sorted(items)]
    df = create_literal_df(
        spark, rows + rows[::3], "grp string, member string, item string"
    )
    return ItemSets.of(df, ["grp"], "member", "item", tuning=tuning)


def compute_overlaps(sets: dict[tuple, set]) -> dict[tuple, tuple[int, int]]:
    """Return intersection and union sizes keyed by (*group, a, b) for all overlapping ordered pairs."""
    groups = defaultdict(dict)
    for (*group, entity), items in sets.items():
        groups[tuple(group)][entity] = items
    return {
        (*group, a, b): (len(members[a] & members[b]), len(members[a] | members[b]))
        for group, members in groups.items()
        for a, b in product(members, repeat=2)
        if members[a] & members[b]
    }


def assert_minhash_accuracy(
    actual: Counter, sets: dict[tuple, set], tables: int = 100
) -> None:
    """Check a multiset of (*group, a, b, distance) for full precision and the recall expected of ``tables`` hash tables."""
    expected = to_multiset(
        (*pair, 1 - intersection / union)
        for pair, (intersection, union) in compute_overlaps(sets).items()
    )
    assert actual <= expected
    assert all((*group, b, a, distance) in actual for *group, a, b, distance in actual)
    assert all(edge in actual for edge in expected if edge[-1] == 0)
    assert sum(edge[-1] <= 0.9 for edge in actual) >= 0.99 * sum(
        edge[-1] <= 0.9 for edge in expected
    )
    assert actual.total() >= 0.95 * sum(1 - edge[-1] ** tables for edge in expected)


def find_k_nearest(overlaps: dict[tuple, tuple[int, int]], k: int) -> set[tuple]:
    """Return (group, a, b, rank) for the k nearest neighbours of each a, by Jaccard similarity."""
    candidates = defaultdict(list)
    for (group, a, b), counts in overlaps.items():
        if a != b:
            candidates[group, a].append((-Fraction(*counts), b))
    return {
        (*key, b, rank)
        for key, neighbours in candidates.items()
        for rank, (_, b) in enumerate(sorted(neighbours)[:k], 1)
    }


def find_components(adjacency: AdjacencyMap) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {}
    for start in sorted(adjacency):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = start
                frontier += adjacency[node]
    return component_ids


def find_density_clusters(adjacency: AdjacencyMap, min_degree: int) -> dict:
    """Map each node to its DBSCAN role (core, border or noise) and cluster ID."""
    core_nodes = {node for node in adjacency if len(adjacency[node]) >= min_degree}
    cluster_ids = find_components(
        {node: adjacency[node] & core_nodes for node in core_nodes}
    )

    def classify_node(node) -> tuple:
        if node in core_nodes:
            return "core", cluster_ids[node]
        adjacent_clusters = [cluster_ids[core] for core in adjacency[node] & core_nodes]
        return (
            ("border", min(adjacent_clusters)) if adjacent_clusters else ("noise", None)
        )

    return {node: classify_node(node) for node in adjacency}


def solve_page_rank(adjacency: AdjacencyMap) -> dict:
    """Compute PageRank scores by solving the linear system directly."""
    nodes = list(adjacency)
    transition_matrix = np.array(
        [
            [(b in adjacency[a]) / max(len(adjacency[b]), 1) for b in nodes]
            for a in nodes
        ]
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix, np.full(len(nodes), 0.15)
    )
    return dict(zip(nodes, scores, strict=True))


def compute_seed_distances(adjacency: AdjacencyMap, seeds: set) -> dict:
    """Map each node to (hops, nearest seed) using multi-source BFS, or to (None, None) if unreachable."""
    visited = {seed: (0, seed) for seed in seeds}
    while frontier := {
        node: adjacency[node] & visited.keys()
        for node in adjacency.keys() - visited
        if adjacency[node] & visited.keys()
    }:
        nearest = {
            node: min(visited[neighbour] for neighbour in neighbours)
            for node, neighbours in frontier.items()
        }
        visited |= {
            node: (distance + 1, seed) for node, (distance, seed) in nearest.items()
        }
    return dict.fromkeys(adjacency, (None, None)) | visited
