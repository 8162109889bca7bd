"""Test the member network queries against brute force over the edges returned by the reference SQL."""

from collections import Counter

import pytest

from shelfkin.network import members
from tests import brute_force
from tests.support import run_reference_query, to_tuples


def get_member_id(node):
    return node and node[1]


def test_communities_subdivide_components_and_have_high_modularity(
    spark, sample_tables
):
    actual = to_tuples(members.member_communities(spark, sample_tables))
    community = {(level, member): (level, label) for level, member, label, _ in actual}
    adjacency = {node: set() for node in community}
    internal_weight = 0
    volume = Counter()
    for level, member, neighbour, weight in to_tuples(
        run_reference_query(sample_tables, "member_links")
    ):
        adjacency[level, member].add((level, neighbour))
        volume[community[level, member]] += weight
        internal_weight += weight * (
            community[level, member] == community[level, neighbour]
        )

    component = brute_force.find_components(adjacency)
    modularity = internal_weight / volume.total() - sum(
        (vol / volume.total()) ** 2 for vol in volume.values()
    )
    assert all(component[node] == component[label] for node, label in community.items())
    assert (
        max(Counter(community.values()).values())
        < max(Counter(component.values()).values()) / 4
    )
    assert modularity > 0.75
