"""Test the set operators against brute force on both the default and the skew-handling code paths."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from shelfkin.functions.jaccard import DistanceLimit
from shelfkin.operators.sets.close_pairs import close_pairs
from shelfkin.operators.sets.item_sets import Tuning
from shelfkin.operators.sets.nearest import find_nearest_neighbours
from shelfkin.operators.sets.overlaps import Overlaps
from shelfkin.operators.sets.pairs import (
    add_mirrored_pairs,
    measure_pairs,
    overlapping_pairs,
    pairs_with_min_overlap,
)
from shelfkin.sources.literal import create_literal_df
from tests import brute_force
from tests.support import to_multiset, get_shuffle_bytes

SETS = brute_force.make_skewed_sets()
PAIRS = brute_force.compute_overlaps(SETS)
UNORDERED_PAIRS = {
    (group, a, b): counts for (group, a, b), counts in PAIRS.items() if a < b
}
SEEDS = ["house", "m1", "m2", "m3", "m4", "near0", "near3"]
PAIRS_TO_SEEDS = {
    (group, a, b): counts
    for (group, a, b), counts in PAIRS.items()
    if a not in SEEDS and b in SEEDS
}
DISTANCE_LIMITS = [
    DistanceLimit.at_most(0),
    DistanceLimit.below(0.5),
    DistanceLimit.at_most(0.6),
    DistanceLimit.below(100.6),
]
PAIR_COUNT_COLUMNS = ("grp", "entity_a", "entity_b", "shared_count", "union_count")
PAIR_RANK_COLUMNS = ("grp", "entity_a", "entity_b", "rank_no")


@pytest.fixture(scope="module", params=brute_force.TUNINGS)
def sets(spark, request):
    return brute_force.make_item_sets(spark, SETS, brute_force.TUNINGS[request.param])


@pytest.fixture(scope="module")
def overlaps(sets):
    return Overlaps(sets)


def flat(pairs):
    return to_multiset((*pair, *counts) for pair, counts in pairs.items())


def test_all_overlapping_pairs(sets):
    pairs_df = add_mirrored_pairs(overlapping_pairs(sets, with_self=True))
    assert to_multiset(pairs_df.select(*PAIR_COUNT_COLUMNS)) == flat(PAIRS)


@pytest.mark.parametrize("limit", DISTANCE_LIMITS)
def test_close_pairs(sets, limit):
    distances = {
        pair: 1 - Fraction(*counts) for pair, counts in UNORDERED_PAIRS.items()
    }
    expected = [
        pair
        for pair, d in distances.items()
        if d < limit.distance or (limit.inclusive and d == limit.distance)
    ]
    assert to_multiset(close_pairs(sets, limit).select(*PAIR_COUNT_COLUMNS)) == flat(
        {pair: UNORDERED_PAIRS[pair] for pair in expected}
    )


def test_requested_pairs_are_measured_in_every_group(spark, sets):
    requested = [("near0", "near1"), ("bare", "house"), ("loner", "house")]
    actual_df = measure_pairs(
        create_literal_df(spark, requested, "entity_a string, entity_b string"), sets
    )
    assert to_multiset(actual_df.select(*PAIR_COUNT_COLUMNS)) == flat(
        {pair: PAIRS[pair] for pair in PAIRS if pair[1:] in requested}
    )


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_neighbours(overlaps, k):
    assert to_multiset(
        find_nearest_neighbours(overlaps, k).select(*PAIR_RANK_COLUMNS)
    ) == to_multiset(brute_force.find_k_nearest(PAIRS, k))


def test_nearest_neighbours_within_distance_limit(overlaps):
    within_limit = {
        pair: (shared, union)
        for pair, (shared, union) in PAIRS.items()
        if 5 * shared >= union
    }
    actual_df = find_nearest_neighbours(overlaps, 3, DistanceLimit.at_most(0.8))
    assert to_multiset(actual_df.select(*PAIR_RANK_COLUMNS)) == to_multiset(
        brute_force.find_k_nearest(within_limit, 3)
    )


@pytest.mark.parametrize("at_least", [2, 3])
def test_pairs_with_min_overlap(sets, at_least):
    expected = {
        pair: counts
        for pair, counts in UNORDERED_PAIRS.items()
        if counts[0] >= at_least
    }
    assert to_multiset(
        pairs_with_min_overlap(sets, at_least).select(*PAIR_COUNT_COLUMNS)
    ) == flat(expected)


def test_histogram(overlaps):
    expected = Counter(
        (group, *counts) for (group, _, _), counts in UNORDERED_PAIRS.items()
    )
    assert to_multiset(overlaps.histogram()) == to_multiset(
        (*key, count) for key, count in expected.items()
    )


def test_partner_counts(overlaps):
    expected = Counter((group, a) for group, a, b in PAIRS if a != b)
    assert to_multiset(overlaps.partner_counts()) == to_multiset(
        (*key, count) for key, count in expected.items()
    )


def test_overlaps_between_two_collections(sets):
    is_seed = col("entity").isin(SEEDS)
    overlaps = Overlaps(sets.where(~is_seed), sets.where(is_seed))
    partner_counts = Counter((group, a) for group, a, _ in PAIRS_TO_SEEDS)
    histogram = Counter(
        (group, *counts) for (group, _, _), counts in PAIRS_TO_SEEDS.items()
    )
    assert to_multiset(
        find_nearest_neighbours(overlaps, 1).select(*PAIR_RANK_COLUMNS)
    ) == to_multiset(brute_force.find_k_nearest(PAIRS_TO_SEEDS, 1))
    assert to_multiset(overlaps.partner_counts()) == to_multiset(
        (*key, count) for key, count in partner_counts.items()
    )
    assert to_multiset(overlaps.histogram()) == to_multiset(
        (*key, count) for key, count in histogram.items()
    )


def test_shuffle_grows_subquadratically_with_many_popular_items(spark):
    rng, shuffle_bytes = random.Random(5), []
    for member_count in (400, 800):
        raw_sets = {
            ("g", f"m{member}"): set(map(str, rng.sample(range(30), 4)))
            for member in range(member_count)
        }
        raw_sets |= {
            ("g", f"wide{member}"): set(map(str, rng.sample(range(30), 12)))
            for member in range(5)
        }
        sets = brute_force.make_item_sets(spark, raw_sets, Tuning(popular_holders=20))
        bytes_before = get_shuffle_bytes(spark)
        actual = to_multiset(
            find_nearest_neighbours(Overlaps(sets), 3).select(*PAIR_RANK_COLUMNS)
        )
        shuffle_bytes.append(get_shuffle_bytes(spark) - bytes_before)
        assert actual == to_multiset(
            brute_force.find_k_nearest(brute_force.compute_overlaps(raw_sets), 3)
        )
    assert shuffle_bytes[1] < 2.5 * shuffle_bytes[0]


def test_focus_keeps_only_close_pairs_with_a_matching_entity(sets):
    within_limit = {
        pair: (shared, union)
        for pair, (shared, union) in UNORDERED_PAIRS.items()
        if 2 * shared >= union
    }
    actual_df = close_pairs(
        sets, DistanceLimit.at_most(0.5), focus=col("entity").isin(SEEDS)
    )
    assert to_multiset(actual_df.select(*PAIR_COUNT_COLUMNS)) == flat(
        {
            pair: within_limit[pair]
            for pair in within_limit
            if set(pair[1:]) & set(SEEDS)
        }
    )


def test_negative_distance_limit_is_rejected():
    with pytest.raises(ValueError, match="negative"):
        DistanceLimit.at_most(-0.1)
