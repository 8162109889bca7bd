from collections import Counter

from shelfkin.operators.sets.overlaps import Overlaps
from tests import brute_force
from tests.support import to_multiset, get_final_plan


def test_histogram_uses_single_self_join(spark):
    raw_sets = brute_force.make_skewed_sets()
    histogram = Overlaps(
        brute_force.make_item_sets(spark, raw_sets, brute_force.TUNINGS["default"])
    ).histogram()
    expected = Counter(
        (group, *counts)
        for (group, a, b), counts in brute_force.compute_overlaps(raw_sets).items()
        if a < b
    )
    assert get_final_plan(histogram).count("SortMergeJoin") == 1
    assert to_multiset(histogram) == to_multiset(
        (*key, pair_count) for key, pair_count in expected.items()
    )
