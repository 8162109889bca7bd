"""Test that sampling and sketch estimates are deterministic and within their error bounds."""

import math
import random

import pytest
from shelfkin.operators.sets.item_sets import Tuning
from shelfkin.sales.reports import approx_member_reach
from shelfkin.similarity.sizing import estimate_distance_histogram
from tests import brute_force
from tests.support import to_multiset, run_reference_query, to_tuples, write_tables


def test_sampled_histogram_approximates_exact_distance_distribution(spark):
    rng = random.Random(6)
    raw_sets = {
        ("g", str(member)): set(map(str, rng.sample(range(20), rng.randint(1, 6))))
        for member in range(700)
    }
    exact = to_multiset(
        (1 - intersection / union,)
        for (_, a, b), (intersection, union) in brute_force.compute_overlaps(
            raw_sets
        ).items()
        if a < b
    )
    estimated = to_tuples(
        estimate_distance_histogram(
            brute_force.make_item_sets(spark, raw_sets, Tuning()), pairs_wanted=8000
        )
    )
    estimated_total = sum(pair_count for *_, pair_count in estimated)
    assert estimated_total != exact.total() and float(estimated_total) == pytest.approx(
        exact.total(), rel=0.02
    )
    for (threshold,) in exact:
        estimated_fraction = (
            sum(
                pair_count
                for _, distance, pair_count in estimated
                if distance <= threshold + 1e-6
            )
            / estimated_total
        )
        exact_count = sum(
            pair_count
            for (distance,), pair_count in exact.items()
            if distance <= threshold
        )
        assert float(estimated_fraction) == pytest.approx(
            exact_count / exact.total(), abs=0.01
        )


def assert_reach_within_tolerance(spark, tables):
    exact = {
        row[:3]: row[3:]
        for row in to_tuples(run_reference_query(tables, "exact_member_reach"))
    }
    estimated = {
        row[:3]: row[3:] for row in to_tuples(approx_member_reach(spark, tables))
    }
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert all(
            abs(estimate - count) <= 0.03 * count
            for estimate, count in zip(estimated[key], counts, strict=True)
        )
    return {
        (division, week): counts for (division, week, _), counts in estimated.items()
    }


def test_reach_is_within_tolerance_on_edge_case_data(spark, odd_tables):
    assert_reach_within_tolerance(spark, odd_tables)


def test_high_cardinality_reach_ignores_row_order_and_duplicates(spark, tmp_path):
    pos_rows = [
        {"trantypeind": "S", "dvsnnbr": 5, "wknbr": 201701 + week, "lyltycardnbr": card}
        for week in range(3)
        for card in range(week * 15_000, week * 15_000 + 40_000)
    ]
    baseline_tables = write_tables(tmp_path / "plain", pos_detail=pos_rows)
    reordered_tables = write_tables(
        tmp_path / "reordered", pos_detail=pos_rows[::-3] + pos_rows
    )
    assert assert_reach_within_tolerance(
        spark, baseline_tables
    ) == assert_reach_within_tolerance(spark, reordered_tables)
