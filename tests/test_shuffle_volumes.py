"""Test that shuffle volume scales with input size, not with the number of pairs, iterations or levels."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, shiftrightunsigned
from shelfkin.features.tables import FEATURE_COLUMN
from shelfkin.operators.graphs.communities import label_communities
from shelfkin.operators.graphs.graph import Cohorts, Graph, to_bidirectional_edges
from shelfkin.operators.logit import fit_utilities
from shelfkin.operators.sets.item_sets import ItemSets
from shelfkin.operators.sets.pairs import overlapping_pairs
from shelfkin.session import configured
from shelfkin.similarity.across_slices import recurring_pairs
from shelfkin.similarity.backtest import backtest
from shelfkin.similarity.neighbours import member_top_neighbours
from shelfkin.similarity.sets import read_feature_sets
from shelfkin.similarity.sizing import (
    approx_distance_quantiles,
    distance_histogram,
    lsh_recall_report,
)
from shelfkin.sources.literal import create_literal_df
from shelfkin.sources.scratch import materialize
from tests import brute_force
from tests.support import to_multiset, get_shuffle_bytes, to_tuples, write_tables

MEMBER_COUNT = 300
PAIR_COUNT = MEMBER_COUNT * (MEMBER_COUNT - 1) // 2
# Fewer bytes than it takes to shuffle each pair once.
MAX_SHUFFLE_BYTES = 4 * PAIR_COUNT


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write tables in which each member has one feature shared by all members and one unique feature."""
    base_row = {"feature_level": "na", "soar_no": 101, "season1": "fw", "unitqty": 1}
    rows = [
        base_row | {"member_id": f"m{n}", FEATURE_COLUMN: item}
        for n in range(MEMBER_COUNT)
        for item in ("common", f"own{n}")
    ]
    return write_tables(tmp_path_factory.mktemp("crowd"), feature_extracts=rows)


def run_and_measure_shuffle(spark, job):
    bytes_before = get_shuffle_bytes(spark)
    return to_tuples(job()), get_shuffle_bytes(spark) - bytes_before


def test_quantiles_do_not_shuffle_pairs_sharing_one_item(spark, crowd):
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, lambda: approx_distance_quantiles(spark, crowd)
    )
    assert [row[-1] for row in rows] == [1 - 1 / 3] * 6
    assert shuffle_bytes < MAX_SHUFFLE_BYTES


def make_menus_df(spark, **menu_counts):
    rng, rows = random.Random(1), []
    for market, count in menu_counts.items():
        for menu in range(count):
            wins = {
                f"{market}{option}": rng.randrange(option + 2)
                for option in rng.sample(range(8), 3)
            }
            rows += [
                (market, f"{market}{menu}", option, sum(wins.values()), win_count)
                for option, win_count in wins.items()
            ]
    return create_literal_df(
        spark,
        rows,
        "market string, menu string, option string, choices bigint, wins bigint",
    )


def test_tighter_fit_tolerance_does_not_increase_shuffle(spark):
    menus_df = materialize(make_menus_df(spark, a=30), "menus")
    _, loose_bytes = run_and_measure_shuffle(
        spark, lambda: fit_utilities(menus_df, ["market"], tolerance=1)
    )
    _, tight_bytes = run_and_measure_shuffle(
        spark, lambda: fit_utilities(menus_df, ["market"], tolerance=1e-4)
    )
    assert tight_bytes < 1.2 * loose_bytes


def test_market_exceeding_task_row_limit_gets_same_utilities(spark):
    menus_df = make_menus_df(spark, a=12, b=3)
    expected = [
        row
        for market in "ab"
        for row in to_tuples(
            fit_utilities(menus_df.where(menus_df.market == market), ["market"])
        )
    ]
    assert dict(
        to_tuples(fit_utilities(menus_df, ["market"], task_rows=10))
    ) == pytest.approx(dict(expected), abs=1e-9)


def test_neighbour_candidates_are_limited_to_smallest_sets_per_item(spark, crowd):
    with configured(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "-1"}):
        rows, shuffle_bytes = run_and_measure_shuffle(
            spark,
            lambda: member_top_neighbours(spark, crowd, k=1).select("neighbour_id"),
        )
    assert to_multiset(rows) == {("m0",): MEMBER_COUNT - 1, ("m1",): 1}
    assert shuffle_bytes < MAX_SHUFFLE_BYTES


def test_label_propagation_skips_converged_communities(spark):
    clique_edges = [
        pair
        for n in range(400)
        for pair in combinations([f"c{n}/{i}" for i in range(6)], 2)
    ]
    edges = [
        (*pair, 1.0) for pair in (*clique_edges, *pairwise(f"p{n}" for n in range(100)))
    ]
    edges_df = to_bidirectional_edges(
        create_literal_df(
            spark, edges, "entity_a string, entity_b string, weight double"
        )
    )
    graph = Graph((), edges_df.select(col("src").alias("node")).distinct(), edges_df)
    expected, full_bytes = run_and_measure_shuffle(
        spark, lambda: label_communities(graph, calm_share=0)
    )
    actual, incremental_bytes = run_and_measure_shuffle(
        spark, lambda: label_communities(graph, calm_share=1)
    )
    assert to_multiset(actual) == to_multiset(expected)
    assert incremental_bytes < 0.9 * full_bytes


def test_incremental_label_propagation_with_cohorts_matches_full_recompute(spark):
    members = [(f"n{n}", f"k{n // 4}") for n in range(12)]
    cohort_edges = [(f"k{n}", f"k{n}", 1.0) for n in range(3)] + [("k0", "k1", 0.9)]
    members = create_literal_df(spark, members, "node string, cohort string")
    node_edges_df, cohort_edges_df = (
        to_bidirectional_edges(
            create_literal_df(
                spark, rows, "entity_a string, entity_b string, weight double"
            )
        )
        for rows in ([("n7", "n8", 0.5)], cohort_edges)
    )
    graph = Graph(
        (), members.select("node"), node_edges_df, Cohorts(members, cohort_edges_df)
    )
    assert to_multiset(label_communities(graph, calm_share=1)) == to_multiset(
        label_communities(graph, calm_share=0)
    )


def test_single_slice_pairs_are_dropped_before_shuffle(spark, crowd):
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, lambda: recurring_pairs(spark, crowd)
    )
    assert rows == []
    assert shuffle_bytes < MAX_SHUFFLE_BYTES


def test_exact_pairs_sharing_one_item_are_not_shuffled(spark, crowd):
    sets = read_feature_sets(spark, crowd)
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, lambda: overlapping_pairs(sets, with_self=True).select("shared_count")
    )
    assert to_multiset(rows) == {(1,): PAIR_COUNT, (2,): MEMBER_COUNT}
    assert shuffle_bytes < MAX_SHUFFLE_BYTES


def test_items_with_colliding_tags_remain_distinct(spark):
    raw_sets = brute_force.make_skewed_sets()
    sets = brute_force.make_item_sets(spark, raw_sets, brute_force.TUNINGS["default"])
    colliding_sets = sets.with_postings(
        sets.postings.withColumn("token", shiftrightunsigned("token", 16))
    )
    actual_df = overlapping_pairs(colliding_sets).select(
        *sets.pair, "shared_count", "union_count"
    )
    assert to_multiset(actual_df) == to_multiset(
        (*pair, *counts)
        for pair, counts in brute_force.compute_overlaps(raw_sets).items()
        if pair[1] < pair[2]
    )


def test_histogram_aggregates_pairs_sharing_one_item_before_shuffle(spark, crowd):
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, lambda: distance_histogram(spark, crowd).select("pairs")
    )
    assert rows == [(PAIR_COUNT,)]
    assert shuffle_bytes < MAX_SHUFFLE_BYTES


def test_recall_report_aggregates_pairs_sharing_one_item_before_shuffle(spark, crowd):
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark,
        lambda: lsh_recall_report(spark, crowd).select("exact_pairs", "found_pairs"),
    )
    assert rows == [(PAIR_COUNT, PAIR_COUNT)]
    assert shuffle_bytes < 2 * MAX_SHUFFLE_BYTES


def test_backtest_evaluates_only_pairs_that_may_share_a_later_product(spark, crowd):
    purchases_df = create_literal_df(
        spark,
        [(f"m{n}", n // 2) for n in range(MEMBER_COUNT)],
        "member string, product bigint",
    )
    earlier_sets = read_feature_sets(spark, crowd)
    later_sets = ItemSets.of(purchases_df, [], "member", "product")
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark,
        lambda: backtest(earlier_sets, later_sets).select(
            "active_pairs", "alike_pairs"
        ),
    )
    assert rows == [(PAIR_COUNT, MEMBER_COUNT // 2)]
    assert shuffle_bytes < MAX_SHUFFLE_BYTES
