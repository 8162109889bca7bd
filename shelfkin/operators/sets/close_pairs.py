"""Exact set similarity join that uses prefix filtering to find all pairs within a distance limit.

Each set is ordered from its rarest item to its most popular. The overlap of two sets is bounded by
their suffixes starting at the first common item, so only a prefix of each set has to take part in the
join. Popular items sort last and are rarely in a prefix (Xiao, Wang, Lin and Yu, "Efficient Similarity
Joins for Near Duplicate Detection", 2008).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    desc,
    least,
    lit,
    size,
)

from shelfkin.functions.jaccard import DistanceLimit, distance_columns
from shelfkin.operators.sets.item_sets import TOKEN_COLUMNS, ItemSets
from shelfkin.operators.sets.pairs import (
    count_item_matches,
    is_canonical_order,
    swap_sides,
)
from shelfkin.sources.scratch import materialize


def close_pairs(
    sets: ItemSets,
    limit: DistanceLimit,
    through_rare_items: bool = False,
    focus: Column | None = None,
) -> DataFrame:
    """Return each overlapping pair within ``limit``, lower entity ID first, with its counts and distance.

    With ``through_rare_items``, pairs that share only popular items may be omitted. ``focus`` keeps only
    pairs with at least one matching entity, and must have the same value for all of an entity's postings.
    """
    shareable = sets.where(col("holders") > 1)
    is_large = col("size") > sets.tuning.large_set
    pairs = _pairs_of_small_sets(
        shareable.where(~is_large), limit, through_rare_items, focus
    )
    if sets.largest_set > sets.tuning.large_set:
        pairs = pairs.unionByName(
            _pairs_with_a_large_set(shareable.where(is_large), shareable, limit, focus)
        )
    return swap_sides(pairs, ~is_canonical_order()).withColumns(distance_columns())


def _pairs_of_small_sets(
    sets: ItemSets, limit: DistanceLimit, through_rare_items: bool, focus: Column | None
) -> DataFrame:
    """Find close pairs of small sets. Each posting includes its set's suffix, so overlaps need no second join."""
    popular_first = [desc(name) for name in ("holders", *TOKEN_COLUMNS)]
    suffix_window = (
        Window.partitionBy(*sets.owner)
        .orderBy(*popular_first)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    suffix_size = size("rest")
    set_size = col("size")

    with_suffixes = sets.with_postings(
        sets.postings.withColumn("rest", collect_list("token").over(suffix_window))
    )
    prefixes = (with_suffixes.rare() if through_rare_items else with_suffixes).where(
        limit.admits(suffix_size, set_size)
    )
    prefixes = prefixes.with_postings(materialize(prefixes.postings, "prefixes"))
    # The smaller set of a pair can use a shorter prefix: the union is at least twice its size minus the overlap.
    short_prefixes = prefixes.where(
        limit.admits(suffix_size, 2 * set_size - suffix_size)
    )

    return (
        _meetings(short_prefixes, prefixes, focus)
        .where(
            _is_smaller_first()
            & _is_within_limit(limit, least(size("rest_a"), size("rest_b")))
        )
        .withColumn(
            "shared_count", size(array_intersect("rest_a", "rest_b")).cast("bigint")
        )
        .where(_is_within_limit(limit, col("shared_count")))
        # A pair may match on several items. The first match counts the full overlap, so take the maximum.
        .groupBy(*sets.pair, "size_a", "size_b")
        .agg(F.max("shared_count").alias("shared_count"))
    )


def _pairs_with_a_large_set(
    large_sets: ItemSets, sets: ItemSets, limit: DistanceLimit, focus: Column | None
) -> DataFrame:
    """Find close pairs involving a large set by counting matching postings, skipping sets too small to qualify."""
    candidates = sets.where(
        limit.admits(col("size"), lit(sets.tuning.large_set).cast("bigint"))
    )
    item_matches = _meetings(candidates, large_sets, focus).where(
        _is_smaller_first() & _is_within_limit(limit, col("size_a"))
    )
    return count_item_matches(item_matches).where(
        _is_within_limit(limit, col("shared_count"))
    )


def _meetings(left: ItemSets, right: ItemSets, focus: Column | None) -> DataFrame:
    if focus is None:
        return left.co_holders(right, ["rest"])
    return _meetings(left.where(focus), right, None).union(
        _meetings(left.where(~focus), right.where(focus), None)
    )


def _is_smaller_first() -> Column:
    return (col("size_a") < col("size_b")) | (
        (col("size_a") == col("size_b")) & is_canonical_order()
    )


def _is_within_limit(limit: DistanceLimit, shared_count: Column) -> Column:
    return limit.admits(shared_count, col("size_a") + col("size_b") - shared_count)
