"""Exact distances between all overlapping sets.

The result has a row for every pair of sets that share an item, so its size is quadratic in item
frequency regardless of the algorithm. ``close_pairs``, ``find_nearest_neighbours`` and ``Overlaps``
answer narrower queries without that growth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    least,
    lit,
    size,
    struct,
    when,
)

from shelfkin.functions.jaccard import distance_columns
from shelfkin.operators.joins import lookup_join, union_by_name
from shelfkin.operators.ranking import top_k
from shelfkin.operators.sets.crowds import crowd_meetings
from shelfkin.operators.sets.item_sets import TOKEN_COLUMNS, ItemSets
from shelfkin.sources.scratch import materialize

_COMPANION_COLUMNS = ("companions_a", "companions_b")


def is_canonical_order() -> Column:
    """Return a predicate that holds for exactly one ordering of each pair of distinct entities."""
    return col("entity_a") < col("entity_b")


def overlapping_pairs(
    sets: ItemSets, with_self: bool = False, with_crowds: bool = True
) -> DataFrame:
    """Return all pairs that share an item, in canonical order, with their counts and ``jaccard_distance``.

    Set ``with_crowds=False`` to exclude the ``frequent_item_pairs`` when processing them separately.
    """
    single_item_pairs, remaining_matches = split_ordered_matches(
        sets.with_companions(), with_crowds=with_crowds
    )
    pairs = union_by_name(single_item_pairs, count_item_matches(remaining_matches))
    return (union_by_name(pairs, self_pairs(sets)) if with_self else pairs).withColumns(
        distance_columns()
    )


def frequent_item_pairs(sets: ItemSets, carry: Sequence[str] = ()) -> DataFrame:
    """Return the pairs known to share just one frequent item, with their distance.

    ``sets`` must come from ``with_companions``. Pairs are returned in both orders, distributed across tasks and
    arranged for writing as described in ``crowd_meetings``.
    """
    single_item_pairs, _ = split_item_matches(
        crowd_meetings(sets, carry).where(col("entity_a") != col("entity_b"))
    )
    return single_item_pairs.withColumns(distance_columns())


def split_ordered_matches(
    sets: ItemSets, carry: Sequence[str] = (), with_crowds: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Self-join ``sets`` in canonical order and apply ``split_item_matches``.

    ``sets`` must come from ``with_companions``. Set ``with_crowds=False`` to exclude the ``frequent_item_pairs``.
    """
    if with_crowds:
        return split_item_matches(
            sets.co_holders(carry=carry).where(is_canonical_order())
        )
    single_item_pairs, remaining_matches = split_ordered_matches(
        sets.uncrowded(), carry
    )
    _, remaining_frequent_matches = split_item_matches(
        crowd_meetings(sets, carry).where(is_canonical_order())
    )
    return single_item_pairs, remaining_matches.unionByName(remaining_frequent_matches)


def split_item_matches(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split item matches into single-item pairs and matches that still need aggregating.

    ``matches`` is the ``co_holders`` output of sets prepared by ``with_companions``. Sets with no companion in
    common share only the item they were joined on. In sparse data this covers nearly all pairs, which get their
    ``shared_count`` without being shuffled or materialized.
    """
    single_item_pairs, remaining_matches = (
        matches.where(condition).drop(*_COMPANION_COLUMNS)
        for condition in (~_may_share_more(), _may_share_more())
    )
    return (
        single_item_pairs.withColumn("shared_count", lit(1).cast("bigint")),
        remaining_matches,
    )


def aggregate_item_matches(matches: DataFrame) -> DataFrame:
    """Aggregate both kinds of match (see ``split_item_matches``) into ``pairs`` and ``shared_count`` in one pass.

    Each pair that may share several items keeps its own row. The rest are aggregated by set sizes, with null
    entity columns.
    """
    masked_entities = {
        name: when(col("is_named"), col(name)) for name in ("entity_a", "entity_b")
    }
    masked_matches = matches.withColumn("is_named", _may_share_more()).withColumns(
        masked_entities
    )
    has_entity = col("entity_a").isNotNull()
    match_count = col("shared_count")
    return count_item_matches(
        masked_matches.drop("is_named", *_COMPANION_COLUMNS)
    ).withColumns(
        {
            "pairs": when(has_entity, 1).otherwise(match_count),
            "shared_count": when(has_entity, match_count).otherwise(1),
        }
    )


def self_pairs(sets: ItemSets) -> DataFrame:
    """Pair each set with itself, with its size as ``shared_count``."""
    side_cols = (
        col(name).alias(f"{name}_{side}")
        for side in "ab"
        for name in ("entity", "size")
    )
    return sets.entities().select(
        *sets.group, *side_cols, col("size").alias("shared_count")
    )


def pairs_with_min_overlap(
    sets: ItemSets, min_overlap: int, apart: Sequence[str] = TOKEN_COLUMNS
) -> DataFrame:
    """Return pairs sharing at least ``min_overlap`` items, in canonical order, with their counts and distance.

    A pair is only guaranteed to be returned if that many of its shared items differ in the ``apart`` columns.
    Both sets then contain at least ``min_overlap - 1`` items more frequent than the rarest of those. Popular
    items that fail this prefix filter are excluded from the self-join and only looked up for pairs that match
    on other items.
    """
    meets_min_overlap = col("shared_count") >= min_overlap
    if min_overlap < 2:
        return overlapping_pairs(sets)

    def find_candidates(prefix_sets: ItemSets) -> DataFrame:
        _, remaining_matches = split_item_matches(
            prefix_sets.co_holders().where(is_canonical_order())
        )
        return count_item_matches(remaining_matches)

    if not sets.has_popular_items:
        return (
            find_candidates(sets.with_companions(apart))
            .where(meets_min_overlap)
            .withColumns(distance_columns())
        )
    distinct_key = struct(*apart)
    frequency_rank = struct("holders", *TOKEN_COLUMNS)
    popular_by_key = sets.where(sets.is_popular()).postings.groupBy(
        *sets.owner, distinct_key.alias("part")
    )
    most_frequent = top_k(
        popular_by_key.agg(F.max(frequency_rank).alias("top")),
        sets.owner,
        [desc("top")],
        min_overlap,
    ).groupBy(*sets.owner)
    most_frequent = most_frequent.agg(
        collect_list(struct("part", "top")).alias("commonest")
    )
    num_more_frequent = size(
        F.filter(
            "commonest",
            lambda other: (other["part"] != distinct_key)
            & (other["top"] > frequency_rank),
        )
    )
    in_prefix = ~sets.is_popular() | (num_more_frequent >= min_overlap - 1)
    flagged_postings = lookup_join(
        sets.with_companions(apart).postings, most_frequent, sets.owner
    ).withColumn("joins", in_prefix)
    sets = sets.with_postings(materialize(flagged_postings.drop("commonest"), "marked"))
    prefix_sets = sets.where(col("joins"))
    suffix_sets = sets.where(~col("joins"))

    pair_cols = [*sets.pair, "size_a", "size_b"]
    always = lit(True)
    candidates = materialize(
        find_candidates(prefix_sets).select(*pair_cols, "shared_count"), "met"
    )
    suffix_matches = union_by_name(
        join_shared_items(candidates, suffix_sets, sets),
        swap_sides(
            join_shared_items(swap_sides(candidates, always), suffix_sets, prefix_sets),
            always,
        ),
    )
    counts = union_by_name(
        candidates, suffix_matches.withColumn("shared_count", lit(1))
    ).groupBy(*pair_cols)
    return (
        counts.agg(F.sum("shared_count").alias("shared_count"))
        .where(meets_min_overlap)
        .withColumns(distance_columns())
    )


def join_shared_items(pairs: DataFrame, left: ItemSets, right: ItemSets) -> DataFrame:
    """Return one row per pair and item that ``entity_a`` has in ``left`` and ``entity_b`` has in ``right``."""
    side_a = left.postings.select(
        *left.group, col("entity").alias("entity_a"), *TOKEN_COLUMNS
    )
    side_b = right.postings.select(col("entity").alias("entity_b"), *TOKEN_COLUMNS)
    return (
        pairs.join(side_a, ["entity_a", *left.group])
        .join(side_b, [*TOKEN_COLUMNS, "entity_b"])
        .select(*pairs.columns)
    )


def count_item_matches(matches: DataFrame) -> DataFrame:
    """Aggregate one row per pair and shared item into one row per pair, with ``shared_count``."""
    return matches.groupBy(*matches.columns).agg(count("*").alias("shared_count"))


def weighted_pairs(sets: ItemSets) -> DataFrame:
    """Compute ``min_sum`` and ``max_sum`` of the postings' positive ``weight`` for each overlapping pair."""
    totals = sets.postings.groupBy(*sets.owner).agg(F.sum("weight").alias("total"))
    weighted = sets.with_postings(
        lookup_join(sets.postings.where(col("holders") > 1), totals, sets.owner)
    )
    return (
        weighted.co_holders(carry=("weight", "total"))
        .where(is_canonical_order())
        .groupBy(*sets.pair, (col("total_a") + col("total_b")).alias("both_totals"))
        .agg(F.sum(least("weight_a", "weight_b")).alias("min_sum"))
        .select(
            *sets.pair,
            "min_sum",
            (col("both_totals") - col("min_sum")).alias("max_sum"),
        )
    )


def measure_pairs(pairs: DataFrame, sets: ItemSets) -> DataFrame:
    """Compute counts and distances for the given distinct pairs, dropping those with no overlap.

    Group columns missing from ``pairs`` are unconstrained, so a pair is measured in every matching group.
    Each item of ``entity_a`` is looked up, so side a should hold the smaller set.
    """
    group_keys = [name for name in sets.group if name in pairs.columns]
    side_a, side_b = (
        sets.postings.select(*sets.owner, *TOKEN_COLUMNS, "size").withColumnsRenamed(
            {"entity": f"entity_{side}", "size": f"size_{side}"}
        )
        for side in "ab"
    )
    matches = (
        pairs.select(*group_keys, "entity_a", "entity_b")
        .join(side_a, [*group_keys, "entity_a"])
        .join(side_b.drop(*sets.group), [*TOKEN_COLUMNS, "entity_b"])
        .select(*sets.pair, "size_a", "size_b")
    )
    return count_item_matches(matches).withColumns(distance_columns())


def add_mirrored_pairs(pairs: DataFrame) -> DataFrame:
    """Add a copy of each pair of distinct entities with the ``_a`` and ``_b`` columns swapped."""
    side_cols, original, mirrored = _get_side_columns(pairs)
    is_self_pair = col("entity_a") == col("entity_b")
    orderings = when(is_self_pair, array(original)).otherwise(array(original, mirrored))
    return pairs.select(*pairs.drop(*side_cols).columns, inline(orderings)).select(
        *pairs.columns
    )


def order_sides_by_size(pairs: DataFrame) -> DataFrame:
    """Put each pair's smaller set on side a, breaking ties by the lower entity."""
    is_tied = col("size_a") == col("size_b")
    return swap_sides(
        pairs, (col("size_a") > col("size_b")) | (is_tied & ~is_canonical_order())
    )


def swap_sides(pairs: DataFrame, condition: Column) -> DataFrame:
    """Swap the ``_a`` and ``_b`` columns of the pairs that meet ``condition``."""
    side_cols, original, mirrored = _get_side_columns(pairs)
    selected = when(condition, mirrored).otherwise(original)
    return pairs.withColumns({name: selected[name] for name in side_cols})


def _may_share_more() -> Column:
    return coalesce(arrays_overlap(*_COMPANION_COLUMNS), lit(True))


def _get_side_columns(pairs: DataFrame) -> tuple[list[str], Column, Column]:
    """Return the ``_a`` and ``_b`` column names, plus structs of their original and swapped values."""
    opposite_suffix = {"_a": "_b", "_b": "_a"}
    side_cols = [name for name in pairs.columns if name[-2:] in opposite_suffix]
    mirrored = [
        col(name[:-2] + opposite_suffix[name[-2:]]).alias(name) for name in side_cols
    ]
    return side_cols, struct(*side_cols), struct(*mirrored)
