"""Each set's nearest neighbours, exactly, without pairing up all the holders of best sellers.

Pairs that share a rare item and something else are few and can be listed. Of the sets that hold one rare item, or
some combination of popular items, only the smallest can be anybody's neighbour on its account. A first list
gives each set a floor, its last place: any other candidate is visited only if it could reach that similarity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, least, lit

from shelfkin.functions.jaccard import DistanceLimit, distance_columns, similarity
from shelfkin.operators.joins import lookup_join, union_by_name
from shelfkin.operators.ranking import with_running_total, top_k
from shelfkin.operators.sets.item_sets import TOKEN_COLUMNS
from shelfkin.operators.sets.overlaps import Overlaps
from shelfkin.operators.sets.pairs import (
    add_mirrored_pairs,
    measure_pairs,
    order_sides_by_size,
    split_item_matches,
)
from shelfkin.operators.sets.profiles import Profiles
from shelfkin.sources.scratch import materialize

_SIZE_ASCENDING_ORDER = ["size_b", "entity_b"]


def find_nearest_neighbours(
    overlaps: Overlaps, k: int, limit: DistanceLimit | None = None
) -> DataFrame:
    """Each ``entity_a``'s ``k`` nearest overlapping entities within ``limit`` by ``rank_no``, ties to the least."""
    sets = overlaps.left
    asker = ["entity_a", *sets.group]
    sized_pair = [*sets.pair, "size_a", "size_b"]

    def best(pairs: DataFrame, limit: DistanceLimit | None) -> DataFrame:
        pairs = pairs.withColumns(distance_columns())
        return top_k(
            pairs.where(limit.admits_pair()) if limit else pairs,
            asker,
            [similarity().desc(), "entity_b"],
            k,
        )

    def highest(*lists: DataFrame) -> DataFrame:
        """No list overstates what a pair shares, and for each true neighbour one of them has the whole count."""
        return (
            union_by_name(*lists)
            .groupBy(*sized_pair)
            .agg(F.max("shared_count").alias("shared_count"))
        )

    def by_popular_items(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs.select(*sized_pair), "candidates")
        counted = measure_pairs(
            order_sides_by_size(pairs).distinct(),
            overlaps.both_sides.where(sets.is_popular()),
        )
        return add_mirrored_pairs(counted).join(pairs, list(sets.pair), "left_semi")

    listed = overlaps.from_each_side(overlaps.counted_pairs.drop("shared_popular"))
    # One more than k, since the asker may be among them.
    single = _rare_item_candidates(overlaps, k + 1)
    if not overlaps.profiles:
        return best(union_by_name(listed, single), limit)

    left, right = overlaps.profiles
    smallest = materialize(
        top_k(right.side("b"), ["profile_b"], _SIZE_ASCENDING_ORDER, k + 1).drop(
            "rank_no"
        ),
        "smallest",
    )
    offers = materialize(
        _popular_item_candidates(left, right, smallest, k + 1).drop(
            "profile_a", "rank_no"
        ),
        "offers",
    )
    likely = best(
        highest(offers.where(col("width_a") > sets.tuning.wide_profile)), limit=None
    )
    first = materialize(
        best(highest(listed, offers, by_popular_items(likely)), limit), "first"
    )

    last_places = first.where(col("rank_no") == k).select(
        *asker, similarity().alias("floor")
    )
    least_floor = float(1 - limit.distance) if limit else 0.0
    askers = (
        left.side("a")
        .join(last_places, asker, "left")
        .fillna(max(least_floor, 0.0), "floor")
    )
    askers = materialize(askers.select(*asker, "width_a", "floor"), "floors")
    wide = by_popular_items(_wide_candidates(overlaps, askers, smallest))
    return best(union_by_name(highest(first, wide), single), limit)


def _rare_item_candidates(overlaps: Overlaps, count: int) -> DataFrame:
    """Those of the smallest holders of each rare item that share nothing else with ``entity_a``."""
    item = [*TOKEN_COLUMNS, *overlaps.left.group]
    own = ("entity", "size", "companions")
    askers, holders = (
        sets.postings.select(
            *item, *(col(name).alias(f"{name}_{side}") for name in own)
        ).repartition(*item)
        for sets, side in zip(overlaps.rare, "ab", strict=True)
    )
    meetings = askers.join(
        top_k(holders, item, _SIZE_ASCENDING_ORDER, count).hint("merge"), item
    )
    # A plain comparison would push a null check into one side only, and the two could no longer share a shuffle.
    single, _ = split_item_matches(
        meetings.where(~col("entity_a").eqNullSafe(col("entity_b")))
    )
    return single.drop(*TOKEN_COLUMNS, "rank_no")


def _popular_item_candidates(
    left: Profiles, right: Profiles, smallest: DataFrame, count: int
) -> DataFrame:
    """For each number of popular items, the smallest sets that share at least that many with ``entity_a``.

    The work is linear in the profiles. It is complete between narrow ones, and a good start for wide ones.
    """
    holders = (
        right.subsets("b")
        .join(smallest, "profile_b")
        .select(*TOKEN_COLUMNS, *_SIZE_ASCENDING_ORDER)
    )
    reached = lookup_join(
        left.subsets("a"),
        top_k(holders, TOKEN_COLUMNS, _SIZE_ASCENDING_ORDER, count),
        TOKEN_COLUMNS,
        "inner",
    )
    reached = reached.select(
        "profile_a", "shared_count", *_SIZE_ASCENDING_ORDER
    ).distinct()
    offers = top_k(reached, ["profile_a", "shared_count"], _SIZE_ASCENDING_ORDER, count)
    return lookup_join(left.side("a"), offers, ["profile_a"], "inner").where(
        col("entity_a") != col("entity_b")
    )


def _wide_candidates(
    overlaps: Overlaps, askers: DataFrame, smallest: DataFrame
) -> DataFrame:
    """The pairs with a wide profile whose popular items alone could reach the asker's floor.

    An asker joins on its rarest popular items only, and leaves out as many as can't reach the floor by themselves.
    """
    left, right = (
        side.where(side.is_popular()) for side in (overlaps.left, overlaps.right)
    )
    asking = lookup_join(
        left.postings, askers.toDF(*left.owner, "width", "floor"), left.owner, "inner"
    )
    asking = materialize(
        asking.where(col("width") / col("size") >= col("floor")), "asking"
    )
    placed = with_running_total(
        asking,
        left.owner,
        [desc(name) for name in ("holders", *TOKEN_COLUMNS)],
        lit(1),
        "commoner",
    )
    prefixes = left.with_postings(
        placed.where((col("commoner") + 1) / col("size") >= col("floor"))
    )
    widths = smallest.select("entity_b", *right.group, "width_b").toDF(
        *right.owner, "width"
    )
    asked = right.with_postings(
        materialize(lookup_join(right.postings, widths, right.owner, "inner"), "asked")
    )

    is_wide = col("width") > left.tuning.wide_profile
    carry = ["width", "floor", "commoner"]
    meetings = union_by_name(
        prefixes.where(is_wide).co_holders(asked, carry),
        prefixes.where(~is_wide).co_holders(asked.where(is_wide), carry),
    )
    left_out = least(F.min("commoner_a"), ceil(col("floor_a") * col("size_a")))
    return (
        meetings.where(col("entity_a") != col("entity_b"))
        .where(_meets_min_similarity(least("width_a", "width_b"), col("floor_a")))
        .groupBy(*meetings.drop("commoner_a").columns)
        .agg(least(F.count("*") + left_out, col("width_b")).alias("most_shared"))
        .where(_meets_min_similarity(col("most_shared"), col("floor_a")))
    )


def _meets_min_similarity(shared: Column, floor: Column) -> Column:
    return shared / (col("size_a") + col("size_b") - shared) >= floor
