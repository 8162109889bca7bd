"""Jaccard distances between pairs of members, stores or products: 1 - intersection size / union size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfkin.features.ratings import store_feature_ratings
from shelfkin.functions.jaccard import DistanceLimit
from shelfkin.operators.joins import lookup_join
from shelfkin.operators.sets.close_pairs import close_pairs
from shelfkin.operators.sets.item_sets import ItemSets
from shelfkin.operators.sets.minhash import DEFAULT_MINHASH, MinHash
from shelfkin.operators.sets.pairs import (
    frequent_item_pairs,
    add_mirrored_pairs,
    overlapping_pairs,
    pairs_with_min_overlap,
    weighted_pairs,
)
from shelfkin.operators.sets.profiles import fingerprint
from shelfkin.similarity.sets import (
    EDGE_COLUMNS_WITH_COUNTS,
    EDGE_COLUMNS,
    PAIR_COLUMNS,
    read_valid_purchases,
    read_feature_postings,
    read_feature_sets,
    read_product_sets,
    build_sets_by_slice,
)
from shelfkin.slices import SLICE_COLUMNS
from shelfkin.sources.scratch import materialize
from shelfkin.sources.tables import TableLocations, read_table


def edges(
    sets: ItemSets, minhash: MinHash | None, max_distance: float | None = None
) -> DataFrame:
    """Return the edges from ``build_unordered_edges`` in both directions."""
    return add_mirrored_pairs(build_unordered_edges(sets, minhash, max_distance))


def build_unordered_edges(
    sets: ItemSets, minhash: MinHash | None, max_distance: float | None = None
) -> DataFrame:
    """Return overlapping pairs and self-pairs, smaller entity first, limited to ``minhash`` candidates if given.

    With ``max_distance``, return all pairs strictly below it. The threshold prunes the sets before pairing
    with no false negatives, so MinHash is skipped.
    """
    if max_distance is None:
        pairs = (
            minhash.pairs(sets) if minhash else overlapping_pairs(sets, with_self=True)
        )
        return pairs.select(*sets.group, *EDGE_COLUMNS_WITH_COUNTS)
    limit = DistanceLimit.below(max_distance)
    self_pairs = sets.entities().select(
        *sets.group, "entity", "entity", "size", "size", lit(0.0)
    )
    return (
        close_pairs(sets, limit)
        .select(*sets.group, *EDGE_COLUMNS_WITH_COUNTS)
        .union(self_pairs)
        .where(limit.admits_pair())
    )


def build_edge_parts(
    sets: ItemSets, minhash: MinHash | None, max_distance: float | None
) -> tuple[DataFrame, ...]:
    """Like ``build_unordered_edges``, but return any ``frequent_item_pairs`` separately and in both directions."""
    if max_distance is not None or not sets.has_crowds:
        return (build_unordered_edges(sets, minhash, max_distance),)
    if minhash:
        return minhash.pairs_and_crowds(sets)
    return overlapping_pairs(
        sets, with_self=True, with_crowds=False
    ), frequent_item_pairs(sets.with_companions())


def jaccard_exact_pairs(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Return all ordered member pairs in each slice that share a feature, including self-pairs."""
    return edges(read_feature_sets(spark, tables), minhash=None)


def jaccard_lsh_pairs(
    spark: SparkSession, tables: TableLocations, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return the ordered member pairs that MinHash LSH finds in each slice, with their exact distance."""
    return edges(read_feature_sets(spark, tables), minhash).select(
        *SLICE_COLUMNS, *EDGE_COLUMNS
    )


def jaccard_close_pairs(
    spark: SparkSession, tables: TableLocations, below: float = 0.6
) -> DataFrame:
    """Return all member pairs in each slice whose distance is strictly less than ``below``."""
    return close_pairs(
        read_feature_sets(spark, tables), DistanceLimit.below(below)
    ).select(*SLICE_COLUMNS, *EDGE_COLUMNS_WITH_COUNTS)


def jaccard_without_common_features(
    spark: SparkSession, tables: TableLocations, max_members: int = 20
) -> DataFrame:
    """Compute member pair distances, ignoring features shared by more than ``max_members`` members."""
    sets = build_sets_by_slice(
        read_table(spark, tables, "feature_extracts"), max_holders=max_members
    )
    return overlapping_pairs(sets).select(
        *SLICE_COLUMNS, *PAIR_COLUMNS, "shared_count", "jaccard_distance"
    )


def weighted_jaccard_pairs(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Compute member pair distances weighted by unit quantity: 1 - sum(min quantity) / sum(max quantity)."""
    sets = build_sets_by_slice(
        read_table(spark, tables, "feature_extracts"), weight=F.sum("unitqty")
    )
    return weighted_pairs(sets).withColumn(
        "weighted_distance", 1 - col("min_sum") / col("max_sum")
    )


def approx_close_pairs(
    spark: SparkSession, tables: TableLocations, at_most: float = 0.5
) -> DataFrame:
    """Find member pairs with very similar full-year purchases, without comparing every overlapping pair."""
    return close_pairs(
        read_product_sets(spark, tables), DistanceLimit.at_most(at_most)
    ).select(*EDGE_COLUMNS)


def store_jaccard_pairs(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Return all ordered pairs of stores whose member purchases share a feature, per feature level."""
    sets = ItemSets.of(
        store_feature_ratings(spark, tables),
        ["feature_level"],
        "entity_id",
        "product_id",
    )
    return edges(sets, minhash=None)


def product_jaccard_pairs(
    spark: SparkSession, tables: TableLocations, min_shared: int = 2
) -> DataFrame:
    """Compare the buyer sets of product pairs that have at least ``min_shared`` buyers in common."""
    buyer_sets = ItemSets.of(
        read_valid_purchases(spark, tables), [], "prodirlnbr", "member_id"
    )
    return (
        pairs_with_min_overlap(buyer_sets, min_shared)
        .select(*PAIR_COLUMNS, "shared_count", "size_a", "size_b", "jaccard_distance")
        .toDF(
            "product_a",
            "product_b",
            "shared_members",
            "members_a",
            "members_b",
            "jaccard_distance",
        )
    )


def identical_member_groups(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Find groups of members with identical feature sets in each slice, keyed by the smallest member ID."""
    postings_by_member = read_feature_postings(spark, tables).groupBy(
        *SLICE_COLUMNS, col("entity").alias("member_id")
    )
    members = materialize(
        postings_by_member.agg(
            fingerprint().alias("set"), count("*").alias("feature_count")
        ),
        "members",
    )
    groups = (
        members.groupBy("set")
        .agg(F.min("member_id").alias("group_id"), count("*").alias("group_size"))
        .where(col("group_size") > 1)
    )
    grouped_members = lookup_join(members, groups, ["set"], "inner")
    return grouped_members.select(
        *SLICE_COLUMNS, "member_id", "group_id", "group_size", "feature_count"
    )
