"""Backtest whether member similarity in one period carries over to the next, to choose a level and distance threshold.

Best sellers generate too many pairs to evaluate individually. Pairs that share no later product all have a later
distance of 1, so they are only counted. Only pairs that overlap in both periods are enumerated and scored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from shelfkin.features.tables import FEATURE_COLUMN, filter_features, sum_features
from shelfkin.functions.jaccard import distance_band, similarity
from shelfkin.operators.joins import lookup_join, union_by_name, tiled_join
from shelfkin.operators.sets.item_sets import (
    TOKEN_COLUMNS,
    ItemSets,
    short_tag,
    hash_item_tokens,
)
from shelfkin.operators.sets.overlaps import Overlaps
from shelfkin.operators.sets.pairs import (
    is_canonical_order,
    measure_pairs,
    split_item_matches,
    swap_sides,
)
from shelfkin.similarity.sets import PAIR_COLUMNS, read_valid_purchases
from shelfkin.slices import ALL_SLICES, SLICE_COLUMNS, Slices
from shelfkin.sources.scratch import materialize
from shelfkin.sources.tables import TableLocations, read_table


def backtest(earlier_sets: ItemSets, later_sets: ItemSets) -> DataFrame:
    """Summarize the later similarity of pairs that overlap in ``earlier_sets``, per level and 0.1-wide distance band.

    ``earlier_sets`` is grouped by slice, and a pair counts once per slice; ``later_sets`` is ungrouped. Of the
    ``pair_count`` pairs, ``active_pairs`` have a later set for both members and ``alike_pairs`` have overlapping
    later sets. ``later_distance`` is the mean over the active pairs, or null if there are none.
    """
    later_sizes = later_sets.entities().withColumnRenamed("size", "later_size")
    active_sets = earlier_sets.with_postings(
        materialize(
            lookup_join(earlier_sets.postings, later_sizes, ["entity"], "inner"),
            "active",
        )
    )
    scored_pairs = measure_pairs(
        _generate_candidate_pairs(active_sets, later_sets), later_sets
    ).select(*PAIR_COLUMNS, similarity().alias("later_similarity"))
    scored_pairs = materialize(scored_pairs, "alike")

    counts = union_by_name(
        Overlaps(earlier_sets).histogram(),
        Overlaps(active_sets).histogram().withColumnRenamed("pairs", "active"),
        measure_pairs(scored_pairs, active_sets).join(scored_pairs, list(PAIR_COLUMNS)),
    )
    return counts.groupBy("feature_level", distance_band()).agg(
        F.sum("pairs").alias("pair_count"),
        coalesce(F.sum("active"), lit(0)).alias("active_pairs"),
        count("later_similarity").alias("alike_pairs"),
        (1 - coalesce(F.sum("later_similarity"), lit(0.0)) / F.sum("active")).alias(
            "later_distance"
        ),
    )


def similarity_backtest(
    spark: SparkSession,
    tables: TableLocations,
    last_week: int = 201626,
    slices: Slices = ALL_SLICES,
) -> DataFrame:
    """Run ``backtest`` on features from archived purchases through ``last_week`` against products bought after it."""
    purchases = read_table(spark, tables, "member_purchases").where(
        col("wknbr") <= last_week
    )
    features = filter_features(
        sum_features(purchases, read_table(spark, tables, "business_units"), slices)
    )
    earlier_sets = ItemSets.of(
        features.dropna(subset=["member_id", FEATURE_COLUMN]),
        SLICE_COLUMNS,
        "member_id",
        FEATURE_COLUMN,
    )
    later_purchases = read_valid_purchases(spark, tables).where(
        col("wknbr") > last_week
    )
    return backtest(
        earlier_sets, ItemSets.of(later_purchases, [], "member_id", "prodirlnbr")
    )


def _generate_candidate_pairs(active_sets: ItemSets, later_sets: ItemSets) -> DataFrame:
    """Return a deduplicated superset of the pairs that overlap in both periods, with the smaller later set first.

    For popular features, members are joined on a composite key of feature and later product. For rare features,
    postings carry the tags of each member's later products, and a pair is kept only if some tags match.
    """
    tags = sort_array(collect_list(when(col("holders") > 1, short_tag())))
    later_tags = (
        later_sets.where(later_sets.is_compact())
        .postings.groupBy("entity")
        .agg(tags.alias("companions"))
    )
    rare_sets = active_sets.rare().where(col("holders") > 1)
    rare_sets = rare_sets.with_postings(
        lookup_join(rare_sets.postings, later_tags, ["entity"])
    )
    _, candidates = split_item_matches(
        rare_sets.co_holders(carry=["later_size"]).where(is_canonical_order())
    )
    if active_sets.has_popular_items:
        shared_products = later_sets.where(col("holders") > 1).postings.select(
            "entity", struct(*TOKEN_COLUMNS).alias("product")
        )
        composite_postings = tiled_join(
            active_sets.where(active_sets.is_popular()).postings,
            shared_products,
            ["entity"],
            max(active_sets.largest_set, later_sets.largest_set),
            active_sets.tuning.tile_rows,
        )
        composite_postings = composite_postings.select(
            *active_sets.owner,
            "size",
            "later_size",
            *hash_item_tokens(*TOKEN_COLUMNS, "product")
        )
        popular_sets = active_sets.with_postings(
            materialize(composite_postings, "combined")
        )
        candidates = union_by_name(
            candidates,
            popular_sets.co_holders(carry=["later_size"]).where(is_canonical_order()),
        )
    return (
        swap_sides(candidates, col("later_size_a") > col("later_size_b"))
        .select(*PAIR_COLUMNS)
        .distinct()
    )
