"""Compare member pairs across levels, business units and seasons."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, count_if, lit, nullif

from shelfkin.operators.joins import lookup_join
from shelfkin.operators.sets.pairs import (
    is_canonical_order,
    measure_pairs,
    pairs_with_min_overlap,
    order_sides_by_size,
    swap_sides,
)
from shelfkin.similarity.sets import (
    PAIR_COLUMNS,
    read_feature_sets,
    build_sets_by_slice,
)
from shelfkin.sources.scratch import materialize
from shelfkin.sources.tables import TableLocations, read_table

# Ordered from the level that ignores the assortment to the one with the broadest assortment scope.
_COMPARED_LEVELS = ("na", "class", "line", "prod")


def level_distance_comparison(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Compute the Jaccard distance at each level for pairs that share a feature at any level.

    The distance is 1 at levels with no shared features, and null where either member has no features.
    """
    extracts = read_table(spark, tables, "feature_extracts")
    sets = build_sets_by_slice(
        extracts.where(col("feature_level").isin(*_COMPARED_LEVELS))
    )
    member_key = ("soar_no", "season1", "entity")
    counts_by_level = {
        level: count_if(col("feature_level") == level) for level in _COMPARED_LEVELS
    }

    # Join the four set sizes onto the postings, so the much larger set of pairs is shuffled only once.
    sizes = sets.postings.groupBy(*member_key).agg(
        *(
            nullif(count, lit(0)).alias(level)
            for level, count in counts_by_level.items()
        )
    )
    sets_with_sizes = sets.with_postings(
        lookup_join(sets.postings.where(col("holders") > 1), sizes, member_key)
    )
    distances = [
        (
            1
            - shared_count
            / (F.max(col(f"{level}_a") + col(f"{level}_b")) - shared_count)
        ).alias(f"distance_{level}")
        for level, shared_count in counts_by_level.items()
    ]
    cooccurrences = sets_with_sizes.co_holders(carry=_COMPARED_LEVELS).where(
        is_canonical_order()
    )
    return cooccurrences.groupBy("soar_no", "season1", *PAIR_COLUMNS).agg(*distances)


def recurring_pairs(
    spark: SparkSession, tables: TableLocations, min_slices: int = 2
) -> DataFrame:
    """Find member pairs that share a feature in at least ``min_slices`` slices of a level.

    Such a pair must share at least ``min_slices`` features across the whole level. This filter is highly
    selective, so it runs first, and best sellers from a single slice generate no candidate pairs.
    """
    sets = read_feature_sets(spark, tables)
    member_key = ("feature_level", "entity")
    postings = sets.postings.where(col("holders") > 1).drop("size")
    level_postings = lookup_join(
        postings,
        postings.groupBy(*member_key).agg(F.count("*").alias("size")),
        member_key,
    )
    sets_by_level = replace(
        sets, postings=materialize(level_postings, "pooled"), group=("feature_level",)
    )
    candidates = order_sides_by_size(
        pairs_with_min_overlap(sets_by_level, min_slices, apart=["soar_no", "season1"])
    )
    return (
        swap_sides(measure_pairs(candidates, sets), ~is_canonical_order())
        .groupBy("feature_level", *PAIR_COLUMNS)
        .agg(
            F.count("*").alias("slice_count"),
            count_distinct("soar_no").alias("unit_count"),
            F.min("jaccard_distance").alias("min_distance"),
            avg("jaccard_distance").alias("mean_distance"),
        )
        .where(col("slice_count") >= min_slices)
    )
