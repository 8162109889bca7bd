"""Reports for sizing a distance job and tuning its threshold and number of hash tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from shelfkin.features.tables import FEATURE_COLUMN
from shelfkin.functions.jaccard import distance_band, distance_columns, similarity
from shelfkin.operators.joins import lookup_join, union_by_name
from shelfkin.operators.ranking import top_k
from shelfkin.operators.sets.item_sets import ItemSets
from shelfkin.operators.sets.minhash import DEFAULT_MINHASH, MinHash
from shelfkin.operators.sets.overlaps import Overlaps
from shelfkin.operators.sets.pairs import (
    count_item_matches,
    is_canonical_order,
    measure_pairs,
    order_sides_by_size,
    split_item_matches,
)
from shelfkin.operators.sets.profiles import Profiles
from shelfkin.similarity.sets import read_feature_sets, filter_set_features
from shelfkin.slices import SLICE_COLUMNS
from shelfkin.sources.scratch import materialize, materialize_with_metrics
from shelfkin.sources.tables import TableLocations, read_table


def feature_popularity(
    spark: SparkSession, tables: TableLocations, k: int = 20
) -> DataFrame:
    """Return each slice's top ``k`` features by member count, with their share of the slice's member pairings."""
    features = (
        filter_set_features(read_table(spark, tables, "feature_extracts"))
        .groupBy(*SLICE_COLUMNS, FEATURE_COLUMN)
        .agg(count_distinct("member_id").alias("member_count"))
        .withColumn("pairings", col("member_count") * col("member_count"))
    )
    totals = features.groupBy(*SLICE_COLUMNS).agg(
        F.sum(col("pairings").cast("double")).alias("all_pairings")
    )
    share = (col("pairings") / col("all_pairings")).alias("pairing_share")
    top_features = top_k(
        features, SLICE_COLUMNS, [desc("member_count"), FEATURE_COLUMN], k
    )
    return top_features.join(totals, list(SLICE_COLUMNS)).select(
        *SLICE_COLUMNS, FEATURE_COLUMN, "rank_no", "member_count", "pairings", share
    )


def distance_histogram(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Return the exact count of overlapping member ``pairs`` by slice and distance."""
    counts = Overlaps(read_feature_sets(spark, tables)).histogram()
    return counts.groupBy(
        *SLICE_COLUMNS, (1 - similarity()).alias("jaccard_distance")
    ).agg(F.sum("pairs").alias("pairs"))


def estimate_distance_histogram(sets: ItemSets, pairs_wanted: int) -> DataFrame:
    """Return an unbiased estimate of ``pairs`` by group and distance, sampling ``pairs_wanted`` or more pairs.

    Each item's entities are hashed into buckets and paired only within a bucket, which avoids quadratic
    cost in the number of entities. A group with few pairs uses a single bucket, so its counts are exact.
    """
    group_columns = list(sets.group)
    # Lower bound on the pair count: a pair matches once per shared item, so its matches can't exceed either set's size.
    min_pair_count = F.sum(
        ((col("holders") - 1) / col("size") / 2).cast("decimal(28, 6)")
    )
    bucket_counts = greatest(
        floor(min_pair_count / pairs_wanted).cast("bigint"), lit(1)
    ).alias("lots")
    bucket_counts, metrics = materialize_with_metrics(
        sets.postings.groupBy(*group_columns).agg(bucket_counts),
        "lots",
        lots=F.max("lots"),
    )
    bucket = pmod(xxhash64("entity", "token"), col("lots"))
    bucketed_postings = lookup_join(
        sets.with_companions().postings, bucket_counts, group_columns
    ).withColumn("token", xxhash64("token", bucket))
    single_matches, remaining_matches = split_item_matches(
        sets.with_postings(bucketed_postings).co_holders().where(is_canonical_order())
    )
    pairs = count_item_matches(remaining_matches).withColumn("met", col("shared_count"))
    if (metrics["lots"] or 1) > 1:
        sample = materialize(
            order_sides_by_size(pairs).select(*sets.pair, "met"), "sample"
        )
        pairs = measure_pairs(sample, sets.where(col("holders") > 1)).join(
            sample, list(sets.pair)
        )
    pairs = union_by_name(
        single_matches.withColumn("met", col("shared_count")), pairs
    ).withColumns(distance_columns())
    pair_weight = (col("met") / col("shared_count")).cast("decimal(18, 12)")
    sampled_counts = pairs.groupBy(*group_columns, "jaccard_distance").agg(
        F.sum(pair_weight).alias("sampled")
    )
    return lookup_join(sampled_counts, bucket_counts, group_columns).select(
        *group_columns, "jaccard_distance", expr("sampled * lots").alias("pairs")
    )


def approx_distance_quantiles(
    spark: SparkSession,
    tables: TableLocations,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95),
    pairs_wanted: int = 400_000,
) -> DataFrame:
    """Estimate the given distance percentiles over each slice's overlapping pairs.

    Uses ``estimate_distance_histogram``. At the default sample size, half a percentage point is six standard errors.
    """
    slice_window = Window.partitionBy(*SLICE_COLUMNS)
    cumulative_window = slice_window.orderBy("jaccard_distance").rowsBetween(
        Window.unboundedPreceding, 0
    )
    scaled_target_rank = col("pct") * col("all_pairs")
    cumulative_pairs = col("reached")
    return (
        estimate_distance_histogram(read_feature_sets(spark, tables), pairs_wanted)
        .withColumns(
            {
                "reached": F.sum("pairs").over(cumulative_window),
                "all_pairs": F.sum("pairs").over(slice_window),
            }
        )
        .withColumn("pct", explode(lit(list(percents))))
        .where(
            (100 * (cumulative_pairs - col("pairs")) < scaled_target_rank)
            & (scaled_target_rank <= 100 * cumulative_pairs)
        )
        .select(*SLICE_COLUMNS, "pct", "jaccard_distance")
    )


def lsh_recall_report(
    spark: SparkSession, tables: TableLocations, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Compare exact pair counts with expected and actual MinHash counts, by feature level and 0.1-wide distance band.

    Identical sets have the same hashes, so each distinct set is paired once and weighted by its member count.
    """
    profiles = Profiles.of(read_feature_sets(spark, tables))
    member_counts = profiles.members.groupBy(col("profile").alias("entity")).agg(
        count("*").alias("members")
    )
    distinct_sets = profiles.sets.with_postings(
        lookup_join(profiles.sets.postings, member_counts, ["entity"])
    )
    is_same_profile = col("entity_a") == col("entity_b")
    member_pairs = when(
        is_same_profile, expr("members_a * (members_a - 1) div 2")
    ).otherwise(col("members_a") * col("members_b"))
    single_matches, remaining_matches = split_item_matches(
        minhash.with_wins(distinct_sets)
        .with_companions()
        .co_holders(carry=["members", *minhash.win_columns])
        .where((col("entity_a") <= col("entity_b")) & (member_pairs > 0))
        .withColumns({"pairs": member_pairs, "is_found": minhash.collides()})
    )
    remaining_matches = remaining_matches.groupBy(
        "feature_level", "entity_a", "entity_b", "size_a", "size_b", "pairs"
    )
    match_counts = remaining_matches.agg(
        count("*").alias("shared_count"), bool_or("is_found").alias("is_found")
    )
    pairs = union_by_name(single_matches, match_counts).withColumns(distance_columns())
    return pairs.groupBy("feature_level", distance_band()).agg(
        F.sum("pairs").alias("exact_pairs"),
        F.sum(col("pairs") * (1 - F.pow("jaccard_distance", minhash.tables))).alias(
            "expected_pairs"
        ),
        F.sum(col("pairs") * col("is_found").cast("int")).alias("found_pairs"),
    )


def lsh_recall_estimate(
    spark: SparkSession, tables: TableLocations, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return exact pair counts and expected MinHash recall, by feature level and 0.1-wide distance band.

    Unlike ``lsh_recall_report``, this skips hashing and counts pairs that share only frequent items without
    enumerating them. ``found_pairs`` is derived from the probability of missing a pair at distance d: d ** tables.
    """
    collision_probability = 1 - F.pow(1 - similarity(), minhash.tables)
    expected_pairs = least(
        F.round(F.sum(col("pairs") * collision_probability)).cast("bigint"),
        F.sum("pairs"),
    )
    return (
        Overlaps(read_feature_sets(spark, tables))
        .histogram()
        .groupBy("feature_level", distance_band())
        .agg(F.sum("pairs").alias("pair_count"), expected_pairs.alias("found_pairs"))
        .withColumn("recall", col("found_pairs") / col("pair_count"))
    )
