"""Nearest-neighbour search for members, and the lookalike audiences and recommendations built on it."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from shelfkin.functions.jaccard import DistanceLimit
from shelfkin.operators.joins import lookup_join
from shelfkin.operators.ranking import with_dense_rank, top_k
from shelfkin.operators.sets.item_sets import ItemSets
from shelfkin.operators.sets.nearest import find_nearest_neighbours
from shelfkin.operators.sets.overlaps import Overlaps
from shelfkin.similarity.sets import (
    read_valid_purchases,
    read_feature_sets,
    read_product_sets,
)
from shelfkin.sources.scratch import materialize, materialize_with_metrics
from shelfkin.sources.tables import TableLocations


def neighbours(sets: ItemSets, k: int, limit: DistanceLimit | None = None) -> DataFrame:
    """Return each member's ``k`` nearest neighbours among those who share an item, breaking ties by lowest ID."""
    nearest = find_nearest_neighbours(Overlaps(sets), k, limit).withColumnsRenamed(
        {"entity_a": "member_id", "entity_b": "neighbour_id"}
    )
    return nearest.select(
        *sets.group, "member_id", "neighbour_id", "rank_no", "jaccard_distance"
    )


def member_top_neighbours(
    spark: SparkSession, tables: TableLocations, k: int = 10
) -> DataFrame:
    """Return each member's ``k`` nearest neighbours in every slice."""
    return neighbours(read_feature_sets(spark, tables), k)


def approx_top_neighbours(
    spark: SparkSession, tables: TableLocations, k: int = 5, at_most: float = 0.8
) -> DataFrame:
    """Return each member's ``k`` nearest neighbours over the whole year, within a distance threshold.

    Approximate results would be acceptable, but the threshold prunes enough candidates to allow an exact search.
    """
    return neighbours(
        read_product_sets(spark, tables), k, DistanceLimit.at_most(at_most)
    )


def neighbour_recommendations(
    spark: SparkSession,
    tables: TableLocations,
    voters: int = 10,
    at_most: float = 0.9,
    products: int = 5,
) -> DataFrame:
    """Recommend the top ``products`` a member hasn't bought, ranked by how many nearest neighbours bought them."""
    sets = ItemSets.of(
        read_valid_purchases(spark, tables),
        [],
        "member_id",
        "prodirlnbr",
        prodirlnbr=F.min("prodirlnbr"),
    )
    purchases = sets.postings.select(col("entity").alias("member_id"), "prodirlnbr")
    votes = (
        neighbours(sets, voters, DistanceLimit.at_most(at_most))
        .join(purchases.withColumnRenamed("member_id", "neighbour_id"), "neighbour_id")
        .groupBy("member_id", "prodirlnbr")
        .agg(count("*").alias("votes"))
        .join(purchases, ["member_id", "prodirlnbr"], "left_anti")
    )
    recommendations = top_k(
        votes, ["member_id"], [desc("votes"), "prodirlnbr"], products
    )
    return recommendations.select("member_id", "prodirlnbr", "rank_no", "votes")


def lookalike_audience(
    spark: SparkSession, tables: TableLocations, seed_share: float = 0.01
) -> DataFrame:
    """Match each non-seed member to the nearest seed, where seeds are the top buyers by units.

    ``seed_count`` is the number of seeds that share at least one product with the member.
    """
    sets = ItemSets.of(
        read_valid_purchases(spark, tables),
        [],
        "member_id",
        "prodirlnbr",
        units=F.sum("unitqty"),
    )
    volumes = sets.postings.groupBy("entity").agg(F.sum("units").alias("volume"))
    volumes, metrics = materialize_with_metrics(volumes, "volumes", members=count("*"))
    num_seeds = math.ceil(Fraction(seed_share).limit_denominator() * metrics["members"])
    seeds = with_dense_rank(volumes, [], [desc("volume"), "entity"], "place").where(
        col("place") <= num_seeds
    )

    postings_with_rank = lookup_join(
        sets.postings.where(col("holders") > 1),
        seeds.select("entity", "place"),
        ["entity"],
    )
    sets = sets.with_postings(materialize(postings_with_rank, "audience"))
    overlaps = Overlaps(
        sets.where(col("place").isNull()), sets.where(col("place").isNotNull())
    )
    return (
        find_nearest_neighbours(overlaps, 1)
        .join(overlaps.partner_counts(), "entity_a")
        .select("entity_a", "entity_b", "jaccard_distance", "partners")
        .toDF("member_id", "seed_id", "jaccard_distance", "seed_count")
    )
