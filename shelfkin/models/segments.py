"""Member segmentation by k-means clustering of purchase shares per division."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    min_by,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from shelfkin.concurrency import side_by_side
from shelfkin.operators.joins import lookup_join
from shelfkin.operators.ranking import with_dense_rank
from shelfkin.sales.members import member_id
from shelfkin.sales.till import is_sale
from shelfkin.sources.literal import create_literal_df
from shelfkin.sources.scratch import materialize, new_scratch_path, write_table
from shelfkin.sources.tables import TableLocations, read_table

_KMEANS_RESTARTS = 4


def build_division_profiles(
    sales: DataFrame, divisions: DataFrame, num_divisions: int
) -> DataFrame:
    """Return each member's ``top_division`` and ``profile``, an array of unit shares indexed by division ``place``."""
    units = sales.groupBy(member_id(), "dvsnnbr").agg(F.sum("unitqty").alias("units"))
    members = (
        lookup_join(units, divisions, ["dvsnnbr"])
        .groupBy("member_id")
        .agg(
            min_by("dvsnnbr", struct(-col("units"), "dvsnnbr")).alias("top_division"),
            map_from_entries(collect_list(struct("place", "units"))).alias("units"),
            F.sum("units").alias("all_units"),
        )
    )
    shares = transform(
        sequence(lit(1), lit(num_divisions).cast("bigint")),
        lambda position: coalesce(try_element_at("units", position), lit(0))
        / col("all_units"),
    )
    return members.select("member_id", "top_division", shares.alias("profile"))


def fit_best_kmeans(profiles: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means on ``features`` with several seeds and return the model with the lowest training cost.

    A single run can converge to a poor local optimum.
    """
    estimators = [
        KMeans(
            predictionCol="segment",
            k=segments,
            seed=seed + restart,
            maxIter=50,
            tol=0.002,
        )
        for restart in range(_KMEANS_RESTARTS)
    ]
    models = side_by_side(
        profiles.sparkSession,
        *(partial(estimator.fit, profiles) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def member_segments(
    spark: SparkSession,
    tables: TableLocations,
    out_dir: str | None = None,
    segments: int = 8,
    seed: int = 7,
) -> DataFrame:
    """Return each member's k-means ``segment`` and squared distance to its centroid.

    The centroids are written to ``out_dir`` together with the divisions they refer to.
    """
    sales = read_table(spark, tables, "pos_detail").where(
        is_sale() & (col("unitqty") > 0)
    )
    sales = sales.dropna(subset=["lyltycardnbr", "dvsnnbr"])
    divisions = with_dense_rank(
        sales.select("dvsnnbr").distinct(), [], ["dvsnnbr"], "place"
    )
    if not (num_divisions := divisions.count()):
        return create_literal_df(
            spark,
            [],
            "member_id string, top_division bigint, segment int, squared_distance double",
        )

    # Seeded initialization samples rows by position, so materialize them in a deterministic order.
    profiles = materialize(
        build_division_profiles(sales, divisions, num_divisions).sortWithinPartitions(
            "member_id"
        ),
        "profiles",
    )
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    assignments = fit_best_kmeans(profiles, segments, seed).transform(profiles)

    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("mean_profile")
    centroids = assignments.groupBy("segment").agg(
        count("*").alias("members"), centroid
    )
    sorted_divisions = divisions.agg(sort_array(collect_list("dvsnnbr"))).scalar()
    centroids = write_table(
        centroids.withColumn("divisions", sorted_divisions),
        out_dir or new_scratch_path(spark, "segments"),
    )
    differences = zip_with(
        "profile", "mean_profile", lambda share, mean_share: share - mean_share
    )
    squared_distance = aggregate(differences, lit(0.0), lambda acc, x: acc + x * x)
    # Safe to broadcast: one row per segment.
    with_centroids = assignments.join(broadcast(centroids), "segment")
    return with_centroids.select(
        "member_id",
        "top_division",
        "segment",
        squared_distance.alias("squared_distance"),
    )
