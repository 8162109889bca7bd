"""Next-purchase recommendations, trained on purchase quantities and evaluated on held-out purchases."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from shelfkin.features.ratings import frequency_index, with_indexes
from shelfkin.models.factors import ALSConfig
from shelfkin.operators.dot_products import top_dot_products
from shelfkin.operators.joins import lookup_join
from shelfkin.sales.members import member_id
from shelfkin.sales.till import is_sale
from shelfkin.sources.scratch import (
    materialize,
    materialize_with_metrics,
    observe_metrics,
    new_scratch_path,
    write_table,
)
from shelfkin.sources.storage import Journal
from shelfkin.sources.tables import TableLocations, read_table

log = logging.getLogger(__name__)

RECOMMENDER_ALS_CONFIG = ALSConfig(iterations=5, regularisation=0.1, alpha=2.0)
# A member needs at least this many distinct products for one to be held out from training.
_MIN_PRODUCTS_FOR_HOLDOUT = 3
_PAIR_KEY = ["entity_id", "product_id"]


def split_purchases(pos_lines: DataFrame) -> DataFrame:
    """Sum units per member and product, and flag a leave-one-out holdout.

    ``is_hidden`` marks each eligible member's product with the latest first-purchase date.
    """
    purchases = (
        pos_lines.where(is_sale() & (col("unitqty") > 0))
        .dropna(subset=["lyltycardnbr", "prodirlnbr", "trandt"])
        .groupBy(member_id().alias("entity_id"), "prodirlnbr")
        .agg(
            F.sum("unitqty").cast("double").alias("rating"),
            F.min("trandt").alias("first_bought"),
        )
    )
    latest = max_by("prodirlnbr", struct("first_bought", "prodirlnbr"))
    holdout = purchases.groupBy("entity_id").agg(
        when(count("*") >= _MIN_PRODUCTS_FOR_HOLDOUT, latest).alias("hidden")
    )
    return lookup_join(purchases, holdout, ["entity_id"]).select(
        "entity_id",
        col("prodirlnbr").cast("string").alias("product_id"),
        "rating",
        col("prodirlnbr").eqNullSafe(col("hidden")).alias("is_hidden"),
    )


def recommend(model: DataFrame, purchases: DataFrame, k: int) -> DataFrame:
    """Return each member's top ``k`` products, excluding training purchases and flagging holdout hits."""
    vectors = {kind: model.where(col("kind") == kind) for kind in ("entity", "product")}
    members = vectors["entity"].select(col("id").alias("entity_id"), "factors")
    products = vectors["product"].select(
        col("id").cast("bigint").alias("product_id"), "factors"
    )
    known_purchases = purchases.withColumn(
        "product_id", col("product_id").cast("bigint")
    )
    return (
        top_dot_products(
            members,
            products,
            known_purchases.where(~col("is_hidden")).select(*_PAIR_KEY),
            k,
        )
        .join(known_purchases.where("is_hidden"), _PAIR_KEY, "left")
        .select(
            "entity_id", "rank_no", "product_id", "score", col("is_hidden").isNotNull()
        )
        .toDF("member_id", "rank_no", "prodirlnbr", "score", "is_hidden")
    )


def learned_recommendations(
    spark: SparkSession,
    tables: TableLocations,
    out_dir: str | None = None,
    k: int = 10,
    settings: ALSConfig = RECOMMENDER_ALS_CONFIG,
) -> DataFrame:
    """Train the recommender and return each member's top ``k`` unseen products, flagging holdout hits.

    Writes the ``model`` vectors, the ``recommendations`` and a ``report`` under ``out_dir``. The report
    compares the hit rate with a best-seller baseline.
    """
    out_dir = out_dir or new_scratch_path(spark, "recommender")
    purchases, counts = materialize_with_metrics(
        split_purchases(read_table(spark, tables, "pos_detail")),
        "purchases",
        hidden=count_if("is_hidden"),
        training=count_if(~col("is_hidden")),
    )
    training = purchases.where(~col("is_hidden"))
    holdout = purchases.where("is_hidden")
    index = frequency_index(training, [])
    indexed_ratings = materialize(with_indexes(training, index, []), "indexed")
    vectors = index.join(
        settings.fit(indexed_ratings, counts["training"]), ["kind", "index"]
    )
    model = write_table(vectors, f"{out_dir}/model")

    observed_df, observation = observe_metrics(
        recommend(model, purchases, k), hits=count_if("is_hidden")
    )
    recommendations = write_table(observed_df, f"{out_dir}/recommendations")

    num_trials = max(counts["hidden"], 1)
    report = {
        "hidden_purchases": counts["hidden"],
        "hit_rate": observation.get["hits"] / num_trials,
        "best_seller_hit_rate": _count_best_seller_hits(
            indexed_ratings, with_indexes(holdout, model, []), k
        )
        / num_trials,
    }
    Journal(spark, f"{out_dir}/report").record(report)
    log.info("recommender: %s", report)
    return recommendations


def _count_best_seller_hits(training: DataFrame, holdout: DataFrame, k: int) -> int:
    """Count held-out products that rank in the top ``k`` by popularity, excluding the member's training purchases.

    Products are indexed by descending popularity, so an index equals the number of higher-ranked products.
    """
    holdout_ranks = holdout.select(
        "entity_id", col("product_index").alias("ranked_above")
    )
    return (
        lookup_join(training, holdout_ranks, ["entity_id"], "inner")
        .groupBy("entity_id", "ranked_above")
        .agg(count_if(col("product_index") < col("ranked_above")).alias("owned_above"))
        .where(col("ranked_above") - col("owned_above") < k)
        .count()
    )
