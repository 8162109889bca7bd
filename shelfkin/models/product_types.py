"""Impute missing product types from item descriptions, so that unlabelled products can stay in assortments."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract_all,
    struct,
    transform,
    trim,
    when,
)

from shelfkin.functions.keys import concat_key
from shelfkin.operators.joins import lookup_join
from shelfkin.sources.scratch import (
    materialize,
    observe_metrics,
    new_scratch_path,
    write_table,
)
from shelfkin.sources.storage import Journal
from shelfkin.sources.tables import TableLocations, read_table
from shelfkin.supply.products import read_exact_match_attributes

log = logging.getLogger(__name__)

# Labelled products whose product number is a multiple of this are held out for testing.
_TEST_DIVISOR = 7
# Feature shared by all products. It encodes the class prior, which decides when no other feature does.
_BIAS_FEATURE = "product"
_FALLBACK_WEIGHT = 1e-6
# Pseudocount added to each feature's product count, to down-weight features seen only once or twice.
_SMOOTHING = 2


def product_roles(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Return each product in the item master with its ``known_type`` and ``role``: train, test or unlabelled."""
    normalized_type = nullif(lower(trim("product_type")), lit(""))
    types = read_exact_match_attributes(spark, tables).groupBy(
        col("prodirlnbr").alias("prd_irl_no")
    )
    products = (
        read_table(spark, tables, "item_master")
        .select("prd_irl_no")
        .dropna()
        .distinct()
    )
    role = (
        when(col("known_type").isNull(), "unlabelled")
        .when(col("prd_irl_no") % _TEST_DIVISOR == 0, "test")
        .otherwise("train")
    )
    return products.join(
        types.agg(F.min(normalized_type).alias("known_type")), "prd_irl_no", "left"
    ).withColumn("role", role)


def extract_product_features(items: DataFrame) -> DataFrame:
    """Return each product's distinct features (``clue``): its items' description tokens and hierarchy paths."""

    def tokenize(column: str) -> Column:
        tokens = regexp_extract_all(
            lower(coalesce(column, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{column} "), token))

    levels = ("div_no", "ln_no", "cls_no")
    hierarchy_paths = [
        concat_key(" ", lit("place"), *levels[:depth]) for depth in (1, 2, 3)
    ]
    features = concat(
        array(lit(_BIAS_FEATURE), *hierarchy_paths),
        tokenize("prd_ds"),
        tokenize("cls_ds"),
    )
    return (
        items.select("prd_irl_no", explode(features).alias("clue")).dropna().distinct()
    )


def fit_feature_votes(features: DataFrame, train: DataFrame) -> DataFrame:
    """Compute each feature's ``vote`` for every type it co-occurs with in the ``train`` products.

    A vote is the cube of the type's smoothed share of the products with that feature. One discriminative token,
    such as the garment's name, then outweighs many colours and brands. The fit is count-based and deterministic.
    """
    counts = (
        features.join(train, "prd_irl_no")
        .groupBy("clue", col("known_type").alias("predicted_type"))
        .count()
    )
    share = col("count") / (
        F.sum("count").over(Window.partitionBy("clue")) + _SMOOTHING
    )
    vote = when(col("clue") == _BIAS_FEATURE, share * _FALLBACK_WEIGHT).otherwise(
        F.pow(share, 3)
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    return counts.select(
        "clue", "predicted_type", vote.cast("decimal(18, 15)").alias("vote")
    )


def predict_types(features: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the ``predicted_type`` with the highest vote total per product; ties go to the type that sorts first."""
    product_votes = lookup_join(features, votes, ["clue"], "inner")
    totals = product_votes.groupBy("prd_irl_no", "predicted_type").agg(
        F.sum("vote").alias("votes")
    )
    best_type = min_by("predicted_type", struct(-col("votes"), "predicted_type"))
    return totals.groupBy("prd_irl_no").agg(best_type.alias("predicted_type"))


def product_type_imputation(
    spark: SparkSession, tables: TableLocations, out_dir: str | None = None
) -> DataFrame:
    """Train the classifier and return the known and predicted type of every product.

    Writes the ``model``, the ``predictions`` and a test-set accuracy ``report`` under ``out_dir``.
    """
    out_dir = out_dir or new_scratch_path(spark, "product-types")
    products = materialize(product_roles(spark, tables), "products")
    features = extract_product_features(read_table(spark, tables, "item_master"))
    votes = write_table(
        fit_feature_votes(features, products.where(col("role") == "train")),
        f"{out_dir}/model",
    )

    is_correct = (col("predicted_type") == col("known_type")).cast("int")
    is_test = col("role") == "test"
    predictions, observation = observe_metrics(
        products.join(predict_types(features, votes), "prd_irl_no", "left"),
        test_products=count_if(is_test),
        accuracy=avg(when(is_test, is_correct)),
    )
    predictions = write_table(predictions, f"{out_dir}/predictions")
    Journal(spark, f"{out_dir}/report").record(observation.get)
    log.info("product types: %s", observation.get)
    return predictions
