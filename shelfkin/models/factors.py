"""Latent factors from implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008)."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from shelfkin.concurrency import side_by_side
from shelfkin.features.ratings import frequency_index, rating_extract, with_indexes
from shelfkin.operators.joins import union_by_name
from shelfkin.sources.literal import create_literal_df
from shelfkin.sources.scratch import materialize, new_scratch_path, write_table
from shelfkin.sources.tables import TableLocations

# One model is fitted per business unit; this limits the number of concurrent fits.
_MAX_CONCURRENT_UNITS = 8
_RATINGS_PER_BLOCK = 250_000
_MAX_BLOCKS = 2000
_VECTOR_SCHEMA = "kind string, index bigint, factors array<double>"


@dataclass(frozen=True)
class ALSConfig:
    """Hyperparameters for alternating least squares (ALS), where a rating r has confidence 1 + alpha * r."""

    rank: int = 10
    iterations: int = 6
    regularisation: float = 0.05
    alpha: float = 1.0
    seed: int = 7

    def fit(self, indexed_ratings: DataFrame, rating_count: int) -> DataFrame:
        """Fit ALS on ratings indexed by ``with_indexes`` and return ``factors`` per ``kind`` and ``index``."""
        if not rating_count:
            return create_literal_df(indexed_ratings.sparkSession, [], _VECTOR_SCHEMA)
        num_blocks = min(math.ceil(rating_count / _RATINGS_PER_BLOCK) + 1, _MAX_BLOCKS)
        model = ALS(
            userCol="entity_index",
            itemCol="product_index",
            implicitPrefs=True,
            rank=self.rank,
            maxIter=self.iterations,
            regParam=self.regularisation,
            alpha=self.alpha,
            seed=self.seed,
            numUserBlocks=num_blocks,
            numItemBlocks=num_blocks,
        ).fit(indexed_ratings)
        factors_by_kind = {"entity": model.userFactors, "product": model.itemFactors}
        vectors = union_by_name(
            *(df.withColumn("kind", lit(kind)) for kind, df in factors_by_kind.items())
        )
        return vectors.withColumnsRenamed({"id": "index", "features": "factors"}).to(
            StructType.fromDDL(_VECTOR_SCHEMA)
        )


DEFAULT_ALS_CONFIG = ALSConfig()


def rating_factors(
    spark: SparkSession,
    tables: TableLocations,
    out_dir: str | None = None,
    settings: ALSConfig = DEFAULT_ALS_CONFIG,
) -> DataFrame:
    """Fit latent factors for members and class-level features per business unit, and write them with their ids.

    The dot product of a member vector and a feature vector predicts the member's preference for that feature.
    """
    ratings = (
        rating_extract(spark, tables)
        .where(col("feature_level") == "class")
        .groupBy("soar_no", "entity_id", "product_id")
        .agg(F.sum("rating").alias("rating"))
    )
    index = frequency_index(ratings, ["soar_no"])
    indexed_ratings = materialize(
        with_indexes(ratings, index, ["soar_no"]).drop("entity_id", "product_id"),
        "indexed",
    )
    path = new_scratch_path(spark, "vectors")

    def fit_unit(unit: int, rating_count: int) -> None:
        vectors = settings.fit(
            indexed_ratings.where(col("soar_no") == unit), rating_count
        )
        write_table(
            vectors.withColumn("soar_no", lit(unit).cast("bigint")), f"{path}/{unit}"
        )

    schema = f"soar_no bigint, {_VECTOR_SCHEMA}"
    units = indexed_ratings.groupBy("soar_no").count().toLocalIterator()
    write_table(create_literal_df(spark, [], schema), f"{path}/none")
    while batch := list(islice(units, _MAX_CONCURRENT_UNITS)):
        side_by_side(spark, *(partial(fit_unit, *unit) for unit in batch))
    vectors = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    kind = when(col("kind") == "entity", "member").otherwise("feature").alias("kind")
    factors = index.join(vectors, ["soar_no", "kind", "index"]).select(
        "soar_no", kind, "id", "rating_count", "factors"
    )
    return write_table(factors, out_dir or new_scratch_path(spark, "factors"))
