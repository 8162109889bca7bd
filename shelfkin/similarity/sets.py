"""Build the item sets used to compute member similarity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfkin.features.tables import FEATURE_COLUMN
from shelfkin.functions.keys import is_non_empty
from shelfkin.operators.sets.item_sets import ItemSets, distinct_postings
from shelfkin.slices import SLICE_COLUMNS
from shelfkin.sources.tables import TableLocations, read_table

PAIR_COLUMNS = ("entity_a", "entity_b")
EDGE_COLUMNS = (*PAIR_COLUMNS, "jaccard_distance")
EDGE_COLUMNS_WITH_COUNTS = (
    *PAIR_COLUMNS,
    "shared_count",
    "union_count",
    "jaccard_distance",
)


def filter_set_features(features: DataFrame) -> DataFrame:
    """Keep rows with a positive quantity and a non-empty member ID and feature."""
    return features.where(
        (col("unitqty") > 0) & is_non_empty("member_id") & is_non_empty(FEATURE_COLUMN)
    )


def build_sets_by_slice(
    features: DataFrame, max_holders: int | None = None, **extra_aggs: Column
) -> ItemSets:
    """Build each member's set of distinct features for each slice of a feature table."""
    return ItemSets.of(
        filter_set_features(features),
        SLICE_COLUMNS,
        "member_id",
        FEATURE_COLUMN,
        max_holders=max_holders,
        **extra_aggs
    )


def build_sets_from_stored_features(features: DataFrame) -> ItemSets:
    """Like ``build_sets_by_slice``, for features read directly from files and therefore cheap to scan twice."""
    return ItemSets.of_stored(
        filter_set_features(features), SLICE_COLUMNS, "member_id", FEATURE_COLUMN
    )


def read_feature_sets(spark: SparkSession, tables: TableLocations) -> ItemSets:
    """Read the feature extracts as one feature set per member and slice."""
    return build_sets_from_stored_features(
        read_table(spark, tables, "feature_extracts")
    )


def read_feature_postings(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Read only the distinct postings of the feature extracts, for per-set aggregations that need no pairing."""
    return distinct_postings(
        filter_set_features(read_table(spark, tables, "feature_extracts")),
        SLICE_COLUMNS,
        "member_id",
        FEATURE_COLUMN,
    )


def read_valid_purchases(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Read archived purchases with non-null member and product IDs, excluding returns."""
    purchases = read_table(spark, tables, "member_purchases")
    return purchases.where(
        (col("unitqty") > 0)
        & col("member_id").isNotNull()
        & col("prodirlnbr").isNotNull()
    )


def read_product_sets(spark: SparkSession, tables: TableLocations) -> ItemSets:
    """Read each member's set of distinct products for the full archived year."""
    return ItemSets.of(
        read_valid_purchases(spark, tables), [], "member_id", "prodirlnbr"
    )
