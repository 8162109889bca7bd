"""Jobs that build the feature tables and export them as CSV."""

from pyspark.sql import DataFrame, SparkSession

from shelfkin.features.tables import filter_features, sum_features
from shelfkin.slices import ALL_SLICES, Slices
from shelfkin.sources.layouts import FEATURE_FILES, FEATURE_TABLE
from shelfkin.sources.scratch import new_scratch_path
from shelfkin.sources.tables import TableLocations, read_table


def refresh_feature_tables(
    purchases: DataFrame,
    business_units: DataFrame,
    out_dir: str,
    slices: Slices = ALL_SLICES,
) -> int:
    """Overwrite only the given slices of the stored feature tables and return their row count."""
    features = filter_features(sum_features(purchases, business_units, slices))
    return FEATURE_TABLE.replace(features, out_dir, slices.keys())


def feature_tables_sweep(
    spark: SparkSession,
    tables: TableLocations,
    out_dir: str | None = None,
    slices: Slices = ALL_SLICES,
) -> DataFrame:
    """Compute and store the filtered feature tables of all ``slices`` in one job, and return them."""
    out_dir = out_dir or new_scratch_path(spark, "features")
    purchases = read_table(spark, tables, "member_purchases")
    refresh_feature_tables(
        purchases, read_table(spark, tables, "business_units"), out_dir, slices
    )
    return FEATURE_TABLE.read(spark, out_dir).where(slices.condition())


def feature_csv_export(
    spark: SparkSession, tables: TableLocations, out_dir: str | None = None
) -> DataFrame:
    """Export the feature extracts as one directory of CSV shards per slice, then read them back.

    All strings round-trip, except that empty strings are read back as null. Rerunning overwrites the previous export.
    """
    out_dir = out_dir or new_scratch_path(spark, "feature-files")
    FEATURE_FILES.write(read_table(spark, tables, "feature_extracts"), out_dir)
    return FEATURE_FILES.read(spark, out_dir)
