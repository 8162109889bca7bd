"""Filtered feature tables, updated incrementally from streaming member sales.

The filters depend on all of a member's totals, so the unfiltered totals are stored in a table and the
filters are reapplied for every member in a batch. Each batch writes only its changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfkin.features.tables import (
    FEATURE_COLUMN,
    MEMBER_KEY,
    filter_features,
    slice_purchases,
)
from shelfkin.functions.sums import sum_columns
from shelfkin.slices import SLICE_SCHEMA, Slices
from shelfkin.sources.layered import LayeredTable
from shelfkin.sources.tables import TableLocations, read_table
from shelfkin.sources.versioned import ChangeId
from shelfkin.streaming.feeds import Feed

CLASS_SLICES = Slices(levels=("class",))

_KEY = (*MEMBER_KEY, FEATURE_COLUMN)
_TOTALS_SCHEMA = (
    f"{SLICE_SCHEMA}, member_id string, {FEATURE_COLUMN} string, unitqty bigint"
)
_FEATURES_SCHEMA = f"{_TOTALS_SCHEMA}, membercount bigint"


def start(
    spark: SparkSession,
    feed: Feed,
    out_dir: str,
    tables: TableLocations,
    slices: Slices = CLASS_SLICES,
) -> StreamingQuery:
    """Merge each batch of purchases into the totals and replace the feature rows of the affected members."""
    business_units = read_table(spark, tables, "business_units")
    purchases = slice_purchases(
        feed.read(spark, "member_purchases"), business_units, slices
    )

    def merge_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        totals = LayeredTable(
            batch_df.sparkSession,
            f"{out_dir}/totals",
            _TOTALS_SCHEMA,
            _KEY,
            sum_columns("unitqty"),
        )
        totals.add(batch_df, change_id)
        members = batch_df.select(*MEMBER_KEY).distinct()
        _features_table(batch_df.sparkSession, out_dir).replace(
            members, filter_features(totals.read(members)), change_id
        )

    return feed.start_merging(purchases, merge_batch, out_dir)


def read(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the feature tables as of the last committed batch."""
    return _features_table(spark, out_dir).read()


def _features_table(spark: SparkSession, out_dir: str) -> LayeredTable:
    return LayeredTable(spark, f"{out_dir}/features", _FEATURES_SCHEMA, _KEY)
