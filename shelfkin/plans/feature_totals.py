"""A table of class-level feature totals per member, updated incrementally from batches of sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfkin.features.tables import FEATURE_COLUMN, feature_for_level
from shelfkin.functions.sums import sum_columns
from shelfkin.sources.layered import LayeredTable
from shelfkin.sources.versioned import ChangeId

_KEY = ("member_id", FEATURE_COLUMN)
_SCHEMA = f"member_id string, {FEATURE_COLUMN} string, row_count bigint, unitqty bigint, first_week int, last_week int"


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the row count, units, and first and last week per member and feature across all merged batches."""
    return _totals_table(spark, path).read()


def merge_delivery(purchases: DataFrame, path: str, batch_id: str) -> bool:
    """Merge a batch into the totals. Returns False without writing if ``batch_id`` was already merged."""
    rows = purchases.select(
        "member_id",
        feature_for_level("class"),
        lit(1).alias("row_count"),
        coalesce("unitqty", lit(0)).alias("unitqty"),
        col("wknbr").alias("first_week"),
        col("wknbr").alias("last_week"),
    ).dropna(subset=_KEY)
    return _totals_table(purchases.sparkSession, path).add(rows, ChangeId(batch_id))


def _totals_table(spark: SparkSession, path: str) -> LayeredTable:
    week_aggs = [
        F.min("first_week").alias("first_week"),
        F.max("last_week").alias("last_week"),
    ]
    return LayeredTable(
        spark, path, _SCHEMA, _KEY, [*sum_columns("row_count", "unitqty"), *week_aggs]
    )
