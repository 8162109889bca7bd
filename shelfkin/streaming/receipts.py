"""Weekly receipt totals, updated incrementally from a feed that may contain duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfkin.functions.sums import total
from shelfkin.operators.merges import merge_aggregates
from shelfkin.sources.tables import TableLocations
from shelfkin.sources.versioned import ChangeId, VersionedTable
from shelfkin.streaming.feeds import Feed, week_partition
from shelfkin.supply.calendar import read_fiscal_days
from shelfkin.supply.receipts import RECEIPT_TOTAL_COLUMNS, SKU_STORE_WEEK_KEY

_SCHEMA = """
    sku_id bigint, locn_nbr bigint, wk_nbr int, receipt_count bigint, ttl_receipt_units bigint,
    ttl_receipt_cost double
"""


def start(
    spark: SparkSession, feed: Feed, out_dir: str, tables: TableLocations
) -> StreamingQuery:
    """Deduplicate receipts across the stream's full history and merge them into the weekly totals."""
    # Add 0.0 to normalize a cost of -0.0, which the state store's bytewise comparison treats as distinct from 0.0.
    receipts = feed.read(spark, "daily_receipts").withColumn(
        "rcp_cst_dlr", col("rcp_cst_dlr") + 0.0
    )
    deduplicated_receipts = receipts.join(
        read_fiscal_days(spark, tables), "day_nbr"
    ).dropDuplicates()

    def merge_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        increments = batch_df.select(
            *SKU_STORE_WEEK_KEY,
            lit(1).alias("receipt_count"),
            col("rcp_un_qt").alias("ttl_receipt_units"),
            col("rcp_cst_dlr").alias("ttl_receipt_cost"),
        )
        aggregates = [
            total(name).alias(name)
            for name in ("receipt_count", *RECEIPT_TOTAL_COLUMNS)
        ]
        merge_aggregates(
            _weekly_receipts_table(batch_df.sparkSession, out_dir),
            increments,
            SKU_STORE_WEEK_KEY,
            aggregates,
            change_id,
        )

    return feed.start_merging(deduplicated_receipts, merge_batch, out_dir)


def read(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the receipt count, units and cost per SKU, store and week as of the last committed batch."""
    return _weekly_receipts_table(spark, out_dir).read()


def _weekly_receipts_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{out_dir}/weekly_receipts", _SCHEMA, week_partition("wk_nbr")
    )
