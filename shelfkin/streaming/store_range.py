"""In-stock product lists per store and week, updated incrementally from inventory rows and corrections.

Correcting one SKU requires recomputing the list from all SKUs in that store-week, so the SKU totals are
stored in a queryable table rather than in the streaming state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, size
from pyspark.sql.streaming import StreamingQuery

from shelfkin.functions.keys import sku_to_product_number, concat_sorted_distinct
from shelfkin.functions.sums import sum_columns
from shelfkin.operators.joins import filter_by_keys
from shelfkin.operators.merges import merge_aggregates, replace_keys
from shelfkin.sources.versioned import ChangeId, VersionedTable
from shelfkin.streaming.feeds import Feed, week_partition
from shelfkin.supply.inventory import is_on_hand
from shelfkin.supply.receipts import SKU_STORE_WEEK_KEY

_STORE_WEEK_KEY = ("locn_nbr", "wk_nbr")
_STOCK_SCHEMA = "sku_id bigint, locn_nbr bigint, wk_nbr int, ttl_un_qt bigint"
_RANGE_SCHEMA = "locn_nbr bigint, wk_nbr int, product_count bigint, products string"


def start(spark: SparkSession, feed: Feed, out_dir: str) -> StreamingQuery:
    """Merge each batch of on-hand stock into the SKU totals and recompute the affected store-weeks."""
    stock = feed.read(spark, "weekly_inventory").where(
        is_on_hand() & (col("sku_id") >= 1000)
    )

    def merge_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        totals = VersionedTable(
            batch_df.sparkSession,
            f"{out_dir}/sku_stock",
            _STOCK_SCHEMA,
            week_partition("wk_nbr"),
        )
        merge_aggregates(
            totals, batch_df, SKU_STORE_WEEK_KEY, sum_columns("ttl_un_qt"), change_id
        )
        affected_keys = batch_df.select(*_STORE_WEEK_KEY).distinct()
        current_stock = filter_by_keys(
            totals.read(totals.parts_of(batch_df)), affected_keys, "left_semi"
        )
        replace_keys(
            _store_ranges_table(batch_df.sparkSession, out_dir),
            affected_keys,
            _aggregate_stocked_products(current_stock),
            change_id,
        )

    return feed.start_merging(
        stock.dropna(subset=_STORE_WEEK_KEY).select(*SKU_STORE_WEEK_KEY, "ttl_un_qt"),
        merge_batch,
        out_dir,
    )


def read(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the product lists as of the last committed batch. Store-weeks with no stock are omitted."""
    return _store_ranges_table(spark, out_dir).read()


def _aggregate_stocked_products(stock: DataFrame) -> DataFrame:
    product = sku_to_product_number("sku_id")
    product_count = size(collect_set(product)).cast("bigint")
    in_stock = stock.where(col("ttl_un_qt") > 0)
    return in_stock.groupBy(*_STORE_WEEK_KEY).agg(
        product_count.alias("product_count"),
        concat_sorted_distinct(product).alias("products"),
    )


def _store_ranges_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{out_dir}/store_ranges", _RANGE_SCHEMA, week_partition("wk_nbr")
    )
