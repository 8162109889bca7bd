"""Units sold per store, week and SKU, updated incrementally from streaming POS lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from shelfkin.functions.sums import total
from shelfkin.operators.merges import upsert
from shelfkin.sales.till import normalized_units, is_sale_in_scope
from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.sources.versioned import ChangeId, VersionedTable
from shelfkin.streaming.feeds import Feed, week_partition

_KEY = ("wknbr", "store", "skuid")
_SCHEMA = "wknbr int, store bigint, skuid bigint, line_count bigint, sold_qty bigint, last_sale_date date"


def start(
    spark: SparkSession, feed: Feed, out_dir: str, scope: Scope = DEFAULT_SCOPE
) -> StreamingQuery:
    """Aggregate the feed's in-scope POS sales and upsert the totals updated by each batch."""
    totals = (
        feed.read(spark, "pos_detail")
        .where(is_sale_in_scope(scope))
        .withColumnRenamed("locnnbr", "store")
        .groupBy(*_KEY)
        .agg(
            count("*").alias("line_count"),
            total(normalized_units()).alias("sold_qty"),
            F.max("trandt").alias("last_sale_date"),
        )
    )

    def merge_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        upsert(
            _store_sales_table(batch_df.sparkSession, out_dir),
            batch_df,
            _KEY,
            change_id,
        )

    return feed.start_merging(totals, merge_batch, out_dir)


def read(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the sales totals as of the last committed batch."""
    return _store_sales_table(spark, out_dir).read()


def _store_sales_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{out_dir}/store_week_sales", _SCHEMA, week_partition("wknbr")
    )
