"""Streaming enrichment of member POS lines with assortment labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfkin.assortments.tagging import (
    sales_measures,
    shelf_labels,
    tag_sales,
    typed_products,
)
from shelfkin.assortments.weekly import store_assortment_labels
from shelfkin.plans.stages import StageRunner
from shelfkin.sales.members import member_lines, with_products
from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.sources.tables import TableLocations
from shelfkin.streaming.feeds import Feed

_REPORTED_COLUMNS = """
    wknbr int, div_no bigint, assortment_id_cls string, member_id string, unitqty bigint, netsellamt double
"""


def start(
    spark: SparkSession,
    feed: Feed,
    out_dir: str,
    tables: TableLocations,
    scope: Scope = DEFAULT_SCOPE,
    refresh_lookups: bool = False,
) -> StreamingQuery:
    """Append incoming member POS lines that match all four assortment labels to ``out_dir/tagged_lines``.

    The label and product lookup tables are built from ``tables`` on the first start and reused unless
    ``refresh_lookups`` is set. Tagging is a stream-static join, so the query is stateless.
    """
    lookup_runner = StageRunner(
        spark, f"{out_dir}/lookups", (tables, scope), resume=not refresh_lookups
    )
    labels = lookup_runner.table(
        "shelf_numbers",
        lambda: shelf_labels(store_assortment_labels(spark, tables, scope)),
    )
    products = lookup_runner.table(
        "products", lambda: typed_products(spark, tables, scope)
    )

    sales = with_products(
        member_lines(feed.read(spark, "pos_detail"), tables, scope), products
    )
    writer = (
        tag_sales(sales, labels)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/tagged_lines")
    )
    return feed.start(writer, out_dir)


def read(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return members, units and net sales per week and class-level assortment, as of the last committed batch."""
    lines = spark.read.schema(_REPORTED_COLUMNS).parquet(f"{out_dir}/tagged_lines")
    return lines.groupBy("wknbr", "div_no", "assortment_id_cls").agg(*sales_measures())
