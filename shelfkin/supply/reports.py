"""Sell-through and reconciliation reports that compare stock, receipts and sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit, when

from shelfkin.functions.sums import total
from shelfkin.operators.joins import union_by_name
from shelfkin.sales.till import is_sale, aggregate_units_sold, with_product_match_count
from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.sources.tables import TableLocations, read_table
from shelfkin.supply.calendar import read_fiscal_days, read_fiscal_weeks
from shelfkin.supply.inventory import is_on_hand
from shelfkin.supply.receipts import SKU_STORE_WEEK_KEY, receipts_weekly


def product_sell_through(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each product's weekly and cumulative units received and sold, with its cumulative sell-through rate."""
    received = receipts_weekly(spark, tables, scope).select(
        "sku_id", "wk_nbr", "ttl_receipt_units"
    )
    sales = aggregate_units_sold(spark, tables, scope, ["skuid", "wknbr", "prodirlnbr"])
    sold = with_product_match_count(sales, tables, scope).selectExpr(
        "skuid AS sku_id", "wknbr AS wk_nbr", "sold_qty * copies AS sold_qty"
    )
    cumulative_window = (
        Window.partitionBy("prd_irl_no")
        .orderBy("wk_nbr")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    received_to_date = col("received_to_date")
    return (
        union_by_name(received, sold)
        .where(col("sku_id") >= 1000)
        .groupBy(expr("sku_id div 1000").alias("prd_irl_no"), "wk_nbr")
        .agg(
            total("ttl_receipt_units").alias("received"),
            total("sold_qty").alias("sold"),
        )
        .withColumns(
            {
                f"{name}_to_date": F.sum(name).over(cumulative_window)
                for name in ("received", "sold")
            }
        )
        .withColumn(
            "sell_through",
            when(received_to_date > 0, col("sold_to_date") / received_to_date),
        )
    )


def stock_reconciliation(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Return each SKU, store and week where the change in on-hand stock differs from receipts minus sales.

    The three tables are unioned and aggregated in a single shuffle instead of being joined.
    """
    stock = (
        read_table(spark, tables, "weekly_inventory")
        .where(is_on_hand())
        .select(*SKU_STORE_WEEK_KEY, coalesce("ttl_un_qt", lit(0)).alias("held"))
    )
    receipts = (
        read_table(spark, tables, "daily_receipts")
        .distinct()
        .join(read_fiscal_days(spark, tables), "day_nbr")
        .select(*SKU_STORE_WEEK_KEY, "rcp_un_qt")
    )
    sales = (
        read_table(spark, tables, "pos_detail")
        .where(is_sale())
        .select("skuid", "locnnbr", "wknbr", "unitqty")
    )
    weekly_totals = (
        union_by_name(stock, receipts, sales.toDF(*SKU_STORE_WEEK_KEY, "unitqty"))
        .dropna(subset=SKU_STORE_WEEK_KEY)
        .groupBy(*SKU_STORE_WEEK_KEY)
        .agg(
            F.sum("held").alias("closing_units"),
            total("rcp_un_qt").alias("received"),
            total("unitqty").alias("sold"),
        )
        .where(col("closing_units").isNotNull())
        .join(read_fiscal_weeks(spark, tables), "wk_nbr")
    )

    week_window = Window.partitionBy("sku_id", "locn_nbr").orderBy("week_index")
    is_consecutive_week = lag("week_index").over(week_window) == col("week_index") - 1
    difference = (
        col("closing_units") - col("opening_units") - col("received") + col("sold")
    )
    return (
        weekly_totals.withColumn(
            "opening_units",
            when(is_consecutive_week, lag("closing_units").over(week_window)),
        )
        .select(
            *SKU_STORE_WEEK_KEY,
            "opening_units",
            "received",
            "sold",
            "closing_units",
            difference.alias("difference"),
        )
        .where(col("difference") != 0)
    )
