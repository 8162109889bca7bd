"""Store goods receipts, aggregated by fiscal week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from shelfkin.functions.sums import sum_columns
from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.sources.tables import TableLocations, read_table
from shelfkin.supply.calendar import read_fiscal_days
from shelfkin.supply.hierarchy import HIERARCHY_COLUMNS, sku_hierarchy

SKU_STORE_WEEK_KEY = ("sku_id", "locn_nbr", "wk_nbr")
RECEIPT_TOTAL_COLUMNS = ("ttl_receipt_units", "ttl_receipt_cost")


def distinct_receipts(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return deduplicated receipts in the scope's date range. Identical rows are resends of the same receipt."""
    receipts = read_table(spark, tables, "daily_receipts")
    return receipts.where(col("day_nbr").between(*scope.receipt_days)).distinct()


def receipts_weekly(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sum received units and cost per SKU, store and week, repeating the totals for each of a SKU's hierarchy paths."""
    # Safe to broadcast: there is one row per day in the date range.
    fiscal_days = broadcast(
        read_fiscal_days(spark, tables).where(
            col("day_nbr").between(*scope.receipt_days)
        )
    )
    weekly_totals = (
        distinct_receipts(spark, tables, scope)
        .join(fiscal_days, "day_nbr")
        .groupBy(*SKU_STORE_WEEK_KEY)
        .agg(
            F.sum("rcp_un_qt").alias("ttl_receipt_units"),
            F.sum("rcp_cst_dlr").alias("ttl_receipt_cost"),
        )
    )
    totals_with_hierarchy = weekly_totals.join(
        sku_hierarchy(spark, tables, scope), "sku_id"
    )
    return totals_with_hierarchy.select(
        *HIERARCHY_COLUMNS, *SKU_STORE_WEEK_KEY, *RECEIPT_TOTAL_COLUMNS
    )


def receipts_store_week_sku(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sum weekly receipts across each SKU's hierarchy paths, matching the wide inventory table."""
    return aggregate_by_sku_store_week(receipts_weekly(spark, tables, scope))


def aggregate_by_sku_store_week(receipts: DataFrame) -> DataFrame:
    """Aggregate weekly receipts to one row per SKU, store and week."""
    return receipts.groupBy(*SKU_STORE_WEEK_KEY).agg(
        *sum_columns(*RECEIPT_TOTAL_COLUMNS)
    )
