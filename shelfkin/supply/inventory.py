"""End-of-week inventory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.sources.tables import TableLocations, read_table
from shelfkin.supply.hierarchy import HIERARCHY_COLUMNS, sku_hierarchy
from shelfkin.supply.receipts import SKU_STORE_WEEK_KEY

# Stock type codes, followed by the subtype codes for held stock that can't be sold.
HELD, IN_TRANSIT, ON_ORDER = "H", "I", "O"
RESERVED, DAMAGED, UNSELLABLE = "R", "D", "N"

INVENTORY_BUCKET_COLUMNS = (
    "on_hand_inv_units",
    "damaged_or_unsellable_inv_units",
    "in_transit_inv_units",
    "on_order_inv_units",
)


def is_on_hand() -> Column:
    """Return a predicate for sellable held stock. Rows with a null subtype don't match."""
    return (col("ins_typ_cd") == HELD) & ~col("ins_sub_typ_cd").isin(
        RESERVED, DAMAGED, UNSELLABLE
    )


def aggregate_weekly_stock(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sum units into the four ``INVENTORY_BUCKET_COLUMNS`` per SKU, store, week and week-ending date."""
    stock_type = col("ins_typ_cd")
    is_damaged_or_unsellable = (stock_type == HELD) & col("ins_sub_typ_cd").isin(
        DAMAGED, UNSELLABLE
    )
    bucket_conditions = zip(
        INVENTORY_BUCKET_COLUMNS,
        (
            is_on_hand(),
            is_damaged_or_unsellable,
            stock_type == IN_TRANSIT,
            stock_type == ON_ORDER,
        ),
        strict=True,
    )
    aggregates = [
        F.sum(when(condition, col("ttl_un_qt")).otherwise(0)).alias(name)
        for name, condition in bucket_conditions
    ]
    return (
        _read_inventory_in_scope(spark, tables, scope)
        .groupBy(*SKU_STORE_WEEK_KEY, "wk_end_dt")
        .agg(*aggregates)
    )


def inventory_buckets(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return weekly stock totals, repeated for each of a SKU's hierarchy paths. Out-of-scope SKUs are dropped."""
    stock_with_hierarchy = aggregate_weekly_stock(spark, tables, scope).join(
        sku_hierarchy(spark, tables, scope), "sku_id"
    )
    return stock_with_hierarchy.select(
        *HIERARCHY_COLUMNS, *SKU_STORE_WEEK_KEY, "wk_end_dt", *INVENTORY_BUCKET_COLUMNS
    )


def read_stocked_divisions(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the distinct ``div_nbr`` values of ``inventory_buckets`` without aggregating stock."""
    stocked_skus = (
        _read_inventory_in_scope(spark, tables, scope).select("sku_id").distinct()
    )
    return (
        sku_hierarchy(spark, tables, scope)
        .join(stocked_skus, "sku_id", "left_semi")
        .select("div_nbr")
        .distinct()
    )


def _read_inventory_in_scope(
    spark: SparkSession, tables: TableLocations, scope: Scope
) -> DataFrame:
    return read_table(spark, tables, "weekly_inventory").where(
        col("wk_end_dt").between(*scope.stock_days)
    )
