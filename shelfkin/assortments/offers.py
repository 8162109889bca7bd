"""Derive the products offered per store and week from stock, receipts and sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelfkin.functions.keys import product_key
from shelfkin.functions.seasons import season_correspondence
from shelfkin.sales.till import aggregate_sales_by_item, sales_by_store_week
from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.sources.tables import TableLocations
from shelfkin.supply.hierarchy import sku_hierarchy
from shelfkin.supply.inventory import INVENTORY_BUCKET_COLUMNS, aggregate_weekly_stock
from shelfkin.supply.products import (
    PRODUCT_TYPE_COLUMNS,
    with_item_attributes,
    with_product_types,
    with_seasons,
)
from shelfkin.supply.receipts import (
    RECEIPT_TOTAL_COLUMNS,
    SKU_STORE_WEEK_KEY,
    receipts_weekly,
    aggregate_by_sku_store_week,
)

_MOVEMENT_COLUMNS = (*RECEIPT_TOTAL_COLUMNS, "sold_qty")
_STOCK_KEY_COLUMNS = (
    "div_nbr",
    "ln_nbr",
    "sbl_nbr",
    "cls_nbr",
    "sku_id",
    "prd_irl_no",
    "locn_nbr",
    "wk_nbr",
    "wk_end_dt",
)
WIDE_COLUMNS = (
    *_STOCK_KEY_COLUMNS,
    *INVENTORY_BUCKET_COLUMNS,
    *_MOVEMENT_COLUMNS,
    "itm_no",
    "nat_sll_prc",
    *PRODUCT_TYPE_COLUMNS,
)


def with_receipts_and_sales(
    stock: DataFrame, receipts: DataFrame, sales: DataFrame
) -> DataFrame:
    """Left-join weekly receipts and sales to stock, defaulting to 0. Stock rows fan out per matching sales row."""
    join_keys = list(SKU_STORE_WEEK_KEY)
    units_sold = sales.select("skuid", "store", "wknbr", "sold_qty").toDF(
        *join_keys, "sold_qty"
    )
    return (
        stock.join(aggregate_by_sku_store_week(receipts), join_keys, "left")
        .join(units_sold, join_keys, "left")
        .withColumns({name: coalesce(name, lit(0)) for name in _MOVEMENT_COLUMNS})
    )


def inventory_week_product(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the wide table of stock, receipts, sales, item attributes and product types by store, week and SKU."""
    stock = aggregate_weekly_stock(spark, tables, scope)
    receipts = receipts_weekly(spark, tables, scope)
    stock_movements = with_receipts_and_sales(
        stock, receipts, sales_by_store_week(spark, tables, scope)
    )
    # Join the master tables to each other first so that the large fact table needs only one join to them.
    skus = with_item_attributes(sku_hierarchy(spark, tables, scope), tables)
    return stock_movements.join(skus, "sku_id").select(*WIDE_COLUMNS)


def is_on_offer(scope: Scope) -> Column:
    """Return a predicate for SKUs that were on hand during the fiscal year, or sold or received in any week.

    Receiving a single unit does not qualify.
    """
    in_fiscal_year = col("wk_nbr").between(
        scope.fiscal_year * 100 + 1, scope.fiscal_year * 100 + 99
    )
    return (
        (in_fiscal_year & (col("on_hand_inv_units") > 0))
        | (col("sold_qty") > 0)
        | (col("ttl_receipt_units") > 1)
    )


def assortment_eligible(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter the wide table to on-offer rows, for tracing why a product is in an assortment."""
    return inventory_week_product(spark, tables, scope).where(is_on_offer(scope))


def offered_products(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the products offered per store and week, with their types and current or aged status."""
    stock = aggregate_weekly_stock(spark, tables, scope)
    receipts = receipts_weekly(spark, tables, scope)
    # Only the sign of the units sold matters here, and joining the product master tables can't change it.
    eligible_stock = with_receipts_and_sales(
        stock, receipts, aggregate_sales_by_item(spark, tables, scope)
    ).where(is_on_offer(scope))
    skus = with_seasons(
        with_product_types(sku_hierarchy(spark, tables, scope), tables), tables
    )
    return _distinct_offers(eligible_stock.join(skus, "sku_id"))


def get_offered_products(
    wide_df: DataFrame, tables: TableLocations, scope: Scope
) -> DataFrame:
    """Compute ``offered_products`` from an already materialized wide table."""
    return _distinct_offers(with_seasons(wide_df.where(is_on_offer(scope)), tables))


def _distinct_offers(df: DataFrame) -> DataFrame:
    correspondence = season_correspondence(
        col("season"), col("season_year"), col("wk_nbr")
    )
    return df.select(
        "locn_nbr",
        "wk_nbr",
        "div_nbr",
        "prd_irl_no",
        product_key("div_nbr", "prd_irl_no", "ssn_cd").alias("prod_id"),
        *PRODUCT_TYPE_COLUMNS,
        "season",
        correspondence.alias("season_correspondence"),
    ).distinct()
