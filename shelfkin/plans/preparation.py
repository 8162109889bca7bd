"""Preparation job: transform warehouse source tables into member sales labelled with assortments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfkin.assortments.offers import (
    WIDE_COLUMNS,
    offered_products,
    get_offered_products,
    with_receipts_and_sales,
)
from shelfkin.assortments.tagging import enrich_member_sales
from shelfkin.assortments.weekly import (
    ids_of,
    labels_of,
    list_assortments,
    number_assortments,
    number_from_ids,
)
from shelfkin.concurrency import side_by_side
from shelfkin.plans.stages import StageRunner
from shelfkin.sales.till import sales_by_store_week
from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.sources.scratch import new_scratch_path, write_table
from shelfkin.sources.tables import TableLocations
from shelfkin.supply.hierarchy import sku_hierarchy
from shelfkin.supply.inventory import inventory_buckets
from shelfkin.supply.products import with_item_attributes
from shelfkin.supply.receipts import receipts_weekly

_LEVEL_COLUMNS = ("assortment_level",)
_SKU_HIERARCHY_COLUMNS = ("sku_id", "div_nbr", "ln_nbr", "cls_nbr")


def prepare_enriched_sales(
    runner: StageRunner,
    tables: TableLocations,
    scope: Scope,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Write every preparation stage and return the enriched sales from the final stage."""
    spark = runner.spark
    receipts, inventory = side_by_side(
        spark,
        partial(
            runner.table, "receipts", lambda: receipts_weekly(spark, tables, scope)
        ),
        partial(
            runner.table, "inventory", lambda: inventory_buckets(spark, tables, scope)
        ),
    )

    def build_wide_table() -> DataFrame:
        movements = with_receipts_and_sales(
            inventory, receipts, sales_by_store_week(spark, tables, scope)
        )
        # Join the master tables first, so the large fact table is joined only once, on numeric keys.
        skus = with_item_attributes(
            sku_hierarchy(spark, tables, scope)
            .select(*_SKU_HIERARCHY_COLUMNS)
            .distinct(),
            tables,
        )
        skus = skus.withColumnsRenamed(
            {name: f"master_{name}" for name in _SKU_HIERARCHY_COLUMNS}
        )
        join_conditions = [
            col(name).eqNullSafe(col(f"master_{name}"))
            for name in _SKU_HIERARCHY_COLUMNS
        ]
        return movements.join(skus, join_conditions).select(*WIDE_COLUMNS)

    wide_df = runner.table("inventory_week_product", build_wide_table)
    assortments = runner.table(
        "assortments",
        lambda: list_assortments(get_offered_products(wide_df, tables, scope)),
        _LEVEL_COLUMNS,
    )

    def build_assortment_ids() -> DataFrame:
        return (
            number_assortments(assortments)
            if ids is None
            else ids_of(number_from_ids(assortments, ids))
        )

    labels = labels_of(
        number_from_ids(
            assortments,
            runner.table("assortment_ids", build_assortment_ids, _LEVEL_COLUMNS),
        )
    )
    return runner.table(
        "member_sales_enriched", lambda: enrich_member_sales(labels, tables, scope)
    )


def member_sales_enriched(
    spark: SparkSession,
    tables: TableLocations,
    out_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Run the whole preparation into ``out_dir``, replacing earlier output, and return the enriched sales.

    Each is a member's summed sale with the label, at four levels, of what the store offered that week.
    Assortments are numbered afresh, unless ``ids`` from a register keep their labels the same across runs.
    """
    runner = StageRunner(spark, out_dir or new_scratch_path(spark, "preparation"))
    enriched = prepare_enriched_sales(runner, tables, scope, ids)
    runner.close()
    return enriched


def store_assortments(
    spark: SparkSession,
    tables: TableLocations,
    out_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write and return the weekly product lists of every store, partitioned by level."""
    assortments = list_assortments(offered_products(spark, tables, scope))
    return write_table(
        assortments, out_dir or new_scratch_path(spark, "assortments"), _LEVEL_COLUMNS
    )


def assortment_ids(
    spark: SparkSession,
    tables: TableLocations,
    out_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write the prefix and deterministic ID of every distinct assortment, partitioned by level."""
    ids = number_assortments(list_assortments(offered_products(spark, tables, scope)))
    return write_table(
        ids, out_dir or new_scratch_path(spark, "assortment-ids"), _LEVEL_COLUMNS
    )
