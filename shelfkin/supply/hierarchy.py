"""The merchandise hierarchy, filtered to the configured scope."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, exists, lit

from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.sources.tables import TableLocations, read_table

# A SKU's hierarchy path: group, vertical business, division, line, subline and class.
HIERARCHY_COLUMNS = ("gro_nbr", "vbs_nbr", "div_nbr", "ln_nbr", "sbl_nbr", "cls_nbr")
_DIVISION_HIERARCHY_COLUMNS = (
    "gro_nbr",
    "gro_desc",
    "ctg_nbr",
    "ctg_desc",
    "vbs_nbr",
    "vbs_desc",
    "div_nbr",
    "div_desc",
)


def read_divisions_in_scope(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the divisions of business units whose name contains any of the scope's keywords."""
    keywords = array(*map(lit, scope.unit_keywords))
    has_keyword = exists(keywords, lambda keyword: col("soar_nm").contains(keyword))
    return (
        read_table(spark, tables, "business_units")
        .where(has_keyword)
        .select(col("div_no").alias("div_nbr"))
    )


def hierarchy_select(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the distinct paths from the scope's merchandise group to in-scope divisions, across all chains."""
    divisions = read_divisions_in_scope(spark, tables, scope)
    group_hierarchy = read_table(spark, tables, "merch_hierarchy").where(
        col("gro_nbr") == scope.group
    )
    return (
        group_hierarchy.join(divisions, "div_nbr", "left_semi")
        .select(*_DIVISION_HIERARCHY_COLUMNS)
        .distinct()
    )


def sku_hierarchy(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the distinct hierarchy paths of all SKUs in the scope's chain and group.

    The result covers the whole group if any of its divisions is in scope, and is empty otherwise.
    """
    groups = hierarchy_select(spark, tables, scope).select("gro_nbr").distinct()
    return (
        read_table(spark, tables, "merch_hierarchy")
        .where((col("chain_ind") == scope.chain) & (col("gro_nbr") == scope.group))
        # Safe to broadcast: the scope has a single group, so there is at most one row.
        .join(broadcast(groups), "gro_nbr", "left_semi")
        .select(*HIERARCHY_COLUMNS, "sku_id")
        .distinct()
    )
