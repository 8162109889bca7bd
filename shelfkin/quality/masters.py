"""Master table audits: duplicate keys, hierarchy conflicts and join fan-out in sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, size, when

from shelfkin.functions.keys import (
    class_key,
    is_non_empty,
    sku_to_product_number,
    concat_sorted_distinct,
)
from shelfkin.functions.sums import total
from shelfkin.operators.joins import union_by_name
from shelfkin.sales.till import (
    normalized_units,
    read_sales_in_scope,
    with_facility_match_count,
    with_product_match_count,
)
from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.sources.tables import TableLocations, read_table

# The join key that fact tables use for each master table.
MASTER_KEYS = {
    "item_master": "prd_irl_no",
    "product_seasons": "prd_irl_no",
    "product_attributes": "prd_irl_no",
    "merch_hierarchy": "sku_id",
    "facilities": "fty_id_no",
}


def source_key_audit(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find duplicate master keys and classify each as ``repeated`` (identical rows) or ``conflicting``."""

    def find_duplicate_keys(table_name: str, key: str) -> DataFrame:
        master = _read_master_table(spark, tables, table_name, scope).dropna(subset=key)
        return (
            master.groupBy(*master.columns)
            .count()
            .groupBy(
                lit(table_name).alias("table_name"),
                col(key).cast("string").alias("key_value"),
            )
            .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
            .where(col("row_count") > 1)
        )

    finding = when(col("distinct_rows") == 1, "repeated").otherwise("conflicting")
    return union_by_name(
        *(find_duplicate_keys(name, key) for name, key in MASTER_KEYS.items())
    ).withColumn("finding", finding)


def hierarchy_conflicts(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find products mapped to multiple classes in the master tables. Their sales may not match an assortment."""
    item_class = class_key("div_no", "ln_no", "cls_no")
    sources = {
        "hierarchy_classes": (
            "merch_hierarchy",
            sku_to_product_number("sku_id"),
            class_key("div_nbr", "ln_nbr", "cls_nbr"),
        ),
        "item_classes": ("item_master", col("prd_irl_no").cast("string"), item_class),
        "attribute_classes": ("product_attributes", col("prd_irl_no"), item_class),
    }
    class_mappings = [
        _read_master_table(spark, tables, name, scope)
        .select(lit(source), product, key)
        .toDF("source", "prd_irl_no", "class")
        for source, (name, product, key) in sources.items()
    ]
    return (
        union_by_name(*class_mappings)
        .where(is_non_empty("prd_irl_no") & col("class").isNotNull())
        .groupBy("prd_irl_no")
        .agg(
            size(collect_set("class")).cast("bigint").alias("class_count"),
            *(
                concat_sorted_distinct(
                    when(col("source") == source, col("class"))
                ).alias(source)
                for source in sources
            ),
        )
        .where(col("class_count") > 1)
    )


def sales_fanout_audit(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare actual and post-join units for products whose sales fan out on duplicate master keys."""
    lines = with_facility_match_count(
        read_sales_in_scope(spark, tables, scope), tables, scope
    )
    sales = lines.groupBy("prodirlnbr", "facility_copies").agg(
        count("*").alias("lines"), total(normalized_units()).alias("units")
    )
    fanout_factor = col("facility_copies") * col("copies")
    return (
        with_product_match_count(sales, tables, scope)
        .groupBy("prodirlnbr")
        .agg(
            F.sum("lines").alias("line_count"),
            total(when(fanout_factor > 1, col("lines"))).alias("inflated_lines"),
            F.max(fanout_factor).alias("max_factor"),
            F.sum("units").alias("true_units"),
            F.sum(col("units") * fanout_factor).alias("joined_units"),
        )
        .where(col("max_factor") > 1)
    )


def _read_master_table(
    spark: SparkSession, tables: TableLocations, table_name: str, scope: Scope
) -> DataFrame:
    """Read a master table as the jobs do, filtering the merchandise hierarchy to the scope's chain."""
    master = read_table(spark, tables, table_name)
    return (
        master.where(col("chain_ind") == scope.chain)
        if table_name == "merch_hierarchy"
        else master
    )
