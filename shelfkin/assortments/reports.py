"""Reports on assortment changes, ageing, similarity and sales performance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    inline,
    lit,
    struct,
)

from shelfkin.assortments.offers import offered_products
from shelfkin.assortments.tagging import enrich_member_sales, sales_measures
from shelfkin.assortments.weekly import store_assortment_labels
from shelfkin.operators.sets.item_sets import ItemSets
from shelfkin.operators.sets.nearest import find_nearest_neighbours
from shelfkin.operators.sets.overlaps import Overlaps
from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.sources.scratch import materialize
from shelfkin.sources.tables import TableLocations
from shelfkin.supply.calendar import read_fiscal_weeks


def assortment_week_changes(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the products added, dropped and kept week over week, per store and division."""
    # Emit each offer twice to avoid a self-join: as current in its own week and as previous in the next.
    presence_records = array(
        struct(col("wk_nbr"), lit(True).alias("is_present")),
        struct(col("next_week").alias("wk_nbr"), lit(False).alias("is_present")),
    )
    in_current_week = col("now")
    in_previous_week = col("before")
    return (
        offered_products(spark, tables, scope)
        .dropna(subset=["locn_nbr", "div_nbr"])
        .join(read_fiscal_weeks(spark, tables), "wk_nbr")
        .select("locn_nbr", "div_nbr", "prd_irl_no", inline(presence_records))
        .dropna(subset="wk_nbr")
        .groupBy("locn_nbr", "div_nbr", "wk_nbr", "prd_irl_no")
        .agg(
            bool_or("is_present").alias("now"),
            bool_or(~col("is_present")).alias("before"),
        )
        .groupBy("locn_nbr", "div_nbr", "wk_nbr")
        .agg(
            count_if(~in_previous_week).alias("added"),
            count_if(~in_current_week).alias("dropped"),
            count_if(in_current_week & in_previous_week).alias("kept"),
            (1 - count_if(in_current_week & in_previous_week) / count("*")).alias(
                "jaccard_distance"
            ),
        )
    )


def assortment_spells(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find runs of consecutive weeks in which a store offered the same assortment."""
    partition_keys = ("assortment_level", "locn_nbr", "div_nbr", "label")
    # Gaps and islands: the week index minus its dense rank is constant across consecutive weeks.
    spell_id = col("week_index") - dense_rank().over(
        Window.partitionBy(*partition_keys).orderBy("week_index")
    )
    return (
        store_assortment_labels(spark, tables, scope)
        .dropna(subset="locn_nbr")
        .join(read_fiscal_weeks(spark, tables), "wk_nbr")
        .withColumn("spell", spell_id)
        .groupBy(*partition_keys, "spell")
        .agg(
            F.min("wk_nbr").alias("first_week"),
            F.max("wk_nbr").alias("last_week"),
            (F.max("week_index") - F.min("week_index") + 1)
            .cast("bigint")
            .alias("week_count"),
        )
        .drop("spell")
    )


def nearest_store_by_range(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find each store's best control store per week: the other store with the most similar product range."""
    offers = (
        offered_products(spark, tables, scope)
        .select("wk_nbr", "locn_nbr", "prd_irl_no")
        .dropna()
    )
    product_sets = ItemSets.of(
        materialize(offers, "ranges"), ["wk_nbr"], "locn_nbr", "prd_irl_no"
    )
    control_stores = find_nearest_neighbours(
        Overlaps(product_sets), 1
    ).withColumnRenamed("entity_a", "entity")
    return (
        product_sets.entities()
        .join(control_stores, list(product_sets.owner), "left")
        .select("wk_nbr", "entity", "size", "entity_b", "jaccard_distance")
        .withColumnsRenamed(
            {"entity": "locn_nbr", "size": "product_count", "entity_b": "nearest_store"}
        )
    )


def assortment_performance(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute member sales per store-week on offer for each product-level assortment, including unsold ones."""
    labels = store_assortment_labels(spark, tables, scope)
    exposure = (
        labels.where((col("assortment_level") == "prod") & col("locn_nbr").isNotNull())
        .groupBy("div_nbr", "label")
        .agg(
            count_distinct("locn_nbr", "wk_nbr").alias("store_weeks"),
            count_distinct("locn_nbr").alias("store_count"),
        )
    )
    sales = (
        enrich_member_sales(labels, tables, scope)
        .groupBy(
            col("div_no").alias("div_nbr"), col("assortment_id_prod").alias("label")
        )
        .agg(*sales_measures())
    )
    return (
        exposure.join(sales, ["div_nbr", "label"], "left")
        .withColumns(
            {
                name: coalesce(name, lit(0))
                for name in ("member_count", "units", "net_sales")
            }
        )
        .withColumn("units_per_store_week", col("units") / col("store_weeks"))
    )


def aged_range_share(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count current, aged and special products per store, week and division, and compute the aged share.

    A product with several season codes is counted once, with precedence current, then aged, then special.
    """
    group_keys = ("locn_nbr", "wk_nbr", "div_nbr")
    is_current = col("current")
    is_aged = col("aged") & ~col("current")
    return (
        offered_products(spark, tables, scope)
        .groupBy(*group_keys, "prd_irl_no")
        .agg(
            *(
                bool_or(col("season_correspondence") == status).alias(status)
                for status in ("current", "aged")
            )
        )
        .groupBy(*group_keys)
        .agg(
            count_if(is_current).alias("current_products"),
            count_if(is_aged).alias("aged_products"),
            count_if(~is_current & ~is_aged).alias("special_products"),
            (count_if(is_aged) / count("*")).alias("aged_share"),
        )
    )
