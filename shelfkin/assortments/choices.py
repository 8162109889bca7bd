"""Choice sets: the products available to a member at the time of each purchase."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_contains, col, collect_set, count

from shelfkin.assortments.levels import SALES_SHELF, SHELF
from shelfkin.assortments.offers import offered_products
from shelfkin.assortments.tagging import enrich_member_sales
from shelfkin.assortments.weekly import label_offers
from shelfkin.operators.joins import tiled_join
from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.sources.scratch import materialize
from shelfkin.sources.tables import TableLocations


class ChoiceSetInputs(NamedTuple):
    """The two inputs to the choice set join, which are far smaller than its output.

    Attributes:
        purchases: ``member_id``, shelf key, label and ``prod_id`` of each enriched sale with a positive quantity.
        options: One row per shelf and distinct ``prod_id``.
    """

    purchases: DataFrame
    options: DataFrame


def load_choice_set_inputs(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> ChoiceSetInputs:
    """Load the purchases and available products for each shelf."""
    offers = materialize(offered_products(spark, tables, scope), "offers")
    purchases = enrich_member_sales(label_offers(offers), tables, scope).where(
        col("unitqty") > 0
    )
    options = offers.select(*SHELF, "prod_id").toDF(*SALES_SHELF, "prod_id").dropna()
    # Repartition by shelf before deduplicating so that options can be counted without another shuffle.
    options = options.repartition(*SALES_SHELF).distinct()
    return ChoiceSetInputs(
        purchases.select("member_id", *SALES_SHELF, "assortment_id_prod", "prod_id"),
        options,
    )


def member_choice_sets(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return every product on each shelf a member bought from, with a ``chosen`` flag."""
    purchases, options = load_choice_set_inputs(spark, tables, scope)
    # A basket holds one week's purchases from one shelf, so its size is roughly bounded by the assortment size.
    baskets = purchases.groupBy("member_id", *SALES_SHELF).agg(
        collect_set("prod_id").alias("basket")
    )
    options_with_count = options.withColumn(
        "option_count", count("*").over(Window.partitionBy(*SALES_SHELF))
    )
    is_chosen = array_contains("basket", col("prod_id")).alias("chosen")
    choice_sets = tiled_join(
        materialize(baskets, "baskets"),
        materialize(options_with_count, "options"),
        SALES_SHELF,
    )
    return choice_sets.select(
        "member_id", *SALES_SHELF, "prod_id", is_chosen, "option_count"
    )
