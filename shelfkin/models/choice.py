"""A discrete choice model that estimates product attractiveness from members' choices among available products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, struct

from shelfkin.assortments.choices import ChoiceSetInputs, load_choice_set_inputs
from shelfkin.assortments.levels import SALES_SHELF
from shelfkin.operators.joins import lookup_join
from shelfkin.operators.logit import fit_utilities
from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.sources.scratch import materialize, new_scratch_path, write_table
from shelfkin.sources.tables import TableLocations

# A product id encodes its division and season code, so products in different markets never compete.
_MARKET_KEY = ("div_no", "season")


def build_choice_sets(inputs: ChoiceSetInputs) -> DataFrame:
    """Return choice counts per assortment and product, for assortments with at least two products.

    Purchase occasions with the same product-level assortment id have the same options, so they are aggregated
    by that id instead of expanding a choice set for each occasion.
    """
    choices = inputs.purchases.join(
        inputs.options, [*SALES_SHELF, "prod_id"], "left_semi"
    ).distinct()
    choices = materialize(
        choices.withColumnRenamed("assortment_id_prod", "menu"), "picks"
    )
    occasions = choices.groupBy("menu", "member_id", *SALES_SHELF).count()
    choice_set_stats = occasions.groupBy("menu").agg(
        count("*").alias("occasions"),
        F.sum("count").alias("choices"),
        F.min(struct(*SALES_SHELF)).alias("example"),
    )
    multi_product_shelves = (
        inputs.options.groupBy(*SALES_SHELF).count().where(col("count") >= 2)
    )
    representative_shelves = choice_set_stats.select("*", "example.*").join(
        multi_product_shelves, list(SALES_SHELF), "left_semi"
    )
    choice_counts = choices.groupBy("menu", "prod_id").agg(count("*").alias("wins"))
    return (
        lookup_join(inputs.options, representative_shelves, SALES_SHELF, "inner")
        .join(choice_counts, ["menu", "prod_id"], "left")
        .select(
            *_MARKET_KEY,
            "menu",
            col("prod_id").alias("option"),
            "occasions",
            "choices",
            "wins"
        )
        .fillna(0, "wins")
    )


def assortment_choice_model(
    spark: SparkSession,
    tables: TableLocations,
    out_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return how often each product was offered and chosen, and its ``attractiveness``, exp(utility).

    Within a choice set, a product's choice probability is proportional to its attractiveness. The fitted
    utilities are written to ``out_dir``.
    """
    choice_sets = materialize(
        build_choice_sets(load_choice_set_inputs(spark, tables, scope)), "menus"
    )
    counts = choice_sets.groupBy("option").agg(
        F.sum("occasions").alias("times_offered"), F.sum("wins").alias("times_chosen")
    )
    fitted = counts.join(
        fit_utilities(choice_sets, _MARKET_KEY), "option"
    ).withColumnRenamed("option", "prod_id")
    saved = write_table(fitted, out_dir or new_scratch_path(spark, "utilities"))
    return saved.withColumn("attractiveness", exp("utility")).drop("utility")
