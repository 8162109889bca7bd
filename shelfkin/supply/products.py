"""Product master data lookups: items, product types and seasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfkin.functions.keys import class_key, line_key, sku_to_product_number
from shelfkin.functions.seasons import season_family, season_group, season_year
from shelfkin.sources.tables import TableLocations, read_table

PRODUCT_TYPE_COLUMNS = (
    "product_type",
    "ima_product_type",
    "class_product_type",
    "line_product_type",
)


def season_decode(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Decode each product's distinct season codes into season family, year and group."""
    season_code = col("ssn_cd")
    return (
        read_table(spark, tables, "product_seasons")
        .select("prd_irl_no", "ssn_cd")
        .distinct()
        .withColumns(
            {
                "season": season_family(season_code),
                "season_year": season_year(season_code),
            }
        )
        .withColumn("season1", season_group(col("season")))
    )


def with_item_attributes(skus: DataFrame, tables: TableLocations) -> DataFrame:
    """Add ``prd_irl_no``, item, price and ``PRODUCT_TYPE_COLUMNS`` to rows with a SKU and its hierarchy path.

    Each row fans out to one row per active item of its product and division, and per attribute row of that
    item. Attributes are joined through the item, so they are null for a product with no active item.
    """
    spark = skus.sparkSession
    return _join_items(
        skus,
        _read_active_items(spark, tables),
        _read_normalized_attributes(spark, tables),
    )


def with_product_types(skus: DataFrame, tables: TableLocations) -> DataFrame:
    """Like ``with_item_attributes``, but omit item and price so rows fan out only for distinct product types."""
    spark = skus.sparkSession
    active_products = (
        _read_active_items(spark, tables).select("prd_irl_no", "div_nbr").distinct()
    )
    return _join_items(
        skus, active_products, _read_normalized_attributes(spark, tables).distinct()
    )


def with_seasons(products: DataFrame, tables: TableLocations) -> DataFrame:
    """Left join decoded seasons on the string column ``prd_irl_no``, repeating each row per season code."""
    seasons = season_decode(products.sparkSession, tables)
    return products.join(
        seasons.withColumn("prd_irl_no", col("prd_irl_no").cast("string")),
        "prd_irl_no",
        "left",
    )


def read_exact_match_attributes(
    spark: SparkSession, tables: TableLocations
) -> DataFrame:
    """Return distinct ``PRODUCT_TYPE_COLUMNS`` per ``prodirlnbr``, from rows whose key is a canonical integer string."""
    product_number = col("prd_irl_no").try_cast("bigint")
    return (
        read_table(spark, tables, "product_attributes")
        .where(product_number.cast("string") == col("prd_irl_no"))
        .select(
            product_number.alias("prodirlnbr"),
            "product_type",
            "ima_product_type",
            class_key("div_no", "ln_no", "cls_no").alias("class_product_type"),
            line_key("div_no", "ln_no").alias("line_product_type"),
        )
        .distinct()
    )


def _read_active_items(spark: SparkSession, tables: TableLocations) -> DataFrame:
    items = read_table(spark, tables, "item_master").where(col("itm_purg_dt").isNull())
    return items.select(
        "prd_irl_no", col("div_no").alias("div_nbr"), "itm_no", "nat_sll_prc"
    )


def _read_normalized_attributes(
    spark: SparkSession, tables: TableLocations
) -> DataFrame:
    """Read product types by product number, ignoring zero or space padding. Unparseable numbers become null."""
    product_number = col("prd_irl_no").try_cast("bigint").alias("prd_irl_no")
    return read_table(spark, tables, "product_attributes").select(
        product_number, "product_type", "ima_product_type"
    )


def _join_items(skus: DataFrame, items: DataFrame, attributes: DataFrame) -> DataFrame:
    enriched_items = items.join(attributes, "prd_irl_no", "left").withColumn(
        "prd_irl_no", col("prd_irl_no").cast("string")
    )
    hierarchy_keys = {
        "class_product_type": class_key("div_nbr", "ln_nbr", "cls_nbr"),
        "line_product_type": line_key("div_nbr", "ln_nbr"),
    }
    products = skus.withColumn("prd_irl_no", sku_to_product_number("sku_id"))
    return products.join(enriched_items, ["prd_irl_no", "div_nbr"], "left").withColumns(
        hierarchy_keys
    )
