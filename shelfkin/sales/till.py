"""Filter point-of-sale (POS) lines to sales and aggregate them by store and week.

Joining to master tables with duplicate keys fans each line out to one row per combination of matches.
To get the same totals without the fan-out, the master tables are deduplicated with a ``copies`` count,
and the sums are multiplied by it. This also keeps long descriptions out of the sales aggregations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from shelfkin.functions.sums import sum_columns
from shelfkin.operators.joins import lookup_join
from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.sources.tables import TableLocations, read_table

AMOUNT_COLUMNS = (
    "netsellamt",
    "lineitmgrosssoldamt",
    "slsmrgnamt",
    "earnamt",
    "burnamt",
)


def is_sale() -> Column:
    """Return a predicate matching sales, excluding returns and voids."""
    return col("trantypeind") == "S"


def is_sale_in_scope(scope: Scope) -> Column:
    """Return a predicate matching sales in the scope's period, chain, store formats and divisions."""
    return (
        is_sale()
        & (col("trandt") >= scope.first_sale_day)
        & (col("wknbr") > scope.fiscal_year * 100)
        & (col("chain_ind") == scope.chain)
        & col("fmtsbtyp").isin(*scope.store_formats)
        & ~col("dvsnnbr").isin(*scope.excluded_divisions)
    )


def normalized_units() -> Column:
    """Return a line's unit quantity, treating a quantity of 0 as one unit."""
    return when(col("unitqty") == 0, 1).otherwise(col("unitqty"))


def read_sales_in_scope(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Read the POS sales lines in scope, including duplicates."""
    return read_table(spark, tables, "pos_detail").where(is_sale_in_scope(scope))


def with_facility_match_count(
    lines: DataFrame, tables: TableLocations, scope: Scope
) -> DataFrame:
    """Add ``facility_copies``: the number of master rows for the line's originating facility, defaulting to 1."""
    facilities = read_table(lines.sparkSession, tables, "facilities").toDF(
        "orignlfcltynbr"
    )
    joined_lines = lookup_join(
        lines,
        _deduplicate_with_counts(facilities, "facility_copies", scope),
        ["orignlfcltynbr"],
    )
    return joined_lines.fillna(1, "facility_copies")


def count_product_variants(
    spark: SparkSession,
    tables: TableLocations,
    scope: Scope,
    item_columns: Sequence[str],
) -> DataFrame:
    """Count each combination of ``item_columns`` and ``ssn_cd`` per ``prodirlnbr``, as ``copies``."""
    product_key = col("prd_irl_no").alias("prodirlnbr")
    items = (
        read_table(spark, tables, "item_master")
        .select(product_key, *item_columns)
        .dropna(subset="prodirlnbr")
    )
    season_codes = (
        read_table(spark, tables, "product_seasons")
        .select(product_key, "ssn_cd")
        .dropna(subset="prodirlnbr")
    )
    match_count = coalesce("item_copies", lit(1)) * coalesce("code_copies", lit(1))
    return (
        _deduplicate_with_counts(items, "item_copies", scope)
        .join(
            _deduplicate_with_counts(season_codes, "code_copies", scope),
            "prodirlnbr",
            "full",
        )
        .select("prodirlnbr", *item_columns, "ssn_cd", match_count.alias("copies"))
    )


def with_product_match_count(
    sales: DataFrame, tables: TableLocations, scope: Scope
) -> DataFrame:
    """Add ``copies``: the product's total number of item and season row combinations, defaulting to 1."""
    variants = count_product_variants(sales.sparkSession, tables, scope, [])
    return lookup_join(
        sales,
        variants.groupBy("prodirlnbr").agg(*sum_columns("copies")),
        ["prodirlnbr"],
    ).fillna(1, "copies")


def aggregate_units_sold(
    spark: SparkSession,
    tables: TableLocations,
    scope: Scope,
    group_columns: Sequence[str],
) -> DataFrame:
    """Sum in-scope units by ``group_columns`` as ``sold_qty``, before product master fan-out is applied."""
    lines = with_facility_match_count(
        read_sales_in_scope(spark, tables, scope), tables, scope
    )
    renamed_lines = lines.withColumnsRenamed({"locnnbr": "store", "itmnbr": "item"})
    return renamed_lines.groupBy(*group_columns).agg(
        F.sum(normalized_units() * col("facility_copies")).alias("sold_qty")
    )


def aggregate_sales_by_item(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run ``aggregate_units_sold`` by week, store, SKU, product and item."""
    return aggregate_units_sold(
        spark,
        tables,
        scope,
        ["wknbr", "store", "trantypeind", "skuid", "prodirlnbr", "item"],
    )


def sales_by_store_week(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return units sold to all customers by week, store and SKU, for each product description and season code."""
    key_columns = (
        "wknbr",
        "store",
        "trantypeind",
        "cls_ds",
        "skuid",
        "prodirlnbr",
        "item",
        "item_dsc",
        "ssn_cd",
    )
    variants = count_product_variants(spark, tables, scope, ["cls_ds", "prd_ds"])
    return (
        aggregate_sales_by_item(spark, tables, scope)
        .join(variants, "prodirlnbr", "left")
        .withColumns(
            {
                "item_dsc": col("prd_ds"),
                "sold_qty": col("sold_qty") * coalesce("copies", lit(1)),
            }
        )
        .select(*key_columns, "sold_qty")
    )


def _deduplicate_with_counts(
    master: DataFrame, count_column: str, scope: Scope
) -> DataFrame:
    count = F.count("*") if scope.count_master_repeats else lit(1).cast("bigint")
    return master.groupBy(*master.columns).agg(count.alias(count_column))
