"""Feature tables: units purchased per member and product-assortment pair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from shelfkin.functions.keys import concat_key
from shelfkin.functions.seasons import season_group
from shelfkin.functions.sums import sum_columns
from shelfkin.operators.joins import lookup_join
from shelfkin.slices import ALL_SLICES, SLICE_COLUMNS, SLICE_SCHEMA, Slices
from shelfkin.sources.literal import create_literal_df
from shelfkin.sources.tables import TableLocations, read_table

FEATURE_COLUMN = "product_assortment_feature"
MEMBER_KEY = (*SLICE_COLUMNS, "member_id")
# Totals above this threshold are bulk purchases, which are a weak signal of preference.
MAX_UNITS = 20

# Assortment label column for each feature level.
_LABEL_COLUMNS = {
    "class": "assortment_id_cls",
    "line": "assortment_id_line",
    "prod": "assortment_id_prod",
    "na": "assortment_id_na",
}


def feature_for_level(level: str) -> Column:
    """Build a purchase's feature key from its product and assortment. The key is null if any part is null."""
    category_columns = [
        "div_no",
        "product_type",
        *(["ln_no"] if level == "class" else []),
    ]
    return concat_key(
        "",
        *category_columns,
        "season",
        "season_correspondence",
        "prodirlnbr",
        _LABEL_COLUMNS[level],
    ).alias(FEATURE_COLUMN)


def explode_level_features(levels: Sequence[str]) -> Column:
    """Explode each row into one ``feature_level`` and feature per level, so a single scan covers all levels."""
    return inline(
        array(
            *(
                struct(lit(level).alias("feature_level"), feature_for_level(level))
                for level in levels
            )
        )
    )


def with_season_group(enriched_sales: DataFrame) -> DataFrame:
    """Add ``season1``, the only extra column needed to use enriched sales as the purchases input."""
    return enriched_sales.withColumn("season1", season_group(col("season")))


def slice_purchases(
    purchases: DataFrame, business_units: DataFrame, slices: Slices
) -> DataFrame:
    """Return each purchase's member, feature and quantity per slice. A division can map to two business units."""
    divisions = (
        business_units.where(col("soar_no").isin(*slices.units))
        .select("div_no", "soar_no")
        .distinct()
    )
    season_purchases = purchases.where(col("season1").isin(*slices.seasons))
    joined = lookup_join(season_purchases, divisions, ["div_no"], "inner")
    return joined.select(
        "soar_no",
        "season1",
        "member_id",
        "unitqty",
        explode_level_features(slices.levels),
    )


def sum_features(
    purchases: DataFrame, business_units: DataFrame, slices: Slices
) -> DataFrame:
    """Sum ``unitqty`` per slice, member and feature, without filtering the totals."""
    return (
        slice_purchases(purchases, business_units, slices)
        .groupBy(*MEMBER_KEY, FEATURE_COLUMN)
        .agg(*sum_columns("unitqty"))
    )


def with_member_count(totals: DataFrame) -> DataFrame:
    """Project to the feature table schema, adding ``membercount``: 1, or 0 if ``member_id`` is null."""
    member_count = col("member_id").isNotNull().cast("bigint").alias("membercount")
    return totals.select(*MEMBER_KEY, FEATURE_COLUMN, "unitqty", member_count)


def find_single_feature_members(totals: DataFrame) -> DataFrame:
    """Find non-null members with exactly one positive feature total in a slice, including bulk totals."""
    feature_counts = (
        totals.where(col("unitqty") > 0)
        .groupBy(*MEMBER_KEY)
        .agg(count("member_id").alias("features"))
    )
    return feature_counts.where(col("features") == 1).drop("features")


def filter_features(totals: DataFrame, max_units: int = MAX_UNITS) -> DataFrame:
    """Keep totals between 1 and ``max_units`` inclusive, excluding single-feature members."""
    in_range_totals = totals.where(col("unitqty").between(1, max_units))
    return with_member_count(
        lookup_join(
            in_range_totals,
            find_single_feature_members(totals),
            MEMBER_KEY,
            "left_anti",
        )
    )


def member_features(
    spark: SparkSession, tables: TableLocations, slices: Slices = ALL_SLICES
) -> DataFrame:
    """Build the unfiltered feature tables from the archived purchases."""
    purchases = read_table(spark, tables, "member_purchases")
    return with_member_count(
        sum_features(purchases, read_table(spark, tables, "business_units"), slices)
    )


def single_feature_members(
    spark: SparkSession, tables: TableLocations, slices: Slices = ALL_SLICES
) -> DataFrame:
    """Return members the feature job excludes from a slice because one feature is too few to infer preferences."""
    return find_single_feature_members(member_features(spark, tables, slices))


def feature_filter_funnel(
    spark: SparkSession, tables: TableLocations, slices: Slices = ALL_SLICES
) -> DataFrame:
    """Count the rows each filter removes and the usable rows remaining per slice, including empty slices."""
    totals = member_features(spark, tables, slices)
    single_feature_flags = find_single_feature_members(totals).withColumn(
        "is_single", lit(True)
    )
    outcome_conditions = {
        "not_positive": coalesce("unitqty", lit(0)) <= 0,
        "above_limit": col("unitqty") > MAX_UNITS,
        "single_feature": col("is_single"),
        "null_key": col("member_id").isNull() | col(FEATURE_COLUMN).isNull(),
        "usable": lit(True),
    }
    first_matching_outcome = coalesce(
        *(when(condition, name) for name, condition in outcome_conditions.items())
    )
    is_usable = col("fate") == "usable"
    counts = (
        lookup_join(totals, single_feature_flags, MEMBER_KEY)
        .withColumn("fate", first_matching_outcome)
        .groupBy(*SLICE_COLUMNS)
        .agg(
            count("*").alias("group_count"),
            *(count_if(col("fate") == name).alias(name) for name in outcome_conditions),
            count_distinct(when(is_usable, col("member_id"))).alias("member_count"),
            count_distinct(when(is_usable, col(FEATURE_COLUMN))).alias("feature_count"),
        )
    )
    return (
        create_literal_df(spark, slices.keys(), SLICE_SCHEMA)
        .join(counts, list(SLICE_COLUMNS), "left")
        .fillna(0)
    )
