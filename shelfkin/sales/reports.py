"""Reports on shopping trips and member reach."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
)

from shelfkin.functions.sums import sum_columns
from shelfkin.sales.till import AMOUNT_COLUMNS, is_sale, read_sales_in_scope
from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.sources.tables import TableLocations, read_table

# 2 ** 14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def sales_trips(
    spark: SparkSession, tables: TableLocations, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate trips, units, sales, margin and loyalty value per store, week and division.

    A trip is a distinct (loyalty card, date) pair; lines without a card contribute only to the sums.
    """
    return (
        read_sales_in_scope(spark, tables, scope)
        .groupBy(col("locnnbr").alias("store"), "wknbr", "dvsnnbr")
        .agg(
            count_distinct("lyltycardnbr", "trandt").alias("trips"),
            *sum_columns("unitqty", *AMOUNT_COLUMNS)
        )
    )


def approx_member_reach(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Estimate weekly and cumulative distinct member counts per division.

    The cumulative count merges the weekly HyperLogLog sketches, so card numbers are never shuffled.
    """
    weekly_sketches = (
        read_table(spark, tables, "pos_detail")
        .where(is_sale())
        .dropna(subset=["lyltycardnbr", "dvsnnbr", "wknbr"])
        .groupBy("dvsnnbr", "wknbr")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("lyltycardnbr", _SKETCH_BITS).alias("week"),
        )
    )
    cumulative_window = (
        Window.partitionBy("dvsnnbr")
        .orderBy("wknbr")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return weekly_sketches.withColumn(
        "to_date", hll_union_agg("week").over(cumulative_window)
    ).select(
        "dvsnnbr",
        "wknbr",
        "line_count",
        _estimate_distinct_count("week").alias("week_members"),
        _estimate_distinct_count("to_date").alias("members_to_date"),
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch.

    The self-union makes the estimate depend only on the registers, so input row order doesn't affect it.
    """
    return hll_sketch_estimate(hll_union(sketch_column, sketch_column))
