"""Ranks and running totals within groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    lit,
    row_number,
    spark_partition_id,
)

from shelfkin.sources.scratch import materialize


def top_k(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep each group's first ``k`` rows, numbered from 1 in ``rank_no``.

    Spark applies the limit in every task before the shuffle, so even a skewed group shuffles few rows.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= k)


def with_dense_rank(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add each row's ``dense_rank`` within its group, starting at 1. Group keys must not be null."""
    return _apply_cumulative_window(
        df,
        group,
        order_by,
        output_column,
        lambda window: dense_rank().over(window),
        F.max(output_column),
    )


def with_running_total(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the sum of the integer ``value`` over the group's preceding rows. Group keys must not be null."""

    def sum_preceding(window: WindowSpec) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    return _apply_cumulative_window(
        df, group, order_by, output_column, sum_preceding, F.sum(value)
    )


def _apply_cumulative_window(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
    window_func: Callable[[WindowSpec], Column],
    partition_total: Column,
) -> DataFrame:
    """Apply a cumulative window function without sorting a whole group in one task.

    Range-partitions the rows, accumulates within each partition, and adds the totals of the preceding
    partitions. Sampling the range boundaries takes an extra scan of ``df``, so it should be cheap to compute.
    """
    partitioned = df.repartitionByRange(*group, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    window = Window.partitionBy(*group, "_range").orderBy(*order_by)
    # Range boundaries are sampled, so materialize to give both reads below the same partitions.
    partial_results = materialize(
        partitioned.withColumn(output_column, window_func(window).cast("bigint")),
        "ranges",
    )

    preceding_partitions = (
        Window.partitionBy(*group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partial_results.groupBy(*group, "_range")
        .agg(partition_total.alias("_total"))
        .select(
            *group,
            "_range",
            F.sum("_total").over(preceding_partitions).alias("_offset")
        )
        .where(col("_offset").isNotNull())
    )
    # Safe to broadcast: only a partition's first group can start earlier, so each has at most one offset.
    with_offsets = partial_results.join(broadcast(offsets), [*group, "_range"], "left")
    return with_offsets.select(
        *df.columns,
        (col(output_column) + coalesce("_offset", lit(0))).alias(output_column)
    )
