"""Skew-tolerant joins that spread hot keys across many tasks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shelfkin.sources.scratch import materialize_with_metrics

# Rows per side in one tile of a many-to-many join, so that a tile yields about a million pairs.
TILE_ROWS = 1000
_PAIRS_PER_TASK = 20_000_000
_MAX_TASKS = 100_000


def reset_planner_partitioning(df: DataFrame) -> DataFrame:
    """Hide a DataFrame's partitioning from the planner by passing its rows through a generator expression.

    Adaptive query execution (AQE) splits a skewed partition only if no downstream step relies on the partitioning.
    """
    return df.select(inline(array(struct(*df.columns))))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, allowing AQE to split hot keys.

    Skew handling requires both sides to come directly from a shuffle, and a table just aggregated by the
    join key wouldn't be shuffled again. Spark still broadcasts a lookup table below its size threshold.
    """
    return df.join(reset_planner_partitioning(lookup_df), list(on), how)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Aggregating the union replaces a full outer join of aggregates, with one shuffle and no hot keys.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a null-safe ``left_semi`` or ``left_anti`` join on all columns of ``keys_df``."""
    renamed_keys = keys_df.toDF(*(f"_{name}" for name in keys_df.columns))
    join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in keys_df.columns]
    return df.join(reset_planner_partitioning(renamed_keys), join_condition, how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    max_rows_per_key: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread their output across many tasks.

    AQE detects skew by input size, so it misses a key whose few megabytes expand into billions of rows.
    The rows of such a key are hashed into buckets on both sides, and each pair of buckets (a tile) becomes
    its own join key. Counting the keys takes an extra scan of both sides, so they should be cheap to
    compute. The scan is skipped if ``max_rows_per_key``, a known bound for both sides, fits in one tile.
    """
    join_keys = list(on)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if max_rows_per_key is None or max_rows_per_key > tile_rows:
        grid, metrics = materialize_with_metrics(
            _hot_key_grid(left, right, join_keys, tile_rows),
            "tiles",
            tiles=F.sum(col("_rows") * col("_columns")),
        )
        if metrics["tiles"]:
            left = _salt_and_replicate(
                left, grid, join_keys, own="_row", every="_column"
            )
            right = _salt_and_replicate(
                right, grid, join_keys, own="_column", every="_row"
            )
            join_keys += ["_row", "_column"]
            num_partitions = max(
                num_partitions,
                min(metrics["tiles"] * tile_rows**2 // _PAIRS_PER_TASK, _MAX_TASKS),
            )
    # An explicit partition count and join hint keep the small input from being coalesced or broadcast.
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return pairs.drop("_row", "_column")


def _hot_key_grid(
    left: DataFrame, right: DataFrame, join_keys: list[str], tile_rows: int
) -> DataFrame:
    """Return the number of salt buckets per side for each key that needs more than one tile."""
    both_sides = left.select(*join_keys, lit(True).alias("_left")).union(
        right.select(*join_keys, lit(False))
    )

    def count_buckets(is_on_side: Column) -> Column:
        return greatest(ceil(count_if(is_on_side) / tile_rows), lit(1))

    return (
        both_sides.groupBy(*join_keys)
        .agg(
            count_buckets(col("_left")).alias("_rows"),
            count_buckets(~col("_left")).alias("_columns"),
        )
        .where(col("_rows") * col("_columns") > 1)
    )


def _salt_and_replicate(
    df: DataFrame, grid: DataFrame, join_keys: list[str], own: str, every: str
) -> DataFrame:
    """Hash each row into one salt bucket on the grid's ``own`` axis and replicate it along the ``every`` axis."""
    num_buckets, num_replicas = (coalesce(f"{axis}s", lit(1)) for axis in (own, every))
    return df.join(grid, join_keys, "left").select(
        *df.columns,
        pmod(xxhash64(*df.columns), num_buckets).alias(own),
        explode(sequence(lit(0), num_replicas - 1)).alias(every),
    )
