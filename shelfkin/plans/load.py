"""Load edge CSV files into typed warehouse tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, struct, to_json, when

from shelfkin.slices import SliceKey, Slices, make_slice_key
from shelfkin.sources.layouts import EDGE_FILES, EDGE_TABLE, FROM_HEADERS
from shelfkin.sources.sliced import Layout

# Analysts query the two finest levels only.
DEFAULT_LOAD_SLICES = Slices(levels=("class", "line"))


def load_edges(
    spark: SparkSession,
    edges_dir: str,
    out_dir: str,
    slices: Slices = DEFAULT_LOAD_SLICES,
    layout: Layout = EDGE_FILES,
) -> int:
    """Overwrite the given slices of the edge table from their files and return the number of edges.

    A malformed row, or a file outside the slice directories, fails the load and leaves the table unchanged.
    """
    return _load_edge_files(
        layout.read(spark, edges_dir).where(slices.condition()), out_dir, slices.keys()
    )


def load_edge_paths(
    spark: SparkSession,
    paths: Mapping[str, SliceKey],
    out_dir: str,
    layout: Layout = EDGE_FILES,
) -> int:
    """Load edges like ``load_edges``, from a mapping of arbitrary file or directory paths to slice keys."""
    paths = {path: make_slice_key(*key) for path, key in paths.items()}
    return _load_edge_files(layout.read_paths(spark, paths), out_dir, paths.values())


def _load_edge_files(
    raw_edges: DataFrame, out_dir: str, slice_keys: Iterable[SliceKey]
) -> int:
    edges = raw_edges.withColumnsRenamed(FROM_HEADERS)
    distance = col("jaccard_distance")
    is_valid = (
        col("entity_a").isNotNull()
        & col("entity_b").isNotNull()
        & distance.between(0, 1)
    )
    validation_error = raise_error(
        concat(lit("malformed edge: "), to_json(struct(*edges.columns)))
    )
    validated_edges = edges.withColumn(
        "jaccard_distance", when(is_valid, distance).otherwise(validation_error)
    )
    # A file holds one slice, so the task that reads it can write its rows without a shuffle.
    return EDGE_TABLE.replace(validated_edges, out_dir, slice_keys, is_balanced=True)
