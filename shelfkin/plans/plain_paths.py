"""File-based jobs for feature files outside the partitioned slice layout, such as ``class_105_fw.csv``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfkin.operators.sets.minhash import DEFAULT_MINHASH, MinHash
from shelfkin.plans.load import load_edge_paths
from shelfkin.similarity.pairs import edges
from shelfkin.similarity.sets import build_sets_by_slice
from shelfkin.slices import SliceKey, make_slice_key
from shelfkin.sources.layouts import EDGE_FILES, EDGE_TABLE, FEATURE_FILES, TO_HEADERS
from shelfkin.sources.sliced import Layout


def build_edges_from_paths(
    spark: SparkSession,
    source_paths: Mapping[str, SliceKey],
    out_dir: str,
    minhash: MinHash | None = DEFAULT_MINHASH,
    max_distance: float | None = None,
    layout: Layout = FEATURE_FILES,
) -> DataFrame:
    """Compute member edges from a mapping of file or directory paths to slice keys, and return the edge table.

    Each slice's edges are written to a directory like ``out_dir/class_105_fw_jaccard.csv``, then loaded into the
    table at ``out_dir/edges``, leaving its other slices unchanged. Nothing is written if a path or slice is missing.
    """
    source_paths = {path: make_slice_key(*key) for path, key in source_paths.items()}
    pairs = edges(
        build_sets_by_slice(layout.read_paths(spark, source_paths)),
        minhash,
        max_distance,
    )
    target_paths = {
        f"{out_dir}/{'_'.join(map(str, key))}_jaccard.csv": key
        for key in source_paths.values()
    }
    EDGE_FILES.write_paths(pairs.withColumnsRenamed(TO_HEADERS), target_paths)
    load_edge_paths(spark, target_paths, f"{out_dir}/edges")
    return EDGE_TABLE.read(spark, f"{out_dir}/edges")
