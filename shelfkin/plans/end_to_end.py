"""End-to-end pipeline from the warehouse source tables to the member edge table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfkin.features.tables import with_season_group
from shelfkin.operators.sets.minhash import DEFAULT_MINHASH, MinHash
from shelfkin.plans.distances import write_slice_edges
from shelfkin.plans.features import refresh_feature_tables
from shelfkin.plans.load import DEFAULT_LOAD_SLICES, load_edges
from shelfkin.plans.preparation import prepare_enriched_sales
from shelfkin.plans.stages import StageRunner
from shelfkin.scope import DEFAULT_SCOPE, Scope
from shelfkin.slices import LEVELS, Slices
from shelfkin.sources.layouts import EDGE_TABLE, FEATURE_FILES, FEATURE_TABLE
from shelfkin.sources.scratch import new_scratch_path
from shelfkin.sources.tables import TableLocations, read_table


def sources_to_edges(
    spark: SparkSession,
    tables: TableLocations,
    out_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    slices: Slices = DEFAULT_LOAD_SLICES,
    minhash: MinHash | None = DEFAULT_MINHASH,
    max_distance: float | None = None,
    resume: bool = True,
) -> DataFrame:
    """Prepare sales, build and export features, then compute, load and return the member edges for ``slices``.

    Features are stored and exported at every level. Each stage's row count is logged and recorded in
    ``out_dir/progress``. An interrupted run resumes after its last completed stage; pass
    ``resume=False`` if the sources have changed since.
    """
    edge_params = (slices, minhash, max_distance)
    stages = StageRunner(
        spark,
        out_dir or new_scratch_path(spark, "run"),
        (tables, scope, *edge_params),
        resume,
    )
    sales = with_season_group(prepare_enriched_sales(stages, tables, scope))
    business_units = read_table(spark, tables, "business_units")
    all_level_slices = replace(slices, levels=LEVELS)

    features_dir = stages.files(
        "features",
        lambda path: refresh_feature_tables(
            sales, business_units, path, all_level_slices
        ),
    )
    features = FEATURE_TABLE.read(spark, features_dir).where(
        all_level_slices.condition()
    )
    stages.files("feature_files", lambda path: FEATURE_FILES.write(features, path))
    edges_dir = stages.files(
        "edge_files", lambda path: write_slice_edges(features, path, *edge_params)
    )
    table_dir = stages.files(
        "edges", lambda path: load_edges(spark, edges_dir, path, slices)
    )
    stages.close()
    return EDGE_TABLE.read(spark, table_dir).where(slices.condition())
