"""Components, clusters, centrality and audiences in the member similarity network.

Each feature level has its own network. Two members share an edge if their feature sets have a
Jaccard similarity of at least 0.5 in at least one business unit and season.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfkin.functions.jaccard import DistanceLimit
from shelfkin.operators.graphs.communities import label_communities
from shelfkin.operators.graphs.components import connected_components, density_clusters
from shelfkin.operators.graphs.graph import Graph
from shelfkin.operators.graphs.traversal import compute_hop_distances, page_rank
from shelfkin.operators.sets.item_sets import ItemSets
from shelfkin.similarity.sets import read_feature_sets
from shelfkin.sources.tables import TableLocations

EDGE_DISTANCE_LIMIT = DistanceLimit.at_most(0.5)


def build_member_network(
    feature_sets: ItemSets, limit: DistanceLimit = EDGE_DISTANCE_LIMIT
) -> Graph:
    """Build one similarity graph per feature level from the members' feature sets in that level's slices."""
    return Graph.of_close_sets(feature_sets, ["feature_level"], limit)


def member_components(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Return each member's connected component, identified by its minimum member id."""
    return _with_ids(
        connected_components(build_member_network(read_feature_sets(spark, tables))),
        "component",
    )


def member_density_clusters(
    spark: SparkSession, tables: TableLocations, min_links: int = 3
) -> DataFrame:
    """Cluster members with DBSCAN. Those with at least ``min_links`` edges are core; the rest are border or noise."""
    return _with_ids(
        density_clusters(
            build_member_network(read_feature_sets(spark, tables)), min_links
        ),
        "cluster",
    )


def member_communities(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Detect communities of the most similar members within each component, using label propagation."""
    return _with_ids(
        label_communities(build_member_network(read_feature_sets(spark, tables))),
        "community",
    )


def member_centrality(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Compute each member's PageRank. High-scoring members are representative of many others."""
    return page_rank(
        build_member_network(read_feature_sets(spark, tables))
    ).withColumnRenamed("node", "member_id")


def audience_hops(
    spark: SparkSession, tables: TableLocations, seed_unit: int = 101
) -> DataFrame:
    """Return each member's nearest ``seed_unit`` customer and the hop distance to them, for cross-selling."""
    feature_sets = read_feature_sets(spark, tables)
    seeds = feature_sets.postings.where(col("soar_no") == seed_unit).withColumnRenamed(
        "entity", "node"
    )
    return _with_ids(
        compute_hop_distances(build_member_network(feature_sets), seeds), "seed"
    )


def _with_ids(nodes: DataFrame, member_column: str) -> DataFrame:
    return nodes.withColumnsRenamed(
        {"node": "member_id", member_column: f"{member_column}_id"}
    )
