"""Connected components by hooking and contraction (after Shiloach and Vishkin, 1982).

In each pass, every node takes its minimum neighbour as its parent if that neighbour has a smaller id, and each
resulting tree is contracted to one node. Two passes at least halve the number of non-isolated nodes, so even a
long chain needs only a logarithmic number of passes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from shelfkin.operators.graphs.cohorts import to_connectivity_graph, deduplicate_edges
from shelfkin.operators.graphs.graph import Graph
from shelfkin.operators.graphs.messages import aggregate_messages, compute_degrees
from shelfkin.operators.joins import lookup_join
from shelfkin.sources.scratch import IterationCheckpoint, materialize


def connected_components(graph: Graph) -> DataFrame:
    """Return each node's ``component``, identified by its minimum node id, and the ``component_size``."""
    edges = to_connectivity_graph(graph).links.where(col("src") > col("dst"))
    roots = find_min_reachable_nodes(edges, graph.group)
    labelled = graph.nodes.join(roots, graph.key, "left").withColumn(
        "component", coalesce("least", "node")
    )
    component_key = [*graph.group, "component"]
    sizes = roots.groupBy(*graph.group, col("least").alias("component")).agg(
        count("*").alias("others")
    )
    size = coalesce("others", lit(0)) + 1
    return lookup_join(labelled, sizes, component_key).select(
        *graph.key, "component", size.alias("component_size")
    )


def find_min_reachable_nodes(
    edges: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Map each ``node`` to its minimum reachable node (``least``), omitting nodes that are their own minimum.

    ``edges`` must have ``group_cols``, ``src`` and ``dst``. One direction per edge is sufficient.
    """
    checkpoint = IterationCheckpoint(edges.sparkSession, "contracted")
    mappings: list[DataFrame] = []
    while True:
        pairs = edges.select(
            *group_cols,
            greatest("src", "dst").alias("node"),
            least("src", "dst").alias("least"),
        )
        pairs, metrics = checkpoint.save(
            pairs.where(col("node") != col("least")), links=count("*")
        )
        if not metrics["links"]:
            break
        mappings.append(
            _find_roots(
                pairs.groupBy(*group_cols, "node").agg(F.min("least").alias("least")),
                group_cols,
            )
        )
        edges = pairs.toDF(*group_cols, "src", "dst")
        for endpoint in ("src", "dst"):
            edges = _relabel_nodes(edges, endpoint, mappings[-1], group_cols)

    # Later mappings are smaller, so compose them in reverse order.
    roots = mappings.pop() if mappings else pairs
    for mapping in reversed(mappings):
        roots = materialize(
            _relabel_nodes(mapping, "least", roots, group_cols).union(roots),
            "components",
        )
    return roots


def density_clusters(graph: Graph, min_degree: int) -> DataFrame:
    """Run DBSCAN-style clustering and return each node's ``role``, ``cluster`` and ``link_count``.

    ``core`` nodes have at least ``min_degree`` edges, and each connected component of core nodes is a cluster.
    Any other node is a ``border`` node of the adjacent cluster with the smallest id, or ``noise`` if there is none.
    """
    degrees = materialize(compute_degrees(deduplicate_edges(graph)), "link-counts")
    is_core = col("link_count") >= min_degree
    clusters = connected_components(graph.among(degrees.where(is_core))).drop(
        "component_size"
    )
    clusters = materialize(clusters, "clusters")
    adjacent_clusters = aggregate_messages(graph, clusters, col("component"), F.min)
    role = (
        when(is_core, "core")
        .when(col("received").isNotNull(), "border")
        .otherwise("noise")
    )
    return (
        degrees.join(clusters, graph.key, "left")
        .join(adjacent_clusters, graph.key, "left")
        .select(
            *graph.key,
            role.alias("role"),
            coalesce("component", "received").alias("cluster"),
            "link_count",
        )
    )


def label_by_min_node(labelled: DataFrame, graph: Graph, column: str) -> DataFrame:
    """Relabel nodes sharing a ``name`` with their minimum node id, and add their count as ``<column>_size``."""
    label_key = [*graph.group, "name"]
    groups = labelled.groupBy(*label_key).agg(
        F.min("node").alias(column), count("*").alias(f"{column}_size")
    )
    return lookup_join(labelled, groups, label_key).select(
        *graph.key, column, f"{column}_size"
    )


def _find_roots(parents: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Resolve each node to its root by pointer jumping, doubling the distance covered in each iteration."""
    checkpoint = IterationCheckpoint(parents.sparkSession, "hooks")
    parents, _ = checkpoint.save(parents)
    while True:
        grandparents = _relabel_nodes(
            parents.withColumn("earlier", col("least")), "least", parents, group_cols
        )
        grandparents, metrics = checkpoint.save(
            grandparents, moved=count_if(col("least") != col("earlier"))
        )
        parents = grandparents.drop("earlier")
        if not metrics["moved"]:
            return parents


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Replace the node ids in ``column`` using ``mapping``, leaving unmapped ids unchanged."""
    joined = lookup_join(
        df, mapping.toDF(*group_cols, column, "_name"), [column, *group_cols]
    )
    return joined.withColumn(column, coalesce("_name", column)).select(*df.columns)
