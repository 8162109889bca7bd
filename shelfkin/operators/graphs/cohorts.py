"""Reduce a cohort-compressed graph to what each algorithm needs. Graphs without cohorts keep their structure."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfkin.operators.graphs.graph import Cohorts, Graph, to_bidirectional_edges
from shelfkin.operators.joins import lookup_join, union_by_name, tiled_join
from shelfkin.operators.sets.item_sets import hash_item_tokens
from shelfkin.operators.sets.profiles import fingerprint
from shelfkin.sources.scratch import materialize


def to_connectivity_graph(graph: Graph) -> Graph:
    """Replace each cohort with a star centred on its minimum node, preserving the connected components."""
    if not graph.cohorts:
        return graph
    # A cohort can be empty in a subgraph. Drop its edges, as they connect no nodes.
    valid_edges = graph.with_ends(
        graph.cohorts.links, _get_cohort_leaders(graph), by="cohort"
    ).dropna()
    leader_edges = valid_edges.select(*graph.group, "src_leader", "dst_leader")
    linked_leaders = valid_edges.select(
        col("src").alias("cohort"), "src_leader"
    ).distinct()
    star_edges = lookup_join(graph.cohorts.members, linked_leaders, ["cohort"], "inner")
    new_edges = leader_edges.union(star_edges.select(*graph.key, "src_leader")).toDF(
        *graph.group, "entity_a", "entity_b"
    )
    edges = union_by_name(graph.links, to_bidirectional_edges(new_edges)).where(
        col("src") != col("dst")
    )
    return Graph(graph.group, graph.nodes, materialize(edges, "skeleton"))


def deduplicate_edges(graph: Graph) -> Graph:
    """Return the graph with each edge represented exactly once, as required for counting neighbours."""
    if not graph.cohorts:
        return graph
    cohorts, edges = _build_disjoint_cohorts(graph)
    uncovered_edges = edges.where(col("covered").isNull()).drop("covered")
    return Graph(
        graph.group, graph.nodes, materialize(uncovered_edges, "links"), cohorts
    )


def with_additive_weights(graph: Graph, weight: Column) -> Graph:
    """Reweight the graph so that each pair's node-level and cohort-level edges sum to its new ``weight``.

    ``weight`` must be a monotonically non-decreasing function of the existing weight.
    """
    node_edges = graph.links.withColumn("weight", weight)
    if not graph.cohorts:
        return replace(graph, links=node_edges)
    reweighted_cohorts = Cohorts(
        graph.cohorts.members, graph.cohorts.links.withColumn("weight", weight)
    )
    cohorts, edges = _build_disjoint_cohorts(
        replace(graph, links=node_edges, cohorts=reweighted_cohorts)
    )
    residual_edges = edges.withColumn(
        "weight", col("weight") - coalesce("covered", lit(0))
    ).where("weight > 0")
    return Graph(
        graph.group,
        graph.nodes,
        materialize(residual_edges.drop("covered"), "links"),
        cohorts,
    )


def _build_disjoint_cohorts(graph: Graph) -> tuple[Cohorts, DataFrame]:
    """Group nodes with identical cohort memberships into disjoint cohorts.

    Also returns the node-level edges, with ``covered`` set to the weight of the matching cohort edge, or null.
    """
    original = graph.cohorts
    memberships = original.members.select(
        *graph.key, *hash_item_tokens("cohort")
    ).groupBy(*graph.key)
    members = materialize(memberships.agg(fingerprint().alias("cohort")), "cohorts")
    mapping = (
        original.members.withColumnRenamed("cohort", "part")
        .join(members, graph.key)
        .select("cohort", "part")
    )
    mapping = materialize(mapping.distinct(), "cohort-parts")

    edges = original.links
    for endpoint in ("src", "dst"):
        expanded = tiled_join(
            edges.withColumnRenamed(endpoint, "part"),
            mapping.withColumnRenamed("cohort", endpoint),
            ["part"],
        )
        max_weight_edges = expanded.groupBy(*graph.group, "src", "dst").agg(
            F.max("weight").alias("weight")
        )
        edges = materialize(max_weight_edges, "cohort-links")

    join_keys = ["src_cohort", "dst_cohort"]
    cohort_weights = edges.select("src", "dst", "weight").toDF(*join_keys, "covered")
    return Cohorts(members, edges), lookup_join(
        graph.with_ends(graph.links, members), cohort_weights, join_keys
    ).drop(*join_keys)


def _get_cohort_leaders(graph: Graph) -> DataFrame:
    """Return each cohort's minimum node id as its ``leader``."""
    return graph.cohorts.members.groupBy(*graph.group, "cohort").agg(
        F.min("node").alias("leader")
    )
