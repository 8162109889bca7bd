"""An undirected graph with a compressed representation of dense subgraphs.

When thousands of entities share the same popular items, they form a clique. Such a group is stored
as a *cohort*, and one edge between two cohorts represents all the edges between their members.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfkin.functions.jaccard import DistanceLimit, similarity
from shelfkin.operators.joins import lookup_join, union_by_name
from shelfkin.operators.sets.close_pairs import close_pairs
from shelfkin.operators.sets.item_sets import ItemSets
from shelfkin.operators.sets.pairs import add_mirrored_pairs
from shelfkin.operators.sets.profiles import Profiles
from shelfkin.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Cohorts:
    """Sets of nodes whose edges are stored at cohort level. Both tables include the graph's group columns.

    Attributes:
        members: One row per ``node`` and ``cohort`` it belongs to.
        links: Cohort-level edges (``src``, ``dst``, ``weight``), in both directions. A self-loop
            connects all the cohort's members to each other.
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class Graph:
    """A collection of independent graphs, one per value of the ``group`` columns.

    Attributes:
        group: The columns that identify each graph.
        nodes: The group columns and ``node``, including isolated nodes.
        links: Node-level edges (group columns, ``src``, ``dst``, ``weight``), in both directions.
        cohorts: Optional cohort-level edges. These may represent the same node pair more than once.
    """

    group: tuple[str, ...]
    nodes: DataFrame
    links: DataFrame
    cohorts: Cohorts | None = None

    @classmethod
    def of_close_sets(
        cls, sets: ItemSets, group_cols: Sequence[str], limit: DistanceLimit
    ) -> "Graph":
        """Build a graph connecting entities whose sets are within ``limit``, weighted by their maximum similarity.

        ``group_cols`` may be coarser than the grouping of the sets; a match in any one subgroup then creates an edge.
        """
        nodes = sets.postings.select(
            *group_cols, col("entity").alias("node")
        ).distinct()
        pairs = (
            close_pairs(sets, limit, through_rare_items=True)
            .groupBy(*group_cols, "entity_a", "entity_b")
            .agg(F.max(similarity()).alias("weight"))
        )
        cohorts = (
            _build_profile_cohorts(sets, group_cols, limit)
            if sets.has_popular_items
            else None
        )
        return cls(
            tuple(group_cols),
            nodes,
            materialize(to_bidirectional_edges(pairs), "links"),
            cohorts,
        )

    @property
    def key(self) -> list[str]:
        """The columns that identify a node."""
        return [*self.group, "node"]

    def linked_nodes(self) -> DataFrame:
        """Return the nodes that have a node-level edge or belong to a cohort."""
        endpoints = self.links.select(*self.group, col("src").alias("node"))
        return (
            endpoints.union(self.cohorts.members.select(*self.key))
            if self.cohorts
            else endpoints
        ).distinct()

    def among(self, nodes: DataFrame) -> "Graph":
        """Return the subgraph induced by the given nodes."""
        nodes = nodes.select(*self.key)
        edges = self.links
        cohorts = self.cohorts
        for endpoint in ("src", "dst"):
            edges = lookup_join(
                edges,
                nodes.withColumnRenamed("node", endpoint),
                [*self.group, endpoint],
                "left_semi",
            )
        if cohorts:
            cohorts = Cohorts(
                cohorts.members.join(nodes, self.key, "left_semi"), cohorts.links
            )
        return Graph(self.group, nodes, edges, cohorts)

    def with_ends(
        self, edges: DataFrame, attributes: DataFrame, by: str = "node"
    ) -> DataFrame:
        """Left-join the non-key columns of ``attributes`` to both endpoints, as ``src_<name>`` and ``dst_<name>``."""
        attr_cols = attributes.drop(*self.group, by).columns
        for endpoint in ("src", "dst"):
            prefixed = attributes.withColumnsRenamed(
                {by: endpoint} | {name: f"{endpoint}_{name}" for name in attr_cols}
            )
            edges = lookup_join(edges, prefixed, [endpoint, *self.group])
        return edges


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Convert pairs of ``entity_a`` and ``entity_b`` to edges in both directions."""
    return add_mirrored_pairs(pairs).withColumnsRenamed(
        {"entity_a": "src", "entity_b": "dst"}
    )


def _build_profile_cohorts(
    sets: ItemSets, group_cols: Sequence[str], limit: DistanceLimit
) -> Cohorts | None:
    """Group sets with the same size and popular items into cohorts.

    Cohorts are connected if their popular items alone put them within ``limit``. Returns None if there are no edges.
    """
    profiles = Profiles.of(sets.where(sets.is_popular()), also_alike=["size"])
    self_pairs = (
        profiles.sets.postings.groupBy(
            *group_cols,
            col("entity").alias("entity_a"),
            col("entity").alias("entity_b"),
        )
        .agg(
            count("*").alias("shared_count"),
            (2 * F.max("size") - count("*")).alias("union_count"),
        )
        .where(limit.admits_pair())
    )
    pairs = union_by_name(close_pairs(profiles.sets, limit), self_pairs)
    edges = to_bidirectional_edges(
        pairs.select(*group_cols, "entity_a", "entity_b", similarity().alias("weight"))
    )
    edges, metrics = materialize_with_metrics(edges, "cohort-links", links=count("*"))
    if not metrics["links"]:
        return None
    members = profiles.members.select(
        *group_cols, col("entity").alias("node"), col("profile").alias("cohort")
    )
    linked_members = lookup_join(
        members,
        edges.select(col("src").alias("cohort")).distinct(),
        ["cohort"],
        "left_semi",
    )
    return Cohorts(materialize(linked_members, "cohorts"), edges)
