"""Community detection by weighted label propagation (Raghavan, Albert and Kumara, 2007)."""

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfkin.operators.graphs.cohorts import with_additive_weights
from shelfkin.operators.graphs.components import label_by_min_node
from shelfkin.operators.graphs.graph import Graph
from shelfkin.operators.graphs.messages import (
    exchanges_per_checkpoint,
    aggregate_messages,
    send_messages,
    materialize_routes,
)
from shelfkin.operators.joins import lookup_join, union_by_name
from shelfkin.operators.ranking import top_k
from shelfkin.sources.scratch import IterationCheckpoint, materialize

log = logging.getLogger(__name__)

# Weights are scaled to integers before summing, so that ties don't depend on row order.
_VOTES_PER_WEIGHT = 1000
# Each node pseudo-randomly skips its update in one out of this many steps.
_SKIP_MOVE_MODULUS = 8


def label_communities(graph: Graph, calm_share: float = 0.05) -> DataFrame:
    """Return each node's ``community``, identified by its minimum node id, and the ``community_size``.

    Nodes repeatedly adopt the label with the highest total edge weight among their neighbours, until convergence.
    Labels propagate only along edges, so a community never spans components. Cohorts contribute the same votes as
    the edges they represent, so they don't affect the result. Neither does ``calm_share``: once the fraction of
    unconverged nodes is at most this value, votes are recounted incrementally, only where they may have changed.
    """
    vote_graph = with_additive_weights(graph, ceil(col("weight") * _VOTES_PER_WEIGHT))
    routes = materialize_routes(vote_graph)
    labels = vote_graph.linked_nodes().withColumn("label", col("node"))
    checkpoint = IterationCheckpoint(graph.nodes.sparkSession, "communities")
    steps = itertools.count()
    is_incremental = False
    while True:
        for step in itertools.islice(
            steps, 1 if is_incremental else exchanges_per_checkpoint(vote_graph)
        ):
            if is_incremental:
                labels = _update_active_labels(vote_graph, routes, labels, step)
            else:
                labels = _update_labels(
                    vote_graph,
                    _count_label_votes(
                        vote_graph, routes, labels.select(*graph.key, "label")
                    ),
                    step,
                )
        labels, metrics = checkpoint.save(
            labels, unsettled=count_if("is_unsettled"), nodes=count("*")
        )
        log.info("%d nodes unsettled after %d steps", metrics["unsettled"], step)
        if not metrics["unsettled"]:
            break
        is_incremental = metrics["unsettled"] <= calm_share * metrics["nodes"]

    labelled = graph.nodes.join(labels, graph.key, "left")
    return label_by_min_node(
        labelled.withColumn("name", coalesce("label", "node")), graph, "community"
    )


def _update_active_labels(
    graph: Graph, routes: DataFrame, labels: DataFrame, step: int
) -> DataFrame:
    """Run one step for unconverged nodes and their neighbours only. Other nodes' votes and labels can't change."""
    unconverged = materialize(
        labels.where("is_unsettled").select(*graph.key), "unsettled"
    )
    neighbours = aggregate_messages(graph, unconverged, lit(1), F.min).select(
        *graph.key
    )
    active_nodes = materialize(unconverged.union(neighbours).distinct(), "stirred")
    incoming = lookup_join(
        routes,
        active_nodes.withColumnRenamed("node", "dst"),
        ["dst", *graph.group],
        "left_semi",
    )
    votes = _count_label_votes(
        graph,
        materialize(incoming, "incoming"),
        labels.select(*graph.key, "label"),
        active_nodes,
    )
    return union_by_name(
        _update_labels(graph, votes, step),
        labels.join(active_nodes, graph.key, "left_anti"),
    )


def _count_label_votes(
    graph: Graph,
    routes: DataFrame,
    labels: DataFrame,
    active_nodes: DataFrame | None = None,
) -> DataFrame:
    """Sum each node's ``votes`` for its current ``label`` and for every candidate label that could win.

    If ``routes`` is filtered to a subset of destination nodes, pass that subset as ``active_nodes``.
    """

    def sum_votes(messages: DataFrame) -> DataFrame:
        aggregations = F.sum("weight").alias("votes"), bool_or(
            col("src") == col("node")
        ).alias("is_current")
        return (
            messages.groupBy(*graph.key, "label")
            .agg(*aggregations)
            .fillna({"votes": 0, "is_current": False})
        )

    messages = (
        send_messages(graph, routes, labels)
        .withColumnRenamed("node", "src")
        .withColumnRenamed("dst", "node")
    )
    if not graph.cohorts:
        return sum_votes(messages)

    members = graph.cohorts.members
    self_loop_weight = when(col("src") == col("dst"), col("weight"))
    label_counts = (
        members.join(labels, graph.key)
        .groupBy(col("cohort").alias("src"), "label")
        .count()
    )
    cohort_votes = lookup_join(
        label_counts, graph.cohorts.links, ["src"], "inner"
    ).groupBy(col("dst").alias("cohort"), "label")
    cohort_votes = cohort_votes.agg(
        F.sum(col("weight") * col("count")).alias("wholesale"),
        F.max(self_loop_weight).alias("own_vote"),
    )
    cohort_votes = materialize(cohort_votes, "cohort-votes")
    # A label with no node-level votes can win only if it ranks first in the cohort, or second to the node's own label.
    top_labels = top_k(
        cohort_votes,
        ["cohort"],
        [desc("wholesale"), xxhash64("label").desc(), desc("label")],
        2,
    )
    if active_nodes is not None:
        members = members.join(active_nodes, graph.key, "left_semi")
    votes = sum_votes(
        union_by_name(
            messages,
            lookup_join(
                members, top_labels.select("cohort", "label"), ["cohort"], "inner"
            ),
        )
    )
    votes = lookup_join(
        lookup_join(votes, members, graph.key), cohort_votes, ["cohort", "label"]
    ).fillna(0, ["wholesale", "own_vote"])
    return votes.withColumn(
        "votes", expr("votes + wholesale - if(is_current, own_vote, 0)")
    )


def _update_labels(graph: Graph, votes: DataFrame, step: int) -> DataFrame:
    """Run one label propagation step.

    Labels may only decrease on even steps and increase on odd steps, so two nodes can't swap labels indefinitely.
    Pseudo-randomly skipping updates also breaks longer cycles, since a node that updates alone always increases
    the total intra-community weight.
    """
    best, current = col("best"), col("current")
    skip_update = pmod(xxhash64(lit(step), "node"), lit(_SKIP_MOVE_MODULUS)) == 0
    return (
        votes.groupBy("node", *graph.group)
        .agg(
            max_by(
                "label", struct("votes", "is_current", xxhash64("label"), "label")
            ).alias("best"),
            max_by("label", "is_current").alias("current"),
        )
        .select(
            *graph.key,
            when(skip_update, current)
            .otherwise((greatest if step % 2 else least)(best, current))
            .alias("label"),
            (best != current).alias("is_unsettled"),
        )
    )
