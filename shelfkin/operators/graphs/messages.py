"""Message passing over a graph's direct edges and cohort-level edges."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from shelfkin.operators.graphs.graph import Graph
from shelfkin.operators.joins import lookup_join, union_by_name
from shelfkin.sources.scratch import materialize

# Steps that read their input once can be chained with only linear growth of the query plan.
CHAINED_STEPS = 4

# Aggregate function for messages: ``F.sum``, which requires ``deduplicate_edges`` first, or ``F.min``,
# with which a node may also receive its own message.
MessageAggregator = Callable[[str], Column]


def aggregate_messages(
    graph: Graph, senders: DataFrame, message: Column, agg_func: MessageAggregator
) -> DataFrame:
    """Send ``message`` from ``senders`` to their neighbours and aggregate it per neighbour as ``received``."""
    messages = senders.select(*graph.key, message.alias("_message"))
    edge_messages = lookup_join(
        graph.links,
        messages.withColumnRenamed("node", "src"),
        ["src", *graph.group],
        "inner",
    )
    direct_messages = edge_messages.select(
        *graph.group, col("dst").alias("node"), "_message"
    )
    all_messages = union_by_name(
        direct_messages, *_propagate_through_cohorts(graph, messages, agg_func)
    )
    return all_messages.groupBy(*graph.key).agg(agg_func("_message").alias("received"))


def compute_degrees(graph: Graph) -> DataFrame:
    """Return each node's degree as ``link_count``. Apply ``deduplicate_edges`` to the graph first."""
    degrees = graph.nodes.join(
        aggregate_messages(graph, graph.linked_nodes(), lit(1), F.sum),
        graph.key,
        "left",
    )
    return degrees.select(*graph.key, coalesce("received", lit(0)).alias("link_count"))


def materialize_routes(graph: Graph) -> DataFrame:
    """Materialize ``node`` to ``dst`` routes: the direct edges plus an unweighted self-loop per linked node.

    The self-loop carries a node's own state forward, so a step doesn't have to read the state twice.
    """
    self_loops = graph.linked_nodes().withColumn("dst", col("node"))
    return materialize(
        union_by_name(graph.links.withColumnRenamed("src", "node"), self_loops),
        "routes",
    )


def send_messages(graph: Graph, routes: DataFrame, state: DataFrame) -> DataFrame:
    """Join each route to its source node's state. Routes of high-degree nodes are split across tasks."""
    return lookup_join(routes, state, _sort_key(graph), "inner")


def exchange_messages(
    graph: Graph,
    routes: DataFrame,
    state: DataFrame,
    message: Column,
    agg_func: MessageAggregator,
) -> DataFrame:
    """Add ``received``, the aggregate of its neighbours' non-null messages, to each linked node's ``state``."""
    state_columns = state.drop(*graph.key).columns
    is_self_loop = col("node") == col("dst")
    senders = state.withColumn("_message", message)
    direct_messages = (
        send_messages(graph, routes, senders)
        .where(is_self_loop | col("_message").isNotNull())
        .select(
            *graph.group,
            col("dst").alias("node"),
            *(when(is_self_loop, col(name)).alias(name) for name in state_columns),
            when(~is_self_loop, col("_message")).alias("_message"),
        )
    )
    all_messages = union_by_name(
        direct_messages, *_propagate_through_cohorts(graph, senders, agg_func)
    )
    state_aggs = [F.max(name).alias(name) for name in state_columns]
    return all_messages.groupBy(*_sort_key(graph)).agg(
        *state_aggs, agg_func("_message").alias("received")
    )


def exchanges_per_checkpoint(graph: Graph) -> int:
    """Return the number of exchanges between checkpoints. With cohorts, each one reads the state several times."""
    return 1 if graph.cohorts else CHAINED_STEPS


def _propagate_through_cohorts(
    graph: Graph, senders: DataFrame, agg_func: MessageAggregator
) -> list[DataFrame]:
    """Aggregate messages per cohort, send them along cohort edges and fan them out to the destination's members."""
    if not graph.cohorts:
        return []
    members = graph.cohorts.members
    cohort_edges = graph.cohorts.links
    message_agg = agg_func("_message").alias("_message")
    member_messages = members.join(
        senders.select(*graph.key, "_message").dropna(), _sort_key(graph)
    )
    outgoing = member_messages.groupBy(col("cohort").alias("src")).agg(message_agg)
    incoming = (
        lookup_join(cohort_edges, outgoing, ["src"], "inner")
        .groupBy(col("dst").alias("cohort"))
        .agg(message_agg)
    )
    message_dfs = [lookup_join(members, incoming, ["cohort"], "inner")]
    if agg_func is F.sum:
        # In a cohort with a self-loop, each member's sum includes its own message, so subtract it.
        cliques = cohort_edges.where(col("src") == col("dst")).select(
            col("src").alias("cohort")
        )
        message_dfs.append(
            member_messages.join(cliques, "cohort").withColumn(
                "_message", -col("_message")
            )
        )
    return [df.drop("cohort") for df in message_dfs]


def _sort_key(graph: Graph) -> list[str]:
    """Return the key columns with the highest-cardinality one first, which Spark sorts fastest."""
    return ["node", *graph.group]
