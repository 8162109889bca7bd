"""Iterative graph algorithms: PageRank and hop distances from seed nodes."""

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfkin.operators.graphs.cohorts import deduplicate_edges
from shelfkin.operators.graphs.graph import Graph
from shelfkin.operators.graphs.messages import (
    exchange_messages,
    exchanges_per_checkpoint,
    aggregate_messages,
    compute_degrees,
    materialize_routes,
)
from shelfkin.sources.scratch import (
    IterationCheckpoint,
    materialize,
    observe_metrics,
    new_scratch_path,
    write_table,
)


def page_rank(
    graph: Graph, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each node's ``link_count`` and PageRank ``score``, with a relative error of at most ``tolerance``.

    Solves score = 1 - damping + damping * sum(neighbour's score / neighbour's degree). On an undirected
    graph, Chebyshev acceleration converges in about a third as many steps as power iteration. If no
    residual exceeds tolerance * (1 - damping), every score is within the tolerance.
    """
    graph = deduplicate_edges(graph)
    degrees = materialize(compute_degrees(graph), "link-counts")
    state = degrees.where(col("link_count") > 0).withColumns(
        {"score": lit(1.0), "earlier": lit(1.0)}
    )
    score = col("score")
    previous_score = col("earlier")
    power_step = 1 - damping + damping * col("received")
    weights = _chebyshev_weights(damping)
    checkpoint = IterationCheckpoint(degrees.sparkSession, "page-rank")

    routes = materialize_routes(graph)
    while True:
        for weight in itertools.islice(weights, exchanges_per_checkpoint(graph)):
            state = state.select(*graph.key, "link_count", "score", "earlier")
            state = exchange_messages(
                graph, routes, state, score / col("link_count"), F.sum
            ).withColumns(
                {
                    "score": previous_score + weight * (power_step - previous_score),
                    "earlier": score,
                    "checked": power_step,
                }
            )
        state, metrics = checkpoint.save(
            state, residual=F.max(F.abs(col("checked") - previous_score))
        )
        if (metrics["residual"] or 0) <= tolerance * (1 - damping):
            break

    isolated_nodes = degrees.where(col("link_count") == 0).withColumn(
        "score", lit(round(1 - damping, 15))
    )
    return state.select(
        *graph.key, "link_count", col("checked").alias("score")
    ).unionByName(isolated_nodes)


def compute_hop_distances(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Find each node's nearest ``seed`` (the smallest on ties) and its distance in ``hops``; null if unreachable.

    Uses breadth-first search, in which only the frontier sends messages. A neighbour of the frontier is
    unvisited unless it is in one of the last two levels.
    """
    spark, key = seeds.sparkSession, graph.key
    path = new_scratch_path(spark, "hops")
    level = graph.nodes.join(
        seeds.select(*key).distinct(), key, "left_semi"
    ).withColumn("seed", col("node"))
    previous_level = level.limit(0)
    for hops in itertools.count():
        observed_level, observation = observe_metrics(
            level.withColumn("hops", lit(hops)), nodes=count("*")
        )
        frontier = write_table(observed_level, f"{path}/level={hops}")
        if not observation.get["nodes"]:
            visited = spark.read.schema(frontier.schema).parquet(path)
            return graph.nodes.join(visited, key, "left").select(*key, "hops", "seed")
        neighbours = aggregate_messages(
            graph, frontier, col("seed"), F.min
        ).withColumnRenamed("received", "seed")
        level = neighbours.join(
            frontier.select(*key).union(previous_level.select(*key)), key, "left_anti"
        )
        previous_level = frontier


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield the Chebyshev acceleration weight for each iteration (Golub and Varga, 1961)."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
