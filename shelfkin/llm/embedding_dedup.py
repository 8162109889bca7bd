"""Near-duplicate embedding detection using lattice LSH, verified by cosine similarity in double precision.

Identical vectors are deduplicated before the search. Most cell collisions are false positives, so candidates are
prefiltered with a compact sketch before the full vectors are joined in. Hot cells are split into blocks, and each
pair of blocks is compared with one matrix product. For each vector, this yields a link count and a single edge
that preserves the connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfkin.llm.corpus import deduplicate_by_key, read_corpus
from shelfkin.llm.lattice import LatticeHash, unit_vectors
from shelfkin.llm.sign_sketch import (
    SKETCH_COLUMNS,
    hamming_distance,
    max_hamming_distance,
    compute_sign_sketches,
)
from shelfkin.llm.tiles import local_components, compute_intersection_sizes
from shelfkin.llm.workers import map_rows
from shelfkin.operators.graphs.components import find_min_reachable_nodes
from shelfkin.operators.joins import (
    reset_planner_partitioning,
    lookup_join,
    union_by_name,
)
from shelfkin.operators.sets.item_sets import TOKEN_COLUMNS, hash_item_tokens
from shelfkin.sources.scratch import materialize
from shelfkin.sources.tables import TableLocations

_HASH_BATCH_SIZE = 256
_CELL_KEY = ["cell", "label"]
_TILE_KEY = [*_CELL_KEY, "low", "high"]


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    hashing: LatticeHash = LatticeHash(),
    block_rows: int = 512,
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, its component's minimum ID as ``component_id``, and a ``kept`` flag.

    Two rows are linked if they have the same ``label``, their ``embedding`` vectors share a cell, and their cosine
    similarity is at least ``min_cosine``. There are no false positives. ``hashing.recall(min_cosine)`` estimates
    the minimum recall, and the default suits thresholds of 0.93 and above. The sketch prefilter drops at most
    one in a million of the links that hashing finds.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a null or
    non-finite element. Vectors of different dimensions are never linked. Rows with a null ``vec_id`` are dropped,
    and the greatest vector is used for duplicate IDs. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must lie in (0, 1]")
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    precision, spark_type = (
        (np.float32, "array<float>") if is_float32 else (np.float64, "array<double>")
    )
    rows = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").cast(spark_type), "label"
    )
    rows = deduplicate_by_key(rows, "vec_id")
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_rows = rows.where(
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    distinct = valid_rows.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    distinct = materialize(distinct, "vectors")

    hashed = map_rows(
        distinct.select("node", "copies", col("label").cast("string"), "embedding"),
        partial(_hash_vectors, hashing, precision),
        "node bigint, copies bigint, label string, vector binary, cells array<bigint>, "
        + ", ".join(f"{column} bigint" for column in SKETCH_COLUMNS),
    )
    tiles = _build_tiles(materialize(hashed, "cells"), min_cosine, block_rows)
    edges = map_rows(
        tiles,
        partial(_compare_within_tiles, min_cosine, hashing, precision),
        "src bigint, dst bigint, links bigint",
    )
    edges = materialize(edges, "found")

    link_counts = edges.groupBy(col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    join_keys = hash_item_tokens("label", "embedding")
    nodes = distinct.select("node", "copies", *join_keys)
    nodes = nodes.join(link_counts, "node", "left").join(
        find_min_reachable_nodes(edges), "node", "left"
    )
    assignments = lookup_join(
        valid_rows.select("vec_id", *join_keys), nodes, TOKEN_COLUMNS
    ).select(
        "vec_id",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("least", "node").alias("component_id"),
    )
    component_id = coalesce("component_id", "vec_id")
    return rows.join(assignments, "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def embedding_duplicate_groups(
    spark: SparkSession, tables: TableLocations
) -> DataFrame:
    """Return each embedding's link count and cluster within its label, at a cosine similarity threshold of 0.93."""
    return find_embedding_duplicates(read_corpus(spark, tables, "embeddings"))


def _hash_vectors(
    hashing: LatticeHash, precision: type, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for _, same_dimension_rows in groupby(rows, key=lambda row: len(row[-1])):
        while batch := list(islice(same_dimension_rows, _HASH_BATCH_SIZE)):
            vectors = np.array([row[-1] for row in batch], precision)
            normalized = unit_vectors(vectors)
            hashed = zip(
                batch,
                vectors,
                hashing.cells(normalized),
                compute_sign_sketches(normalized).tolist(),
                strict=True,
            )
            for row, vector, cells, sketch in hashed:
                yield *row[:-1], vector.tobytes(), cells, *sketch


def _build_tiles(hashed: DataFrame, min_cosine: float, block_rows: int) -> DataFrame:
    """Assign vectors to tiles, then partition and sort so that each tile's rows are contiguous.

    A tile is a pair of blocks in one cell, ``low`` and ``high``, which may be the same block.
    """
    cell_members = hashed.select(
        "node", "label", *SKETCH_COLUMNS, explode("cells").alias("cell")
    )
    hot_cells = materialize(
        cell_members.groupBy(*_CELL_KEY).count().where(col("count") > block_rows),
        "crowded",
    )
    candidates = _prefilter_by_sketch(
        cell_members.join(hot_cells, _CELL_KEY, "left_anti"), min_cosine
    )
    n_blocks = coalesce(ceil(col("count") / block_rows), lit(1))
    replicated = union_by_name(
        candidates, cell_members.join(hot_cells, _CELL_KEY)
    ).select(
        "node",
        "cell",
        pmod(xxhash64("node"), n_blocks).alias("block"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    )
    tiles = replicated.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    tiles = materialize(tiles.drop("other"), "tiles").join(hashed, "node")
    tiles = tiles.select(*_TILE_KEY, "block", "node", "copies", "vector")
    return tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "node")


def _prefilter_by_sketch(cell_members: DataFrame, min_cosine: float) -> DataFrame:
    """Keep rows whose sketch is within the maximum Hamming distance of another vector's in the same cell."""
    # The planner can't push the join below a generator, so hot cells stay excluded and both sides reuse one shuffle.
    left, right = (
        reset_planner_partitioning(cell_members).alias(side) for side in "ab"
    )
    same_cell = [col(f"a.{name}") == col(f"b.{name}") for name in _CELL_KEY]
    is_candidate = (col("a.node") != col("b.node")) & (
        hamming_distance("a", "b") <= max_hamming_distance(min_cosine)
    )
    return left.join(right.hint("merge"), [*same_cell, is_candidate], "left_semi")


def _compare_within_tiles(
    min_cosine: float, hashing: LatticeHash, precision: type, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each linked node in a tile, the minimum node of its local component, and its number of linked rows.

    A pair is counted only in its lowest shared cell, so counts can be summed across tiles without double counting.
    """
    for (cell, _, low, high), tile in groupby(
        rows, key=lambda row: row[: len(_TILE_KEY)]
    ):
        *_, blocks, nodes, copies, vectors = zip(*tile, strict=True)
        normalized = unit_vectors(
            np.frombuffer(b"".join(vectors), precision).reshape(len(vectors), -1)
        )
        left, right = (np.flatnonzero(np.equal(blocks, block)) for block in (low, high))
        is_match = normalized[left] @ normalized[right].T >= min_cosine
        if low == high:
            is_match &= left[:, None] < right
        if not is_match.any():
            continue
        lower_cells = [cells[cells < cell] for cells in hashing.cells(normalized)]
        is_match &= (
            compute_intersection_sizes(
                [lower_cells[i] for i in left], [lower_cells[i] for i in right]
            )
            == 0
        )

        src, dst = np.nonzero(is_match)
        src = left[src]
        dst = right[dst]
        weights = np.array(copies)
        link_counts = np.bincount(src, weights[dst], len(nodes)) + np.bincount(
            dst, weights[src], len(nodes)
        )
        roots = local_components(src, dst, len(nodes))
        for i in np.flatnonzero(link_counts):
            yield nodes[i], nodes[roots[i]], int(link_counts[i])
