"""Exact top-k maximum inner product search with norm-based pruning.

A dot product is bounded by the product of the two vectors' norms. Products are therefore sorted into blocks
by descending norm, the first block sets a score threshold per entity, and the remaining blocks are scored only
if their norms are large enough to reach it (Teflioudi, Gemulla and Mykytiuk, "LEMP", 2015). Learned vectors of
rarely bought products have small norms, so usually only a small part of the catalogue is scored.
"""

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sqrt,
    try_divide,
)

from shelfkin.operators.joins import reset_planner_partitioning, lookup_join, tiled_join
from shelfkin.operators.ranking import with_dense_rank, top_k
from shelfkin.sources.scratch import materialize, materialize_with_metrics

# Approximate number of entities that a task scores against one product block at a time.
_ENTITIES_PER_BATCH = 2048
_BLOCK_BATCH_KEY = ("block", "party")
# Norms are binned on a log scale with this many bins per halving, down to a negligible norm.
_NORM_BINS_PER_HALVING = 16
_LAST_NORM_BIN = 20 * _NORM_BINS_PER_HALVING


def top_dot_products(
    entities: DataFrame,
    products: DataFrame,
    excluded: DataFrame,
    k: int,
    block_size: int = 1024,
) -> DataFrame:
    """Return each entity's top ``k`` products with ``score`` and ``rank_no``; ties go to the lowest product id.

    Args:
        entities: A materialized table of string ``entity_id`` and ``factors``.
        products: Numeric ``product_id`` and ``factors``.
        excluded: Distinct pairs of ``entity_id`` and ``product_id`` that must not be returned.
        k: The number of products per entity.
        block_size: The number of products per block.
    """
    by_norm = with_dense_rank(
        products.withColumn("length", _l2_norm()),
        [],
        [desc("length"), "product_id"],
        "place",
    )
    blocks = by_norm.withColumn("block", ceil(col("place") / block_size).cast("int"))
    catalogue, metrics = materialize_with_metrics(
        blocks, "catalogue", longest=F.max("length")
    )
    block_exclusions = (
        lookup_join(
            excluded, catalogue.select("product_id", "block"), ["product_id"], "inner"
        )
        .groupBy("entity_id", "block")
        .agg(collect_list("product_id").alias("skipped"))
    )

    num_batches = max(math.ceil(entities.count() / _ENTITIES_PER_BATCH), 1)

    def score_blocks(entity_blocks: DataFrame) -> DataFrame:
        """Replicate each product block to the entity batches (``party``) that need it, and score them."""
        block_batches = reset_planner_partitioning(
            entity_blocks.select(*_BLOCK_BATCH_KEY).distinct()
        )
        product_vectors = catalogue.select("block", "product_id", "factors")
        replicated = tiled_join(
            block_batches,
            product_vectors,
            ["block"],
            max(num_batches, block_size),
            block_size,
        )
        return _top_k_per_block(
            entity_blocks.join(block_exclusions, ["entity_id", "block"], "left"),
            replicated,
            k,
        )

    entities = entities.withColumn("party", pmod(F.hash("entity_id"), num_batches))
    neg_inf = lit(-math.inf)
    initial_top_k = materialize(
        score_blocks(entities.withColumns({"block": lit(1), "to_beat": neg_inf})),
        "first-block",
    )

    thresholds = initial_top_k.where(col("rank_no") == k).select(
        "entity_id", col("score").alias("to_beat")
    )
    # Include one extra bin so that rounding errors can't prune a tied product.
    cutoff_bin = _norm_bin(try_divide("to_beat", _l2_norm()), metrics["longest"]) + 1
    candidate_blocks = (
        entities.join(thresholds, "entity_id", "left")
        .withColumn("to_beat", coalesce("to_beat", neg_inf))
        .withColumn(
            "last_block",
            lit(_last_block_per_norm_bin(catalogue, metrics["longest"]))[cutoff_bin],
        )
        .where(col("last_block") > 1)
        .withColumn("block", explode(sequence(lit(2), "last_block")))
    )
    return top_k(
        initial_top_k.union(score_blocks(candidate_blocks)),
        ["entity_id"],
        [desc("score"), "product_id"],
        k,
    )


def _top_k_per_block(
    entity_blocks: DataFrame, product_blocks: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` products per entity and block that score at least ``to_beat`` and aren't in ``skipped``."""

    def score_batch(batch: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("product_id")
        product_ids = block["product_id"].to_numpy()
        row_idx = np.arange(len(batch))
        scores = np.stack(batch["factors"]) @ np.stack(block["factors"]).T
        excluded_ids = batch["skipped"].explode().dropna().astype("int64")
        scores[excluded_ids.index, product_ids.searchsorted(excluded_ids)] = -np.inf
        results = []
        for rank in range(1, k + 1):
            best_idx = scores.argmax(axis=1)
            best = batch[["entity_id"]].assign(
                product_id=product_ids[best_idx],
                score=scores[row_idx, best_idx],
                rank_no=rank,
            )
            results.append(
                best[np.isfinite(best["score"]) & (best["score"] >= batch["to_beat"])]
            )
            scores[row_idx, best_idx] = -np.inf
        return pd.concat(results)

    cogrouped = entity_blocks.groupBy(*_BLOCK_BATCH_KEY).cogroup(
        product_blocks.groupBy(*_BLOCK_BATCH_KEY)
    )
    return cogrouped.applyInPandas(
        score_batch, "entity_id string, product_id bigint, score double, rank_no int"
    )


def _last_block_per_norm_bin(catalogue: DataFrame, max_norm: float | None) -> list[int]:
    """For each norm bin, plus one extra, return the last block with a product in that bin or a higher-norm one."""
    last_block_by_bin = dict(
        catalogue.groupBy(_norm_bin(col("length"), max_norm))
        .agg(F.max("block"))
        .collect()
    )
    return list(
        itertools.accumulate(
            (
                last_block_by_bin.get(bin_idx, 1)
                for bin_idx in range(_LAST_NORM_BIN + 2)
            ),
            max,
        )
    )


def _norm_bin(norm: Column, max_norm: float | None) -> Column:
    """Return a norm's log-scale bin, starting from 0 at ``max_norm``. Non-positive values map to the last bin."""
    halvings = -log2(try_divide(norm, lit(max_norm).cast("double")))
    return greatest(
        least(floor(halvings * _NORM_BINS_PER_HALVING), lit(_LAST_NORM_BIN)), lit(0)
    ).cast("int")


def _l2_norm() -> Column:
    return sqrt(aggregate("factors", lit(0.0), lambda acc, x: acc + x * x))
