"""Corpus mixing to token targets using entropy balancing (Hainmueller, 2012).

Finds the sampling rates that meet the targets with minimum KL divergence from sampling every document once.
They have the form rate = min(max_copies, exp(tilt)), where a document's tilt is the sum of the Lagrange
multipliers of the targets it counts towards. The multipliers minimize a convex dual, whose gradient is the
sampled token count minus the target and whose curvature is the token count sampled at rates below the cap.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfkin.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_key,
    read_corpus,
    text_or_empty,
)
from shelfkin.operators.joins import lookup_join
from shelfkin.operators.ranking import with_dense_rank, with_running_total
from shelfkin.sources.scratch import IterationCheckpoint, materialize
from shelfkin.sources.tables import TableLocations

_TOLERANCE = 1e-6
_MAX_STEPS = 200


def compute_balanced_copies(
    sizes: DataFrame, targets: Mapping[str, DataFrame], max_copies: int, seed: int = 0
) -> DataFrame:
    """Compute each document's sampling ``rate`` and integer number of ``copies``.

    ``sizes`` has ``doc_id``, ``size`` in tokens, and one column per key of ``targets``; other columns are
    dropped. Each targets DataFrame has its key column and ``target``, so a mix can be balanced by source and
    by language at once. Null is treated as a regular value, and values without a target are unconstrained.
    Raises ``ValueError`` if the targets are infeasible.

    Documents with the same values form a cell: they share a rate, and the rounding error in their token total
    is at most half a document. A null size is treated as 0, and zero-size documents get no copies. Rows with a
    null ``doc_id`` are dropped, and rows are deduplicated by ``doc_id``, keeping the largest size. The result
    is deterministic for a given ``seed``.
    """
    size = coalesce(col("size").cast("bigint"), lit(0)).alias("size")
    documents = deduplicate_by_key(
        sizes.select("doc_id", size, struct(*targets).alias("cell")), "doc_id"
    )
    cells = _solve_tilts(
        documents.groupBy("cell").agg(F.sum("size").alias("tokens")),
        targets,
        max_copies,
    )
    cell_rates = cells.select(
        "cell", "tokens", _sampling_rate(max_copies).alias("rate")
    )
    return _round_rates_to_copies(documents, cell_rates, seed).select(
        "doc_id", "size", "cell.*", "rate", "copies"
    )


def with_capped_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` column to sources that have a ``source_size`` and a positive ``weight``.

    A budget of ``total_share`` times the total size is allocated by weight. Each target is capped at
    ``max_copies`` times the source's size, and the excess is iteratively redistributed to the uncapped sources.
    """
    cap = col("source_size") * float(max_copies)
    scale = 0.0
    prev_n_capped = None
    while True:
        is_capped = col("weight") * scale > cap
        budget = total_share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        n_capped, next_scale = sources.agg(
            count_if(is_capped), budget / F.sum(when(~is_capped, col("weight")))
        ).first()
        if n_capped == prev_n_capped or next_scale is None:
            return sources.withColumn("target", least(cap, col("weight") * scale))
        scale = max(scale, next_scale)
        prev_n_capped = n_capped


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in a weighted mix of the sources.

    Returns ``doc_id``, ``size`` in words, ``source``, ``source_size``, ``target``, ``rate`` and ``copies``.

    ``weights`` are assigned round-robin to the sources in code point order, nulls last. A null text has no
    words. Rows with a null ``doc_id`` are dropped, and rows are deduplicated by ``doc_id``, keeping the text
    that sorts last. Other columns are ignored. Empty input returns no rows.
    """
    if min(weights) <= 0:
        raise ValueError("weights must be positive")
    documents = deduplicate_by_key(
        documents.select("doc_id", text_or_empty().alias("text"), "source"), "doc_id"
    )
    size = regexp_count("text", lit(WORD_PATTERN)).cast("bigint")
    sizes = materialize(
        documents.select("doc_id", size.alias("size"), "source"), "sizes"
    )

    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    ranked = with_dense_rank(sources, [], [asc_nulls_last("source")], "number")
    weight = get(
        lit(list(map(float, weights))), ((col("number") - 1) % len(weights)).cast("int")
    )
    weighted = materialize(ranked.withColumn("weight", weight), "weights")
    targets = with_capped_targets(weighted, total_share, max_copies)

    mix = compute_balanced_copies(
        sizes, {"source": targets}, max_copies, seed
    ).withColumn("value", _null_safe_key("source"))
    joined = lookup_join(
        mix,
        targets.select(_null_safe_key("source"), "source_size", "target"),
        ["value"],
    )
    return joined.select(
        "doc_id", "size", "source", "source_size", "target", "rate", "copies"
    )


def resample_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each document by its ``copies`` in ``mix``. All columns, including ``doc_id``, are unchanged."""
    deduped = deduplicate_by_key(
        documents.select("doc_id", "text", "source", struct("*").alias("row")), "doc_id"
    )
    sampled = deduped.join(
        mix.select("doc_id", "copies").where(col("copies") > 0), "doc_id"
    )
    return sampled.select(inline(array_repeat("row", col("copies").cast("int"))))


def source_mix(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Return each document's sampled word count in a weighted source mix, with its source's size and target."""
    mix = mix_sources(read_corpus(spark, tables, "documents"))
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
    )


def _solve_tilts(
    cells: DataFrame, targets: Mapping[str, DataFrame], max_copies: int
) -> DataFrame:
    """Solve the dual for each cell's ``tilt`` by block coordinate descent over the target columns.

    Within one column a cell counts towards a single target, so that block of the Hessian is diagonal and its
    Newton step is one aggregation, regardless of the number of targets.
    """
    checkpoint = IterationCheckpoint(cells.sparkSession, "tilts")
    cells, _ = checkpoint.save(
        cells.where(col("tokens") > 0).withColumn("tilt", lit(0.0))
    )
    errors: list[float] = []
    for _ in range(_MAX_STEPS):
        prev_errors, errors = errors, []
        for column, targets_df in targets.items():
            cells, metrics = checkpoint.save(
                _newton_step(cells, column, targets_df, max_copies),
                error=F.max("error"),
            )
            errors.append(metrics["error"] or 0)
        if max(errors) <= _TOLERANCE:
            return cells.drop("error")
        if prev_errors and all(map(math.isclose, prev_errors, errors)):
            break
    raise ValueError(
        f"the targets can't all be met: one is still missed by {max(errors):.2%}"
    )


def _newton_step(
    cells: DataFrame, column: str, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Return the cells with updated tilts and their target's relative ``error`` before the step.

    A Newton step d is damped to log(1 + |d|), which can't overshoot on a sum of exponentials (Sun and
    Tran-Dinh, 2019). For negative steps the curvature includes the capped cells, as they may fall below the cap.
    """
    cells = cells.select("cell", "tokens", "tilt", _null_safe_key(f"cell.{column}"))
    sampled_tokens = col("tokens") * _sampling_rate(max_copies)
    excess_tilt = col("tilt") - math.log(max_copies)
    totals = cells.groupBy("value").agg(
        F.sum(sampled_tokens).alias("taken"),
        F.sum(when(excess_tilt < 0, sampled_tokens)).alias("below_cap"),
        greatest(F.min(excess_tilt), lit(0.0)).alias("idle_tilt"),
    )
    residual = col("target") - col("taken")
    step = (
        when(col("target") <= 0, -math.inf)
        .when(residual >= 0, log1p(try_divide(residual, "below_cap")))
        .otherwise(-col("idle_tilt") - log1p(try_divide(-residual, "taken")))
    )
    steps = totals.join(targets.select(_null_safe_key(column), "target"), "value")
    steps = steps.select(
        "value", step.alias("step"), try_divide(F.abs(residual), "taken").alias("error")
    )
    tilt = col("tilt") + coalesce("step", lit(0.0))
    return lookup_join(cells, steps, ["value"]).select(
        "cell", "tokens", tilt.alias("tilt"), "error"
    )


def _round_rates_to_copies(
    documents: DataFrame, cells: DataFrame, seed: int
) -> DataFrame:
    """Round each cell's ``rate`` to per-document ``copies``, approximately preserving its token total.

    Every document gets floor(rate) copies. Documents then get one extra copy in random order while they fit
    the fractional token quota, followed by the shortest remaining ones while that reduces the rounding error.
    """
    size, base_copies = col("size"), floor("rate")
    ordered = with_running_total(
        documents, ["cell"], [xxhash64(lit(seed), "doc_id"), "doc_id"], size, "drawn"
    )
    ordered = lookup_join(ordered, cells, ["cell"]).fillna(0, ["rate", "tokens"])
    quota = (col("rate") - base_copies) * col("tokens")
    ordered = ordered.withColumn(
        "waits", when(col("drawn") + size <= quota, 0).otherwise(size)
    )
    ordered = with_running_total(
        ordered, ["cell"], ["waits", "drawn", "doc_id"], size, "before"
    )
    has_extra_copy = col("before") + size / 2 < quota
    return ordered.withColumn(
        "copies", when(size > 0, base_copies + has_extra_copy.cast("int")).otherwise(0)
    )


def _sampling_rate(max_copies: int) -> Column:
    return when(col("tilt") >= math.log(max_copies), float(max_copies)).otherwise(
        exp("tilt")
    )


def _null_safe_key(column: str) -> Column:
    """Wrap the column in a struct to build a null-safe join key."""
    return struct(col(column).alias("value")).alias("value")
