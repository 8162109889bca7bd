"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles, with no false negatives.

Documents with identical shingle sets are reduced to one representative. Representatives are bucketed by PartEnum
signature, and each is first compared with its bucket's pivot, the member with the minimum ID. This resolves large
duplicate clusters in linear time. Pairs that share a bucket but remain in different components are then compared
block by block.

Shingles are compared as 64-bit hashes. They are recomputed from the text on demand, because storing them
for all documents would take more space than the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shelfkin.llm.corpus import (
    select_document_texts,
    deduplicate_by_key,
    read_corpus,
    text_bytes,
)
from shelfkin.llm.partenum import PartEnum
from shelfkin.llm.shared_values import find_shared_values
from shelfkin.llm.tiles import local_components, compute_intersection_sizes
from shelfkin.llm.workers import map_rows
from shelfkin.operators.graphs.components import find_min_reachable_nodes
from shelfkin.operators.joins import lookup_join, tiled_join
from shelfkin.operators.ranking import with_running_total
from shelfkin.session import configured
from shelfkin.sources.scratch import materialize, materialize_with_metrics
from shelfkin.sources.tables import TableLocations

# Every step is materialized, so its shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BLOCK_SHINGLES = 1 << 16
_DOCUMENTS_PER_BLOCK = 512
_SHINGLE_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EDGE_SCHEMA = "src bigint, dst bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in ``words`` and the minimum Jaccard ``similarity`` for two texts to be linked."""

    words: int = 5
    similarity: Fraction = Fraction(4, 5)

    def __post_init__(self):
        object.__setattr__(
            self, "similarity", Fraction(self.similarity).limit_denominator(1_000_000)
        )
        if self.words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "words must be positive, and similarity must lie in (0, 1]"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of the ASCII-lowercased text.

        A text shorter than the shingle size produces one shingle, or none if it has no words.
        """
        hashes = word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        for offset in range(1, min(self.words, len(word_hashes))):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 29
            ) * _SHINGLE_HASH_MULTIPLIER + word_hashes[offset:]
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def reaches(self, intersection_size, union_size):
        """Check whether the sizes (numbers, arrays or columns) meet the similarity threshold, without rounding."""
        return (
            intersection_size * self.similarity.denominator
            >= union_size * self.similarity.numerator
        )


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and the minimum ID in its connected component as ``component_id``.

    A text that is null or has no words is never linked. Rows with a null ``doc_id`` are dropped, and the greatest
    text is used for duplicate IDs. Other columns are ignored. Empty input gives empty output.
    """
    with configured(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        texts = select_document_texts(documents).select("doc_id", text_bytes())
        summaries, metrics = materialize_with_metrics(
            _summarize_sets(texts, config), "profiles", shingles=F.sum("n_shingles")
        )
        by_digest = summaries.where(col("n_shingles") > 0).groupBy("digest", "spare")
        representatives = materialize(
            by_digest.agg(F.min("doc_id").alias("doc_id")), "leaders"
        )
        buckets = _buckets(texts, representatives, metrics["shingles"] or 0, config)
        shingle_sets = _sets(
            texts.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi"),
            config,
        )
        components = find_min_reachable_nodes(
            _find_pivot_edges(buckets, shingle_sets, config)
        )
        if (unresolved := _find_unresolved_buckets(buckets, components)) is not None:
            components = find_min_reachable_nodes(
                _find_block_pair_edges(unresolved, shingle_sets, config).union(
                    components
                )
            )

    representatives = representatives.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    clusters = representatives.select(
        "digest", coalesce("least", "doc_id").alias("component_id")
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return lookup_join(summaries, clusters, ["digest"]).select(
        "doc_id", "n_shingles", component_id
    )


def deduplicate_by_similarity(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the minimum-ID document of each ``cluster_near_duplicates`` cluster, with its columns unchanged."""
    representatives = cluster_near_duplicates(documents, config).where(
        col("doc_id") == col("component_id")
    )
    rows = deduplicate_by_key(
        documents.select("doc_id", "text", struct("*").alias("row")), "doc_id"
    )
    return rows.join(representatives, "doc_id", "left_semi").select("row.*")


def near_duplicate_groups(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Cluster the corpus documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return cluster_near_duplicates(
        read_corpus(spark, tables, "documents"), SimilarityConfig(4, Fraction(85, 100))
    )


def _summarize_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each shingle set's size, ``digest`` and number of skippable signatures per band (``spare``)."""

    def summarize_rows(rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
        count_skippable = cache(PartEnum(config.similarity).spare)
        for doc_id, text in rows:
            shingles = config.shingles(text)
            yield doc_id, len(shingles), xxh3_128_digest(
                shingles.tobytes()
            ), count_skippable(len(shingles))

    return map_rows(
        texts,
        summarize_rows,
        "doc_id bigint, n_shingles bigint, digest binary, spare array<bigint>",
    )


def _buckets(
    texts: DataFrame,
    representatives: DataFrame,
    shingles: int,
    config: SimilarityConfig,
) -> DataFrame:
    """Return ``signature``, ``doc_id`` and ``pivot`` for each member of a bucket with at least two documents.

    Each set skips up to ``spare`` of its most frequent signatures per band. These come from boilerplate or from
    partitions of the domain where the set has no shingles, and would produce many false positive candidates.
    """
    scheme = PartEnum(config.similarity)
    shared = find_shared_values(
        texts,
        lambda text: scheme.signatures(config.shingles(text)),
        shingles * scheme.signatures_per_feature(),
    )
    # Drop duplicates from the shared signatures rather than from the texts to avoid shuffling the texts.
    band = col("signature").bitwiseAND(1).cast("int")
    shared = shared.toDF("signature", "doc_id").join(representatives, "doc_id")
    shared = materialize(
        shared.select("signature", "doc_id", get("spare", band).alias("spare")),
        "signatures",
    )

    frequency_window = Window.partitionBy("doc_id", band).orderBy(
        desc("count"), "signature"
    )
    required = (
        lookup_join(
            shared,
            shared.groupBy("signature").count().where("count > 1"),
            ["signature"],
            "inner",
        )
        .withColumn("place", row_number().over(frequency_window))
        .where(col("place") > col("spare"))
    )
    required = materialize(required.select("signature", "doc_id"), "signatures")
    pivots = required.groupBy("signature").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("members")
    )
    return materialize(
        lookup_join(
            required,
            pivots.where("members > 1").drop("members"),
            ["signature"],
            "inner",
        ),
        "buckets",
    )


def _sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def serialize_shingles(
        rows: Iterator[tuple[int, bytes]],
    ) -> Iterator[tuple[int, int, bytes]]:
        for doc_id, text in rows:
            shingles = config.shingles(text)
            yield doc_id, len(shingles), shingles.tobytes()

    return materialize(
        map_rows(
            texts,
            serialize_shingles,
            "doc_id bigint, n_shingles bigint, shingles binary",
        ),
        "sets",
    )


def _find_pivot_edges(
    buckets: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_pairs(
        pairs: Iterator[tuple[int, int, bytes, bytes]],
    ) -> Iterator[tuple[int, int]]:
        for pivot, doc_id, *serialized in pairs:
            left, right = (
                np.frombuffer(shingles, np.uint64) for shingles in serialized
            )
            intersection_size = len(np.intersect1d(left, right, assume_unique=True))
            if config.reaches(
                intersection_size, len(left) + len(right) - intersection_size
            ):
                yield pivot, doc_id

    shingle_sets = shingle_sets.drop("n_shingles")
    pairs = (
        buckets.where(col("doc_id") != col("pivot"))
        .select("doc_id", "pivot")
        .distinct()
    )
    pairs = lookup_join(
        pairs.join(shingle_sets, "doc_id"),
        shingle_sets.toDF("pivot", "pivot_shingles"),
        ["pivot"],
        "inner",
    )
    return map_rows(
        pairs.select("pivot", "doc_id", "shingles", "pivot_shingles"),
        verify_pairs,
        _EDGE_SCHEMA,
    )


def _find_unresolved_buckets(
    buckets: DataFrame, components: DataFrame
) -> DataFrame | None:
    """Return the non-pivot members of buckets where they still span multiple components, or None if there are none.

    Every remaining candidate pair includes an ``outsider``: a member outside its bucket's largest component.
    """
    members = buckets.where(col("doc_id") != col("pivot")).join(
        components.toDF("doc_id", "least"), "doc_id", "left"
    )
    members = members.select(
        "signature", "doc_id", "pivot", coalesce("least", "doc_id").alias("component")
    )
    unresolved = (
        members.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            count("*").alias("components"),
        )
        .where("components > 1")
    )
    members = lookup_join(members, unresolved, ["signature"], "inner").withColumn(
        "outsider", expr("component != largest")
    )
    members, metrics = materialize_with_metrics(
        members.drop("largest", "components"), "unsettled", rows=count("*")
    )
    return members if metrics["rows"] else None


def _find_block_pair_edges(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each pair of blocks with unresolved candidates, and return a spanning forest of its links."""

    def compare_tiles(
        tiles: Iterator[tuple[list[dict], list[dict]]],
    ) -> Iterator[tuple[int, int]]:
        for tile in tiles:
            left, right = (
                [np.frombuffer(row["shingles"], np.uint64) for row in block]
                for block in tile
            )
            intersection_sizes = compute_intersection_sizes(left, right)
            union_sizes = (
                np.add.outer(list(map(len, left)), list(map(len, right)))
                - intersection_sizes
            )
            left_indices, right_indices = np.nonzero(
                config.reaches(intersection_sizes, union_sizes)
            )
            ids = np.array([row["doc_id"] for block in tile for row in block])
            roots = ids[
                local_components(left_indices, right_indices + len(left), len(ids))
            ]
            yield from zip(
                ids[ids != roots].tolist(), roots[ids != roots].tolist(), strict=True
            )

    assignments = _assign_blocks(members, shingle_sets, config)
    bucket_blocks = (
        members.join(assignments, "doc_id")
        .groupBy("signature", "block")
        .agg(bool_or("outsider").alias("outsider"))
    )
    bucket_blocks = materialize(bucket_blocks, "blocks-in-buckets")
    unresolved_blocks = bucket_blocks.where("outsider").select(
        "signature", col("block").alias("other")
    )
    block_pairs = tiled_join(
        bucket_blocks.drop("outsider"), unresolved_blocks, ["signature"]
    )
    tiles = block_pairs.select(
        least("block", "other").alias("low"), greatest("block", "other").alias("high")
    )

    blocks = (
        shingle_sets.join(assignments, "doc_id")
        .groupBy("block")
        .agg(collect_list(struct("doc_id", "shingles")))
    )
    blocks, tiles = (
        materialize(blocks.toDF("block", "sets"), "blocks"),
        tiles.distinct(),
    )
    for side in ("low", "high"):
        tiles = lookup_join(tiles, blocks.toDF(side, f"{side}_sets"), [side], "inner")
    return map_rows(tiles.select("low_sets", "high_sets"), compare_tiles, _EDGE_SCHEMA)


def _assign_blocks(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign a ``block`` to each candidate ``doc_id``, co-locating related documents to reduce block comparisons.

    A set can't meet the threshold if too many of its shingles occur in no other set. This prunes, in linear
    time, documents that only have a long passage in common.
    """
    documents = (
        members.groupBy("doc_id", "component")
        .agg(F.min("pivot").alias("pivot"))
        .join(shingle_sets, "doc_id")
    )
    documents, metrics = materialize_with_metrics(
        documents, "unsettled-sets", shingles=F.sum("n_shingles")
    )
    shared_shingles = find_shared_values(
        documents.select("doc_id", "shingles"),
        lambda serialized: np.frombuffer(serialized, np.uint64),
        metrics["shingles"],
    )
    with_counts = documents.drop("shingles").join(
        shared_shingles.groupBy("doc_id").count(), "doc_id"
    )
    candidates = materialize(
        with_counts.where(config.reaches(col("count"), col("n_shingles"))), "hopeful"
    )

    weight = greatest("n_shingles", lit(_BLOCK_SHINGLES // _DOCUMENTS_PER_BLOCK))
    with_offsets = with_running_total(
        candidates, [], ["pivot", "component", "doc_id"], weight, "before"
    )
    return materialize(
        with_offsets.select(
            "doc_id", expr(f"before div {_BLOCK_SHINGLES}").alias("block")
        ),
        "places",
    )
