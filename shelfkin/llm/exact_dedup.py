"""Exact duplicate detection by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into blocks, which are sorted to give equal blocks the same integer ID (the ``name`` column).
Adjacent IDs are then repeatedly paired and assigned new IDs until each text has just one. Hashes are used only
for bucketing, never to decide equality, so two texts get the same ID if and only if their bytes are identical.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    length,
    lit,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfkin.llm.corpus import select_document_texts, read_corpus, text_bytes
from shelfkin.operators.joins import lookup_join
from shelfkin.sources.scratch import materialize, materialize_with_metrics
from shelfkin.sources.tables import TableLocations

BLOCK_BYTES = 4096

_BUCKET_BITS = 32
_CROWDED_BUCKETS = 10_000
_HOT_BUCKET_THRESHOLD = 100
_POSITION_COLUMNS = ["doc_id", "blocks", "position"]


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each ``doc_id`` with ``keep_id`` (the maximum ID with the same text), ``group_size`` and ``kept``.

    Full texts are compared without normalization, and null is treated as empty. Rows with a null ``doc_id`` are
    dropped, and the greatest text is used for duplicate IDs. Other columns are ignored. Empty input gives empty
    output.
    """
    text_ids = assign_text_ids(documents, block_bytes)
    groups = text_ids.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    joined = lookup_join(text_ids, groups, ["name", "level"])
    return joined.select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
    )


def assign_text_ids(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each ``doc_id`` with its text ID: the ``level`` at which one block remains, and that block's ``name``."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    blocks = _split_into_blocks(select_document_texts(documents), block_bytes)
    block_ids, metrics = materialize_with_metrics(
        _assign_block_ids(blocks), "names", most=F.max("blocks")
    )
    levels = [block_ids]
    for _ in range(((metrics["most"] or 1) - 1).bit_length()):
        levels.append(
            materialize(_assign_pair_ids(levels[-1].where(col("blocks") > 1)), "names")
        )
    text_ids_by_level = (
        block_ids.where(col("blocks") == 1).select(
            "doc_id", lit(level).alias("level"), "name"
        )
        for level, block_ids in enumerate(levels)
    )
    return reduce(DataFrame.union, text_ids_by_level)


def exact_duplicate_groups(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Return which exact duplicate to keep for each document, along with the SHA-256 of its text."""
    documents = read_corpus(spark, tables, "documents")
    digests = select_document_texts(documents).select(
        "doc_id", sha2("text", 256).alias("text_sha256")
    )
    return find_exact_duplicates(documents).join(digests, "doc_id")


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per ``block`` with its ``position`` and the text's ``blocks`` count. Empty text has one block."""
    n_blocks = greatest(ceil(length("text") / block_bytes), lit(1)).cast("int")
    with_counts = texts.select("doc_id", text_bytes()).withColumn("blocks", n_blocks)
    exploded = with_counts.withColumn(
        "position", explode(sequence(lit(0), col("blocks") - 1))
    )
    block = substring("text", col("position") * block_bytes + 1, block_bytes)
    return _with_hash_bucket(exploded.select(*_POSITION_COLUMNS, block.alias("block")))


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Assign IDs to text blocks, shuffling each block at most once.

    Hot buckets contain heavily duplicated blocks, so they are deduplicated before the sort. Every other bucket
    has fewer than ``_HOT_BUCKET_THRESHOLD`` rows or at most ``1 / _CROWDED_BUCKETS`` of all rows.
    """
    counts = (
        blocks.groupBy("bucket").count().where(col("count") >= _HOT_BUCKET_THRESHOLD)
    )
    hot_buckets = (
        counts.orderBy(desc("count"), "bucket").limit(_CROWDED_BUCKETS).select("bucket")
    )
    hot_buckets = broadcast(materialize(hot_buckets, "crowded"))
    hot_blocks, other_blocks = (
        blocks.join(hot_buckets, "bucket", how) for how in ("left_semi", "left_anti")
    )
    hot_ids = lookup_join(
        hot_blocks,
        materialize(_build_block_dictionary(hot_blocks), "dictionary"),
        ["bucket", "block"],
    )
    return other_blocks.select(*_POSITION_COLUMNS, _name().alias("name")).union(
        hot_ids.select(*_POSITION_COLUMNS, "name")
    )


def _assign_pair_ids(block_ids: DataFrame) -> DataFrame:
    """Build the next level by assigning IDs to pairs of adjacent block IDs. An unpaired last ID is padded with null."""
    pair_elements = [
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    ]
    group_keys = ["doc_id", shiftright(col("blocks") + 1, 1), shiftright("position", 1)]
    pairs = _with_hash_bucket(
        block_ids.groupBy(*group_keys)
        .agg(struct(*pair_elements))
        .toDF(*_POSITION_COLUMNS, "block")
    )
    return lookup_join(
        pairs, _build_block_dictionary(pairs), ["bucket", "block"]
    ).select(*_POSITION_COLUMNS, "name")


def _with_hash_bucket(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn(
        "bucket", shiftrightunsigned(xxhash64("block"), 64 - _BUCKET_BITS)
    )


def _build_block_dictionary(blocks: DataFrame) -> DataFrame:
    return blocks.select("bucket", "block").distinct().withColumn("name", _name())


def _name() -> Column:
    """Return a block's ID: its dense rank within the bucket in the high bits, and the bucket in the low bits."""
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("block"))
    return shiftleft(rank.cast("bigint"), _BUCKET_BITS) + col("bucket")
