"""Packing documents into as few fixed-length sequences as possible, splitting only those over capacity."""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from shelfkin.llm.corpus import read_corpus, text_bytes
from shelfkin.llm.packing_plan import PackingPattern, plan_sequences
from shelfkin.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, resolve_tokenizer_path
from shelfkin.llm.workers import map_rows
from shelfkin.operators.ranking import with_running_total
from shelfkin.sources.literal import create_literal_df
from shelfkin.sources.scratch import materialize
from shelfkin.sources.tables import TableLocations

SEQUENCE_CAPACITY = 1024

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_SLOT_SCHEMA = """
    length bigint, first_rank bigint, pieces bigint, per_sequence bigint, first_sequence bigint, first_offset bigint
"""


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_CAPACITY,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its assigned ``sequence_id`` and ``offset``.

    Each row also has ``doc_id``, the ``piece`` index, its ``start`` in the document, its ``length``, and
    ``ids_crc32``, the checksum of its token ids as little-endian 32-bit integers. With ``with_ids``, ``ids``
    holds the token ids as bytes of the vocabulary's ``id_type``. A document longer than ``capacity`` tokens is
    split into a first piece that holds the remainder, followed by full-length pieces.

    Rows with a null or duplicate ``doc_id`` are packed too, so copies produced by mixing are preserved. A null
    or empty text encodes to just the end token. Other columns are ignored. Empty input returns no rows. Pieces
    of equal length are assigned in ``doc_id`` order, so the result is deterministic.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    payload_cols = ["ids"] if with_ids else []
    tokenized = _tokenize_and_split(documents, vocabulary, capacity)
    pieces = materialize(
        tokenized.select(
            *_PIECE_COLUMNS, *payload_cols, monotonically_increasing_id().alias("row")
        ),
        "pieces",
    )
    assigned = _assign_slots(pieces.drop("ids"), capacity)
    if with_ids:
        assigned = assigned.join(pieces.select("row", "ids"), "row")
    return assigned.select(*_PIECE_COLUMNS, "sequence_id", "offset", *payload_cols)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def load_training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary used to pack training sequences."""
    return Vocabulary(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=2,
        by_word=True,
    )


def packed_pieces(
    spark: SparkSession, tables: TableLocations, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document piece when packed into 1,024-token sequences."""
    return pack_documents(
        read_corpus(spark, tables, "documents"),
        load_training_vocabulary(tokenizer_dir),
        with_ids=False,
    )


def _tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    def generate_pieces(texts: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
        encode = vocabulary.encoder()
        id_type = vocabulary.id_type()
        for doc_id, text in texts:
            ids = np.frombuffer(encode(text), TOKEN_ID_DTYPE)
            start = 0
            for piece, end in enumerate(
                range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
            ):
                piece_ids = ids[start:end]
                yield doc_id, piece, start, len(piece_ids), zlib.crc32(
                    piece_ids
                ), piece_ids.astype(id_type).tobytes()
                start = end

    texts = documents.select(col("doc_id").cast("bigint"), text_bytes())
    return map_rows(
        texts,
        generate_pieces,
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary",
    )


def _assign_slots(pieces: DataFrame, capacity: int) -> DataFrame:
    """Rank the pieces within each length and assign each to the matching slot in the packing plan."""
    # Safe to collect and broadcast: at most ``capacity`` counts, with a few slots each.
    counts = dict(pieces.groupBy("length").count().collect())
    slots = create_literal_df(
        pieces.sparkSession,
        _generate_slots(plan_sequences(counts, capacity)),
        _SLOT_SCHEMA,
    )

    ranked = with_running_total(
        pieces,
        ["length"],
        ["doc_id", "piece", "start", "ids_crc32", "row"],
        lit(1),
        "rank",
    )
    return (
        ranked.join(broadcast(slots), "length")
        .withColumn("place", col("rank") - col("first_rank"))
        .where((col("place") >= 0) & (col("place") < col("pieces")))
        .select(
            *pieces.columns,
            expr("first_sequence + place div per_sequence").alias("sequence_id"),
            expr("first_offset + place % per_sequence * length").alias("offset"),
        )
    )


def _generate_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row per pattern and length, mapping a range of ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, next_rank[
                length
            ], per_sequence * n_sequences, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
