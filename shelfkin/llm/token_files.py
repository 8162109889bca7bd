"""Store token ids as Arrow stream files of fixed-length sequences, which a data loader can memory-map.

Documents are concatenated in ascending ``doc_id`` order, continuing across files in file name order.
Each row of a file is one sequence:

    input_ids       fixed-size list of uint16, or of uint32 for a larger vocabulary
    attention_mask  fixed-size list of booleans; false only in the padding of a file's last sequence
    doc_ids         the documents that end in this sequence
    doc_ends        the exclusive end offset of each of those documents within the sequence
"""

import bisect
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length

from shelfkin.llm.corpus import select_document_texts, read_corpus, text_bytes
from shelfkin.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, resolve_tokenizer_path
from shelfkin.llm.workers import map_rows
from shelfkin.sources.scratch import new_scratch_path
from shelfkin.sources.storage import Folder
from shelfkin.sources.tables import TableLocations

_MANIFEST_SCHEMA = (
    "file string, n_documents bigint, n_tokens bigint, first_token bigint"
)
_TOKENS_PER_BATCH = 1 << 19


def write_token_files(
    documents: DataFrame, path: str, vocabulary: Vocabulary, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize ``documents`` into the new folder ``path`` and return its manifest, one row per file.

    Each task streams one ``doc_id`` range to a temporary file and renames it on completion, so task retries are
    idempotent. The manifest is written last and acts as the commit marker.

    Null or empty text produces only the end id, and long text spans multiple sequences. Rows with a null
    ``doc_id`` are dropped, and duplicate ids resolve to the maximum text. Other columns are ignored.
    Empty input produces no token files.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    folder = Folder(documents.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    texts = select_document_texts(documents).select("doc_id", text_bytes())
    file_stats = map_rows(
        texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id"),
        partial(
            _write_file,
            folder=folder.uri,
            vocabulary=vocabulary,
            sequence_length=sequence_length,
        ),
        "file string, n_documents bigint, n_tokens bigint",
    )
    # One row per shuffle partition, so an unpartitioned window is safe.
    first_token = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    file_stats.withColumn("first_token", first_token).write.parquet(f"{path}/manifest")
    return read_manifest(documents.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest: each ``file`` with its ``n_documents``, ``n_tokens`` and global offset ``first_token``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``doc_id`` with its global token offset ``start`` and its ``ids`` as little-endian 32-bit integers."""
    folder = Folder(spark, path).uri

    def read_partition(
        files: Iterator[tuple[str, int]],
    ) -> Iterator[tuple[int, int, bytes]]:
        for name, start in files:
            for doc_id, ids in _iter_documents(f"{folder}/{name}"):
                yield doc_id, start, ids
                start += len(ids) // TOKEN_ID_DTYPE.itemsize

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (
        read_manifest(spark, path)
        .select("file", "first_token")
        .repartition(n_partitions)
    )
    return map_rows(files, read_partition, "doc_id bigint, start bigint, ids binary")


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str):
        self._batches = list(pa.ipc.open_stream(_open_file(uri)))
        self._starts = [0, *accumulate(batch.num_rows for batch in self._batches)]

    def __len__(self) -> int:
        return self._starts[-1]

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        index = range(len(self))[index]
        batch_index = bisect.bisect_right(self._starts, index) - 1
        batch = self._batches[batch_index]
        row = index - self._starts[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )


def token_file_digests(
    spark: SparkSession, tables: TableLocations, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back and return each document's offset, length and checksum."""
    vocabulary = Vocabulary(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        by_word=True,
    )
    path = new_scratch_path(spark, "tokens")
    write_token_files(read_corpus(spark, tables, "documents"), path, vocabulary)
    n_tokens = (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def _write_file(
    texts: Iterator[tuple[int, bytes]],
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int,
) -> Iterator[tuple[str, int, int]]:
    if (first_row := next(texts, None)) is None:
        return
    encode = vocabulary.encoder()
    schema = _file_schema(pa.from_numpy_dtype(vocabulary.id_type()), sequence_length)
    filesystem, root = fs.FileSystem.from_uri(folder)
    name = f"tokens-{TaskContext.get().partitionId():08d}.arrows"
    temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(root)
    n_documents = n_tokens = 0
    with filesystem.open_output_stream(
        temp_path, compression=None
    ) as sink, pa.ipc.new_stream(sink, schema) as writer:
        for batch in _batches(
            ((doc_id, encode(text)) for doc_id, text in chain([first_row], texts)),
            schema,
        ):
            writer.write_batch(batch)
            n_documents += len(batch["doc_ids"].values)
            n_tokens += batch["attention_mask"].values.true_count
    filesystem.move(temp_path, f"{root}/{name}")
    yield name, n_documents, n_tokens


def _file_schema(id_type: pa.DataType, sequence_length: int) -> pa.Schema:
    return pa.schema(
        {
            "input_ids": pa.list_(id_type, sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
    )


def _batches(
    documents: Iterable[tuple[int, bytes]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack the documents' token ids into record batches of fixed-length sequences."""
    sequence_length = schema.field("input_ids").type.list_size
    batch_bytes = (
        max(_TOKENS_PER_BATCH // sequence_length, 1)
        * sequence_length
        * TOKEN_ID_DTYPE.itemsize
    )
    buffer, doc_ends, n_written = bytearray(), deque(), 0

    def flush_batch() -> pa.RecordBatch:
        nonlocal n_written
        ids, batch_doc_ends = np.frombuffer(buffer[:batch_bytes], TOKEN_ID_DTYPE), []
        del buffer[:batch_bytes]
        while doc_ends and doc_ends[0][1] <= n_written + len(ids):
            batch_doc_ends.append(doc_ends.popleft())
        doc_ids, end_offsets = np.array(batch_doc_ends, np.int64).reshape(-1, 2).T
        batch = _build_record_batch(ids, doc_ids, end_offsets - n_written, schema)
        n_written += len(ids)
        return batch

    for doc_id, encoded in documents:
        buffer.extend(encoded)
        doc_ends.append((doc_id, n_written + len(buffer) // TOKEN_ID_DTYPE.itemsize))
        while len(buffer) >= batch_bytes:
            yield flush_batch()
    if buffer:
        yield flush_batch()


def _build_record_batch(
    ids: np.ndarray, doc_ids: np.ndarray, end_offsets: np.ndarray, schema: pa.Schema
) -> pa.RecordBatch:
    sequence_type = schema.field("input_ids").type
    sequence_length = sequence_type.list_size
    padded = np.pad(ids, (0, -len(ids) % sequence_length))
    list_offsets = pa.array(
        np.searchsorted(
            end_offsets, np.arange(0, len(padded) + 1, sequence_length), "right"
        ),
        pa.int32(),
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(
            pa.array(padded, sequence_type.value_type), sequence_length
        ),
        pa.FixedSizeListArray.from_arrays(
            pa.array(np.arange(len(padded)) < len(ids)), sequence_length
        ),
        pa.ListArray.from_arrays(list_offsets, pa.array(doc_ids)),
        pa.ListArray.from_arrays(
            list_offsets, pa.array((end_offsets - 1) % sequence_length + 1, pa.int32())
        ),
    ]
    return pa.record_batch(columns, schema=schema)


def _iter_documents(uri: str) -> Iterator[tuple[int, bytes]]:
    """Stream the documents of a file, one batch at a time."""
    partial_doc = bytearray()
    with _open_file(uri) as source:
        for batch in pa.ipc.open_stream(source):
            sequences, doc_ends = batch["input_ids"], batch["doc_ends"]
            ids = sequences.values.to_numpy().astype(TOKEN_ID_DTYPE)
            end_offsets = (
                doc_ends.value_parent_indices().to_numpy() * sequences.type.list_size
                + doc_ends.values.to_numpy()
            )
            *final_chunks, remainder = np.split(ids, end_offsets)
            for doc_id, final_chunk in zip(
                batch["doc_ids"].values.to_pylist(), final_chunks, strict=True
            ):
                yield doc_id, bytes(partial_doc) + final_chunk.tobytes()
                partial_doc.clear()
            partial_doc += remainder.tobytes()


def _open_file(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
