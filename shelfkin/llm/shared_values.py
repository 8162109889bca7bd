"""Find 64-bit values that occur in multiple documents, in data where the vast majority are unique."""

import math
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfkin.llm.workers import map_rows

_VALUE_BATCH_SIZE = 1 << 20


def find_shared_values(
    documents: DataFrame,
    extract_values: Callable[[bytes], np.ndarray],
    estimated_count: float,
) -> DataFrame:
    """Return a ``value`` and ``doc_id`` row for each occurrence of a value found in two or more documents.

    ``documents`` has ``doc_id`` and a binary column, from which ``extract_values`` computes a document's distinct,
    uniformly distributed values. ``estimated_count`` is the approximate total number of values. They are sharded
    as packed arrays, which is much cheaper than shuffling them as rows.
    """
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(math.ceil(estimated_count / _VALUE_BATCH_SIZE), n_partitions)

    def pack_partition(
        rows: Iterator[tuple[int, bytes]],
    ) -> Iterator[tuple[int, bytes, bytes]]:
        doc_ids, arrays, n_buffered = [], [], 0
        for doc_id, content in rows:
            doc_ids.append(doc_id)
            arrays.append(extract_values(content))
            n_buffered += len(arrays[-1])
            if n_buffered >= _VALUE_BATCH_SIZE:
                yield from _pack_shard_batches(doc_ids, arrays, n_shards)
                doc_ids, arrays, n_buffered = [], [], 0
        if n_buffered:
            yield from _pack_shard_batches(doc_ids, arrays, n_shards)

    packed_batches = map_rows(
        documents,
        pack_partition,
        "shard bigint, packed_values binary, packed_ids binary",
    )
    return packed_batches.groupBy("shard").applyInArrow(
        _find_shared_in_shard, "value bigint, doc_id bigint"
    )


def _pack_shard_batches(
    doc_ids: list[int], arrays: list[np.ndarray], n_shards: int
) -> Iterator[tuple[int, bytes, bytes]]:
    """Pack the values from a batch of documents by shard.

    A value duplicated within the batch is already known to be shared. Its occurrences are salted to a random shard,
    and only one marker with no doc id goes to the unsalted shard, so even the hottest key doesn't cause skew.
    """
    values = np.concatenate(arrays).view(np.int64)
    value_doc_ids = np.repeat(np.array(doc_ids, np.int64), list(map(len, arrays)))
    duplicates = _find_duplicate_values(values)
    salt = np.random.default_rng(abs(doc_ids[0])).integers(n_shards)
    for shard, indices in _group_by_shard(
        ((values >> 8) + _is_in(values, duplicates) * salt) % n_shards
    ):
        yield shard, values[indices].tobytes(), value_doc_ids[indices].tobytes()
    for shard, indices in _group_by_shard((duplicates >> 8) % n_shards):
        yield shard, duplicates[indices].tobytes(), b""


def _group_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with its indices, preserving input order so that doc ids compress well."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    for indices in np.split(order, np.flatnonzero(np.diff(shard_ids[order])) + 1):
        if len(indices):
            yield int(shard_ids[indices[0]]), indices


def _find_shared_in_shard(parcels: pa.Table) -> pa.Table:
    packed_values = parcels["packed_values"].to_pylist()
    packed_ids = parcels["packed_ids"].to_pylist()
    duplicates = _find_duplicate_values(
        np.frombuffer(b"".join(packed_values), np.int64)
    )
    values = np.frombuffer(b"".join(compress(packed_values, packed_ids)), np.int64)
    is_shared = _is_in(values, duplicates)
    return pa.table(
        {
            "value": values[is_shared],
            "doc_id": np.frombuffer(b"".join(packed_ids), np.int64)[is_shared],
        }
    )


def _find_duplicate_values(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.unique(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
