"""A vectorized cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) for arrays of 64-bit hashes."""

from collections.abc import Iterable

import numpy as np

_FINGERPRINT_DTYPE = np.dtype("<u2")
_SLOTS_PER_BUCKET = 4
_MAX_LOAD_FACTOR = 0.9
_MAX_KICKS = 500


class CuckooFilter:
    """A probabilistic multiset of hashes that supports deletion and has no false negatives.

    The false positive rate is about 1 in 10,000 per table. Fingerprints can't be rehashed into a larger table,
    so a full filter grows by adding a table of at least twice the size.
    """

    def __init__(self, tables: Iterable[bytes] = ()):
        self._tables = [
            np.frombuffer(table, _FINGERPRINT_DTYPE)
            .reshape(-1, _SLOTS_PER_BUCKET)
            .copy()
            for table in tables
        ]

    def tables(self) -> list[bytes]:
        """Serialize the non-empty tables in the format accepted by the constructor."""
        return [table.tobytes() for table in self._tables if table.any()]

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        found = np.zeros(len(hashes), bool)
        for table in self._tables:
            fingerprints, *buckets = _fingerprints_and_buckets(hashes, len(table))
            for bucket in buckets:
                found |= (table[bucket] == fingerprints[:, None]).any(axis=1)
        return found

    def insert(self, hashes: np.ndarray) -> None:
        """Add the hashes, which should be distinct."""
        if self._tables and _insert_hashes(
            table_copy := self._tables[-1].copy(), hashes
        ):
            self._tables[-1] = table_copy
            return
        n_buckets = 2 * len(self._tables[-1]) if self._tables else 2
        while not _insert_hashes(
            table := np.zeros((n_buckets, _SLOTS_PER_BUCKET), _FINGERPRINT_DTYPE),
            hashes,
        ):
            n_buckets *= 2
        self._tables.append(table)

    def delete(self, hashes: np.ndarray) -> None:
        """Remove previously inserted hashes.

        Larger tables are searched first. Hashes that collide there also collide in every smaller table, so if
        deleting one removes the other's entry, the remaining entry still matches the other hash.
        """
        for table in reversed(self._tables):
            for bucket_choice in (0, 1):
                hashes = _delete_hashes(table, hashes, bucket_choice)
        if len(hashes):
            raise KeyError(f"{len(hashes)} hashes were never inserted")


def _fingerprints_and_buckets(
    hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each hash's fingerprint and two candidate buckets. Fingerprint 0 is reserved for empty slots."""
    fingerprints = np.maximum((hashes >> 48).astype(_FINGERPRINT_DTYPE), 1)
    primary_bucket = (hashes & (n_buckets - 1)).astype(np.int64)
    return (
        fingerprints,
        primary_bucket,
        _alternate_bucket(primary_bucket, fingerprints, n_buckets),
    )


def _alternate_bucket(
    bucket: np.ndarray, fingerprints: np.ndarray, n_buckets: int
) -> np.ndarray:
    return bucket ^ (fingerprints.astype(np.int64) * 0x5BD1E995 >> 8) & (n_buckets - 1)


def _insert_hashes(table: np.ndarray, hashes: np.ndarray) -> bool:
    """Insert in rounds of one fingerprint per bucket. Return False on failure, which may corrupt the table."""
    if np.count_nonzero(table) + len(hashes) > _MAX_LOAD_FACTOR * table.size:
        return False
    fingerprints, buckets, _ = _fingerprints_and_buckets(hashes, len(table))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_KICKS):
        if not len(fingerprints):
            return True
        target_buckets, indices = np.unique(buckets, return_index=True)
        is_free = table[target_buckets] == 0
        slots = np.where(
            is_free.any(axis=1),
            is_free.argmax(axis=1),
            rng.integers(_SLOTS_PER_BUCKET, size=len(target_buckets)),
        )
        table[target_buckets, slots], fingerprints[indices] = (
            fingerprints[indices],
            table[target_buckets, slots],
        )
        pending = fingerprints != 0
        fingerprints, buckets = fingerprints[pending], _alternate_bucket(
            buckets[pending], fingerprints[pending], len(table)
        )
    return False


def _delete_hashes(
    table: np.ndarray, hashes: np.ndarray, bucket_choice: int
) -> np.ndarray:
    """Clear one slot per hash found in its primary (0) or alternate (1) bucket, and return the remaining hashes."""
    while True:
        fingerprints, *buckets = _fingerprints_and_buckets(hashes, len(table))
        matches = table[buckets[bucket_choice]] == fingerprints[:, None]
        found = np.flatnonzero(matches.any(axis=1))
        if not len(found):
            return hashes
        slots, indices = np.unique(
            buckets[bucket_choice][found] * _SLOTS_PER_BUCKET
            + matches[found].argmax(axis=1),
            return_index=True,
        )
        table.flat[slots] = 0
        hashes = np.delete(hashes, found[indices])
