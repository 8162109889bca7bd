"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sets that meet the similarity threshold always share one.

Sets are bucketed into bands by size, and a pair belongs to the band of its smaller set. Within a band, similar
sets differ in at most k features. The feature domain is partitioned into enough groups that at least one
contains no more than ``left_out`` of the differences. Each group is partitioned again into ``parts``, and every
subset that omits ``left_out`` parts produces one signature: a hash of the features in that subset.
"""

import bisect
import math
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

# Group count multiplier. Extra groups make similar sets share several signatures, so the most frequent can be skipped.
_SURPLUS = Fraction(11, 10)


class _Band(NamedTuple):
    number: int
    largest_size: int
    groups: int
    borders: np.ndarray
    salts: np.ndarray


class PartEnum:
    """Signature generator for a Jaccard ``similarity`` threshold. Sets are sorted arrays of 64-bit hashes.

    A set has signatures in its own band and possibly the previous one. Their lowest bit is the band's parity.
    """

    def __init__(self, similarity: Fraction, parts: int = 3, left_out: int = 1):
        if not (0 < similarity <= 1 and 0 <= left_out < parts):
            raise ValueError(
                "similarity must lie in (0, 1], and left_out in [0, parts)"
            )
        self._similarity = similarity
        self._parts = parts
        self._left_out = left_out
        omissions = combinations(range(parts), left_out)
        self._subsets = np.array(
            [[part not in omitted for part in range(parts)] for omitted in omissions],
            np.uint64,
        ).T
        self._largest_sizes = [math.floor(1 / similarity)]
        self._by_number: dict[int, _Band] = {}
        self._by_size: dict[int, list[_Band]] = {}

    def signatures(self, features: np.ndarray) -> np.ndarray:
        """Compute all signatures of a non-empty set."""
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), features.cumsum()])
        band_signatures = []
        for band in self._bands(len(features)):
            boundary_sums = np.append(
                prefix_sums[features.searchsorted(band.borders)], prefix_sums[-1]
            )
            subset_sums = (boundary_sums[1:] - boundary_sums[:-1]).reshape(
                band.groups, self._parts
            ) @ self._subsets
            band_signatures.append((subset_sums.ravel() << 1) + band.salts)
        return np.concatenate(band_signatures)

    def spare(self, size: int) -> list[int]:
        """Return how many signatures a set of this size can skip in its even band and in its odd band.

        The set shares at least one more signature than that with every similar set. A similar pair therefore
        still matches if all sets skip their last signatures under the same global ordering (prefix filtering).
        """
        skippable = [0, 0]
        for band in self._bands(size) if size else ():
            other_size = (
                math.floor(size / self._similarity)
                if size <= band.largest_size
                else band.largest_size
            )
            per_group, extra = divmod(self._differences(size, other_size), band.groups)
            shared = extra * self._intact_subsets(per_group + 1) + (
                band.groups - extra
            ) * self._intact_subsets(per_group)
            skippable[band.number % 2] = shared - 1
        return skippable

    def signatures_per_feature(self) -> float:
        """Estimate the number of signatures per feature for a large set."""
        size = 1000
        return sum(len(band.salts) for band in self._bands(size)) / size

    def _differences(self, size: int, other_size: int) -> int:
        """Return the maximum Hamming distance between similar sets of at most these sizes."""
        return math.floor(
            (size + other_size) * (1 - self._similarity) / (1 + self._similarity)
        )

    def _intact_subsets(self, n_differences: int) -> int:
        """Return the minimum number of a group's subsets with no differences. The worst case is an even spread."""
        return math.comb(
            max(self._parts - n_differences, 0), self._parts - self._left_out
        )

    def _bands(self, size: int) -> list[_Band]:
        if size not in self._by_size:
            while self._largest_sizes[-1] < size:
                self._largest_sizes.append(
                    math.floor((self._largest_sizes[-1] + 1) / self._similarity)
                )
            numbers = {
                bisect.bisect_left(self._largest_sizes, n)
                for n in (math.ceil(size * self._similarity), size)
            }
            self._by_size[size] = [self._band(number) for number in sorted(numbers)]
        return self._by_size[size]

    def _band(self, number: int) -> _Band:
        if number not in self._by_number:
            largest_size = self._largest_sizes[number]
            max_differences = self._differences(
                largest_size, math.floor(largest_size / self._similarity)
            )
            n_groups = math.ceil(
                (max_differences + 1) * _SURPLUS / (self._left_out + 1)
            )
            n_parts = n_groups * self._parts
            boundaries = np.arange(n_parts, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // n_parts
            )
            salts = (
                np.random.PCG64(number).random_raw(n_groups * self._subsets.shape[1])
                << 1
                | number % 2
            )
            self._by_number[number] = _Band(
                number, largest_size, n_groups, boundaries, salts
            )
        return self._by_number[number]
