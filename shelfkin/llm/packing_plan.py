"""Bin packing of pieces into sequences, planned from the histogram of piece lengths alone.

The histogram has one entry per possible length, so planning cost doesn't grow with the corpus.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths``, longest first, and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that together use exactly ``counts[length]`` pieces of each length.

    In descending order of length, each piece is combined with up to three others that exactly fill the
    remaining capacity, while such pieces are available. The rest are packed by best-fit decreasing.

    An exact fit of short pieces can use up the only space available to a longer one. The plan is therefore
    built twice, once restricted to combinations that include the longest piece that fits, and the plan with
    fewer sequences is returned.
    """
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plans = (
        _build_plan(counts, capacity, require_longest)
        for require_longest in (True, False)
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def _build_plan(
    counts: Mapping[int, int], capacity: int, require_longest: bool
) -> list[PackingPattern]:
    remaining = Counter(counts)
    index = _SumIndex(remaining)
    patterns = []
    for length in sorted(remaining, reverse=True):
        complements = index.combinations(capacity - length, require_longest)
        while remaining[length] and (complement := next(complements, None)) is not None:
            lengths = tuple(sorted((length, *complement), reverse=True))
            required = Counter(lengths)
            if n_sequences := min(
                remaining[piece_length] // count
                for piece_length, count in required.items()
            ):
                remaining.subtract(
                    {
                        piece_length: count * n_sequences
                        for piece_length, count in required.items()
                    }
                )
                patterns.append(PackingPattern(lengths, n_sequences))
    return patterns + _best_fit_decreasing(+remaining, capacity)


class _SumIndex:
    """A hash index from a sum to the available piece lengths that add up to it.

    Single lengths are looked up directly in the remaining counts. Pairs are indexed lazily per sum and
    evicted once exhausted. Triples combine each single length with the pairs that sum to the remainder.
    """

    def __init__(self, remaining: Counter):
        self._stock = remaining
        self._pairs: dict[int, list[int]] = {}

    def combinations(
        self, total: int, require_longest: bool
    ) -> Iterator[tuple[int, ...]]:
        """Yield combinations of up to three lengths that sum to ``total``, longest first.

        The caller may decrement the remaining counts during iteration.
        """
        if not total:
            yield ()
        for longest in range(total, (total - 1) // 3, -1):
            if not self._stock[longest]:
                continue
            remainder = total - longest
            if remainder <= longest:
                yield (longest, remainder) if remainder else (longest,)
            for shortest in self._pairs_of(remainder):
                if remainder - shortest > longest or not self._stock[longest]:
                    break
                yield longest, remainder - shortest, shortest
            if require_longest and self._stock[longest]:
                return

    def _pairs_of(self, total: int) -> list[int]:
        """Return the shorter length of each available pair that sums to ``total``, in descending order."""
        candidates = self._pairs.get(total, range(total // 2, 0, -1))
        self._pairs[total] = [
            length
            for length in candidates
            if self._stock[length] and self._stock[total - length]
        ]
        return self._pairs[total]


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces by best-fit decreasing, updating sequences with the same pattern as a batch."""
    bins: list[tuple[int, PackingPattern]] = []
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            best_idx = bisect.bisect_left(bins, (length,))
            space, pattern = (
                bins.pop(best_idx)
                if best_idx < len(bins)
                else (capacity, PackingPattern((), n_remaining))
            )
            per_bin = min(space // length, n_remaining)
            n_filled = min(pattern.sequences, n_remaining // per_bin)
            bisect.insort(
                bins,
                (
                    space - per_bin * length,
                    PackingPattern(pattern.lengths + (length,) * per_bin, n_filled),
                ),
            )
            if pattern.lengths and n_filled < pattern.sequences:
                bisect.insort(
                    bins,
                    (
                        space,
                        PackingPattern(pattern.lengths, pattern.sequences - n_filled),
                    ),
                )
            n_remaining -= per_bin * n_filled
    return [pattern for _, pattern in bins]
