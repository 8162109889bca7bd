"""Compare two bounded blocks of rows within a task, without materializing their pairs as rows."""

from collections.abc import Iterator, Sequence

import numpy as np

_COLUMN_BATCH_SIZE = 4096


def compute_intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets by multiplying incidence matrices."""
    common_values = np.intersect1d(
        _distinct_values(left), _distinct_values(right), assume_unique=True
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        _iter_incidence_matrices(left, common_values),
        _iter_incidence_matrices(right, common_values),
        strict=True,
    ):
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def local_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each zero-indexed node with the smallest id in its connected component, given edges from ``src`` to ``dst``."""
    labels = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        src, dst = labels[src], labels[dst]
    return labels


def _distinct_values(sets: Sequence[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(sets))
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _iter_incidence_matrices(
    sets: Sequence[np.ndarray], values: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set-by-value incidence matrix in column batches. ``values`` must be sorted."""
    if not len(values):
        return
    elements = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    columns = np.minimum(values.searchsorted(elements), len(values) - 1)
    is_match = values[columns] == elements
    rows, columns = rows[is_match], columns[is_match]
    for start in range(0, len(values), _COLUMN_BATCH_SIZE):
        matrix = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, len(values) - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        matrix[rows[in_batch], columns[in_batch] - start] = 1
        yield matrix
