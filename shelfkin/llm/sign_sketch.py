"""16-byte SimHash sketches of vectors, used to prune distant neighbour candidates (Charikar, 2002).

Each bit records which side of a random hyperplane the vector lies on. Two vectors at an angle theta differ in each
bit with probability theta / pi, regardless of their dimension.
"""

import math
from functools import lru_cache, reduce
from operator import add

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, col

SKETCH_COLUMNS = ("sketch_0", "sketch_1")
_SKETCH_BITS = 64 * len(SKETCH_COLUMNS)


def compute_sign_sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Compute the ``SKETCH_COLUMNS`` values for each row of ``unit_vectors``."""
    return np.packbits(
        unit_vectors @ _random_hyperplanes(unit_vectors.shape[1]) > 0, axis=1
    ).view(np.int64)


def hamming_distance(left_alias: str, right_alias: str) -> Column:
    """Return the Hamming distance between the ``SKETCH_COLUMNS`` of two aliased DataFrames."""
    return reduce(
        add,
        (
            bit_count(
                col(f"{left_alias}.{column}").bitwiseXOR(col(f"{right_alias}.{column}"))
            )
            for column in SKETCH_COLUMNS
        ),
    )


def max_hamming_distance(min_cosine: float, false_negative_rate: float = 1e-6) -> int:
    """Return the lowest ``hamming_distance`` threshold that meets ``false_negative_rate`` for pairs at ``min_cosine``."""
    flip_prob = math.acos(min_cosine) / math.pi
    tail_prob = 0.0
    for distance in range(_SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(_SKETCH_BITS, distance)
            * flip_prob**distance
            * (1 - flip_prob) ** (_SKETCH_BITS - distance)
        )
        if tail_prob > false_negative_rate:
            return distance
    return 0


@lru_cache(maxsize=8)
def _random_hyperplanes(dimension: int) -> np.ndarray:
    return np.random.default_rng([_SKETCH_BITS, dimension, 1]).normal(
        size=(dimension, _SKETCH_BITS)
    )
