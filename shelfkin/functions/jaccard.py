"""Jaccard distance from set counts, and distance thresholds that avoid floating-point rounding errors."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def similarity() -> Column:
    """Compute Jaccard similarity from ``shared_count`` and ``union_count``.

    A single division maps equal fractions to equal doubles, so sorting by the result ranks pairs exactly.
    """
    return col("shared_count") / col("union_count")


def distance_columns() -> dict[str, Column]:
    """Derive ``union_count`` and ``jaccard_distance`` from ``shared_count``, ``size_a`` and ``size_b``."""
    union_count = col("size_a") + col("size_b") - col("shared_count")
    return {
        "union_count": union_count,
        "jaccard_distance": 1 - col("shared_count") / union_count,
    }


def distance_band() -> Column:
    """Compute the distance bucket ``band``, floor(10 * distance), from ``shared_count`` and ``union_count``."""
    return (
        expr("10 * (union_count - shared_count) div union_count")
        .cast("int")
        .alias("band")
    )


@dataclass(frozen=True)
class DistanceLimit:
    """An upper bound on Jaccard distance, evaluated with integer arithmetic."""

    distance: Fraction
    inclusive: bool

    def __post_init__(self) -> None:
        if self.distance < 0:
            raise ValueError(
                f"a distance limit can't be negative, got {float(self.distance)}"
            )

    @classmethod
    def at_most(cls, distance: float) -> "DistanceLimit":
        """Create an inclusive upper bound."""
        return cls(Fraction(distance).limit_denominator(), inclusive=True)

    @classmethod
    def below(cls, distance: float) -> "DistanceLimit":
        """Create an exclusive upper bound."""
        return cls(Fraction(distance).limit_denominator(), inclusive=False)

    def admits(self, shared_count: Column, union_count: Column) -> Column:
        """Return a predicate that checks the given intersection and union sizes against the distance limit."""
        scaled_distance = (union_count - shared_count) * self.distance.denominator
        scaled_limit = union_count * self.distance.numerator
        return (
            scaled_distance <= scaled_limit
            if self.inclusive
            else scaled_distance < scaled_limit
        )

    def admits_pair(self) -> Column:
        """Return a predicate that checks ``shared_count`` and ``union_count`` against the distance limit."""
        return self.admits(col("shared_count"), col("union_count"))
