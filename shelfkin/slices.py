"""Slices: combinations of feature level, business unit and season that are analysed independently."""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import col

SLICE_COLUMNS = ("feature_level", "soar_no", "season1")
SLICE_SCHEMA = "feature_level string, soar_no bigint, season1 string"
SliceKey = tuple[str, int, str]
# A batch combines the seasons of one feature level and business unit.
BATCH_COLUMNS = ("feature_level", "soar_no")

LEVELS = ("class", "line", "prod", "na")
BUSINESS_UNITS = (101, 102, 103, 104, 105)
SEASONS = ("basic", "ss", "fw")


def canonical_level(name: str) -> str:
    """Return the canonical level name, accepting ``cls`` as an alias for ``class`` and rejecting unknown names."""
    level = "class" if name == "cls" else name
    if level not in LEVELS:
        raise ValueError(
            f"unknown feature level {name!r}; expected one of {', '.join(LEVELS)}"
        )
    return level


def make_slice_key(level: str, unit: int | str, season: str) -> SliceKey:
    """Validate and normalize the arguments into a tuple of ``SLICE_COLUMNS`` values."""
    if not season:
        raise ValueError("a slice needs a season")
    return canonical_level(level), int(unit), season


@dataclass(frozen=True)
class Slices:
    """Every combination of the given levels, units and seasons; all 60 by default."""

    levels: tuple[str, ...] = LEVELS
    units: tuple[int, ...] = BUSINESS_UNITS
    seasons: tuple[str, ...] = SEASONS

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "levels", tuple(dict.fromkeys(map(canonical_level, self.levels)))
        )
        object.__setattr__(self, "units", tuple(dict.fromkeys(map(int, self.units))))
        object.__setattr__(self, "seasons", tuple(dict.fromkeys(self.seasons)))

    def keys(self) -> list[SliceKey]:
        """Return each slice as a tuple of ``SLICE_COLUMNS`` values."""
        return list(product(self.levels, self.units, self.seasons))

    def condition(self) -> Column:
        """Return a filter predicate that matches rows in these slices."""
        return (
            col("feature_level").isin(*self.levels)
            & col("soar_no").isin(*self.units)
            & col("season1").isin(*self.seasons)
        )


ALL_SLICES = Slices()
