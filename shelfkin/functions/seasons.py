"""Season codes: a family letter followed by a year number, such as F7 or C10."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, when

from shelfkin.functions.keys import translate

# Maps the first letter of a season code to its family.
SEASON_FAMILIES = {
    "C": "basic",
    "F": "fall",
    "H": "winter",
    "U": "summer",
    "S": "spring",
}
# Maps a season family to its group. Not every family has one.
SEASON_GROUPS = {
    "basic": "basic",
    "spring": "ss",
    "summer": "ss",
    "fall": "fw",
    "winter": "fw",
}


def season_family(code: Column) -> Column:
    """Return the season family, ``NA`` for an empty code, or ``special`` for an unknown or null code."""
    return coalesce(
        translate(substring(code, 1, 1), SEASON_FAMILIES | {"": "NA"}), lit("special")
    )


def season_year(code: Column) -> Column:
    """Return the season year (2012 to 2019), or 0. Basic codes are offset by one: C3 and F2 are both 2012."""
    year_number = substring(code, 2, 2).try_cast("int")
    return (
        when(code.rlike(r"\A[FHUS][2-9]\z"), year_number + 2010)
        .when(code.rlike(r"\AC([3-9]|10)\z"), year_number + 2009)
        .otherwise(0)
    )


def season_group(family: Column) -> Column:
    """Map a family to ``basic``, ``ss`` (spring/summer) or ``fw`` (fall/winter), or null if it has no group."""
    return translate(family, SEASON_GROUPS)


def season_correspondence(family: Column, year: Column, week: Column) -> Column:
    """Classify a product as ``current``, ``aged`` or ``special`` in a given week by its season family and year."""
    week_year = substring(week.cast("string"), 1, 4).cast("int")
    return (
        when(family.isNull() | (family == "special"), "special")
        .when(week_year <= year, "current")
        .otherwise("aged")
    )
