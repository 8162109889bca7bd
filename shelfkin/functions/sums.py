"""Sum aggregation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. Nulls are ignored, and an all-null column sums to null."""
    return [F.sum(column).alias(column) for column in columns]


def total(column: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return coalesce(F.sum(column), lit(0))
