"""Create small DataFrames from Python literals."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a constant DataFrame that, unlike ``createDataFrame``, needs no Python worker and has a known size."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    records_array = from_json(lit(json.dumps(records)), ArrayType(row_type))
    df = spark.range(1, numPartitions=1).select(inline(records_array))
    return df if records else df.where(lit(False))
