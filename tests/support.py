"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfkin.definitions import load_sql_definition
from shelfkin.sources.tables import SCHEMAS

# Make Spark plan kilobyte-sized test inputs as it would terabyte-scale data.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

_ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "double": "float64",
    "string": "string",
    "date": "date32",
}


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write rows of a source table to a single Parquet file; omitted columns are null."""
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **rows: Sequence[Mapping]) -> str:
    """Write all source tables; omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def run_sql(tables: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB over the source tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{tables}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_query(tables: str, name: str) -> pa.Table:
    """Run the named reference SQL definition in DuckDB."""
    return run_sql(tables, load_sql_definition(name))


def to_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*table.to_pydict().values(), strict=True))


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count rows for order-independent comparison, rounding floats to ignore summation error."""

    def normalize(value):
        if isinstance(value, list):
            return tuple(map(normalize, value))
        return round(value + 1e-9 / 3, 6) if isinstance(value, float) else value

    row_tuples = to_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows
    return Counter(tuple(map(normalize, row)) for row in row_tuples)


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert [dtype.id for dtype in actual_table.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    actual_rows = to_multiset(actual_table)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def get_data_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of each data file under a folder, keyed by relative path."""
    paths = (
        path
        for path in folder.rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}


def get_shuffle_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
