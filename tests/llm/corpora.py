"""Small test corpora. All texts, names and numbers are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfkin.definitions import load_sql_definition

Documents = Sequence[tuple[int | None, str | None]]

# Column names that the operators use internally.
CLASHING_NAMES = """
    _row _rows _range row rows key count shard hash lines dropped n_lines block blocks bucket name level position kept
    kind value end start context cell copies rate tilt target rank length offset ids piece digest signature component_id
""".split()

# Null, empty and whitespace-only texts, a duplicate row, two texts with the same ID, and a null ID.
EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\r\x0b\x0c"),
    (-4, "This row was sent twice."),
    (-4, "This row was sent twice."),
    (-5, "A first text under this id."),
    (-5, "Zero width​, NUL\x00, emoji 😀 and a no-break space."),
    (None, "This row has no id at all."),
]


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from the rows, adding columns whose names collide with the operators' internal columns."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    extra_columns = {
        name: lit("extra") for name in CLASHING_NAMES if name not in struct_type.names
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def make_documents_df(spark: SparkSession, rows: Documents) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def deduplicate_texts_by_id(rows: Documents) -> dict[int, str]:
    """Deduplicate rows as the operators do: keep the maximum text per non-null ID, ordered by ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def words(rng: random.Random, word_count: int) -> list[str]:
    syllables = "an er ti on the ing ch ou é ß re nd".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def generate_prose(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def run_reference_query(tables: str, query_name: str) -> pa.Table:
    """Run a SQL definition in DuckDB against the documents in the ``tables`` directory."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{os.path.join(tables, 'documents.parquet')}'"
        )
        return connection.sql(load_sql_definition(query_name)).to_arrow_table()


def find_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
