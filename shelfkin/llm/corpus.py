"""Corpus table schemas, and the null and duplicate key handling shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from shelfkin.sources.tables import TableLocations, get_table_location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, tables: TableLocations, table_name: str
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_location(tables, table_name)
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating nulls as empty strings."""
    return text_or_empty().cast("binary").alias("text")


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key.

    Rows with a null in any key column can't be referenced and are dropped. Among duplicates, the greatest row
    is kept, comparing the other columns in order. If there are no duplicates, only the key columns are shuffled.
    """
    df = df.dropna(subset=list(keys))
    if df.groupBy(*keys).agg(count("*").alias("_rows")).agg(F.max("_rows")).first()[
        0
    ] in (None, 1):
        return df
    # Map types aren't orderable, so compare them as strings.
    sort_columns = [
        df[f"`{name}`"].cast("string") if "map<" in dtype else df[f"`{name}`"]
        for name, dtype in df.dtypes
    ]
    return (
        df.groupBy(*keys)
        .agg(max_by(struct("*"), struct(*sort_columns)).alias("_row"))
        .select("_row.*")
    )


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by ID. Null IDs are dropped and null texts become empty."""
    return deduplicate_by_key(
        documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text")),
        "doc_id",
    )
