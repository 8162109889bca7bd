"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages except
the last return only the columns of ``documents``. Null text is treated as empty, and empty input produces
empty output. The three middle stages drop rows with a null ``doc_id`` and deduplicate their input by
``doc_id``, keeping the maximum text value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfkin.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from shelfkin.llm.jaccard_join import deduplicate_by_similarity
from shelfkin.llm.line_dedup import drop_repeated_lines
from shelfkin.llm.mixing import mix_sources, resample_documents
from shelfkin.llm.packing import pack_documents, load_training_vocabulary
from shelfkin.llm.quality import fit_corpus_quality_model, filter_by_quality_score
from shelfkin.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    return filter_by_quality_score(
        docs.select(*DOCUMENT_COLUMNS), fit_corpus_quality_model(spark, sf_dir)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document, and recompute ``n_chars``."""
    deduplicated = drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    return deduplicated.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster connected by Jaccard similarity >= 0.8 on five-word shingles."""
    return deduplicate_by_similarity(docs.select(*DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, using each document at most twice. Copies share a ``doc_id``."""
    return resample_documents(docs.select(*DOCUMENT_COLUMNS), mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including copies, and return each chunk's token ids and training sequence position."""
    return pack_documents(docs, load_training_vocabulary())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
