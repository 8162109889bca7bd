"""Train a quality classifier on labelled documents and use it to score a corpus."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    broadcast,
    col,
    count,
    crc32,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfkin.llm.corpus import (
    select_document_texts,
    deduplicate_by_key,
    read_corpus,
    text_bytes,
)
from shelfkin.llm.subwords import SubwordModel
from shelfkin.llm.workers import map_rows, ship_package
from shelfkin.operators.joins import union_by_name
from shelfkin.sources.literal import create_literal_df
from shelfkin.sources.scratch import materialize, materialize_with_metrics
from shelfkin.sources.tables import TableLocations

MIN_SCORE = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Attributes:
        max_examples: Maximum number of labelled documents to train on, sampled by a hash of their id.
        epochs: Number of passes over the examples.
        min_steps: Minimum number of SGD steps per epoch. Smaller training sets are repeated to reach it.
        shards: Number of parallel SGD tasks. Their models are averaged after each epoch.
        rate: Initial learning rate, which decays linearly to zero.
        bucket_bits: N-grams are hashed into ``2 ** bucket_bits`` embedding buckets.
        dimension: Embedding dimension.
        seed: Random seed for sampling, shuffling and weight initialisation.
    """

    max_examples: int = 8000
    epochs: int = 3
    min_steps: int = 1000
    shards: int = 4
    rate: float = 0.4
    bucket_bits: int = 18
    dimension: int = 8
    seed: int = 0


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Fit a model on the full text of the documents that have a ``quality`` of 0 or 1 in ``labels``.

    Other labels, labels with no matching document and rows with a null ``doc_id`` are ignored. Duplicate ids
    resolve to the maximum text and the maximum label. With no examples, the model scores everything 0.5. The
    result doesn't depend on row order or partitioning.
    """
    texts = select_document_texts(documents)
    labels = deduplicate_by_key(
        labels.select("doc_id", "quality").where(col("quality").isin(0, 1)), "doc_id"
    )
    sample_key = xxhash64(lit(training.seed), "doc_id")
    sampled_labels = (
        labels.join(texts, "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(training.max_examples)
    )
    # Safe to broadcast: at most ``max_examples`` ids and labels.
    examples = texts.join(broadcast(sampled_labels), "doc_id").select(
        "doc_id", text_bytes(), col("quality").cast("int")
    )
    examples, metrics = materialize_with_metrics(examples, "examples", rows=count("*"))
    if not metrics["rows"]:
        return _init_model(training)
    n_repeats = math.ceil(training.min_steps / metrics["rows"])
    repeated_examples = examples.withColumn(
        "showing", explode(sequence(lit(1), lit(n_repeats)))
    )

    # The model is stored in a table between epochs and passed to each shard as its first row.
    model = create_literal_df(documents.sparkSession, [], "model binary")
    shard_ids = explode(sequence(lit(0), lit(training.shards - 1)))
    for epoch in range(training.epochs):
        shuffle_key = xxhash64(sample_key, lit(epoch), "showing")
        sharded_examples = repeated_examples.withColumns(
            {
                "turn": shuffle_key,
                "shard": pmod(shuffle_key, lit(training.shards)).cast("int"),
            }
        )
        shards = union_by_name(
            model.withColumn("shard", shard_ids), sharded_examples
        ).repartitionById(training.shards, "shard")
        shuffled = shards.sortWithinPartitions(asc_nulls_first("turn")).select(
            "model", "text", "quality"
        )
        train_fn = partial(
            _train_shard, training, epoch, n_repeats * metrics["rows"] / training.shards
        )
        fitted = map_rows(shuffled, train_fn, "model binary, examples int")
        model = materialize(
            map_rows(fitted.repartition(1), _average_models, "model binary"), "model"
        )
    return SubwordModel.from_bytes(model.first().model)


def quality_score(spark: SparkSession, model: SubwordModel) -> Column:
    """Return a column with the probability that a row's full ``text`` has quality 1.

    Every row is scored, regardless of its id and other columns. Null text is scored as an empty string.
    """
    ship_package(spark)
    folded_model = model.folded()

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            [folded_model.probabilities(text.as_py())[1] for text in texts],
            pa.float64(),
        )

    return score(text_bytes())


def filter_by_quality_score(
    documents: DataFrame, model: SubwordModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged. A row's score depends only on its text."""
    return documents.where(quality_score(documents.sparkSession, model) >= min_score)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for testing."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_corpus_quality_model(
    spark: SparkSession, tables: TableLocations
) -> SubwordModel:
    """Fit the quality model on the corpus, excluding the held-out labels."""
    labels = read_corpus(spark, tables, "labels").where(~is_held_out())
    return fit_quality_model(read_corpus(spark, tables, "documents"), labels)


def quality_scores(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    score = quality_score(spark, fit_corpus_quality_model(spark, tables))
    documents = read_corpus(spark, tables, "documents")
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def _init_model(training: TrainingConfig) -> SubwordModel:
    return SubwordModel.untrained(
        training.bucket_bits, training.dimension, classes=2, seed=training.seed
    )


def _train_shard(
    training: TrainingConfig, epoch: int, expected: float, rows: Iterator[tuple]
) -> Iterator[tuple[bytes, int]]:
    """Run one epoch of SGD on a shard of about ``expected`` examples."""
    model, n_examples = _init_model(training), 0
    for checkpoint, text, label in rows:
        if checkpoint:
            model = SubwordModel.from_bytes(checkpoint)
            continue
        progress = (epoch + min(n_examples / expected, 1)) / training.epochs
        model.learn(text, label, training.rate * (1 - progress))
        n_examples += 1
    yield model.to_bytes(), n_examples


def _average_models(fitted: Iterator[tuple[bytes, int]]) -> Iterator[tuple[bytes]]:
    """Average the shard models, weighted by example count and summed in a deterministic order."""
    models, example_counts = zip(*sorted(fitted), strict=True)
    yield (
        SubwordModel.average(
            list(map(SubwordModel.from_bytes, models)), list(example_counts)
        ).to_bytes(),
    )
