import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from shelfkin.llm.quality import (
    TrainingConfig,
    fit_corpus_quality_model,
    fit_quality_model,
    is_held_out,
    filter_by_quality_score,
    quality_score,
    quality_scores,
)
from shelfkin.llm.subwords import SubwordModel
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_df,
    generate_prose,
    words,
)
from tests.support import to_tuples

SMALL_TRAINING_CONFIG = TrainingConfig(
    max_examples=120, epochs=2, min_steps=300, shards=2, bucket_bits=14
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def example(rng: random.Random, quality: int) -> str:
    """Generate prose, or corrupted text (symbol noise or repetition) when quality is 0."""
    if quality:
        return generate_prose(rng, 40)
    return (
        " ".join(f"{word}###" for word in words(rng, 40))
        if rng.random() < 0.5
        else f"{generate_prose(rng, 1)} " * 40
    )


def test_training_step_increases_label_probability_and_serialization_round_trips():
    model = SubwordModel.untrained(bucket_bits=10, dimension=4, classes=3, seed=1)
    assert model.probabilities(b"") == pytest.approx([1 / 3] * 3)
    model.learn(b"some text \xff", label=2, rate=0.5)
    probabilities = model.probabilities(b"some text \xff")
    assert probabilities.argmax() == 2 and probabilities.sum() == pytest.approx(1)
    assert (
        SubwordModel.from_bytes(model.to_bytes()).probabilities(b"some text \xff")
        == probabilities
    ).all()


def test_model_trains_with_edge_cases_and_scores_full_texts(spark):
    rng = random.Random(7)
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, example(rng, quality)) for doc_id, quality in labels),
    ]
    labels += [(None, 1), (1, None), (3, 1), (5, 7), (-1, 0), (12345, 1)]
    model = fit_quality_model(
        make_documents_df(spark, rows),
        make_df(spark, labels, LABELS_SCHEMA),
        SMALL_TRAINING_CONFIG,
    )
    reordered_model = fit_quality_model(
        make_documents_df(spark, rows[::-1]),
        make_df(spark, labels[::-1], LABELS_SCHEMA),
        SMALL_TRAINING_CONFIG,
    )
    assert np.array_equal(model.vectors, reordered_model.vectors)

    noise_with_clean_prefix = generate_prose(rng, 2000) + " word###" * 100_000
    test_rows = [
        (0, noise_with_clean_prefix),
        *((doc_id, example(rng, doc_id % 2)) for doc_id in range(1, 100)),
    ]
    filtered_df = filter_by_quality_score(make_documents_df(spark, test_rows), model)
    assert sorted(to_tuples(filtered_df.select("doc_id", "value"))) == [
        (doc_id, "extra") for doc_id in range(1, 100, 2)
    ]

    scores = to_tuples(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS).select(
            "doc_id", quality_score(spark, model)
        )
    )
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[-1] == dict(scores)[-2]


def test_training_excludes_held_out_labels(spark, tmp_path):
    documents_df = make_documents_df(
        spark, [(doc_id, "some text") for doc_id in range(50)]
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    documents_df.where(is_held_out()).select(
        "doc_id", lit(0).alias("quality")
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert fit_corpus_quality_model(spark, str(tmp_path)).probabilities(
        b"some text"
    ).tolist() == [0.5, 0.5]


def test_held_out_accuracy_on_sample_tables(spark, sample_tables):
    labels = dict(
        to_tuples(
            pq.read_table(
                f"{sample_tables}/labels.parquet", columns=["doc_id", "quality"]
            )
        )
    )
    scored_rows = quality_scores(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    for quality, min_recall in ((0, 0.8), (1, 0.97)):
        is_correct = [
            row.predicted == quality
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert np.mean(is_correct) >= min_recall
