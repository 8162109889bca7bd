import random

import pytest
from shelfkin.similarity.pairs import jaccard_lsh_pairs
from shelfkin.similarity.sizing import lsh_recall_report
from tests.support import to_multiset, run_reference_query, to_tuples


def signature_similarity(signature_a, signature_b):
    return sum(a == b for a, b in zip(signature_a, signature_b, strict=True)) / len(
        signature_a
    )


def test_lsh_with_100_hash_tables_matches_theoretical_recall(spark, sample_tables):
    report = to_tuples(lsh_recall_report(spark, sample_tables))
    assert to_multiset(row[:-1] for row in report) == to_multiset(
        run_reference_query(sample_tables, "expected_recall")
    )
    for _, band, exact_pairs, expected_pairs, found_pairs in report:
        assert found_pairs <= exact_pairs
        assert abs(found_pairs - expected_pairs) <= 5 + exact_pairs * (
            0.1 if band == 9 else 0.01
        )
