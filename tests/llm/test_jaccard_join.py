import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shelfkin.llm import jaccard_join
from shelfkin.llm.jaccard_join import (
    SimilarityConfig,
    near_duplicate_groups,
    cluster_near_duplicates,
)
from shelfkin.llm.partenum import PartEnum
from shelfkin.llm.shared_values import find_shared_values
from shelfkin.llm.tiles import compute_intersection_sizes
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    run_reference_query,
    make_documents_df,
    make_df,
    find_component_ids,
    deduplicate_texts_by_id,
    words,
)
from tests.support import assert_tables_equal, to_tuples


def brute_force_jaccard_clusters(
    rows, config: SimilarityConfig
) -> list[tuple[int, int, int]]:
    shingle_sets = {}
    for doc_id, text in deduplicate_texts_by_id(rows).items():
        tokens = text.encode().lower().split()
        starts = range(max(len(tokens) - config.words, 0) + 1) if tokens else ()
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + config.words]) for start in starts
        }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return (
            overlap > 0
            and Fraction(overlap, len(left) + len(right) - overlap) >= config.similarity
        )

    components = find_component_ids(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )
    return [
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def apply_random_edits(
    rng: random.Random, tokens: list[str], n_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(tokens)), n_edits))
    return [
        f"edit{rng.randrange(3)}" if i in edit_positions else token
        for i, token in enumerate(tokens)
    ]


@pytest.mark.parametrize(
    "similarity", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
@pytest.mark.parametrize(("parts", "left_out"), [(3, 1), (5, 2)])
def test_sets_at_threshold_share_more_signatures_than_either_can_prune(
    similarity, parts, left_out
):
    scheme = PartEnum(similarity, parts, left_out)
    rng = np.random.default_rng(10)
    for union_size in [*range(1, 90), 400, 3000]:
        overlap = math.ceil(union_size * similarity)
        intersection = rng.integers(2**64, size=overlap, dtype=np.uint64)
        # Worst case: differences spread evenly over the domain change the most signatures.
        differences = np.array(
            [
                2**64 * n // (union_size - overlap) + 12345
                for n in range(union_size - overlap)
            ],
            np.uint64,
        )
        for split in {0, len(differences) // 2}:
            pair = [
                np.sort(np.concatenate([intersection, exclusive]))
                for exclusive in (differences[:split], differences[split:])
            ]
            matches_by_band = Counter(
                (np.intersect1d(*map(scheme.signatures, pair)) & 1).tolist()
            )
            assert any(
                all(
                    matches_by_band[band] > scheme.spare(len(values))[band]
                    for values in pair
                )
                for band in (0, 1)
            )


def test_intersection_sizes_match_brute_force():
    rng = np.random.default_rng(11)
    left, right = (
        [rng.permutation(9000)[:size] for size in sizes]
        for sizes in ([0, 5, 8000], [7000, 1])
    )
    assert compute_intersection_sizes(left, right).tolist() == [
        [len(set(a) & set(b)) for b in right] for a in left
    ]


def test_finds_shared_values_within_and_across_partitions(spark):
    rng = np.random.default_rng(12)
    pool = rng.integers(-(2**63), 2**63, 3000)
    values_by_id = {
        doc_id: np.append(rng.choice(pool[1:], 20, replace=False), pool[0])
        for doc_id in range(-50, 100)
    }
    counts = Counter(np.concatenate(list(values_by_id.values())).tolist())
    packed_df = make_df(
        spark,
        [(doc_id, values.tobytes()) for doc_id, values in values_by_id.items()],
        "doc_id bigint, packed binary",
    )
    result_df = find_shared_values(
        packed_df.select("doc_id", "packed").repartition(3),
        lambda packed: np.frombuffer(packed, np.int64),
        1,
    )
    expected = [
        (value, doc_id)
        for doc_id, values in values_by_id.items()
        for value in values.tolist()
        if counts[value] > 1
    ]
    assert sorted(to_tuples(result_df)) == sorted(expected)


@pytest.mark.parametrize("likeness", [SimilarityConfig(), SimilarityConfig(4, 0.85)])
def test_groups_match_brute_force_on_dense_clusters_chains_boilerplate_and_edge_cases(
    spark, monkeypatch, likeness
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SHINGLES", 2048)
    rng = random.Random(likeness.words)
    original = words(rng, 120)
    boilerplate = words(rng, 90)
    long_text = words(rng, 30_000)
    chain = [words(rng, 100)]
    while len(chain) < 25:
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 300),
        apply_random_edits(rng, long_text, 3000),
    ]
    texts += [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(150)]
    texts += [boilerplate + words(rng, rng.randint(5, 60)) for _ in range(80)]
    texts += [words(rng, count) for count in range(1, 12)] * 2
    texts += [["Ab", "c"], ["aB\t\n", "C"], ["É"], ["é"], ["x"] * 9]
    rng.shuffle(texts)
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(map(" ".join, texts))]
    assert sorted(
        to_tuples(cluster_near_duplicates(make_documents_df(spark, rows), likeness))
    ) == brute_force_jaccard_clusters(rows, likeness)


def test_groups_match_reference_query(spark, sample_tables):
    assert_tables_equal(
        near_duplicate_groups(spark, sample_tables),
        run_reference_query(sample_tables, "near_duplicate_groups"),
    )
