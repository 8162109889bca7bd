from itertools import combinations

import numpy as np

from shelfkin.llm.corpus import SCHEMAS
from shelfkin.llm.embedding_dedup import find_embedding_duplicates
from shelfkin.llm.lattice import ROOTS, LatticeHash, nearest_points, unit_vectors
from shelfkin.llm.sign_sketch import max_hamming_distance, compute_sign_sketches
from tests.llm.corpora import make_df, find_component_ids
from tests.support import to_tuples


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(8).normal(0, 3, (500, 8))
    nearest = nearest_points(points)
    assert ROOTS.shape == (240, 8) and (np.square(ROOTS).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    neighbour_distances = np.linalg.norm(
        points[:, None] - (nearest[:, None] + ROOTS), axis=2
    )
    assert (
        np.linalg.norm(points - nearest, axis=1) <= neighbour_distances.min(axis=1)
    ).all()


def test_lattice_hash_collides_for_similar_vectors_and_rarely_for_unrelated_vectors():
    assert LatticeHash().recall(0.93, trials=1000) >= 0.99
    assert LatticeHash().recall(0.93, dimension=768, trials=300) >= 0.98
    assert LatticeHash().recall(0.0, trials=1000) <= 0.02
    assert LatticeHash(probes=0).recall(0.93, trials=1000) < 0.95


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_unrelated_pairs():
    base, unrelated = map(
        unit_vectors, np.random.default_rng(7).normal(size=(2, 20_000, 64))
    )
    orthogonal = unit_vectors(
        unrelated - base * (base * unrelated).sum(axis=1, keepdims=True)
    )
    similar = 0.93 * base + np.sqrt(1 - 0.93**2) * orthogonal

    def passes_filter(candidates: np.ndarray) -> np.ndarray:
        differing_bits = (
            compute_sign_sketches(base) ^ compute_sign_sketches(candidates)
        ).view(np.uint8)
        return np.unpackbits(differing_bits, axis=1).sum(
            axis=1
        ) <= max_hamming_distance(0.93)

    assert passes_filter(similar).all()
    assert passes_filter(unrelated).mean() < 0.001


def test_edges_match_brute_force_in_dense_cells_and_near_threshold(spark):
    rng = np.random.default_rng(9)
    centroids = unit_vectors(rng.normal(size=(41, 64)))
    dense_cluster = centroids[0] + rng.normal(0, 0.012, (120, 64))
    near_threshold = np.repeat(centroids[1:], 5, axis=0) + rng.normal(
        0, 0.034, (200, 64)
    )
    vectors = np.float32(
        [
            *dense_cluster,
            *near_threshold,
            *[dense_cluster[0]] * 30,
            *rng.normal(size=(100, 64)),
        ]
    )
    labels = [0 if i % 10 else 1 for i in range(len(vectors))]
    ids = rng.permutation(len(vectors)).tolist()

    cosines = unit_vectors(vectors) @ unit_vectors(vectors).T
    pairs = combinations(range(len(vectors)), 2)
    edges = [
        (ids[a], ids[b])
        for a, b in pairs
        if labels[a] == labels[b] and cosines[a, b] >= 0.93
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(ids))
    components = find_component_ids(ids, edges)

    embeddings_df = make_df(
        spark, zip(ids, vectors.tolist(), labels, strict=True), SCHEMAS["embeddings"]
    )
    actual = sorted(to_tuples(find_embedding_duplicates(embeddings_df, block_rows=32)))
    assert [vec_id for vec_id, *_ in actual] == sorted(ids)
    assert all(
        n_links <= degrees[vec_id] and group_id >= components[vec_id]
        for vec_id, n_links, group_id, _ in actual
    )
    assert all(actual[vec_id][1] == degrees[vec_id] for vec_id in ids[:120])
    assert (
        sum(actual[vec_id][1] for vec_id in ids[120:320])
        >= 0.97 * degrees[ids[120:320]].sum()
        > 100
    )
    assert (
        np.mean(
            [
                row[2:] == (components[row[0]], components[row[0]] == row[0])
                for row in actual
            ]
        )
        >= 0.99
    )


def test_invalid_and_incompatible_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
        (33, [1.0, 2.0], 1),
    ]
    invalid_id_rows = [duplicates[0], (None, [1.0, 2.0], 1)]
    result_df = find_embedding_duplicates(
        make_df(
            spark,
            rows + duplicates + invalid_id_rows,
            "vec_id int, embedding array<double>, label int",
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (n, 3, 30, n == 30) for n, *_ in duplicates
    ]
    assert sorted(to_tuples(result_df)) == expected


def test_negative_zero_matches_positive_zero(spark):
    embeddings_df = make_df(
        spark, [(1, [-0.0, 1.0], 1), (2, [0.0, 1.0], 1)], SCHEMAS["embeddings"]
    )
    assert sorted(to_tuples(find_embedding_duplicates(embeddings_df))) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
