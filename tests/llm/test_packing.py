import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfkin.llm.packing import (
    assemble_sequences,
    pack_documents,
    load_training_vocabulary,
)
from shelfkin.llm.packing_plan import PackingPattern, plan_sequences
from shelfkin.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, generate_prose
from tests.llm.test_tokens import BYTES, encode_reference_ids
from tests.support import to_tuples


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            remaining for remaining in remaining_capacities if remaining >= length
        ]:
            remaining_capacities[remaining_capacities.index(min(candidates))] -= length
        else:
            remaining_capacities.append(capacity - length)
    return len(remaining_capacities)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 9) | st.integers(0, 10**12)))
def test_plan_assigns_each_chunk_once_within_capacity(length_counts):
    assigned_counts = Counter()
    for lengths, n_sequences in plan_sequences(length_counts, 40):
        assert 0 < sum(lengths) <= 40 and n_sequences > 0
        for length in lengths:
            assigned_counts[length] += n_sequences
    assert assigned_counts == +Counter(length_counts)


def test_plan_outperforms_best_fit_by_filling_gaps_with_up_to_three_chunks():
    length_counts = {51: 6, 27: 6, 26: 12, 24: 12, 22: 6, 60: 2, 40: 2}
    expected = [
        PackingPattern((60, 40), 2),
        PackingPattern((51, 27, 22), 6),
        PackingPattern((26, 26, 24, 24), 6),
    ]
    assert plan_sequences(length_counts, 100) == expected
    assert best_fit_decreasing(list(Counter(length_counts).elements()), 100) > 14


@pytest.mark.parametrize("pieces", [500, 20_000])
def test_sequence_count_is_within_one_percent_of_lower_bound(pieces):
    lengths = np.random.default_rng(3).lognormal(6.3, 1, pieces).astype(int) % 1024 + 1
    n_sequences = sum(
        pattern.sequences for pattern in plan_sequences(Counter(lengths.tolist()), 1024)
    )
    assert n_sequences <= 1.01 * math.ceil(lengths.sum() / 1024)


def test_packing_preserves_all_tokens_without_gaps(spark):
    rng, capacity = random.Random(3), 32
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, generate_prose(rng, doc_id % 25)) for doc_id in range(150)),
        *((doc_id, "the same text") for doc_id in range(200, 300)),
        (300, "a" + " a" * (2 * capacity - 2)),
        (301, generate_prose(rng, 20_000)),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = encode_reference_ids(BYTES, text, 2)
        bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        expected.update(
            (doc_id, n, bounds[n], tuple(ids[bounds[n] : bounds[n + 1]]))
            for n in range(len(bounds) - 1)
        )

    packed_df = pack_documents(
        make_documents_df(spark, rows), load_training_vocabulary(), capacity
    )
    actual, sequences = Counter(), defaultdict(bytes)
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.offset):
        ids = np.frombuffer(chunk.ids, "<u2").astype(TOKEN_ID_DTYPE)
        assert chunk.ids_crc32 == zlib.crc32(ids) and chunk.length == len(ids)
        assert (
            chunk.offset * 2 == len(sequences[chunk.sequence_id])
            and chunk.offset + chunk.length <= capacity
        )
        sequences[chunk.sequence_id] += chunk.ids
        actual[chunk.doc_id, chunk.piece, chunk.start, tuple(ids.tolist())] += 1
    assert actual == expected
    assert len(sequences) <= best_fit_decreasing(
        [len(ids) for *_, ids in expected.elements()], capacity
    )
    assert (
        dict(to_tuples(assemble_sequences(packed_df).select("sequence_id", "ids")))
        == sequences
    )

    repacked_df = pack_documents(
        make_documents_df(spark, rows[::-1]),
        load_training_vocabulary(),
        capacity,
        with_ids=False,
    )
    assert Counter(to_tuples(repacked_df)) == Counter(to_tuples(packed_df.drop("ids")))
