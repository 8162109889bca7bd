from collections import defaultdict
from itertools import product

from shelfkin.llm import exact_dedup
from shelfkin.llm.exact_dedup import exact_duplicate_groups, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    run_reference_query,
    make_documents_df,
    deduplicate_texts_by_id,
)
from tests.support import assert_tables_equal, to_tuples


def brute_force_exact_dedup(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in deduplicate_texts_by_id(rows).items():
        ids_by_text[text].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    )


def test_distinguishes_texts_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BUCKET_BITS", 2)
    monkeypatch.setattr(exact_dedup, "_CROWDED_BUCKETS", 1)
    texts = [
        "".join(parts)
        for count in range(1, 6)
        for parts in product(("abcd", "a", "é"), repeat=count)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts + texts[::3])]
    assert sorted(
        to_tuples(find_exact_duplicates(make_documents_df(spark, rows), block_bytes=4))
    ) == brute_force_exact_dedup(rows)


def test_handles_long_texts_and_large_duplicate_groups(spark):
    long_text = "0123456789abcdef" * 65_536
    variants = [
        long_text,
        long_text,
        long_text[:-1],
        long_text + " ",
        long_text[:500_000] + "!" + long_text[500_001:],
        long_text.upper(),
    ]
    rows = list(enumerate(variants + ["A crowd"] * 500 + ["a crowd"]))
    assert sorted(
        to_tuples(
            find_exact_duplicates(make_documents_df(spark, rows), block_bytes=1 << 17)
        )
    ) == brute_force_exact_dedup(rows)


def test_groups_match_reference_query(spark, sample_tables):
    assert_tables_equal(
        exact_duplicate_groups(spark, sample_tables),
        run_reference_query(sample_tables, "exact_duplicate_groups"),
    )
