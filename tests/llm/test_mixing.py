import random
from collections import Counter, defaultdict

import pytest

from shelfkin.llm.mixing import (
    compute_balanced_copies,
    with_capped_targets,
    mix_sources,
    resample_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_prose,
    deduplicate_texts_by_id,
)
from tests.support import to_tuples

SIZES_SCHEMA = "doc_id bigint, size bigint, source string, lang string"


def make_targets_df(spark, column: str, **token_targets: float):
    return make_df(spark, token_targets.items(), f"{column} string, target double")


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    sources_df = make_df(
        spark,
        [(10, 5.0), (70, 2.0), (0, 9.0), (120, 1.0)],
        "source_size bigint, weight double",
    )
    targets_df = with_capped_targets(sources_df, total_share=1.5, max_copies=2).select(
        "source_size", "target"
    )
    assert dict(to_tuples(targets_df)) == {0: 0, 10: 20, 70: 140, 120: 140}
    all_capped_df = with_capped_targets(sources_df, total_share=3, max_copies=2).select(
        "source_size", "target"
    )
    assert dict(to_tuples(all_capped_df)) == {0: 0, 10: 20, 70: 140, 120: 240}


def test_mix_approximates_source_targets_regardless_of_row_order(spark):
    rng = random.Random(6)
    sources = rng.choices(["B", "a", "é", None], weights=[1, 5, 6, 5], k=600)
    rows = [
        (doc_id, generate_prose(rng, rng.randint(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(*row, "a") for row in EDGE_CASE_DOCUMENTS] + [
        (900, None, "void"),
        (901, generate_prose(rng, 9000), "é"),
    ]
    documents_df = make_df(spark, rows, "doc_id bigint, text string, source string")
    mix_df = mix_sources(documents_df)
    actual = mix_df.collect()
    assert {row.doc_id: row.size for row in actual} == {
        doc_id: len(text.encode().split())
        for doc_id, text in deduplicate_texts_by_id([row[:2] for row in rows]).items()
    }

    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row.source].append(row)
    targets = {
        source: source_rows[0].target for source, source_rows in rows_by_source.items()
    }
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in actual))
    assert (
        targets["B"] == 2 * rows_by_source["B"][0].source_size and targets["void"] == 0
    )
    assert targets["a"] / 2 == pytest.approx(targets["é"] / 5) == targets[None] / 2
    for source, source_rows in rows_by_source.items():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 0.1
        )
        assert all(
            abs(row.copies - row.rate) < 1 and row.copies <= 2
            for row in source_rows
            if row.size
        )

    assert Counter(
        resample_documents(documents_df, mix_df).select("doc_id", "copies").collect()
    ) == {(row.doc_id, "extra"): row.copies for row in actual if row.copies}
    reordered_df = make_df(
        spark, rows[::-1], "doc_id bigint, text string, source string"
    )
    assert sorted(mix_sources(reordered_df).collect()) == sorted(actual)


def test_balances_two_columns_with_multiplicative_rates(spark):
    stratum_counts = {
        ("web", "en"): 40,
        ("web", "de"): 30,
        ("books", "en"): 30,
        ("books", "de"): 25,
        ("spam", "en"): 10,
    }
    rows = [
        (doc_id, 10, *stratum)
        for doc_id, stratum in enumerate(Counter(stratum_counts).elements())
    ] + [(999, None, "web", "en")]
    expected_rates = {
        ("web", "en"): 1.0,
        ("web", "de"): 1.2,
        ("books", "en"): 1.5,
        ("books", "de"): 1.8,
        ("spam", "en"): 0,
    }
    targets_by_column = {
        "source": make_targets_df(spark, "source", web=760, books=900, spam=0),
        "lang": make_targets_df(spark, "lang", en=850, de=810),
    }
    actual = compute_balanced_copies(
        make_df(spark, rows, SIZES_SCHEMA), targets_by_column, max_copies=2
    ).collect()
    assert {(row.source, row.lang): row.rate for row in actual} == pytest.approx(
        expected_rates, abs=1e-4
    )
    assert sum(row.size * row.copies for row in actual if row.lang == "de") == 810


def test_rejects_target_above_cap(spark):
    with pytest.raises(ValueError, match="can't all be met"):
        compute_balanced_copies(
            make_df(spark, [(1, 10, "web", "en")], SIZES_SCHEMA),
            {"source": make_targets_df(spark, "source", web=30)},
            2,
        )
