import random
import string
from collections import defaultdict

import numpy as np
import pytest

from shelfkin.llm.cuckoo import CuckooFilter
from shelfkin.llm.line_dedup import LineIndex, drop_repeated_lines, line_dedup_digests
from shelfkin.sources.storage import Journal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    run_reference_query,
    make_documents_df,
    generate_prose,
    deduplicate_texts_by_id,
)
from tests.support import assert_tables_equal, to_tuples

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_line_dedup(texts: dict[int, str]) -> dict[int, tuple[str, int, int]]:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_MAP)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {line_key: min(ids) for line_key, ids in doc_ids_by_line.items()}
    results = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or owner_by_line[normalize(line)] == doc_id
        ]
        results[doc_id] = (
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return results


def collect_results_by_id(df) -> dict[int, tuple[str, int, int]]:
    return {
        doc_id: tuple(values)
        for doc_id, *values in to_tuples(
            df.select("doc_id", "text", "n_lines", "n_dropped")
        )
    }


def test_cuckoo_filter_has_no_false_negatives_after_growth_and_deletion():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 160_000)
    members = hashes[:60_000]
    non_members = hashes[60_000:]
    cuckoo = CuckooFilter()
    for batch in np.split(members, [0, 5, 100, 3000, 20_000]):
        cuckoo.insert(batch)
        cuckoo = CuckooFilter(cuckoo.tables())
    assert len(cuckoo.tables()) > 1
    assert cuckoo.contains(members).all()
    assert cuckoo.contains(non_members).mean() < 0.002

    cuckoo.delete(members[::2])
    assert cuckoo.contains(members[1::2]).all()
    assert cuckoo.contains(members[::2]).mean() < 0.002
    cuckoo.delete(members[1::2])
    assert cuckoo.tables() == []
    with pytest.raises(KeyError):
        cuckoo.delete(members[:1])


def test_delete_preserves_other_hash_with_same_fingerprint():
    colliding_hashes = np.array([7 << 48, 7 << 48 | 1 << 40])
    cuckoo = CuckooFilter()
    cuckoo.insert(colliding_hashes)
    cuckoo.delete(colliding_hashes[:1])
    assert cuckoo.contains(colliding_hashes[1:]).all()


def test_line_dedup_matches_brute_force_on_edge_cases_and_high_frequency_line(spark):
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (
            1,
            "Shared Line One\nonly here, twice\nonly here, twice\nnine char\néééééééééé\nShared Line One",
        ),
        (2, " \tshared line one\r\nnine char\nÉÉÉÉÉÉÉÉÉÉ\n\néééééééééé\n"),
        (3, "SHARED LINE ONE"),
        (4, " shared line one\nééééééééé"),
        (
            5,
            "ééééééééé\n"
            + "\n".join(f"line number {n % 20_000}" for n in range(60_000)),
        ),
        (6, "\n".join(f"line number {n}" for n in range(0, 40_000, 2))),
        *(
            (doc_id, f"{generate_prose(rng, 5)}\nAll rights reserved.")
            for doc_id in range(100, 3100)
        ),
    ]
    deduplicated_df = drop_repeated_lines(make_documents_df(spark, rows))
    assert collect_results_by_id(deduplicated_df) == brute_force_line_dedup(
        deduplicate_texts_by_id(rows)
    )
    assert (
        deduplicated_df.select("key", "lines", "dropped", "row").first()
        == ("extra",) * 4
    )


def test_incremental_upserts_and_deletes_match_full_rebuild(spark, tmp_path):
    first_line = "the first shared line"
    second_line = "the second shared line"
    texts = {1: f"{first_line}\n{second_line}", 2: first_line, 3: second_line}
    LineIndex(spark, str(tmp_path), shards=4).insert(
        make_documents_df(spark, list(texts.items()))
    )

    upserts = {
        0: second_line,
        3: f"now another text\n{first_line}",
        4: "now another text",
    }
    for _ in ("once", "replayed"):
        LineIndex(spark, str(tmp_path)).insert(
            make_documents_df(spark, list(upserts.items()))
        )
    texts |= upserts
    index = LineIndex(spark, str(tmp_path))
    assert collect_results_by_id(
        index.deduplicate(make_documents_df(spark, list(texts.items())))
    ) == brute_force_line_dedup(texts)

    index.delete(make_documents_df(spark, [(1, None), (3, None), (99, None)]))
    remaining_texts = {doc_id: texts[doc_id] for doc_id in (0, 2, 4)}
    expected = {doc_id: (text, 1, 0) for doc_id, text in remaining_texts.items()}
    assert (
        collect_results_by_id(
            index.deduplicate(make_documents_df(spark, list(remaining_texts.items())))
        )
        == expected
    )

    index.compact()
    assert sorted(to_tuples(index.counts().select("owner", "holders"))) == [
        (0, 1),
        (2, 1),
        (4, 1),
    ]
    with pytest.raises(ValueError, match="min_length"):
        LineIndex(spark, str(tmp_path), min_length=3)


def test_failed_commit_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    def raise_os_error(*_):
        raise OSError("the disk went away")

    monkeypatch.setattr(Journal, "record", raise_os_error)
    with pytest.raises(OSError):
        LineIndex(spark, str(tmp_path)).insert(
            make_documents_df(spark, [(1, "a line that is long enough")])
        )
    assert LineIndex(spark, str(tmp_path)).counts().isEmpty()


def test_digests_match_reference_query(spark, sample_tables):
    assert_tables_equal(
        line_dedup_digests(spark, sample_tables),
        run_reference_query(sample_tables, "line_dedup_digests"),
    )
