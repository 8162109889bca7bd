import random
import string
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfkin.llm.token_files import (
    TokenFile,
    read_token_files,
    token_file_digests,
    write_token_files,
)
from shelfkin.llm.tokens import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    _WordCache,
    resolve_tokenizer_path,
)
from shelfkin.session import configured
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_prose,
    deduplicate_texts_by_id,
)
from tests.support import to_tuples

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85 　́aΣİ7.'😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "x" * 40,
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_reference_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(parts=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12))
def test_per_word_encoding_matches_full_text_encoding(name, parts):
    text = "".join(parts)
    encode = Vocabulary(resolve_tokenizer_path(name), end_id=1, by_word=True).encoder()
    assert np.frombuffer(
        encode(text.encode()), TOKEN_ID_DTYPE
    ).tolist() == encode_reference_ids(name, text, 1)


@pytest.mark.parametrize(
    ("end_id", "id_type", "longest"),
    [(1, pa.uint16(), 300_000), (70_000, pa.uint32(), 50)],
)
def test_token_files_round_trip_documents_and_sequences(
    spark, tmp_path, end_id, id_type, longest
):
    rng = random.Random(2)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (500, 'a " ' * longest),
        *((n * 7 % 101, generate_prose(rng, n)) for n in range(60)),
    ]
    expected = {
        doc_id: encode_reference_ids(WORDS, text, end_id)
        for doc_id, text in deduplicate_texts_by_id(rows).items()
    }
    vocabulary = Vocabulary(resolve_tokenizer_path(WORDS), end_id, by_word=True)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest_df = write_token_files(
            make_documents_df(spark, rows),
            str(tmp_path),
            vocabulary,
            sequence_length=64,
        )

    stored_rows = sorted(to_tuples(read_token_files(spark, str(tmp_path))))
    assert {
        doc_id: np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for doc_id, _, ids in stored_rows
    } == expected
    assert [start for _, start, _ in stored_rows] == [
        0,
        *accumulate(map(len, expected.values())),
    ][:-1]

    file_names = sorted(name for name, *_ in to_tuples(manifest_df))
    actual_ids = []
    assert len(file_names) > 1
    assert file_names == sorted(path.name for path in tmp_path.glob("*.arrows*"))
    for name in file_names:
        assert pa.ipc.open_stream(tmp_path / name).schema.field(
            "input_ids"
        ).type == pa.list_(id_type, 64)
        for ids, mask in TokenFile(str(tmp_path / name)):
            assert len(ids) == len(mask) == 64 and not ids.flags.owndata
            actual_ids += ids[mask.to_numpy(zero_copy_only=False)].tolist()
    assert actual_ids == [token for ids in expected.values() for token in ids]

    allocated_bytes = pa.total_allocated_bytes()
    mapped_file = TokenFile(str(tmp_path / file_names[-1]))
    assert (
        len(mapped_file[-1][0]) == 64 and pa.total_allocated_bytes() <= allocated_bytes
    )


def test_empty_input_writes_no_token_files_and_reused_directory_is_rejected(
    spark, tmp_path
):
    vocabulary = Vocabulary(resolve_tokenizer_path(WORDS), end_id=1)
    assert write_token_files(
        make_documents_df(spark, []), str(tmp_path), vocabulary
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, [(1, "text")]), str(tmp_path), vocabulary
        )


def test_digests_match_stored_token_ids(spark, tmp_path):
    make_documents_df(spark, [(9, None), (4, "Two words")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    first_ids, second_ids = (
        np.array(encode_reference_ids(WORDS, text, 1), TOKEN_ID_DTYPE)
        for text in ("Two words", None)
    )
    expected = [(4, 0, 3, zlib.crc32(first_ids)), (9, 3, 1, zlib.crc32(second_ids))]
    assert sorted(to_tuples(token_file_digests(spark, str(tmp_path)))) == expected


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_splitting_on_punctuation_matches_full_text_encoding(name):
    rng = random.Random(4)
    encode = Vocabulary(resolve_tokenizer_path(name), end_id=1, by_word=True).encoder()
    fragments = [
        *EDGE_CASE_FRAGMENTS,
        *string.punctuation,
        *["Über", "ción", "ß", "ÿ", "×", "Word", "\n", " "] * 4,
    ]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=8))
        assert np.frombuffer(
            encode(text.encode()), TOKEN_ID_DTYPE
        ).tolist() == encode_reference_ids(name, text, 1)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_uncached_words_and_punctuation_rarely_fall_back_to_full_tokenizer(
    name, monkeypatch
):
    rng = random.Random(3)
    calls = []
    original_encode = _WordCache.encode
    monkeypatch.setattr(
        _WordCache,
        "encode",
        lambda word_cache, text: calls.append(text)
        or original_encode(word_cache, text),
    )
    text = "".join(
        "".join(rng.choices("abcdeÉñ", k=9)) + rng.choice([" ", ", ", ".\n"])
        for _ in range(500)
    )
    ids = Vocabulary(resolve_tokenizer_path(name), end_id=1, by_word=True).encoder()(
        text.encode()
    )
    assert np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() == encode_reference_ids(
        name, text, 1
    )
    assert len(calls) <= 3
