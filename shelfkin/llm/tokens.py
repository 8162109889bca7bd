"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
import string
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Token ids are serialised as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_SUFFIXES = 80_000
_MAX_CACHED_WORD_LENGTH = 32
_SPACE_AFTER_WHITE_SPACE = re.compile(r" (?<=\s )")
_SPACE_AFTER_WORD = re.compile(r" (?<!\s )")
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"[{_LETTERS}]+")
# Split between a letter and punctuation, and between a single line feed and a letter.
_SPLIT_WITHIN_WORD = re.compile(
    rf"(?<=[{_LETTERS}])(?=[\n!-&(-/:;=?@])|(?<=[!-~]\n)(?=[{_LETTERS}])"
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer and its end-of-document token id.

    Attributes:
        path: Path to the tokenizer's JSON file, which must be readable from every executor.
        end_id: Token id appended to every encoded text.
        by_word: Cache word encodings on each worker, which is several times faster. The ids are the
            same if the tokenizer always splits before a space that follows a word, before punctuation that
            follows a letter and after a single line feed, as byte-level and word-level BPE do.
    """

    path: str
    end_id: int
    by_word: bool = False

    def encoder(self) -> Callable[[bytes], bytes]:
        """Return a function that tokenizes UTF-8 text and appends the end id. Invalid bytes decode to U+FFFD."""
        cache = _get_word_cache(self.path)
        end_token = struct.pack("<I", self.end_id)
        encode = cache.encode_by_word if self.by_word else cache.encode
        return lambda text: encode(text.decode("utf-8", "replace")) + end_token

    def id_type(self) -> np.dtype:
        """Return the storage dtype for token ids: little-endian uint16 if all ids fit, otherwise uint32."""
        max_id = max(
            self.end_id, *_get_word_cache(self.path).tokenizer.get_vocab().values()
        )
        return np.dtype("<u2") if max_id < 1 << 16 else TOKEN_ID_DTYPE


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _WordCache(dict[str, bytes]):
    """Token id cache for words preceded by ``prefix``. Evicts the newest half when full, as frequent words appear early.

    Most cache misses are known words with punctuation, and are assembled from cached parts. Letter-only words
    go straight to the tokenizer's model, as normalisation and pre-tokenization cost far more than encoding.
    """

    def __init__(
        self, tokenizer: Tokenizer, prefix: str = " ", capacity: int = _MAX_CACHED_WORDS
    ):
        self.tokenizer = tokenizer
        self._lead = prefix
        self._capacity = capacity
        self._tails = (
            _WordCache(tokenizer, "", _MAX_CACHED_SUFFIXES) if prefix else self
        )
        self._spelling = _spelling(tokenizer)
        self._tokenize = tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if self._spelling and _PLAIN_WORD.fullmatch(word):
            ids = [
                token.id
                for token in self._tokenize(
                    (self._lead + word).translate(self._spelling)
                )
            ]
            packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        else:
            first, *suffixes = _SPLIT_WITHIN_WORD.split(word)
            packed_ids = (
                self[first] + b"".join(map(self._tails.__getitem__, suffixes))
                if suffixes
                else self._encode_whole(word)
            )
        if len(self) >= self._capacity:
            for _ in range(self._capacity // 2):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed_ids
        return packed_ids

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_by_word(self, text: str) -> bytes:
        first, *rest = (
            _SPACE_AFTER_WORD.split(text)
            if _SPACE_AFTER_WHITE_SPACE.search(text)
            else text.split(" ")
        )
        return self._tails[first] + b"".join(map(self.__getitem__, rest))

    def _encode_whole(self, word: str) -> bytes:
        return self.encode(self._lead + word)


def _spelling(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each letter and a leading space to its pre-tokenized form, or return None if plain words may be split."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.content.strip().isalpha() for token in added_tokens
    ):
        return None
    translation_table = {
        ord(character): "".join(pre_tokenize(character)) for character in f" {_LETTERS}"
    }
    preserves_words = all(
        pre_tokenize(word) == [word.translate(translation_table)]
        for word in (_LETTERS, f" {_LETTERS}")
    )
    return translation_table if preserves_words else None


@lru_cache(maxsize=1)
def _get_word_cache(path: str) -> _WordCache:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _WordCache(tokenizer)
