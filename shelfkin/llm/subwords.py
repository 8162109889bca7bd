"""A fastText-style classifier over averaged subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017)."""

import io
from dataclasses import dataclass

import numpy as np
from xxhash import xxh32_intdigest

# Word unigrams and bigrams, and character n-grams of length 2 to 4.
_WORD_NGRAMS = range(1, 3)
_CHARACTER_NGRAMS = range(2, 5)

_DITTO = ord("〃")
_ROLLING_HASH_MULTIPLIER = np.uint32(0x01000193)
_BUCKET_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass
class SubwordModel:
    """A softmax classifier over the mean of a text's hashed n-gram embeddings, which are stored in ``vectors``."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(
        cls, bucket_bits: int, dimension: int, classes: int, seed: int
    ) -> "SubwordModel":
        """Create a model that predicts uniform probabilities. Embeddings start at zero, so unseen n-grams stay neutral."""
        weights = np.random.default_rng(seed).normal(
            0, dimension**-0.5, (dimension, classes)
        )
        vectors = np.zeros((1 << bucket_bits, dimension), np.float32)
        return cls(vectors, weights.astype(np.float32), np.zeros(classes, np.float32))

    @classmethod
    def average(
        cls, models: list["SubwordModel"], example_counts: list[int]
    ) -> "SubwordModel":
        """Return the weighted average of models trained from the same initial parameters."""
        params = zip(*(model._parts() for model in models), strict=True)
        return cls(
            *(
                np.average(param, axis=0, weights=np.float32(example_counts))
                for param in params
            )
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "SubwordModel":
        """Deserialise a model from the output of ``to_bytes``."""
        return cls(*np.load(io.BytesIO(data)).values())

    def to_bytes(self) -> bytes:
        """Serialise the model in NumPy ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(buffer, *self._parts())
        return buffer.getvalue()

    def folded(self) -> "SubwordModel":
        """Return an equivalent model with the linear layer folded into the embeddings, as it commutes with the mean."""
        return SubwordModel(
            self.vectors @ self.weights,
            np.eye(len(self.biases), dtype=np.float32),
            self.biases,
        )

    def probabilities(self, text: bytes) -> np.ndarray:
        """Predict class probabilities from all n-grams of the UTF-8 text."""
        vectors = self.vectors.take(self._buckets(text), axis=0)
        mean = np.array([column.sum() for column in vectors.T], np.float64) / len(
            vectors
        )
        return _softmax(mean @ self.weights + self.biases)

    def learn(self, text: bytes, label: int, rate: float) -> None:
        """Run one step of stochastic gradient descent on the cross-entropy loss.

        The embedding update is scaled so that the change in the mean embedding is independent of text length.
        """
        buckets, counts = np.unique(self._buckets(text), return_counts=True)
        frequencies = np.float32(counts / counts.sum())
        vectors = self.vectors.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = _softmax(mean @ self.weights + self.biases)
        error[label] -= 1
        self.vectors[buckets] = vectors - np.outer(
            frequencies * (rate / (frequencies @ frequencies)), self.weights @ error
        )
        self.weights -= rate * np.outer(mean, error)
        self.biases -= rate * error

    def _buckets(self, text: bytes) -> np.ndarray:
        """Return each n-gram's row index in ``vectors``. The text is space-padded, so even empty text has an n-gram.

        Consecutive repeats of a word are replaced by ditto marks, so repetition is learnt independently of the word.
        """
        word_hashes = np.fromiter(map(xxh32_intdigest, text.split()), np.uint32)
        code_points = np.frombuffer(
            bytearray(f" {text.decode('utf-8', 'replace')} ", "utf-32-le"), "<u4"
        )
        if len(
            repeat_indices := np.flatnonzero(word_hashes[1:] == word_hashes[:-1]) + 1
        ):
            word_hashes[repeat_indices] = _DITTO
            is_whitespace = (code_points == 0x20) | (
                (code_points >= 0x09) & (code_points <= 0x0D)
            )
            for start, end in (
                np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]).reshape(-1, 2)[
                    repeat_indices
                ]
                + 1
            ):
                code_points[start:end] = _DITTO
        hashes = np.concatenate(
            [
                *_hash_ngrams(word_hashes, _WORD_NGRAMS),
                *_hash_ngrams(code_points, _CHARACTER_NGRAMS),
            ]
        )
        hashes *= _BUCKET_HASH_MULTIPLIER
        hashes >>= 33 - len(self.vectors).bit_length()
        return hashes

    def _parts(self) -> tuple[np.ndarray, ...]:
        return self.vectors, self.weights, self.biases


def _hash_ngrams(unigrams: np.ndarray, lengths: range) -> list[np.ndarray]:
    """Compute the rolling hashes of all n-grams for each n in ``lengths``."""
    hashes = [unigrams]
    while len(hashes) < lengths[-1]:
        hashes.append(
            hashes[-1][:-1] * _ROLLING_HASH_MULTIPLIER + unigrams[len(hashes) :]
        )
    return hashes[lengths[0] - 1 :]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
