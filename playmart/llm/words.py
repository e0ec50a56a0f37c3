"""Vectorized tokenization of text batches, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import to_binary_array, offsets_from_lengths, flatten_bytes

ASCII_SPACES = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, stored as flat arrays.

    Attributes:
        vocabulary: the distinct words, as UTF-8.
        codes: each word's index in the vocabulary.
        bounds: the words of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``.
        starts, ends: each word's byte offsets in the concatenated texts.
        text_starts: each text's starting byte offset in the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Tokenize non-null texts on ASCII ``separators``, lowercasing ASCII letters only."""
    data, text_offsets = flatten_bytes(texts)
    is_word_byte = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1

    word_bytes = data.translate(_LOWER_CASE, separators)
    encoded = to_binary_array(
        word_bytes, offsets_from_lengths(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_offsets)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        starts,
        ends,
        text_offsets,
    )
