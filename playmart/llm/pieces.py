"""Cache tokenization results so that repeated words are tokenized only once.

BPE tokenizers pre-tokenize text with a pattern and never merge across the resulting boundaries.
Text can therefore be split wherever the pattern must split, and each piece's result can be cached.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playmart.llm.arrays import to_binary_array, flatten_bytes

# UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_VISIBLE = bytes(
    byte > 0x20 and byte not in _SPACE_LEAD_BYTES for byte in range(256)
)
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_DELIMITER = bytes(byte in b".,;:!?\n" for byte in range(256))

_PROBE_TEXT = (
    " It's one of the  most, e.g. 12 345!\n\n  Of the\tcafé: a . b\u00a0 c?\nend. "
)


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before a word's leading space and between a letter and a following delimiter.

    Returns the flattened pieces of all texts and the offsets that delimit each text.
    """
    data, text_offsets = flatten_bytes(texts)
    is_visible, is_letter, is_delimiter = (
        np.frombuffer(data.translate(table), bool)
        for table in (_IS_VISIBLE, _IS_LETTER, _IS_DELIMITER)
    )
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space[:-1] & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_delimiter[1:]
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, piece_offsets).view(
        pa.large_string()
    ), np.searchsorted(piece_offsets, text_offsets)


def supports_splitting(tokenizer: Tokenizer) -> bool:
    """Check that splitting preserves token ids, using a probe text with every type of boundary."""
    pieces, _ = split_into_pieces(pa.array([_PROBE_TEXT]))
    split_encoding = tokenizer.encode(
        pieces.to_pylist(), is_pretokenized=True, add_special_tokens=False
    )
    return (
        split_encoding.ids
        == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    )


class PieceCache:
    """Apply ``compute`` to text pieces and cache the most frequently used results.

    If ``split`` is false, each text is a single piece. Caching affects performance, not results.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        split: bool,
        limit_bytes: int = 32 * 2**20,
    ):
        self._compute = compute
        self._cut = split
        self._limit_bytes = limit_bytes
        self._pieces = pa.array([], pa.large_string())
        self._values = compute([])
        self._uses = np.zeros(0, np.int32)

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return one value per piece across all texts, and the offsets that delimit each text."""
        if self._cut:
            pieces, offsets = split_into_pieces(texts)
        else:
            pieces = texts.cast(pa.large_string())
            offsets = np.arange(len(texts) + 1)
        self._forget_rare()
        encoded = pieces.dictionary_encode()
        unique_pieces = encoded.dictionary
        # Build the hash table from the few requested pieces and probe it with the larger cache.
        match_indices = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        slots = np.full(len(unique_pieces), -1)
        slots[match_indices[match_indices >= 0]] = np.flatnonzero(match_indices >= 0)

        cache_misses = unique_pieces.filter(slots < 0)
        slots[slots < 0] = len(self._pieces) + np.arange(len(cache_misses))
        self._values = pa.concat_arrays(
            [self._values, self._compute(cache_misses.to_pylist())]
        )
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        self._uses = np.append(self._uses, np.zeros(len(cache_misses), np.int32))
        self._uses[slots] += 1
        return self._values.take(slots).take(encoded.indices), offsets

    def _forget_rare(self) -> None:
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._values.nbytes > self._limit_bytes
        ):
            keep_indices = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) * 2 // 3
            ]
            self._pieces, self._values = self._pieces.take(
                keep_indices
            ), self._values.take(keep_indices)
            self._uses = self._uses[keep_indices] // 2
