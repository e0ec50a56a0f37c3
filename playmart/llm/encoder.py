"""Load a tokenizer once per worker and encode Arrow arrays with the ``tokenizers`` library."""

from __future__ import annotations

import base64
import os
from functools import cached_property, partial
from itertools import accumulate, batched, compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from playmart.llm.arrays import offsets_from_lengths, flatten_lists, to_list_array
from playmart.llm.pieces import PieceCache, supports_splitting
from playmart.sources.files import HadoopFileSystem

# Pre-tokenization regex used by GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECES_PER_CALL = 256


def _byte_characters() -> str:
    substitutes = map(chr, count(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    )


# The printable character that represents each byte in a byte-level vocabulary.
BYTE_CHARACTERS = _byte_characters()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the local TOKENIZER_DIR)."""
    if folder is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("set TOKENIZER_DIR to the folder of vocabulary files")
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def read_definition(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> str:
    """Read a ``.json`` or ``.tiktoken`` file and return its ``tokenizers`` JSON definition."""
    content = HadoopFileSystem(spark, path).read_text(path)
    return (
        definition_from_ranks(content, pattern)
        if path.endswith(".tiktoken")
        else content
    )


def definition_from_ranks(lines: str, pattern: str = SPLIT_PATTERN) -> str:
    """Convert (base64 token, rank) lines to a byte-level BPE definition with the same ids.

    Rank files do not list merges, so any two tokens that concatenate to a third form a merge,
    prioritized by the rank of the merged token.
    """
    vocabulary = {
        base64.b64decode(token).decode("latin-1").translate(BYTE_CHARACTERS): int(rank)
        for token, rank in map(str.split, lines.strip().splitlines())
    }
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split_index in range(1, len(token))
        if token[:split_index] in vocabulary and token[split_index:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes texts as token ids without adding special tokens.

    The tokenizer is loaded lazily. Broadcast the encoder so that each worker reuses one instance,
    and its piece cache, across all tasks of a job.
    """

    def __init__(self, definition: str):
        self._definition = definition

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        encoded_pieces, text_offsets = self._cache.look_up(texts)
        ids, piece_offsets = flatten_lists(encoded_pieces)
        return ids, piece_offsets[text_offsets]

    @cached_property
    def _cache(self) -> PieceCache:
        tokenizer = load_tokenizer(self._definition)
        can_split = supports_splitting(tokenizer)
        return PieceCache(
            partial(_encode_concatenated if can_split else _encode_each, tokenizer),
            can_split,
        )


def _encode_concatenated(tokenizer: Tokenizer, pieces: list[str]) -> pa.Array:
    """Faster ``_encode_each`` that concatenates plain words and splits their tokens by offset."""
    piece_array = pa.array(pieces, pa.large_string())
    is_plain = pc.match_substring_regex(piece_array, r"\A [A-Za-z]+\z").to_numpy(
        zero_copy_only=False
    )
    ids, offsets = [], [[0]]
    for batch in batched(compress(pieces, is_plain), _PIECES_PER_CALL):
        encoding = tokenizer.encode("".join(batch), add_special_tokens=False)
        token_ends = [end for _start, end in encoding.offsets]
        piece_ends = list(accumulate(map(len, batch)))
        offsets.append(len(ids) + np.searchsorted(token_ends, piece_ends, "right"))
        ids += encoding.ids
    plain_ids = to_list_array(pa.array(ids, pa.int32()), np.concatenate(offsets))
    other_ids = _encode_each(tokenizer, list(compress(pieces, ~is_plain)))
    indices = (
        np.where(is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain))
        - 1
    )
    return pa.concat_arrays([plain_ids, other_ids]).take(indices)


def _encode_each(tokenizer: Tokenizer, pieces: list[str]) -> pa.Array:
    ids, lengths = [], [np.zeros(0, np.int64)]
    for batch in batched(pieces, _PIECES_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return to_list_array(
        pa.array(ids, pa.int32()), offsets_from_lengths(np.concatenate(lengths))
    )
