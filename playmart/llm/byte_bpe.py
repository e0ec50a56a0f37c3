"""Byte-level byte-pair encoding (BPE) and decoding.

A byte-level vocabulary maps each byte to a printable character, so any text round-trips
losslessly. A token may end in the middle of a multi-byte character, which both offsets and
decoding must handle. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import json
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from playmart.llm.arrays import (
    to_binary_array,
    offsets_from_lengths,
    flatten_bytes,
    to_list_array,
)
from playmart.llm.encoder import (
    BYTE_CHARACTERS,
    SPLIT_PATTERN,
    Encoder,
    read_definition,
)
from playmart.llm.tasks import add_computed_columns, sanitize_text

_DECODED_COLUMN = "decoded_bytes binary"


class ByteBpe:
    """A byte-level BPE tokenizer, loaded from ``.json`` or from ``.tiktoken`` ranks and a pattern.

    The file is read on the driver and broadcast, so executors do not need their own copy.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        definition = read_definition(spark, path, pattern)
        self._spellings = spark.sparkContext.broadcast(
            _token_bytes(json.loads(definition))
        )
        self._encoder = spark.sparkContext.broadcast(Encoder(definition))

    def encode(
        self,
        documents: DataFrame,
        text: str = "text",
        offsets: bool = False,
        packed: bool = False,
    ) -> DataFrame:
        """Add ``n_tokens`` and ``token_ids`` columns, without adding special tokens.

        Null or empty text yields no tokens. All rows and other columns are preserved; existing
        columns with the same names are replaced.

        Args:
            offsets: also add ``token_starts`` and ``token_ends``, the half-open code point range
                of each token. A character split across tokens is included in each of their ranges.
            packed: return the ids as a binary column of little-endian uint32 values instead of
                an array. The binary form is cheaper to transfer and store.
        """
        schema = _encoded_schema(packed)
        if offsets:
            schema += ", token_starts array<int>, token_ends array<int>"
        compute = partial(
            _encode, self._encoder, self._spellings if offsets else None, packed
        )
        return add_computed_columns(documents, [sanitize_text(text)], compute, schema)

    def decode(self, rows: DataFrame, ids: str = "token_ids") -> DataFrame:
        """Add ``decoded_bytes`` and ``decoded_text`` columns from array or packed token ids.

        Each row's token bytes are concatenated before UTF-8 decoding, which restores characters
        split across tokens. A character truncated at a row boundary becomes U+FFFD in the text but
        is preserved in the bytes, which can be concatenated with the next row's. A null or unknown
        id decodes to U+FFFD, and a null ``ids`` value decodes to empty output.
        """
        is_packed = rows.select(ids).schema[0].dataType == BinaryType()
        ids_col = F.coalesce(
            ids, F.lit(b"") if is_packed else F.array().cast("array<int>")
        )
        decoded = add_computed_columns(
            rows, [ids_col], partial(_decode, self._spellings), _DECODED_COLUMN
        )
        return decoded.withColumn("decoded_text", sanitize_text("decoded_bytes"))

    def round_trip(
        self, documents: DataFrame, text: str = "text", packed: bool = False
    ) -> DataFrame:
        """Encode and then decode, using one Python process per task instead of two."""
        compute = partial(_encode_and_decode, self._encoder, self._spellings, packed)
        schema = f"{_encoded_schema(packed)}, {_DECODED_COLUMN}"
        decoded = add_computed_columns(
            documents, [sanitize_text(text)], compute, schema
        )
        return decoded.withColumn("decoded_text", sanitize_text("decoded_bytes"))


def _encoded_schema(packed: bool) -> str:
    return f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"


def _token_bytes(definition: dict) -> pa.Array:
    """Build the id-to-bytes lookup by inverting the byte map. The last entry is for unknown ids."""
    if (definition["decoder"] or {}).get("type") != "ByteLevel" or definition[
        "normalizer"
    ]:
        raise ValueError("not a byte-level vocabulary that leaves its texts unchanged")
    char_to_byte = {character: byte for byte, character in enumerate(BYTE_CHARACTERS)}
    added_tokens = {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    id_to_bytes = added_tokens | {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in definition["model"]["vocab"].items()
        if token_id not in added_tokens
    }
    replacement = "\N{REPLACEMENT CHARACTER}".encode()
    return pa.array(
        [id_to_bytes.get(i, replacement) for i in range(max(id_to_bytes) + 2)],
        pa.large_binary(),
    )


def _encode(
    encoder: Broadcast, spellings: Broadcast | None, packed: bool, texts: pa.Array
) -> dict:
    ids, row_offsets = encoder.value.encode(texts)
    encoded = {
        "n_tokens": np.diff(row_offsets),
        "token_ids": (
            to_binary_array(ids.astype("<u4"), 4 * row_offsets)
            if packed
            else to_list_array(ids, row_offsets)
        ),
    }
    if spellings is None:
        return encoded
    data, text_offsets = flatten_bytes(texts)
    char_offsets = offsets_from_lengths(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    token_offsets = offsets_from_lengths(
        pc.binary_length(spellings.value).to_numpy()[ids]
    )
    if token_offsets[-1] != len(data):
        raise ValueError("offsets need a tokenizer that neither adds nor drops bytes")
    text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(row_offsets))
    return encoded | {
        "token_starts": to_list_array(
            char_offsets[token_offsets[:-1] + 1] - 1 - text_starts, row_offsets
        ),
        "token_ends": to_list_array(
            char_offsets[token_offsets[1:]] - text_starts, row_offsets
        ),
    }


def _encode_and_decode(
    encoder: Broadcast, spellings: Broadcast, packed: bool, texts: pa.Array
) -> dict:
    encoded = _encode(encoder, None, packed, texts)
    return encoded | _decode(spellings, encoded["token_ids"])


def _decode(spellings: Broadcast, rows: pa.Array) -> dict:
    if pa.types.is_list(rows.type):
        ids = rows.flatten().fill_null(-1).to_numpy()
        row_offsets = offsets_from_lengths(rows.value_lengths().to_numpy())
    else:
        data, byte_offsets = flatten_bytes(rows)
        if (byte_offsets % 4).any():
            raise ValueError("packed ids take four bytes each")
        ids = np.frombuffer(data, "<u4")
        row_offsets = byte_offsets // 4
    unknown_id = len(spellings.value) - 1
    tokens = spellings.value.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    data, token_offsets = flatten_bytes(tokens)
    return {"decoded_bytes": to_binary_array(data, token_offsets[row_offsets])}
