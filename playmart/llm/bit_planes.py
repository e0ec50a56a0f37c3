"""Token file format: blocks of token ids, transposed into planes and compressed with Zstandard.

The high bits of token ids have much lower entropy than the low bits. Grouping the same bit or
byte of every id in a block into one plane lets the compressor model each plane separately.

File layout (all numbers are little-endian):

    chunks       one per block of ids, with one Zstandard frame per plane, least significant first
    chunk index  int64 start offset of each frame, then the end offset of the last frame
    documents    int64 id of each document, then the int64 token count of each document
    trailer      uint64 token and document counts, uint32 block size, uint8 bytes per id and
                 bits per plane, and the eight ``MAGIC`` bytes
"""

from __future__ import annotations

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from playmart.llm.arrays import offsets_from_lengths

MAGIC = b"PLANES01"
_TRAILER = struct.Struct("<QQIBB8s")


@dataclass(frozen=True)
class BlockLayout:
    """Block encoding parameters: tokens per block, bytes per id and plane width (1 or 8 bits)."""

    block_tokens: int
    id_bytes: int
    plane_bits: int

    def __post_init__(self):
        if (
            self.block_tokens < 1
            or not 1 <= self.id_bytes <= 4
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"no such layout: {self}")

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def split(self, ids: np.ndarray) -> list[bytes]:
        """Transpose a block into its planes."""
        planes = [(ids >> 8 * byte).astype(np.uint8) for byte in range(self.id_bytes)]
        if self.plane_bits == 1:
            planes = [
                np.packbits(plane & 1 << bit) for plane in planes for bit in range(8)
            ]
        return [plane.tobytes() for plane in planes]

    def join(self, planes: list[bytes], num_tokens: int) -> np.ndarray:
        """Reconstruct a block of ``num_tokens`` ids from its planes. Inverse of ``split``."""
        ids = np.zeros(num_tokens, "<u4")
        for plane_index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=num_tokens)
            ids |= values.astype("<u4") << plane_index * self.plane_bits
        return ids


class PlaneWriter:
    """Appends documents to a token file, buffering less than one block of ids between calls."""

    def __init__(self, output: pa.NativeFile, layout: BlockLayout, level: int = 3):
        self._output, self._layout = output, layout
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._waiting = np.zeros(0, np.uint32)
        self._frame_sizes = []
        self._document_ids = []
        self._lengths = []
        self.tokens = self.documents = 0

    def add(
        self, document_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token ids."""
        if (
            len(ids)
            and not 0 <= ids.min() <= int(ids.max()) < 256**self._layout.id_bytes
        ):
            raise ValueError(f"a token id does not fit {self._layout.id_bytes} bytes")
        self._document_ids.append(document_ids.astype("<i8").tobytes())
        self._lengths.append(lengths.astype("<i8").tobytes())
        self.tokens += len(ids)
        self.documents += len(document_ids)
        self._waiting = np.concatenate([self._waiting, ids.astype(np.uint32)])
        while len(self._waiting) >= self._layout.block_tokens:
            self._write_block()

    def finish(self) -> None:
        """Flush the final partial block, then write the indexes and trailer."""
        if len(self._waiting):
            self._write_block()
        trailer = _TRAILER.pack(
            self.tokens, self.documents, *astuple(self._layout), MAGIC
        )
        chunk_index = (
            offsets_from_lengths(np.array(self._frame_sizes, np.int64))
            .astype("<i8")
            .tobytes()
        )
        self._output.writelines(
            [chunk_index, *self._document_ids, *self._lengths, trailer]
        )

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._layout.block_tokens])
        for plane in self._layout.split(block):
            self._frame_sizes.append(
                self._output.write(self._compressor.compress(plane))
            )


class PlaneReader:
    """Reads any range of ids from a token file, decompressing only the chunks that overlap it.

    Document ``document_ids[i]`` spans the token range ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = source.size() - _TRAILER.size
        trailer = (
            source.read_at(_TRAILER.size, trailer_offset)
            if trailer_offset >= 0
            else b""
        )
        if not trailer.endswith(MAGIC):
            raise ValueError("not a whole token file")
        self.tokens, num_docs, *layout_fields, _magic = _TRAILER.unpack(trailer)
        self.layout = BlockLayout(*layout_fields)
        num_offsets = (
            -(-self.tokens // self.layout.block_tokens) * self.layout.planes + 1
        )
        index_size = 8 * (num_offsets + 2 * num_docs)
        indexes = np.frombuffer(
            source.read_at(index_size, trailer_offset - index_size), "<i8"
        )
        self._offsets, self.document_ids, lengths = np.split(
            indexes, [num_offsets, num_offsets + num_docs]
        )
        self.bounds = offsets_from_lengths(lengths)

    def read(self, start: int, stop: int) -> np.ndarray:
        if not 0 <= start <= stop <= self.tokens:
            raise IndexError(f"the file has no tokens {start} to {stop}")
        block_size = self.layout.block_tokens
        blocks = map(
            self._read_block, range(start // block_size, -(-stop // block_size))
        )
        return np.concatenate([np.zeros(0, "<u4"), *blocks])[start % block_size :][
            : stop - start
        ]

    def _read_block(self, block_index: int) -> np.ndarray:
        block_size = self.layout.block_tokens
        num_planes = self.layout.planes
        offsets = self._offsets[
            block_index * num_planes : (block_index + 1) * num_planes + 1
        ]
        chunk = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (chunk[start:stop] for start, stop in pairwise(offsets - offsets[0]))
        num_tokens = min(block_size, self.tokens - block_index * block_size)
        return self.layout.join(
            list(map(self._decompressor.decompress, frames)), num_tokens
        )
