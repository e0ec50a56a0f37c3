"""An FM-index (Ferragina and Manzini, 2000) over integer symbols, with vectorized queries."""

from __future__ import annotations

import numpy as np

from playmart.llm.arrays import offsets_from_lengths, run_offsets


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The text's last symbol must be unique.

    Uses prefix doubling: each pass sorts only the suffixes still tied, on a prefix twice as long.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied][order]
        runs = run_offsets(keys[order])
        lengths = np.diff(runs)
        ranks[sorted_suffixes] = np.repeat(tied[runs[:-1]], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        keys = ranks[suffixes[tied]] << 32 | ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes


class BitVector:
    """A packed bit vector with constant-time rank (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = offsets_from_lengths(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & mask
        )


class WaveletTree:
    """A balanced wavelet tree, stored as one bit vector per level (the wavelet matrix layout).

    Each level stores one bit of every symbol, then stably partitions the symbols on that bit,
    zeros first. After the last level, equal symbols are contiguous and in their original order.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            bits = (symbols & (1 << shift)) != 0
            self._levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. ``positions`` may be 2-D."""
        node_starts = np.zeros(len(symbols), np.int64)
        for shift, level in self._levels:
            bits = (symbols >> shift & 1) == 1
            positions = _descend(level, bits, positions)
            node_starts = _descend(level, bits, node_starts)
        return positions - node_starts

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        level_positions = np.stack([positions, np.zeros_like(positions)])
        for _shift, level in self._levels:
            bits = level[level_positions[0]]
            symbols = symbols << 1 | bits
            level_positions = _descend(level, bits, level_positions)
        return symbols, level_positions[0] - level_positions[1]


def _descend(level: BitVector, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    ones = level.rank(positions)
    return np.where(bits, level.zeros + ones, positions - ones)


class FmIndex:
    """The Burrows-Wheeler transform of a text in a wavelet tree, with a sampled suffix array.

    The text's last symbol must be unique and must not appear in any query. Neither the text nor its
    full suffix array is stored; locating an occurrence takes fewer than ``sample_every`` steps.
    """

    def __init__(self, text: np.ndarray, sample_every: int = 16):
        suffixes = suffix_array(text)
        self._size = len(text)
        self._smaller = offsets_from_lengths(np.bincount(text))
        self._transform = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % sample_every == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Backward-search the phrases ``symbols[end - length:end]``; -1 marks an unknown symbol.

        Returns the half-open range of suffix array rows whose suffixes start with each phrase.
        """
        rows = np.repeat([[0], [self._size]], len(ends), axis=1)
        active, match_length = np.arange(len(ends)), 0
        while len(active):
            match_length += 1
            symbol = symbols[ends[active] - match_length]
            rows[:, active[symbol < 0]] = 0
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            rows[:, active] = self._smaller[symbol] + self._transform.rank(
                symbol, rows[:, active]
            )
            active = active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > match_length)
            ]
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sample."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            sample_indices = self._is_sampled.rank(rows[is_sampled])
            positions[pending[is_sampled]] = self._samples[sample_indices] + steps
            symbols, ranks = self._transform.access(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
