"""An FM-index over one shard's symbols, with vectorized batch search."""

import numpy as np

_SAMPLE_STEP = 8


class FmIndex:
    """A sequence's Burrows-Wheeler transform in a wavelet tree, with a sampled suffix array.

    Rows are the suffixes of the sequence in sorted order, so the occurrences of a phrase form a
    contiguous row range. Symbols are integers from 0 up to the length of the sequence, and the
    last symbol must be a unique sentinel.
    """

    def __init__(self, symbols: np.ndarray):
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % _SAMPLE_STEP == 0
        self._rows = len(symbols)
        self._transform = _WaveletTree(symbols[suffix_array - 1])
        self._is_sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the row range ``[low, high)`` of each phrase ``symbols[start : start + length]``.

        Uses backward search, stopping early for each phrase once its range is empty. Negative
        symbols never match.
        """
        bounds = np.zeros((2, len(starts)), np.int64)
        negative_counts = np.append(0, np.cumsum(symbols < 0))
        active = np.flatnonzero(
            negative_counts[starts] == negative_counts[starts + lengths]
        )
        bounds[1, active], remaining = self._rows, lengths[active]
        while len(active):
            remaining = remaining - 1
            new_bounds = self._transform.rank(
                symbols[starts[active] + remaining], bounds[:, active]
            )
            bounds[:, active] = new_bounds
            still_active = (new_bounds[0] < new_bounds[1]) & (remaining > 0)
            active = active[still_active]
            remaining = remaining[still_active]
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_STEP):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.rank_own(rows[~is_sampled])
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes still tied."""
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * (size + 1) + rank.take(
            suffixes + prefix_length, mode="clip"
        )
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length = 2 * prefix_length
    return suffix_array


class _RankBitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = np.append(
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        )
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & self._bit(positions)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        return self._before[word_index] + np.bitwise_count(
            self._words[word_index] & (self._bit(positions) - 1)
        )

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class _WaveletTree:
    """A wavelet tree in wavelet matrix layout: one bit vector per level, left children first.

    It branches on the least significant bit first, so the leaves are in symbol order. The final
    position of a traversal therefore already includes the count of all smaller symbols, as
    backward search requires.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_right = (symbols & (1 << bit)) != 0
            self._levels.append(_RankBitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's count before its position, plus the total of all smaller symbols."""
        for bit, level in enumerate(self._levels):
            positions = self._descend(level, positions, (symbols >> bit) & 1)
        return positions

    def rank_own(self, positions: np.ndarray) -> np.ndarray:
        """Return :meth:`rank` for the symbol stored at each position (the LF mapping)."""
        for level in self._levels if len(positions) else ():
            positions = self._descend(level, positions, level.get(positions))
        return positions

    @staticmethod
    def _descend(
        level: _RankBitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        ones_before = level.rank(positions)
        return np.where(is_right, level.zeros + ones_before, positions - ones_before)
