"""Compute hyperdimensional trigram profiles for a block of texts.

Vectors stay bit-packed (one bit per sign) during binding and counting, so the cost per trigram is
the same whether the text's script has thirty letters or thousands.
"""

import hashlib
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import ixor

import numpy as np
import pyarrow as pa

from newsmill.llm._batches import to_bytes_and_offsets, slice_by_size

_BLOCK_CHARACTERS = 1 << 20
_TEXTS_PER_BLOCK = 512
_SEPARATOR_SYMBOL = ord(" ")

# Vectors are summed in runs of at most 15, the maximum value of a 4-bit counter.
_RUN_LENGTH = 15
_RUNS_PER_STEP = 64
_NIBBLE_LOW_BITS = np.uint64(0x1111_1111_1111_1111)


def blocks(texts: pa.Array) -> Iterator[slice]:
    """Split the texts into slices bounded by both byte size and row count."""
    offsets = to_bytes_and_offsets(texts)[1]
    overhead = np.arange(len(offsets)) * (_BLOCK_CHARACTERS // _TEXTS_PER_BLOCK)
    return slice_by_size(offsets + overhead, _BLOCK_CHARACTERS)


def bundle(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's summed profile and whether any of its texts contains a letter.

    Group IDs start at 0. A trigram that occurs n times in a text is weighted by the bit length of
    n, so that a repeated word does not dominate the profile.
    """
    has_letters = np.zeros(group_ids.max() + 1, bool)
    rows, trigrams, counts, rows_with_letters = _count_trigrams(
        [t or "" for t in texts.tolist()]
    )
    has_letters[group_ids[rows_with_letters]] = True
    unique_trigrams, trigram_ids = np.unique(trigrams, return_inverse=True)
    group_ids = group_ids[rows].astype(np.int64)
    weights = np.frexp(counts)[1]
    if len(has_letters) < len(texts):
        # Add a trigram shared by several texts in a group only once, with their summed weight.
        pairs, inverse = np.unique(group_ids << 32 | trigram_ids, return_inverse=True)
        (group_ids, trigram_ids), weights = np.divmod(pairs, 1 << 32), np.bincount(
            inverse, weights
        )
    vectors = _TrigramVectors(unique_trigrams, dimensions)
    bit_counts = _count_weighted_bits(
        vectors, trigram_ids, group_ids, weights.astype(np.int64), len(has_letters)
    )
    # A bit b encodes the sign 1 - 2b.
    total_weights = np.bincount(group_ids, weights, len(has_letters))
    return total_weights[:, None] - 2 * bit_counts[:, :dimensions], has_letters


@lru_cache(maxsize=1 << 16)
def letter_vector(letter: int, rotation: int, dimensions: int) -> np.ndarray:
    """Return a code point's rotated random vector, bit-packed and padded to a multiple of 64."""
    random_bytes = hashlib.shake_128(letter.to_bytes(4)).digest(-(-dimensions // 8))
    bits = np.unpackbits(np.frombuffer(random_bytes, np.uint8), count=dimensions)
    return np.packbits(
        np.append(np.roll(bits, rotation), np.zeros(-dimensions % 64, np.uint8))
    )


class _TrigramVectors:
    """Trigram vectors, computed on demand by binding their letter vectors."""

    def __init__(self, trigrams: np.ndarray, dimensions: int):
        self.words = -(-dimensions // 64)
        self._factors = []
        for rotation in range(3):
            letters, indices = np.unique(
                trigrams >> 21 * rotation & 0x1FFFFF, return_inverse=True
            )
            packed = b"".join(
                letter_vector(n, rotation, dimensions) for n in letters.tolist()
            )
            self._factors.append(
                (np.frombuffer(packed, np.uint64).reshape(-1, self.words), indices)
            )

    def bind(self, trigram_ids: np.ndarray) -> np.ndarray:
        """Return the packed vectors of the given trigrams, using XOR to multiply signs."""
        factors = (
            table.take(indices[trigram_ids], axis=0) for table, indices in self._factors
        )
        return reduce(ixor, factors)


def _count_weighted_bits(
    vectors: _TrigramVectors,
    trigram_ids: np.ndarray,
    group_ids: np.ndarray,
    weights: np.ndarray,
    count: int,
) -> np.ndarray:
    """For each of ``count`` groups and each bit, sum the weights of trigrams with that bit set."""
    order = np.argsort(keys := group_ids << 32 | weights)
    # All trigrams in a run have the same group and weight.
    keys = keys[order]
    trigram_ids = trigram_ids[order]
    slots = np.arange(_RUN_LENGTH)[:, None]
    rank_in_key = np.arange(len(keys)) - np.searchsorted(keys, keys)
    starts = np.flatnonzero(rank_in_key % _RUN_LENGTH == 0)
    sizes = np.diff(starts, append=len(keys))
    runs = np.stack([starts, sizes, *np.divmod(keys[starts], 1 << 32)])
    bit_counts = np.zeros((count, 64 * vectors.words))
    for offset in range(0, len(starts), _RUNS_PER_STEP):
        start, size, group, weight = runs[:, offset : offset + _RUNS_PER_STEP]
        bits = vectors.bind(trigram_ids.take(start + slots, mode="clip"))
        bits[slots >= size] = 0
        # All sums within a step are small integers, which float32 represents exactly.
        weight_matrix = np.zeros((group[-1] - group[0] + 1, len(group)), np.float32)
        weight_matrix[group - group[0], np.arange(len(group))] = weight
        bit_counts[group[0] : group[-1] + 1] += weight_matrix @ _count_bits_per_run(
            bits
        ).astype(np.float32)
    return bit_counts.reshape(count, 8, -1).transpose(0, 2, 1).reshape(count, -1)


def _count_bits_per_run(bits: np.ndarray) -> np.ndarray:
    """Count the set bits of vectors indexed by (slot, run, word), using 16 counters per word.

    Each output row holds one run's counts for the highest bit of every byte, then for the next
    bit, and so on.
    """
    sums = [(bits >> shift & _NIBBLE_LOW_BITS).sum(axis=0) for shift in (3, 2, 1, 0)]
    counters = np.hstack(sums).view(np.uint8)
    return np.hstack([counters >> 4, counters & 15])


def _count_trigrams(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Return ``(text index, trigram, count)`` arrays and the indices of texts containing a letter.

    A trigram packs three 21-bit code points. Letters are lowercased. Each run of other characters
    collapses to a single separator, and both ends of a text count as separators.
    """
    if len(texts) == 1 and len(texts[0]) > _BLOCK_CHARACTERS:
        return _count_long_text_trigrams(texts[0])
    symbol_table, is_letter = _build_symbol_table()
    code_points = _code_points("".join(f" {text} " for text in texts))
    sizes = np.array([len(text) + 2 for text in texts])
    starts = np.cumsum(sizes) - sizes
    rows_with_letters = np.flatnonzero(
        np.logical_or.reduceat(is_letter[code_points], starts)
    )
    symbols = symbol_table[code_points]
    keep_mask = (symbols != _SEPARATOR_SYMBOL) | (
        np.roll(symbols, 1) != _SEPARATOR_SYMBOL
    )
    keep_mask[starts] = True
    trigrams = _pack_trigrams(symbols[keep_mask])
    ends = np.cumsum(np.add.reduceat(keep_mask, starts, dtype=np.int64))
    counts_per_text = [
        np.unique(trigrams[start : max(start, end - 2)], return_counts=True)
        for start, end in zip([0, *ends], ends)
    ]
    rows = np.repeat(
        np.arange(len(texts)), [len(distinct) for distinct, _ in counts_per_text]
    )
    return rows, *map(np.concatenate, zip(*counts_per_text)), rows_with_letters


def _count_long_text_trigrams(text: str) -> tuple[np.ndarray, ...]:
    """Like :func:`_count_trigrams` for one long text, in chunks that overlap by two symbols."""
    symbol_table, is_letter = _build_symbol_table()
    trigrams = counts = np.zeros(0, np.int64)
    symbols = np.array([_SEPARATOR_SYMBOL])
    has_letters = False
    text = f"{text} "
    for start in range(0, len(text), _BLOCK_CHARACTERS):
        code_points = _code_points(text[start : start + _BLOCK_CHARACTERS])
        has_letters |= is_letter[code_points].any()
        symbols = np.append(symbols[-2:], symbol_table[code_points])
        symbols = symbols[
            np.append(
                True,
                (symbols[1:] != _SEPARATOR_SYMBOL)
                | (symbols[:-1] != _SEPARATOR_SYMBOL),
            )
        ]
        chunk_trigrams, chunk_counts = np.unique(
            _pack_trigrams(symbols), return_counts=True
        )
        trigrams, inverse = np.unique(
            np.append(trigrams, chunk_trigrams), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, chunk_counts))
    return (
        np.zeros(len(trigrams), np.int64),
        trigrams,
        counts,
        np.flatnonzero([has_letters]),
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _pack_trigrams(symbols: np.ndarray) -> np.ndarray:
    symbols = symbols.astype(np.int64, copy=False)
    return symbols[:-2] << 42 | symbols[1:-1] << 21 | symbols[2:]


@lru_cache
def _build_symbol_table() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from each code point to its normalized symbol and an is-letter flag.

    Combining marks are kept as symbols because many scripts use them for vowels.
    """
    categories = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    major_categories = np.frombuffer(categories.encode(), "S1")[::2]
    letters_and_marks = np.flatnonzero(
        (major_categories == b"L") | (major_categories == b"M")
    )
    symbols = np.full(len(major_categories), _SEPARATOR_SYMBOL, np.int32)
    symbols[letters_and_marks] = [
        ord(chr(point).lower()[0]) for point in letters_and_marks.tolist()
    ]
    return symbols, major_categories == b"L"
