"""Writing-style features that distinguish prose from spam, menus and gibberish."""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from newsmill.llm._batches import (
    iter_utf8_bytes,
    iter_line_blocks,
    list_array,
    iter_word_blocks,
)
from newsmill.llm.wording import WORDING_FEATURES, NgramModel
from newsmill.tasks import apply_arrow_udf

# ASCII character classes, each measured as a fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_ends": "\n",
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "quotes": "'\"`",
    "brackets": "()[]{}<>",
    "rules": "|/\\-_=~",
    "symbols": "#$%&*+@^",
    "controls": "".join(map(chr, [*range(9), *range(14, 32), 127])),
}
# Line-level features, each measured as a fraction of the text's bytes.
_LINE_FEATURES = ("repeated_lines", "short_lines", "unfinished_lines")
# Word-level features, each measured as a fraction of the text's words.
_WORD_FEATURES = (
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_pairs",
    "upper_case_words",
    "capitalised_words",
    "overlong_words",
)
_SIZE_FEATURES = ("log_words", "log_word_bytes")

FEATURE_NAMES = (
    *_CHARACTER_CLASSES,
    *_LINE_FEATURES,
    *_WORD_FEATURES,
    *_SIZE_FEATURES,
    *WORDING_FEATURES,
)

_SENTENCE_ENDS = tuple(end.encode() for end in (".", "!", "?", '"', "”", "。"))
_SHORT_LINE_BYTES = 30
_OVERLONG_WORD_BYTES = 30
# Combines two word hashes into a bigram hash. Any large odd number works.
_PAIR_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHARACTER_CLASS_MASKS = np.array(
    [[chr(n) in chars for n in range(256)] for chars in _CHARACTER_CLASSES.values()]
)


def text_features(text: Column | str, ngram_model: NgramModel) -> Column:
    """Return the full text's features in ``FEATURE_NAMES`` order, all 0 for null or empty text.

    Character, line and word fractions are square-root transformed to spread out small values. Text
    is processed one megabyte at a time. Word and line hashes are kept across blocks, so duplicates
    are counted however far apart they are.
    """

    def featurise_batch(texts: pa.Array) -> pa.Array:
        features = np.array(
            [_compute_features(text, ngram_model) for text in iter_utf8_bytes(texts)],
            np.float32,
        )
        return list_array(
            features.ravel(), np.arange(len(texts) + 1) * len(FEATURE_NAMES)
        )

    return apply_arrow_udf(text, featurise_batch, pa.list_(pa.float32()))


def _compute_features(text: bytes, ngram_model: NgramModel) -> np.ndarray:
    if not text:
        return np.zeros(len(FEATURE_NAMES))
    blocks = (np.frombuffer(block, np.uint8) for block in iter_word_blocks(text))
    histogram = sum(np.bincount(block, minlength=256) for block in blocks)
    byte_counts = np.array(
        [*_CHARACTER_CLASS_MASKS @ histogram, *_count_line_features(text)]
    )
    word_count, word_feature_counts = _count_word_features(text)
    fractions = np.append(
        byte_counts / len(text), np.array(word_feature_counts) / max(word_count, 1)
    )
    size_features = [math.log1p(word_count), math.log1p(len(text) / max(word_count, 1))]
    return np.append(np.sqrt(fractions), size_features + ngram_model.measure(text))


def _count_word_features(text: bytes) -> tuple[int, list[int]]:
    """Return the total word count and the count for each of ``_WORD_FEATURES``."""
    block_hashes = []
    upper_case = 0
    capitalised = 0
    overlong = 0
    for block in iter_word_blocks(text):
        words = block.split()
        block_hashes.append(_hash_values(words))
        upper_case += sum(map(bytes.isupper, words))
        capitalised += sum(map(bytes.istitle, words))
        overlong += sum(len(word) > _OVERLONG_WORD_BYTES for word in words)
    hashes = np.concatenate(block_hashes)
    repeats = np.unique(hashes, return_counts=True)[1] - 1
    adjacent_repeats = np.count_nonzero(hashes[:-1] == hashes[1:])
    bigram_hashes = np.sort(hashes[:-1] * _PAIR_HASH_MULTIPLIER + hashes[1:])
    repeated_bigrams = np.count_nonzero(bigram_hashes[:-1] == bigram_hashes[1:])
    repetition_counts = [
        repeats.sum(),
        repeats.max(initial=0),
        adjacent_repeats,
        repeated_bigrams,
    ]
    return len(hashes), [*repetition_counts, upper_case, capitalised, overlong]


def _count_line_features(text: bytes) -> list[int]:
    """Return the byte count for each of ``_LINE_FEATURES``."""
    hashes = []
    block_lengths = []
    unfinished_bytes = 0
    for block in iter_line_blocks(text):
        lines = list(map(bytes.strip, block.splitlines()))
        hashes.append(_hash_values(lines))
        block_lengths.append(np.fromiter(map(len, lines), np.int64, len(lines)))
        unfinished_bytes += sum(
            len(line) for line in lines if not line.endswith(_SENTENCE_ENDS)
        )
    lengths = np.concatenate(block_lengths)
    first_indices = np.unique(np.concatenate(hashes), return_index=True)[1]
    return [
        lengths.sum() - lengths[first_indices].sum(),
        lengths[lengths < _SHORT_LINE_BYTES].sum(),
        unfinished_bytes,
    ]


def _hash_values(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))
