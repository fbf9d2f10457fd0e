"""A pretrained tokenizer that encodes whole Arrow columns inside tasks.

Subword tokenizers never merge across the boundary between a word and the whitespace after it.
Splitting texts at these safe boundaries has two benefits. Batches can have a uniform byte size
regardless of text length, and the library encodes each distinct word only once, which makes
encoding several times faster. The token ids are identical to those from encoding each text whole.
Each boundary type is first validated against the tokenizer and is disabled if it changes any id.
Byte-level BPE also ends a word at any digit or punctuation mark, which allows splitting scripts
that are written without spaces.
"""

import os
import re
import string
import unicodedata
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsmill import storage
from newsmill.llm._batches import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    sizes_to_offsets,
)
from newsmill.llm._tokenizer_libraries import (
    BACKENDS_BY_SUFFIX,
    PlainWordEncoder,
    SentencePiece,
    Tokenizers,
)

BATCH_BYTES = 6 << 20

_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256
# Searching for non-ASCII boundaries is only worth the cost in segments longer than this.
_LONG_WORD_BYTES = 256

# The symbol that sentencepiece uses to represent a space. It is also treated as a space on input.
_METASPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Sample word endings and continuations used to validate each boundary type before it is enabled.
_PROBE_ENDINGS = ["word", "Word.", "it's", "42", "é", "語", "a  b)", "'"]
_PROBE_CONTINUATIONS = [
    "word",
    "'s",
    "42",
    "(é",
    "語",
    "",
    " ",
    "  word",
    "\n",
    "\n\nword",
]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer backed by the contents of a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

    No BOS, EOS or other special tokens are added, and no truncation or padding is applied. Special
    token strings inside a text get the library's default handling. Null texts are treated as empty.

    Attributes:
        batch_bytes: Number of bytes of text to process per batch.
    """

    kind: str
    content: bytes = field(repr=False)
    batch_bytes: int = BATCH_BYTES

    @classmethod
    def load(
        cls, path: str | os.PathLike, batch_bytes: int = BATCH_BYTES
    ) -> "Tokenizer":
        """Load a tokenizer file. It is serialized with the tasks, so executors need no local copy."""
        kind = os.path.splitext(path)[1]
        if kind not in BACKENDS_BY_SUFFIX:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer file")
        with storage.open_file(storage.as_uri(path)) as file:
            return cls(kind, file.read(), batch_bytes)

    @property
    def vocabulary_size(self) -> int:
        """The largest token id plus one."""
        return _get_encoder(self.kind, self.content).library.size

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its token ids."""
        counts = np.zeros(len(texts), np.int64)
        for batch in self._batches(texts):
            counts += batch.tokens_per_text()
        return counts

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        counts = np.zeros(len(texts), np.int64)
        ids = [np.zeros(0, np.int32)]
        for batch in self._batches(texts):
            counts += batch.tokens_per_text()
            ids.append(batch.encodings.take(batch.words).flatten().to_numpy())
        return np.insert(
            np.concatenate(ids), np.cumsum(counts), end_id
        ), sizes_to_offsets(counts + 1)

    def _batches(self, texts: pa.Array) -> Iterator["_Batch"]:
        return _get_encoder(self.kind, self.content).batches(texts, self.batch_bytes)


@dataclass
class _Batch:
    """Consecutive words as indices into ``encodings``, and the index of each text's first word."""

    encodings: pa.ListArray
    words: np.ndarray
    text_starts: np.ndarray

    def tokens_per_text(self) -> np.ndarray:
        lengths = self.encodings.value_lengths().to_numpy()[self.words]
        return np.diff(sizes_to_offsets(lengths)[self.text_starts])


class _CachingEncoder:
    """Splits texts into words and stores their encodings in a size-bounded cache."""

    def __init__(self, library: Tokenizers | SentencePiece):
        self.library = library
        # Some tokenizers mark the start of a text. For those, non-initial words are encoded with
        # a one-letter dummy prefix, whose ids are then dropped.
        self._lead = "" if self._is_safe(" ", "") else "a"
        candidates = string.whitespace if library.plain_words else " \n"
        separators = [char for char in candidates if self._is_safe(char, self._lead)]
        # Byte-level BPE also never merges a letter with a following digit or punctuation mark. This
        # splits even URLs, code and encoded data, which can span megabytes without a space.
        boundary_chars = set(
            string.digits + string.punctuation if library.plain_words else ""
        )
        self._in_specials = frozenset("".join(library.special_strings))
        self._is_mark = _build_ascii_lookup_table(boundary_chars - self._in_specials)
        self._may_start_word = _build_ascii_lookup_table(separators) | self._is_mark
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def batches(self, texts: pa.Array, batch_bytes: int) -> Iterator[_Batch]:
        data, text_offsets = to_bytes_and_offsets(texts)
        processed_bytes = 0
        for start in range(0, len(data), batch_bytes):
            ends = self._word_ends(
                data, text_offsets, start, min(start + batch_bytes, len(data))
            )
            if len(ends):
                yield self._encode_words(
                    data, np.concatenate([[processed_bytes], ends]), text_offsets
                )
                processed_bytes = ends[-1]
        pa.default_memory_pool().release_unused()

    def _word_ends(
        self, data: np.ndarray, text_offsets: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Return the offsets of safe boundaries and text ends in the range ``(start, stop]``."""
        next_bytes = data[start + 1 : stop + 1]
        is_end = np.zeros(stop - start, bool)
        is_end[: len(next_bytes)] = self._may_start_word[next_bytes]
        last_byte_idx = start + np.flatnonzero(is_end)
        is_end[last_byte_idx - start] = np.where(
            self._is_mark[data[last_byte_idx + 1]],
            _build_ascii_lookup_table(string.ascii_letters)[data[last_byte_idx]],
            ~_build_whitespace_suffix_table()[
                data[last_byte_idx - 1], data[last_byte_idx]
            ],
        )
        is_end[
            text_offsets[(text_offsets > start) & (text_offsets <= stop)] - start - 1
        ] = True
        ends = start + 1 + np.flatnonzero(is_end)
        bounds = np.concatenate([[start], ends, [stop]])
        long_segments = np.flatnonzero(np.diff(bounds) > _LONG_WORD_BYTES)
        if not (len(long_segments) and self.library.plain_words):
            return ends
        inner_ends = [
            bounds[i] + self._ends_within(data[bounds[i] : bounds[i + 1]])
            for i in long_segments
        ]
        return np.sort(np.concatenate([ends, *inner_ends]))

    def _ends_within(self, segment: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which runs of letters or digits end, in any script.

        The segment may start or end in the middle of a multibyte character.
        """
        text = segment.tobytes().decode(errors="surrogateescape")
        words = _compile_char_class_boundary_pattern(self._in_specials).split(text)[:-1]
        return sizes_to_offsets(
            [len(word.encode(errors="surrogateescape")) for word in words]
        )[1:]

    def _encode_words(
        self, data: np.ndarray, bounds: np.ndarray, text_offsets: np.ndarray
    ) -> _Batch:
        words = binary_array(data[bounds[0] : bounds[-1]], bounds - bounds[0])
        text_starts = np.searchsorted(bounds, text_offsets.clip(bounds[0], bounds[-1]))
        is_first = np.zeros(len(words), bool)
        is_first[
            text_starts[(text_offsets >= bounds[0]) & (text_offsets < bounds[-1])]
        ] = True
        inner_words = words.filter(~is_first).dictionary_encode()
        indices = np.empty(len(words), np.int32)
        indices[~is_first] = inner_words.indices.to_numpy()
        indices[is_first] = len(inner_words.dictionary) + np.arange(is_first.sum())
        encodings = [
            self._recall(inner_words.dictionary),
            self._encode_each(words.filter(is_first)),
        ]
        return _Batch(pa.concat_arrays(encodings), indices, text_starts)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct non-initial words, encoding only the cache misses."""
        while self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        order, encodings = self._encode_new(words.take(misses))
        cache_indices[misses[order]] = len(self._known_words) + np.arange(len(misses))
        self._known_words = pa.concat_arrays(
            [self._known_words, words.take(misses[order])]
        )
        self._known_ids = pa.concat_arrays([self._known_ids, *encodings])
        return self._known_ids.take(cache_indices)

    def _encode_new(self, words: pa.Array) -> tuple[np.ndarray, list[pa.ListArray]]:
        """Encode uncached words and return the encoding order and their token ids in that order."""
        is_plain = np.zeros(len(words), bool)
        if self.library.plain_words:
            is_plain = np.array(
                pc.match_substring_regex(words.cast("string"), PlainWordEncoder.PATTERN)
            )
        plain_words = words.filter(is_plain)
        encodings = []
        for start in range(0, len(plain_words), _WORDS_PER_CALL):
            chunk = plain_words[start : start + _WORDS_PER_CALL]
            encodings.append(
                self.library.plain_words.encode(chunk) or self._encode_each(chunk)
            )
        encodings.append(self._encode_each(words.filter(~is_plain), self._lead))
        return np.argsort(~is_plain, kind="stable"), encodings

    def _encode_each(self, words: pa.Array, prefix: str = "") -> pa.ListArray:
        encodings = [self._known_ids[:0]]
        for chunk in batched(map(bytes.decode, words.to_pylist()), _WORDS_PER_CALL):
            ids_per_word = self._behind(prefix, chunk)
            ids = np.fromiter(chain.from_iterable(ids_per_word), np.int32)
            encodings.append(
                list_array(ids, sizes_to_offsets(list(map(len, ids_per_word))))
            )
        return pa.concat_arrays(encodings)

    def _behind(self, prefix: str, words: Sequence[str]) -> list[list[int]]:
        prefix_ids, *ids_per_word = self.library.encode(
            [prefix, *(prefix + word for word in words)]
        )
        return [ids[len(prefix_ids) :] for ids in ids_per_word]

    def _is_safe(self, separator: str, prefix: str) -> bool:
        """Check that splitting before ``separator`` preserves the token ids of every probe text."""
        special_tokens = [token.strip() for token in self.library.special_strings]
        if any(separator in token for token in special_tokens):
            return False
        endings = [*_PROBE_ENDINGS, *filter(None, special_tokens)]
        suffixes = [separator + continuation for continuation in _PROBE_CONTINUATIONS]
        expected_ids = self.library.encode(
            [ending + suffix for ending in endings for suffix in suffixes]
        )
        left_ids = self.library.encode(endings)
        right_ids = self._behind(prefix, suffixes)
        return expected_ids == [
            left + right for left in left_ids for right in right_ids
        ]


@lru_cache(maxsize=2)
def _get_encoder(kind: str, content: bytes) -> _CachingEncoder:
    return _CachingEncoder(BACKENDS_BY_SUFFIX[kind](content))


def _build_ascii_lookup_table(characters: Container[str]) -> np.ndarray:
    """Build a boolean table, indexed by byte value, that flags the given ASCII characters."""
    return np.array([chr(byte) in characters for byte in range(256)])


@lru_cache
def _compile_char_class_boundary_pattern(reserved: frozenset[str]) -> re.Pattern:
    """Compile a regex that matches boundaries between character classes.

    It matches between a letter and a following digit, punctuation mark or symbol, and between a
    digit and a following punctuation mark or symbol, but never before a ``reserved`` character.
    The library may use a different Unicode version, so only characters whose class is unchanged
    since Unicode 3.2 are included.
    """

    def build_char_class(
        categories: str, excluded: frozenset[str] = frozenset()
    ) -> str:
        chars = (
            c
            for c in map(chr, range(1 << 16))
            if unicodedata.category(c)[0] in categories
        )
        stable_chars = {
            c for c in chars if unicodedata.ucd_3_2_0.category(c)[0] in categories
        }
        return f"[{re.escape(''.join(sorted(stable_chars - excluded)))}]"

    after_letter = build_char_class("NPS", reserved)
    after_digit = build_char_class("PS", reserved)
    return re.compile(
        f"(?<={build_char_class('L')})(?={after_letter})|(?<={build_char_class('N')})(?={after_digit})"
    )


@lru_cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a boolean table that flags the byte pairs that may end a whitespace character."""
    table = np.zeros((256, 256), bool)
    for space in [*filter(str.isspace, map(chr, range(1 << 16))), _METASPACE]:
        encoded = space.encode()
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table
