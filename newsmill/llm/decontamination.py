"""Find and remove benchmark passages in training documents, using one FM-index per shard.

Only the letters A to Z are lowercased, and a word is a run of ASCII letters, digits and non-ASCII
characters. A benchmark item's windows are its word n-grams of length ``window_words``, or the whole
item if it is shorter. A word in a document is contaminated if it lies in an occurrence of any
window.

Each task splits its documents into shards and indexes the words of one shard at a time. Windows
are looked up by backward search, their occurrences are located through the sampled suffix array,
and overlapping or adjacent occurrences are merged into spans. Documents are never shuffled and the
benchmark is read in blocks from shared storage, so both can be arbitrarily large.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from newsmill.llm._batches import (
    binary_array,
    to_bytes_and_offsets,
    slice_by_size,
    expand_counts,
    group_by_size,
    list_array,
    sizes_to_offsets,
)
from newsmill.llm._columns import row_struct
from newsmill.llm._fm_index import FmIndex
from newsmill.llm._side_table import SideTable
from newsmill.partitioning import repartition_if_small
from newsmill.workspace import ship_package

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20

# Maps each byte to its normalized form, or to 0 if it is a word separator.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
# Prose averages more bytes per word than this, so only a very long text needs multiple indexes.
_BYTES_PER_WORD = 4

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "words": pa.int64()})
_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)
_ITEM_HITS_SCHEMA = pa.schema({"text": pa.int64(), "item_id": pa.string()})


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items, stored where every task can read them. Create one with :meth:`of`."""

    items: SideTable
    window_words: int
    shard_bytes: int

    @classmethod
    def of(
        cls,
        items: DataFrame,
        window_words: int = WINDOW_WORDS,
        shard_bytes: int = SHARD_BYTES,
    ) -> "Benchmark":
        """Create a benchmark from a DataFrame with ``item_id`` and ``text`` columns.

        An item without words matches nothing. Rows with the same ID count as one item. An item
        with a null ID still matches words but is not listed in ``item_ids``.

        Args:
            shard_bytes: Bytes of text to index at a time. Indexing uses about 25 times this much
                memory. Every window is searched in every shard, so increase it if the benchmark
                is larger than this. It does not affect the result.
        """
        if min(window_words, shard_bytes) < 1:
            raise ValueError("window_words and shard_bytes must be positive")
        ship_package(items.sparkSession)
        distinct_items = items.select(
            F.col("item_id").cast("string"), "text"
        ).distinct()
        return cls(
            SideTable.store(distinct_items, "benchmark"), window_words, shard_bytes
        )

    def matches(self, text: Column | str) -> Column:
        """Return a struct column with the full text's ``n_words``, ``item_ids`` and ``spans``.

        ``item_ids`` lists the items with a window in the text, sorted as strings. Each span is a
        maximal run of contaminated words, with its length in ``words`` and its UTF-8 byte offsets
        in ``start`` and ``end`` (exclusive).
        """

        def match_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in group_by_size(
                _split_batches(batches, self.shard_bytes // 4), self.shard_bytes
            ):
                yield self._match(pa.concat_arrays(texts))

        return F.arrow_udf(
            match_texts, from_arrow_type(_MATCHES_TYPE)
        ).asNondeterministic()(text)

    def _match(self, texts: pa.Array) -> pa.StructArray:
        words = _Words.of(texts)
        # match_lengths holds the length of the longest matching window that starts at each word.
        match_lengths = np.zeros(len(words.values), np.int32)
        hits = _ITEM_HITS_SCHEMA.empty_table()
        step = -(-self.shard_bytes // _BYTES_PER_WORD)
        for start in range(0, len(match_lengths), step):
            # Shards overlap so that every occurrence is fully contained in one of them.
            shard = _IndexShard(
                words,
                start,
                min(start + step + self.window_words - 1, len(match_lengths)),
            )
            for items in self.items.blocks(self.shard_bytes):
                for new_hits in shard.find(items, self.window_words, match_lengths):
                    combined = pa.concat_tables([hits, new_hits])
                    hits = combined.group_by(
                        _ITEM_HITS_SCHEMA.names, use_threads=False
                    ).aggregate([])
        hits = hits.sort_by([(name, "ascending") for name in _ITEM_HITS_SCHEMA.names])
        offsets = np.searchsorted(hits["text"].to_numpy(), np.arange(len(texts) + 1))
        item_ids = list_array(hits["item_id"].combine_chunks(), offsets)
        columns = [np.diff(words.bounds), item_ids, _merge_spans(words, match_lengths)]
        return pa.StructArray.from_arrays(columns, fields=list(_MATCHES_TYPE))


def find_contamination(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return ``doc_id``, the fields of :meth:`Benchmark.matches` and ``n_hit`` for each row.

    ``n_hit`` is the number of contaminated words. Null and empty texts have no words, and very long
    texts are searched in full. Matches never cross document boundaries. Duplicate rows and rows
    with null IDs each get a result, other columns are ignored, and empty input returns no rows.
    """
    texts = repartition_if_small(documents.select("doc_id", "text"))
    matched = texts.select("doc_id", benchmark.matches("text").alias("found"))
    n_hit = F.aggregate(
        "found.spans.words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return matched.select("doc_id", "found.*", n_hit.alias("n_hit"))


def remove_contamination(
    documents: DataFrame, benchmark: Benchmark, replacement: str = ""
) -> DataFrame:
    """Replace each contaminated span in ``text`` with ``replacement``.

    All rows, all columns and all other bytes are preserved, so clean and null texts are unchanged.
    """
    matched = repartition_if_small(documents).select(
        row_struct(), benchmark.matches("text").spans.alias("spans")
    )
    text = F.col("row.text")
    clean_segments = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.octet_length(text)),
        lambda start, end: F.substring(
            text.cast("binary"), start + 1, end - start
        ).cast("string"),
    )
    cleaned = F.when(
        F.size("spans") > 0, F.array_join(clean_segments, replacement)
    ).otherwise(text)
    return matched.select(F.col("row").withField("text", cleaned).alias("row")).select(
        "row.*"
    )


@dataclass(frozen=True)
class _Words:
    """A batch of texts tokenized into words.

    Attributes:
        values: All words in order, lowercased.
        starts: The byte offset of each word within its text.
        bounds: The index of each text's first word, followed by the total word count.
    """

    values: pa.Array
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        data, offsets = to_bytes_and_offsets(texts)
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        in_word = normalized != 0
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        bounds = np.searchsorted(starts, offsets)
        starts -= np.repeat(offsets[:-1], np.diff(bounds))
        return cls(
            binary_array(normalized[in_word], sizes_to_offsets(sizes)), starts, bounds
        )

    def text_of(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, words, "right") - 1


class _IndexShard:
    """An FM-index over the words in ``[start, stop)``. Each text ends with a unique sentinel."""

    def __init__(self, words: _Words, start: int, stop: int):
        encoded = words.values[start:stop].dictionary_encode()
        text_ends = np.unique(words.bounds.clip(start, stop))[1:] - start
        self._words = words
        self._first = start
        self._vocabulary = encoded.dictionary
        self._end_positions = text_ends + np.arange(len(text_ends))
        sentinels = len(self._vocabulary) + np.arange(len(text_ends))
        self._index = FmIndex(
            np.insert(encoded.indices.to_numpy(), text_ends, sentinels)
        )

    def find(
        self, items: pa.Table, window_words: int, match_lengths: np.ndarray
    ) -> Iterator[pa.Table]:
        """Update ``match_lengths`` in place and yield tables of matching ``(text, item_id)``."""
        item_idx, low, high, length = self._search(
            items["text"].combine_chunks(), window_words
        )
        # Deduplicate windows so that one shared by several items is located only once.
        (low, high, length), window_idx = np.unique(
            [low, high, length], axis=1, return_inverse=True
        )
        hit_windows, row_offset = expand_counts(high - low)
        positions = self._index.locate(low[hit_windows] + row_offset)
        word_idx = (
            self._first + positions - np.searchsorted(self._end_positions, positions)
        )
        np.maximum.at(
            match_lengths, word_idx, length[hit_windows].astype(match_lengths.dtype)
        )

        hit_windows, text_idx = _distinct_pairs(
            hit_windows, self._words.text_of(word_idx)
        )
        window_idx, item_idx = _distinct_pairs(window_idx.ravel(), item_idx)
        item_offsets = np.searchsorted(window_idx, np.arange(len(low) + 1))
        counts = np.diff(item_offsets)[hit_windows]
        for chunk in slice_by_size(sizes_to_offsets(counts), len(match_lengths)):
            pair_idx, item_rank = expand_counts(counts[chunk])
            item_ids = items["item_id"].take(
                item_idx[item_offsets[hit_windows[chunk][pair_idx]] + item_rank]
            )
            yield pa.table(
                [text_idx[chunk][pair_idx], item_ids], schema=_ITEM_HITS_SCHEMA
            ).drop_null()

    def _search(self, texts: pa.Array, window_words: int) -> np.ndarray:
        """Return the item index, suffix array range and length of each matching window."""
        words = _Words.of(texts)
        symbols = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        word_counts = np.diff(words.bounds)
        lengths = np.minimum(word_counts, window_words)
        item_idx, offset = expand_counts(
            np.where(word_counts > 0, word_counts - lengths + 1, 0)
        )
        low, high = self._index.search(
            symbols, words.bounds[item_idx] + offset, lengths[item_idx]
        )
        return np.array([item_idx, low, high, lengths[item_idx]])[:, low < high]


def _merge_spans(words: _Words, match_lengths: np.ndarray) -> pa.ListArray:
    """Merge overlapping and adjacent matches into a list of spans per text."""
    first = np.flatnonzero(match_lengths)
    text_idx = words.text_of(first)
    stop = np.maximum.accumulate(first + match_lengths[first])
    starts_span = np.ones(len(first), bool)
    starts_span[1:] = (first[1:] > stop[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx = text_idx[starts_span]
    first = first[starts_span]
    last = stop[np.roll(starts_span, -1)] - 1
    end = words.starts[last] + pc.binary_length(words.values.take(last)).to_numpy()
    spans = pa.StructArray.from_arrays(
        [words.starts[first], end, last - first + 1], _SPAN_TYPE.names
    )
    return list_array(
        spans.cast(_SPAN_TYPE), np.searchsorted(text_idx, np.arange(len(words.bounds)))
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    base = right.max(initial=0) + 1
    return np.divmod(np.unique(left * base + right), base)


def _split_batches(batches: Iterator[pa.Array], chunk_bytes: int) -> Iterator[pa.Array]:
    for texts in batches:
        yield from (
            texts[chunk]
            for chunk in slice_by_size(to_bytes_and_offsets(texts)[1], chunk_bytes)
        )
