"""Pack documents into training sequences that follow the target mixture of sources.

Each source is a queue of tokens, scheduled by deficit round-robin: in each round, a queue's deficit
grows by its quantum, the queue emits as many whole tokens as the deficit covers, and the remainder
carries over. The resulting token stream is split into sequences, so only the last needs padding.

One round spans a window of sequences. Because every token has unit size, the number of tokens a
queue has emitted after any number of rounds has a closed form. Each document can therefore be split
into turns independently, with exactly the deficits that a sequential pass would produce, and a
single prefix sum over all turns gives their output positions. Queues are DataFrame rows, so there
is no limit on their number.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.llm._batches import (
    binary_array,
    to_bytes_and_offsets,
    split_batches_by_size,
    expand_counts,
    sizes_to_offsets,
)
from newsmill.llm._columns import extend_schema, int_divide
from newsmill.llm.prefix_sums import NARROW_RANGE_FRACTION, with_offsets
from newsmill.llm.tokenizer import Tokenizer
from newsmill.partitioning import (
    broadcast_if_small,
    estimate_partition_count,
    repartition_if_small,
)
from newsmill.workspace import checkpoint, save_intermediate, ship_package

SEQUENCE_LENGTH = 2048
# The default window is sized so that a source of median weight emits this many tokens per turn.
TURN_TOKENS = 512

# Fixed-point scale for quanta and deficits.
UNITS_PER_TOKEN = 1 << 16

_MAX_ROUND = 2**63 - 1
_SPLIT_BATCH_BYTES = 2 << 20

_WEIGHTS_SCHEMA = "queue struct<source: string>, weight double"
_ENCODED_COLUMNS = {"doc_tokens": pa.int64(), "token_ids": pa.binary()}
_PIECE_COLUMNS = {
    "start": pa.int64(),
    "length": pa.int64(),
    "sequence_id": pa.int64(),
    "offset": pa.int64(),
    "token_ids": pa.binary(),
}


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    *,
    length: int = SEQUENCE_LENGTH,
    weights: Mapping[str | None, float] | None = None,
    window_sequences: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a sequence.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, the document's
    ``queue_offset``, the piece's ``start`` in the document and its ``length``, its ``sequence_id``
    and ``offset`` in that sequence, its ``token_ids`` as little-endian 32-bit integers, and its
    ``window_id``.

    Every token belongs to exactly one piece. A null or empty text yields only ``end_id``, and a
    very long text spans many windows. Null is treated as a separate source. Duplicate rows are each
    packed, and can be distinguished by ``queue_offset``. Other columns are ignored, and empty input
    returns no rows. Texts are tokenized once, and their token ids are shuffled once.

    Args:
        end_id: The end-of-document token id.
        length: Number of tokens in every sequence except the last.
        weights: Target proportions of the sources. Defaults to their proportions in the input, so
            all queues last until the end. With custom weights, an exhausted queue's share goes to
            the remaining queues, and a queue with no weight is scheduled after all others.
        window_sequences: Number of sequences over which the proportions hold. Smaller windows
            produce shorter pieces. By default it is derived from the weights and ``TURN_TOKENS``.
        seed: Determines the order of the documents in each queue.
    """
    if length < 1 or (window_sequences is not None and window_sequences < 1):
        raise ValueError("length and window_sequences must be positive")
    ship_package(documents.sparkSession)
    token_dtype = np.dtype(
        "<u2" if max(tokenizer.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4"
    )
    encoded = save_intermediate(
        _tokenize_documents(documents, tokenizer, end_id, token_dtype, seed),
        "token-ids",
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = encoded.select(
        F.struct("source").alias("queue"), "key", "serial", "doc_tokens"
    )
    quanta, window_sequences = _compute_quanta(
        doc_sizes, weights, length, window_sequences
    )
    ranges = estimate_partition_count(encoded, NARROW_RANGE_FRACTION)
    doc_offsets = with_offsets(
        doc_sizes, F.col("doc_tokens"), ["queue"], ["key", "serial"], ranges
    )
    queued = doc_offsets.join(broadcast_if_small(quanta), "queue").withColumn(
        "queue", F.xxhash64("queue")
    )
    by_serial = encoded.repartition(estimate_partition_count(encoded), "serial")
    # Use a shuffle hash join to avoid sorting the rows that carry the token ids.
    scheduled = by_serial.join(
        schedule_turns(queued, ranges).hint("shuffle_hash"), "serial"
    )
    doc_cols = ["doc_id", "source", "doc_tokens", "queue_offset"]

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "token_ids", _SPLIT_BATCH_BYTES):
            row_indices, piece_arrays = _split_into_pieces(batch, length, token_dtype)
            doc_arrays = batch.select(doc_cols).take(row_indices).columns
            yield pa.record_batch(
                [*doc_arrays, *piece_arrays], [*doc_cols, *_PIECE_COLUMNS]
            )

    schema = extend_schema(scheduled.select(doc_cols).schema, _PIECE_COLUMNS)
    pieces = scheduled.select(*doc_cols, "turns", "token_ids").mapInArrow(
        split_documents, schema
    )
    return pieces.withColumn(
        "window_id", int_divide(F.col("sequence_id"), F.lit(window_sequences))
    )


def schedule_turns(queued: DataFrame, ranges: int) -> DataFrame:
    """Run deficit round-robin over documents that already have their queue offsets.

    Args:
        queued: One row per document: a unique ``serial``, its ``queue``, its ``offset`` in the
            queue, its ``doc_tokens``, and the queue's ``quantum`` in fixed-point units. Queues with
            a null quantum are scheduled last.
        ranges: Number of range partitions for the prefix sum.

    Returns:
        ``serial``, ``queue_offset`` and ``turns``. Each of the document's turns holds the queue
        index of its first ``token`` and, as ``place``, that token's position in the output.
    """
    doc_start, size, step, quantum = map(
        F.col, ("queue_offset", "doc_tokens", "step", "quantum")
    )

    def get_round(token: Column) -> Column:
        return int_divide((token + 1) * UNITS_PER_TOKEN - 1, quantum)

    def get_turn_start(turn: Column) -> Column:
        # Tokens emitted equal the queue's total credit minus its deficit. A queue whose quantum is
        # less than one token skips some rounds and emits one token per turn.
        emitted = int_divide(
            (get_round(doc_start) + turn) * quantum, F.lit(UNITS_PER_TOKEN)
        )
        return F.greatest(emitted - doc_start, turn)

    projected = queued.selectExpr(
        "serial", "queue", "offset as queue_offset", "doc_tokens", "quantum"
    )
    last_step = F.least(
        F.zeroifnull(get_round(doc_start + size - 1) - get_round(doc_start)), size - 1
    )
    steps = projected.withColumn(
        "step", F.explode(F.sequence(F.lit(0).cast("long"), last_step))
    )
    turns = steps.select(
        "serial",
        "queue",
        F.coalesce(
            get_round(doc_start + get_turn_start(step)), F.lit(_MAX_ROUND)
        ).alias("round"),
        (doc_start + get_turn_start(step)).alias("token"),
        (
            F.when(step < last_step, get_turn_start(step + 1)).otherwise(size)
            - get_turn_start(step)
        ).alias("size"),
    )
    turns = save_intermediate(turns, "turns")
    turn_offsets = with_offsets(
        turns, F.col("size"), [], ["round", "queue", "token", "serial"], ranges
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("token", F.col("offset").alias("place")))
    )
    doc_turns = (
        turn_offsets.repartition("serial")
        .groupBy("serial")
        .agg(sorted_turns.alias("turns"))
    )
    return doc_turns.select(
        "serial", F.col("turns")[0]["token"].alias("queue_offset"), "turns"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into one row per training sequence.

    Returns ``sequence_id``, ``n_tokens``, ``token_ids`` as little-endian 32-bit integers padded to
    ``length``, and ``pieces``: each piece's ``offset``, ``length``, ``doc_id`` and ``start``, for
    building attention masks. A sequence whose token count is a power of two is not padded.
    """
    piece = F.struct("offset", "length", "doc_id", "start", "token_ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(
        F.bit_count("n_tokens") == 1, F.col("n_tokens").cast("int")
    ).otherwise(length)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(token_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "token_ids"
        ),
        F.transform("pieces", lambda x: x.dropFields("token_ids")).alias("pieces"),
    )


def _tokenize_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    token_dtype: np.dtype,
    seed: int,
) -> DataFrame:
    key = F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("key")
    texts = repartition_if_small(documents.select("doc_id", "source", key, "text"))
    schema = extend_schema(texts.drop("text").schema, _ENCODED_COLUMNS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", tokenizer.batch_bytes):
            ids, offsets = tokenizer.encode(batch["text"], end_id)
            encoded = [np.diff(offsets), binary_array(ids.astype(token_dtype), offsets)]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *encoded], schema.names
            )

    return texts.mapInArrow(encode, schema).withColumn(
        "serial", F.monotonically_increasing_id()
    )


def _compute_quanta(
    doc_sizes: DataFrame,
    weights: Mapping[str | None, float] | None,
    length: int,
    window: int | None,
) -> tuple[DataFrame, int]:
    """Return each ``queue``'s ``quantum`` (its share of a window) and the sequences per window."""
    queues = doc_sizes.groupBy("queue").agg(F.sum("doc_tokens").alias("weight"))
    if weights is not None:
        weight_rows = [
            ((source,), float(weight))
            for source, weight in weights.items()
            if weight > 0
        ]
        weights_df = doc_sizes.sparkSession.createDataFrame(
            weight_rows, _WEIGHTS_SCHEMA
        )
        queues = queues.drop("weight").join(weights_df, "queue", "left")
    queues = checkpoint(queues)
    # Rounding keeps the cardinality of the median's input low, however many queues there are.
    total_weight, log_median = queues.agg(
        F.sum("weight"), F.median(F.round(F.ln("weight"), 2))
    ).first()
    if total_weight is None:
        return (
            queues.select("queue", F.lit(None).cast("long").alias("quantum")),
            window or 1,
        )
    window = window or math.ceil(
        TURN_TOKENS * total_weight / math.exp(log_median) / length
    )
    quantum = F.ceil(
        F.col("weight") / total_weight * float(window * length * UNITS_PER_TOKEN)
    )
    return queues.select("queue", quantum.alias("quantum")), window


def _split_into_pieces(
    documents: pa.RecordBatch, length: int, token_dtype: np.dtype
) -> tuple[np.ndarray, list]:
    """Return each piece's document row index, and the arrays for ``_PIECE_COLUMNS``."""
    row = documents["turns"].value_parent_indices().to_numpy()
    token, position = (
        field.to_numpy() for field in documents["turns"].flatten().flatten()
    )
    start = token - documents["queue_offset"].to_numpy()[row]
    # Merge a document's consecutive turns when no other queue is scheduled between them.
    is_boundary = (start == 0) | (np.diff(position - start, prepend=0) != 0)
    row = row[is_boundary]
    start = start[is_boundary]
    position = position[is_boundary]
    document_bounds = sizes_to_offsets(documents["doc_tokens"].to_numpy())
    size = np.diff(document_bounds[row] + start, append=document_bounds[-1])
    # Split turns at sequence boundaries.
    turn, step = expand_counts((position + size - 1) // length - position // length + 1)
    sequence_id = position[turn] // length + step
    piece_position = np.maximum(position[turn], sequence_id * length)
    row = row[turn]
    start = start[turn] + piece_position - position[turn]
    bounds = np.append(document_bounds[row] + start, document_bounds[-1])
    ids = (
        to_bytes_and_offsets(documents["token_ids"])[0].view(token_dtype).astype("<u4")
    )
    return row, [
        start,
        np.diff(bounds),
        sequence_id,
        piece_position % length,
        binary_array(ids, bounds),
    ]
