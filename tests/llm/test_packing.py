import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from newsmill.llm import queries
from newsmill.llm.packing import (
    UNITS_PER_TOKEN,
    assemble_sequences,
    pack_documents,
    schedule_turns,
)
from tests.comparing import rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    document,
    id_checksum,
    library_ids,
    generate_text,
)


def simulate_round_robin(sizes, quanta):
    """Run reference deficit round robin and return (queue, token) pairs in service order."""
    deficits = [0] * len(sizes)
    served = [0] * len(sizes)
    order = []
    while served != sizes:
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while deficits[queue] >= 1 and served[queue] < sizes[queue]:
                order.append((queue, served[queue]))
                served[queue] += 1
                deficits[queue] -= 1
    return order


def assert_valid_packing(pieces, documents, length=2048):
    """Assert that each token is in exactly one piece and all sequences but the last are full."""
    token_ids_by_doc = defaultdict(list)
    for row in documents:
        token_ids_by_doc[row["doc_id"]].append([*library_ids(row["text"]), 1])
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece.doc_id, piece.queue_offset].append(piece)
    for (doc_id, _), parts in pieces_by_doc.items():
        ids = next(
            ids for ids in token_ids_by_doc[doc_id] if len(ids) == parts[0].doc_tokens
        )
        token_ids_by_doc[doc_id].remove(ids)
        consumed = 0
        for part in sorted(parts, key=lambda part: (part.sequence_id, part.offset)):
            assert part.start == consumed and part.length > 0
            assert part.ids_crc32 == id_checksum(ids[consumed : consumed + part.length])
            consumed += part.length
        assert consumed == len(ids)
    assert not any(token_ids_by_doc.values())
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, length)
        assert piece.offset + piece.length <= length
        position += piece.length


def test_schedule_matches_reference_deficit_round_robin(frame):
    rng = random.Random(0)
    documents = []
    sizes = [0] * 200
    token_quanta = [rng.choice([1, 2, 40 ** rng.uniform(-1, 1)]) for _ in sizes]
    quanta = [int(UNITS_PER_TOKEN * quantum) for quantum in token_quanta]
    for serial, queue in enumerate(rng.choices(range(len(sizes)), k=700)):
        documents.append(
            (serial, queue, sizes[queue], rng.randint(1, 40), quanta[queue])
        )
        sizes[queue] += documents[-1][3]
    queued_df = frame(
        "serial long, queue long, offset long, doc_tokens long, quantum long", documents
    )

    served = {}
    for serial, offset, turns in schedule_turns(queued_df, ranges=5).collect():
        ends = [turn.token for turn in turns[1:]] + [offset + documents[serial][3]]
        for (start, position), end in zip(turns, ends):
            assert start < end
            served |= {
                position + n - start: (documents[serial][1], n)
                for n in range(start, end)
            }
    order = simulate_round_robin(
        sizes, [Fraction(quantum, UNITS_PER_TOKEN) for quantum in quanta]
    )
    assert served == dict(enumerate(order))


def test_every_token_is_packed_exactly_once(spark, corpus):
    assert_valid_packing(
        queries.packed_pieces(spark, corpus.tables_dir).collect(), corpus.rows
    )


def test_every_sequence_matches_target_mixture(frame, tokenizer):
    sources = ["a", "b", None]
    documents = [
        document(n, generate_text(200, n), source=sources[n % 3]) for n in range(60)
    ]
    weights = {"a": 0.6, "b": 0.3, None: 0.1}
    input_dfs = [
        frame(DOCUMENTS_SCHEMA, documents),
        frame(DOCUMENTS_SCHEMA, documents[::-1]).repartition(7),
    ]
    options = {"length": 128, "weights": weights, "window_sequences": 1}
    packed_df, repacked_df = (
        pack_documents(df, tokenizer, 1, **options) for df in input_dfs
    )
    pieces = rows(packed_df, "sequence_id", "offset", "source", "length", "doc_id")
    assert pieces == rows(
        repacked_df, "sequence_id", "offset", "source", "length", "doc_id"
    )
    token_counts = Counter()
    for sequence, _, source, length, _ in pieces:
        token_counts[sequence, source] += length
    num_mixed_sequences = max(
        sequence for sequence, source in token_counts if source == "a"
    )
    assert num_mixed_sequences > 50
    for source, weight in weights.items():
        source_counts = np.array(
            [token_counts[sequence, source] for sequence in range(num_mixed_sequences)]
        )
        assert np.abs(np.cumsum(source_counts - 128 * weight)).max() < len(weights)


def test_sequences_are_assembled_and_unweighted_sources_come_last(frame, tokenizer):
    documents = [
        document(n, generate_text(10 + n, n), source=f"site {n}") for n in range(9)
    ]
    weights = {"site 4": 1, "site 7": 0, "absent": 5}
    pieces_df = pack_documents(
        frame(DOCUMENTS_SCHEMA, documents),
        tokenizer,
        70_000,
        length=64,
        weights=weights,
    )
    reconstructed = defaultdict(list)
    for sequence in (
        assemble_sequences(pieces_df, 9, length=64).orderBy("sequence_id").collect()
    ):
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [9] * (64 - sequence.n_tokens)
        for piece in sequence.pieces:
            reconstructed[piece.doc_id] += ids[
                piece.offset : piece.offset + piece.length
            ]
    assert reconstructed == {
        row[0]: [*library_ids(row[1]), 70_000] for row in documents
    }
    assert next(iter(reconstructed)) == 4


def test_sequence_is_padded_unless_size_is_power_of_two(frame):
    schema = "sequence_id long, offset long, length long, doc_id long, start long, token_ids binary"
    pieces_df = frame(
        schema, [(size, 0, size, 1, 0, bytes(4 * size)) for size in (3, 4)]
    )
    sequences = rows(assemble_sequences(pieces_df, 9), "n_tokens", "token_ids")
    assert [len(ids) // 4 for _, ids in sequences] == [2048, 4]


@pytest.mark.parametrize("sources", [300, 5000])
def test_every_window_preserves_mixture_with_many_skewed_sources(
    frame, tokenizer, sources
):
    documents = [
        document(n, "the " * (1500 + 60_000 // (n + 1)), source=f"site {n}")
        for n in range(sources)
    ]
    pieces_df = pack_documents(frame(DOCUMENTS_SCHEMA, documents), tokenizer, 1)
    window, source, length = np.array(
        rows(pieces_df, "window_id", "doc_id", "length")
    ).T
    token_counts = np.zeros((window.max() + 1, sources))
    np.add.at(token_counts, (window, source), length)
    targets = np.outer(
        token_counts.sum(axis=1), token_counts.sum(axis=0) / token_counts.sum()
    )
    assert (
        len(token_counts) > 2
        and (np.abs(np.cumsum(token_counts - targets, axis=0)) <= targets[0]).all()
    )
    assert np.median(np.abs(token_counts - targets)) < 2 and np.median(length) > 256
