import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from newsmill.llm import hamming_join, queries
from newsmill.llm._trie import Trie
from newsmill.llm.components import connected_components
from newsmill.llm.simhash import drop_near_duplicates, simhash
from tests.comparing import assert_same_rows, rows


def compute_reference_simhash(text, shingle_size=4):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
    shingles = [b" ".join(words[n : n + shingle_size]) for n in starts]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(keys, max_distance):
    return {
        (a, b)
        for a in keys
        for b in keys
        if a < b and (a ^ b).bit_count() <= max_distance
    }


def find_connected_components(edges):
    """Return the graph's connected components as sets of nodes."""
    components = {}
    for a, b in edges:
        if components.setdefault(a, {a}) is not components.setdefault(b, {b}):
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return set(map(frozenset, components.values()))


def expected_rows(documents):
    fingerprints = [
        (row["doc_id"], compute_reference_simhash(row["text"])) for row in documents
    ]
    clusters = {
        k: c
        for c in find_connected_components(
            close_pairs({key for _, key in fingerprints}, 4)
        )
        for k in c
    }
    for doc_id, key in fingerprints:
        ids = [
            n
            for n, other in fingerprints
            if other in clusters.get(key, {key}) and n is not None
        ]
        yield doc_id, f"{key:016x}", min(ids, default=None)


def generate_nearby_fingerprints(rng, centre, count, num_flippable_bits):
    bits = rng.sample(range(64), num_flippable_bits)
    return {
        centre ^ sum(1 << bit for bit in bits if rng.random() < 0.25)
        for _ in range(count)
    }


def test_clusters_match_brute_force(spark, corpus):
    assert_same_rows(
        queries.near_duplicates(spark, corpus.tables_dir), expected_rows(corpus.rows)
    )


def test_keeps_one_row_per_cluster(odd):
    rows_by_id = {row["doc_id"]: tuple(row.values()) for row in odd.rows}
    canonical_ids = {canonical_id for _, _, canonical_id in expected_rows(odd.rows)}
    assert not canonical_ids & {2, 3, 5, 6, 8, None}
    assert_same_rows(
        drop_near_duplicates(odd.frame),
        [rows_by_id[canonical_id] for canonical_id in canonical_ids],
    )


@pytest.mark.parametrize("size", [1, 5])
def test_supports_custom_shingle_sizes(evaluate, size):
    texts = [
        "",
        "One",
        "a b c d",
        "a b c d e",
        "A\tb  c\nd e f É",
        "x " * 600_000 + "y z",
    ]
    fingerprints = evaluate(lambda column: simhash(column, size), texts)
    assert [key % 2**64 for key in fingerprints] == [
        compute_reference_simhash(text, size) for text in texts
    ]


@settings(deadline=None)
@given(
    st.randoms(use_true_random=False), st.integers(0, 6), st.sampled_from([0, 3, 64])
)
def test_trie_close_pairs_match_brute_force(rng, max_distance, exact_bits):
    rng = random.Random(rng.random())
    keys = sorted(
        generate_nearby_fingerprints(rng, rng.getrandbits(64), rng.randint(1, 80), 12)
    )
    key_array = np.array(keys, np.uint64)
    batches = Trie(key_array, key_array, ~key_array).close_pairs(
        exact_bits, max_distance, np.arange(len(keys))
    )
    actual = [
        (keys[min(pair)], keys[max(pair)]) for batch in batches for pair in zip(*batch)
    ]
    expected = [
        (a, b)
        for a, b in close_pairs(keys, max_distance)
        if not (a ^ b) >> 64 - exact_bits
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("distance", "keys_per_task", "keys_per_prefix"),
    [(4, 9999, 256), (4, 40, 256), (2, 9999, -1)],
)
def test_hamming_join_components_match_brute_force(
    frame, monkeypatch, distance, keys_per_task, keys_per_prefix
):
    monkeypatch.setattr(hamming_join, "_KEYS_PER_PREFIX", keys_per_prefix)
    monkeypatch.setattr(hamming_join, "_MAX_TRIES", 10)
    rng = random.Random(5)
    keys = generate_nearby_fingerprints(rng, 0, 250, 30) | generate_nearby_fingerprints(
        rng, 2**64 - 1, 100, 16
    )
    keys |= {
        key
        for _ in range(60)
        for key in generate_nearby_fingerprints(rng, rng.getrandbits(64), 3, 12)
    }
    fingerprints_df = frame(
        "fingerprint long", [((key + 2**63) % 2**64 - 2**63,) for key in keys]
    )
    edges = rows(
        hamming_join.link_fingerprints(fingerprints_df, distance, keys_per_task)
    )
    actual = find_connected_components((a % 2**64, b % 2**64) for a, b in edges)
    assert actual == find_connected_components(close_pairs(keys, distance))


def test_dense_cluster_is_not_expanded_into_all_pairs(spark):
    fingerprints_df = spark.range(4096).withColumnRenamed("id", "fingerprint")
    edges = rows(hamming_join.link_fingerprints(fingerprints_df, 4))
    assert len(edges) <= 5 * 4096 and find_connected_components(edges) == {
        frozenset(range(4096))
    }


def test_connected_components_handles_chains_stars_and_pairs(frame):
    chain = [(n, n + 1) for n in range(300)]
    star = [(-1, -n) for n in range(2, 900)]
    edges = [*chain, *star, *star[:5], (1000, 1001), (1001, 1000), (2000, 2000)]
    labels = rows(
        connected_components(frame("a long, b long", edges), edges_per_task=60)
    )
    assert len(labels) == len(dict(labels)) and len({label for _, label in labels}) == 3
    assert find_connected_components(labels) == find_connected_components(edges[:-1])
