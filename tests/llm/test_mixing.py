from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from xxhash import xxh64_intdigest

from newsmill.llm import queries
from newsmill.llm.mixing import Mixture, mix_documents, plan_mixture
from tests.comparing import rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, document, generate_text


def words(text):
    return len((text or "").encode().split())


def compute_expected_targets(documents):
    """Return per-source sizes and targets, redistributing excess budget until no source exceeds its cap."""
    sizes = Counter()
    for row in documents:
        sizes[row["source"]] += words(row["text"])
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([5, 2, 1])))
    targets = {}
    while weights:
        words_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 3 * sizes[source]
            )
    return sizes, targets


def test_each_source_is_sampled_to_its_budget(spark, corpus):
    sizes, targets = compute_expected_targets(corpus.rows)
    plan = queries.source_mixture(spark, corpus.tables_dir).collect()
    expected = Counter((row["doc_id"], words(row["text"])) for row in corpus.rows)
    assert Counter((row.doc_id, row.size) for row in plan) == expected
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(
            row.target == pytest.approx(float(target), rel=1e-12) for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert max(epochs) <= 3 and max(epochs) - min(epochs) <= 1
        assert sum(not count.is_integer() for count in epochs) <= 1


def test_sampled_word_counts_match_sequential_scan_in_hash_order(spark, sample):
    def compute_signed_hash(row):
        key = 42
        for field in (
            bytes(4),
            row["doc_id"].to_bytes(8, "little"),
            row["text"].encode(),
        ):
            key = xxh64_intdigest(field, key)
        return key - (key >> 63 << 64)

    expected_counts = Counter()
    for source, target in compute_expected_targets(sample.rows)[1].items():
        row_cycle = cycle(
            sorted(
                (r for r in sample.rows if r["source"] == source),
                key=compute_signed_hash,
            )
        )
        budget = int(target + Fraction(1, 2))
        while budget:
            row = next(row_cycle)
            expected_counts[row["doc_id"]] += (
                num_words := min(budget, words(row["text"]))
            )
            budget -= num_words
    plan_df = queries.source_mixture(spark, sample.tables_dir)
    assert Counter(dict(rows(plan_df, "doc_id", "taken"))) == expected_counts


def test_mixed_output_matches_plan_regardless_of_partitioning(odd):
    mixture = Mixture(
        {"web": 4, "books": 90, "echo": 0.4, None: 1}, share=0.6, max_epochs=2.5
    )
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mixture(odd.frame, mixture).collect():
        planned_counts[row.doc_id] += row.taken
    mixed_df = mix_documents(odd.frame.repartition(5), mixture)
    assert mixed_df.columns == odd.frame.columns
    texts_by_id = {row["doc_id"]: row["text"] for row in odd.rows}
    for row in mixed_df.collect():
        assert texts_by_id[row.doc_id].startswith(row.text) and row["size"] == "other"
        actual_counts[row.doc_id] += words(row.text)
    assert actual_counts == +planned_counts
    assert (
        planned_counts[12] % 50
        and 0 < planned_counts[10] < 200_000
        and not planned_counts[4]
    )


def test_seed_determines_sampled_documents(frame):
    df = frame(
        DOCUMENTS_SCHEMA, [document(n, generate_text(10, n)) for n in range(100)]
    )
    plan_dfs = [
        plan_mixture(df, Mixture({"web": 1}, share=0.5, seed=seed)) for seed in (0, 1)
    ]
    first_ids, second_ids = (
        set(rows(plan_df.filter("taken > 0"), "doc_id")) for plan_df in plan_dfs
    )
    assert (
        len(first_ids) == len(second_ids) == 50
        and 10 < len(first_ids & second_ids) < 40
    )


@pytest.mark.parametrize("weights", [[], [1, -1], {}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights)
