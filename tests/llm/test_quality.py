import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from newsmill.llm import queries
from newsmill.llm.quality import (
    PRIOR_WEIGHTS,
    RIDGE_PENALTY,
    fit_quality_model,
    extract_features,
)
from newsmill.llm.text_features import FEATURE_NAMES, text_features
from newsmill.llm.wording import fit_ngram_model
from tests.builders import write_parquet_table
from tests.comparing import rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, document, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def fit_reference_model(features, prior):
    """Return scores from subgradient descent on the non-negative PU risk. Every fifth row is a labelled positive."""
    scales = np.maximum(features[::5].std(axis=0), 0.05)
    x = np.column_stack(
        [(features - features.mean(axis=0)) / scales, np.ones(len(features))]
    )
    prior_weights = np.array(
        [*(PRIOR_WEIGHTS.get(name, 0) for name in FEATURE_NAMES), 0]
    )
    weights = prior_weights.copy()
    penalty_mask = np.arange(len(prior_weights)) < len(FEATURE_NAMES)
    for step in range(30_000):
        margin = x @ weights
        probs = 1 / (1 + np.exp(-margin))
        negative_loss = np.logaddexp(0, margin)
        gradient = prior * (probs[::5] - 1) @ x[::5] / len(x[::5])
        if negative_loss.mean() > prior * negative_loss[::5].mean():
            gradient += probs @ x / len(x) - prior * probs[::5] @ x[::5] / len(x[::5])
        weights -= (
            gradient + RIDGE_PENALTY * penalty_mask * (weights - prior_weights)
        ) / (2 + step / 500)
    return probs


@pytest.fixture(scope="module")
def features_of(frame, evaluate):
    positives_df = frame(
        DOCUMENTS_SCHEMA, [document(n, generate_text(300, n)) for n in range(40)]
    )
    ngram_model = fit_ngram_model(positives_df, positives_df)

    def compute_features(*texts):
        vectors = evaluate(lambda text: text_features(text, ngram_model), texts)
        return [dict(zip(FEATURE_NAMES, values)) for values in vectors]

    return compute_features


def test_classifies_held_out_documents(spark, sample):
    labels = pq.read_table(f"{sample.tables_dir}/labels.parquet").to_pydict()
    quality_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    predictions = queries.quality_scores(spark, sample.tables_dir).collect()
    assert len(predictions) == len(sample.rows)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and quality_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_rejects_gibberish_formatted_like_high_quality_text(spark, sample, corpus_of):
    labels = pq.read_table(f"{sample.tables_dir}/labels.parquet")
    positive_ids = {row["doc_id"] for row in labels.to_pylist() if row["quality"] == 1}
    texts = [row["text"] for row in sample.rows if row["doc_id"] in positive_ids][:200]
    rng = random.Random(0)

    def scramble(match):
        return rng.choice("JKVWXZ" if match[0].isupper() else "jkvwxz")

    # Give the synthetically corrupted texts held-out ids to exclude them from training.
    ids = filter(is_held_out, range(10**6, 10**7))
    corrupted = [
        document(n, re.sub(r"[^\W\d_]", scramble, text)) for n, text in zip(ids, texts)
    ]
    corpus = corpus_of(
        [document(row["doc_id"], row["text"]) for row in sample.rows] + corrupted
    )
    pq.write_table(labels, f"{corpus.tables_dir}/labels.parquet")
    scores_df = queries.quality_scores(spark, corpus.tables_dir).filter(
        "doc_id >= 1000000"
    )
    assert rows(scores_df, "predicted") == [(0,)] * 200


def test_scores_edge_case_rows_using_only_training_positives(spark, corpus_of, odd):
    ids = [row["doc_id"] for row in odd.rows]
    positives = [(n, 1) for n in ids[:30] if not is_held_out(n)]
    ignored = [
        (None, 1),
        (4, 0),
        (5, None),
        *positives,
        *((n, 1) for n in ids if is_held_out(n)),
    ]
    results = []
    for labels in (positives, positives + ignored):
        tables_dir = corpus_of([tuple(row.values()) for row in odd.rows]).tables_dir
        write_parquet_table(Path(tables_dir, "labels.parquet"), LABELS_SCHEMA, labels)
        results.append(rows(queries.quality_scores(spark, tables_dir)))
    assert Counter(row[0] for row in results[0]) == Counter(ids)
    for (doc_id, held_out, score, predicted), other in zip(*results):
        assert held_out == is_held_out(doc_id) and predicted == (score >= 0.3)
        assert 0 <= score <= 1 and score == pytest.approx(other[2], abs=1e-6)


@pytest.mark.parametrize("table", [[], [document(1, "Words."), document(2, None)]])
def test_scores_default_to_half_without_positive_labels(spark, corpus_of, table):
    tables_dir = corpus_of(table).tables_dir
    write_parquet_table(Path(tables_dir, "labels.parquet"), LABELS_SCHEMA, [])
    assert rows(queries.quality_scores(spark, tables_dir), "score") == [(0.5,)] * len(
        table
    )


def test_estimates_class_prior_and_minimises_non_negative_risk(frame):
    # Synthetic spam makes up 40% of the corpus.
    texts = [
        generate_text(80, n) if n % 5 < 3 else generate_text(80, n).replace(" ", "$$ ")
        for n in range(1000)
    ]
    documents_df = frame(DOCUMENTS_SCHEMA, [document(*row) for row in enumerate(texts)])
    ngram_model = fit_ngram_model(documents_df, documents_df.filter("doc_id % 5 = 0"))
    features_df = extract_features(documents_df, ngram_model)
    model = fit_quality_model(features_df.filter("doc_id % 5 = 0"), features_df)
    assert model.prior == pytest.approx(0.6, abs=0.02)
    scores = rows(features_df.select("doc_id", model.score("features").alias("score")))
    assert all((score > 0.5) == (n % 5 < 3) for n, score in scores)

    x = np.array([features for _, features in rows(features_df)])
    assert [score for _, score in scores] == pytest.approx(
        fit_reference_model(x, model.prior), abs=0.02
    )

    def compute_risk(weights):
        margin = x @ weights[:-1] + weights[-1]
        positive_loss = np.logaddexp(0, -margin)
        negative_loss = np.logaddexp(0, margin)
        negative_risk = negative_loss.mean() - model.prior * negative_loss[::5].mean()
        scaled_weights = np.maximum(x[::5].std(axis=0), 0.05) * weights[:-1]
        delta = scaled_weights - [PRIOR_WEIGHTS.get(name, 0) for name in FEATURE_NAMES]
        return (
            model.prior * positive_loss[::5].mean()
            + max(0, negative_risk)
            + RIDGE_PENALTY / 2 * delta @ delta
        )

    fitted = np.array([*model.weights, model.bias])
    perturbed = fitted + np.random.default_rng(0).normal(0, 0.1, (300, len(fitted)))
    assert (
        compute_risk(fitted)
        <= min(map(compute_risk, [*perturbed, 0.9 * fitted, 1.1 * fitted])) + 2e-4
    )


def test_features_cover_entire_text(features_of):
    texts = [None, "", "GO GO go go", "word " * 400_000 + "$" * 2_000_000]
    null, blank, short, long = features_of(*texts)
    assert null == blank and not any(null.values())
    assert (
        short["upper_case_words"] == short["doubled_words"] == pytest.approx(0.5**0.5)
    )
    assert long["symbols"] == pytest.approx(0.5**0.5)


def test_repetitions_are_counted_regardless_of_distance(features_of):
    half = "".join(f"a{n} b{n} c{n}\n" for n in range(100_000))
    (features,) = features_of(2 * half)
    assert features["repeated_words"] == pytest.approx(0.5**0.5)
    assert features["repeated_word_pairs"] == pytest.approx((299_999 / 600_000) ** 0.5)
    assert features["repeated_lines"] == pytest.approx(
        (0.5 - 50_000 / len(half)) ** 0.5
    )
    assert features["commonest_word"] == pytest.approx(600_000**-0.5)


def test_unseen_word_rate_is_similar_in_and_out_of_sample(features_of):
    *features, foreign = features_of(
        *(generate_text(300, n) for n in range(80)), generate_text(300, 0, "ru")
    )
    in_sample, out_of_sample = np.reshape(
        [values["unseen_words"] for values in features], (2, -1)
    ).mean(axis=1)
    assert 0 < in_sample == pytest.approx(out_of_sample, abs=0.02)
    assert min(foreign["unseen_words"], foreign["unseen_trigrams"]) > 0.98
