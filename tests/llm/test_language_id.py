import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from newsmill.llm import _profiles, language_id, queries
from newsmill.llm._profiles import bundle, letter_vector
from newsmill.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.comparing import rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, document, generate_text


def compute_trigram_profile(text, dimensions):
    """Compute a reference profile by rotating, multiplying and summing letter vectors per trigram."""

    def get_bipolar_vector(letter):
        bits = np.unpackbits(
            letter_vector(ord(letter), 0, dimensions), count=dimensions
        )
        return 1 - 2 * bits.astype(int)

    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    profile = np.zeros(dimensions)
    for (a, b, c), count in Counter(zip(letters, letters[1:], letters[2:])).items():
        profile += (
            count.bit_length()
            * np.roll(get_bipolar_vector(a), 2)
            * np.roll(get_bipolar_vector(b), 1)
            * get_bipolar_vector(c)
        )
    return profile


def test_profiles_bind_and_bundle_letter_vectors():
    texts = [
        "",
        "a",
        "1!",
        "Ab, ab ab  AB",
        generate_text(300, 1, "fr"),
        "語 " + generate_text(300, 2, "ru"),
    ]
    profiles, has_letters = bundle(pa.array(texts), np.arange(len(texts)), 64)
    assert np.array_equal(
        profiles, [compute_trigram_profile(text, 64) for text in texts]
    )
    assert has_letters.tolist() == [False, True, False, True, True, True]


@pytest.mark.parametrize("dimensions", [1, 100, 256])
def test_large_alphabet_profiles_are_summed_by_group(dimensions):
    code_points = np.random.default_rng(0).integers(0x4E00, 0x9FA0, (3, 1500))
    texts = [
        *("".join(map(chr, row)) for row in code_points),
        "",
        *[generate_text(200, 1)] * 2,
        "7",
    ]
    group_ids = np.array([3, 0, 3, 1, 0, 0, 4])
    expected = np.zeros((5, dimensions))
    np.add.at(
        expected,
        group_ids,
        [compute_trigram_profile(text, dimensions) for text in texts],
    )
    profiles, has_letters = bundle(pa.array(texts), group_ids, dimensions)
    assert np.array_equal(profiles, expected)
    assert has_letters.tolist() == [True, False, False, True, False]


@pytest.mark.parametrize("owners", [[0, 1, 2], [0, 0, 0]])
def test_block_without_trigrams_has_zero_profiles(owners):
    profiles, has_letters = bundle(pa.array(["", None, "12"]), np.array(owners), 64)
    assert (
        profiles.shape == (max(owners) + 1, 64)
        and not profiles.any()
        and not has_letters.any()
    )


@pytest.mark.parametrize("stretch", [1, 2, 7])
@pytest.mark.parametrize(
    "text", ["12 34 !? 56", "  Ab,   ab ab 12345678 AB", "語言之間沒有空格" * 3]
)
def test_profile_is_independent_of_block_size(monkeypatch, text, stretch):
    monkeypatch.setattr(_profiles, "_BLOCK_CHARACTERS", stretch)
    profiles, has_letters = bundle(pa.array([text]), np.arange(1), 64)
    assert np.array_equal(profiles, [compute_trigram_profile(text, 64)])
    assert has_letters.tolist() == [any(map(str.isalpha, text))]


def test_predicts_language_for_every_document(spark, corpus):
    predictions = queries.document_languages(spark, corpus.tables_dir).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row["doc_id"] for row in corpus.rows
    )
    documents_by_id = {row["doc_id"]: row for row in corpus.rows}
    is_correct = []
    for row in predictions:
        text = documents_by_id[row.doc_id]["text"] or ""
        lang = documents_by_id[row.doc_id]["lang"]
        in_holdout = (
            row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 4 == 2
        )
        assert row.held_out == in_holdout and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text)))
        if row.held_out and lang and row.lang_pred != "und":
            is_correct.append(row.lang_pred == lang)
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_predictions_match_reference_cosine_similarity(spark, corpus_of):
    langs = ["en", "fr", "ru"]
    documents = [
        document(n, generate_text(5 + n, n, langs[n % 3]), langs[n % 3])
        for n in range(24)
    ]
    profiles = np.array(
        [compute_trigram_profile(row[1], language_id.DIMENSIONS) for row in documents]
    )
    train_ids = [n for n in range(24) if zlib.crc32(str(n).encode()) % 4 != 2]
    prototypes = np.array(
        [sum(profiles[n] for n in train_ids if n % 3 == k) for k in range(3)]
    )
    norms = np.outer(
        np.linalg.norm(profiles, axis=1), np.linalg.norm(prototypes, axis=1)
    )
    similarities = profiles @ prototypes.T / norms
    predictions = rows(
        queries.document_languages(spark, corpus_of(documents).tables_dir)
    )
    assert [row[2] for row in predictions] == [
        langs[index] for index in similarities.argmax(axis=1)
    ]
    assert [row[3] for row in predictions] == pytest.approx(
        similarities.max(axis=1), abs=1e-8
    )


def test_held_out_labels_are_excluded_from_training(spark, corpus_of):
    documents = [
        document(
            n,
            generate_text(30, n),
            "xx" if zlib.crc32(str(n).encode()) % 4 == 2 else "en",
        )
        for n in range(40)
    ]
    predictions_df = queries.document_languages(spark, corpus_of(documents).tables_dir)
    assert set(rows(predictions_df, "held_out", "lang_pred")) == {
        (False, "en"),
        (True, "en"),
    }


def test_long_text_is_not_truncated_and_ties_break_alphabetically(frame):
    examples = [document(1, generate_text(500, 1, "ru"), lang) for lang in ("uk", "be")]
    model = fit_language_model(
        frame(DOCUMENTS_SCHEMA, [*examples, document(2, generate_text(500, 2))])
    )
    df = frame(
        DOCUMENTS_SCHEMA,
        [document(1, "the " + "1 " * 700_000 + generate_text(500, 3, "ru"))],
    )
    assert rows(identify_languages(df, model), "lang_pred") == [("be",)]


def test_filters_out_texts_in_unknown_languages(odd, frame):
    greek_docs = [
        document(50, "αλφα βητα γαμμα δελτα εψιλον ζητα"[:size])
        for size in range(20, 34)
    ]
    df = odd.frame.union(
        frame(DOCUMENTS_SCHEMA, [*greek_docs, document(51, "A." + " 1" * 50)])
    )
    filtered_df = filter_by_language_score(df, fit_language_model(odd.frame), 0.06)
    assert filtered_df.columns == odd.frame.columns
    expected = [51] + [
        row["doc_id"] for row in odd.rows if row["doc_id"] not in (1, 2, 3, 4)
    ]
    assert Counter(doc_id for (doc_id,) in rows(filtered_df, "doc_id")) == Counter(
        expected
    )


def test_empty_model_predicts_und_and_drops_only_texts_without_letters(frame):
    df = frame(DOCUMENTS_SCHEMA, [document(1, "words", None), document(2, "123", "en")])
    model = fit_language_model(df)
    assert rows(identify_languages(df, model)) == [(1, "und", 0), (2, "und", 0)]
    assert rows(filter_by_language_score(df, model, 0.06), "doc_id") == [(1,)]


def test_fit_rejects_too_many_distinct_labels(odd, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(odd.frame)
