"""Tests for scoring and the validation jobs."""

import gzip
import sys
from unittest.mock import Mock

import pytest

from newsmill.operators.label_reports import estimate_label_shares
from newsmill.scorers import LanguageModelScorer
from tests.builders import ARTICLE_TEXT
from tests.comparing import rows

ANSWER_SCHEMA = (
    "page_id long, answered_at timestamp, batch_id long, slot int, label string"
)


@pytest.fixture
def texts(frame):
    return lambda *values: frame(
        "id int, text string", list(enumerate(values))
    ).coalesce(1)


def test_scores_only_the_sample_even_when_most_pages_have_no_text(frame, spy):
    html_values = ["<br>"] * 16 + ["not found"] + [ARTICLE_TEXT] * 3
    pages_df = frame(
        "page_id long, html string", [(n, html_values[n % 20]) for n in range(20_000)]
    )
    shares = rows(estimate_label_shares(pages_df, spy, sample_size=600))
    assert len(spy.seen()) == sum(row[1] for row in shares) == 600
    assert [row[2] for row in shares] == pytest.approx([0.75, 0.25, 0], abs=0.06)
    assert (
        rows(estimate_label_shares(pages_df.repartition(7), spy, sample_size=600))
        == shares
    )


def test_language_model_uses_greedy_decoding_and_omits_prompt_from_output(monkeypatch):
    generator = Mock(
        return_value=[[{"generated_text": "article"}], [{"generated_text": "error"}]]
    )
    monkeypatch.setitem(
        sys.modules, "transformers", Mock(pipeline=Mock(return_value=generator))
    )
    assert LanguageModelScorer().load()(["p", "q"]) == ["article", "error"]
    assert generator.tokenizer.padding_side == "left"
    generator.assert_called_once_with(
        ["p", "q"],
        batch_size=2,
        do_sample=False,
        max_new_tokens=5,
        repetition_penalty=1.2,
        return_full_text=False,
    )
