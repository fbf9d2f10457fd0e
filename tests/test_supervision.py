"""Tests for scorer supervision. A model hang or crash leaves pages unlabeled but never blocks a job."""

import time
from dataclasses import dataclass

import pytest
from newsmill.scorers import Scorer
from newsmill.supervision import ScorerLoadError, SupervisedScorer
from tests.comparing import rows

TIMEOUT_SECONDS = 0.7


@pytest.mark.parametrize(
    "seconds, message", [(3600, "No reply within 2"), (-1, "ValueError")]
)
def test_raises_when_scorer_load_times_out_or_fails(seconds, message):
    @dataclass(frozen=True)
    class SlowLoadingScorer(Scorer):
        def load(self):
            time.sleep(seconds)

    with pytest.raises(ScorerLoadError, match=message):
        SupervisedScorer(
            SlowLoadingScorer(), ready_seconds=2 if seconds > 0 else 60
        ).load()
