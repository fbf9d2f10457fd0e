"""Timeouts and a circuit breaker for models that can hang or crash."""

from collections.abc import Hashable
from dataclasses import dataclass

from pyspark import TaskContext, cloudpickle

from newsmill._model_process import ModelError, ModelProcess
from newsmill.scorers import Scorer


class ScorerCallAbortedError(Exception):
    """Raised when a call returns no answer. ``reason`` is ``timed_out`` or ``skipped``."""

    def __init__(self, reason: str, detail: str):
        super().__init__(detail)
        self.reason = reason


class ScorerLoadError(Exception):
    """Raised when a scorer fails or times out while loading. This fails the job."""


@dataclass(frozen=True)
class SupervisedScorer(Scorer):
    """Runs another scorer in a subprocess, one per Python worker, and enforces timeouts.

    Attributes:
        call_seconds: Timeout for each call. Pages in a call that exceeds it are rejected as
            ``timed_out``.
        ready_seconds: Timeout for loading the model.
        max_timeouts: Number of consecutive timeouts after which the subprocess is terminated,
            freeing its memory and GPU. The remaining pages of the task (or of the archive, when
            archives are scored in order) are rejected as ``skipped``. The model is reloaded for
            the next task or archive.
    """

    scorer: Scorer
    call_seconds: float = 300
    ready_seconds: float = 120
    max_timeouts: int = 2

    def __post_init__(self):
        if min(self.call_seconds, self.ready_seconds, self.max_timeouts) <= 0:
            raise ValueError(
                "A scorer's time limits and number of timeouts must be positive"
            )

    def load(self) -> "SupervisedModel":
        return SupervisedModel(self)

    def identity(self) -> str:
        return self.scorer.identity()


class SupervisedModel:
    """The model loaded by :class:`SupervisedScorer`. A crash fails one call and forces a reload."""

    def __init__(self, limits: SupervisedScorer):
        self._limits = limits
        self._scope, self._timeouts = None, 0
        self._start()

    def __call__(self, prompts: list[str], archive: Hashable = None) -> list[str]:
        """Return the model's answers to ``prompts``. Timeouts are counted per task and ``archive``."""
        task_context = TaskContext.get()
        self._enter((task_context and task_context.taskAttemptId(), archive))
        if self._timeouts == self._limits.max_timeouts:
            raise ScorerCallAbortedError(
                "skipped", f"Not sent after {self._timeouts} timeouts in a row"
            )
        if not self._process.is_alive():
            self._start()
        consecutive_timeouts, self._timeouts = self._timeouts, 0
        try:
            return self._process.call(prompts, self._limits.call_seconds)
        except TimeoutError as error:
            self._timeouts, self._has_hung = consecutive_timeouts + 1, True
            if self._timeouts == self._limits.max_timeouts:
                self._process.end()
            raise ScorerCallAbortedError("timed_out", str(error)) from None

    def _enter(self, scope: Hashable) -> None:
        if scope != self._scope:
            self._scope, self._timeouts = scope, 0
            if self._has_hung:
                self._process.end()

    def _start(self) -> None:
        self._process, self._has_hung = ModelProcess(), False
        try:
            self._process.call(
                cloudpickle.dumps(self._limits.scorer), self._limits.ready_seconds
            )
        except (ModelError, TimeoutError) as error:
            self._process.end()
            raise ScorerLoadError(
                f"{self._limits.scorer} is not ready: {error}"
            ) from None
