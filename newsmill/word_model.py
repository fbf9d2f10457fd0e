"""A lightweight bag-of-words page classifier over the model text, and its scorer."""

import hashlib
import json
import string
import zlib
from dataclasses import asdict, dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from newsmill import storage
from newsmill.scorers import Model, Scorer, extract_prompt_text
from newsmill.tasks import apply_arrow_udf

# Punctuation stripped from both ends of each word.
_PUNCTUATION = string.punctuation + "«»‘’“”…—·"

_PREDICTION_TYPE = pa.struct({"predicted": pa.string(), "confidence": pa.float64()})


@dataclass(frozen=True)
class HashedWordClassifier:
    """A trained linear classifier over hashed word features.

    Each label has an intercept and one weight per hash bucket seen in training (``slots``). Words
    are hashed into ``width`` buckets, which bounds the model size without discarding any words.
    """

    labels: list[str]
    intercepts: list[float]
    width: int
    slots: list[int]
    weights: list[list[float]]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely label (``predicted``) and its probability (``confidence``)."""
        hashed_words = hash_words(texts, self.width)
        features = pa.table(
            {
                "page": pc.list_parent_indices(hashed_words),
                "word": pc.index_in(hashed_words.flatten(), self._known_slots),
            }
        )
        distinct_features = (
            features.drop_null()
            .group_by(["page", "word"], use_threads=False)
            .aggregate([])
        )
        scores = np.tile(self.intercepts, (len(texts), 1))
        np.add.at(
            scores,
            distinct_features["page"].to_numpy(),
            self._matrix[distinct_features["word"].to_numpy()],
        )
        confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        predicted = pa.array(self.labels).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted, confidence.round(6)], type=_PREDICTION_TYPE
        )

    def prediction(self, text: Column | str) -> Column:
        """Apply :meth:`predict` to a text column and return a struct column."""
        return apply_arrow_udf(
            text, lambda texts: self.predict(texts), _PREDICTION_TYPE
        )

    def save(self, dir_uri: str) -> "TrainedScorer":
        """Save the model to the directory at ``dir_uri`` and return a scorer that uses it."""
        model_uri = f"{dir_uri}/model.json"
        content = json.dumps(asdict(self)).encode()
        if storage.arrow_can_open(dir_uri):
            storage.write_atomic(model_uri, content)
            return TrainedScorer(dir_uri)
        storage.write_atomic_via_spark(SparkSession.active(), model_uri, content)
        return TrainedScorer(dir_uri, content)

    @cached_property
    def _known_slots(self) -> pa.Array:
        return pa.array(self.slots, pa.int64())

    @cached_property
    def _matrix(self) -> np.ndarray:
        return np.reshape(self.weights, (len(self.slots), len(self.labels)))


@dataclass(frozen=True, eq=False)
class TrainedScorer(Scorer):
    """Scores prompts with the :class:`HashedWordClassifier` saved in ``folder``.

    ``folder`` is a URI that executors can read. If Arrow cannot open it, the serialized model is
    embedded in the scorer as ``content``. Instances compare by identity, so a worker never reuses
    a stale cached model after retraining.
    """

    folder: str
    content: bytes | None = field(default=None, repr=False)

    def load(self) -> Model:
        model = HashedWordClassifier(**json.loads(self._saved()))

        def predict_labels(prompts: list[str]) -> list[str]:
            texts = pa.array([extract_prompt_text(prompt) for prompt in prompts])
            return model.predict(texts).field("predicted").to_pylist()

        return predict_labels

    def identity(self) -> str:
        return f"word model {hashlib.sha256(self._saved()).hexdigest()}"

    def _saved(self) -> bytes:
        if self.content is not None:
            return self.content
        with storage.open_file(f"{self.folder}/model.json") as file:
            return file.read()


def hash_words(texts: pa.Array, num_buckets: int) -> pa.Array:
    """Map each text's lowercased words to hash buckets, identically for training and scoring."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = (
        pc.utf8_trim(tokens.values, _PUNCTUATION).cast(pa.binary()).dictionary_encode()
    )
    buckets = pa.array(
        [zlib.crc32(word) % num_buckets for word in words.dictionary.tolist()],
        pa.int64(),
    )
    return pa.ListArray.from_arrays(tokens.offsets, buckets.take(words.indices))
