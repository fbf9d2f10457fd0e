"""Fit a bag-of-words classifier to labelled texts with MLlib's logistic regression."""

import logging
import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.functions.prompts import FALLBACK_LABEL, LABELS
from newsmill.tasks import apply_arrow_udf
from newsmill.word_model import HashedWordClassifier, hash_words
from newsmill.workspace import checkpoint

log = logging.getLogger(__name__)

NUM_HASH_FEATURES = 1 << 18

_REGULARIZATION = 0.005
_MAX_ITERATIONS = 20


def fit_word_model(
    examples: DataFrame, balanced: bool = False, num_features: int = NUM_HASH_FEATURES
) -> HashedWordClassifier:
    """Train on the full text of all ``text, label`` rows, collecting only the model weights.

    Args:
        examples: The training rows. They are scanned several times, so pass a materialized table.
        balanced: Use balanced class weights, which favour recall on rare labels over accuracy.
        num_features: The number of buckets that words are hashed into.
    """
    examples = examples.filter(F.col("label").isin(*LABELS))
    counts = dict(examples.groupBy("label").count().collect())
    labels = sorted(counts)
    if len(labels) < 2:
        return _build_constant_model(counts)

    class_weights = [
        sum(counts.values()) / counts[label] if balanced else 1.0 for label in labels
    ]
    label_index = F.array_position(F.lit(labels), F.col("label")).cast("int") - 1
    buckets = apply_arrow_udf(
        "text", lambda texts: hash_words(texts, num_features), pa.list_(pa.int64())
    )
    training = examples.select(
        label_index.alias("label"),
        F.get(F.lit(class_weights), label_index).alias("weight"),
        F.array_distinct(buckets).cast("array<string>").alias("slots"),
    )
    training = checkpoint(training)
    vectorizer = _build_vectorizer(training, num_features)
    if not (vocabulary := list(map(int, vectorizer.vocabulary))):
        return _build_constant_model(counts)
    model = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=_REGULARIZATION,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(vectorizer.transform(training))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "Training was stopped after %d steps, before it converged", _MAX_ITERATIONS
        )
    coefficients = model.coefficientMatrix.toArray().T.tolist()
    return HashedWordClassifier(
        labels,
        model.interceptVector.toArray().tolist(),
        num_features,
        vocabulary,
        coefficients,
    )


def _build_vectorizer(pages: DataFrame, num_features: int) -> CountVectorizerModel:
    """Fit a vectorizer on the observed hash buckets, sorted for a deterministic vocabulary."""
    distinct_buckets = (
        pages.select(F.explode("slots").alias("slot")).distinct().repartition(1)
    )
    sorted_buckets = distinct_buckets.sortWithinPartitions("slot").select(
        F.array("slot").alias("slots")
    )
    return CountVectorizer(
        inputCol="slots", outputCol="features", vocabSize=num_features
    ).fit(sorted_buckets)


def _build_constant_model(counts: dict[str, int]) -> HashedWordClassifier:
    """Build a model that always predicts the most frequent label, or the fallback if none."""
    labels = sorted(LABELS, key=lambda label: label != FALLBACK_LABEL)
    return HashedWordClassifier(
        labels, [math.log1p(counts.get(label, 0)) for label in labels], 1, [], []
    )
