"""Text quality classifier trained with positive-unlabelled (PU) learning.

Trusted texts are the positive examples. The unlabelled corpus is a mixture of positives (good
texts), with proportion ``prior``, and negatives. The loss on the negatives can therefore be
estimated without negative labels, as the corpus loss minus ``prior`` times the trusted loss.
Training minimises the non-negative PU risk (Kiryo et al., 2017), which prevents the model from
driving that estimate below zero::

    prior * E_trusted[loss(good)] + max(0, E_corpus[loss(bad)] - prior * E_trusted[loss(bad)])

The class prior comes from best-bin estimation (Garg et al., 2021). The model is linear with a
logistic loss, so the risk is convex and a few Newton steps minimise it. Each step is one pass over
the features of all rows, and executors return only fixed-size aggregates. The features describe a
text's writing style and how familiar its words and trigrams are from the trusted texts.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.functions.columns import as_column
from newsmill.llm.text_features import FEATURE_NAMES, text_features
from newsmill.llm.wording import NgramModel
from newsmill.partitioning import repartition_if_small
from newsmill.session import get_core_count
from newsmill.workspace import save_intermediate, ship_package

log = logging.getLogger(__name__)

RIDGE_PENALTY = 0.02
# Ridge shrinkage targets, in standardised units. All other weights shrink towards 0. The model
# cannot learn that gibberish is bad from a corpus without any, so that is encoded as a prior.
PRIOR_WEIGHTS = {"unseen_trigrams": -0.75}

_NUM_COEFFICIENTS = len(FEATURE_NAMES) + 1
# Floor on the standard deviation, so that standardisation does not amplify near-constant features.
_MIN_FEATURE_STD = 0.05
# Strongly regularise the ranker used to estimate the prior, as it is evaluated on its training rows.
_RANKING_RIDGE = 1.0
_RANKING_BINS = np.linspace(0, 4, 513)
_PRIOR_CONFIDENCE = 0.9
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Logistic model with one weight per ``FEATURE_NAMES`` entry, a bias and the class prior."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURE_NAMES)
    bias: float = 0.0
    prior: float = 0.5

    def score(self, features: Column | str) -> Column:
        """Return the probability that a text with these features is good quality."""
        terms = (
            as_column(features)[i] * weight for i, weight in enumerate(self.weights)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.bias))))


def extract_features(documents: DataFrame, ngram_model: NgramModel) -> DataFrame:
    """Return ``doc_id`` and ``features`` per row, materialised so that texts are read only once.

    Null texts are treated as empty and scored normally. Long texts are not truncated. Duplicate
    rows are preserved, other columns are ignored, and an empty input gives an empty result.
    """
    texts = repartition_if_small(documents.select("doc_id", "text"))
    features = texts.select(
        "doc_id", text_features("text", ngram_model).alias("features")
    )
    return save_intermediate(features, "features")


def fit_quality_model(
    trusted: DataFrame, corpus: DataFrame, ridge: float = RIDGE_PENALTY
) -> QualityModel:
    """Fit a model on the ``features`` of trusted (positive) texts and an unlabelled corpus.

    The corpus should be the data the model will score, good texts included, and may contain the
    trusted texts. Duplicate rows count once per occurrence. If either input is empty, the default
    model is returned, which scores every text 0.5.

    Args:
        ridge: L2 regularisation strength, with each feature scaled by its standard deviation
            among the trusted texts.
    """
    ship_package(corpus.sparkSession)
    # Materialise the trusted rows, since every pass reads them and they often come from a join.
    trusted = save_intermediate(trusted.select("features"), "trusted")
    examples = trusted.withColumn("trusted", F.lit(True)).unionByName(
        corpus.select("features", F.lit(False).alias("trusted"))
    )
    moments = _sum_by_class(examples, lambda x: x.T @ x).reshape(
        2, _NUM_COEFFICIENTS, _NUM_COEFFICIENTS
    )
    counts = moments[:, -1, -1].copy()
    if not counts.all():
        return QualityModel()
    moments /= counts[:, None, None]
    variances = np.diag(moments[1]) - moments[1, -1] ** 2
    stds = np.maximum(variances[:-1], _MIN_FEATURE_STD**2) ** 0.5
    penalty_scales = np.diag([*stds**2, 0])
    prior = _estimate_prior(examples, moments, _RANKING_RIDGE * penalty_scales)
    prior_weights = [PRIOR_WEIGHTS.get(name, 0) for name in FEATURE_NAMES] / stds
    ridge_target = np.append(
        prior_weights, np.log(prior / (1 - prior)) - prior_weights @ moments[1, -1, :-1]
    )
    *weights, bias = _minimise_risk(
        examples, counts, prior, ridge * penalty_scales, ridge_target
    ).tolist()
    return QualityModel(tuple(weights), bias, prior)


def _estimate_prior(
    examples: DataFrame, moments: np.ndarray, penalty: np.ndarray
) -> float:
    """Estimate the fraction of good texts in the corpus with best-bin estimation.

    Texts are ranked by a least-squares fit of the trusted-to-corpus density ratio. Above some
    threshold the corpus contains only good texts, so the fraction of the corpus above it is
    ``prior`` times the fraction of trusted texts above it. The threshold is chosen to minimise
    the upper confidence bound on the ratio of those fractions.
    """
    ranking_weights = np.linalg.solve(moments[0] + penalty, moments[1, -1])

    def compute_histogram(x: np.ndarray) -> np.ndarray:
        return np.histogram(
            (x @ ranking_weights).clip(*_RANKING_BINS[[0, -1]]), _RANKING_BINS
        )[0]

    tail_counts = np.cumsum(_sum_by_class(examples, compute_histogram)[:, ::-1], axis=1)
    totals = tail_counts[:, -1:]
    corpus_tail, trusted_tail = (tail_counts / totals)[:, tail_counts[1] > 0]
    margin = np.sqrt(np.log(4 / (1 - _PRIOR_CONFIDENCE)) / (2 * totals)).sum()
    best_bin = np.argmin((corpus_tail + margin) / trusted_tail)
    return float(np.clip(corpus_tail[best_bin] / trusted_tail[best_bin], 0.001, 0.999))


def _minimise_risk(
    examples: DataFrame,
    counts: np.ndarray,
    prior: float,
    penalty: np.ndarray,
    ridge_target: np.ndarray,
) -> np.ndarray:
    """Minimise the risk with Newton's method, halving the step while it would increase the risk."""
    weights = ridge_target
    step = np.zeros(_NUM_COEFFICIENTS)
    best_risk = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = weights + step
        mean_losses = (
            _sum_by_class(examples, partial(_compute_losses, weights=candidate))
            / counts[:, None]
        )
        (_, corpus_neg), (trusted_pos, trusted_neg) = mean_losses.reshape(2, 2, -1)
        ridge_gradient = penalty @ (candidate - ridge_target)
        ridge_loss = _pack_loss(
            (candidate - ridge_target) @ ridge_gradient / 2, ridge_gradient, penalty
        )
        pos_risk = prior * trusted_pos + ridge_loss
        neg_risk = corpus_neg - prior * trusted_neg
        risk = pos_risk[0] + max(0.0, neg_risk[0])
        if risk > best_risk:
            step /= 2
            continue
        weights, best_risk = candidate, risk
        step, predicted_risk = _newton_step(pos_risk, neg_risk)
        if best_risk - predicted_risk < _TOLERANCE:
            return weights
    log.warning(
        "The risk has not converged after %d steps, and stands at %g",
        _MAX_ITERATIONS,
        best_risk,
    )
    return weights


def _newton_step(
    pos_risk: np.ndarray, neg_risk: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the step that minimises the risk's quadratic approximation, and the predicted risk.

    ``max(0, r)`` is the maximum of ``t * r`` over ``t`` in [0, 1]. For a fixed multiplier ``t``
    this is an ordinary Newton step, and bisection finds the ``t`` that maximises the minimum risk.
    """
    neg_value, neg_gradient, neg_hessian = _unpack_loss(neg_risk)
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        multiplier = (low + high) / 2
        value, gradient, hessian = _unpack_loss(pos_risk + multiplier * neg_risk)
        step = -np.linalg.lstsq(hessian, gradient)[0]
        if neg_value + neg_gradient @ step + step @ neg_hessian @ step / 2 > 0:
            low = multiplier
        else:
            high = multiplier
    return step, value + gradient @ step / 2


def _compute_losses(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the packed total losses with all rows labelled positive, then all labelled negative."""
    logits = x @ weights
    pos_loss = np.logaddexp(0, -logits)
    neg_loss = np.logaddexp(0, logits)
    pos_prob = np.exp(-pos_loss)
    neg_prob = np.exp(-neg_loss)
    hessian = (x.T * (pos_prob * neg_prob)) @ x
    losses = [
        _pack_loss(pos_loss.sum(), -neg_prob @ x, hessian),
        _pack_loss(neg_loss.sum(), pos_prob @ x, hessian),
    ]
    return np.concatenate(losses)


def _pack_loss(value: float, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Flatten a loss, its gradient and its Hessian into one vector that can be added and scaled."""
    return np.concatenate([[value], gradient, hessian.ravel()])


def _unpack_loss(loss: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    return (
        loss[0],
        loss[1 : _NUM_COEFFICIENTS + 1],
        loss[_NUM_COEFFICIENTS + 1 :].reshape(_NUM_COEFFICIENTS, _NUM_COEFFICIENTS),
    )


def _sum_by_class(
    examples: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum a statistic of the features plus an intercept column, for corpus and then trusted rows."""
    size = statistic(np.zeros((0, _NUM_COEFFICIENTS))).size

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size))
        for batch in batches:
            x = np.ones((len(batch), _NUM_COEFFICIENTS))
            x[:, :-1] = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(-1, _NUM_COEFFICIENTS - 1)
            )
            is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            sums += [
                statistic(x[~is_trusted]).ravel(),
                statistic(x[is_trusted]).ravel(),
            ]
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    coalesced = examples.coalesce(get_core_count(examples.sparkSession))
    partial_sums = coalesced.mapInArrow(sum_partition, "cell bigint, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(2 * size)
    result[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return result.reshape(2, size)
