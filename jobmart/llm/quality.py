"""Document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positive examples; no negative labels are needed. Training minimises the
non-negative risk of Kiryo et al. (2017) under the sigmoid loss. With ``p`` and ``u`` the mean
scores of trusted and of all documents, and ``prior`` the fraction of positives, the risk is::

    prior * (1 - p) + max(0, u - prior * p)

Each pass scans the features of all documents, without sampling, and returns fixed-size aggregates
for several step sizes at once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    stddev_pop,
    when,
)

from jobmart.llm.corpus import stored
from jobmart.llm.text_features import FEATURES, text_features
from jobmart.operators.joins import lookup_join

TRAINING_PASSES = 6
STEP_SIZES = tuple(2.0**power for power in range(-4, 4))
# Base L2 regularisation strength; the trainer increases it for small trusted sets.
L2_PENALTY = 1e-4
# At this prior, minimising the unclipped risk simply separates trusted from unlabelled text.
NEUTRAL_PRIOR = 0.5


class QualityModel(NamedTuple):
    """A logistic model over the text features, with the class prior used to fit it."""

    weights: tuple[float, ...]
    intercept: float
    prior: float

    def score(self, features: Column) -> Column:
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        is_blank = array_max(features) == 0
        return when(is_blank, 0.0).otherwise(
            1 / (1 + exp(-sum(terms) - self.intercept))
        )


class _ScoreStats(NamedTuple):
    """Mean score, fraction of scores above 0.5, and score derivatives for a set of documents."""

    score: float
    accepted: float
    gradient: np.ndarray
    curvature: np.ndarray


class _TrainingState(NamedTuple):
    weights: np.ndarray
    unlabelled: _ScoreStats
    trusted: _ScoreStats


def non_negative_risk(
    trusted_mean: float, unlabelled_mean: float, prior: float, floor: float = 0.0
) -> float:
    """Return the positive-class risk plus the negative-class risk clipped below at ``floor``."""
    return prior * (1 - trusted_mean) + max(
        floor, unlabelled_mean - prior * trusted_mean
    )


class _Trainer:
    """Fits weights over standardised features, with the intercept at index 0."""

    def __init__(self, feature_table: DataFrame):
        self._rows = feature_table.filter(array_max("features") > 0).select(
            "features", "trusted"
        )
        feature_cols = [col("features")[i] for i in range(len(FEATURES))]
        self.documents, self.trusted, means, stddevs = self._rows.agg(
            count("*"),
            count_if("trusted"),
            array(*map(avg, feature_cols)),
            array(*map(stddev_pop, feature_cols)),
        ).first()
        self._centre = np.array(means, float)
        self._spread = np.array(stddevs, float) + 0.01
        self._ridge = L2_PENALTY + 0.1 / max(self.trusted, 1)

    def evaluate(self, candidates: np.ndarray) -> list[_TrainingState]:
        """Evaluate several candidate weight vectors in a single pass over all documents."""
        means, scales, (num_candidates, num_weights) = (
            self._centre,
            self._spread,
            candidates.shape,
        )

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((num_candidates, 2, 2 + num_weights * num_weights))
            for batch in batches:
                features = (
                    batch["features"].flatten().to_numpy().reshape(-1, num_weights - 1)
                )
                x_all = np.column_stack(
                    [np.ones(len(features)), (features - means) / scales]
                )
                x_trusted = x_all[batch["trusted"].to_numpy(zero_copy_only=False)]
                for candidate, weights in enumerate(candidates):
                    for subset, x in enumerate((x_all, x_trusted)):
                        scores = (1 + np.tanh(x @ weights / 2)) / 2
                        sums[candidate, subset, :2] += scores.sum(), np.sum(
                            scores > 0.5
                        )
                        sums[candidate, subset, 2:] += (
                            (x.T * (scores * (1 - scores))) @ x
                        ).ravel()
            yield pa.record_batch({"slot": np.arange(sums.size), "value": sums.ravel()})

        partial_sums = self._rows.mapInArrow(
            compute_partial_sums, "slot long, value double"
        )
        totals = sorted(partial_sums.groupBy("slot").sum("value").collect())
        sums = np.array([value for _, value in totals]).reshape(num_candidates, 2, -1)

        def unpack_stats(values: np.ndarray) -> _ScoreStats:
            curvature = values[2:].reshape(num_weights, num_weights)
            # The first feature is the constant 1, which makes the first row the gradient.
            return _ScoreStats(values[0], values[1], curvature[0], curvature)

        return [
            _TrainingState(
                weights,
                unpack_stats(unlabelled_sums / self.documents),
                unpack_stats(trusted_sums / self.trusted),
            )
            for weights, (unlabelled_sums, trusted_sums) in zip(candidates, sums)
        ]

    def _step(
        self, state: _TrainingState, prior: float, floor: float, step_size: float
    ) -> np.ndarray:
        """Return the weights that minimise the linearised risk plus a quadratic proximal term."""
        weights, unlabelled, trusted = state
        curvature = (
            unlabelled.curvature
            + prior * trusted.curvature
            + self._ridge * np.eye(len(weights))
        )
        preconditioner = step_size * np.linalg.inv(curvature)
        positive_grad = self._ridge * weights - prior * trusted.gradient
        negative_grad = unlabelled.gradient - prior * trusted.gradient
        negative_risk = (
            unlabelled.score
            - prior * trusted.score
            - negative_grad @ preconditioner @ positive_grad
        )
        # Reduce the negative-class risk only as far as the floor.
        multiplier = np.clip(
            (negative_risk - floor)
            / (negative_grad @ preconditioner @ negative_grad + 1e-12),
            0,
            1,
        )
        return weights - preconditioner @ (positive_grad + multiplier * negative_grad)

    def descend(
        self, state: _TrainingState, prior: float, floor: float = 0.0
    ) -> _TrainingState:
        def objective(candidate: _TrainingState) -> float:
            risk = non_negative_risk(
                candidate.trusted.score, candidate.unlabelled.score, prior, floor
            )
            return risk + self._ridge * (candidate.weights @ candidate.weights) / 2

        for _ in range(TRAINING_PASSES):
            candidates = np.array(
                [self._step(state, prior, floor, step_size) for step_size in STEP_SIZES]
            )
            best = min(self.evaluate(candidates), key=objective)
            if objective(best) > objective(state) - 1e-6:
                break
            state = best
        return state

    def estimate_prior(self, state: _TrainingState) -> float:
        """Estimate the class prior, assuming positives are accepted as often as trusted documents.

        Subtract two standard errors, since an overestimate leaves false positives unpenalised.
        """
        if not state.trusted.accepted:
            return NEUTRAL_PRIOR
        estimate = min(state.unlabelled.accepted / state.trusted.accepted, 1.0)
        std_error = np.sqrt(
            (estimate * (1 - estimate) + 1 / self.trusted) / self.trusted
        )
        return float(max(estimate - 2 * std_error, estimate / 2))

    def model(self, state: _TrainingState, prior: float) -> QualityModel:
        weights = state.weights[1:] / self._spread
        intercept = state.weights[0] - weights @ self._centre
        return QualityModel(tuple(weights.tolist()), float(intercept), prior)


def build_feature_table(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Materialise a ``doc_id, features, trusted`` table, given the trusted document ids."""
    trusted_ids = (
        trusted.select("doc_id").dropna().distinct().withColumn("trusted", lit(True))
    )
    doc_features = docs.select("doc_id", text_features("text").alias("features"))
    return stored(
        lookup_join(doc_features, trusted_ids, ["doc_id"], "left").fillna(
            {"trusted": False}
        )
    )


def train_quality(feature_table: DataFrame, prior: float | None = None) -> QualityModel:
    """Fit a model to the output of :func:`build_feature_table`, estimating the prior if omitted.

    If there are no trusted documents, return a constant model that scores non-blank texts 0.5.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    trainer = _Trainer(feature_table)
    if not trainer.trusted:
        return QualityModel((0.0,) * len(FEATURES), 0.0, prior or NEUTRAL_PRIOR)
    (state,) = trainer.evaluate(np.zeros((1, len(FEATURES) + 1)))
    if prior is None:
        state = trainer.descend(state, NEUTRAL_PRIOR, floor=-np.inf)
        prior = trainer.estimate_prior(state)
    return trainer.model(trainer.descend(state, prior), prior)


def score_quality(
    docs: DataFrame, trusted: DataFrame, prior: float | None = None
) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` from 0 to 1 (higher is better) per input row.

    ``trusted`` lists the positive examples by ``doc_id``; its null, duplicate and unknown ids are
    ignored. Features come only from the text, which is read once and not truncated. Null or blank
    texts score 0 and are excluded from training. Null ids and duplicate rows in ``docs`` are
    preserved. Empty input returns an empty result, and other columns are ignored.
    """
    feature_table = build_feature_table(docs, trusted)
    model = train_quality(feature_table, prior)
    return feature_table.select("doc_id", model.score(col("features")).alias("score"))
