"""Train a PII span classifier from labeling function votes using weak supervision, with no manual labels.

The label model follows Ratner et al., "Data Programming" (2016): given the true label, each labeling function that
votes is correct with its own probability. Spark counts all candidate spans by entity type and feature vector. Both
models are fitted on this aggregate, which has at most about 300,000 rows regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    explode_outer,
    lit,
    zip_with,
)

from tillhouse.llm.ordinal import sigmoid
from tillhouse.llm.pii.kinds import ENTITY_TYPES, match_entity_type
from tillhouse.llm.pii.labelers import (
    LABELING_FUNCTIONS,
    FEATURE_PATTERNS,
    candidates,
    build_span_features,
)

# Priors: the fraction of candidates that are PII, the accuracy of a labeling function, and the strength of the
# accuracy prior as a pseudo-count of votes.
_PII_PRIOR = 0.3
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20
_ACCURACY_RANGE = (0.55, 0.99)
_ITERATIONS = 100
_REGULARIZATION_STRENGTH = 5.0


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    return sigmoid(_log_odds(_PII_PRIOR) + votes @ _log_odds(accuracies))


def estimate_labeler_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeling function accuracies by expectation-maximisation, weighting rows of ``votes`` by ``counts``."""
    # Ignore rows with fewer than two votes: accuracy can only be inferred from agreement between labeling functions.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_ITERATIONS):
        p_pii = _posterior(votes, accuracies)
        expected_correct = (counts * p_pii) @ (votes > 0) + (counts * (1 - p_pii)) @ (
            votes < 0
        )
        estimate = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracies = np.clip(estimate, *_ACCURACY_RANGE)
    return accuracies


def _fit_classifier(
    samples: np.ndarray, counts: np.ndarray, accuracies: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to the label model's soft labels for one entity type. The last weight is the intercept.

    Each sample is augmented with copies that mask each vote in turn, and copies that mask all votes. This forces the
    classifier to learn from the pattern features, so it can detect spans on which every labeling function abstains.
    Regularization keeps it close to the label model when there is little data.
    """
    n_votes = len(accuracies)
    rows, masked_cols = np.nonzero(samples[:, :n_votes])
    augmented_rows = np.concatenate([np.arange(len(samples)), rows, rows])
    features = np.column_stack([samples[augmented_rows], np.ones(len(augmented_rows))])
    features[len(samples) + np.arange(len(rows)), masked_cols] = 0
    features[len(samples) + len(rows) :, :n_votes] = 0
    targets = _posterior(samples[augmented_rows, :n_votes], accuracies)
    sample_weights = np.concatenate([counts, np.tile(counts[rows] / n_votes, 2)])
    prior = np.concatenate(
        [
            _log_odds(accuracies),
            np.zeros(len(FEATURE_PATTERNS)),
            [_log_odds(_PII_PRIOR)],
        ]
    )
    # The second derivative of the logistic loss is at most 1/4, so Newton steps using this bound cannot overshoot.
    inv_hessian = np.linalg.inv(
        features.T * sample_weights @ features / 4
        + _REGULARIZATION_STRENGTH * np.eye(len(prior))
    )
    weights = prior.copy()
    for _ in range(_ITERATIONS):
        errors = sample_weights * (sigmoid(features @ weights) - targets)
        weights -= inv_hessian @ (
            errors @ features + _REGULARIZATION_STRENGTH * (weights - prior)
        )
    return weights


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeling function accuracies and, per entity type, the feature weights followed by an intercept."""

    reliabilities: dict[str, float]
    weights: dict[str, list[float]]

    def log_odds(self, span: Column) -> Column:
        """Return the log-odds that a candidate span is PII. Positive values mean more likely than not."""
        weights = match_entity_type(
            span["kind"], lambda entity_type: lit(self.weights[entity_type.name])
        )
        terms = zip_with(
            weights,
            array_append(build_span_features(span), 1),
            lambda weight, value: weight * value,
        )
        return aggregate(terms, lit(0.0), lambda total, term: total + term)


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train on the votes for all candidate spans in the ``text`` column. Fall back to the priors if there are none."""
    spans = docs.select(explode_outer(candidates("text")).alias("span")).filter(
        "span IS NOT NULL"
    )
    rows = sorted(
        spans.groupBy(
            col("span.kind"), build_span_features(col("span")).alias("evidence")
        )
        .count()
        .collect()
    )
    types = np.array([row["kind"] for row in rows], str)
    samples = np.array([row["evidence"] for row in rows], float).reshape(
        -1, len(LABELING_FUNCTIONS) + len(FEATURE_PATTERNS)
    )
    counts = np.array([row["count"] for row in rows], float)
    accuracies = estimate_labeler_accuracies(
        samples[:, : len(LABELING_FUNCTIONS)], counts
    )
    weights = {
        entity.name: _fit_classifier(
            samples[types == entity.name], counts[types == entity.name], accuracies
        ).tolist()
        for entity in ENTITY_TYPES
    }
    return SpanClassifier(dict(zip(LABELING_FUNCTIONS, accuracies.tolist())), weights)
