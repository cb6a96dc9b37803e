"""Estimate labeler accuracies from the votes alone, then train the span classifier.

Spark counts each distinct combination of evidence across the corpus. These counts are sufficient
statistics for both models, and there are at most 9 * 3**5 * 5 * 5 of them at any corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, explode, lit

from wearmart.llm.pii.kinds import KINDS
from wearmart.llm.pii.labelers import LABELERS, SHAPE_CLASSES, find_candidate_spans

# Prior on labeler accuracy, as pseudo-counts: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_EM_STEPS = 200
_NEWTON_STEPS = 25
_L2_PENALTY = 10.0

# Cardinality of each categorical feature used alongside the votes.
_FEATURE_CARDINALITIES = {
    "kind": len(KINDS),
    "length": SHAPE_CLASSES,
    "digits": SHAPE_CLASSES,
}


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and the weights of the logistic regression span classifier."""

    reliabilities: dict[str, float]
    vote_weights: list[float]
    class_weights: dict[str, list[float]]

    def probability(self, evidence: Column) -> Column:
        """Return the probability that a candidate with this evidence is PII."""
        terms = [
            evidence.votes[i] * weight for i, weight in enumerate(self.vote_weights)
        ]
        terms += [
            lit(weights)[evidence[name]] for name, weights in self.class_weights.items()
        ]
        return 1 / (1 + exp(-sum(terms)))


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit the model on all candidate spans. If there are none, labelers are weighted equally."""
    spans_df = docs.select(explode(find_candidate_spans("text")).alias("span"))
    count_rows = sorted(
        spans_df.select("span.evidence.*")
        .groupBy("votes", *_FEATURE_CARDINALITIES)
        .count()
        .collect()
    )
    votes = np.array([row.votes for row in count_rows], float).reshape(
        -1, len(LABELERS)
    )
    counts = np.array([row["count"] for row in count_rows], float)
    accuracies, soft_labels = estimate_labeler_accuracies(votes, counts)

    one_hot = [
        np.eye(size)[[row[name] for row in count_rows]]
        for name, size in _FEATURE_CARDINALITIES.items()
    ]
    prior_weights = np.append(
        _log_odds(accuracies), np.zeros(sum(_FEATURE_CARDINALITIES.values()))
    )
    weights = _fit_logistic(
        np.hstack([votes, *one_hot]), soft_labels, counts, prior_weights
    )
    vote_weights, *one_hot_weights = np.split(
        weights, np.cumsum([len(LABELERS), *_FEATURE_CARDINALITIES.values()])[:-1]
    )
    return SpanModel(
        dict(zip(LABELERS, accuracies.tolist(), strict=True)),
        vote_weights.tolist(),
        {
            name: coefs.tolist()
            for name, coefs in zip(_FEATURE_CARDINALITIES, one_hot_weights, strict=True)
        },
    )


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's probability of being PII.

    Uses expectation-maximisation, assuming independent labeler errors (Dawid and Skene, 1979)
    and a uniform class prior.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_EM_STEPS):
        pii_probs = _sigmoid(votes @ _log_odds(accuracies))
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        accuracies = (expected_correct + _PRIOR_RIGHT) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        # Clamp at chance level: a labeler may get zero weight, but its vote is never inverted.
        accuracies = np.maximum(accuracies, 0.5)
    return accuracies, _sigmoid(votes @ _log_odds(accuracies))


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit by Newton's method, regularising towards ``prior_weights``, the fallback for unseen evidence."""
    weights = prior_weights
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _L2_PENALTY * (
            weights - prior_weights
        )
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        weights = weights - np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(prior_weights)), gradient
        )
    return weights


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
