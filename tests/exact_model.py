"""Reference logistic regression, solved to convergence by Newton's method, to check Spark models."""

import hashlib
from collections import Counter

import numpy as np

from tunelens.ml.frame import FEATURES


def hash_values(keys):
    return np.array(
        [int(hashlib.md5(f"35262:{key}".encode()).hexdigest()[:8], 16) for key in keys]
    )


def is_train_key(keys):
    return hash_values(keys) / 2**32 < 0.7


def log_loss(labels, probabilities):
    labels = np.asarray(labels)
    clipped = np.clip(np.asarray(probabilities), 1e-6, 1 - 1e-6)
    return float(
        -np.mean(labels * np.log(clipped) + (1 - labels) * np.log(1 - clipped))
    )


def auc(labels, probabilities):
    labels = np.asarray(labels)
    probabilities = np.asarray(probabilities)
    positives = probabilities[labels == 1]
    negatives = np.sort(probabilities[labels == 0])
    u_statistic = (
        sum(
            np.searchsorted(negatives, positives, side).sum()
            for side in ("left", "right")
        )
        / 2
    )
    return float(u_statistic / (len(positives) * len(negatives)))


class ReferenceModel:
    """Logistic regression fitted on an Arrow table with a `label`; strings are one-hot encoded."""

    def __init__(self, train_table, features=FEATURES, penalty=0.01):
        self.positions = []
        for name in features:
            if train_table.schema.field(name).type != "string":
                self.positions.append((name, None))
                continue
            counts = Counter(train_table[name].drop_null().to_pylist())
            self.positions += [
                (name, v) for v in sorted(counts, key=lambda v: (-counts[v], v))
            ]

        vectors = self._vectors(train_table)
        labels = train_table["label"].to_numpy()
        means = vectors.mean(axis=0)
        stddevs = vectors.std(axis=0, ddof=1)
        scales = np.divide(
            1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 1e-12
        )
        design = np.column_stack([(vectors - means) * scales, np.ones(len(labels))])
        penalties = np.append(np.full(len(scales), max(penalty, 1e-9)), 0)
        solution = _minimise(design, labels, penalties)

        self.scaled_weights = solution[:-1]
        self.weights = self.scaled_weights * scales
        self.intercept = solution[-1] - self.weights @ means

    def probabilities(self, table):
        return _sigmoid(self._vectors(table) @ self.weights + self.intercept)

    def terms(self, table):
        """Return each feature's contribution to each row's log odds."""
        contributions = self._vectors(table) * self.weights
        feature_names = np.array([name for name, _ in self.positions])
        return {
            name: contributions[:, feature_names == name].sum(axis=1)
            for name in set(feature_names)
        }

    def quality(self, test_table):
        labels = test_table["label"].to_numpy()
        probabilities = self.probabilities(test_table)
        return log_loss(labels, probabilities), auc(labels, probabilities)

    def _vectors(self, table):
        feature_indices = {
            feature: index for index, feature in enumerate(self.positions)
        }
        vectors = np.zeros((table.num_rows, len(feature_indices)))
        for name in dict(self.positions):
            if (name, None) in feature_indices:
                vectors[:, feature_indices[name, None]] = table[name].to_numpy()
                continue
            for row_index, category in enumerate(table[name].to_pylist()):
                if (name, category) in feature_indices:
                    vectors[row_index, feature_indices[name, category]] = 1
        return vectors


def _sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


def _minimise(design, labels, penalties):
    def objective(weights):
        margins = design @ weights
        return (
            np.mean(np.logaddexp(0, margins) - labels * margins)
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        fitted = _sigmoid(design @ weights)
        gradient = design.T @ (fitted - labels) / len(labels) + penalties * weights
        hessian = (design.T * (fitted * (1 - fitted))) @ design / len(labels) + np.diag(
            penalties
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-13:
            return weights
        while objective(weights - step) > objective(weights):
            step /= 2
        weights = weights - step
    raise AssertionError("the exact model did not converge")
