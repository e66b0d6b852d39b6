"""Logistic regression on sparse features, for classifiers fitted to a bounded labelled sample."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Sparse(NamedTuple):
    """Rows of a matrix by their entries: ``values[k]`` stands in row ``rows[k]``, column ``columns[k]``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, self.n_rows)

    def transposed_times(self, by_row: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, by_row[self.rows] * self.values, n_columns)

    def taken(self, rows: np.ndarray) -> Sparse:
        """The matrix of these rows, given in ascending order; without a copy if they are all."""
        if len(rows) == self.n_rows:
            return self
        place = np.full(self.n_rows, -1)
        place[rows] = np.arange(len(rows))
        kept = place[self.rows] >= 0
        return Sparse(place[self.rows[kept]], self.columns[kept], self.values[kept], len(rows))

    def stacked(self, below: Sparse) -> Sparse:
        """This matrix with the rows of another one below it."""
        rows = np.append(self.rows, below.rows + self.n_rows)
        return Sparse(rows, np.append(self.columns, below.columns), np.append(self.values, below.values), self.n_rows + below.n_rows)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_logistic(
    x: Sparse,
    labels: np.ndarray,
    n_columns: int,
    ridge: float = 1e-6,
    swaps: Sparse | None = None,
    swap_weight: float = 0.0,
    steps: int = 400,
    rate: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the mean log loss plus ``ridge`` times the squared weights.

    ``swaps`` holds differences between rows and their counterfactual versions;
    the mean square of their scores is penalised with ``swap_weight``. Without
    rows all weights are 0. Steps follow Adam on the full gradient.
    """
    weights = np.zeros(n_columns + 1)
    if not x.n_rows:
        return weights[:-1], 0.0
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = (sigmoid(x.times(weights) + weights[-1]) - labels) / x.n_rows
        slope = np.append(x.transposed_times(error, n_columns) + 2 * ridge * weights[:-1], error.sum())
        if swaps is not None and swaps.n_rows:
            change = swaps.times(weights)
            slope[:-1] += swaps.transposed_times(2 * swap_weight * change / swaps.n_rows, n_columns)
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])
