"""Sparse logistic regression with a penalty on score differences within pairs of examples."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# L2 regularisation strength, relative to the loss of a single example.
_SHRINKAGE = 0.01
_SWEEPS = 12
_STEPS_PER_SWEEP = 200
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_lists(cls, index_lists: pa.ChunkedArray, width: int) -> SparseMatrix:
        """Build a multi-hot matrix from one list of column indices per row."""
        rows = pc.list_parent_indices(index_lists).to_numpy()
        columns = pc.list_flatten(index_lists).to_numpy().astype(np.int64)
        return cls(
            rows, columns, np.ones(len(rows), np.int8), (len(index_lists), width)
        )

    def minus(self, other: SparseMatrix) -> SparseMatrix:
        return SparseMatrix(
            np.r_[self.rows, other.rows],
            np.r_[self.columns, other.columns],
            np.r_[self.values, -other.values],
            self.shape,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def only(self, column_mask: np.ndarray) -> SparseMatrix:
        """Return a copy with the columns outside ``column_mask`` set to zero."""
        mask = column_mask[self.columns]
        return SparseMatrix(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )

    def magnitudes(self) -> SparseMatrix:
        return SparseMatrix(self.rows, self.columns, np.abs(self.values), self.shape)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_paired_logistic(
    examples: SparseMatrix,
    labels: np.ndarray,
    differences: SparseMatrix,
    pair_weights: np.ndarray,
    l1_penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise log loss plus squared pairwise logit differences.

    Each row of ``differences`` is one member of a pair minus the other. Weights are non-negative,
    and ``l1_penalties`` holds one penalty per weight. Most weights stay zero, so each sweep updates
    only the active set: weights that are positive or have a negative gradient.
    """
    loss = _PairedLogisticLoss(
        examples, labels, differences, pair_weights, l1_penalties
    )
    params = np.r_[
        np.zeros(len(l1_penalties)),
        np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)),
    ]
    for _ in range(_SWEEPS):
        is_active = ((params > 0) | (loss.gradient(params) < 0))[:-1]
        active_loss = replace(
            loss,
            examples=examples.only(is_active),
            differences=differences.only(is_active),
        )
        prev_params = params
        params = active_loss.descend(params)
        if np.abs(params - prev_params).max() < _TOLERANCE:
            break
    return params[:-1], float(params[-1])


@dataclass(frozen=True)
class _PairedLogisticLoss:
    """Regularised loss over a parameter vector that holds the weights followed by the bias."""

    examples: SparseMatrix
    labels: np.ndarray
    differences: SparseMatrix
    pair_weights: np.ndarray
    sparsity: np.ndarray

    def gradient(self, params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        errors = sigmoid(self.examples.times(weights) + bias) - self.labels
        weight_grad = self.examples.transposed_times(errors) + self._pull(
            self.differences, weights
        )
        return np.r_[weight_grad + self.sparsity, errors.sum()] + _SHRINKAGE * params

    def descend(self, params: np.ndarray) -> np.ndarray:
        """Run accelerated projected gradient descent, scaled by a diagonal curvature bound."""
        ones = np.ones(len(self.sparsity))
        row_bounds = (self.examples.times(ones) + 1) / 4
        pair_curvature = self._pull(self.differences.magnitudes(), ones)
        curvature = np.r_[
            self.examples.transposed_times(row_bounds) + pair_curvature,
            row_bounds.sum(),
        ]
        lower_bounds = np.r_[0 * ones, -np.inf]
        lookahead = params
        for step in range(_STEPS_PER_SWEEP):
            updated = np.maximum(
                lookahead - self.gradient(lookahead) / (curvature + _SHRINKAGE),
                lower_bounds,
            )
            params, lookahead = updated, updated + (updated - params) * step / (
                step + 3
            )
        return params

    def _pull(self, differences: SparseMatrix, weights: np.ndarray) -> np.ndarray:
        return differences.transposed_times(
            2 * self.pair_weights * differences.times(weights)
        )
