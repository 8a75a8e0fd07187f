"""Ordinary least squares regression with an intercept."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfcast.columns import FEATURE_COLS, LINEAR
from shelfcast.models.base import Inputs

# Singular values below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one coefficient per feature."""

    features: Sequence[str]
    intercept: float
    coefficients: np.ndarray

    def predict(self, inputs: Inputs) -> np.ndarray:
        # Sum term by term, as Spark does when scoring the stored model, so that the results are bit-identical.
        terms = (
            coef * inputs.features[name]
            for name, coef in zip(self.features, self.coefficients)
        )
        return sum(terms, np.full(len(inputs), self.intercept))

    def stored(self) -> dict[str, object]:
        return {"intercept": self.intercept, "coefficients": self.coefficients}


@dataclass(frozen=True)
class LeastSquares:
    """Fits the minimum-norm least squares solution.

    Constant and collinear features are common in panel data, such as ``year`` within a single year, so the normal
    equations are often singular.
    """

    features: Sequence[str] = FEATURE_COLS
    logged_type: str = LINEAR
    is_costly = False

    def fit(self, inputs: Inputs, y: np.ndarray) -> LinearModel:
        table = np.column_stack([inputs.matrix(self.features), y])
        # Subtract the first row so that constant columns become exactly zero rather than rounding noise.
        offsets = table - table[0]
        mean_offset = offsets.mean(axis=0)
        return self._solve(offsets - mean_offset, table[0] + mean_offset)

    def fit_moments(self, means: np.ndarray, scatter: np.ndarray) -> LinearModel:
        """Fit the same model as ``fit`` from the column means and scatter matrix, with the label column last.

        The scatter matrix is factored into a few synthetic rows with the same centred cross-products as the data.
        Factoring it as a correlation matrix preserves precision across scales, such as small rates and large sales.
        """
        norms = np.sqrt(np.diag(scatter).clip(0))
        scale = np.where(norms > 0, norms, 1)
        eigenvalues, eigenvectors = np.linalg.eigh(scatter / np.outer(scale, scale))
        return self._solve(
            np.sqrt(eigenvalues.clip(0))[:, None] * eigenvectors.T * norms, means
        )

    def _solve(self, centred: np.ndarray, means: np.ndarray) -> LinearModel:
        coefficients = np.linalg.lstsq(
            centred[:, :-1], centred[:, -1], rcond=RANK_TOLERANCE
        )[0]
        return LinearModel(
            self.features, float(means[-1] - means[:-1] @ coefficients), coefficients
        )
