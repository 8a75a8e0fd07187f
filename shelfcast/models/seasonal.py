"""Additive trend and seasonality model, based on Taylor and Letham, "Forecasting at Scale" (2018)."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from shelfcast.columns import SEASONAL
from shelfcast.models.base import Inputs

# (period in days, Fourier order, minimum days of history) for each seasonality.
SEASONALITIES = ((7.0, 3, 14), (365.25, 10, 730))
REWEIGHTING_STEPS = 25


class DailyLabelStats(NamedTuple):
    """Sufficient statistics of the labels, by ascending day. ``scatter`` sums squared deviations from ``mean``."""

    epoch_day: np.ndarray
    n_rows: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, days: np.ndarray, y: np.ndarray) -> Self:
        days, starts, n_rows = np.unique(days, return_index=True, return_counts=True)
        mean = np.add.reduceat(y, starts) / n_rows
        scatter = np.add.reduceat((y - np.repeat(mean, n_rows)) ** 2, starts)
        return cls(
            days,
            n_rows,
            mean,
            scatter,
            np.minimum.reduceat(y, starts),
            np.maximum.reduceat(y, starts),
        )


@dataclass(frozen=True)
class SeasonalModel:
    """A fitted seasonal model. ``coefficients`` holds the intercept, a daily slope per hinge, sines, then cosines."""

    hinge_days: np.ndarray
    periods: np.ndarray
    coefficients: np.ndarray

    def predict(self, inputs: Inputs) -> np.ndarray:
        days, day_index = np.unique(inputs.days, return_inverse=True)
        return (
            _build_design_matrix(days, self.hinge_days, self.periods)
            @ self.coefficients
        )[day_index]

    def stored(self) -> dict[str, object]:
        slopes, fourier_coefs = np.split(self.coefficients[1:], [len(self.hinge_days)])
        return {
            "intercept": self.coefficients[0],
            "hinges": list(zip(self.hinge_days.tolist(), slopes)),
            "waves": list(zip(self.periods, *np.split(fourier_coefs, 2))),
        }


@dataclass(frozen=True)
class SeasonalTrendEstimator:
    """Fits a piecewise-linear trend and Fourier seasonality by MAP estimation, using only dates and labels.

    Scales are relative to the largest absolute label, with slopes measured over the full span of the history.

    Attributes:
        change_scale: Scale of the Laplace prior on each slope change, which shrinks most changes to zero.
        season_scale: Standard deviation of the normal prior on each Fourier coefficient.
        smallest_change: Slope changes below this threshold are pruned from the model.
    """

    n_changepoints: int = 25
    changepoint_share: float = 0.8
    change_scale: float = 0.05
    season_scale: float = 10.0
    smallest_change: float = 0.01
    logged_type = SEASONAL
    features = ()
    is_costly = True

    def fit(self, inputs: Inputs, y: np.ndarray) -> SeasonalModel:
        return self.fit_days(DailyLabelStats.of(inputs.days, y))

    def fit_days(self, stats: DailyLabelStats) -> SeasonalModel:
        """Fit on daily aggregates. Rows of the same day have identical regressors, so this matches a row-level fit."""
        days = stats.epoch_day
        y_min = stats.lowest.min()
        y_max = stats.highest.max()
        span = int(days[-1] - days[0])
        if span == 0 or y_min == y_max:
            return SeasonalModel(
                days[:0], np.empty(0), stats.mean[:1].clip(y_min, y_max)
            )

        # The first hinge is on the first day and represents the initial slope of the trend.
        last_hinge = max(int(len(days) * self.changepoint_share) - 1, 0)
        hinge_days = np.unique(
            days[
                np.linspace(0, last_hinge, self.n_changepoints + 1).round().astype(int)
            ]
        )
        periods = np.array(
            [
                p / k
                for p, order, min_span in SEASONALITIES
                if span >= min_span
                for k in range(1, order + 1)
            ]
        )

        y_scale = max(-y_min, y_max)
        column_scales = np.r_[
            1.0, np.full(len(hinge_days), span), np.ones(2 * len(periods))
        ]
        design = _build_design_matrix(days, hinge_days, periods) / column_scales
        hinges = slice(1, 1 + len(hinge_days))
        y = stats.mean / y_scale
        scatter = stats.scatter.sum() / y_scale / y_scale
        is_active, coefficients = self._most_probable(
            design, y, stats.n_rows, scatter, hinges
        )
        return SeasonalModel(
            hinge_days[is_active[hinges]],
            periods,
            coefficients * y_scale / column_scales[is_active],
        )

    def _most_probable(
        self,
        design: np.ndarray,
        y: np.ndarray,
        weight: np.ndarray,
        scatter: float,
        hinges: slice,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active-term mask and MAP coefficients. Each iteration approximates the Laplace prior as normal."""
        gram = design.T @ (design * weight[:, None])
        xty = design.T @ (y * weight)
        yty = weight @ y**2 + scatter
        prior_variance = np.full(len(gram), self.season_scale**2, float)
        prior_variance[0], prior_variance[hinges] = np.inf, self.change_scale
        noise_variance = (
            weight @ (y - np.average(y, weights=weight)) ** 2 + scatter
        ) / weight.sum()
        for _ in range(REWEIGHTING_STEPS):
            penalized = gram + np.diag(noise_variance / prior_variance)
            coefficients = np.linalg.solve(penalized, xty)
            noise_variance = max(
                (yty - coefficients @ (2 * xty - gram @ coefficients)) / weight.sum(),
                1e-6,
            )
            prior_variance[hinges] = (
                self.change_scale * np.abs(coefficients[hinges]) + 1e-12
            )

        is_active = np.ones(len(gram), bool)
        is_active[hinges] = np.abs(coefficients[hinges]) >= self.smallest_change
        is_active[hinges.start] = True
        return is_active, np.linalg.solve(
            penalized[np.ix_(is_active, is_active)], xty[is_active]
        )


def _build_design_matrix(
    days: np.ndarray, hinge_days: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    angles = 2 * np.pi * days[:, None] / periods
    hinge_terms = (days[:, None] - hinge_days).clip(0)
    return np.column_stack(
        [np.ones(len(days)), hinge_terms, np.sin(angles), np.cos(angles)]
    )
