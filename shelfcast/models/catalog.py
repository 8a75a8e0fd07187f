"""Map configured model types to estimators."""

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from shelfcast.columns import FEATURE_COLS, FOREST, LINEAR, CUSTOM_LINEAR, SEASONAL
from shelfcast.models.base import Estimator
from shelfcast.models.forest import RandomForest
from shelfcast.models.linear import LeastSquares
from shelfcast.models.seasonal import SeasonalTrendEstimator


@dataclass(frozen=True)
class ModelCatalog:
    """Estimator registry. A series selects its custom model by listing its three keys, joined by '_', as a model type.

    Attributes:
        named: Estimators available to every series, keyed by model type.
        own: Per-series custom estimators, keyed by ``(customer_id, store_id, sku)``.
        default_own: Fallback for series that request a custom model but have no entry in ``own``.
    """

    named: Mapping[str, Estimator]
    own: Mapping[tuple[str, str, str], Estimator] = field(default_factory=dict)
    default_own: Estimator | None = None

    @classmethod
    def standard(cls, features: Sequence[str] = FEATURE_COLS) -> Self:
        """Create a catalog of the three built-in model types, with least squares as the default custom estimator."""
        named = {
            LINEAR: LeastSquares(features),
            FOREST: RandomForest(features),
            SEASONAL: SeasonalTrendEstimator(),
        }
        return cls(named, default_own=LeastSquares(features, CUSTOM_LINEAR))

    def with_named(self, model_type: str, estimator: Estimator) -> Self:
        return dataclasses.replace(self, named={**self.named, model_type: estimator})

    def with_alias(self, alias: str, model_type: str) -> Self:
        """Add an alias for a model type, so that configurations using the alias work unchanged."""
        if model_type not in self.named:
            raise ValueError(
                f"Unknown model type {model_type!r}; use one of {sorted(self.named)}"
            )
        return self.with_named(alias, self.named[model_type])

    def with_own(self, series_key: tuple[str, str, str], estimator: Estimator) -> Self:
        return dataclasses.replace(self, own={**self.own, series_key: estimator})

    @property
    def estimators(self) -> list[Estimator]:
        """All estimators, in order: named, per-series, then the fallback."""
        return [
            *self.named.values(),
            *self.own.values(),
            *filter(None, [self.default_own]),
        ]

    @property
    def features(self) -> list[str]:
        """The distinct features required across all estimators."""
        return list(
            dict.fromkeys(
                name for estimator in self.estimators for name in estimator.features
            )
        )
