"""Adapters for user-defined regressors with a ``fit(X, y)`` and ``predict(X)`` interface."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any, Self

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from shelfcast.columns import DATE, FEATURE_COLS, CUSTOM_LINEAR
from shelfcast.models.base import Inputs


@dataclass(frozen=True)
class FittedUserModel:
    """A fitted user-defined regressor, stored as a pickle."""

    features: Sequence[str]
    regressor: Any

    @classmethod
    def from_payload(cls, features: Sequence[str], payload: bytes) -> Self:
        """Load a pickled regressor. Unpickling can run arbitrary code, so only score from trusted model stores."""
        return cls(features, cloudpickle.loads(payload))

    def predict(self, inputs: Inputs) -> np.ndarray:
        return np.asarray(
            self.regressor.predict(_to_pandas(inputs, self.features)), float
        ).reshape(len(inputs))

    def stored(self) -> dict[str, object]:
        return {"payload": cloudpickle.dumps(self.regressor)}


@dataclass(frozen=True)
class UserModel:
    """Wraps a regressor, passing it the features as a pandas DataFrame indexed by date.

    Attributes:
        factory: Callable that returns a new, unfitted regressor, such as the regressor's class.
        logged_type: The model type under which its runs are logged.
        version: Bump when the regressor's code changes, so that runs completed with the old code are not reused.
    """

    factory: Callable[[], Any] = field(repr=False)
    logged_type: str = CUSTOM_LINEAR
    features: Sequence[str] = FEATURE_COLS
    version: str = "1"
    is_costly = True

    def fit(self, inputs: Inputs, y: np.ndarray) -> FittedUserModel:
        regressor = self.factory()
        features_pdf = _to_pandas(inputs, self.features)
        regressor.fit(features_pdf, pd.Series(y, features_pdf.index, copy=True))
        return FittedUserModel(self.features, regressor)


def _to_pandas(inputs: Inputs, features: Sequence[str]) -> pd.DataFrame:
    dates = pd.Index(inputs.days.astype("datetime64[D]"), name=DATE)
    return pd.DataFrame(inputs.matrix(features), dates, list(features))
