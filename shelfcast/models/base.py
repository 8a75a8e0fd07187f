"""Input container and protocols shared by all estimators and fitted models."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, Self

import numpy as np
import pyarrow as pa


def unpack_blocks(blocks: pa.ListArray) -> Iterator[dict[str, np.ndarray]]:
    """Yield each list of rows as a dict of column arrays. Numeric nulls become NaN, and null lists have no rows."""
    rows = blocks.flatten()
    columns = {
        name: values.to_numpy(zero_copy_only=False)
        for name, values in zip(rows.type.names, rows.flatten())
    }
    ends = np.cumsum(blocks.value_lengths().fill_null(0).to_numpy())
    for start, end in zip([0, *ends], ends):
        yield {name: values[start:end] for name, values in columns.items()}


@dataclass(frozen=True)
class Inputs:
    """Model inputs for one series: dates as days since 1970-01-01, and feature arrays keyed by name."""

    days: np.ndarray
    features: Mapping[str, np.ndarray]

    def __len__(self) -> int:
        return len(self.days)

    def __getitem__(self, rows: slice | np.ndarray) -> Self:
        return Inputs(
            self.days[rows],
            {name: values[rows] for name, values in self.features.items()},
        )

    def matrix(self, names: Sequence[str]) -> np.ndarray:
        """Build a new feature matrix with one column per name."""
        return (
            np.array([self.features[name] for name in names], float)
            .reshape(len(names), len(self))
            .T
        )


class Model(Protocol):
    """A model fitted to one series."""

    def predict(self, inputs: Inputs) -> np.ndarray: ...

    def stored(self) -> dict[str, object]:
        """Serialize this model to model store columns."""


class Estimator(Protocol):
    """Fits a model to one series. Its ``repr`` must be stable: it is logged as run settings and used in the run id."""

    logged_type: str
    features: Sequence[str]
    is_costly: bool

    def fit(self, inputs: Inputs, y: np.ndarray) -> Model:
        """Fit a model on a fold's training rows, which are sorted by date."""
