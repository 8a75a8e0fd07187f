"""Fitted trees as flat arrays, with prediction and deserialization from both storage formats."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.models.base import Inputs

LEAF = -1
# Rows are scored in batches of about this many tree traversals to limit task memory.
TRAVERSALS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class Trees:
    """A tree ensemble stored as flat node arrays. ``value`` is a split's threshold or a leaf's prediction."""

    features: Sequence[str]
    roots: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    children: np.ndarray

    @classmethod
    def from_levels(
        cls,
        features: Sequence[str],
        n_trees: int,
        feature: np.ndarray,
        value: np.ndarray,
    ) -> Self:
        """Build from level-ordered nodes, where the n-th split's children are the n-th pair after the roots."""
        left = n_trees + 2 * (np.cumsum(feature != LEAF) - 1)
        return cls(
            features,
            np.arange(n_trees),
            feature,
            value,
            np.column_stack([left, left + 1]),
        )

    @staticmethod
    def is_payload(payload: bytes) -> bool:
        """Return whether the payload starts with the Arrow IPC stream marker."""
        return payload.startswith(b"\xff\xff\xff\xff")

    @classmethod
    def from_payload(cls, features: Sequence[str], payload: bytes) -> Self:
        nodes = pa.ipc.open_stream(payload).read_all()
        n_trees = int(nodes.schema.metadata[b"n_trees"])
        return cls.from_levels(
            features, n_trees, nodes["feature"].to_numpy(), nodes["value"].to_numpy()
        )

    @classmethod
    def from_node_lists(cls, features: Sequence[str], trees: pa.ListArray) -> Self:
        """Build from the model store's ``trees`` column. Missing or out-of-range values resolve to a NaN leaf."""
        sizes = pc.list_value_length(trees).fill_null(0).to_numpy()
        tree_starts = np.cumsum(sizes) - sizes
        nan_leaf = sizes.sum()
        nodes = trees.flatten()
        fields = dict(zip(nodes.type.names, nodes.flatten()))
        feature, threshold, left, right, leaf_value = (
            fields[name].to_numpy(zero_copy_only=False)
            for name in (
                "feature",
                "threshold",
                "left_node",
                "right_node",
                "leaf_value",
            )
        )
        has_threshold = fields["threshold"].is_valid().to_numpy(zero_copy_only=False)
        is_split = (feature >= 0) & (feature < len(features)) & has_threshold
        value = np.select(
            [is_split, np.isnan(feature)], [threshold, leaf_value], np.nan
        )

        children = np.column_stack([left, right])
        in_bounds = (children >= 0) & (children < np.repeat(sizes, sizes)[:, None])
        return cls(
            features,
            roots=np.where(sizes > 0, tree_starts, nan_leaf),
            feature=np.append(np.where(is_split, feature, LEAF), LEAF).astype(int),
            value=np.append(value, np.nan),
            children=np.where(
                in_bounds, children + np.repeat(tree_starts, sizes)[:, None], nan_leaf
            ).astype(int),
        )

    def stored(self) -> dict[str, object]:
        """Serialize level-ordered nodes as a compressed Arrow stream: about 2 bytes per node vs. 56 in a Spark row."""
        nodes = pa.table(
            {"feature": self.feature, "value": self.value},
            metadata={"n_trees": str(len(self.roots))},
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, nodes.schema, options=options) as stream:
            stream.write_table(nodes)
        return {"payload": sink.getvalue().to_pybytes()}

    def predict(self, inputs: Inputs) -> np.ndarray:
        """Return each row's mean leaf value across trees, or NaN if any traversal fails to reach a leaf."""
        n_batches = 1 + len(inputs) * len(self.roots) // TRAVERSALS_PER_BATCH
        batches = np.array_split(inputs.matrix(self.features), n_batches)
        return np.concatenate([self._mean_leaf(matrix) for matrix in batches])

    def _mean_leaf(self, matrix: np.ndarray) -> np.ndarray:
        node = np.tile(self.roots, len(matrix))
        row = np.repeat(np.arange(len(matrix)), len(self.roots))
        traversal = np.arange(len(node))
        leaf_values = np.full(len(node), np.nan)
        # A traversal with more steps than there are nodes must be in a cycle.
        for _ in range(len(self.feature)):
            feature = self.feature[node]
            value = self.value[node]
            is_leaf = feature == LEAF
            leaf_values[traversal[is_leaf]] = value[is_leaf]
            active = np.flatnonzero(~is_leaf)
            if not len(active):
                break
            row, traversal = row[active], traversal[active]
            goes_left = matrix[row, feature[active]] <= value[active]
            node = self.children.take(2 * node[active] + ~goes_left)
        predictions = leaf_values.reshape(len(matrix), len(self.roots))
        return predictions.mean(axis=1).clip(
            predictions.min(axis=1), predictions.max(axis=1)
        )
