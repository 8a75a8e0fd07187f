"""Random forest regression for a single series, based on Breiman, "Random Forests" (2001).

MLlib fits one model per Spark job, which does not scale to millions of short series. Here Spark distributes the
series, and a task grows all trees of one forest together, level by level, using vectorized operations.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, zip_longest
from typing import NamedTuple, Self

import numpy as np

from shelfcast.columns import FEATURE_COLS, FOREST
from shelfcast.models.base import Inputs
from shelfcast.models.trees import LEAF, Trees

# Trees are grown in batches of about this many total rows to limit task memory.
BATCH_ROWS = 60_000
# Above this many cells per entry, sorting the entries is faster than scanning a dense histogram.
MAX_CELLS_PER_ENTRY = 24
# The split search runs on slices of about this many cells and entries, so that they fit in the CPU cache.
SLICE_CELLS = 131_072


# Per-level (split features, thresholds or leaf values) for a batch of trees.
Levels = list[tuple[np.ndarray, np.ndarray]]
# (node slice, entry slice) for each group of trees in one level.
Slices = list[tuple[slice, slice]]


class WeightedRows(NamedTuple):
    """Deduplicated training rows in a deterministic order, with their occurrence counts in ``copies``."""

    features: np.ndarray
    y: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(
        cls,
        inputs: Inputs,
        names: Sequence[str],
        y: np.ndarray,
        counts: np.ndarray | None = None,
    ) -> Self:
        """Deduplicate and count rows. The result does not depend on input order or on any pre-aggregation."""
        table = np.column_stack([inputs.days, inputs.matrix(names), y])
        order = np.lexsort(table.T[::-1])
        table = table[order]
        counts = np.ones(len(y)) if counts is None else counts[order]
        group_starts = np.flatnonzero(
            np.append(True, (table[1:] != table[:-1]).any(axis=1))
        )
        return cls(
            table[group_starts, 1:-1],
            table[group_starts, -1],
            np.add.reduceat(counts, group_starts),
        )


class _Bins(NamedTuple):
    """One bin per distinct value of each feature, so that the histogram split search is exact."""

    of_row: np.ndarray
    feature: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class RandomForest:
    """Fits trees on bootstrap samples, with squared-error splits over all features."""

    features: Sequence[str] = FEATURE_COLS
    n_trees: int = 100
    max_depth: int = 200
    min_leaf_rows: int = 1
    seed: int = 42
    logged_type = FOREST
    is_costly = True

    def fit(self, inputs: Inputs, y: np.ndarray) -> Trees:
        return self.assemble(
            self.grow_part(WeightedRows.of(inputs, self.features, y), part=0, n_parts=1)
        )

    def grow_part(
        self, rows: WeightedRows, part: int, n_parts: int
    ) -> dict[int, Levels]:
        """Grow every ``n_parts``-th batch of trees, keyed by batch id. Seeding is per batch, regardless of the task."""
        bins = _bin_features(rows.features)
        n_rows = int(rows.copies.sum())
        batches = {}
        n_batches = min(
            self.n_trees, math.ceil(self.n_trees * len(rows.y) / BATCH_ROWS)
        )
        for batch_id in range(part, n_batches, n_parts):
            rng = np.random.default_rng([self.seed, batch_id])
            n_trees = len(range(batch_id, self.n_trees, n_batches))
            batches[batch_id] = list(
                self._grow(
                    bins, rows.y, rng.multinomial(n_rows, rows.copies / n_rows, n_trees)
                )
            )
        return batches

    def assemble(self, batches: dict[int, Levels]) -> Trees:
        """Merge the tree batches from all parts into one forest."""
        levels = zip_longest(*(batches[batch_id] for batch_id in sorted(batches)))
        feature, value = zip(*(nodes for level in levels for nodes in level if nodes))
        return Trees.from_levels(
            self.features, self.n_trees, np.concatenate(feature), np.concatenate(value)
        )

    def _grow(
        self, bins: _Bins, y: np.ndarray, sample_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each level's split features and node values (thresholds for splits, mean labels for leaves)."""
        node, row = np.nonzero(sample_counts)
        weight = sample_counts[node, row].astype(float)
        n_nodes = len(sample_counts)
        tree_starts = np.arange(n_nodes + 1)
        max_threshold = np.nextafter(bins.value, -np.inf)
        for depth in range(self.max_depth + 1):
            # Shift by one of each node's own labels, so that the offsets in a pure node are exactly zero.
            offset, origin = y[row], np.empty(n_nodes)
            origin[node] = offset
            offset -= origin[node]
            offset *= weight
            size = _sum_by_index(node, weight, n_nodes)
            mean_offset = _sum_by_index(node, offset, n_nodes) / size
            feature = np.full(n_nodes, LEAF, np.int16)
            value = origin + mean_offset

            abs_deviation = _sum_by_index(node, np.abs(offset), n_nodes)
            is_splittable = (
                (abs_deviation > 0)
                & (size >= 2 * self.min_leaf_rows)
                & (depth < self.max_depth)
            )
            candidates = np.flatnonzero(is_splittable)
            if not len(candidates):
                yield feature, value
                return
            node, row, weight, packed = _select_nodes(
                is_splittable, node, row, weight, offset
            )
            packed -= weight * mean_offset[candidates][node]
            packed /= (4 * abs_deviation[candidates])[node]
            packed += weight
            slices = _slice_level(bins, node, candidates.searchsorted(tree_starts))
            best_splits = self._best_splits(
                bins, slices, node, row, packed, size[candidates]
            )
            left_bin, right_bin = map(np.concatenate, zip(*best_splits))

            has_split = left_bin >= 0
            left_bin = left_bin[has_split]
            right_bin = right_bin[has_split]
            parents = candidates[has_split]
            feature[parents] = bins.feature[left_bin]
            value[parents] = np.minimum(
                bins.value[left_bin] / 2 + bins.value[right_bin] / 2,
                max_threshold[right_bin],
            )
            yield feature, value
            if not len(parents):
                return
            node, row, weight = _select_nodes(has_split, node, row, weight)
            goes_right = (
                bins.of_row.take((bins.feature[left_bin] * len(y))[node] + row)
                > left_bin[node]
            )
            node = 2 * node + goes_right
            n_nodes = 2 * len(parents)
            tree_starts = 2 * parents.searchsorted(tree_starts)

    def _best_splits(
        self,
        bins: _Bins,
        slices: Slices,
        node: np.ndarray,
        row: np.ndarray,
        packed: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per slice, the left and right bins of each node's best split. The left bin is -1 if there is none.

        ``packed`` is a row's weight plus its weighted residual. Weights are integers, and a node's residuals are
        scaled so that no partial sum exceeds 0.25, so one pass accumulates both. Rounding breaks ties between
        splits, so the cumulative sum is carried across slices to keep the trees independent of the slice size.
        """
        n_features = len(bins.of_row)
        n_bins = len(bins.value)
        carry = 0.0
        last_size = 0.0
        for nodes, entries in slices:
            size = sizes[nodes]
            cells, sums = _build_histogram(
                bins,
                node[entries] - nodes.start,
                row[entries],
                packed[entries],
                len(size),
            )
            cell_offsets = np.arange(len(size) + 1) * n_bins
            bounds = cells.searchsorted(cell_offsets)
            starts = bounds[:-1]
            n_cells = bounds[1:] - bounds[:-1]

            # For each feature of a node, residuals sum to zero and weights sum to the node size. A single cumulative
            # sum over all cells therefore gives the left side of every split, after subtracting whole node sizes.
            sums[starts[1:]] -= n_features * size[:-1]
            sums[0] = carry + (sums[0] - n_features * last_size)
            cumulative = sums.cumsum(out=sums)
            carry, last_size = cumulative[-1], size[-1]
            gain = _compute_split_gains(
                cumulative, size.repeat(n_cells), self.min_leaf_rows
            )

            best_gain = np.maximum.reduceat(gain, starts)
            ties = np.flatnonzero(gain == best_gain.repeat(n_cells))
            best = ties[ties.searchsorted(starts)]
            left_bin, right_bin = (
                cells.take(idx, mode="clip") - cell_offsets[:-1]
                for idx in (best, best + 1)
            )
            yield np.where(best_gain >= 0, left_bin, -1), right_bin


def _bin_features(matrix: np.ndarray) -> _Bins:
    values, codes = zip(
        *(np.unique(column, return_inverse=True) for column in matrix.T)
    )
    sizes = np.array([len(distinct) for distinct in values])
    row_bins = codes + (np.cumsum(sizes) - sizes)[:, None]
    return _Bins(
        row_bins, np.repeat(np.arange(len(sizes)), sizes), np.concatenate(values)
    )


def _select_nodes(
    mask: np.ndarray, node: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Filter entries to the nodes selected by ``mask``, and reindex those nodes from 0."""
    if mask.all():
        return node, *columns
    indices = np.flatnonzero(mask[node])
    return (np.cumsum(mask) - 1)[node[indices]], *(
        column[indices] for column in columns
    )


def _slice_level(bins: _Bins, node: np.ndarray, tree_starts: np.ndarray) -> Slices:
    """Slice a level at tree boundaries. ``tree_starts`` holds each tree's first node, followed by the node count."""
    if tree_starts[-1] * len(bins.value) + len(node) * len(bins.of_row) < SLICE_CELLS:
        return [(slice(0, tree_starts[-1]), slice(0, len(node)))]
    # Entries are ordered by tree, so binary search finds each tree's first entry even though nodes are unsorted.
    entry_starts = node.searchsorted(tree_starts)
    slice_ids = (
        tree_starts * len(bins.value) + entry_starts * len(bins.of_row)
    ) // SLICE_CELLS
    split_points = [0, *(np.flatnonzero(slice_ids[1:] != slice_ids[:-1]) + 1), -1]
    bounds = dict(
        zip(tree_starts[split_points].tolist(), entry_starts[split_points].tolist())
    )
    return [
        (slice(*nodes), slice(*entries))
        for nodes, entries in zip(pairwise(bounds), pairwise(bounds.values()))
    ]


def _compute_split_gains(
    cumulative: np.ndarray, node_size: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Compute the gain of splitting after each cell. The gain is negative if either child would have too few rows.

    ``node_size`` is the size of each cell's node. Both arrays are overwritten in place to reduce CPU cache pressure.
    """
    left = np.rint(cumulative)
    gain = np.subtract(cumulative, left, out=cumulative)
    gain *= gain
    scratch = left / node_size
    left -= np.multiply(np.floor(scratch, out=scratch), node_size, out=scratch)
    right = np.subtract(node_size, left, out=node_size)
    is_invalid = np.minimum(left, right, out=scratch) < min_leaf_rows
    left *= right
    gain /= np.maximum(left, 1, out=left)
    # Gains are always below 1, so subtracting 1 ranks invalid splits below all valid ones.
    gain -= is_invalid
    return gain


def _sum_by_index(index: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    sums = np.zeros(length)
    np.add.at(sums, index, values)
    return sums


def _build_histogram(
    bins: _Bins, node: np.ndarray, row: np.ndarray, values: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty (node, bin) cells in ascending order, and the sum of ``values`` in each."""
    cell_offsets = node * len(bins.value)
    n_cells = n_nodes * len(bins.value)
    if n_cells > MAX_CELLS_PER_ENTRY * len(row) * len(bins.of_row):
        cells, inverse = np.unique(
            (bins.of_row.take(row, axis=1) + cell_offsets).ravel(), return_inverse=True
        )
        return cells, _sum_by_index(
            inverse, np.tile(values, len(bins.of_row)), len(cells)
        )
    sums = np.zeros(n_cells)
    cell = np.empty_like(cell_offsets)
    for row_bins in bins.of_row:
        row_bins.take(row, out=cell, mode="clip")
        cell += cell_offsets
        np.add.at(sums, cell, values)
    cells = np.flatnonzero(sums > 0)
    return cells, sums[cells]
