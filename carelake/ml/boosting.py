"""Gradient-boosted trees and isotonic calibration, computed from per-block aggregates.

Trees are built from additive histograms, so training rows can be stored as compact blocks, in one
task or distributed across many, and each step processes only one block at a time.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from operator import methodcaller

import numpy as np

# Maximum number of quantile split points per feature.
CUTS = 63

# At this row count and above, scanning rows costs more than processing their histograms. Features
# are then bundled, and only the smaller of two sibling nodes is scanned (histogram subtraction).
_MANY_ROWS = 20_000
_JOINT_BINS = 4096

# Keeps a leaf value finite when all of its rows have a predicted probability of 0 or 1.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters. Shallow trees, a low learning rate and large leaves limit overfitting."""

    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.8
    min_leaf_rows: int = 20
    seed: int = 42


def _traverse_levels(
    node: np.ndarray, masks: Sequence[np.ndarray | None], width: int = 1
) -> np.ndarray:
    """Route rows down complete tree levels, starting at ``node`` in a level of ``width`` nodes.

    ``masks`` has one entry per node in those levels, marking the rows it would send right.
    """
    while masks:
        goes_right = np.zeros(len(node), bool)
        for node_id, mask in enumerate(masks[:width]):
            if mask is not None:
                goes_right |= mask & (node == node_id)
        node = node + node + goes_right.view(np.uint8)
        masks = masks[width:]
        width = 2 * width
    return node


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees whose leaf values sum to the log-odds of the positive class.

    Node ``n`` routes a row to ``2n + 2`` if its feature value exceeds the threshold or, for a
    ``categorical`` feature, equals it. All other rows go to ``2n + 1``, as do all rows of an
    unsplit node (feature -1).
    """

    bias: float
    categorical: list[int]
    features: list[list[int]]
    cuts: list[list[float]]
    leaves: list[list[float]]

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        log_odds = np.full(len(values), self.bias)
        columns = np.ascontiguousarray(values.T)

        @cache
        def evaluate_split(feature: int, threshold: float) -> np.ndarray | None:
            compare = np.equal if feature in self.categorical else np.greater
            return compare(columns[feature], threshold) if feature >= 0 else None

        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            root = np.zeros(len(values), np.min_scalar_type(len(features)))
            log_odds += np.take(
                leaves,
                _traverse_levels(root, list(map(evaluate_split, features, thresholds))),
            )
        return log_odds

    def margin_sql(self, array_expr: str) -> str:
        """Return a Spark SQL expression that computes the log-odds from a feature array."""

        def node_to_sql(tree: int, node: int) -> str:
            features = self.features[tree]
            if node >= len(features):
                return f"{self.leaves[tree][node - len(features)]!r}D"
            left_sql = node_to_sql(tree, 2 * node + 1)
            if features[node] < 0:
                return left_sql
            operator = "=" if features[node] in self.categorical else ">"
            condition = (
                f"{array_expr}[{features[node]}] {operator} {self.cuts[tree][node]!r}D"
            )
            return f"IF({condition}, {node_to_sql(tree, 2 * node + 2)}, {left_sql})"

        tree_exprs = ", ".join(node_to_sql(tree, 0) for tree in range(len(self.leaves)))
        return f"aggregate(array({tree_exprs}), {self.bias!r}D, (total, step) -> total + step)"


def _compute_bin_edges(values: np.ndarray, is_categorical: bool) -> np.ndarray:
    """Return each bin's upper edge: a category code, or the midpoint between adjacent values."""
    edges = np.unique(values)
    if not is_categorical:
        edges = (edges[:-1] + edges[1:]) / 2
        if len(edges) > CUTS:
            quantiles = np.quantile(
                values, np.linspace(0, 1, CUTS + 2)[1:-1], method="lower"
            )
            edges = np.unique(
                edges[np.searchsorted(edges, quantiles).clip(max=len(edges) - 1)]
            )
    return np.append(edges, np.inf)


class Bins:
    """Histogram bins for all features, indexed consecutively. Each bin is a candidate split."""

    def __init__(self, edges: Sequence[np.ndarray], categorical: Sequence[int]):
        self.edges = edges
        self.categorical = list(categorical)
        self.sizes = [len(bin_edges) for bin_edges in edges]
        self.cut = np.concatenate(edges)
        self.feature = np.repeat(np.arange(len(edges)), self.sizes)
        self.place = np.concatenate([np.arange(size) for size in self.sizes])
        self.is_category = np.isin(self.feature, categorical)

    def assign(self, feature: int, column: np.ndarray) -> np.ndarray:
        """Bin a feature's values. Unseen categories go in the last bin, which is never split on."""
        edges = self.edges[feature]
        bin_indices = np.searchsorted(edges, column)
        if feature in self.categorical:
            bin_indices[edges[bin_indices] != column] = len(edges) - 1
        return bin_indices

    def best(
        self, histograms: np.ndarray, min_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the split that most reduces squared error for each node, or -1 if none does.

        Also returns whether each node's right child is the smaller one.
        """

        def sum_by_child(hist: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            total = hist[:, self.feature == 0].sum(axis=1, keepdims=True)
            right = np.where(
                self.is_category, hist, total * (self.feature + 1) - hist.cumsum(axis=1)
            )
            return right, total - right

        (n_right, n_left), (sum_right, sum_left) = map(sum_by_child, histograms)
        gain = (sum_right * n_left - sum_left * n_right) ** 2 / np.maximum(
            n_right * n_left, 1
        )
        gain = np.where(np.minimum(n_right, n_left) >= min_rows, gain, 0)
        splits = np.where(gain.max(axis=1) > 1e-12, gain.argmax(axis=1), -1)
        return splits, (splits < 0) | (n_right < n_left)[np.arange(len(splits)), splits]


# A matrix with one column per training row: its joint bin in each feature bundle, then its label.
PackedRows = np.ndarray

# The splits and leaf values of each fitted tree.
FittedTrees = Sequence[tuple[list[int], np.ndarray]]

# Updates each block with the fitted trees, applies a function to it, and sums the results.
BlockSum = Callable[[FittedTrees, Callable[["Block"], np.ndarray]], np.ndarray]


class Booster:
    """Stochastic gradient boosting (Friedman, 2002) with logistic loss on 0/1 labels.

    Training uses only the total row and positive counts, and aggregates over the blocks.
    """

    def __init__(self, bins: Bins, n_rows: int, n_positives: int, params: TreeParams):
        self.bins = bins
        self.rows = n_rows
        self.params = params
        self.bias = float(np.log((n_positives + 0.5) / (n_rows - n_positives + 0.5)))
        # Each bundle maps the features that share a joint histogram to their bin counts.
        self.bundles: list[dict[int, int]] = []
        max_bins = _JOINT_BINS if n_rows >= _MANY_ROWS else 0
        for feature, size in sorted(enumerate(bins.sizes), key=lambda pair: -pair[1]):
            candidates = [
                b for b in self.bundles if math.prod(b.values()) * size <= max_bins
            ]
            if candidates:
                candidates[0][feature] = size
            else:
                self.bundles.append({feature: size})
        self._code_type = np.min_scalar_type(
            max(math.prod(b.values()) for b in self.bundles)
        )
        # Joint bins are mixed-radix numbers. Map each feature to its bundle index and digit stride.
        self._digits = {
            feature: (bundle_index, math.prod(list(bundle.values())[i + 1 :]))
            for bundle_index, bundle in enumerate(self.bundles)
            for i, feature in enumerate(bundle)
        }

    def pack(self, values: np.ndarray, labels: np.ndarray) -> PackedRows:
        """Encode a feature matrix and labels as packed rows, the only format kept in training."""
        rows = np.zeros((len(self.bundles) + 1, len(labels)), self._code_type)
        for feature, (bundle_index, stride) in self._digits.items():
            bin_indices = self.bins.assign(feature, values[:, feature])
            rows[bundle_index] += bin_indices.astype(rows.dtype) * stride
        rows[-1] = labels
        return rows

    def view(self, buffer: bytes | memoryview) -> PackedRows:
        """Return a zero-copy matrix view of serialized packed rows."""
        return np.frombuffer(buffer, self._code_type).reshape(len(self.bundles) + 1, -1)

    def values(self, rows: PackedRows) -> np.ndarray:
        """Decode packed rows into a feature matrix that splits the same way as the original."""
        edges = enumerate(self.bins.edges)
        return np.column_stack(
            [bin_edges[self._places(rows, feature)] for feature, bin_edges in edges]
        )

    def takes(self, rows: PackedRows, split: int) -> np.ndarray | None:
        """Return a mask of the rows routed to the right child, or None if there is no split."""
        if split < 0:
            return None
        compare = np.equal if self.bins.is_category[split] else np.greater
        return compare(
            self._places(rows, self.bins.feature[split]), int(self.bins.place[split])
        )

    def fit(self, total: BlockSum) -> TreeEnsemble:
        """Fit the ensemble, using ``total`` to aggregate over local or distributed blocks."""
        bins, fitted_trees = self.bins, []
        model = TreeEnsemble(self.bias, bins.categorical, [], [], [])
        for _ in range(self.params.trees):
            splits = self._splits(total, fitted_trees)
            residual_sums, hessian_sums = total(
                fitted_trees, methodcaller("leaf_sums", splits)
            )
            leaves = (
                self.params.learning_rate
                * residual_sums
                / (hessian_sums + _L2_REGULARIZATION)
            )
            fitted_trees = [*fitted_trees, (splits, leaves)]
            model.features.append(
                [int(bins.feature[i]) if i >= 0 else -1 for i in splits]
            )
            model.cuts.append([float(bins.cut[i]) if i >= 0 else 0.0 for i in splits])
            model.leaves.append(leaves.tolist())
        return model

    def fit_blocks(self, blocks: Sequence["Block"]) -> TreeEnsemble:
        """Fit the ensemble on local, in-memory blocks."""
        return self.fit(
            lambda trees, func: sum(func(block.follow(trees)) for block in blocks)
        )

    def _places(self, rows: PackedRows, feature: int) -> np.ndarray:
        (bundle_index, stride), size = self._digits[feature], self.bins.sizes[feature]
        quotient = rows[bundle_index] // stride if stride > 1 else rows[bundle_index]
        if feature == next(iter(self.bundles[bundle_index])):
            return quotient
        # Floor division is much faster than modulo in NumPy.
        return quotient - quotient // size * size

    def _splits(self, total: BlockSum, fitted_trees: FittedTrees) -> list[int]:
        """Find the splits of the next tree, level by level."""
        splits, nodes, level_hist = [], np.arange(1), None
        for depth in range(self.params.depth):
            joint_hist = total(
                fitted_trees, methodcaller("histograms", splits, nodes.tolist())
            )
            node_hist = self._by_feature(joint_hist)
            if len(nodes) < 2**depth:
                sibling_hist = level_hist - node_hist
                level_hist = np.empty((2, 2**depth, node_hist.shape[2]))
                level_hist[:, nodes], level_hist[:, nodes ^ 1] = node_hist, np.where(
                    sibling_hist[0] > 0, sibling_hist, 0
                )
            else:
                level_hist = node_hist
            best_splits, right_is_smaller = self.bins.best(
                level_hist, self.params.min_leaf_rows
            )
            splits = splits + best_splits.tolist()
            nodes = np.arange(2 * len(best_splits))
            if self.rows >= _MANY_ROWS:
                nodes = nodes[::2] + right_is_smaller
        return splits

    def _by_feature(self, joint_hist: np.ndarray) -> np.ndarray:
        """Marginalize the bundles' joint histograms into per-feature histograms."""
        marginals = {}
        for bundle in self.bundles:
            n_bins = math.prod(bundle.values())
            bundle_hist = joint_hist[:, :, :n_bins]
            joint_hist = joint_hist[:, :, n_bins:]
            *leading_features, last_feature = bundle
            for feature in leading_features:
                bundle_hist = bundle_hist.reshape(
                    *bundle_hist.shape[:2], bundle[feature], -1
                )
                marginals[feature], bundle_hist = bundle_hist.sum(
                    axis=3
                ), bundle_hist.sum(axis=2)
            marginals[last_feature] = bundle_hist
        return np.concatenate(
            [marginals[feature] for feature in sorted(marginals)], axis=2
        )


class Block:
    """Training rows starting at offset ``start``, with their current margins and tree nodes."""

    def __init__(self, booster: Booster, start: int, rows: PackedRows):
        self._booster = booster
        self._start = start
        self._rows = rows
        self._margins = np.full(rows.shape[1], booster.bias)
        self._begin_tree(0)

    def follow(self, fitted_trees: FittedTrees) -> "Block":
        """Update the margins with any fitted trees that have not been applied yet."""
        for splits, leaves in fitted_trees[self._tree :]:
            self._margins += leaves.take(self._nodes_below(splits))
            self._begin_tree(self._tree + 1)
        return self

    def histograms(self, splits: list[int], nodes: list[int]) -> np.ndarray:
        """Return sampled row counts and residual sums per joint bin for ``nodes`` in one level."""
        node, (is_sampled, probs) = self._nodes_below(splits), self._draw()
        in_nodes = np.zeros(len(node), bool)
        slots = np.zeros(len(splits) + 1, np.intp)
        for slot, node_id in enumerate(nodes):
            in_nodes |= node == node_id
            slots[node_id] = slot
        row_indices = np.flatnonzero(in_nodes & is_sampled)
        residuals = self._rows[-1].take(row_indices) - probs.take(row_indices)
        slot = slots.take(node.take(row_indices) if len(nodes) > 1 else nodes[0])
        bundle_hists = []
        for bundle, codes in zip(self._booster.bundles, self._rows):
            n_bins = math.prod(bundle.values())
            flat_bins = codes.take(row_indices) + slot * n_bins
            sums = [
                np.bincount(flat_bins, weights, len(nodes) * n_bins)
                for weights in (None, residuals)
            ]
            bundle_hists.append(np.array(sums, float).reshape(2, len(nodes), n_bins))
        return np.concatenate(bundle_hists, axis=2)

    def leaf_sums(self, splits: list[int]) -> np.ndarray:
        """Sum the residuals (negative gradients) and Hessians of the sampled rows in each leaf."""
        is_sampled, probs = self._draw()
        leaf = self._nodes_below(splits).astype(np.intp)
        # Route unsampled rows to dummy leaves, which is faster than filtering them out.
        leaf += ~is_sampled * (n_leaves := len(splits) + 1)
        terms = (self._rows[-1] - probs, probs * (1 - probs))
        return np.array(
            [np.bincount(leaf, weights, n_leaves)[:n_leaves] for weights in terms]
        )

    def _begin_tree(self, number: int) -> None:
        self._tree, self._passed, self._drawn = number, 0, None
        last_leaf = 2**self._booster.params.depth - 1
        self._node = np.zeros(len(self._margins), np.min_scalar_type(last_leaf))

    def _nodes_below(self, splits: list[int]) -> np.ndarray:
        masks = [
            self._booster.takes(self._rows, split) for split in splits[self._passed :]
        ]
        self._node, self._passed = _traverse_levels(
            self._node, masks, self._passed + 1
        ), len(splits)
        return self._node

    def _draw(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the current tree's subsample mask and the probabilities predicted before it.

        All blocks share one random stream, so the sample is independent of block boundaries.
        """
        if self._drawn is None:
            params = self._booster.params
            rng_offset = self._tree * self._booster.rows + self._start
            rng = np.random.Generator(np.random.PCG64(params.seed).advance(rng_offset))
            is_sampled = rng.random(len(self._margins)) < params.row_share
            self._drawn = is_sampled, 1 / (1 + np.exp(-self._margins))
        return self._drawn


def fit_trees(
    values: np.ndarray,
    labels: np.ndarray,
    params: TreeParams,
    categorical: Sequence[int] = (),
) -> TreeEnsemble:
    """Fit gradient-boosted trees on a single feature matrix with 0/1 labels.

    The ``categorical`` columns hold integer codes. Splitting on a code is equivalent to splitting
    on its one-hot column, without the memory cost of one-hot encoding.
    """
    edges = [
        _compute_bin_edges(column, i in categorical)
        for i, column in enumerate(values.T)
    ]
    booster = Booster(Bins(edges, categorical), len(labels), int(labels.sum()), params)
    return booster.fit_blocks([Block(booster, 0, booster.pack(values, labels))])


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise-linear map from margins to probabilities, clamped at the ends."""

    margins: list[float]
    chances: list[float]

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)

    def margin_for(self, probability: float) -> float:
        """Return the lowest margin that maps to at least ``probability``, or infinity if none."""
        index = int(np.searchsorted(self.chances, probability))
        if index == len(self.chances):
            return np.inf
        segment = slice(max(index - 1, 0), index + 1)
        return float(
            np.interp(probability, self.chances[segment], self.margins[segment])
        )


# A margin interval: (min margin, max margin, positive count, row count).
IsotonicBlock = tuple[float, float, float, int]


def pool_adjacent(ascending: Iterable[IsotonicBlock]) -> list[IsotonicBlock]:
    """Pool adjacent violators (PAVA) until the positive rate is non-decreasing.

    Contiguous ranges can be pooled independently first without changing the result.
    """
    pools: list[IsotonicBlock] = []
    for min_margin, max_margin, n_positives, n_rows in ascending:
        while pools and pools[-1][2] * n_rows >= n_positives * pools[-1][3]:
            min_margin, _, prev_positives, prev_rows = pools.pop()
            n_positives = n_positives + prev_positives
            n_rows = n_rows + prev_rows
        pools.append((min_margin, max_margin, n_positives, n_rows))
    return pools


def calibrate(ascending: Iterable[IsotonicBlock]) -> Calibration:
    """Fit an isotonic calibration to sorted, pre-aggregated margin intervals."""
    pools = pool_adjacent(ascending)
    points = {
        float(bound): float(n_positives / n_rows)
        for *bounds, n_positives, n_rows in pools
        for bound in bounds
    }
    return Calibration(list(points), list(points.values()))


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic calibration to per-row margins and labels."""
    distinct, inverse = np.unique(margins, return_inverse=True)
    return calibrate(
        zip(distinct, distinct, np.bincount(inverse, labels), np.bincount(inverse))
    )
