"""NumPy routines for training and scoring a single ensemble of gradient-boosted trees.

The method is gradient boosting with quantile loss and row subsampling; at the median it
minimises absolute error (Friedman, "Greedy Function Approximation", 2001, and "Stochastic Gradient
Boosting", 2002). Trees are complete and stored in level order: node ``i`` has children ``2i + 1`` and
``2i + 2``, and a node that does not split has an infinite threshold, which sends every row left.

The training loop, :func:`fit_coroutine`, never accesses rows directly. It requests histograms, which can be summed
across any partitioning of the rows into shards, and which are exact for integer weights.

Rows with the same bin for every predictor always reach the same leaf. A large shard deduplicates such rows into one
*pool* and routes only the pools through the trees. In a small shard, each row is its own pool.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Generator, Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any, NamedTuple, Protocol

import numpy as np

from queuecast.functions.hashing import splitmix64

# The leaves of a tree must fit in a 64-bit mask.
MAX_DEPTH = 6
# Leaf quantiles are computed from a residual histogram with this many buckets on either side of zero.
RESIDUAL_CELLS = 128
# Leaf values and errors are rounded to multiples of this, so their sums do not depend on the order of addition.
QUANTUM = 2.0**-20
# Values are truncated to 16 significant bits for counting. The remaining bits of the double store the column index.
_TALLY_BITS = (1 << 37) - 1
# Scoring block size, small enough for the leaf masks to stay in the CPU cache.
_ROWS_PER_BLOCK = 1024
# Minimum shard size for deduplication. Smaller shards rarely contain rows with identical bins.
POOLED_FROM_ROWS = 20_000

# Distinct keys in ascending order, and the count or weight of each.
ValueCounts = tuple[np.ndarray, np.ndarray]
# The pools sampled for a tree: bins of shape (pools, predictors), sampled weights, and weights signed by residual.
Sample = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for training an ensemble.

    Attributes:
        max_rounds: Maximum number of trees.
        patience: Early stopping window. Each round's improvement is measured on its out-of-bag rows. Training
            stops once the last ``patience`` rounds contribute at most ``tolerance`` times the total improvement.
    """

    max_rounds: int = 2000
    learning_rate: float = 0.1
    depth: int = 6
    subsample: float = 0.5
    min_leaf_weight: float = 10.0
    quantile: float = 0.5
    max_bins: int = 128
    patience: int = 10
    tolerance: float = 0.001

    def __post_init__(self) -> None:
        if not 1 <= self.depth <= MAX_DEPTH:
            raise ValueError(f"depth must be from 1 to {MAX_DEPTH}, not {self.depth}")


class Ensemble(NamedTuple):
    """A base prediction plus trees; each array has one row per tree."""

    base: float
    split_features: np.ndarray
    split_thresholds: np.ndarray
    leaf_values: np.ndarray


class _Bins:
    """Quantile bins for every predictor. Bin indices are global across predictors."""

    def __init__(self, value_counts: Sequence[ValueCounts], max_bins: int):
        quantiles = np.arange(max_bins) / max_bins
        self._edges = [
            (
                values
                if len(values) <= max_bins
                else np.unique(_weighted_quantile(values, counts, quantiles))
            )
            for values, counts in value_counts
        ]
        self.feature = np.repeat(
            np.arange(len(self._edges)), [len(edges) for edges in self._edges]
        )
        self.upper_edge = np.concatenate(
            [np.append(edges[1:], np.inf) for edges in self._edges]
        )

    def of_rows(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return the global bin index of each value, with shape (predictors, rows)."""
        local_bins = [
            np.searchsorted(edges[1:], column, side="right")
            for edges, column in zip(self._edges, columns)
        ]
        return (
            np.array(local_bins)
            + np.searchsorted(self.feature, np.arange(len(columns)))[:, None]
        )


@dataclass
class _FitState:
    """Training state: the splits and leaf values of each finished tree, and the levels of the tree being grown.

    A split is stored as the last bin that goes left. The first ``n_omitted`` trees are dropped, for shards whose
    predictions already include them.
    """

    settings: BoostingSettings
    bins: _Bins
    base: float
    longest_step: float
    cuts: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)
    levels: list[np.ndarray] = field(default_factory=list)
    n_omitted: int = 0

    @property
    def n_trees(self) -> int:
        return self.n_omitted + len(self.leaves)

    def ensemble(self) -> Ensemble:
        binned = self.trees_after(0)
        return binned._replace(
            base=self.base,
            split_thresholds=self.bins.upper_edge[binned.split_thresholds - 1],
        )

    def trees_after(self, n_trees: int) -> Ensemble:
        """Return the trees after the first ``n_trees``, with bin indices as thresholds."""
        n_leaves = 2**self.settings.depth
        tree_slice = slice(n_trees - self.n_omitted, None)
        cuts = np.array(self.cuts[tree_slice], np.intp).reshape(-1, n_leaves - 1)
        return Ensemble(
            0.0,
            self.bins.feature[cuts],
            cuts + 1,
            np.reshape(self.leaves[tree_slice], (-1, n_leaves)),
        )


class ShardRequest(NamedTuple):
    """A :class:`Shard` method call to sum across shards. Results are flat arrays of ``size`` if set, else value counts."""

    method: Callable[..., ValueCounts | np.ndarray]
    progress: _FitState | None = None
    size: int | None = None

    def put_to(self, shard: Shard) -> ValueCounts | np.ndarray:
        """Evaluate the request on one shard."""
        return (
            self.method(shard, self.progress) if self.progress else self.method(shard)
        )

    def with_last_trees(self, n_trees: int) -> ShardRequest:
        """Return a copy with only the last ``n_trees`` trees, for shards that are at most that far behind."""
        cuts = self.progress.cuts[-n_trees:]
        leaves = self.progress.leaves[-n_trees:]
        n_omitted = self.progress.n_trees - len(leaves)
        return self._replace(
            progress=replace(
                self.progress, cuts=cuts, leaves=leaves, n_omitted=n_omitted
            )
        )


# Yields shard requests, receives the aggregated response to each, and returns the result of the fit.
FitCoroutine = Generator[ShardRequest, Any, Any]


class ShardedDataset(Protocol):
    """Local or distributed training data. Both methods apply a function to every shard and sum the results."""

    def tally(self, func: Callable[[Shard], ValueCounts]) -> ValueCounts:
        """Sum value counts by key."""

    def total(self, func: Callable[[Shard], np.ndarray], size: int) -> np.ndarray:
        """Sum flat arrays of a known size element-wise."""


@dataclass
class _ShardTreeState:
    """A shard's state for one tree: each pool's bins and node, and the sampled pools arranged for building histograms."""

    bins: np.ndarray
    sample: np.ndarray | slice
    sampled_bins: np.ndarray
    amounts: list[np.ndarray]
    node: np.ndarray
    level: int = 0
    histograms: np.ndarray | None = None

    def follow(self, progress: _FitState) -> _ShardTreeState:
        """Route the pools through the tree levels added since the last call."""
        n_pools = len(self.node)
        for cuts in progress.levels[self.level :]:
            pool_bin = self.bins.take(
                (progress.bins.feature[cuts] * n_pools)[self.node] + np.arange(n_pools)
            )
            self.node, self.level = (
                2 * self.node + (pool_bin > cuts[self.node]),
                self.level + 1,
            )
        return self

    def split_histograms(self, progress: _FitState) -> np.ndarray:
        """Build this level's histograms. If the parent level is cached, derive each larger sibling by subtraction."""
        node = self.follow(progress).node[self.sample]
        n_bins = len(progress.bins.feature)
        n_nodes = 1 << self.level
        parent_hists = self.histograms
        if parent_hists is None or 2 * parent_hists.shape[1] != n_nodes:
            self.histograms = self.count(np.arange(len(node)), node, n_nodes, n_bins)
        else:
            node_sizes = np.bincount(node, minlength=n_nodes)
            smaller = np.arange(0, n_nodes, 2) + (node_sizes[1::2] < node_sizes[::2])
            indices = (smaller[node >> 1] == node).nonzero()[0]
            smaller_hists = self.count(
                indices, node[indices] >> 1, n_nodes // 2, n_bins
            )
            self.histograms = np.empty((2, n_nodes, n_bins))
            self.histograms[:, smaller], self.histograms[:, smaller ^ 1] = (
                smaller_hists,
                parent_hists - smaller_hists,
            )
        return self.histograms.ravel()

    def count(
        self, indices: np.ndarray, group: np.ndarray, n_groups: int, n_bins: int
    ) -> np.ndarray:
        """Sum the weights and signed weights of the sampled pools at ``indices``, by ``group`` and bin."""
        flat_bins = self.sampled_bins.take(indices, axis=0) + (group * n_bins)[:, None]
        repeated_weights = (
            weights[indices].repeat(flat_bins.shape[1]) for weights in self.amounts
        )
        sums = [
            np.bincount(flat_bins.ravel(), weights, n_groups * n_bins)
            for weights in repeated_weights
        ]
        return np.concatenate(sums, dtype=float).reshape(2, n_groups, n_bins)


class Shard:
    """In-memory training rows. Each row may represent several ``copies``, with ``weight`` as their total weight.

    A shard can serve a request at any stage of training, and reuses cached state when requests arrive in order.
    """

    def __init__(
        self,
        columns: Sequence[np.ndarray],
        target: np.ndarray,
        weight: np.ndarray,
        copies: np.ndarray | int = 1,
    ):
        self._columns = columns
        self._target = target
        self._weight = weight
        self._copies = copies
        self._n_trees: int | None = None
        self._pool: np.ndarray | None = None
        self._growth: _ShardTreeState | None = None
        self._sampled_weight: np.ndarray | None = None

    @property
    def n_pools(self) -> int:
        """The number of pools, which equals the row count before binning."""
        return len(self._target if self._pool is None else self._estimate)

    def to_bytes(self) -> bytes:
        """Serialise the rows and their current predictions for storage between boosting rounds."""
        return pickle.dumps(vars(self) | {"_growth": None, "_sampled_weight": None})

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        """Deserialise a shard written by :meth:`to_bytes`."""
        shard = cls.__new__(cls)
        vars(shard).update(pickle.loads(data))
        return shard

    def tally(self, func: Callable[[Shard], ValueCounts]) -> ValueCounts:
        """Apply ``func`` to this shard only and return its value counts."""
        return func(self)

    def total(self, func: Callable[[Shard], np.ndarray], size: int) -> np.ndarray:
        """Apply ``func`` to this shard only and return the result as a flat array."""
        return func(self).reshape(size)

    def value_counts(self) -> ValueCounts:
        """Count rows per value of each predictor and the target, then sum weight per target. Keys encode the column index."""
        indexed_columns = enumerate([*self._columns, self._target, self._target])
        keys = np.concatenate(
            [
                (values + 0.0).view(np.int64) & ~_TALLY_BITS | index
                for index, values in indexed_columns
            ]
        )
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        copies = np.resize(self._copies, len(keys) - len(self._weight))
        return unique_keys, np.bincount(inverse, np.append(copies, self._weight))

    def split_histograms(self, progress: _FitState) -> np.ndarray:
        """Return histograms by node and bin: first of sampled weight, then of sampled weight signed by residual."""
        return self._drawn(progress).split_histograms(progress)

    def sample(self, progress: _FitState) -> Sample:
        """Return the sample needed to choose the next tree's splits; see :func:`compute_level_histograms`."""
        tree_state = self._drawn(progress)
        return tree_state.sampled_bins, *tree_state.amounts

    def residual_histograms(self, progress: _FitState) -> np.ndarray:
        """Return histograms by leaf and residual bucket: first of out-of-bag weight, then of sampled weight."""
        tree_state = self._drawn(progress).follow(progress)
        n_buckets = 2 * RESIDUAL_CELLS + 1
        scaled = (self._residuals() / progress.longest_step).clip(-1, 1)
        buckets = np.rint((scaled + 1) * RESIDUAL_CELLS).astype(
            np.intp
        ) + self._per_row(tree_state.node * n_buckets)
        weights = self._weight - self._sampled_weight, self._sampled_weight
        return np.concatenate(
            [
                np.bincount(buckets, weight, n_buckets << tree_state.level)
                for weight in weights
            ]
        )

    def error_sums(self, progress: _FitState) -> np.ndarray:
        """Return the weighted absolute error as integer and fractional parts, so that each sums exactly."""
        fractional, integral = np.modf(
            _quantise(self._weight * np.abs(self.caught_up(progress)._residuals()))
        )
        return np.array([integral.sum(), fractional.sum()])

    def caught_up(self, progress: _FitState) -> Shard:
        """Bin the predictors on first use, and update the predictions with the trees finished since the last call."""
        if self._n_trees is None:
            self._bins = progress.bins.of_rows(self._columns).astype(
                np.min_scalar_type(len(progress.bins.feature))
            )
            self._hash = np.ones(len(self._target), np.uint64)
            for values in [*self._columns, self._target]:
                self._hash = splitmix64(self._hash ^ (values + 0.0).view(np.uint64))
            if len(self._target) >= POOLED_FROM_ROWS:
                self._bins, self._pool = _deduplicate_binned_rows(self._bins)
            self._columns, self._estimate, self._n_trees = (
                (),
                np.full(self._bins.shape[1], progress.base),
                0,
            )
        if self._n_trees != progress.n_trees:
            is_at_leaves = (
                self._growth is not None
                and self._growth.level == progress.settings.depth
            )
            if is_at_leaves and self._n_trees == progress.n_trees - 1:
                self._estimate += progress.leaves[-1][self._growth.node]
            else:
                self._estimate += predict(
                    progress.trees_after(self._n_trees), self._bins
                )
            self._n_trees, self._growth = progress.n_trees, None
        return self

    def _per_row(self, pool_values: np.ndarray) -> np.ndarray:
        return pool_values if self._pool is None else pool_values.take(self._pool)

    def _per_pool(self, row_values: np.ndarray) -> np.ndarray:
        return row_values if self._pool is None else np.bincount(self._pool, row_values)

    def _residuals(self) -> np.ndarray:
        return self._target - self._per_row(self._estimate)

    def _drawn(self, progress: _FitState) -> _ShardTreeState:
        """Update the predictions and sampled weights if needed, and return the state for the current tree."""
        self._growth = self.caught_up(progress)._growth or self._draw(
            progress.settings.subsample
        )
        return self._growth

    def _draw(self, fraction: float) -> _ShardTreeState:
        """Sample ``fraction`` of each row's copies, rounding up or down based on a hash of the row and tree index."""
        uniform = (splitmix64(self._hash + np.uint64(self._n_trees)) >> 11) / 2.0**53
        n_sampled = np.ceil(self._copies * fraction - uniform)
        weight = np.where(
            n_sampled == self._copies,
            self._weight,
            np.floor(self._weight * n_sampled / self._copies),
        )
        self._sampled_weight, sample = weight, np.flatnonzero(
            self._per_pool(n_sampled) > 0
        )
        pool_weights = [
            self._per_pool(values)[sample]
            for values in (weight, weight * np.sign(self._residuals()))
        ]
        sampled_bins = np.ascontiguousarray(self._bins.take(sample, axis=1).T)
        return _ShardTreeState(
            self._bins,
            sample,
            sampled_bins,
            pool_weights,
            np.zeros(self.n_pools, np.intp),
        )


def _deduplicate_binned_rows(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate bins of shape (predictors, rows) to shape (predictors, pools), and return each row's pool index too."""
    order = np.lexsort(bins)
    sorted_bins = bins.take(order, axis=1)
    is_first = np.append(True, (sorted_bins[:, 1:] != sorted_bins[:, :-1]).any(axis=0))
    pool_indices = np.empty(len(order), np.min_scalar_type(is_first.sum()))
    pool_indices[order] = is_first.cumsum() - 1
    return sorted_bins.compress(is_first, axis=1), pool_indices


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.rint(values / QUANTUM) * QUANTUM


def _weighted_quantile(
    sorted_values: np.ndarray, weights: np.ndarray, q: float | np.ndarray
) -> np.ndarray:
    """Return the first value at which the cumulative weight reaches the fraction ``q`` of the total."""
    cumulative = np.cumsum(weights)
    return sorted_values[np.searchsorted(cumulative, q * cumulative[-1])]


def _initialise_fit(settings: BoostingSettings) -> FitCoroutine:
    """Compute the bins and base prediction. Return the initial training state and the total row weight."""
    keys, totals = yield ShardRequest(Shard.value_counts)
    values = (keys & ~_TALLY_BITS).view(np.float64)
    column_indices = keys & _TALLY_BITS
    if not np.isfinite([values, totals]).all():
        raise ValueError("a predictor, target or weight is not a finite number")
    order = np.lexsort((values, column_indices))
    segments = np.split(order, np.flatnonzero(np.diff(column_indices[order])) + 1)
    *value_counts, (targets, counts), (_, weights) = (
        (values[segment], totals[segment]) for segment in segments
    )
    base = _weighted_quantile(
        targets, weights if weights.any() else counts, settings.quantile
    )
    # An extreme quantile of a small leaf can be an outlier, so cap each step at the target's typical spread.
    by_distance = np.argsort(np.abs(targets - base), kind="stable")[1:]
    max_step = (
        _weighted_quantile(
            np.abs(targets - base)[by_distance], counts[by_distance], 0.9
        )
        if len(by_distance)
        else 1.0
    )
    bins = _Bins(value_counts, settings.max_bins)
    return _FitState(settings, bins, float(_quantise(base)), max_step), weights.sum()


def _best_splits(
    weight: np.ndarray, gradient: np.ndarray, feature: np.ndarray, min_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split (the last bin to go left) and its gain, from histograms of shape (nodes, bins)."""
    left_weight = weight.cumsum(axis=1, dtype=float)
    left_gradient = gradient.cumsum(axis=1, dtype=float)
    n_features = feature[-1] + 1
    total_weight = left_weight[:, -1:] / n_features
    total_gradient = left_gradient[:, -1:] / n_features
    # Centred gradients sum to zero over each predictor's bins, so the cumulative sum resets between predictors.
    left_gradient -= left_weight * (total_gradient / np.maximum(total_weight, 1e-12))
    left_weight -= total_weight * feature
    weight_product = left_weight * (total_weight - left_weight)
    # The product of the left and right weights reaches this bound only if both are at least min_weight.
    is_valid = weight_product >= np.maximum(
        min_weight * np.maximum(total_weight - min_weight, min_weight), 1e-6
    )
    gain = np.divide(
        np.square(left_gradient),
        weight_product,
        out=np.zeros_like(weight_product),
        where=is_valid,
    )
    return gain.argmax(axis=1), gain.max(axis=1) * total_weight[:, 0]


def _grow_tree(progress: _FitState) -> FitCoroutine:
    """Choose the splits of the next tree level by level, and return the gain of each node."""
    settings = progress.settings
    feature = progress.bins.feature
    gains = []
    n_first_feature_bins = np.searchsorted(feature, 1)
    can_split = np.ones(1, bool)
    for level in range(settings.depth):
        histograms = yield ShardRequest(
            Shard.split_histograms, progress, 2 * len(feature) << level
        )
        weight, signed_weight = histograms.reshape(2, -1, len(feature))
        # Skip nodes with too little weight for two leaves, and nodes whose parent did not split.
        nodes = (
            can_split
            & (
                weight[:, :n_first_feature_bins].sum(axis=1)
                >= 2 * settings.min_leaf_weight
            )
        ).nonzero()[0]
        cut = np.zeros(len(weight), np.intp)
        gain = np.zeros(len(weight))
        if len(nodes):
            # The gradient is half the residual's sign, plus a constant that does not affect the gain.
            gradient = signed_weight[nodes] * 0.5
            cut[nodes], gain[nodes] = _best_splits(
                weight[nodes], gradient, feature, settings.min_leaf_weight
            )
        has_split = gain > 1e-9
        can_split = has_split.repeat(2)
        progress.levels.append(np.where(has_split, cut, len(feature) - 1))
        gains.append(gain * has_split)
    return np.concatenate(gains)


def compute_level_histograms(
    samples: Iterable[Sample], progress: _FitState
) -> list[np.ndarray]:
    """Compute the summed :meth:`Shard.split_histograms` for each level of the next tree from all shards' samples."""
    bins, *weights = map(np.concatenate, zip(*samples))
    tree_state = _ShardTreeState(
        np.ascontiguousarray(bins.T),
        slice(None),
        bins,
        weights,
        np.zeros(len(bins), np.intp),
    )
    coroutine = _grow_tree(replace(progress, levels=[]))
    histograms = []
    for _ in range(progress.settings.depth):
        request = coroutine.send(histograms[-1] if histograms else None)
        histograms.append(tree_state.split_histograms(request.progress))
    return histograms


def _fit_leaf_values(progress: _FitState) -> FitCoroutine:
    """Fit the leaf values of the newly grown tree, and return the reduction in out-of-bag loss."""
    q = progress.settings.quantile
    residuals = np.linspace(-1, 1, 2 * RESIDUAL_CELLS + 1) * progress.longest_step
    size = 2 * len(residuals) << progress.settings.depth
    histograms = yield ShardRequest(Shard.residual_histograms, progress, size)
    out_of_bag, in_bag = histograms.reshape(2, -1, len(residuals))
    non_empty = in_bag.any(axis=1)
    leaves = np.zeros(len(in_bag))
    cumulative = in_bag[non_empty].cumsum(axis=1)
    steps = residuals[(cumulative >= q * cumulative[:, -1:]).argmax(axis=1)]
    leaves[non_empty] = _quantise(progress.settings.learning_rate * steps)
    progress.cuts.append(np.concatenate(progress.levels))
    progress.leaves.append(leaves)
    progress.levels.clear()
    new_residuals = residuals - leaves[non_empty, None]
    return (
        out_of_bag[non_empty]
        * (
            residuals * (q - (residuals < 0))
            - new_residuals * (q - (new_residuals < 0))
        )
    ).sum()


def fit_coroutine(settings: BoostingSettings) -> FitCoroutine:
    """Fit an ensemble. Return it with each predictor's total gain and the weighted MAE (None if total weight is zero)."""
    progress, total_weight = yield from _initialise_fit(settings)
    gains, improvements = [], []
    for _ in range(settings.max_rounds):
        gains.append((yield from _grow_tree(progress)))
        improvements.append((yield from _fit_leaf_values(progress)))
        recent_improvement = sum(improvements[-settings.patience :])
        if len(
            improvements
        ) >= settings.patience and recent_improvement <= settings.tolerance * sum(
            improvements
        ):
            break
    ensemble = progress.ensemble()
    feature_gains = np.bincount(
        ensemble.split_features.ravel(), np.ravel(gains), progress.bins.feature[-1] + 1
    )
    total_error = (yield ShardRequest(Shard.error_sums, progress, 2)).sum()
    return ensemble, feature_gains, total_error / total_weight if total_weight else None


def run_fit(coroutine: FitCoroutine, dataset: ShardedDataset) -> Any:
    """Run a fit coroutine to completion, evaluating its requests on ``dataset``, and return its result."""
    response = None
    while True:
        try:
            request = coroutine.send(response)
        except StopIteration as stop:
            return stop.value
        response = (
            dataset.total(request.put_to, request.size)
            if request.size
            else dataset.tally(request.put_to)
        )


def fit_ensemble(
    dataset: ShardedDataset, settings: BoostingSettings
) -> tuple[Ensemble, np.ndarray, float | None]:
    """Fit an ensemble on ``dataset``; see :func:`fit_coroutine` for the return values."""
    return run_fit(fit_coroutine(settings), dataset)


def predict(ensemble: Ensemble, columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the prediction for each row."""
    return predict_from_leaf_masks(
        ensemble,
        [
            lookup_leaf_masks(ensemble, feature, column)
            for feature, column in enumerate(columns)
        ],
    )


def lookup_leaf_masks(
    ensemble: Ensemble, feature: int, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one predictor's masks from :func:`build_leaf_masks`, and the mask index for each of its values."""
    thresholds, masks = build_leaf_masks(ensemble, feature)
    return masks, np.searchsorted(thresholds, values, side="right")


def predict_from_leaf_masks(
    ensemble: Ensemble, mask_lookups: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the prediction for each row, given the :func:`lookup_leaf_masks` results for all predictors."""
    predictions = np.empty(len(mask_lookups[0][1]))
    for start in range(0, len(predictions), _ROWS_PER_BLOCK):
        block = slice(start, start + _ROWS_PER_BLOCK)
        reachable_leaves = reduce(
            np.bitwise_and,
            (masks.take(indices[block], axis=0) for masks, indices in mask_lookups),
        )
        predictions[block] = sum_leaf_values(ensemble, reachable_leaves)
    return predictions


def build_leaf_masks(ensemble: Ensemble, feature: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one predictor's sorted thresholds, and bitmasks of the reachable leaves for each interval they define.

    Going right at a node rules out the leaves of its left subtree. A row's exit leaf is the first one that is
    reachable under all predictors (Lucchese et al., "QuickScorer", 2015), so no tree traversal is needed.
    """
    n_trees, n_leaves = ensemble.leaf_values.shape
    tree, node = np.nonzero(
        (ensemble.split_features == feature) & np.isfinite(ensemble.split_thresholds)
    )
    thresholds, rank = np.unique(
        ensemble.split_thresholds[tree, node], return_inverse=True
    )
    level = np.log2(node + 1).astype(int)
    n_left = (n_leaves >> (level + 1)).astype(np.uint64)
    first_left = (node + 1 - (1 << level)).astype(np.uint64) * 2 * n_left
    masks = np.full(
        (len(thresholds) + 1, n_trees), np.iinfo(np.uint64).max, dtype=np.uint64
    )
    np.bitwise_and.at(masks, (rank + 1, tree), ~(((1 << n_left) - 1) << first_left))
    return thresholds, np.bitwise_and.accumulate(masks)


def sum_leaf_values(ensemble: Ensemble, reachable_leaves: np.ndarray) -> np.ndarray:
    """Return each row's prediction from its reachable-leaf bitmasks, an array of shape (rows, trees)."""
    n_trees, n_leaves = ensemble.leaf_values.shape
    one_based_leaf = np.bitwise_count(reachable_leaves ^ (reachable_leaves - 1))
    return ensemble.base + ensemble.leaf_values.take(
        one_based_leaf + (np.arange(n_trees) * n_leaves - 1)
    ).sum(axis=1)
