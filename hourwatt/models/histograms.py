"""Task-side logic for a boosting pass: aggregate residuals into histograms and find the best splits.

All values summed across tasks are integers, so the totals and the resulting model are deterministic regardless of
partitioning or task retries.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np

from hourwatt.functions.cells import BUCKETS_PER_LOG_UNIT
from hourwatt.models.ensemble import PackedRows, BoostingSettings
from hourwatt.operators.features import FEATURE_COLUMNS

# Each feature is encoded as one byte, its rank among 248 quantile edges. Each tree merges 8 adjacent codes into one of
# 32 bins using its own offset, so the ensemble keeps the full resolution at an eighth of the histogram size.
_NUM_EDGES = 248
_NUM_BINS = 32
_CODES_PER_BIN = 8
# Residuals are scaled to units of about a millionth of the target's range. With these limits a bin's row count and
# residual sum can be packed losslessly into one double, so a single bincount computes both.
SHARD_ROWS = 1 << 15
_UNIT_BITS = 20
_RESIDUAL_LIMIT = (1 << 21) - 1
_SUM_BITS = 37
_COUNT_INCREMENT = 1 << _SUM_BITS
# Sums of squared errors can overflow 64 bits, so they are stored as three digits with these place values.
_ERROR_PLACE_VALUES = np.array([2.0**40, 2.0**20, 1.0])
# Squared errors below this limit can be summed over a full shard without overflowing 64 bits.
_SAFE_SQUARE_LIMIT = 2.0**62 / SHARD_ROWS
# Correlated features populate few cells of a joint histogram, so those cells stay in the CPU cache. The pairing only
# affects performance, not the totals.
_PAIRED_INPUTS = [
    (FEATURE_COLUMNS.index(first), FEATURE_COLUMNS.index(second))
    for first, second in (
        ("price", "price_lag_1"),
        ("price_lag_2", "price_lag_3"),
        ("price_lag_24", "price_mean_24"),
        ("demand_lag_1", "demand_lag_2"),
        ("demand_lag_3", "demand_mean_24"),
        ("demand_lag_24", "demand_lag_168"),
        ("storage", "month"),
        ("inflow", "day_of_week"),
        ("hour", "is_weekend"),
    )
]
_ALL_BINS = np.ones(_NUM_BINS)


class Shard(NamedTuple):
    """Up to ``SHARD_ROWS`` training or validation rows: codes by feature and row, residuals, and row ID hashes."""

    is_train: bool
    codes: np.ndarray
    residual: np.ndarray
    draws: np.ndarray

    def cut(self, n_rows: int) -> Iterator["Shard"]:
        """Split into shards of at most ``n_rows`` consecutive rows."""
        for start in range(0, len(self.draws), n_rows):
            rows = slice(start, start + n_rows)
            yield Shard(
                self.is_train,
                self.codes[:, rows],
                self.residual[rows],
                self.draws[rows],
            )

    def mixed(self) -> "Shard":
        """Return a shuffled copy. Adjacent hours share bins, and consecutive updates to one bin stall the CPU."""
        order = _seeded_permutation(len(self.draws))
        return Shard(
            self.is_train,
            *(values.take(order, axis=-1, mode="wrap") for values in self[1:])
        )


@lru_cache(maxsize=4)
def _seeded_permutation(n_rows: int) -> np.ndarray:
    return np.random.default_rng(0).permutation(n_rows)


def concat_shards(shards: Sequence[Shard]) -> Shard:
    """Concatenate shards from the same split (training or validation)."""
    flags, *arrays = zip(*shards)
    return Shard(flags[0], *(np.concatenate(parts, axis=-1) for parts in arrays))


def quantile_edges(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute a feature's quantile edges from sorted ``log_bucket`` IDs and row counts. Edges lie between buckets."""
    quantiles = np.arange(1, _NUM_EDGES + 1) / (_NUM_EDGES + 1)
    upper_bounds = (
        cells[np.searchsorted(counts.cumsum(), quantiles * counts.sum())] + 0.5
    )
    return np.sign(upper_bounds) * np.expm1(np.abs(upper_bounds) / BUCKETS_PER_LOG_UNIT)


@dataclass(frozen=True, eq=False)
class Encoding:
    """Parameters for quantising features and scaling targets to residuals, fitted on the training rows only."""

    edges: np.ndarray
    base: float
    unit: float

    @classmethod
    def of(
        cls, edges: Sequence[Sequence[float]], target_range: float, target_mean: float
    ) -> Self:
        unit = 2.0 ** (math.frexp(target_range)[1] - _UNIT_BITS)
        return cls(np.array(edges), round(target_mean / unit) * unit, unit)

    def shards(
        self,
        codes: np.ndarray,
        target: np.ndarray,
        row_hashes: np.ndarray,
        is_train: np.ndarray,
        n_rows: int = SHARD_ROWS,
    ) -> Iterator[Shard]:
        """Split encoded features, targets and row ID hashes into training and validation shards, preserving order."""
        for flag in (True, False):
            rows = np.flatnonzero(is_train == flag)
            residual = (target[rows] - self.base) / self.unit
            yield from Shard(
                flag,
                codes.take(rows, axis=1),
                residual,
                row_hashes[rows].astype(np.uint32),
            ).cut(n_rows)


@dataclass(frozen=True, eq=False)
class Tree:
    """A complete binary tree that grows by one level per pass, with its own feature and row subsamples."""

    candidates: np.ndarray
    bin_offset: int
    row_seed: int
    inputs: np.ndarray
    cuts: np.ndarray
    values: np.ndarray
    rows: np.ndarray

    @classmethod
    def root(cls, round_no: int, n_features: int, settings: BoostingSettings) -> Self:
        """Create the initial, unsplit tree for a boosting round."""
        rng = np.random.default_rng([settings.seed, round_no])
        candidates = rng.choice(
            n_features, max(1, int(n_features * settings.input_share)), replace=False
        )
        return cls(
            candidates=np.sort(candidates),
            bin_offset=int(rng.integers(_CODES_PER_BIN)),
            row_seed=int(rng.integers(1 << 32)) | 1,
            inputs=np.empty(0, np.uint8),
            cuts=np.empty(0, np.uint8),
            values=np.zeros(1),
            rows=np.zeros(1, np.int64),
        )

    @property
    def depth(self) -> int:
        return len(self.cuts).bit_length()

    def left_out(self, shard: Shard, row_share: float) -> np.ndarray:
        """Return a mask of the out-of-bag rows, which are excluded from this tree's subsample."""
        return shard.draws * np.uint32(self.row_seed) > np.uint32(
            row_share * 0xFFFFFFFF
        )

    def take_off(self, residual: np.ndarray, leaves: np.ndarray) -> None:
        """Subtract leaf values from ``residual`` in place. Indices are always valid; wrap mode skips the bounds check."""
        residual -= self.values.take(leaves.astype(np.intp), mode="wrap")

    def histogram(
        self,
        shard: Shard,
        leaves: np.ndarray,
        row_share: float,
        bin_cache: dict | None = None,
        residual_bound: float = math.inf,
    ) -> np.ndarray:
        """Return row counts followed by residual sums, by candidate feature, leaf and bin, for the sampled rows.

        Calls on the same codes can share ``bin_cache``, which is keyed by bin offset. ``residual_bound`` is an upper
        bound on the absolute residuals.
        """
        bin_cache = {} if bin_cache is None else bin_cache
        if self.bin_offset not in bin_cache:
            bin_cache[self.bin_offset] = _BinnedRows(
                _bins(shard.codes, self.bin_offset)
            )
        # Assign out-of-bag rows to an extra leaf, which is dropped.
        leaves = np.maximum(
            leaves, self.left_out(shard, row_share).view(np.uint8) * len(self.values)
        )
        weights = _pack_weights(shard.residual, residual_bound)
        return _unpack_counts_and_sums(
            bin_cache[self.bin_offset].totals(
                self.candidates, leaves, len(self.values), weights
            )
        )

    def root_histogram(
        self, shard: Shard, totals_by_code: np.ndarray, row_share: float
    ) -> np.ndarray:
        """Compute ``histogram`` for an unsplit tree by subtracting the out-of-bag rows from ``totals_by_code``."""
        oob_rows = np.flatnonzero(self.left_out(shard, row_share))
        codes = np.array(
            [
                shard.codes[feature].take(oob_rows, mode="wrap")
                for feature in self.candidates
            ]
        )
        weights = _pack_weights(shard.residual.take(oob_rows, mode="wrap"))
        binned = _BinnedRows(
            dict(zip(self.candidates.tolist(), _bins(codes, self.bin_offset)))
        )
        oob_totals = binned.totals(
            self.candidates, np.zeros(len(oob_rows), np.uint8), 1, weights
        )
        bin_starts = np.maximum(
            np.arange(_NUM_BINS) * _CODES_PER_BIN - self.bin_offset, 0
        )
        return _unpack_counts_and_sums(
            np.add.reduceat(totals_by_code[self.candidates], bin_starts, axis=1)
            - oob_totals[:, 0]
        )

    def best_splits(self, histogram: np.ndarray, l2_penalty: float) -> np.ndarray:
        """Find the split that minimises each leaf's regularised squared error. If there is no gain, all rows go left.

        The result columns are the feature, threshold, left and right row counts, and left and right residual sums.
        """
        leaves = np.arange(len(self.values))
        left = (
            histogram.reshape(2, -1, len(leaves), _NUM_BINS)
            .cumsum(axis=3)
            .swapaxes(1, 2)
        )
        child_stats = np.empty((2, *left.shape))
        child_stats[0] = left
        child_stats = child_stats.reshape(2, 2, len(leaves), -1)
        np.subtract(child_stats[0, :, :, -1:], child_stats[0], out=child_stats[1])
        for counts, sums in child_stats:
            counts += l2_penalty
            sums *= sums
            sums /= counts
        scores = child_stats[0, 1] + child_stats[1, 1]
        best = scores.argmax(axis=1)
        best[scores[leaves, best] <= scores[:, -1]] = -1
        candidate_idx, last_bin = np.divmod(best, _NUM_BINS)
        splits = np.empty((len(leaves), 6), np.int64)
        splits[:, 0] = self.candidates[candidate_idx]
        splits[:, 1] = np.minimum(
            (last_bin + 1) * _CODES_PER_BIN - 1 - self.bin_offset, _NUM_EDGES
        )
        splits[:, 2::2] = left[:, leaves, candidate_idx, last_bin].T
        splits[:, 3::2] = left[:, :, -1, -1].T - splits[:, 2::2]
        return splits

    def deepened(self, splits: np.ndarray, settings: BoostingSettings) -> Self:
        """Return a copy of the tree grown by one level, using the output of ``best_splits``."""
        splits = splits.reshape(len(self.values), -1)
        counts = splits[:, 2:4].ravel()
        sums = splits[:, 4:6].ravel()
        return replace(
            self,
            inputs=np.append(self.inputs, splits[:, 0].astype(np.uint8)),
            cuts=np.append(self.cuts, splits[:, 1].astype(np.uint8)),
            values=settings.learning_rate * sums / (counts + settings.leaf_penalty),
            rows=counts,
        )


def _bins(codes: np.ndarray, offset: int) -> np.ndarray:
    bins = codes + offset
    bins //= _CODES_PER_BIN
    return bins


def _pack_weights(residual: np.ndarray, residual_bound: float = math.inf) -> np.ndarray:
    """Pack a count of one and the rounded residual into a single double per row."""
    weights = np.rint(residual)
    if (
        residual_bound > _RESIDUAL_LIMIT
        and max(weights.max(initial=0), -weights.min(initial=0)) > _RESIDUAL_LIMIT
    ):
        weights.clip(-_RESIDUAL_LIMIT, _RESIDUAL_LIMIT, out=weights)
    weights += _COUNT_INCREMENT
    return weights


def _unpack_counts_and_sums(totals: np.ndarray) -> np.ndarray:
    """Unpack summed ``_pack_weights`` values into row counts and residual sums."""
    histogram = np.empty((2, totals.size), np.int64)
    counts, sums = histogram
    sums[:] = totals.ravel()
    np.add(sums, _COUNT_INCREMENT // 2, out=counts)
    counts >>= _SUM_BITS
    sums -= counts << _SUM_BITS
    return histogram.ravel()


def _sum_weights_by_code(shard: Shard) -> np.ndarray:
    """Sum the packed weights of all rows by feature and code."""
    weights = _pack_weights(shard.residual)
    return np.array(
        [np.bincount(codes, weights, _NUM_EDGES + 1) for codes in shard.codes]
    )


class _BinnedRows:
    """Bin indices by feature and row. Joint histogram indices for ``_PAIRED_INPUTS`` are cached across trees."""

    def __init__(self, bins: np.ndarray | Mapping[int, np.ndarray]):
        self.bins = bins
        self.partners: dict[tuple[int, int], np.ndarray] = {}

    def totals(
        self, inputs: np.ndarray, leaves: np.ndarray, n_leaves: int, weights: np.ndarray
    ) -> np.ndarray:
        """Sum the weights by feature, leaf and bin, ignoring rows whose leaf index is ``n_leaves``.

        When it is cheaper, two features share one scan that builds a joint histogram, whose marginals are their totals.
        """
        totals = np.empty((len(inputs), n_leaves, _NUM_BINS))
        cells = np.empty(len(leaves), np.uint16)
        pending = dict(zip(inputs.tolist(), totals))
        leaf_offsets = leaves.astype(np.uint16) * _NUM_BINS
        if n_leaves * _NUM_BINS * _NUM_BINS <= min(len(weights), SHARD_ROWS):
            n_cells = n_leaves * _NUM_BINS * _NUM_BINS
            joint_offsets = leaf_offsets * _NUM_BINS
            for first, second in _pair_inputs(tuple(pending)):
                np.add(joint_offsets, self._cells(first, second), out=cells)
                joint = np.bincount(cells, weights, n_cells)[:n_cells]
                np.matmul(
                    joint.reshape(-1, _NUM_BINS),
                    _ALL_BINS,
                    out=pending.pop(first).ravel(),
                )
                np.matmul(
                    _ALL_BINS,
                    joint.reshape(-1, _NUM_BINS, _NUM_BINS),
                    out=pending.pop(second),
                )
        for feature, total in pending.items():
            np.add(leaf_offsets, self.bins[feature], out=cells)
            total[:] = np.bincount(cells, weights, total.size)[: total.size].reshape(
                total.shape
            )
        return totals

    def _cells(self, first: int, second: int) -> np.ndarray:
        cells = self.partners.get((first, second))
        if cells is None:
            cells = _joint_cells(self.bins[first], self.bins[second])
            if (first, second) in _PAIRED_INPUTS:
                self.partners[first, second] = cells
        return cells


def _joint_cells(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    cells = first.astype(np.uint16)
    cells *= _NUM_BINS
    cells += second
    return cells


@lru_cache(maxsize=1024)
def _pair_inputs(inputs: tuple[int, ...]) -> list[tuple[int, int]]:
    """Pair up features, starting with ``_PAIRED_INPUTS``. If the count is odd, one feature is omitted."""
    correlated_pairs = [pair for pair in _PAIRED_INPUTS if set(pair) <= set(inputs)]
    remaining = sorted(set(inputs).difference(*correlated_pairs))
    return [*correlated_pairs, *zip(remaining[::2], remaining[1::2])]


def _iter_tree_leaves(
    trees: Iterable[Tree], rows: PackedRows
) -> Iterator[tuple[Tree, np.ndarray]]:
    for _, same_depth_trees in groupby(trees, lambda tree: tree.depth):
        batch = list(same_depth_trees)
        split_features = np.array([tree.inputs for tree in batch])
        thresholds = np.array([tree.cuts for tree in batch])
        yield from zip(batch, rows.leaves(split_features, thresholds))


def apply_trees(
    shard: Shard, trees: Iterable[Tree], rows: PackedRows | None = None
) -> Shard:
    """Return a copy of the shard with the trees' predictions subtracted from its residuals, reusing ``rows`` if given."""
    residual = shard.residual.copy()
    for tree, leaves in _iter_tree_leaves(trees, rows or PackedRows(shard.codes)):
        tree.take_off(residual, leaves)
    return shard._replace(residual=residual)


@dataclass(frozen=True)
class TrainingPass:
    """One pass over the data, producing arrays that are aggregated by an integer key, the *slot*.

    Completed trees in ``unfolded`` are only applied to the residuals. Those in ``unscored`` are also evaluated, with
    their errors in slot 0. Slot n holds the histogram of the n-th ``growing`` tree, built from the residuals after
    applying all earlier trees in their current state.
    """

    unfolded: Sequence[Tree]
    unscored: Sequence[Tree]
    growing: Sequence[Tree]
    settings: BoostingSettings

    def scan(self, shards: Iterable[Shard]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard's partial aggregates, keyed by slot."""
        for source_shard in shards:
            rows = PackedRows(source_shard.codes)
            shard = apply_trees(source_shard, self.unfolded, rows)
            errors = np.zeros(
                (len(self.unscored), 2, len(_ERROR_PLACE_VALUES)), np.int64
            )
            for tree_idx, (tree, leaves) in enumerate(
                _iter_tree_leaves(self.unscored, rows)
            ):
                tree.take_off(shard.residual, leaves)
                errors[tree_idx, int(not shard.is_train)] = _squared_error_digits(
                    shard.residual
                )
            yield 0, errors.ravel()
            if shard.is_train:
                yield from enumerate(self._histograms(shard, rows), 1)

    @cached_property
    def _greatest_change(self) -> float:
        """Upper bound on the total change that the growing trees can make to a residual."""
        return sum(np.abs(tree.values).max() for tree in self.growing)

    def _histograms(self, shard: Shard, rows: PackedRows) -> Iterator[np.ndarray]:
        """Yield each growing tree's histogram. Unsplit trees predict zero, so consecutive ones reuse the same totals."""
        bin_cache = {}
        totals_by_code = None
        row_share = self.settings.row_share
        residual_bound = np.abs(shard.residual).max() + self._greatest_change
        for tree, leaves in _iter_tree_leaves(self.growing, rows):
            if tree.depth:
                totals_by_code = None
                yield tree.histogram(
                    shard, leaves, row_share, bin_cache, residual_bound
                )
                tree.take_off(shard.residual, leaves)
            else:
                totals_by_code = (
                    _sum_weights_by_code(shard)
                    if totals_by_code is None
                    else totals_by_code
                )
                yield tree.root_histogram(shard, totals_by_code, row_share)

    def conclusion(self, slot: int, total: np.ndarray) -> np.ndarray:
        """Finalise a slot's aggregate: return the best splits for a histogram, or the errors unchanged for slot 0."""
        return (
            self.growing[slot - 1].best_splits(total, self.settings.leaf_penalty)
            if slot
            else total
        )

    def outcome(
        self, slot_results: dict[int, np.ndarray]
    ) -> tuple[np.ndarray, list[Tree]]:
        """Return the evaluated trees' training and validation SSE, and the growing trees extended by one level."""
        grown_trees = [
            tree.deepened(slot_results[slot], self.settings)
            for slot, tree in enumerate(self.growing, 1)
        ]
        return (
            slot_results[0].reshape(-1, 2, len(_ERROR_PLACE_VALUES))
            * _ERROR_PLACE_VALUES
        ).sum(axis=2), grown_trees


def sum_by_slot(
    partial_sums: Iterable[tuple[int, np.ndarray]],
) -> dict[int, np.ndarray]:
    """Sum the partial aggregates by slot."""
    totals: dict[int, np.ndarray] = {}
    for slot, values in partial_sums:
        if slot in totals:
            totals[slot] += values
        else:
            totals[slot] = values.copy()
    return totals


def _squared_error_digits(residual: np.ndarray) -> list[int]:
    """Sum the rounded squared errors per place value. Errors are clipped to about a million times the target's range."""
    remainder = residual.clip(-_ERROR_PLACE_VALUES[0], _ERROR_PLACE_VALUES[0])
    sums = []
    np.rint(np.square(remainder, out=remainder), out=remainder)
    if remainder.max() < _SAFE_SQUARE_LIMIT:
        squares = remainder.astype(np.int64)
        total = squares.sum()
        upper = (squares >> 20).sum()
        top = (squares >> 40).sum()
        return [top, upper - (top << 20), total - (upper << 20)]
    for place_value in _ERROR_PLACE_VALUES:
        digits = np.floor(remainder / place_value)
        remainder -= digits * place_value
        sums.append(digits.astype(np.int64).sum())
    return sums
