"""Gradient-boosted tree model: inference on DataFrames and model persistence."""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from hourwatt.errors import ModelMismatchError
from hourwatt.functions.scoring import floored
from hourwatt.operators.features import FEATURE_COLUMNS, feature_array
from hourwatt.session import create_local_df
from hourwatt.sources.table import Table

MODEL_SCHEMA = (
    "inputs array<string>, settings string, best_round int, n_train bigint, n_validation bigint, "
    "train_rmse array<double>, validation_rmse array<double>, base double, edges array<array<double>>, "
    "split_inputs array<array<smallint>>, cuts array<array<smallint>>, "
    "leaf_values array<array<double>>, leaf_rows array<array<bigint>>"
)

# Nodes in a tree's first five levels are evaluated with vectorised column comparisons.
_TOP_NODES = 31
# Trees of up to six levels are traversed on bit-packed rows, in batches sized to fit in the CPU cache.
_PACKED_NODES = 63
_BATCH_BITS = 1 << 22
_DIGIT_BITS = 4
_ARRAY_DTYPES = {
    "edges": float,
    "split_inputs": np.uint8,
    "cuts": np.uint8,
    "leaf_values": float,
    "leaf_rows": np.int64,
}


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. See ``hourwatt.models.boosting`` for ``overlap``; 0 grows trees sequentially."""

    max_rounds: int = 500
    learning_rate: float = 0.03
    max_depth: int = 6
    row_share: float = 0.8
    input_share: float = 0.8
    patience: int = 30
    seed: int = 42
    leaf_penalty: float = 1.0
    overlap: float = 0.45

    def __post_init__(self):
        if not 1 <= self.max_depth <= 8:
            raise ValueError("max_depth must be between 1 and 8")
        if (
            min(
                self.max_rounds,
                self.learning_rate,
                self.row_share,
                self.input_share,
                self.leaf_penalty,
            )
            <= 0
        ):
            raise ValueError(
                "rounds, learning rate, sampling shares and leaf penalty must be positive"
            )


DEFAULT_SETTINGS = BoostingSettings()


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """A fitted ensemble truncated at the best round, with the RMSE history of all training rounds.

    ``edges`` has one row per feature, and the other arrays one per tree; see ``encode`` and ``find_leaves``.
    """

    inputs: tuple[str, ...]
    settings: BoostingSettings
    n_train: int
    n_validation: int
    train_rmse: list[float]
    validation_rmse: list[float]
    base: float
    edges: np.ndarray
    split_inputs: np.ndarray
    cuts: np.ndarray
    leaf_values: np.ndarray
    leaf_rows: np.ndarray

    @property
    def best_round(self) -> int:
        return len(self.leaf_values) - 1

    def sum_over_trees(
        self, features: np.ndarray, values_by_leaf: np.ndarray
    ) -> np.ndarray:
        """Sum ``values_by_leaf[tree, leaf]`` over the leaves that each row of ``features`` is assigned to."""
        packed_rows = PackedRows(encode(features, self.edges))
        totals = np.zeros((len(features), *values_by_leaf.shape[2:]))
        for leaves, values in zip(
            packed_rows.leaves(self.split_inputs, self.cuts), values_by_leaf
        ):
            totals += values.take(leaves, axis=0)
        return totals

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the raw prediction for each row of ``features``, without the price floor."""
        return self.base + self.sum_over_trees(features, self.leaf_values)

    def prediction(self, features: Column | None = None) -> Column:
        """Return the raw prediction column, computed from the ``features`` array or, by default, the feature columns."""

        @arrow_udf("double")
        def boosted_trees(rows: pa.Array) -> pa.Array:
            return pa.array(self.predict(as_matrix(rows, len(self.inputs))))

        return boosted_trees(
            feature_array(self.inputs) if features is None else features
        )

    def to_record(self) -> dict:
        """Serialise the model to a record matching ``MODEL_SCHEMA``."""
        return {
            "inputs": list(self.inputs),
            "settings": json.dumps(asdict(self.settings)),
            "best_round": self.best_round,
            "n_train": self.n_train,
            "n_validation": self.n_validation,
            "train_rmse": self.train_rmse,
            "validation_rmse": self.validation_rmse,
            "base": self.base,
            **{name: getattr(self, name).tolist() for name in _ARRAY_DTYPES},
        }

    @classmethod
    def from_record(cls, record: dict) -> Self:
        """Deserialise a ``MODEL_SCHEMA`` record. Raises ``ModelMismatchError`` if the feature columns don't match."""
        if tuple(record["inputs"]) != FEATURE_COLUMNS:
            raise ModelMismatchError(
                f"the stored model takes {record['inputs']}, but the feature table gives {list(FEATURE_COLUMNS)}"
            )
        passthrough_fields = (
            "n_train",
            "n_validation",
            "train_rmse",
            "validation_rmse",
            "base",
        )
        return cls(
            inputs=FEATURE_COLUMNS,
            settings=BoostingSettings(**json.loads(record["settings"])),
            **{name: record[name] for name in passthrough_fields},
            **{
                name: np.array(record[name], dtype)
                for name, dtype in _ARRAY_DTYPES.items()
            },
        )


def encode(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Quantise values to one-byte codes, indexed by feature and row. A code counts the bin edges below the value."""
    return np.array(list(map(np.searchsorted, edges, features.T)), np.uint8)


def find_leaves(
    codes: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index in a complete binary tree.

    Node i routes a row to 2i + 2 if its code exceeds the threshold, and to 2i + 1 otherwise. Comparing whole byte
    columns is much faster than per-row lookups, but the node count doubles with each level. Below the top levels, each
    row is therefore evaluated only at its current node.
    """
    leaves = _find_top_leaves(
        codes, split_features[:_TOP_NODES], thresholds[:_TOP_NODES]
    )
    level_start, n_rows = _TOP_NODES, codes.shape[1]
    while level_start < len(thresholds):
        nodes = leaves.astype(np.intp)
        flat_indices = (split_features[level_start:].astype(np.intp) * n_rows).take(
            nodes
        )
        flat_indices += np.arange(n_rows)
        leaves = (
            leaves
            + leaves
            + (codes.take(flat_indices) > thresholds[level_start:].take(nodes)).view(
                np.uint8
            )
        )
        level_start = 2 * level_start + 1
    return leaves


def _find_top_leaves(
    codes: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Resolve leaf indices bottom-up, evaluating every node on every row to select one of its children's results."""
    if not len(thresholds):
        return np.zeros(codes.shape[1], np.uint8)

    def goes_right(width: int) -> np.ndarray:
        level = slice(width - 1, 2 * width - 1)
        return (
            codes.take(split_features[level], axis=0) > thresholds[level, None]
        ).view(np.uint8)

    n_leaves = len(thresholds) + 1
    subtree_leaves = goes_right(n_leaves // 2)
    while len(subtree_leaves) > 1:
        left = subtree_leaves[::2]
        delta = subtree_leaves[1::2] + n_leaves // len(subtree_leaves)
        delta -= left
        delta *= goes_right(len(left))
        subtree_leaves = np.add(delta, left, out=delta)
    return subtree_leaves[0]


class PackedRows:
    """A range-encoded bitmap index over the low and high 4-bit digits of the feature codes, reused across trees."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.low, self.high = (
            self._at_least(lowest_bit) for lowest_bit in (0, _DIGIT_BITS)
        )

    def _at_least(self, lowest_bit: int) -> np.ndarray:
        """Build row bitmaps for ``digit >= value``, ordered by value (0 to 16) and then by feature."""
        bitmaps = np.zeros((2, len(self.codes), -(-self.codes.shape[1] // 8)), np.uint8)
        bitmaps[0] = 0xFF
        for bit in range(lowest_bit, lowest_bit + _DIGIT_BITS):
            is_set = np.packbits(self.codes & (1 << bit), axis=1)
            bitmaps = np.concatenate([bitmaps[:-1] | is_set, bitmaps & is_set])
        return np.concatenate(bitmaps)

    def leaves(
        self, split_features: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each tree's leaf indices, as in ``find_leaves``. All trees must have the same depth."""
        n_trees, n_nodes = thresholds.shape
        if n_nodes > _PACKED_NODES:
            yield from (
                find_leaves(self.codes, *tree)
                for tree in zip(split_features, thresholds)
            )
            return
        batch_size = max(1, _BATCH_BITS // max(1, n_nodes * self.codes.shape[1]))
        for start in range(0, n_trees, batch_size):
            yield from self._walked(
                split_features[start : start + batch_size],
                thresholds[start : start + batch_size],
            )

    def _walked(self, split_features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Traverse a batch of trees top-down, splitting each node's row bitmap between its children."""
        leaves = np.zeros((len(thresholds), self.codes.shape[1]), np.uint8)
        high, low = np.divmod(thresholds.astype(np.intp), 1 << _DIGIT_BITS)
        n_features = len(self.codes)
        node_masks = np.uint8(0xFF)
        high = high * n_features + split_features
        low = (low + 1) * n_features + split_features
        for depth in range(thresholds.shape[1].bit_length()):
            level = np.s_[:, (1 << depth) - 1 : (2 << depth) - 1]
            right = self.low.take(low[level], axis=0)
            right &= self.high.take(high[level], axis=0)
            right |= self.high.take(high[level] + n_features, axis=0)
            right &= node_masks
            leaves += leaves
            leaves += np.unpackbits(
                np.bitwise_or.reduce(right, axis=1), axis=1, count=leaves.shape[1]
            )
            if 2 << depth < thresholds.shape[1]:
                child_masks = np.empty(
                    (len(right), 2 << depth, right.shape[2]), np.uint8
                )
                np.bitwise_xor(node_masks, right, out=child_masks[:, ::2])
                child_masks[:, 1::2] = right
                node_masks = child_masks
        return leaves


def as_matrix(rows: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix."""
    return pc.list_flatten(rows).to_numpy().reshape(-1, width)


def score(df: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """Add ``raw_prediction`` and the floored ``prediction``. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        df = df.filter(lit(False)).withColumn(
            "raw_prediction", lit(None).cast("double")
        )
    else:
        df = df.withColumn("raw_prediction", model.prediction())
    return df.withColumn("prediction", floored(col("raw_prediction")))


class ModelStore:
    """Persists the published model, with its settings, feature order and best round, in a one-row Parquet table."""

    def __init__(self, spark: SparkSession, store: str):
        self.table = Table(spark, f"{store}/model")

    def exists(self) -> bool:
        """Return whether a model has been published."""
        return self.table.exists()

    def publish(self, model: BoostedTrees, batch_id: int | None = None) -> None:
        """Overwrite the published model with ``model``."""
        self.table.overwrite(
            create_local_df(
                self.table.spark, [model.to_record().values()], MODEL_SCHEMA
            ),
            batch_id,
        )

    def load(self) -> BoostedTrees | None:
        """Load the published model and validate its feature order. Return None if no model has been published."""
        return (
            BoostedTrees.from_record(self.table.read().first().asDict())
            if self.exists()
            else None
        )
