"""Exponential smoothing with a level and an additive seasonal offset for each hour of the day.

The recurrence is sequential, but it is linear in its 25 state values, so any range of rows can be reduced to a small
state transition matrix. Composing these matrices gives each range its exact starting state, and all ranges can then run
in parallel. Spark does this across the blocks of a long series, and NumPy across the chunks of each block.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, sqrt, try_divide, when

from hourwatt.functions.scoring import PRICE_FLOOR
from hourwatt.operators.features import TEST, in_split, with_splits
from hourwatt.operators.groups import union_all
from hourwatt.operators.series import BLOCK_COLUMN, PER_SUBSYSTEM, SeriesSpec
from hourwatt.session import materialize_as_parquet

_HOURS_PER_DAY = 24
_STATE_SIZE = _HOURS_PER_DAY + 1
_OFFSET_RATE = 0.1
_MAX_LANES = 128
_SORT_KEYS = [("ts", "ascending"), ("row_id", "ascending")]
_ERROR_SUMS_SCHEMA = "subsystem_id bigint, block int, alpha_percent int, n bigint, absolute double, squared double, level double"


def smoothing_errors(
    panel_df: DataFrame, alpha_percents: Sequence[int] = (20, 50, 80)
) -> DataFrame:
    """Compute the test errors of the floored forecasts and the ``final_level`` per subsystem and smoothing factor."""
    series = PER_SUBSYSTEM.measured(panel_df)
    derived_columns = F.hour("ts").alias("hour"), when(
        in_split(TEST), col("target")
    ).alias("target")
    blocks_df = with_splits(panel_df, series).select(
        *series.groups, "ts", "row_id", "price", *derived_columns
    )
    return (
        _with_starting_states(blocks_df, series, alpha_percents)
        .groupBy(*series.groups)
        .applyInArrow(
            lambda block: _compute_error_sums(block, alpha_percents), _ERROR_SUMS_SCHEMA
        )
        .groupBy("subsystem_id", "alpha_percent")
        .agg(
            F.sum("n").alias("n_test"),
            try_divide(F.sum("absolute"), F.sum("n")).alias("mae"),
            sqrt(try_divide(F.sum("squared"), F.sum("n"))).alias("rmse"),
            max_by("level", "block").alias("final_level"),
        )
        .filter("n_test > 0")
    )


def _with_starting_states(
    blocks_df: DataFrame, series: SeriesSpec, alpha_percents: Sequence[int]
) -> DataFrame:
    """Append one row to each block of a long series, holding the block's starting states in ``start``."""
    if series.blocks == 1:
        return blocks_df.withColumn("start", lit(None).cast("array<double>"))
    blocks_df = materialize_as_parquet(blocks_df)
    long_series_blocks = blocks_df.filter(series.is_long).groupBy(*series.groups)
    transitions_df = long_series_blocks.applyInArrow(
        lambda block: _compute_transition_matrices(block, alpha_percents),
        f"subsystem_id bigint, {BLOCK_COLUMN} int, first_price double, effect array<double>",
    )
    sorted_df = transitions_df.repartition("subsystem_id").sortWithinPartitions(
        "subsystem_id", BLOCK_COLUMN
    )
    start_states_df = sorted_df.mapInArrow(
        _propagate_starting_states,
        f"subsystem_id bigint, {BLOCK_COLUMN} int, start array<double>",
    )
    return union_all([blocks_df, start_states_df]).repartitionById(
        series.blocks, BLOCK_COLUMN
    )


class _VectorizedSmoother:
    """Smooths a sorted block in contiguous chunks (lanes), vectorising each step across all lanes and alphas.

    A state vector holds the seasonal offsets, the level and a constant 1, so any sequence of updates is a single matrix.
    """

    def __init__(self, block: pa.Table, alpha_percents: Sequence[int]):
        n_lanes = min(math.isqrt(len(block)), _MAX_LANES)
        self.n_rows = len(block)
        self.lane = np.arange(n_lanes)
        self.rates = np.array(alpha_percents)[:, None] / 100
        columns = (
            block["price"].to_numpy(),
            block["hour"].to_numpy(),
            np.ones(len(block)),
        )
        self.steps = [
            np.pad(values, (0, -len(block) % n_lanes)).reshape(n_lanes, -1).T
            for values in columns
        ]

    def effects(self) -> np.ndarray:
        """Return the transition matrix from starting state to final state for each lane and alpha."""
        transitions = np.tile(
            np.eye(_STATE_SIZE + 1), (len(self.lane), len(self.rates), 1, 1)
        )
        for step in zip(*self.steps):
            self._advance(transitions, *step)
        return transitions

    def run(self, start_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every row's forecasts and the final levels, given the block's starting state for each alpha."""
        lane_states = accumulate(
            self.effects()[:-1],
            lambda state, transition: transition @ state,
            initial=start_states[:, :, None],
        )
        states = np.array(list(lane_states))
        forecasts = []
        for price, hour, valid_mask in zip(*self.steps):
            self._advance(states, price, hour, valid_mask)
            forecasts.append(
                states[:, :, _HOURS_PER_DAY]
                + states[self.lane, :, (hour + 1) % _HOURS_PER_DAY]
            )
        return (
            np.stack(forecasts, axis=1).reshape(-1, len(self.rates))[: self.n_rows],
            states[-1, :, _HOURS_PER_DAY, 0],
        )

    def _advance(
        self,
        states: np.ndarray,
        price: np.ndarray,
        hour: np.ndarray,
        valid_mask: np.ndarray,
    ) -> None:
        level = states[:, :, _HOURS_PER_DAY]
        constant = states[:, :, _STATE_SIZE]
        error = (
            price[:, None, None] * constant - level - states[self.lane, :, hour]
        ) * valid_mask[:, None, None]
        level += error * self.rates
        states[self.lane, :, hour] += error * _OFFSET_RATE


def _compute_transition_matrices(
    block: pa.Table, alpha_percents: Sequence[int]
) -> pa.Table:
    """Compute the matrix that maps the block's starting state to its final state, for each alpha."""
    block = block.sort_by(_SORT_KEYS)
    transitions = reduce(
        np.matmul, _VectorizedSmoother(block, alpha_percents).effects()[::-1]
    )
    first_row = (
        block.select(["subsystem_id", BLOCK_COLUMN, "price"])
        .rename_columns({"price": "first_price"})
        .slice(0, 1)
    )
    return first_row.append_column("effect", pa.array([transitions.ravel()]))


def _propagate_starting_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Chain the transition matrices to get each block's starting states. Input must be sorted by subsystem and block."""
    current_subsystem_id = states = None
    for batch in batches:
        start_states = []
        for subsystem_id, _, first_price, flat_transitions in zip(*batch.columns):
            transitions = flat_transitions.values.to_numpy().reshape(
                -1, _STATE_SIZE + 1, _STATE_SIZE + 1
            )
            if subsystem_id != current_subsystem_id:
                current_subsystem_id = subsystem_id
                states = _initial_states(first_price, len(transitions))
            start_states.append(states.ravel())
            states = np.einsum("rij,rj->ri", transitions, states)
        yield batch.select(["subsystem_id", BLOCK_COLUMN]).append_column(
            "start", pa.array(start_states, pa.list_(pa.float64()))
        )


def _initial_states(first_price: pa.Scalar, n_alphas: int) -> np.ndarray:
    return np.array([[0.0] * _HOURS_PER_DAY + [first_price.as_py(), 1.0]] * n_alphas)


def _compute_error_sums(group: pa.Table, alpha_percents: Sequence[int]) -> pa.Table:
    """Smooth one block and sum its test errors. Initialise from the ``start`` row if present, else the first price."""
    block = group.filter(group["start"].is_null()).sort_by(_SORT_KEYS)
    n_alphas = len(alpha_percents)
    propagated_states = group["start"].drop_null().to_pylist()
    start_states = (
        np.reshape(propagated_states, (n_alphas, -1))
        if propagated_states
        else _initial_states(block["price"][0], n_alphas)
    )
    forecasts, levels = _VectorizedSmoother(block, alpha_percents).run(start_states)
    is_test = block["target"].is_valid().to_numpy()
    errors = block["target"].drop_null().to_numpy()[:, None] - np.maximum(
        forecasts[is_test], PRICE_FLOOR
    )
    return pa.table(
        {
            "subsystem_id": pa.repeat(block["subsystem_id"][0], n_alphas),
            "block": np.full(
                n_alphas,
                block[BLOCK_COLUMN][0].as_py() if propagated_states else 0,
                np.int32,
            ),
            "alpha_percent": np.array(alpha_percents, np.int32),
            "n": np.full(n_alphas, len(errors)),
            "absolute": np.abs(errors).sum(axis=0),
            "squared": np.square(errors).sum(axis=0),
            "level": levels,
        }
    )
