"""Tests that trees in the same boosting pass reuse intermediate results."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from hourwatt.models import histograms
from hourwatt.models.ensemble import DEFAULT_SETTINGS
from hourwatt.models.histograms import SHARD_ROWS, TrainingPass, Shard, Tree
from hourwatt.operators.features import FEATURE_COLUMNS

ROOT_TREES = [
    Tree.root(tree_index, len(FEATURE_COLUMNS), DEFAULT_SETTINGS)
    for tree_index in range(15)
]


def generate_random_shard(n_rows):
    rng = np.random.default_rng(n_rows)
    codes = rng.integers(0, 249, (len(FEATURE_COLUMNS), n_rows), np.uint8)
    return Shard(
        True,
        codes,
        rng.normal(0, 2**20, n_rows),
        rng.integers(0, 2**32, n_rows, np.uint32),
    )


def count_scanned_rows(bincount_spy):
    return sum(len(call.args[0]) for call in bincount_spy.call_args_list)


@pytest.mark.parametrize("n_rows", [3, 700, SHARD_ROWS])
def test_new_trees_scan_only_out_of_sample_rows(n_rows):
    shard = generate_random_shard(n_rows)
    with patch.object(np, "bincount", wraps=np.bincount) as per_tree_spy:
        expected = [
            tree.histogram(
                shard, np.zeros(n_rows, np.uint8), DEFAULT_SETTINGS.row_share
            )
            for tree in ROOT_TREES
        ]
    with patch.object(np, "bincount", wraps=np.bincount) as shared_pass_spy:
        _, *actual = dict(
            TrainingPass([], [], ROOT_TREES, DEFAULT_SETTINGS).scan([shard])
        ).values()
    assert np.array_equal(actual, expected)
    assert count_scanned_rows(shared_pass_spy) < count_scanned_rows(per_tree_spy) / 2


def test_trees_with_same_offset_share_bins():
    split = {
        "inputs": np.uint8([0]),
        "cuts": np.uint8([99]),
        "values": np.array([-1.0, 1.0]),
    }
    trees = [replace(tree, **split) for tree in ROOT_TREES]
    with patch.object(histograms, "_bins", wraps=histograms._bins) as bins_spy:
        assert len(
            list(
                TrainingPass([], [], trees, DEFAULT_SETTINGS).scan(
                    [generate_random_shard(500)]
                )
            )
        ) == 1 + len(trees)
    assert bins_spy.call_count == len({tree.bin_offset for tree in trees})


def test_finished_and_growing_trees_share_packed_rows():
    with patch.object(
        histograms, "PackedRows", wraps=histograms.PackedRows
    ) as packed_rows_spy:
        list(
            TrainingPass(ROOT_TREES, ROOT_TREES, ROOT_TREES, DEFAULT_SETTINGS).scan(
                [generate_random_shard(500)]
            )
        )
    assert packed_rows_spy.call_count == 1


def test_trees_with_same_offset_share_joint_feature_cells():
    split = {
        "inputs": np.uint8([0]),
        "cuts": np.uint8([99]),
        "values": np.array([-1.0, 1.0]),
        "bin_offset": 3,
    }
    trees = [replace(tree, **split) for tree in ROOT_TREES]
    with patch.object(
        histograms, "_joint_cells", wraps=histograms._joint_cells
    ) as joint_cells_spy:
        list(
            TrainingPass([], [], trees, DEFAULT_SETTINGS).scan(
                [generate_random_shard(SHARD_ROWS)]
            )
        )
    assert (
        0
        < joint_cells_spy.call_count
        < sum(len(tree.candidates) // 2 for tree in trees) / 2
    )


def test_residuals_are_clipped_after_applying_earlier_trees():
    shard = generate_random_shard(SHARD_ROWS)._replace(residual=np.zeros(SHARD_ROWS))
    tree = replace(
        ROOT_TREES[0],
        inputs=np.uint8([0]),
        cuts=np.uint8([99]),
        values=np.array([-(2.0**23), 2.0**23]),
    )
    expected = tree.histogram(
        histograms.apply_trees(shard, [tree]), np.uint8(shard.codes[0] > 99), 0.8
    )
    assert np.array_equal(
        dict(TrainingPass([], [], [tree, tree], DEFAULT_SETTINGS).scan([shard]))[2],
        expected,
    )
