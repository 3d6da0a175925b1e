"""Test gradient-boosted trees for correctness, early stopping, reproducibility and persistence."""

import tracemalloc
from dataclasses import replace
from glob import glob
from time import monotonic, sleep
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from hourwatt.errors import ModelMismatchError
from hourwatt.models import boosting
from hourwatt.models.backtest import Backtest
from hourwatt.models.boosting import DistributedTrainingSet, find_early_stopping_point
from hourwatt.models.ensemble import ModelStore, BoostingSettings, find_leaves
from hourwatt.models.histograms import SHARD_ROWS, TrainingPass, Shard, Tree
from hourwatt.operators.features import FEATURE_COLUMNS, model_rows
from hourwatt.session import materialize_as_parquet, materialize
from tests.support import rows_scanned, list_scratch_files

FAST_SETTINGS = BoostingSettings(max_rounds=40)


@pytest.fixture(scope="module")
def table():
    """Generate features with ten distinct values each and a target that depends on three of the features."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(-3, 7, (3000, len(FEATURE_COLUMNS))).astype(float),
        columns=FEATURE_COLUMNS,
    )
    target = (
        100
        + 8 * pdf["price"]
        + 3 * pdf["hour"] * (pdf["inflow"] > 1)
        + rng.normal(0, 2, len(pdf))
    )
    splits = np.repeat(["train", "validation", "test"], [2400, 300, 300])
    return pdf.assign(row_id=pdf.index, target=target, split=splits)


@pytest.fixture(scope="module")
def rows(spark, table):
    return materialize(spark.createDataFrame(table))


@pytest.fixture(scope="module")
def quick_model(rows):
    return DistributedTrainingSet(rows).fit(FAST_SETTINGS)


def get_features_and_target(table, split):
    split_pdf = table[table["split"] == split]
    return split_pdf[list(FEATURE_COLUMNS)].to_numpy(), split_pdf["target"].to_numpy()


def error(model, table, split):
    features, target = get_features_and_target(table, split)
    return np.sqrt(np.mean((model.predict(features) - target) ** 2))


def brute_force_tree(features, residual, depth):
    """Fit a greedy tree by exhaustive split search, with an L2 leaf penalty of 1, and return its fitted values."""

    def leaf_score(mask):
        return residual[mask].sum() ** 2 / (mask.sum() + 1)

    split_masks = [
        column <= value for column in features.T for value in np.unique(column)
    ]
    left_mask = max(split_masks, key=lambda mask: leaf_score(mask) + leaf_score(~mask))
    fitted = np.full(len(residual), residual.sum() / (len(residual) + 1))
    if depth and not left_mask.all():
        for mask in (left_mask, ~left_mask):
            fitted[mask] = brute_force_tree(features[mask], residual[mask], depth - 1)
    return fitted


def test_matches_reference_boosting_without_sampling_or_overlap(rows, table):
    settings = BoostingSettings(
        max_rounds=3,
        learning_rate=0.5,
        max_depth=3,
        row_share=1,
        input_share=1,
        overlap=0,
    )
    features, target = get_features_and_target(table, "train")
    expected = np.full(len(target), target.mean())
    for _ in range(3):
        expected += 0.5 * brute_force_tree(features, target - expected, 3)
    assert DistributedTrainingSet(rows).fit(settings).predict(
        features
    ) == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize(
    ("errors", "expected"),
    [([5, 4, 4, 4.5, 4.2, 1], (1, 4)), ([5, 4, 4, 4.5, 3], (4, None)), ([], (0, None))],
)
def test_early_stopping_counts_ties_as_no_improvement(errors, expected):
    assert find_early_stopping_point(errors, patience=3) == expected


def test_training_stops_30_rounds_after_best_round_and_keeps_best_model(rows, table):
    model = DistributedTrainingSet(rows).fit()
    assert (
        len(model.validation_rmse)
        == len(model.train_rmse)
        == model.best_round + 31
        < 500
    )
    assert np.argmin(model.validation_rmse) == model.best_round
    assert model.validation_rmse[model.best_round] == pytest.approx(
        error(model, table, "validation"), rel=1e-9
    )
    assert model.train_rmse[model.best_round] == pytest.approx(
        error(model, table, "train"), rel=1e-9
    )


def test_each_tree_subsamples_rows_and_features(quick_model):
    sample_fractions = quick_model.leaf_rows.sum(axis=1) / quick_model.n_train
    assert sample_fractions == pytest.approx(0.8, abs=0.03)
    assert len(set(sample_fractions)) > 10
    uses_price = (quick_model.split_inputs == FEATURE_COLUMNS.index("price")).any(
        axis=1
    )
    assert 0.6 < uses_price.mean() < 0.95


def test_validation_rows_do_not_leak_into_training(rows, quick_model):
    model = DistributedTrainingSet(rows.where("split = 'train'")).fit(FAST_SETTINGS)
    assert (model.best_round, model.validation_rmse) == (39, [])
    assert np.array_equal(model.leaf_values, quick_model.leaf_values)


def test_empty_and_single_row_training_sets(rows, table):
    assert DistributedTrainingSet(rows.where("split != 'train'")).fit() is None
    single_row_model = DistributedTrainingSet(rows.where("row_id IN (0, 2500)")).fit()
    assert single_row_model.best_round == 0
    assert single_row_model.predict(
        get_features_and_target(table, "test")[0]
    ) == pytest.approx(table["target"][0])


def test_model_store_round_trips_and_rejects_mismatched_features(
    spark, quick_model, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    assert store.load() is None
    store.publish(quick_model)
    assert store.load().to_record() == quick_model.to_record()
    store.publish(replace(quick_model, inputs=FEATURE_COLUMNS[::-1]))
    with pytest.raises(ModelMismatchError):
        store.load()


def test_fit_retains_only_latest_residual_checkpoint(
    spark, rows, quick_model, monkeypatch
):
    def list_checkpoints():
        return set(
            glob(f"{urlparse(spark.sparkContext.getCheckpointDir()).path}/rdd-*")
        )

    training_set = DistributedTrainingSet(rows)
    initial_checkpoints = list_checkpoints()
    original_conclusions = training_set._conclusions
    checkpoint_counts = []

    def record_checkpoint_count(shards, training_pass):
        checkpoint_counts.append(len(list_checkpoints() - initial_checkpoints))
        return original_conclusions(shards, training_pass)

    monkeypatch.setattr(training_set, "fold_after", 1)
    monkeypatch.setattr(training_set, "_conclusions", record_checkpoint_count)
    assert training_set.fit(FAST_SETTINGS).to_record() == quick_model.to_record()
    assert max(checkpoint_counts) == 1 and list_checkpoints() <= initial_checkpoints
    assert training_set.shards.count() > 0


def test_backtest_keeps_one_copy_of_encoded_rows_and_cleans_up(
    spark, rows, quick_model, monkeypatch
):
    initial_files = list_scratch_files(spark)
    original_conclusions = DistributedTrainingSet._conclusions
    scratch_dir_counts = []

    def record_scratch_dir_count(training_set, shards, training_pass):
        training_set.fold_after = 1
        scratch_dir_counts.append(
            len({file.parent for file in list_scratch_files(spark) - initial_files})
        )
        return original_conclusions(training_set, shards, training_pass)

    monkeypatch.setattr(
        DistributedTrainingSet, "_conclusions", record_scratch_dir_count
    )
    assert (
        Backtest.fit(rows, FAST_SETTINGS).model.to_record() == quick_model.to_record()
    )
    assert set(scratch_dir_counts) == {1} and list_scratch_files(spark) <= initial_files


def test_materialize_and_fit_clean_up_shuffle_files(spark, rows):
    local_dirs = [
        str(local_dir)
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in glob(f"{local_dir}/*/shuffle_*.data")
        }

    training_set = DistributedTrainingSet(rows)
    initial_files = list_shuffle_files()
    materialize_as_parquet(rows.repartition(3))
    training_set.fit(BoostingSettings(max_rounds=1, max_depth=2))
    deadline = monotonic() + 5
    while list_shuffle_files() - initial_files and monotonic() < deadline:
        sleep(0.1)
    assert list_shuffle_files() <= initial_files
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


@pytest.mark.parametrize("depth", range(9))
def test_find_leaves_memory_does_not_grow_exponentially_with_depth(depth):
    rng, n_rows = np.random.default_rng(depth), 20_000
    codes = rng.integers(0, 249, (len(FEATURE_COLUMNS), n_rows), np.uint8)
    split_features, thresholds = (
        rng.integers(0, limit, 2**depth - 1, np.uint8)
        for limit in (len(FEATURE_COLUMNS), 249)
    )
    nodes = np.zeros(n_rows, int)
    for _ in range(depth):
        nodes = (
            2 * nodes
            + 1
            + (codes[split_features[nodes], np.arange(n_rows)] > thresholds[nodes])
        )
    tracemalloc.start()
    leaves = find_leaves(codes, split_features, thresholds)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(leaves, nodes - len(thresholds))
    assert peak_bytes < 64 * n_rows


@pytest.mark.parametrize(("n_leaves", "n_sweeps"), [(1, 8), (32, 8), (128, 15)])
def test_feature_histograms_share_bincount_calls_and_stay_exact(n_leaves, n_sweeps):
    rng = np.random.default_rng(n_leaves)
    codes = rng.integers(0, 249, (len(FEATURE_COLUMNS), SHARD_ROWS), np.uint8)
    codes[:6] = 248
    residual = rng.integers(1 - 2**21, 2**21, SHARD_ROWS)
    leaves = rng.integers(0, n_leaves, SHARD_ROWS, np.uint8)
    tree = replace(
        Tree.root(0, len(FEATURE_COLUMNS), FAST_SETTINGS), values=np.zeros(n_leaves)
    )
    expected = np.zeros((2, len(tree.candidates), n_leaves, 32), np.int64)
    for index, column in enumerate(codes[tree.candidates]):
        for totals, weights in zip(expected, (1, residual)):
            np.add.at(totals[index], (leaves, (column + tree.bin_offset) // 8), weights)
    shard = Shard(
        True, codes, residual.astype(float), np.arange(SHARD_ROWS, dtype=np.uint32)
    )
    with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        assert np.array_equal(
            tree.histogram(shard, leaves, row_share=1), expected.ravel()
        )
    assert bincount_spy.call_count == n_sweeps


@pytest.mark.parametrize(("bits", "is_divided"), [(10, False), (23, False), (26, True)])
def test_squared_error_sum_is_exact_and_uses_division_only_for_large_residuals(
    bits, is_divided
):
    residual = np.random.default_rng(bits).integers(-(2**bits), 2**bits, SHARD_ROWS)
    shard = Shard(
        True,
        np.zeros((len(FEATURE_COLUMNS), SHARD_ROWS), np.uint8),
        residual.astype(float),
        residual.astype("u4"),
    )
    with patch.object(np, "floor", wraps=np.floor) as floor_spy:
        [(_, digits)] = TrainingPass(
            [], [Tree.root(0, len(FEATURE_COLUMNS), FAST_SETTINGS)], [], FAST_SETTINGS
        ).scan([shard])
    high, middle, low = digits[:3].tolist()
    assert (high << 40) + (middle << 20) + low == sum(
        error**2 for error in residual.tolist()
    )
    assert floor_spy.called == is_divided


def test_partitions_stay_balanced_with_multiple_tasks_per_core(
    spark, rows, monkeypatch
):
    for name, n_rows in {
        "_PIECE_ROWS": 10,
        "_MIN_TASK_ROWS": 100,
        "_MAX_TASK_ROWS": 600,
    }.items():
        monkeypatch.setattr(boosting, name, n_rows)
    partition_sizes_df = (
        DistributedTrainingSet(rows).shards.groupBy(spark_partition_id()).sum("n_rows")
    )
    sizes = [n_rows for _, n_rows in partition_sizes_df.collect()]
    assert len(sizes) % spark.sparkContext.defaultParallelism == 0
    assert sum(sizes) == 2700 and max(sizes) < 1.2 * min(sizes)


def test_building_training_set_scans_input_twice(spark, rows):
    materialized_df = materialize_as_parquet(rows, "split")
    with rows_scanned(spark) as counts:
        training_set = DistributedTrainingSet(materialized_df)
    assert (training_set.n_train, training_set.n_validation) == (2400, 300)
    assert sum(counts) == 2 * 2700
