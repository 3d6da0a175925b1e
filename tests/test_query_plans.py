"""Tests for the physical query plans of the main jobs."""

import re

import pytest

from hourwatt.models.backtest import Backtest
from hourwatt.models.ensemble import BoostingSettings
from hourwatt.models.recursive import errors_by_step
from hourwatt.operators.series import BLOCK_COLUMN
from hourwatt.plans import baselines, features, feeds
from hourwatt.sources.inputs import read_panel
from tests.support import write_data_dir, hour, rows_scanned, get_sample_data_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(job):
        job(spark, get_sample_data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        features.feature_table,
        baselines.baseline_comparison,
        baselines.worst_forecast_hours,
        feeds.load_outliers,
    ],
)
def test_normal_length_series_are_shuffled_once(plan_of, job):
    assert count("Exchange", plan_of(job)) == 1


def test_baseline_run_has_no_joins_or_python_udfs(plan_of):
    plan = plan_of(baselines.baseline_run)
    assert (count("Scan parquet", plan), count("Exchange", plan)) == (4, 3)
    assert not re.search("Join|Python|to_json|received_at", plan)


def test_unused_features_are_not_computed(plan_of):
    assert "demand" not in plan_of(features.chronological_split)


@pytest.mark.parametrize(
    "job",
    [features.feature_table_single_series, features.chronological_split_single_series],
)
def test_long_series_avoids_single_partition_sort(plan_of, job):
    windows = re.findall(r"windowspecdefinition\(([^(]*ts#[^(]*)", plan_of(job))
    assert windows and all(window.startswith("_block") for window in windows)


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize(("n_hours", "is_split"), [(50, False), (600, True)])
def test_panel_scans_each_feed_once_and_splits_series_by_hour_count(
    spark, tmp_path, capsys, n_hours, is_split
):
    timestamps = [hour(offset) for offset in range(n_hours)]
    prices = [
        (i, 1, 202401, ts.day, ts.hour, "70", ts) for i, ts in enumerate(timestamps)
    ]
    load = [
        (200 * i + area, 1, area, str(ts), 5.0, ts)
        for i, ts in enumerate(timestamps)
        for area in range(200)
    ]
    with rows_scanned(spark) as row_counts:
        panel = feeds.unified_panel(
            spark, write_data_dir(tmp_path, price_hourly=prices, load_hourly=load)
        )
        assert len(panel.collect()) == n_hours
    assert len(load) < sum(row_counts) < 1.2 * len(load)
    panel.explain()
    assert (BLOCK_COLUMN in capsys.readouterr().out) == is_split


def test_backtests_score_only_test_rows_and_avoid_self_joins(spark, plan_of):
    panel = read_panel(spark, get_sample_data_dir("sf0.001"))
    backtest = Backtest.run(panel, settings=BoostingSettings(max_rounds=1))
    with rows_scanned(spark) as row_counts:
        n_test = len(backtest.scored().collect())
    assert sum(row_counts) == n_test > 0
    for job in (
        baselines.smoothing_baseline,
        lambda *_: errors_by_step(panel, backtest.model),
    ):
        plan = plan_of(job)
        assert count("Scan parquet", plan) == 1 and "Join" not in plan
