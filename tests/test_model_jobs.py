"""Test boosted-tree training and scoring jobs against brute-force results and for held-out accuracy."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hourwatt.models.backtest import Backtest, walk_forward
from hourwatt.models.ensemble import BoostingSettings
from hourwatt.operators.features import FEATURE_COLUMNS, model_rows
from hourwatt.sources.inputs import read_panel
from hourwatt.sources.table import Table
from tests.support import assert_same_rows, to_pandas, run_sql, to_sorted_tuples

PRICE_FLOOR = 61.07


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return str(tmp_path_factory.mktemp("store"))


@pytest.fixture(scope="module")
def history(awkward_data):
    return to_pandas(
        run_sql("FROM panel_snapshot ORDER BY subsystem_id, ts, row_id", awkward_data)
    )


def test_large_panel_folds_run_sequentially_and_match_parallel_results(
    spark, awkward_data, monkeypatch
):
    panel_df = read_panel(spark, awkward_data)
    fast_settings = BoostingSettings(max_rounds=1, max_depth=1)
    parallel_pdf = to_pandas(walk_forward(panel_df, fast_settings))
    original_fit = Backtest.fit
    events = []

    def fit_spy(df, settings):
        events.append("start")
        backtest = original_fit(df, settings)
        events.append("end")
        return backtest

    monkeypatch.setattr(Backtest, "fit", fit_spy)
    monkeypatch.setattr("hourwatt.models.backtest._BUSY_CORE_ROWS", 10)
    assert_same_rows(walk_forward(panel_df, fast_settings), parallel_pdf)
    assert events == ["start", "end"] * 3
