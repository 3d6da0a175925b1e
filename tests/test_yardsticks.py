"""Tests comparing smoothing, ridge regression, approximate quantiles and baseline KPIs with brute-force results."""

import numpy as np
import pandas as pd
import pytest

from hourwatt.operators.features import FEATURE_COLUMNS
from hourwatt.plans import baselines, baselines_sql, features_sql, feeds_sql, market
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_pandas,
    run_sql,
    get_sample_data_dir,
)


@pytest.fixture(scope="module")
def rows(awkward_data):
    return to_pandas(run_sql(features_sql.MODEL_ROWS, awkward_data))


@pytest.mark.parametrize("split_series", [False, True])
def test_smoothing_matches_reference_recurrence(
    spark, awkward_data, rows, split_series, request
):
    targets = rows[rows["split"] == "test"].set_index("row_id")["target"].to_dict()
    expected = []
    history = to_pandas(
        run_sql("FROM panel_snapshot ORDER BY ts, row_id", awkward_data)
    )
    for subsystem, series in history.groupby("subsystem_id"):
        for alpha_percent in (20, 50, 80):
            level = series["price"].iloc[0]
            seasonal_offsets = [0.0] * 24
            forecast_errors = []
            for row in series.itertuples():
                error = row.price - level - seasonal_offsets[row.ts.hour]
                level += error * alpha_percent / 100
                seasonal_offsets[row.ts.hour] += 0.1 * error
                if row.row_id in targets:
                    forecast_errors.append(
                        targets[row.row_id]
                        - max(level + seasonal_offsets[(row.ts.hour + 1) % 24], 61.07)
                    )
            if forecast_errors:
                metrics = np.abs(forecast_errors).mean(), np.sqrt(
                    np.square(forecast_errors).mean()
                )
                expected.append(
                    (
                        subsystem,
                        np.int32(alpha_percent),
                        len(forecast_errors),
                        *metrics,
                        level,
                    )
                )
    if split_series:
        request.getfixturevalue("small_blocks")
    actual = baselines.smoothing_baseline(spark, awkward_data)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_ridge_matches_normal_equations(spark, awkward_data, rows):
    train, test = (rows[rows["split"] == split] for split in ("train", "test"))
    features = [name for name in FEATURE_COLUMNS if train[name].nunique() > 1]
    x, x_test = (
        (
            (df[features] - train[features].mean()) / train[features].std(ddof=0)
        ).to_numpy()
        for df in (train, test)
    )
    weights = np.linalg.solve(
        x.T @ x / len(x) + 0.001 * np.eye(len(features)), x.T @ train["target"] / len(x)
    )
    expected = test.assign(
        prediction=(x_test @ weights + train["target"].mean()).clip(61.07)
    )
    actual = baselines.linear_baseline(spark, awkward_data)
    assert_same_rows(actual, expected[actual.columns])


def test_baseline_kpis_match_sql_for_every_window(spark, awkward_data):
    kpis = to_pandas(baselines.baseline_kpis_by_window(spark, awkward_data))
    displayed_means = (
        kpis.pop("recent_mean_label")
        .str.extract(r"^R\$ (\d+\.\d\d)/MWh$", expand=False)
        .astype(float)
    )
    assert list(displayed_means) == pytest.approx(
        list(kpis["recent_mean"]), abs=0.0050001
    )
    assert_matches_sql(kpis, baselines_sql.KPIS_BY_WINDOW, awkward_data)


@pytest.mark.parametrize(
    ("job", "values_sql", "n_percents"),
    [
        (
            market.price_quantiles_approx,
            "SELECT subsystem_id, year(ts) AS year, price FROM panel_snapshot",
            7,
        ),
        (
            market.load_duration_curve_approx,
            f"SELECT subsystem_id, ts, demand FROM ({feeds_sql.TYPED_LOAD})",
            19,
        ),
        (
            baselines.error_quantiles_approx,
            f"SELECT *, hour(ts) AS hour FROM ({baselines_sql.BASELINE_FORECASTS})",
            4,
        ),
    ],
    ids=["prices", "load", "errors"],
)
def test_approximate_quantiles_are_within_rank_error_bound(
    spark, job, values_sql, n_percents
):
    data_dir = get_sample_data_dir("sf0.1")
    estimates = to_pandas(job(spark, data_dir))
    *key_columns, percent_column, _, value_column = estimates.columns
    sign = -1 if percent_column == "exceeded_percent" else 1
    observed = to_pandas(run_sql(values_sql, data_dir)).dropna()
    values_by_key = {
        key: sign * group[value_column].to_numpy()
        for key, group in observed.groupby(key_columns)
    }
    assert len(estimates) == n_percents * len(values_by_key)
    for *key, percent, count, estimate in estimates.itertuples(index=False):
        values = values_by_key[tuple(key)]
        assert count == len(values) and sign * estimate in values
        assert (
            (values < sign * estimate).mean() - 0.001
            <= percent / 100
            <= (values <= sign * estimate).mean() + 0.001
        )
