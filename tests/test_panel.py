"""Test alignment, features, dataset splits and error reports against hand-computed results."""

import json

import pytest
from pyspark.sql.functions import col

from hourwatt.dashboard import Dashboard
from hourwatt.errors import MalformedValueError
from hourwatt.functions.scoring import floored
from hourwatt.operators import features
from hourwatt.plans import feeds
from hourwatt.plans.features import design_matrix
from hourwatt.session import create_local_df
from hourwatt.sources.export import export_splits, read_feature_names, read_split
from hourwatt.sources.table import Table
from tests.support import write_data_dir, hour, create_input_df, to_sorted_tuples


def create_linear_panel(spark, hour_offsets):
    """Create a panel in which each row's price equals its hour offset."""
    return create_input_df(
        spark,
        "panel_snapshot",
        [(i, 1, hour(i), float(i), 50.0, 90.0, 1000.0 + i) for i in hour_offsets],
    )


def test_computes_features_for_linear_series(spark):
    rows = (
        features.model_rows(create_linear_panel(spark, range(200)))
        .orderBy("ts")
        .collect()
    )
    assert [row.split for row in rows] == ["train"] * 24 + ["validation"] * 3 + [
        "test"
    ] * 4
    first_row = rows[0]
    assert (first_row.ts, first_row.target) == (hour(168), 169)
    assert [first_row[name] for name in features.FEATURE_COLUMNS] == [
        *(168, 50, 90, 0, 0, 1, 0),
        *(167, 1167, 166, 1166, 165, 1165, 144, 1144, 0, 1000),
        *(155.5, 1155.5),
    ]


def test_missing_hour_shifts_row_based_but_not_time_based_lags(spark):
    panel_df = create_linear_panel(spark, [i for i in range(200) if i != 100])
    assert to_sorted_tuples(
        features.build_feature_table(panel_df), "ts", "price_lag_168"
    )[0] == (hour(169), 0)
    rows_by_ts = {
        row.ts: row for row in features.build_time_based_features(panel_df).collect()
    }
    assert rows_by_ts[hour(169)].price_lag_168 == 1
    assert (
        rows_by_ts[hour(124)].price_lag_24
        is rows_by_ts[hour(124)].price_mean_24
        is rows_by_ts[hour(99)].target
        is None
    )


@pytest.mark.parametrize(
    ("length", "splits"),
    [(169, []), (170, [("test",)]), (171, [("test",), ("train",)])],
)
def test_splits_near_minimum_series_length(spark, length, splits):
    assert (
        to_sorted_tuples(
            features.model_rows(create_linear_panel(spark, range(length))), "split"
        )
        == splits
    )


def test_exported_splits_can_be_read_independently(spark, tmp_path):
    export_dir = str(tmp_path / "matrix")
    export_splits(
        features.model_rows(create_linear_panel(spark, range(200))), export_dir
    )
    assert read_feature_names(spark, export_dir) == list(features.FEATURE_COLUMNS)
    assert to_sorted_tuples(
        read_split(spark, export_dir, "validation"), "row_id", "label"
    ) == [(192, 193), (193, 194), (194, 195)]
    assert spark.read.parquet(f"{export_dir}/split=train").count() == 24


def test_export_can_be_rerun_after_crash(spark, awkward_data, tmp_path):
    (tmp_path / "design_matrix" / "000001").mkdir(parents=True)
    assert design_matrix(spark, awkward_data, str(tmp_path)).count() > 0
    assert read_feature_names(spark, f"{tmp_path}/design_matrix/000002") == list(
        features.FEATURE_COLUMNS
    )


@pytest.fixture
def feed_data(tmp_path):
    """Write a data directory with three price rows and matching load rows. The malformed price is synthetic."""
    return write_data_dir(
        tmp_path / "data",
        price_hourly=[
            (i, 1, 202401, 1, i, text, hour(0))
            for i, text in enumerate(["70,5", "oops", ""])
        ],
        load_hourly=[(i, 1, 1, f"2024-01-01 0{i}:00", 10.0, hour(0)) for i in range(3)],
    )


def test_unified_panel_quarantines_malformed_rows_with_raw_fields(
    spark, feed_data, tmp_path
):
    assert to_sorted_tuples(feeds.unified_panel(spark, feed_data, str(tmp_path))) == [
        (0, 1, hour(0), 70.5, None, None, 10.0)
    ]
    [(reason, raw_fields)] = to_sorted_tuples(
        Table(spark, f"{tmp_path}/feed_quarantine").read(), "reason", "raw_fields"
    )
    assert (reason, json.loads(raw_fields)["pld_hora"]) == ("junk value", "oops")


def test_strict_validation_raises_after_writing_quarantine(spark, feed_data, tmp_path):
    with pytest.raises(MalformedValueError, match="oops"):
        feeds.validate_raw_rows(spark, feed_data, str(tmp_path), strict=True)
    quarantine_df = Table(spark, f"{tmp_path}/faulty_rows").read()
    assert to_sorted_tuples(quarantine_df, "row_id", "reason") == [
        (1, "junk value"),
        (2, "missing value"),
    ]


def test_dashboard_window_size_affects_mean_but_not_error_metrics(spark, tmp_path):
    forecasts = [(60.0, 50.0), (70.0, 72.0), (100.0, 96.0)] * 9
    rows = [
        (i, 1, hour(i), "test", 243 + i, 270, *pair)
        for i, pair in enumerate(sorted(forecasts))
    ]
    scored_df = create_local_df(
        spark,
        rows,
        "row_id bigint, subsystem_id bigint, ts timestamp_ntz, split string, position bigint, series_rows bigint, "
        "target double, raw double",
    )
    Dashboard(spark, str(tmp_path)).publish(
        scored_df.withColumn("prediction", floored(col("raw")))
    )

    dashboard = Dashboard(spark, str(tmp_path))
    day_card = dashboard.cards(24).first()
    week_card = dashboard.cards().first()
    assert (day_card.mae, day_card.rmse) == pytest.approx(
        (week_card.mae, week_card.rmse)
    )
    assert (week_card.mae, week_card.rmse, week_card.recent_mean) == pytest.approx(
        (2.356667, 2.654863, 76.356667)
    )
    assert (
        week_card.n_recent,
        week_card.mae_label,
        day_card.n_recent,
        day_card.recent_start,
    ) == (27, "R$ 2.36/MWh", 24, hour(3))
    assert day_card.recent_mean == pytest.approx((6 * 61.07 + 9 * 72 + 9 * 96) / 24)
    assert to_sorted_tuples(dashboard.chart(24), "position", "row_id") == [
        (i, i + 3) for i in range(24)
    ]
    assert to_sorted_tuples(dashboard.chart(1000), "position", "row_id") == [
        (i, i) for i in range(27)
    ]
    with pytest.raises(ValueError, match="from 24 to 1000"):
        dashboard.cards(23)
