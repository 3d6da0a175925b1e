"""Forecast error reports for scored rows: model rows with a ``target`` and a ``prediction`` clipped to the price floor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    sqrt,
    when,
)

from hourwatt.functions.scoring import PRICE_FLOOR, floored, mae, mse, price_label, rmse
from hourwatt.operators import features
from hourwatt.operators.features import TEST, VALIDATION, in_split
from hourwatt.operators.series import PER_SUBSYSTEM, SeriesSpec


def forecast_error(forecast: Column | None = None) -> Column:
    """Return target minus forecast for test rows and null otherwise. ``forecast`` defaults to ``prediction``."""
    return when(
        in_split(TEST),
        col("target") - (col("prediction") if forecast is None else forecast),
    )


def error_metrics() -> list[Column]:
    """Return the ``mae``, ``mse`` and ``rmse`` aggregates for the test split."""
    return [
        mae(forecast_error()).alias("mae"),
        mse(forecast_error()).alias("mse"),
        rmse(forecast_error()).alias("rmse"),
    ]


def baseline_mae() -> Column:
    """Return the ``baseline_mae`` aggregate: the test MAE of predicting the current price, clipped to the floor."""
    return mae(forecast_error(floored(col("price")))).alias("baseline_mae")


def predict_naive_baseline(df: DataFrame) -> DataFrame:
    """Score model rows using the current price as the forecast. ``floored`` flags predictions clipped to the floor."""
    scored = df.withColumns(
        {"prediction": floored(col("price")), "floored": col("price") < PRICE_FLOOR}
    )
    return scored.withColumn("abs_error", F.abs(col("target") - col("prediction")))


def compare_baselines(
    panel: DataFrame, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    """Compute test errors for four baselines: last price, same hour a day or a week ago, and 24-row trailing mean."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return features.feature_columns(window) | features.lag_columns(
            window, ["price"], (23, 167)
        )

    series = series.measured(panel)
    feature_rows = series.sliding(
        panel, build_columns, before=features.LOOKBACK_ROWS, after=1, keep_blocks=True
    )
    baseline_cols = {
        "last": "price",
        "day": "price_lag_23",
        "week": "price_lag_167",
        "mean_24": "price_mean_24",
    }
    forecasts = map_from_arrays(
        lit(list(baseline_cols)), array(*baseline_cols.values())
    )
    error = col("target") - floored(col("forecast"))
    return (
        features.split_by_time(feature_rows.filter(features.is_complete()), series)
        .filter(in_split(TEST))
        .select(*series.keys, "target", explode(forecasts).alias("method", "forecast"))
        .groupBy(*series.keys, "method")
        .agg(
            count("*").alias("n_test"),
            mae(error).alias("mae"),
            rmse(error).alias("rmse"),
        )
    )


def compute_kpis(
    scored: DataFrame,
    window_sizes: Sequence[int],
    keys: Sequence[str] = ("subsystem_id",),
) -> DataFrame:
    """Compute the dashboard KPIs per series and ``window_rows``.

    Error metrics cover all test rows; only the recent mean forecast depends on the window. Rows are pre-aggregated by
    the smallest window that contains them, so all windows are computed in a single pass.
    """
    sizes_array = lit(list(window_sizes))
    rows_to_end = col("series_rows") - col("position")
    smallest_window = array_min(F.filter(sizes_array, lambda size: size >= rows_to_end))
    partial_aggregates = (
        scored.filter(in_split(TEST))
        .groupBy(*keys, smallest_window.alias("tier"))
        .agg(
            count("*").alias("n"),
            F.min("ts").alias("start"),
            F.sum("prediction").alias("predicted"),
            F.sum(F.abs(forecast_error())).alias("absolute"),
            F.sum(forecast_error() * forecast_error()).alias("squared"),
        )
    )

    def when_in_window(col_name: str) -> Column:
        return when(col("tier") <= col("window_rows"), col(col_name))

    return (
        partial_aggregates.withColumn("window_rows", explode(sizes_array))
        .groupBy(*keys, "window_rows")
        .agg(
            F.sum("n").alias("n_test"),
            F.sum(when_in_window("n")).alias("n_recent"),
            F.min(when_in_window("start")).alias("recent_start"),
            (F.sum("absolute") / F.sum("n")).alias("mae"),
            sqrt(F.sum("squared") / F.sum("n")).alias("rmse"),
            (F.sum(when_in_window("predicted")) / F.sum(when_in_window("n"))).alias(
                "recent_mean"
            ),
        )
        .withColumns(
            {
                f"{name}_label": price_label(col(name))
                for name in ("mae", "rmse", "recent_mean")
            }
        )
    )


def get_actual_vs_forecast(
    scored: DataFrame, window_rows: int, keys: Sequence[str] = ("subsystem_id",)
) -> DataFrame:
    """Return the last ``window_rows`` test rows per series, with ``position`` renumbered from the oldest of them."""
    start_position = greatest(
        features.decile_boundary(9), col("series_rows") - window_rows
    )
    position = (col("position") - start_position).cast("int").alias("position")
    return scored.filter(col("position") >= start_position).select(
        "row_id", *keys, "ts", position, col("target").alias("actual"), "prediction"
    )


def compute_errors_by_calendar(baseline: DataFrame) -> DataFrame:
    """Aggregate ``predict_naive_baseline`` errors by hour and weekend flag. Subtotals have -1 in the rolled-up column."""
    totals = baseline.cube("hour", "is_weekend").agg(
        count("*").alias("n_rows"),
        count_if("floored").alias("n_floored"),
        avg("abs_error").alias("mae"),
        rmse(col("abs_error")).alias("rmse"),
        F.max("abs_error").alias("max_error"),
    )
    return totals.fillna(-1, ["hour", "is_weekend"])


def get_largest_errors(
    baseline: DataFrame, top_n: int, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    """Return the ``top_n`` rows by ``abs_error`` per series, with their rank as ``place``. Ties go to the earlier row."""
    with_sort_key = baseline.withColumn("_closeness", -col("abs_error"))
    return (
        series.ordered_by("_closeness", *series.order)
        .head(with_sort_key, top_n)
        .drop("_closeness")
    )


def with_prediction_intervals(
    scored: DataFrame, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    """Return the test rows with 90% prediction intervals, excluding series without validation rows.

    The half-width is the exact 90th percentile of the series' absolute validation errors.
    """
    n_validation = features.decile_boundary(9) - features.decile_boundary(8)
    holdout = (
        scored.filter(in_split(VALIDATION, TEST) & (n_validation > 0))
        .withColumn("n_validation", n_validation)
        .withColumn("_is_test", in_split(TEST))
        .withColumn("_error", F.abs(col("target") - col("prediction")))
        .drop("position", "series_rows")
    )
    p90_index = expr("(9 * n_validation + 9) DIV 10 - 1")
    with_half_width = series.ordered_by("_is_test", "_error", *series.order).picked(
        holdout, "_error", half_width=p90_index
    )
    return (
        with_half_width.filter("_is_test")
        .withColumn("lower_bound", col("prediction") - col("half_width"))
        .withColumn("upper_bound", col("prediction") + col("half_width"))
        .withColumn(
            "covered", col("target").between(col("lower_bound"), col("upper_bound"))
        )
        .drop("_is_test", "_error")
    )
