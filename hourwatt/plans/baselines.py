"""Jobs that evaluate the baseline forecasts used to benchmark models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from hourwatt.dashboard import WINDOW_CHOICES
from hourwatt.functions.scoring import floored
from hourwatt.models.ridge import fit_ridge
from hourwatt.models.smoothing import smoothing_errors
from hourwatt.operators import evaluation, market
from hourwatt.operators.alignment import build_hourly_panel
from hourwatt.operators.features import TEST, TRAIN, in_split, model_rows, split_counts
from hourwatt.operators.series import PER_SUBSYSTEM, SeriesSpec
from hourwatt.session import materialize
from hourwatt.sources.feeds import read_feeds
from hourwatt.sources.inputs import read_panel


def _predict_baseline(
    panel_df: DataFrame, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    return evaluation.predict_naive_baseline(
        model_rows(panel_df, series).filter(in_split(TEST))
    )


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive forecast for each test row: the current price, with the price floor applied."""
    predictions_df = _predict_baseline(read_panel(spark, data_dir))
    return predictions_df.select(
        "row_id", "subsystem_id", "ts", "target", "prediction", "floored", "abs_error"
    )


def baseline_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline end to end from the raw feeds and return test error metrics per subsystem."""
    readings_df = read_feeds(spark, data_dir)
    series = PER_SUBSYSTEM.measured(readings_df)
    predictions_df = evaluation.predict_naive_baseline(
        model_rows(build_hourly_panel(readings_df, series), series)
    )
    n_floored = count_if(in_split(TEST) & col("floored")).alias("n_floored")
    return predictions_df.groupBy("subsystem_id").agg(
        *split_counts(), n_floored, *evaluation.error_metrics()
    )


def baseline_kpis_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline forecast's dashboard KPIs for each supported window size."""
    kpis_df = evaluation.compute_kpis(
        _predict_baseline(read_panel(spark, data_dir)), WINDOW_CHOICES
    )
    return kpis_df.select(
        "subsystem_id",
        "window_rows",
        "n_recent",
        "recent_start",
        "recent_mean",
        "mae",
        "rmse",
        "recent_mean_label",
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four baseline forecasts on each subsystem's test set."""
    return evaluation.compare_baselines(read_panel(spark, data_dir))


def error_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate baseline errors by hour of day and weekend flag, with subtotals."""
    return evaluation.compute_errors_by_calendar(
        _predict_baseline(read_panel(spark, data_dir))
    )


def worst_forecast_hours(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each subsystem's ``count`` largest baseline errors, with the storage, inflow and demand at the time."""
    panel_df = read_panel(spark, data_dir)
    series = PER_SUBSYSTEM.measured(panel_df)
    return evaluation.get_largest_errors(
        _predict_baseline(panel_df, series), count, series
    ).select(
        "subsystem_id",
        "place",
        "row_id",
        "ts",
        "target",
        "prediction",
        "abs_error",
        "storage",
        "inflow",
        "demand",
    )


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the baseline's absolute error by hour of day."""
    quantiles = {percent: percent / 100 for percent in (50, 90, 95, 99)}
    return market.compute_approx_quantiles(
        _predict_baseline(read_panel(spark, data_dir)), ["hour"], "abs_error", quantiles
    )


def smoothing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors for exponential smoothing with daily seasonality, using three smoothing factors."""
    return smoothing_errors(read_panel(spark, data_dir))


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test set with ridge regression on the model features. Return no rows if the training set is empty."""
    features_df = materialize(model_rows(read_panel(spark, data_dir)))
    forecast = floored(fit_ridge(features_df.filter(in_split(TRAIN))))
    predictions_df = features_df.filter(in_split(TEST)).select(
        "row_id", "subsystem_id", "ts", "target", forecast.alias("prediction")
    )
    return predictions_df.filter(col("prediction").isNotNull())
