"""Jobs for feature engineering and feature diagnostics."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col

from hourwatt.functions.clock import timestamp_literal
from hourwatt.operators import alignment, diagnostics, features, quality
from hourwatt.operators.groups import union_all
from hourwatt.operators.series import PER_SUBSYSTEM, SINGLE_SERIES
from hourwatt.plans.feeds import select_load_columns, select_price_columns
from hourwatt.session import new_scratch_path
from hourwatt.sources.export import export_splits, get_next_export_path, read_split
from hourwatt.sources.feature_store import FeatureStore
from hourwatt.sources.feeds import read_feeds
from hourwatt.sources.inputs import read_panel


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build complete feature rows from the stored panel: calendar fields, lags, trailing means and the next price."""
    return features.build_feature_table(read_panel(spark, data_dir))


def feature_table_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, treating all subsystems as a single series."""
    return features.build_feature_table(
        read_panel(spark, data_dir).drop("subsystem_id"), SINGLE_SERIES
    )


def feature_table_incremental(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    since: str = "2024-01-01",
) -> DataFrame:
    """Backfill a new feature store up to ``since``, load the rest incrementally, and return the rows that load adds."""
    panel_df = read_panel(spark, data_dir)
    feature_store = FeatureStore(
        spark, f"{store or new_scratch_path(spark)}/feature_store"
    )
    is_new = col("ts") >= timestamp_literal(since)
    if not feature_store.table.exists():
        feature_store.add(panel_df.filter(~is_new))
    feature_store.add(panel_df.filter(is_new))
    return feature_store.last_added()


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each subsystem's feature rows chronologically into 80% train, 10% validation and 10% test."""
    return features.model_rows(read_panel(spark, data_dir)).select(
        "row_id", "subsystem_id", "ts", "position", "split"
    )


def chronological_split_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature rows chronologically at exact row positions, treating all subsystems as a single series."""
    panel_df = read_panel(spark, data_dir).drop("subsystem_id")
    return features.model_rows(panel_df, SINGLE_SERIES).select(
        "row_id", "ts", "position", "split"
    )


def design_matrix(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export each row's 19 ordered features and its label by split, and read them back.

    Each run writes to the next numbered directory under the store's ``design_matrix``, so reruns don't conflict.
    """
    export_path = get_next_export_path(
        spark, f"{store or new_scratch_path(spark)}/design_matrix"
    )
    export_splits(features.model_rows(read_panel(spark, data_dir)), export_path)
    return union_all(read_split(spark, export_path, split) for split in features.SPLITS)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-area demand lags of 1, 2, 3, 24 and 168 rows to the load readings, keeping warm-up rows and nulls."""
    readings_df = read_feeds(spark, data_dir, ["load"])
    return quality.PER_AREA.measured(readings_df).sliding(
        select_load_columns(alignment.filter_keyed_readings(readings_df, "load")),
        lambda window: features.lag_columns(window, ["demand"]),
        before=features.LOOKBACK_ROWS,
    )


def trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price with the mean of the preceding 24 rows, or a null mean unless all 24 have a price."""

    def build_trailing_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "n_present": features.trailing_count(window, "price"),
            "price_mean_24": features.trailing_mean(window, "price"),
        }

    readings_df = read_feeds(spark, data_dir, ["price"])
    prices_df = select_price_columns(
        alignment.filter_keyed_readings(readings_df, "price")
    )
    return PER_SUBSYSTEM.measured(readings_df).sliding(
        prices_df, build_trailing_columns, before=features.TRAILING_WINDOW_ROWS
    )


def lead_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each panel row with the next row's price and classify whether it is exactly one hour ahead."""
    return quality.classify_target_horizons(read_panel(spark, data_dir))


def clock_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, trailing means and the target by timestamp, so gaps and duplicates don't shift the windows."""
    return features.build_time_based_features(read_panel(spark, data_dir))


def hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each subsystem's hourly time series."""
    return quality.find_gaps(read_panel(spark, data_dir))


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, dispersion and correlation with the target on the training set."""
    return diagnostics.compute_target_correlation(
        features.model_rows(read_panel(spark, data_dir))
    )


def price_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subsystem's price autocorrelation at every lag up to one week."""
    return diagnostics.compute_autocorrelation(read_panel(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test sets."""
    return diagnostics.compute_drift(features.model_rows(read_panel(spark, data_dir)))
