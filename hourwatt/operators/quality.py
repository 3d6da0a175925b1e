"""Data quality checks for dropped rows, revisions, gaps and outliers."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from hourwatt.datasets import DAILY_DATASETS
from hourwatt.functions.clock import MICROS_PER_HOUR, add_hours, epoch_micros
from hourwatt.operators import alignment
from hourwatt.operators.groups import all_not_null, prepare_join_side
from hourwatt.operators.series import PER_SUBSYSTEM, SeriesSpec

PER_AREA = SeriesSpec(keys=("subsystem_id", "area_id"))


def build_drop_report(readings_df: DataFrame) -> DataFrame:
    """Count the price rows kept in the panel and those dropped for each reason, per subsystem."""
    series = PER_SUBSYSTEM.measured(readings_df)
    prices_df = readings_df.filter(
        (col("dataset") == "price") & all_not_null("subsystem_id")
    )
    aligned_df = alignment.with_daily_and_demand(
        prices_df.select("subsystem_id", "ts", "row_id", col("value").alias("price")),
        alignment.deduplicate_daily_readings(readings_df),
        alignment.aggregate_mean_load(readings_df),
        series,
    )
    is_valid = all_not_null("ts", "price", "demand")
    return aligned_df.groupBy("subsystem_id").agg(
        count("*").alias("n_rows"),
        count_if(isnull("ts")).alias("n_no_time"),
        count_if(all_not_null("ts") & isnull("price")).alias("n_no_price"),
        count_if(all_not_null("ts", "price") & isnull("demand")).alias("n_no_demand"),
        count_if(is_valid).alias("n_kept"),
        count_if(is_valid & ~all_not_null("storage", "inflow")).alias(
            "n_kept_incomplete"
        ),
    )


def measure_look_ahead_bias(readings_df: DataFrame) -> DataFrame:
    """Count the panel rows per subsystem whose storage or inflow differs from its point-in-time value.

    The panel applies a daily reading from the start of its day, although it is usually published a day later. The
    reported gaps are mean absolute differences over the rows where both values are non-null.
    """
    series = PER_SUBSYSTEM.measured(readings_df)
    panel_df = alignment.build_hourly_panel(readings_df, series).withColumnsRenamed(
        {name: f"panel_{name}" for name in DAILY_DATASETS}
    )
    pairs = {name: (col(f"panel_{name}"), col(name)) for name in DAILY_DATASETS}
    return (
        alignment.join_as_published(panel_df, readings_df, series)
        .groupBy("subsystem_id")
        .agg(
            count("*").alias("n_rows"),
            *(
                count_if(~panel_col.eqNullSafe(as_of_col)).alias(f"n_{name}_differs")
                for name, (panel_col, as_of_col) in pairs.items()
            ),
            *(
                avg(F.abs(panel_col - as_of_col)).alias(f"mean_{name}_gap")
                for name, (panel_col, as_of_col) in pairs.items()
            ),
        )
    )


def find_price_revisions(readings_df: DataFrame) -> DataFrame:
    """Return the hours published with multiple distinct prices, along with the first and last price received."""
    key_cols = ["subsystem_id", "ts"]
    prices_df = alignment.filter_valid_readings(readings_df, "price")
    # Conflicts are rare, so find them with a cheap min/max before running the expensive aggregations.
    conflicts_df = (
        prices_df.groupBy(*key_cols)
        .agg((F.min("value") < F.max("value")).alias("differ"))
        .filter("differ")
    )
    version = struct("received_at", "row_id", "value")
    first_version = F.min(version)
    last_version = F.max(version)
    return (
        prices_df.join(prepare_join_side(conflicts_df), key_cols, "left_semi")
        .groupBy(*key_cols)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("value").alias("n_prices"),
            first_version["value"].alias("first_price"),
            last_version["value"].alias("last_price"),
            first_version["received_at"].alias("first_received_at"),
            last_version["received_at"].alias("last_received_at"),
        )
    )


def find_gaps(panel_df: DataFrame, series: SeriesSpec = PER_SUBSYSTEM) -> DataFrame:
    """Find consecutive timestamps more than an hour apart in each series and count the missing hours."""
    timestamps_df = panel_df.select(*series.keys, *series.order)
    lagged_df = series.sliding(
        timestamps_df, lambda window: {"last_before": lag("ts").over(window)}, before=1
    )
    gap_micros = epoch_micros("ts") - epoch_micros("last_before")
    return lagged_df.filter(col("ts") > add_hours("last_before", 1)).select(
        *series.keys,
        "last_before",
        col("ts").alias("first_after"),
        call_function("div", gap_micros - 1, lit(MICROS_PER_HOUR)).alias(
            "missing_hours"
        ),
    )


def classify_target_horizons(
    panel_df: DataFrame, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    """Return each row's target, its timestamp, and a ``horizon`` label indicating whether it is one hour ahead."""

    def build_target_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "target": lead("price").over(window),
            "target_ts": lead("ts").over(window),
        }

    horizon = (
        when(isnull("target_ts"), "none")
        .when(col("target_ts") == col("ts"), "same_time")
        .when(col("target_ts") == add_hours("ts", 1), "next_hour")
        .otherwise("other")
    )
    labelled_df = series.sliding(
        panel_df.select("row_id", *series.keys, "ts", "price"),
        build_target_columns,
        after=1,
    )
    return labelled_df.withColumn("horizon", horizon).drop("price")


def with_median(
    df: DataFrame, value_col: str, output_col: str, series: SeriesSpec
) -> DataFrame:
    """Add the exact median of ``value_col`` per series, using a sort to avoid holding a series in memory."""
    middle_positions = {
        "_lower": expr("(series_rows - 1) DIV 2"),
        "_upper": expr("series_rows DIV 2"),
    }
    middle_values_df = series.ordered_by(value_col, *series.order).picked(
        df, value_col, **middle_positions
    )
    return middle_values_df.withColumn(
        output_col, col("_lower") / 2 + col("_upper") / 2
    ).drop(*middle_positions)


def find_outliers(
    load_df: DataFrame, series: SeriesSpec = PER_AREA, threshold: float = 6
) -> DataFrame:
    """Return rows whose ``demand`` is more than ``threshold`` median absolute deviations from the series median."""
    series = series.measured(load_df)
    median_df = with_median(load_df, "demand", "median_demand", series)
    deviations_df = median_df.withColumn(
        "_deviation", F.abs(col("demand") - col("median_demand"))
    )
    is_outlier = (col("mad") > 0) & (col("_deviation") > threshold * col("mad"))
    return (
        with_median(deviations_df, "_deviation", "mad", series)
        .filter(is_outlier)
        .drop("_deviation")
    )
