"""Build model rows from the hourly panel: calendar fields, lags, trailing means, the target and a chronological split.

Offsets are in rows, not hours, so they span more time across gaps and less across duplicate hours. A row's ``ts`` is
the forecast origin, and its ``target`` is the next row's price.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lead,
    sequence,
    unix_date,
    when,
)

from hourwatt.functions.clock import (
    MICROS_PER_HOUR,
    add_hours,
    calendar_fields,
    epoch_micros,
)
from hourwatt.operators.alignment import latest_per_hour
from hourwatt.operators.groups import all_not_null
from hourwatt.operators.series import PER_SUBSYSTEM, SeriesSpec

LAGS = (1, 2, 3, 24, 168)
TRAILING_WINDOW_ROWS = 24
LOOKBACK_ROWS = max(LAGS)
LAGGED_COLUMNS = ("price", "demand")

# The model's features, in order. Includes the current price but not the current demand.
FEATURE_COLUMNS = (
    *("price", "storage", "inflow", "hour", "day_of_week", "month", "is_weekend"),
    *(f"{name}_lag_{lag}" for lag in LAGS for name in LAGGED_COLUMNS),
    *(f"{name}_mean_{TRAILING_WINDOW_ROWS}" for name in LAGGED_COLUMNS),
)

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

_CLOCK_BLOCK_DAYS = 128


def lag_columns(
    window: WindowSpec, col_names: Sequence[str], lags: Sequence[int] = LAGS
) -> dict[str, Column]:
    """Return ``<name>_lag_<k>`` columns holding the value from k rows earlier."""
    return {
        f"{name}_lag_{lag}": F.lag(name, lag).over(window)
        for lag in lags
        for name in col_names
    }


def trailing_count(window: WindowSpec, col_name: str) -> Column:
    """Count the non-null values in the preceding 24 rows.

    Uses the difference of two running counts, which update incrementally; Spark recomputes a sliding frame for every row.
    """
    all_preceding, before_frame = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, -1 - TRAILING_WINDOW_ROWS)
    )
    return (
        count(col_name).over(all_preceding) - count(col_name).over(before_frame)
    ).cast("int")


def trailing_mean(window: WindowSpec, col_name: str) -> Column:
    """Return the mean of the preceding 24 rows, or null if there are fewer than 24 non-null values."""
    total = F.sum(col_name).over(window.rowsBetween(-TRAILING_WINDOW_ROWS, -1))
    return when(
        trailing_count(window, col_name) == TRAILING_WINDOW_ROWS,
        total / TRAILING_WINDOW_ROWS,
    )


def feature_columns(window: WindowSpec) -> dict[str, Column]:
    """Return the expressions for the derived features and the target."""
    means = {
        f"{name}_mean_{TRAILING_WINDOW_ROWS}": trailing_mean(window, name)
        for name in LAGGED_COLUMNS
    }
    return (
        calendar_fields("ts")
        | lag_columns(window, LAGGED_COLUMNS)
        | means
        | {"target": lead("price").over(window)}
    )


def with_features(
    panel: DataFrame, series: SeriesSpec = PER_SUBSYSTEM, keep_blocks: bool = False
) -> DataFrame:
    """Add all features and the target to every panel row. Values are null where the required neighbouring rows are missing."""
    return series.sliding(
        panel, feature_columns, before=LOOKBACK_ROWS, after=1, keep_blocks=keep_blocks
    )


def has_all_features() -> Column:
    """Check whether all of a row's features are non-null.

    Every panel row has a price and a demand, so if the longest lag is non-null, all other lags and means are too.
    Checking only that lag lets Spark prune the window columns that a job doesn't use.
    """
    return all_not_null("storage", "inflow", f"price_lag_{LOOKBACK_ROWS}")


def is_complete() -> Column:
    """Check whether a row has all features and a target."""
    return has_all_features() & col("target").isNotNull()


def build_feature_table(
    panel: DataFrame, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    """Return the complete model rows. Incomplete rows are dropped last, so they still contribute to other rows' features."""
    return with_features(panel, series).filter(is_complete())


def decile_boundary(decile: int) -> Column:
    """Return the first position after the given decile of a numbered series, using exact integer arithmetic."""
    return expr(f"series_rows * {decile:d} DIV 10")


def split_label(train_deciles: int = 8) -> Column:
    """Label a numbered row's split: ``train_deciles`` for train, one decile each for validation and test, then null."""
    return (
        when(col("position") < decile_boundary(train_deciles), TRAIN)
        .when(col("position") < decile_boundary(train_deciles + 1), VALIDATION)
        .when(col("position") < decile_boundary(train_deciles + 2), TEST)
    )


def split_by_time(df: DataFrame, series: SeriesSpec = PER_SUBSYSTEM) -> DataFrame:
    """Add ``position``, ``series_rows`` and a chronological ``split`` per series: 80% train, 10% validation, 10% test."""
    return series.numbered(df).withColumn("split", split_label())


def model_rows(panel: DataFrame, series: SeriesSpec = PER_SUBSYSTEM) -> DataFrame:
    """Combine ``build_feature_table`` and ``split_by_time`` using a single sort."""
    series = series.measured(panel)
    return split_by_time(
        with_features(panel, series, keep_blocks=True).filter(is_complete()), series
    )


def with_splits(panel: DataFrame, series: SeriesSpec = PER_SUBSYSTEM) -> DataFrame:
    """Add features and splits like ``model_rows``, but keep block assignments and incomplete rows (with a null ``split``)."""
    series = series.measured(panel)
    numbered = series.numbered(
        with_features(panel, series, keep_blocks=True),
        keep_blocks=True,
        counting=is_complete(),
    )
    return numbered.withColumn("split", when(is_complete(), split_label()))


def in_split(*splits: str) -> Column:
    """Check whether a row belongs to one of the given splits."""
    return col("split").isin(*splits)


def split_counts(*splits: str) -> list[Column]:
    """Return an ``n_<split>`` row count aggregate for each given split, defaulting to all three."""
    return [count_if(in_split(split)).alias(f"n_{split}") for split in splits or SPLITS]


def feature_array(feature_names: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """Assemble the features into an array of doubles."""
    return array(*(col(name).cast("double") for name in feature_names))


def get_lookback_rows(
    panel: DataFrame, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    """Return the latest row per series (``place`` 1) and the preceding rows needed to compute its features."""
    return series.head(panel, LOOKBACK_ROWS + 1, reverse=True)


def get_latest_features(
    panel: DataFrame, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    """Return the latest row per series with its features, if none is null. It has no target yet, so backtests exclude it."""
    single_block_series = SeriesSpec(series.keys, series.order, blocks=1)
    feature_rows = with_features(get_lookback_rows(panel, series), single_block_series)
    return feature_rows.filter((col("place") == 1) & has_all_features()).drop(
        "place", "target"
    )


def build_time_based_features(panel: DataFrame) -> DataFrame:
    """Compute lags, trailing means and the target per subsystem and hour, using time offsets instead of row offsets.

    Series are partitioned into blocks of calendar days. Rows are also replicated to any adjacent block that needs them.
    """

    def block_id_at(offset_hours: int) -> Column:
        return floor(
            unix_date(add_hours("ts", offset_hours).cast("date")) / _CLOCK_BLOCK_DAYS
        )

    window = Window.partitionBy("subsystem_id", "block").orderBy("micros")

    def range_window(
        start_hour: int, end_hour: int, exclusive: bool = False
    ) -> WindowSpec:
        return window.rangeBetween(
            start_hour * MICROS_PER_HOUR, end_hour * MICROS_PER_HOUR - exclusive
        )

    trailing_window = range_window(-TRAILING_WINDOW_ROWS, 0, exclusive=True)
    is_full_day = count("*").over(trailing_window) == TRAILING_WINDOW_ROWS
    columns = {
        **{
            f"{name}_lag_{hours}": F.max(name).over(range_window(-hours, -hours))
            for hours in LAGS
            for name in LAGGED_COLUMNS
        },
        **{
            f"{name}_mean_{TRAILING_WINDOW_ROWS}": when(
                is_full_day, avg(name).over(trailing_window)
            )
            for name in LAGGED_COLUMNS
        },
        "target": F.max("price").over(range_window(1, 1)),
    }
    return (
        latest_per_hour(panel)
        .withColumn("micros", epoch_micros("ts"))
        .withColumn(
            "block", explode(sequence(block_id_at(-1), block_id_at(LOOKBACK_ROWS)))
        )
        .withColumns(columns)
        .filter(col("block") == block_id_at(0))
        .select("subsystem_id", "ts", *columns)
    )
