"""Feature selection diagnostics: target correlation, autocorrelation and drift."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    covar_pop,
    greatest,
    posexplode,
    rint,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from hourwatt.functions.cells import log_bucket
from hourwatt.operators.features import (
    LOOKBACK_ROWS,
    FEATURE_COLUMNS,
    TEST,
    TRAIN,
    in_split,
    feature_array,
    split_counts,
)
from hourwatt.operators.groups import prepare_join_side
from hourwatt.operators.series import IS_COPY_COLUMN, PER_SUBSYSTEM, SeriesSpec
from hourwatt.session import materialize, create_local_df

# Summary statistics for a set of (x, y) pairs: count, means, sums of centred products, minima and maxima.
_MOMENT_COLUMNS = ("n", "x", "y", "xx", "yy", "xy", "min_x", "max_x", "min_y", "max_y")


def _attach_feature_names(results: DataFrame, count_cols: list[str]) -> DataFrame:
    """Replace each ``input`` index with its ``feature`` name. Features without a result row get counts of 0."""
    feature_names = create_local_df(
        results.sparkSession, enumerate(FEATURE_COLUMNS), "input int, feature string"
    )
    return (
        feature_names.join(broadcast(results), "input", "left")
        .drop("input")
        .fillna(0, count_cols)
    )


def _is_non_constant(col_name: str) -> Column:
    return F.min(col_name) < F.max(col_name)


def compute_target_correlation(df: DataFrame) -> DataFrame:
    """Compute each feature's mean, sample standard deviation and correlation with the target on the train split."""
    values = df.filter(in_split(TRAIN)).select(
        "target", posexplode(feature_array()).alias("input", "value")
    )
    pearson = try_divide(
        covar_pop("value", "target"), stddev_pop("value") * stddev_pop("target")
    )
    results = values.groupBy("input").agg(
        F.count("*").alias("n_rows"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("stddev_value"),
        when(_is_non_constant("value") & _is_non_constant("target"), pearson).alias(
            "correlation"
        ),
    )
    return _attach_feature_names(results, ["n_rows"])


def compute_drift(df: DataFrame) -> DataFrame:
    """Compute each feature's exact train/test Kolmogorov-Smirnov ``distance`` and count test values outside the train range.

    Values are rounded to 8 decimals so that means differing only in summation order compare equal.
    """
    values = df.filter(in_split(TRAIN, TEST)).select(
        "split", posexplode(feature_array()).alias("input", "value")
    )
    rounded = values.withColumn("value", rint(col("value") * 1e8) / 1e8)
    histogram = materialize(
        _compact_ks_bins(rounded)
        .groupBy("input", "value")
        .agg(*split_counts(TRAIN, TEST))
    )
    totals = histogram.groupBy("input").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test")
    )
    counts = histogram.select(
        "input",
        "value",
        *(
            col(f"n_{split}").alias(f"{split}_{suffix}")
            for split in (TRAIN, TEST)
            for suffix in ("at", "up_to")
        ),
    )
    cumulative_counts = SeriesSpec(("input",), ("value",)).running_sum(
        counts, "train_up_to", "test_up_to"
    )

    cdf_gap = F.abs(
        try_divide("train_up_to", "n_train") - try_divide("test_up_to", "n_test")
    )
    is_out_of_range = (col("train_at") == 0) & (
        (col("train_up_to") == 0) | (col("train_up_to") == col("n_train"))
    )
    has_both_splits = (col("n_train") > 0) & (col("n_test") > 0)
    results = (
        cumulative_counts.join(broadcast(totals), "input")
        .groupBy("input", "n_train", "n_test")
        .agg(
            F.max(cdf_gap).alias("distance"),
            when(
                has_both_splits,
                F.sum(when(is_out_of_range, col("test_at")).otherwise(0)),
            ).alias("n_outside"),
        )
    )
    return _attach_feature_names(results, ["n_train", "n_test"])


def _compact_ks_bins(values: DataFrame) -> DataFrame:
    """Replace the values in each narrow bin with the bin minimum, unless their order could affect ``compute_drift``.

    Order only matters at the boundaries of the train range, or where the CDF gap inside a bin could exceed the largest
    gap at any bin edge. This leaves few distinct values to shuffle and keeps the result exact. The range of a double
    bounds the number of bins, and therefore the size of the window partitions.
    """
    values = values.withColumn("cell", log_bucket(col("value")))
    bins = values.groupBy("input", "cell").agg(
        *split_counts(TRAIN, TEST), F.min("value").alias("least")
    )
    feature_window = Window.partitionBy("input")
    for split in (TRAIN, TEST):
        count = col(f"n_{split}")
        cumulative = F.sum(count).over(feature_window.orderBy("cell"))
        total = F.sum(count).over(feature_window)
        cdf_bounds = {
            f"{split}_from": try_divide(cumulative - count, total),
            f"{split}_to": try_divide(cumulative, total),
        }
        bins = bins.withColumns(cdf_bounds)
    max_edge_gap = F.max(F.abs(col("train_to") - col("test_to"))).over(feature_window)
    inner_gap_bound = greatest(
        col("train_to") - col("test_from"), col("test_to") - col("train_from")
    )
    is_train_boundary = (col("n_train") > 0) & (
        (col("train_from") == 0) | (col("train_to") == 1)
    )
    bin_value = when(
        (inner_gap_bound <= max_edge_gap) & ~is_train_boundary, col("least")
    ).alias("stand_in")
    joined = values.join(
        prepare_join_side(bins.select("input", "cell", bin_value)),
        ["input", "cell"],
        "left",
    )
    return joined.withColumn("value", coalesce("stand_in", "value"))


def compute_autocorrelation(
    panel: DataFrame, max_lag: int = LOOKBACK_ROWS
) -> DataFrame:
    """Compute price autocorrelation per subsystem and row lag, for lags with at least two pairs.

    Moments are computed per block and lag, then merged in Spark, so the pairs are never materialized as rows.
    """
    series = PER_SUBSYSTEM.measured(panel)
    blocks = series.padded(
        panel.select("subsystem_id", "ts", "row_id", "price"), before=max_lag
    )
    schema = "subsystem_id bigint, lag_rows int, " + ", ".join(
        f"{name} double" for name in _MOMENT_COLUMNS
    )
    moments = blocks.groupBy(*series.groups).applyInArrow(
        lambda block: _compute_lag_moments(block, max_lag), schema
    )

    # A series' centred products are the sum of the within-block and between-block terms.
    lag_window = Window.partitionBy("subsystem_id", "lag_rows")
    n = col("n")
    dx, dy = (
        col(mean) - F.sum(n * col(mean)).over(lag_window) / F.sum(n).over(lag_window)
        for mean in ("x", "y")
    )
    between_block_terms = {"xx": dx * dx, "yy": dy * dy, "xy": dx * dy}
    moments = moments.withColumns(
        {name: col(name) + n * product for name, product in between_block_terms.items()}
    )
    both_non_constant = (F.min("min_x") < F.max("max_x")) & (
        F.min("min_y") < F.max("max_y")
    )
    merged = moments.groupBy("subsystem_id", "lag_rows").agg(
        F.sum("n").cast("bigint").alias("n_pairs"),
        when(
            both_non_constant, try_divide(F.sum("xy"), sqrt(F.sum("xx") * F.sum("yy")))
        ).alias("correlation"),
    )
    return merged.filter("n_pairs >= 2")


def _compute_lag_moments(block: pa.Table, max_lag: int) -> pa.Table:
    """Compute a block's moments per lag, excluding pairs whose later row is padding copied from another block."""
    block = block.sort_by([("ts", "ascending"), ("row_id", "ascending")])
    prices = block["price"].to_numpy()
    n_padding_rows = int(block[IS_COPY_COLUMN].to_numpy().sum())
    lags = np.arange(
        1,
        min(max_lag + 1, len(prices)) if n_padding_rows < len(prices) else 1,
        dtype=np.int32,
    )
    moments = np.empty((len(lags), len(_MOMENT_COLUMNS)))
    for lag in lags:
        start = max(n_padding_rows, lag)
        x, y = prices[start:], prices[start - lag : -lag]
        dx, dy = x - x.mean(), y - y.mean()
        moments[lag - 1] = (
            len(x),
            x.mean(),
            y.mean(),
            dx @ dx,
            dy @ dy,
            dx @ dy,
            x.min(),
            x.max(),
            y.min(),
            y.max(),
        )
    subsystem_ids = pa.repeat(block["subsystem_id"][0], len(lags))
    return pa.table(
        {
            "subsystem_id": subsystem_ids,
            "lag_rows": lags,
            **dict(zip(_MOMENT_COLUMNS, moments.T)),
        }
    )
