"""Recursive multi-step forecasting, where each floored prediction is fed back as the latest price.

Storage and inflow are held constant, and demand repeats its daily cycle. A forecast needs only the 169 rows up to its
origin, so Spark parallelises over origins and all steps run in a single stage.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    explode,
    floor,
    min_by,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from hourwatt.functions.clock import add_hours
from hourwatt.functions.scoring import PRICE_FLOOR
from hourwatt.models.ensemble import BoostedTrees, as_matrix
from hourwatt.operators.features import (
    LOOKBACK_ROWS,
    LAGGED_COLUMNS,
    LAGS,
    TRAILING_WINDOW_ROWS,
    TEST,
    get_lookback_rows,
    decile_boundary,
    with_splits,
)
from hourwatt.operators.groups import all_not_null
from hourwatt.operators.series import PER_SUBSYSTEM
from hourwatt.session import create_local_df

_FORECAST_SCHEMA = "subsystem_id bigint, step int, origin_ts timestamp_ntz, assumed_demand double, prediction double"
_ERROR_SUMS_SCHEMA = (
    "step int, n bigint, absolute double, squared double, baseline double"
)
_HOURS_PER_DAY = 24
_ORIGINS_PER_SEGMENT = 1024
_SEGMENTS_PER_BATCH = 32


def forecast_day_ahead(panel_df: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """Forecast the next 24 hours for each subsystem whose latest row has no missing features."""
    origins_df = (
        get_lookback_rows(panel_df)
        .groupBy("subsystem_id")
        .agg(
            *(
                min_by(name, "place").alias(name)
                for name in ("ts", "storage", "inflow")
            ),
            sort_array(collect_list(struct("place", *LAGGED_COLUMNS)), asc=False).alias(
                "recent"
            ),
        )
        .where((size("recent") > LOOKBACK_ROWS) & all_not_null("storage", "inflow"))
        .withColumns({name: col("recent")[name] for name in LAGGED_COLUMNS})
        .drop("recent")
    )

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            history = {
                name: as_matrix(batch[name], LOOKBACK_ROWS + 1)
                for name in LAGGED_COLUMNS
            }
            for step, price, demand in _forecast_recursively(model, batch, history):
                yield pa.record_batch(
                    {
                        "subsystem_id": batch["subsystem_id"],
                        "step": np.full(len(batch), step, np.int32),
                        "origin_ts": batch["ts"],
                        "assumed_demand": demand,
                        "prediction": price,
                    }
                )

    forecasts_df = (
        origins_df.mapInArrow(forecast, _FORECAST_SCHEMA)
        if model
        else create_local_df(panel_df.sparkSession, [], _FORECAST_SCHEMA)
    )
    forecast_ts = add_hours("origin_ts", col("step")).alias("forecast_ts")
    return forecasts_df.select(
        "subsystem_id", "step", "origin_ts", forecast_ts, "assumed_demand", "prediction"
    )


def errors_by_step(panel_df: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """Backtest a 24-step forecast from every test row and aggregate the errors by step.

    Step n is compared with the actual price n rows after the origin. ``baseline_mae`` is the MAE of a seasonal naive
    forecast, which uses the floored price from 24 rows before the forecast row.
    """

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SEGMENTS_PER_BATCH):
                rows = batch["rows"].slice(start, _SEGMENTS_PER_BATCH).flatten()
                yield from _sum_errors_by_step(
                    model, pa.RecordBatch.from_struct_array(rows)
                )

    if model:
        error_sums_df = _build_test_segments(panel_df).mapInArrow(
            sum_errors, _ERROR_SUMS_SCHEMA
        )
    else:
        error_sums_df = create_local_df(panel_df.sparkSession, [], _ERROR_SUMS_SCHEMA)
    return error_sums_df.groupBy("step").agg(
        F.sum("n").alias("n_forecasts"),
        try_divide(F.sum("absolute"), F.sum("n")).alias("mae"),
        sqrt(try_divide(F.sum("squared"), F.sum("n"))).alias("rmse"),
        try_divide(F.sum("baseline"), F.sum("n")).alias("baseline_mae"),
    )


def _build_test_segments(panel_df: DataFrame) -> DataFrame:
    """Collect ordered ``rows`` arrays of up to 1,024 origins (``is_origin``) plus their lookback and horizon rows."""
    series = PER_SUBSYSTEM.measured(panel_df)
    test_with_lookback_df = with_splits(panel_df, series).where(
        col("position") + LOOKBACK_ROWS >= decile_boundary(9)
    )

    def get_segment_id(offset: int) -> Column:
        return floor((col("position") + offset) / _ORIGINS_PER_SEGMENT)

    is_origin = (
        col("split").eqNullSafe(TEST) & (col("stretch") == get_segment_id(0))
    ).alias("is_origin")
    rows_after = (col("series_rows") - 1 - col("position")).alias("rows_after")
    row = struct(
        "position", "ts", "storage", "inflow", *LAGGED_COLUMNS, is_origin, rows_after
    )
    return (
        series.numbered(test_with_lookback_df.where("series_rows > 0"))
        .withColumn(
            "stretch",
            explode(
                sequence(get_segment_id(-_HOURS_PER_DAY), get_segment_id(LOOKBACK_ROWS))
            ),
        )
        .groupBy("subsystem_id", "stretch")
        .agg(sort_array(collect_list(row)).alias("rows"))
        .where(array_contains("rows.is_origin", True))
    )


def _sum_errors_by_step(
    model: BoostedTrees, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each step's forecast error sums over all origins in a batch of concatenated segments."""
    origin_idx = np.flatnonzero(rows["is_origin"].to_numpy(zero_copy_only=False))
    lookback_idx = origin_idx[:, None] + np.arange(-LOOKBACK_ROWS, 1)
    history = {name: rows[name].to_numpy()[lookback_idx] for name in LAGGED_COLUMNS}
    prices = rows["price"].to_numpy()
    rows_after = rows["rows_after"].to_numpy()[origin_idx]
    for step, forecasts, _ in _forecast_recursively(
        model, rows.take(origin_idx), history
    ):
        has_actual = rows_after >= step
        target_idx = origin_idx[has_actual] + step
        errors = prices[target_idx] - forecasts[has_actual]
        baseline_errors = prices[target_idx] - np.maximum(
            prices[target_idx - _HOURS_PER_DAY], PRICE_FLOOR
        )
        yield pa.record_batch(
            {
                "step": pa.array([step], pa.int32()),
                "n": [len(target_idx)],
                "absolute": [np.abs(errors).sum()],
                "squared": [np.square(errors).sum()],
                "baseline": [np.abs(baseline_errors).sum()],
            }
        )


def _forecast_recursively(
    model: BoostedTrees, origins: pa.RecordBatch, history: Mapping[str, np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Forecast all origins at once from their price and demand ``history``, yielding ``(step, price, demand)``."""
    features = {name: origins[name].to_numpy() for name in ("storage", "inflow")}
    ts = pd.DatetimeIndex(origins["ts"].to_numpy())
    for step in range(1, _HOURS_PER_DAY + 1):
        features |= {
            "hour": ts.hour,
            "day_of_week": ts.weekday,
            "month": ts.month,
            "is_weekend": ts.weekday >= 5,
        }
        for name, values in history.items():
            features |= {
                name: values[:, -1],
                f"{name}_mean_{TRAILING_WINDOW_ROWS}": values[
                    :, -1 - TRAILING_WINDOW_ROWS : -1
                ].mean(axis=1),
            }
            features |= {f"{name}_lag_{lag}": values[:, -1 - lag] for lag in LAGS}
        forecast = model.predict(
            np.column_stack([features[name] for name in model.inputs])
        )
        next_values = {
            "price": np.maximum(forecast, PRICE_FLOOR),
            "demand": history["demand"][:, -_HOURS_PER_DAY],
        }
        yield step, next_values["price"], next_values["demand"]
        history = {
            name: np.column_stack([values[:, 1:], next_values[name]])
            for name, values in history.items()
        }
        ts += np.timedelta64(1, "h")
