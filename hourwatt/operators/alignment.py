"""Align hourly prices and load with daily storage and inflow.

The input is a table of readings with ``dataset``, the series keys, ``ts``, ``value`` and the input order columns.
A ``SeriesSpec`` defines the keys and the sort order: ``ts`` followed by the input order.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from hourwatt.datasets import DAILY_DATASETS
from hourwatt.operators.groups import (
    all_not_null,
    prevent_filter_pushdown,
    first_per_key,
    prepare_join_side,
    last_per_key,
    union_all,
)
from hourwatt.operators.series import PER_SUBSYSTEM, SeriesSpec
from hourwatt.session import materialize_as_parquet

MEASURES = ("price", "storage", "inflow", "demand")


def filter_keyed_readings(
    readings: DataFrame, *datasets: str, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    """Return readings from the given datasets with non-null keys and timestamp."""
    keyed = readings.filter(col("dataset").isin(*datasets)).filter(
        all_not_null(*series.keys)
    )
    return prevent_filter_pushdown(keyed, "ts").filter(col("ts").isNotNull())


def filter_valid_readings(
    readings: DataFrame, *datasets: str, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    """Return readings from the given datasets with non-null keys, timestamp and value."""
    return prevent_filter_pushdown(
        filter_keyed_readings(readings, *datasets, series=series), "value"
    ).filter(col("value").isNotNull())


def deduplicate_daily_readings(
    readings: DataFrame, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    """Keep the first storage and inflow reading per series and timestamp, even if null, with the group size as ``n_rows``."""
    daily = filter_keyed_readings(readings, *DAILY_DATASETS, series=series).select(
        "dataset", *series.keys, *series.order, "value"
    )
    return first_per_key(
        daily,
        ["dataset", *series.keys, "ts"],
        series.order[1:],
        count("*").alias("n_rows"),
    )


def aggregate_load_totals(
    readings: DataFrame, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    """Aggregate load per series and timestamp into ``total``, ``n_rows`` and the non-null count ``n_values``."""
    return (
        filter_keyed_readings(readings, "load", series=series)
        .groupBy(*series.keys, "ts")
        .agg(
            F.sum("value").alias("total"),
            count("*").alias("n_rows"),
            count("value").alias("n_values"),
        )
    )


def totals_to_mean_load(totals: DataFrame) -> DataFrame:
    """Replace ``total`` from ``aggregate_load_totals`` with the mean, ``demand``, which is null if there are no values."""
    return totals.withColumn(
        "total", try_divide("total", "n_values")
    ).withColumnRenamed("total", "demand")


def aggregate_mean_load(
    readings: DataFrame, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    """Compute ``demand`` as the mean (not the sum) of the load values per series and timestamp."""
    return totals_to_mean_load(aggregate_load_totals(readings, series))


def join_as_of(
    df: DataFrame, readings: DataFrame, datasets: tuple[str, ...], series: SeriesSpec
) -> DataFrame:
    """Join each row to the latest non-null reading of each dataset at or before its timestamp, with no staleness limit.

    Adds ``<dataset>`` and ``<dataset>_ts``. ``readings`` must have one row per dataset, series and timestamp. The inputs
    are unioned, sorted and forward-filled, which avoids the fan-out of a range join.
    """
    return _carry_forward(df, readings, datasets, series, col("ts"), ())


def join_as_published(
    df: DataFrame, readings: DataFrame, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    """Join raw storage and inflow readings like ``join_as_of``, using only those received by each row's timestamp.

    Among readings with the same timestamp, the most recently received one is used.
    """
    daily = filter_keyed_readings(readings, *DAILY_DATASETS, series=series)
    return _carry_forward(
        df,
        daily,
        DAILY_DATASETS,
        series,
        greatest("ts", "received_at"),
        ("received_at", "row_id"),
    )


def _carry_forward(
    df: DataFrame,
    readings: DataFrame,
    datasets: tuple[str, ...],
    series: SeriesSpec,
    available_at: Column,
    precedence_cols: tuple[str, ...],
) -> DataFrame:
    """Forward-fill the latest reading, by timestamp and ``precedence_cols``, onto rows at or after ``available_at``."""
    reading_struct = struct("ts", *precedence_cols, "value")
    tie_breakers = [name for name in series.order[1:] if name in df.columns]
    events = readings.filter(col("value").isNotNull()).select(
        *series.keys,
        *(name for name in tie_breakers if name in precedence_cols),
        available_at.alias("ts"),
        lit(False).alias("_is_row"),
        *(
            when(col("dataset") == name, reading_struct).alias(name)
            for name in datasets
        ),
    )
    timeline = union_all([df.withColumn("_is_row", lit(True)), events])
    filled = series.ordered_by("ts", "_is_row", *tie_breakers).running_max(
        timeline, *datasets
    )
    value_ts_pairs = [
        (col(name)["value"].alias(name), col(name)["ts"].alias(f"{name}_ts"))
        for name in datasets
    ]
    return filled.filter("_is_row").select(
        *df.columns, *(column for pair in value_ts_pairs for column in pair)
    )


def select_price_rows(
    readings: DataFrame, series: SeriesSpec = PER_SUBSYSTEM, carried: Sequence[str] = ()
) -> DataFrame:
    """Select price readings with non-null keys, timestamp and ``price``, keeping duplicates."""
    prices = filter_valid_readings(readings, "price", series=series)
    return prices.select(
        *series.keys, *series.order, col("value").alias("price"), *carried
    )


def _to_demand_readings(load: DataFrame, series: SeriesSpec) -> DataFrame:
    return load.select(
        lit("demand").alias("dataset"), *series.keys, "ts", col("demand").alias("value")
    )


def with_daily_and_demand(
    prices: DataFrame, daily: DataFrame, load: DataFrame, series: SeriesSpec
) -> DataFrame:
    """Add storage and inflow as of each row's timestamp, and demand at that exact timestamp (null if missing)."""
    aligned = join_as_of(
        prices,
        union_all([daily, _to_demand_readings(load, series)]),
        (*DAILY_DATASETS, "demand"),
        series,
    )
    exact_demand = when(col("demand_ts") == col("ts"), col("demand"))
    return aligned.select(
        *prices.columns, *DAILY_DATASETS, exact_demand.alias("demand")
    )


def assemble_panel(
    prices: DataFrame, daily: DataFrame, load: DataFrame, series: SeriesSpec
) -> DataFrame:
    """Build the panel from the outputs of ``select_price_rows``, ``deduplicate_daily_readings`` and ``aggregate_mean_load``."""
    aligned = with_daily_and_demand(prices, daily, load, series).filter(
        col("demand").isNotNull()
    )
    leading_cols = [*series.order[1:], *series.keys, "ts", *MEASURES]
    return aligned.select(*leading_cols, *aligned.drop(*leading_cols).columns)


def compact_readings(
    readings: DataFrame, series: SeriesSpec = PER_SUBSYSTEM, carried: Sequence[str] = ()
) -> DataFrame:
    """Materialize only the required columns of the readings, with load averaged per series and timestamp.

    The ``carried`` columns are part of the grouping key, so they must be null in load readings that are to be averaged.
    """
    is_load = col("dataset") == "load"
    non_load = readings.filter(~is_load).select(
        "dataset", *series.keys, *series.order, "value", *carried
    )
    load = (
        readings.filter(is_load)
        .groupBy(*series.keys, "ts", *carried)
        .agg(avg("value").alias("value"))
    )
    return materialize_as_parquet(
        union_all([non_load, load.withColumn("dataset", lit("load"))])
    )


def build_panel_from_compacted(
    compacted: DataFrame,
    series: SeriesSpec = PER_SUBSYSTEM,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build the hourly panel from ``compact_readings`` output. Series size depends on hours, not on metering areas."""
    load = filter_keyed_readings(compacted, "load", series=series).withColumnRenamed(
        "value", "demand"
    )
    panel_inputs = (
        select_price_rows(compacted, series, carried),
        deduplicate_daily_readings(compacted, series),
        load,
    )
    return assemble_panel(*panel_inputs, series.measured(compacted))


def build_hourly_panel(
    readings: DataFrame, series: SeriesSpec = PER_SUBSYSTEM, carried: Sequence[str] = ()
) -> DataFrame:
    """Build the hourly panel: every price with a matching demand, plus storage and inflow as of its timestamp.

    Daily readings are forward-filled before any hour is dropped, so they apply even when the midnight price is missing.
    The ``carried`` columns pass through from the price readings. Only the keys are read twice; the rest is computed once.
    """
    measured_series = series.measured(readings)
    if measured_series.blocks > 1:
        return build_panel_from_compacted(
            compact_readings(readings, series, carried), series, carried
        )
    panel_inputs = (
        select_price_rows(readings, series, carried),
        deduplicate_daily_readings(readings, series),
        aggregate_mean_load(readings, series),
    )
    return assemble_panel(*panel_inputs, measured_series)


def expand_shared_readings(
    readings: DataFrame,
    shared_datasets: Sequence[str],
    series: SeriesSpec = PER_SUBSYSTEM,
) -> DataFrame:
    """Replace the keyless readings of ``shared_datasets`` with their value at each price row's series and timestamp."""
    is_shared = col("dataset").isin(*shared_datasets)
    global_series = SeriesSpec((), series.order)
    price_hours = select_price_rows(readings, series).select(*series.keys, "ts")
    shared_inputs = deduplicate_daily_readings(
        readings.filter(is_shared), global_series
    ), aggregate_mean_load(readings.filter(is_shared), global_series)
    aligned = with_daily_and_demand(
        price_hours.select("ts").distinct(), *shared_inputs, global_series
    ).withColumnRenamed("demand", "load")
    shared_values = prepare_join_side(
        aligned.unpivot("ts", list(shared_datasets), "dataset", "value")
    )
    return union_all(
        [readings.filter(~is_shared), price_hours.join(shared_values, "ts")]
    )


def full_outer_align(
    readings: DataFrame, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    """Align the four datasets as a full outer join, without filling or dropping. Only prices keep duplicate timestamps.

    ``seq`` numbers the rows within a timestamp from 0. The input order columns come from the price row, or are null.
    """
    series = series.measured(readings)
    timestamp_keys = (*series.keys, "ts")
    input_order = series.order[1:]
    sources = [
        filter_keyed_readings(readings, "price", series=series).select(
            "dataset", *timestamp_keys
        ),
        deduplicate_daily_readings(readings, series),
        _to_demand_readings(aggregate_mean_load(readings, series), series),
    ]
    non_price_cols = (*DAILY_DATASETS, "demand")
    summaries = (
        union_all(sources)
        .groupBy(*timestamp_keys)
        .agg(
            *(
                F.max(when(col("dataset") == name, col("value"))).alias(name)
                for name in non_price_cols
            ),
            bool_or(col("dataset") == "price").alias("_has_price"),
        )
    )
    prices = filter_keyed_readings(readings, "price", series=series).select(
        *timestamp_keys, *input_order, col("value").alias("price")
    )
    # Each summary row has a null input order, so it sorts before its timestamp's prices and is forward-filled onto them.
    per_timestamp = replace(series, keys=timestamp_keys, order=input_order)
    aligned = per_timestamp.running_max(
        per_timestamp.numbered(union_all([summaries, prices]), keep_blocks=True),
        *non_price_cols,
    )
    seq = greatest(col("position") - 1, lit(0)).cast("int")
    return aligned.filter("position > 0 OR NOT _has_price").select(
        *timestamp_keys, seq.alias("seq"), *input_order, *MEASURES
    )


def forward_fill_daily(
    readings: DataFrame, series: SeriesSpec = PER_SUBSYSTEM
) -> DataFrame:
    """Forward-fill storage and inflow, with their source timestamps, to every timestamp in any of the four datasets."""
    series = series.measured(readings)
    timestamps = (
        filter_keyed_readings(readings, "price", "load", *DAILY_DATASETS, series=series)
        .select(*series.keys, "ts")
        .distinct()
    )
    return join_as_of(
        timestamps, deduplicate_daily_readings(readings, series), DAILY_DATASETS, series
    )


def latest_per_hour(panel: DataFrame) -> DataFrame:
    """Deduplicate by subsystem and timestamp, keeping the row with the highest ``row_id``."""
    return last_per_key(panel, ["subsystem_id", "ts"], ["row_id"])
