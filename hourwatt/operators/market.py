"""Descriptive market statistics: price and load distributions across time and subsystems."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    expr,
    isnull,
    lag,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from hourwatt.functions.clock import add_hours, calendar_fields
from hourwatt.functions.scoring import PRICE_FLOOR
from hourwatt.operators.alignment import latest_per_hour
from hourwatt.operators.components import connected_components
from hourwatt.operators.groups import with_group_min, with_group_size
from hourwatt.operators.series import PER_SUBSYSTEM
from hourwatt.session import materialize

# The sketch's relative rank error is about 1 / accuracy, ten times smaller than the 0.001 stated in the reports.
_SKETCH_ACCURACY = 10_000


def compute_approx_quantiles(
    df: DataFrame,
    keys: Sequence[Column | str],
    value_col: str,
    quantiles: Mapping[int, float],
    label: str = "percent",
) -> DataFrame:
    """Return ``n_rows`` and the quantile of ``value_col`` per group and ``label``, within a rank error of 0.001."""
    estimates = percentile_approx(value_col, list(quantiles.values()), _SKETCH_ACCURACY)
    agg_df = df.groupBy(*keys).agg(
        count("*").alias("n_rows"), estimates.alias(value_col)
    )
    key_cols = agg_df.columns[:-2]
    labelled_quantiles = explode(
        map_from_arrays(lit(list(quantiles)), value_col)
    ).alias(label, value_col)
    return agg_df.select(*key_cols, "n_rows", labelled_quantiles).select(
        *key_cols, label, "n_rows", value_col
    )


def floor_spells(panel_df: DataFrame, floor: float = PRICE_FLOOR) -> DataFrame:
    """Find runs of consecutive hours in which a subsystem's price was at or below the floor."""
    series = PER_SUBSYSTEM.measured(panel_df)

    def mark_run_start(window: WindowSpec) -> dict[str, Column]:
        is_same_run = (lag("price").over(window) <= floor) & (
            add_hours(lag("ts").over(window), 1) == col("ts")
        )
        return {"first_ts": when(is_same_run, None).otherwise(col("ts"))}

    hourly_df = latest_per_hour(
        panel_df.select("subsystem_id", "ts", "row_id", "price")
    )
    floor_df = series.sliding(
        hourly_df, mark_run_start, before=1, keep_blocks=True
    ).filter(col("price") <= floor)
    return (
        series.running_max(floor_df, "first_ts")
        .groupBy("subsystem_id", "first_ts")
        .agg(
            F.max("ts").alias("last_ts"),
            count("*").alias("n_hours"),
            count_if(col("price") < floor).alias("n_below"),
            F.min("price").alias("min_price"),
        )
    )


def rollup_prices(panel_df: DataFrame) -> DataFrame:
    """Aggregate prices per subsystem by day, month and year, rolling up sums and counts to weight hours equally."""
    weight = when(col("demand") > 0, col("demand"))
    metric_cols = ("price", "storage", "inflow")
    daily_df = (
        latest_per_hour(panel_df)
        .groupBy("subsystem_id", to_date("ts").alias("day"))
        .agg(
            *(F.sum(name).alias(f"sum_{name}") for name in metric_cols),
            *(count(name).alias(f"n_{name}") for name in metric_cols),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.sum(col("price") * weight).alias("turnover"),
            F.sum(weight).alias("volume"),
        )
    )
    period_starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "year": trunc("day", "year"),
    }
    periods = explode(
        map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    )

    def compute_mean(name: str) -> Column:
        return try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(
            f"mean_{name}"
        )

    return (
        daily_df.select("*", periods.alias("grain", "period_start"))
        .groupBy("subsystem_id", "grain", "period_start")
        .agg(
            F.sum("n_price").alias("n_hours"),
            compute_mean("price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            try_divide(F.sum("turnover"), F.sum("volume")).alias("weighted_price"),
            compute_mean("storage"),
            compute_mean("inflow"),
        )
    )


def compute_hourly_spread(panel_df: DataFrame) -> DataFrame:
    """Return each hour's price spread and its lowest- and highest-priced subsystems, breaking ties by lowest ID."""
    return (
        latest_per_hour(panel_df)
        .groupBy("ts")
        .agg(
            count("*").alias("n_subsystems"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            (F.max("price") - F.min("price")).alias("spread"),
            min_by("subsystem_id", struct("price", "subsystem_id")).alias(
                "cheapest_id"
            ),
            min_by("subsystem_id", struct(-col("price"), "subsystem_id")).alias(
                "dearest_id"
            ),
        )
    )


def compute_weekly_profile(load_df: DataFrame) -> DataFrame:
    """Compute mean and peak ``demand`` per subsystem, day of week and hour."""
    return (
        load_df.filter(col("demand").isNotNull())
        .withColumns(calendar_fields("ts"))
        .groupBy("subsystem_id", "day_of_week", "hour")
        .agg(
            count("*").alias("n_hours"),
            avg("demand").alias("mean_demand"),
            F.max("demand").alias("peak_demand"),
        )
    )


def find_coupled_groups(panel_df: DataFrame) -> DataFrame:
    """Group subsystems into connected components, linking those that have identical prices for a full day.

    Days that never exceed the price floor are excluded, since uncoupled subsystems can also match there. Subsystems
    that share a daily price curve each get an edge to their lowest ID, which avoids generating all pairs.
    """
    is_on_the_hour = col("ts") == add_hours(
        to_date("ts").cast("timestamp_ntz"), F.hour("ts")
    )
    latest_prices = (
        expr(f"max_by(price, IF(hour = {hour}, row_id, NULL))") for hour in range(24)
    )
    daily_df = (
        panel_df.filter(is_on_the_hour)
        .withColumn("hour", F.hour("ts"))
        .groupBy("subsystem_id", to_date("ts").alias("day"))
        .agg(array(*latest_prices).alias("curve"))
    )
    curves_df = materialize(daily_df).filter(
        ~exists("curve", isnull) & (array_max("curve") > PRICE_FLOOR)
    )
    edges_df = with_group_min(
        curves_df, ["day", "curve"], "subsystem_id", "hub"
    ).select("subsystem_id", "hub")
    components_df = connected_components(edges_df).withColumnRenamed(
        "member", "subsystem_id"
    )
    groups_df = (
        panel_df.select("subsystem_id")
        .distinct()
        .join(components_df, "subsystem_id", "left")
        .select("subsystem_id", coalesce("root", "subsystem_id").alias("group_id"))
    )
    return with_group_size(
        groups_df, ["group_id"], "subsystem_id", "group_size"
    ).select(*groups_df.columns, "group_size")
