"""Jobs that compute descriptive statistics for prices and load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from hourwatt.operators import alignment, market
from hourwatt.plans.feeds import select_load_columns
from hourwatt.sources.feeds import read_feeds
from hourwatt.sources.inputs import read_panel


def floor_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unbroken stretches in which a subsystem's price sat at or below the floor."""
    return market.floor_spells(read_panel(spark, data_dir))


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each subsystem's prices by day, month and year, with unweighted and demand-weighted means."""
    return market.rollup_prices(read_panel(spark, data_dir))


def price_spread_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly price spread across subsystems and identify the cheapest and most expensive."""
    return market.compute_hourly_spread(read_panel(spark, data_dir))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subsystem's load profile by day of week and hour."""
    return market.compute_weekly_profile(
        alignment.aggregate_mean_load(read_feeds(spark, data_dir, ["load"]))
    )


def coupled_price_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subsystems that clear at identical prices for entire days and are therefore not independent series."""
    return market.find_coupled_groups(read_panel(spark, data_dir))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per subsystem and year, from the 1st to the 99th percentile."""
    probabilities = {percent: percent / 100 for percent in (1, 5, 25, 50, 75, 95, 99)}
    return market.compute_approx_quantiles(
        read_panel(spark, data_dir),
        ["subsystem_id", year("ts").alias("year")],
        "price",
        probabilities,
    )


def load_duration_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the load that each subsystem's readings exceed 5%, 10%, ..., 95% of the time."""
    load = select_load_columns(
        alignment.filter_valid_readings(read_feeds(spark, data_dir, ["load"]), "load")
    )
    probabilities = {percent: (100 - percent) / 100 for percent in range(5, 100, 5)}
    curve = market.compute_approx_quantiles(
        load, ["subsystem_id"], "demand", probabilities, label="exceeded_percent"
    )
    return curve.withColumnRenamed("n_rows", "n_readings")
