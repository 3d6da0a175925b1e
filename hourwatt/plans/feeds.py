"""Jobs that parse and validate the four raw feeds and align them into the hourly panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from hourwatt.datasets import DAILY_DATASETS
from hourwatt.operators import alignment, quality
from hourwatt.operators.series import PER_SUBSYSTEM, SINGLE_SERIES
from hourwatt.session import new_scratch_path
from hourwatt.sources.feeds import (
    has_malformed_field,
    is_missing_required_field,
    build_quarantine_rows,
    read_feeds,
    raise_if_malformed,
)
from hourwatt.sources.table import Table


def select_price_columns(readings: DataFrame) -> DataFrame:
    """Select price readings using the panel's column names."""
    return readings.select("row_id", "subsystem_id", "ts", col("value").alias("price"))


def select_load_columns(readings: DataFrame) -> DataFrame:
    """Select load readings using the panel's column names."""
    return readings.select(
        "row_id", "subsystem_id", "area_id", "ts", col("value").alias("demand")
    )


def normalize_price(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each price row's timestamp and price. Malformed values become null, or raise if ``strict``."""
    return select_price_columns(read_feeds(spark, data_dir, ["price"], strict))


def normalize_load(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each load row into a timestamp and finite demand. Malformed values become null, or raise if ``strict``."""
    return select_load_columns(read_feeds(spark, data_dir, ["load"], strict))


def validate_raw_rows(
    spark: SparkSession, data_dir: str, store: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine feed rows that lack a subsystem, timestamp or value, and return each row's validation failures.

    With ``strict``, malformed values raise ``MalformedValueError`` after the quarantine table is written.
    """
    quarantine = Table(spark, f"{store or new_scratch_path(spark)}/faulty_rows")
    quarantine.overwrite(
        build_quarantine_rows(read_feeds(spark, data_dir), is_missing_required_field())
    )
    if strict:
        raise_if_malformed(quarantine.read())
    has_subsystem = col("subsystem_id").isNotNull().alias("has_subsystem")
    return quarantine.read().select(
        "dataset", "row_id", has_subsystem, "time_state", "value_state", "fails_strict"
    )


def first_daily_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate storage and inflow by subsystem and timestamp, keeping the first input row and the row count."""
    return alignment.deduplicate_daily_readings(
        read_feeds(spark, data_dir, DAILY_DATASETS)
    )


def mean_load_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average load readings by subsystem and timestamp across all metering areas."""
    return alignment.aggregate_mean_load(read_feeds(spark, data_dir, ["load"]))


def align_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the four cleaned series on subsystem and timestamp, without filling nulls or dropping rows."""
    return alignment.full_outer_align(read_feeds(spark, data_dir)).withColumnRenamed(
        "row_id", "price_row_id"
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill storage and inflow to every aligned timestamp, including each value's source timestamp."""
    return alignment.forward_fill_daily(read_feeds(spark, data_dir))


def align_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each load reading to the latest storage and inflow at or before its timestamp."""
    readings = read_feeds(spark, data_dir, ["load", *DAILY_DATASETS])
    load = select_load_columns(alignment.filter_keyed_readings(readings, "load")).drop(
        "area_id"
    )
    aligned = alignment.join_as_of(
        load,
        alignment.deduplicate_daily_readings(readings),
        DAILY_DATASETS,
        PER_SUBSYSTEM.measured(readings),
    )
    return aligned.select(*load.columns, *DAILY_DATASETS)


def align_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price to the storage and inflow received by its hour, for backtests without look-ahead bias."""
    readings = read_feeds(spark, data_dir, ["price", *DAILY_DATASETS])
    prices = select_price_columns(alignment.filter_valid_readings(readings, "price"))
    return alignment.join_as_published(
        prices, readings, PER_SUBSYSTEM.measured(readings)
    )


def unified_panel(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build the hourly panel per subsystem, copying rows with a malformed timestamp or value to a quarantine table."""
    error_details = when(
        has_malformed_field(),
        struct("row_id", "time_state", "value_state", "raw_fields"),
    )
    compacted = alignment.compact_readings(
        read_feeds(spark, data_dir).withColumn("junk", error_details), carried=["junk"]
    )
    quarantine_candidates = compacted.select("dataset", "subsystem_id", "junk.*")
    Table(spark, f"{store or new_scratch_path(spark)}/feed_quarantine").overwrite(
        build_quarantine_rows(quarantine_candidates, has_malformed_field())
    )
    return alignment.build_panel_from_compacted(compacted)


def unified_panel_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly panel as a single series, ignoring subsystems, with each row's ``position`` in time order."""
    compacted = alignment.compact_readings(read_feeds(spark, data_dir), SINGLE_SERIES)
    series = SINGLE_SERIES.measured(compacted)
    panel = series.numbered(alignment.build_panel_from_compacted(compacted, series))
    return panel.select("row_id", "position", "ts", *alignment.MEASURES)


def panel_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per subsystem, the price rows kept in the panel or dropped for a missing timestamp, price or demand."""
    return quality.build_drop_report(read_feeds(spark, data_dir))


def look_ahead_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per subsystem, how often and by how much panel storage and inflow differ from point-in-time values."""
    return quality.measure_look_ahead_bias(read_feeds(spark, data_dir))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours published with conflicting prices and report how the price changed."""
    return quality.find_price_revisions(read_feeds(spark, data_dir, ["price"]))


def load_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find load readings that deviate enough from their area's median to distort the hourly mean."""
    readings = read_feeds(spark, data_dir, ["load"])
    return quality.find_outliers(
        select_load_columns(alignment.filter_valid_readings(readings, "load")),
        quality.PER_AREA.measured(readings),
    )
