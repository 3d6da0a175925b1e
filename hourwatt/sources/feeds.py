"""Parse the four raw feeds into *readings*, the common schema used by all alignment steps.

A reading has ``dataset``, ``row_id``, ``subsystem_id``, ``ts`` and ``value``. Feed readings also have ``area_id``
(load only), ``received_at``, the parse status of the time and value, and, for invalid rows, ``raw_fields`` as JSON.
Spark prunes any columns that a job does not use.
"""

from collections.abc import Callable, Iterable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from hourwatt.datasets import DATASETS, Dataset
from hourwatt.errors import MalformedValueError
from hourwatt.functions import parsing
from hourwatt.operators.groups import union_all
from hourwatt.sources.inputs import read_input

_METADATA_COLUMNS = ("row_id", "subsystem_id", "area_id", "received_at")


@cache
def _build_typed_columns(
    dataset: Dataset, value_is_text: bool
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build a feed's timestamp, value and parse status expressions. Cached because this takes many JVM calls."""
    time_cols = [F.col(name.lower()) for name in dataset.time_fields]
    if len(time_cols) == 1:
        ts = parsing.mixed_timestamp(*time_cols)
        is_time_missing = parsing.is_missing_text(*time_cols)
    else:
        ts = parsing.timestamp_from_parts(*time_cols)
        is_time_missing = reduce(or_, (col.isNull() for col in time_cols))

    raw_value = F.col(dataset.value_field.lower())
    if value_is_text:
        value = parsing.decimal_comma(raw_value)
        is_value_missing = parsing.is_missing_text(raw_value)
    else:
        value = parsing.finite(raw_value.cast("double"))
        is_value_missing = parsing.is_missing_number(raw_value)

    status_cols = {
        "time_state": parsing.parse_status(F.col("ts"), is_time_missing),
        "value_state": parsing.parse_status(F.col("value"), is_value_missing),
    }
    return {"ts": ts, "value": value}, status_cols


def parse_feed(raw_df: DataFrame, dataset: Dataset, strict: bool = False) -> DataFrame:
    """Parse each row of a batch or streaming feed into a reading.

    Malformed values become null, or fail the job if ``strict``. A string value column is parsed as decimal-comma text,
    and a numeric one is cast to double.
    """
    typed_cols, status_cols = _build_typed_columns(
        dataset, dict(raw_df.dtypes)[dataset.value_field.lower()] == "string"
    )
    raw_fields = to_json(struct(*raw_df.columns), {"ignoreNullFields": "false"})
    audit_cols = {
        "dataset": lit(dataset.name),
        **status_cols,
        "raw_fields": when(is_missing_required_field(), raw_fields),
    }
    metadata_cols = [name for name in raw_df.columns if name in _METADATA_COLUMNS]
    readings = (
        raw_df.withColumns(typed_cols)
        .withColumns(audit_cols)
        .select(*metadata_cols, *typed_cols, *audit_cols)
    )
    if strict:
        error_message = concat(lit(f"junk in the {dataset.name} feed: "), "raw_fields")
        readings = readings.filter(
            when(has_malformed_field(), raise_error(error_message)).otherwise(True)
        )
    return readings


def read_feeds(
    spark: SparkSession,
    data_dir: str,
    dataset_names: Iterable[str] = tuple(DATASETS),
    strict: bool = False,
    reader: Callable[[SparkSession, str, str], DataFrame] = read_input,
) -> DataFrame:
    """Read and parse the named feeds from ``data_dir`` and union their readings."""
    datasets = [DATASETS[name] for name in dataset_names]
    return union_all(
        parse_feed(reader(spark, data_dir, dataset.feed), dataset, strict)
        for dataset in datasets
    )


def has_malformed_field() -> Column:
    """Return whether a reading's time or value was present but could not be parsed."""
    return (F.col("time_state") == "junk") | (F.col("value_state") == "junk")


def is_missing_required_field() -> Column:
    """Return whether a reading's subsystem, timestamp or value is null."""
    return (
        F.col("subsystem_id").isNull() | F.col("ts").isNull() | F.col("value").isNull()
    )


def build_quarantine_rows(readings: DataFrame, condition: Column) -> DataFrame:
    """Build quarantine rows, with the rejection reason and raw fields, for readings that match ``condition``."""
    reasons = [
        when(F.col("subsystem_id").isNull(), "missing subsystem"),
        *(
            when(
                F.col(f"{field}_state") != "ok",
                concat(f"{field}_state", lit(f" {field}")),
            )
            for field in ("time", "value")
        ),
    ]
    rejected_df = readings.filter(condition).select(
        "dataset", "row_id", "subsystem_id", "time_state", "value_state", "raw_fields"
    )
    return rejected_df.withColumns(
        {"fails_strict": has_malformed_field(), "reason": concat_ws(", ", *reasons)}
    )


def raise_if_malformed(quarantine_df: DataFrame) -> None:
    """Raise ``MalformedValueError`` with an example if any quarantined row has a malformed field."""
    example = quarantine_df.filter("fails_strict").first()
    if example:
        raise MalformedValueError(
            f"{example.reason} in the {example.dataset} feed: {example.raw_fields}"
        )
