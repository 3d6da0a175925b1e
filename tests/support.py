"""Helpers for building small tables and comparing results."""

import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rand

from hourwatt.operators.groups import BROADCAST_ROWS_SETTING
from hourwatt.operators.series import BLOCK_ROWS_SETTING
from hourwatt.session import get_shared_dir, create_local_df
from hourwatt.sources import storage
from hourwatt.sources.inputs import SCHEMAS

TableLike = DataFrame | pa.Table | pd.DataFrame

START = datetime(2024, 1, 1)
# Force even small series to be split into blocks, and key tables to use shuffle joins.
LARGE_SCALE_CONF = {BLOCK_ROWS_SETTING: "400", BROADCAST_ROWS_SETTING: "1"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_data_dir(name: str) -> str:
    """Return the path of the named sample data directory under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after 2024-01-01 00:00 (a Monday)."""
    return START + timedelta(hours=offset)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def rows_scanned(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the input record count of each stage run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    counts = []
    yield counts
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    counts += [
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(table_path: str, after_writes: int = 0) -> Iterator[None]:
    """Simulate a crash after the table's rows are written but before the new version is published.

    The first ``after_writes`` versions are published normally.
    """
    original_publish = storage.publish_text
    attempts = []

    def publish_or_crash(spark: SparkSession, path: str, text: str) -> None:
        if path.startswith(f"{table_path}/versions/"):
            attempts.append(path)
            if len(attempts) > after_writes:
                raise SimulatedCrash(path)
        original_publish(spark, path, text)

    with patch.object(storage, "publish_text", publish_or_crash):
        yield


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Row values must be in column order."""
    return create_local_df(spark, rows, SCHEMAS[table_name])


def create_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table with an input table's schema. Row values must be in column order."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_input_file(
    data_dir: Path, table_name: str, rows: pa.Table | Iterable[Sequence]
) -> None:
    """Append one Parquet file to an input table in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else create_arrow_table(table_name, rows),
        part_path,
    )


def write_data_dir(data_dir: Path, **tables: pa.Table | Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_input_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_pandas(data: TableLike) -> pd.DataFrame:
    """Return a Spark, Arrow or pandas result as a pandas DataFrame."""
    if isinstance(data, DataFrame):
        data = data.toArrow()
    return data.to_pandas() if isinstance(data, pa.Table) else data


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples."""
    columns = columns or df.columns
    return [
        tuple(row)
        for row in df.select(*columns)
        .coalesce(1)
        .sortWithinPartitions(*columns)
        .collect()
    ]


def _normalize_for_comparison(data: TableLike) -> pd.DataFrame:
    """Expand arrays into one column per element, then sort rows by non-float columns before float columns."""
    pdf = to_pandas(data)
    for name in [
        name for name in pdf if len(pdf) and isinstance(pdf[name].iloc[0], np.ndarray)
    ]:
        pdf = pdf.drop(columns=name).join(
            pd.DataFrame(np.stack(pdf[name])).add_prefix(name)
        )
    non_float_columns = [name for name in pdf if pdf[name].dtype.kind != "f"]
    return pdf.sort_values(
        non_float_columns + [name for name in pdf if name not in non_float_columns],
        ignore_index=True,
    )


def assert_same_rows(actual: TableLike, expected: TableLike) -> None:
    """Assert that columns, types and rows match, ignoring row order and with a float tolerance of 1e-9."""
    pd.testing.assert_frame_equal(
        _normalize_for_comparison(actual),
        _normalize_for_comparison(expected),
        check_exact=False,
        rtol=1e-9,
        atol=1e-9,
    )


def assert_matches_sql(actual: TableLike, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the result of a DuckDB query, using ``assert_same_rows``."""
    assert_same_rows(actual, run_sql(sql, data_dir))


def generate_random_panel(spark, n_rows):
    """Generate a panel of consecutive hours for 20 subsystems, with seeded random values."""
    measure_names = "price", "storage", "inflow", "demand"
    measure_columns = {
        name: F.round(100 * rand(seed), 2) for seed, name in enumerate(measure_names)
    }
    ts = expr(
        "timestampadd(HOUR, CAST(id DIV 20 AS INT), TIMESTAMP_NTZ '2021-01-01')"
    ).alias("ts")
    key_columns = col("id").alias("row_id"), (col("id") % 20).alias("subsystem_id"), ts
    return spark.range(n_rows).select(*key_columns).withColumns(measure_columns)


def list_scratch_files(spark):
    """Return the data file paths of the session's current checkpoints and intermediate tables."""
    entries = os.walk(urlparse(get_shared_dir(spark)).path)
    return {
        Path(directory, name)
        for directory, _, file_names in entries
        for name in file_names
        if name.startswith("part-")
    }
