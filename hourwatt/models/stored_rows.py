"""Compact Parquet storage for model rows, only slightly larger than the source panel.

Lags, rolling means and the target are shifted or averaged prices and demands of neighbouring rows. Train and validation
rows are therefore encoded as arrays, one record per *run* of rows, storing only the derived values that cannot be
recomputed from the run: at its boundaries and around dropped rows. Row order affects storage size, never correctness.
Test rows are stored one per record, since jobs select individual columns from them.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, StructField, StructType

from hourwatt.functions.clock import calendar_fields
from hourwatt.operators.features import (
    LAGGED_COLUMNS,
    LAGS,
    TRAILING_WINDOW_ROWS,
    SPLITS,
    TEST,
    TRAIN,
    VALIDATION,
    in_split,
    model_rows,
)
from hourwatt.operators.groups import union_all
from hourwatt.operators.series import PER_SUBSYSTEM, SeriesSpec
from hourwatt.session import arrow_byte_limit_disabled, in_turn_as_parquet

_SHIFTED_COLUMNS = {
    f"{name}_lag_{lag}": (name, lag) for lag in LAGS for name in LAGGED_COLUMNS
} | {"target": ("price", -1)}
_ROLLING_MEAN_COLUMNS = {
    f"{name}_mean_{TRAILING_WINDOW_ROWS}": name for name in LAGGED_COLUMNS
}
_DERIVED_COLUMNS = (*_SHIFTED_COLUMNS, *_ROLLING_MEAN_COLUMNS)
# Small row groups bound memory: Spark batches thousands of records regardless of array length, but never across row groups.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}
# IDs, timestamps and positions increase in regular steps. Parquet only delta-encodes them if dictionary encoding is off.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def stored_rows(rows: DataFrame, until: ExitStack | None = None) -> DataFrame:
    """Materialize model rows in the shared directory, partitioned by ``split`` to allow partition pruning."""
    return _materialize_chunks([rows], until)


def materialize_model_rows(
    panel: DataFrame,
    series: SeriesSpec = PER_SUBSYSTEM,
    until: ExitStack | None = None,
    with_test_rows: bool = True,
) -> DataFrame:
    """Materialize a panel's ``model_rows`` like ``stored_rows``. Large panels are shuffled one chunk of series at a time."""
    chunks = [model_rows(*chunk) for chunk in series.portions(panel)]
    return _materialize_chunks(
        chunks if with_test_rows else [df.filter(~in_split(TEST)) for df in chunks],
        until,
    )


def _materialize_chunks(
    chunks: Sequence[DataFrame], until: ExitStack | None
) -> DataFrame:
    calendar_cols = calendar_fields("ts")
    row_schema = chunks[0].drop(*calendar_cols, "split").schema.toNullable()
    override_schema = StructType().add("at", "long").add("value", "double")
    run_schema = StructType(
        [
            StructField(
                field.name,
                ArrayType(
                    override_schema
                    if field.name in _DERIVED_COLUMNS
                    else field.dataType
                ),
            )
            for field in row_schema
        ]
    )
    record_schema = (
        StructType()
        .add("split", "string")
        .add("row", row_schema)
        .add("run", run_schema)
    )
    encoded_chunks = [
        df.drop(*calendar_cols).mapInArrow(_encode_batches, record_schema)
        for df in chunks
    ]
    with arrow_byte_limit_disabled(chunks[0].sparkSession):
        records = in_turn_as_parquet(
            encoded_chunks,
            "split",
            until=until,
            options=_SMALL_ROW_GROUP_OPTIONS | _DELTA_ENCODING_OPTIONS,
        )

    def read_split(split: str) -> DataFrame:
        split_records = records.filter(in_split(split))
        decoded = (
            split_records.select("row.*")
            if split == TEST
            else split_records.select("run.*").mapInArrow(_decode_runs, row_schema)
        )
        return decoded.withColumn("split", lit(split))

    return (
        union_all(map(read_split, SPLITS))
        .withColumns(calendar_cols)
        .select(*chunks[0].columns)
    )


def _compute_derived_columns(columns: Mapping[str, pa.Array]) -> dict[str, np.ndarray]:
    """Compute the derived columns assuming consecutive rows. Means use the same summation order as a Spark window."""
    values = {
        name: columns[name].to_numpy(zero_copy_only=False) for name in LAGGED_COLUMNS
    }
    derived = {
        name: np.roll(values[source_col], offset)
        for name, (source_col, offset) in _SHIFTED_COLUMNS.items()
    }
    for name, source_col in _ROLLING_MEAN_COLUMNS.items():
        derived[name] = (
            sum(
                np.roll(values[source_col], offset)
                for offset in range(TRAILING_WINDOW_ROWS, 0, -1)
            )
            / TRAILING_WINDOW_ROWS
        )
    return derived


def _encode_run(rows: pa.RecordBatch) -> pa.StructArray:
    columns = dict(zip(rows.schema.names, rows.columns))
    for name, computed in _compute_derived_columns(columns).items():
        actual = columns[name].to_numpy(zero_copy_only=False)
        override_indices = np.flatnonzero(
            (actual != computed) | (np.signbit(actual) != np.signbit(computed))
        )
        columns[name] = pa.StructArray.from_arrays(
            [override_indices, columns[name].take(override_indices)], ["at", "value"]
        )
    arrays = [
        pa.ListArray.from_arrays([0, len(values)], values)
        for values in columns.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(columns))


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_by_split = {
            split: batch.drop_columns("split").filter(pc.equal(batch["split"], split))
            for split in SPLITS
        }
        test_rows = rows_by_split[TEST].to_struct_array()
        runs = pa.concat_arrays(
            [_encode_run(rows_by_split[TRAIN]), _encode_run(rows_by_split[VALIDATION])]
        )
        yield pa.record_batch(
            {
                "split": [TRAIN, VALIDATION, *[TEST] * len(test_rows)],
                "row": pa.concat_arrays(
                    [pa.nulls(len(runs), test_rows.type), test_rows]
                ),
                "run": pa.concat_arrays([runs, pa.nulls(len(test_rows), runs.type)]),
            }
        )


def _decode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in zip(*batch.columns):
            columns = {
                name: array.values for name, array in zip(batch.schema.names, run)
            }
            for name, computed in _compute_derived_columns(columns).items():
                override_indices, override_values = columns[name].flatten()
                null_mask = np.zeros(len(computed), bool)
                computed[override_indices.to_numpy()] = override_values.to_numpy(
                    zero_copy_only=False
                )
                null_mask[override_indices.to_numpy()] = (
                    override_values.is_null().to_numpy(zero_copy_only=False)
                )
                columns[name] = pa.array(computed, mask=null_mask)
            yield pa.record_batch(columns)
