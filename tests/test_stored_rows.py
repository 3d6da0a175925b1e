"""Tests for stored model rows: round-trip correctness and storage footprint in training jobs."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, get, lit, nullif, struct, when
from hourwatt.models.stored_rows import stored_rows
from hourwatt.operators.features import model_rows
from hourwatt.session import materialize
from tests.support import write_data_dir, generate_random_panel


def get_total_file_size(df):
    return sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())


@pytest.fixture(scope="module")
def history_data(spark, tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("history"),
        panel_snapshot=generate_random_panel(spark, 60_000).toArrow(),
    )


@pytest.mark.parametrize("order", [("subsystem_id", "position"), ("inflow",)])
def test_rows_round_trip_with_gaps_duplicates_and_special_values(spark, order):
    special_value = get(
        lit([None, float("nan"), float("inf"), -0.0]), (col("row_id") % 397).cast("int")
    )
    panel = generate_random_panel(spark, 8_000).withColumns(
        {
            "demand": when(col("row_id") % 397 < 4, special_value).otherwise(
                col("demand")
            ),
            "price": when(col("row_id") % 501 > 0, col("price")),
            "storage": when(col("row_id") % 303 > 0, col("storage")),
            "subsystem_id": nullif(col("subsystem_id").cast("string"), lit("0")),
            "kept": struct(col("row_id").cast("string").alias("note")),
        }
    )
    original_df = materialize(
        model_rows(panel.union(panel.filter("row_id % 77 = 0"))).orderBy(*order)
    )
    stored_df = stored_rows(original_df)
    assert stored_df.dtypes == original_df.dtypes
    assert (
        sorted(map(repr, stored_df.collect()))
        == sorted(map(repr, original_df.collect()))
        != []
    )
    assert stored_rows(original_df.limit(0)).isEmpty()
