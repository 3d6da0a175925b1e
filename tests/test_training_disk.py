"""Tests for peak disk usage during training."""

from contextlib import contextmanager
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, nullif

from hourwatt.models import boosting
from hourwatt.models.backtest import Backtest
from hourwatt.models.ensemble import BoostingSettings
from hourwatt.models.stored_rows import materialize_model_rows
from hourwatt.operators.features import model_rows
from hourwatt.sources.inputs import read_panel
from tests.support import write_data_dir, generate_random_panel, list_scratch_files

MINIMAL_SETTINGS = BoostingSettings(max_rounds=3, max_depth=1, overlap=0)
N_ROWS = 40_000


@pytest.fixture(scope="module")
def history_data(spark, tmp_path_factory):
    panel = generate_random_panel(spark, N_ROWS).withColumn(
        "subsystem_id", nullif("subsystem_id", lit(0))
    )
    return write_data_dir(
        tmp_path_factory.mktemp("history"), panel_snapshot=panel.toArrow()
    )


@contextmanager
def bytes_held(spark):
    """Yield a list that records the total size of new scratch files each time training materializes encoded rows."""
    initial_files = list_scratch_files(spark)
    original_materialize = boosting.materialize
    sizes = []

    def materialize_and_record_size(df, until):
        stored_df = original_materialize(df, until)
        sizes.append(
            sum(
                file.stat().st_size
                for file in list_scratch_files(spark) - initial_files
            )
        )
        return stored_df

    with patch.object(boosting, "materialize", materialize_and_record_size):
        yield sizes


def test_large_panel_is_shuffled_in_chunks(spark, history_data, monkeypatch):
    panel = read_panel(spark, history_data)
    monkeypatch.setattr("hourwatt.operators.series._PORTION_CORE_ROWS", 100)
    with patch(
        "hourwatt.models.stored_rows.model_rows", wraps=model_rows
    ) as model_rows_spy:
        df = Backtest.run(panel, settings=MINIMAL_SETTINGS).rows
    chunk_sizes = [call.args[0].count() for call in model_rows_spy.call_args_list]
    assert sum(chunk_sizes) == N_ROWS and max(chunk_sizes) <= N_ROWS / 2
    assert sorted(map(repr, df.collect())) == sorted(
        map(repr, model_rows(panel).collect())
    )


def test_id_timestamp_and_position_columns_compress_well(spark, history_data):
    df = materialize_model_rows(read_panel(spark, history_data))
    footers = [
        pq.read_metadata(urlparse(file).path).to_dict() for file in df.inputFiles()
    ]
    columns = [
        column
        for footer in footers
        for row_group in footer["row_groups"]
        for column in row_group["columns"]
    ]
    monotonic_columns = [
        column
        for column in columns
        if column["path_in_schema"].split(".")[1] in ("row_id", "ts", "position")
    ]
    assert (
        0
        < sum(column["total_compressed_size"] for column in monotonic_columns)
        < N_ROWS / 2
    )


def test_large_fit_never_stores_two_copies_of_training_data(
    spark, history_data, monkeypatch
):
    df = materialize_model_rows(read_panel(spark, history_data))
    expected = Backtest.fit(df, MINIMAL_SETTINGS).model.to_record()
    initial_files = list_scratch_files(spark)
    monkeypatch.setattr(boosting, "_PART_CORE_ROWS", 100)
    with bytes_held(spark) as setup_bytes:
        training_set = boosting.DistributedTrainingSet(df)
    training_set.fold_after = 1
    assert training_set.fit(MINIMAL_SETTINGS).to_record() == expected
    with bytes_held(spark) as fit_bytes:
        assert training_set.last_fit(MINIMAL_SETTINGS).to_record() == expected
    assert (
        max(setup_bytes) < 1.5 * setup_bytes[-1]
        and max(fit_bytes) < 1.5 * setup_bytes[-1]
    )
    assert list_scratch_files(spark) <= initial_files
