"""Tests for tables (atomic writes, upserts, retention, batch replay) and the shared directory."""

from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from hourwatt.session import new_scratch_path, get_shared_dir, create_local_df
from hourwatt.sources import storage
from hourwatt.sources.table import RETENTION_SETTING, Table
from tests.support import (
    SimulatedCrash,
    hour,
    create_input_df,
    session_settings,
    stopping_before,
    to_sorted_tuples,
)


def create_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "id int, value string")


def create_panel_df(spark, *rows):
    """Create a panel DataFrame from (row_id, hour, price) tuples."""
    return create_input_df(
        spark,
        "panel_snapshot",
        [(i, 1, hour(h), price, None, None, 1.0) for i, h, price in rows],
    )


def test_upsert_writes_only_new_and_changed_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["id"])
    table.upsert(create_key_value_df(spark, (1, "a"), (2, "b"), (3, None)))
    table.upsert(create_key_value_df(spark, (1, "a"), (2, None), (3, None), (4, "d")))
    assert to_sorted_tuples(table.last_written()) == [(2, None), (4, "d")]
    assert to_sorted_tuples(table.last_replaced()) == [(2, "b")]
    expected = [(1, "a"), (2, None), (3, None), (4, "d")]
    assert (to_sorted_tuples(table.read()), table.unused_folders()) == (expected, [])
    table.compact()
    assert (to_sorted_tuples(table.read()), len(table.unused_folders())) == (
        expected,
        2,
    )


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.overwrite(create_key_value_df(spark, (1, "a")))
    with pytest.raises(PySparkException, match="broken"):
        table.overwrite(spark.range(3).filter(raise_error("broken").isNull()))
    with stopping_before(table.path), pytest.raises(SimulatedCrash):
        table.overwrite(create_key_value_df(spark, (2, "b")))
    assert to_sorted_tuples(table.read()) == [(1, "a")]


def test_unused_folders_from_other_runs_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    table.overwrite(create_key_value_df(spark, (1, "a")))
    first_run_paths = table.parquet_paths()
    monkeypatch.setattr("hourwatt.sources.table._created", defaultdict(dict))
    with session_settings(spark, {RETENTION_SETTING: "0"}):
        for value in "bc":
            table.overwrite(create_key_value_df(spark, (1, value)))
    assert table.unused_folders() == first_run_paths


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1):
        table.append(create_key_value_df(spark, (batch_id, "a")), batch_id)
    assert to_sorted_tuples(table.read()) == [(0, "a"), (1, "a")]


def test_raises_on_missing_table_schema_mismatch_and_version_conflict(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(create_key_value_df(spark, (1, "a")))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1))
    with pytest.raises(FileExistsError):
        storage.publish_text(spark, str(next(tmp_path.glob("versions/*.json"))), "{}")


def test_scratch_paths_are_under_shared_dir(spark):
    assert Path(new_scratch_path(spark)).parents[1] == Path(get_shared_dir(spark))


def test_shared_dir_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
