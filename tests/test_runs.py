"""End-to-end tests for the pipelines and the CLI."""

import math
import random

import pytest

from hourwatt import cli
from hourwatt.datasets import DATASETS, REMOTE_DATASETS
from hourwatt.models.ensemble import ModelStore
from hourwatt.plans import market_sql
from tests.awkward import generate_price
from tests.support import assert_matches_sql, hour


def write_csv_files(output_dir):
    """Write CSV files with three weeks of synthetic data for one subsystem."""
    rng = random.Random(0)
    timestamps = [hour(offset) for offset in range(21 * 24)]
    lines = {
        "price": [
            f"{ts:%Y%m;%d;%H};{generate_price(rng, 5, ts)}".replace(".", ",")
            for ts in timestamps
        ],
        "load": [f"{ts};{1000 + ts.hour}" for ts in timestamps],
        "storage": ["2024-01-01;50,5"],
        "inflow": ["2024-01-01;90.5"],
    }
    for name, dataset in DATASETS.items():
        header = ";".join(["id_subsistema", *dataset.time_fields, dataset.value_field])
        (output_dir / dataset.file_name.format(year=2024)).write_text(
            "\n5;".join([header, *lines[name]])
        )


def test_forecast_and_dashboard_commands_on_csv_files(spark, tmp_path, capsys):
    write_csv_files(tmp_path)
    store_path = str(tmp_path / "store")
    address_args = [
        arg
        for name in REMOTE_DATASETS
        for arg in ("--address", name, f"{tmp_path}/{DATASETS[name].file_name}")
    ]
    forecast_args = ["forecast", str(tmp_path), "--store", store_path, *address_args]
    assert (
        cli.main([*forecast_args, "--last-year", "2022"], spark)
        == cli.main(["dashboard", "--store", store_path], spark)
        == 1
    )
    assert cli.main(forecast_args, spark) == 0
    assert ModelStore(spark, store_path).load().n_train == (21 * 24 - 169) * 8 // 10
    assert cli.main(["dashboard", "--store", store_path, "--window", "24"], spark) == 0
    assert "/MWh" in capsys.readouterr().out


def test_jobs_are_listed_and_run_by_name(spark, awkward_data, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "floor_spells: The unbroken stretches" in capsys.readouterr().out
    output_path = str(tmp_path / "spells")
    assert (
        cli.main(["run", "floor_spells", awkward_data, "--output", output_path], spark)
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), market_sql.FLOOR_PRICE_RUNS, awkward_data
    )
