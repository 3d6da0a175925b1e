"""Test quoted CSV fields, text region codes, and custom timestamp and number formats. All data is synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from hourwatt import cli
from hourwatt.dashboard import Dashboard
from hourwatt.datasets import DATASETS
from hourwatt.functions import parsing
from hourwatt.session import create_local_df
from tests.awkward import generate_price
from tests.support import hour, to_sorted_tuples

SETTINGS = {
    "text_regions": True,
    "datasets": {
        "price": {
            "quoted": True,
            "region_field": "ZONE",
            "codes": {"SUDESTE": "SE", "ZONA (.)": "$1"},
        },
        "storage": {
            "quoted": True,
            "time_patterns": ["yyyy/MM/dd"],
            "notation": "comma",
        },
        "inflow": {
            "region_field": None,
            "time_patterns": ["dd/MM/yyyy"],
            "notation": "point",
        },
        "load": {
            "time_patterns": ["yyyy-MM-dd HH:mm:ss.SSS", "yyyy-MM-dd HH:mm:ss"],
            "notation": "point",
        },
    },
}
HEADERS = {
    "price": '"ZONE";"MES_REFERENCIA";"DIA";"HORA";"PLD_HORA";"a;note"',
    "storage": '"id_subsistema";"ear_data";"ear_verif_subsistema_percentual"',
    "inflow": "ena_data;ena_armazenavel_regiao_percentualmlt",
    "load": "id_subsistema;din_instante;val_cargaenergiahomwmed",
}


def write_files(directory, **lines_by_dataset):
    for name, header in HEADERS.items():
        (directory / DATASETS[name].file_name.format(year=2024)).write_text(
            "\n".join([header, *lines_by_dataset[name]])
        )


def apply_parser(spark, parser, texts):
    return dict(
        create_local_df(spark, zip(texts), "text string")
        .select("text", parser(col("text")))
        .collect()
    )


def test_lenient_number_parser_accepts_exponents_and_leading_decimal_separators(spark):
    point_cases = {
        "1.5e3": 1500.0,
        " .5 ": 0.5,
        "-2.": -2.0,
        "1e999": None,
        "1d": None,
        ".": None,
        "1,5": None,
        None: None,
    }
    comma_cases = {"1.234,5": 1234.5, ",5": 0.5, "1,5E-1": 0.15, "NaN": None}
    assert (
        apply_parser(
            spark, lambda text: parsing.parse_lenient_number(text, "point"), point_cases
        )
        == point_cases
    )
    assert (
        apply_parser(
            spark, lambda text: parsing.parse_lenient_number(text, "comma"), comma_cases
        )
        == comma_cases
    )


def test_timestamp_patterns_are_tried_in_order_regardless_of_time_zone(spark):
    cases = {
        "2024-03-10 02:30:00.250": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        " 1200/01/02 ": datetime(1200, 1, 2),
        **dict.fromkeys(["2024/02/30", "2024/01/02 x", "0999/01/02", "", None]),
    }
    patterns = ["yyyy-MM-dd HH:mm:ss.SSS", "yyyy/MM/dd"]
    assert (
        apply_parser(
            spark,
            lambda text: parsing.parse_timestamp_with_patterns(text, patterns),
            cases,
        )
        == cases
    )


def test_forecasts_all_or_one_region_from_quoted_files_with_text_codes(spark, tmp_path):
    rng = random.Random(0)
    timestamps = [hour(offset) for offset in range(12 * 24)]
    write_files(
        tmp_path,
        price=[
            f'"{zone}";{ts:%Y%m;%d;%H};"{generate_price(rng, 5, ts)}"'
            for zone in ("SUDESTE", "ZONA N")
            for ts in timestamps
        ],
        storage=["SE;2024/01/01;50,5", "N;2024/01/01;60"],
        inflow=["01/01/2024;90.5"],
        load=[
            f"{code};{ts};{1000 + ts.hour}" for code in ("SE", "N") for ts in timestamps
        ],
    )
    (tmp_path / "formats.json").write_text(json.dumps(SETTINGS))
    store_path = str(tmp_path / "store")
    base_args = [
        "forecast",
        str(tmp_path),
        "--store",
        store_path,
        "--formats",
        f"{tmp_path}/formats.json",
        "--local-only",
    ]
    for region_args, expected_regions in [
        ([], [("N",), ("SE",)]),
        (["--region", "SE"], [("SE",)]),
    ]:
        assert cli.main(base_args + region_args, spark) == 0
        assert (
            to_sorted_tuples(Dashboard(spark, store_path).cards(), "subsystem_id")
            == expected_regions
        )
