"""Test column expressions against hand-computed results. The malformed values are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col

from hourwatt.datasets import LOAD, PRICE
from hourwatt.functions import clock, parsing, scoring
from hourwatt.session import create_local_df
from hourwatt.sources.feeds import parse_feed
from tests.support import hour, create_input_df, session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Yield a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(function, data_types, cases):
        schema = ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(data_types)
        )
        df = create_local_df(
            spark,
            (case if isinstance(case, tuple) else (case,) for case in cases),
            schema,
        )
        results = [
            result for (result,) in df.select(function(*map(col, df.columns))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_parses_decimal_comma(check):
    valid_cases = {
        "1.234,56": 1234.56,
        " 61,07 ": 61.07,
        "-0,5": -0.5,
        "+3": 3.0,
        "1.234": 1234.0,
        "61.07": 6107.0,
    }
    invalid_inputs = [
        None,
        "",
        "abc",
        "NaN",
        "Infinity",
        "1e3",
        "1,2,3",
        "5,",
        ",5",
        "1d",
        "7\n",
        "\t7",
        "٣",
        ". 5",
        "9" * 400,
    ]
    check(
        parsing.decimal_comma, ["string"], valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_doubles_and_integers(check):
    check(
        parsing.plain_number,
        ["string"],
        {"61.07": 61.07, " -2 ": -2.0, "1,5": None, "1.": None, ".5": None},
    )
    check(
        parsing.whole_number,
        ["string"],
        {"007": 7, " +3": 3, "-1": -1, "1.0": None, "9" * 30: None, "": None},
    )


def test_non_finite_values_become_null(check):
    check(
        parsing.finite,
        ["double"],
        {0.0: 0.0, -2.5: -2.5, math.nan: None, math.inf: None, -math.inf: None},
    )


def test_parses_mixed_timestamp_formats(check):
    valid_cases = {
        "2024-01-02": datetime(2024, 1, 2),
        " 2024-01-02T03:04 ": datetime(2024, 1, 2, 3, 4),
        "2024-03-10 02:30:59": datetime(2024, 3, 10, 2, 30, 59),
        "02/01/2024": datetime(2024, 2, 1),
        "13/01/2024 05:00": datetime(2024, 1, 13, 5),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid_inputs = [
        "junk",
        "2023-02-29",
        "13/13/2024",
        "0999-12-31",
        "2024-01-02 24:00",
        "2024-01-02T03",
        "2024-01-02 03:00Z",
    ]
    check(
        parsing.mixed_timestamp, ["string"], valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_timestamp_from_parts(check):
    valid_cases = {
        (202402, 29, 23): datetime(2024, 2, 29, 23),
        (202401, 31, 24): datetime(2024, 2, 1),
        (202403, 10, 2): datetime(2024, 3, 10, 2),
        (202401, 1, -1): datetime(2023, 12, 31, 23),
    }
    invalid_inputs = [
        (202302, 30, 0),
        (202413, 1, 0),
        (202401, 1, None),
        (999912, 31, 24),
        (100001, 1, -1),
        (99912, 31, 24),
    ]
    check(
        parsing.timestamp_from_parts,
        ["bigint"] * 3,
        valid_cases | dict.fromkeys([*invalid_inputs, (202401, 1, 2**62)]),
    )


def test_calendar_fields_start_week_on_monday(check):
    cases = {
        hour(0): [0, 0, 1, 0],
        hour(24 * 5 + 7): [7, 5, 1, 1],
        datetime(2024, 3, 10, 2): [2, 6, 3, 1],
    }
    check(
        lambda ts: array(*clock.calendar_fields(ts).values()), ["timestamp_ntz"], cases
    )


def test_price_floor_and_label_preserve_nulls(check):
    check(scoring.floored, ["double"], {50.0: 61.07, 72.0: 72.0, None: None})
    check(
        scoring.price_label,
        ["double"],
        {1234.5: "R$ 1234.50/MWh", 61.066: "R$ 61.07/MWh", None: None},
    )


@pytest.mark.parametrize(
    ("dataset", "missing", "junk"),
    [
        (PRICE, (None, 1, 0, "NaN"), (202401, 1, 0, "abc")),
        (PRICE, (202401, 1, None, ""), (202402, 30, 0, "1")),
        (LOAD, (1, " ", math.nan), (1, "2024-01-01", math.inf)),
    ],
)
def test_strict_mode_raises_on_malformed_but_not_missing_values(
    spark, dataset, missing, junk
):
    def parse_row(fields):
        raw_df = create_input_df(spark, dataset.feed, [(1, 1, *fields, hour(0))])
        return parse_feed(raw_df, dataset, strict=True).select("ts", "value").collect()

    assert parse_row(missing) == [(None, None)]
    with pytest.raises(PySparkException, match=f"junk in the {dataset.name} feed"):
        parse_row(junk)
