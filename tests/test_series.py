"""Tests that ordered operators and grouping helpers give the same results regardless of block partitioning."""

import random
from itertools import groupby

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    spark_partition_id,
    when,
)

from hourwatt.operators.components import connected_components
from hourwatt.operators.series import (
    BLOCK_COLUMN,
    IS_COPY_COLUMN,
    PER_SUBSYSTEM,
    SINGLE_SERIES,
    SeriesSpec,
)
from hourwatt.session import create_local_df
from tests.support import to_sorted_tuples

SCHEMA = "row_id bigint, subsystem_id bigint, ts int, value bigint"


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@example(records=[], blocks=3, is_long="true")
@example(records=[(1, 0, n % 7) for n in range(30)], blocks=12, is_long="true")
@example(
    records=[(n % 3 or None, n % 4, n) for n in range(40)],
    blocks=4,
    is_long="subsystem_id <=> 1",
)
@given(
    records=st.lists(
        st.tuples(
            st.sampled_from([None, 1, 1, 1, 2]), st.integers(0, 3), st.integers(-9, 9)
        ),
        min_size=20,
    ),
    blocks=st.integers(1, 9),
    is_long=st.sampled_from(["true", "subsystem_id <=> 1", "subsystem_id IS NULL"]),
)
def test_ordered_operators_match_brute_force(spark, records, blocks, is_long):
    data = [(row_id, *record) for row_id, record in enumerate(records)]
    expected, expected_last_two = [], []
    for _, group_rows in groupby(
        sorted(data, key=lambda row: (row[1] or 0, row[2], row[0])), lambda row: row[1]
    ):
        ids, _, _, values = zip(*group_rows)
        expected_last_two += enumerate(ids[:-3:-1], 1)
        for i, row_id in enumerate(ids):
            window_values = values[max(i - 4, 0) : i + 2]
            prefix = values[: i + 1]
            expected.append(
                (
                    row_id,
                    sum(window_values),
                    i,
                    len(ids),
                    sum(prefix),
                    max(prefix),
                    values[len(ids) // 2],
                )
            )

    def build_rolling_sum(window):
        return {"nearby": F.sum("value").over(window.rowsBetween(-4, 1))}

    series = SeriesSpec(blocks=blocks, is_long=is_long)
    df = create_local_df(spark, data, SCHEMA)
    windowed_df = series.sliding(
        df, build_rolling_sum, before=4, after=1, keep_blocks=True
    )
    results = [
        to_sorted_tuples(
            series.numbered(windowed_df), "row_id", "nearby", "position", "series_rows"
        ),
        to_sorted_tuples(series.running_sum(df, "value"), "row_id", "value"),
        to_sorted_tuples(series.running_max(df, "value"), "row_id", "value"),
        to_sorted_tuples(
            series.picked(df, "value", middle=expr("series_rows DIV 2")),
            "row_id",
            "middle",
        ),
    ]
    assert [
        (*first, *(value for _, value in rest))
        for first, *rest in zip(*results, strict=True)
    ] == sorted(expected)
    assert to_sorted_tuples(
        series.head(df, 2, reverse=True), "place", "row_id"
    ) == sorted(expected_last_two)


def generate_skewed_rows(spark, hot_key_fraction):
    """Generate 90,000 rows, with `hot_key_fraction` of them sharing one subsystem and timestamp."""
    is_hot_key = col("id") < 90_000 * hot_key_fraction
    return spark.range(90_000).select(
        col("id").alias("row_id"),
        when(is_hot_key, -1).otherwise(col("id") % 500).alias("subsystem_id"),
        when(is_hot_key, 0).otherwise(col("id")).alias("ts"),
    )


def test_short_series_are_not_split(spark):
    assert PER_SUBSYSTEM.measured(generate_skewed_rows(spark, 0)).blocks == 1


@pytest.mark.parametrize(
    "series", [PER_SUBSYSTEM, SINGLE_SERIES], ids=["keyed", "unkeyed"]
)
def test_skewed_key_and_timestamp_are_split_into_balanced_blocks(spark, series):
    df = generate_skewed_rows(spark, 2 / 3)
    series = series.measured(df)
    padded_df = series.padded(df, before=168, after=1)
    conditions = (
        ~col(IS_COPY_COLUMN),
        ~col(IS_COPY_COLUMN) & expr(series.is_long),
        col(IS_COPY_COLUMN),
    )
    block_sizes = (
        padded_df.groupBy(BLOCK_COLUMN).agg(*map(count_if, conditions)).collect()
    )
    assert series.blocks == len(block_sizes) > 1
    assert sum(n_original for _, n_original, _, _ in block_sizes) == 90_000
    assert len({n_long_series_rows for _, _, n_long_series_rows, _ in block_sizes}) == 1
    assert all(
        n_original < 1.1 * 90_000 / series.blocks and n_copies <= 169
        for _, n_original, _, n_copies in block_sizes
    )


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 700)),
        (7, 7),
        (2, 1),
        (1, 2),
    ]
    expected = [
        (2, 1),
        *((node, 100) for node in range(101, 160)),
        *((node, 500) for node in [*range(501, 700), 900]),
    ]
    assert (
        to_sorted_tuples(
            connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_partition_size_stays_bounded_with_many_short_series(spark):
    df = spark.range(2_400_000).selectExpr(
        "id AS row_id", "id DIV 1000 AS subsystem_id", "id % 1000 AS ts"
    )
    lagged_df = PER_SUBSYSTEM.sliding(
        df, lambda window: {"earlier": lag("ts").over(window)}, before=1
    )
    by_partition = lagged_df.withColumn("task", spark_partition_id()).groupBy("task")
    partition_sizes = by_partition.agg(
        count("*").alias("n"), count_if(expr("earlier = ts - 1")).alias("n_lagged")
    ).collect()
    assert max(partition.n for partition in partition_sizes) < 400_000
    assert sum(partition.n_lagged for partition in partition_sizes) == 2_400 * 999
