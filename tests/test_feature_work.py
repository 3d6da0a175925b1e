"""Test the per-row cost of building and materializing model rows."""

import re
from functools import reduce
from operator import add
from unittest.mock import patch

from pyspark.sql.functions import col, when

from hourwatt.models import stored_rows
from hourwatt.operators.features import TRAILING_WINDOW_ROWS, with_features
from tests.support import generate_random_panel, session_settings


def test_trailing_means_use_only_sum_over_sliding_window_and_stay_exact(spark, capsys):
    panel_df = generate_random_panel(spark, 3_000).withColumn(
        "price", when(col("row_id") % 61 > 0, col("price"))
    )
    features_df = with_features(panel_df.filter("subsystem_id = 1"))
    with session_settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        features_df.explain()
    sliding_agg_pattern = rf"(\w+)\(\w+#\d+\) windowspecdefinition\([^(]*\(RowFrame, -{TRAILING_WINDOW_ROWS}, -1\)"
    assert re.findall(sliding_agg_pattern, capsys.readouterr().out) == ["sum", "sum"]
    prices, means = zip(
        *features_df.orderBy("ts").select("price", "price_mean_24").collect()
    )
    windows = [
        prices[end - TRAILING_WINDOW_ROWS : end]
        for end in range(TRAILING_WINDOW_ROWS, len(prices))
    ]
    expected = [
        None if None in window else reduce(add, window) / TRAILING_WINDOW_ROWS
        for window in windows
    ]
    assert (
        list(means) == [None] * TRAILING_WINDOW_ROWS + expected
        and None in expected
        and any(expected)
    )


def test_arrow_batch_byte_limit_is_lifted_only_during_materialization(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_write = stored_rows.in_turn_as_parquet
    observed_values = []

    def write_spy(*args, **kwargs):
        observed_values.append(spark.conf.get(conf_key))
        return original_write(*args, **kwargs)

    original_value = spark.conf.get(conf_key)
    with patch.object(stored_rows, "in_turn_as_parquet", write_spy):
        stored_rows.materialize_model_rows(generate_random_panel(spark, 4_000))
    assert (
        observed_values == [str(2**31 - 1)]
        and spark.conf.get(conf_key) == original_value
    )
