"""Relational helpers that are robust to key skew."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from hourwatt.session import materialize, get_parallelism

BROADCAST_ROWS_SETTING = "spark.hourwatt.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000
_ROWS_PER_TASK = 300_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, (col(name).isNotNull() for name in col_names), lit(True))


def prevent_filter_pushdown(df: DataFrame, *col_names: str) -> DataFrame:
    """Prevent downstream filters on these columns from being pushed below the expensive parsing that produces them.

    Spark would otherwise evaluate the whole expression twice: once for the filter and once for the projection.
    """
    for name in col_names:
        df = df.withColumn(name, explode(array(name)))
    return df


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition by key, scaling the partition count with ``estimated_rows`` to bound per-task sort and grouping memory.

    A subsequent window, join or aggregation on these keys needs no further shuffle. Small tables are returned unchanged.
    """
    n_partitions = math.ceil(estimated_rows / _ROWS_PER_TASK)
    return (
        df.repartition(n_partitions, *keys)
        if keys and n_partitions > get_parallelism(df)
        else df
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, preserving nulls, plus any ``extra_aggs``. ``order_by`` must break ties."""
    return _select_one_per_key(df, keys, order_by, min_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key, preserving nulls, plus any ``extra_aggs``. ``order_by`` must break ties."""
    return _select_one_per_key(df, keys, order_by, max_by, extra_aggs)


def last_per_key_salted(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Apply ``last_per_key`` with bounded partition sizes. Large inputs get a salted first pass to reduce hot keys."""
    if estimated_rows > _ROWS_PER_TASK * get_parallelism(df):
        salted = df.withColumn(
            "_salt",
            pmod(xxhash64(*order_by), math.ceil(estimated_rows / _ROWS_PER_TASK)),
        )
        salted_keys = [*keys, "_salt"]
        df = last_per_key(
            repartition_by_size(salted, salted_keys, estimated_rows),
            salted_keys,
            order_by,
        ).drop("_salt")
    return last_per_key(repartition_by_size(df, keys, estimated_rows), keys, order_by)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    value_aggs = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*value_aggs, *extra_aggs)


def with_group_min(
    df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``input_col`` among rows with the same non-null keys."""
    return _with_salted_aggregate(df, keys, input_col, output_col, F.min, F.min)


def with_group_size(
    df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Add the number of rows with the same non-null keys."""
    return _with_salted_aggregate(df, keys, input_col, output_col, count, F.sum)


def _with_salted_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    input_col: str,
    output_col: str,
    partial_agg: Callable[[str], Column],
    final_agg: Callable[[str], Column],
) -> DataFrame:
    """Add a per-group aggregate, salting by ``input_col`` to avoid skew in both the aggregation and the join."""
    salted = df.withColumn("_salt", pmod(F.hash(input_col), get_parallelism(df)))
    totals = (
        salted.groupBy(*keys, "_salt")
        .agg(partial_agg(input_col).alias(output_col))
        .withColumn(output_col, final_agg(output_col).over(Window.partitionBy(*keys)))
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def broadcast_if_small(lookup: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized lookup table if ``n_rows`` is within the broadcast threshold.

    Larger tables use a shuffle join. Materializing gives the table its own exchange, which adaptive query execution
    needs in order to split skewed partitions on the other side of the join.
    """
    threshold = int(
        lookup.sparkSession.conf.get(BROADCAST_ROWS_SETTING, None)
        or _DEFAULT_BROADCAST_ROWS
    )
    return broadcast(lookup) if n_rows <= threshold else lookup


def prepare_join_side(lookup: DataFrame) -> DataFrame:
    """Materialize and count a narrow lookup table, then apply ``broadcast_if_small``."""
    materialized = materialize(lookup)
    return broadcast_if_small(materialized, materialized.count())
