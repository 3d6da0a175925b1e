"""Skew-aware window operations that stay parallel regardless of series length.

A window partitioned by the series keys processes each series in a single task. That is the cheapest plan, so it is
used when row counts show that all series are short. A series that exceeds the per-task row limit, or that has no keys,
is range-partitioned by its sort order into evenly sized *blocks*. Each block is computed independently, using a small
amount of data from the others: overlapping boundary rows, or one partial aggregate per preceding block. Partitioning
uses the full sort key, so even a hot key with a single timestamp is spread across tasks. Short series in the same
DataFrame are still shuffled only once, and each is assigned to a single block.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from hourwatt.operators.groups import broadcast_if_small, repartition_by_size
from hourwatt.session import materialize, get_parallelism, create_local_df

BLOCK_ROWS_SETTING = "spark.hourwatt.blockRows"
BLOCK_COLUMN = "_block"
IS_COPY_COLUMN = "_is_copy"

_MIN_BLOCK_ROWS = 10_000
_MAX_BLOCK_ROWS = 2_000_000
# Each batch from portions() needs a full table scan, so use few batches, each large enough to keep all cores busy.
_MAX_PORTIONS = 4
_PORTION_CORE_ROWS = 600_000
# Above this many long series, skip the IN predicate and range-partition all series into blocks.
_MAX_NAMED_SERIES = 500
# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def _get_block_size(rows: DataFrame, total_rows: int) -> int:
    """Return the target rows per task: the session setting if present, else a clamped even share of ``total_rows``."""
    default_size = min(
        max(math.ceil(total_rows / get_parallelism(rows)), _MIN_BLOCK_ROWS),
        _MAX_BLOCK_ROWS,
    )
    return int(rows.sparkSession.conf.get(BLOCK_ROWS_SETTING, None) or default_size)


@dataclass(frozen=True)
class SeriesSpec:
    """Defines a table's series: rows partitioned by ``keys`` and sorted by ``order``, which must break all ties.

    The other fields hold the partitioning plan, which ``measured`` populates. ``blocks`` is the number of blocks, or 1
    if no series needs splitting. ``is_long`` is a SQL predicate on the keys that selects the series to split.
    ``n_rows`` determines the number of partitions for unsplit series.

    After a step with ``keep_blocks``, row numbering and running aggregates in the same order reuse that step's blocks.
    """

    keys: tuple[str, ...] = ("subsystem_id",)
    order: tuple[str, ...] = ("ts", "row_id")
    blocks: int | None = None
    is_long: str = "true"
    n_rows: int = 0

    def measured(self, rows: DataFrame) -> Self:
        """Return a spec with a partitioning plan based on the row count per key, keeping any existing plan.

        The plan only affects performance, so a job measures its cheapest input once and reuses the spec in every step.
        """
        if self.blocks is not None:
            return self
        lengths = rows.groupBy(*self.keys).count()
        max_length, total_rows = lengths.agg(F.max("count"), F.sum("count")).first()
        limit = _get_block_size(rows, total_rows or 0)
        if not total_rows or (self.keys and max_length <= limit):
            return replace(self, blocks=1, n_rows=total_rows or 0)
        return replace(
            self,
            blocks=max(2, math.ceil(total_rows / limit)),
            is_long=self._longer_than(limit, lengths),
        )

    def portions(self, rows: DataFrame) -> list[tuple[DataFrame, Self]]:
        """Split a large stored table by key hash into a few batches of complete series, each with its own spec.

        Processing the batches sequentially avoids shuffling all rows at once. Small tables and tables that need
        multiple blocks are returned as a single batch.
        """
        series = self.measured(rows)
        n_batches = min(
            series.n_rows // (get_parallelism(rows) * _PORTION_CORE_ROWS), _MAX_PORTIONS
        )
        if n_batches < 2 or series.blocks > 1:
            return [(rows, series)]
        spec = replace(series, n_rows=series.n_rows // n_batches)
        batch_id = pmod(xxhash64(*self.keys), n_batches)
        return [(rows.filter(batch_id == i), spec) for i in range(n_batches)]

    def ordered_by(self, *order: str) -> Self:
        """Return a copy of this spec with a different sort order."""
        return replace(self, order=order)

    def numbered(
        self, rows: DataFrame, keep_blocks: bool = False, counting: Column | None = None
    ) -> DataFrame:
        """Add ``position``, the count of preceding rows in the series, and ``series_rows``, its total row count.

        If a ``counting`` predicate is given, both count only the matching rows.
        """
        series = self.measured(rows)
        window = series._window()
        row_count = count("*") if counting is None else count_if(counting)
        position = row_count.over(window.rowsBetween(Window.unboundedPreceding, -1))
        length = row_count.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        if series.blocks > 1:
            rows = series._with_other_blocks(rows, {"rows": row_count}, F.sum)
            position += zeroifnull("_before_rows")
            length = coalesce("_whole_rows", length)
        result_df = rows.withColumns(
            {"position": position, "series_rows": length}
        ).drop("_before_rows", "_whole_rows")
        return result_df if keep_blocks else result_df.drop(BLOCK_COLUMN)

    def sliding(
        self,
        rows: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
        keep_blocks: bool = False,
    ) -> DataFrame:
        """Add window columns that read at most ``before`` preceding rows and ``after`` following rows."""
        series = self.measured(rows)
        padded_df = series.padded(rows, before, after)
        result_df = (
            padded_df.withColumns(dict(build_columns(series._window())))
            .filter(~col(IS_COPY_COLUMN))
            .drop(IS_COPY_COLUMN)
        )
        return result_df if keep_blocks else result_df.drop(BLOCK_COLUMN)

    def running_max(self, rows: DataFrame, *cols: str) -> DataFrame:
        """Replace each of ``cols`` with its running maximum, ignoring nulls."""
        return self.measured(rows)._running(rows, cols, F.max, greatest)

    def running_sum(self, rows: DataFrame, *cols: str) -> DataFrame:
        """Replace each of ``cols`` with its running sum. The columns must not contain nulls."""
        return self.measured(rows)._running(
            rows, cols, F.sum, lambda acc, block_sum: zeroifnull(acc) + block_sum
        )

    def picked(self, rows: DataFrame, value: str, **positions: Column) -> DataFrame:
        """Add the series' ``value`` at each of ``positions``, which may use ``series_rows`` for exact quantiles."""
        series = self.measured(rows)
        masked_df = series.numbered(rows, keep_blocks=True).withColumns(
            {
                name: when(col("position") == position, col(value))
                for name, position in positions.items()
            }
        )
        window = Window.partitionBy(*series.groups)
        nth_values = {name: F.max(name).over(window) for name in positions}
        if series.blocks > 1:
            masked_df = series._with_other_blocks(
                masked_df, {name: F.max(name) for name in positions}, F.max
            )
            nth_values = {
                name: coalesce(f"_whole_{name}", column)
                for name, column in nth_values.items()
            }
        return masked_df.withColumns(nth_values).select(*rows.columns, *positions)

    def head(self, rows: DataFrame, n: int, reverse: bool = False) -> DataFrame:
        """Return the first ``n`` rows per series (the last if ``reverse``), with a 1-based rank in ``place``."""
        series = self.measured(rows)
        sort_cols = [desc(name) if reverse else asc(name) for name in series.order]

        def get_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
            row_number = F.row_number().over(
                Window.partitionBy(*partition_cols).orderBy(*sort_cols)
            )
            return df.withColumn("place", row_number).filter(col("place") <= n)

        if series.blocks > 1:
            salt = when(
                expr(series.is_long), pmod(F.hash(*series.order), get_parallelism(rows))
            )
            rows = get_top_n(rows, *series.keys, salt).drop("place")
        return get_top_n(rows, *series.keys)

    @property
    def groups(self) -> tuple[str, ...]:
        """The window partition columns for the output of ``padded``."""
        return self.keys if self.blocks == 1 else (*self.keys, BLOCK_COLUMN)

    def padded(self, rows: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Partition rows into ``groups`` of bounded size, padded with overlap rows flagged by ``IS_COPY_COLUMN``.

        Requires a spec returned by ``measured``. Block IDs increase with the sort order.
        """
        original_df = rows.withColumn(IS_COPY_COLUMN, lit(False))
        if self.blocks == 1:
            return repartition_by_size(original_df, self.keys, self.n_rows)
        partitioned_df = self._long_in_blocks(rows, with_slots=True)
        # Sampled range partitions may be too small to supply the overlap, so use their counts to rebalance them evenly.
        block_counts = dict(
            sorted(partitioned_df.groupBy(BLOCK_COLUMN).count().collect())
        )
        *offsets, total_rows = accumulate(block_counts.values(), initial=0)
        offsets_df = create_local_df(
            rows.sparkSession,
            zip(block_counts, offsets),
            f"{BLOCK_COLUMN} int, _start long",
        )
        block_size = max(math.ceil(total_rows / self.blocks), before, after, 1)

        def get_block_id(row_offset: int) -> Column:
            index = greatest(
                least(col("_start") + col("_slot") + row_offset, lit(total_rows - 1)),
                lit(0),
            )
            return floor(index / block_size).cast("int")

        padded_df = (
            partitioned_df.join(
                broadcast_if_small(offsets_df, len(block_counts)), BLOCK_COLUMN
            )
            .withColumn(
                BLOCK_COLUMN,
                explode(sequence(get_block_id(-after), get_block_id(before))),
            )
            .select(
                *rows.columns,
                BLOCK_COLUMN,
                (col(BLOCK_COLUMN) != get_block_id(0)).alias(IS_COPY_COLUMN),
            )
        )
        return self._beside_short(padded_df, original_df)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(*self.order)

    def _longer_than(self, limit: int, lengths: DataFrame) -> str:
        """Build a SQL predicate for long series. Keys are hashed because they may be null; collisions are harmless."""
        if not self.keys:
            return "true"
        key_hash = f"xxhash64({', '.join(self.keys)})"
        hashes_df = lengths.filter(col("count") > limit).selectExpr(key_hash)
        hashes = [row[0] for row in hashes_df.take(_MAX_NAMED_SERIES + 1)]
        return (
            f"{key_hash} IN ({', '.join(map(str, hashes))})"
            if len(hashes) <= _MAX_NAMED_SERIES
            else "true"
        )

    def _long_in_blocks(self, rows: DataFrame, with_slots: bool = False) -> DataFrame:
        """Range-partition the long series into blocks, optionally adding ``_slot``, the row index within the block.

        The result is materialized because Spark resamples the range bounds each time a plan runs.
        """
        sort_key = (*self.keys, *self.order)
        partitioned_df = rows.filter(self.is_long).repartitionByRange(
            self.blocks, *sort_key
        )
        if with_slots:
            row_index = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
            partitioned_df = partitioned_df.sortWithinPartitions(*sort_key).withColumn(
                "_slot", row_index
            )
        return materialize(
            partitioned_df.withColumn(BLOCK_COLUMN, spark_partition_id())
        )

    def _beside_short(self, long_series_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Hash the short series of ``rows`` into blocks, union with the long series, and repartition by block ID."""
        short_series_df = rows.filter(f"NOT ({self.is_long})").withColumn(
            BLOCK_COLUMN, pmod(F.hash(lit(0), *self.keys), self.blocks)
        )
        return long_series_df.unionByName(short_series_df).repartitionById(
            self.blocks, BLOCK_COLUMN
        )

    def _with_other_blocks(
        self,
        rows: DataFrame,
        block_aggs: Mapping[str, Column],
        agg_fn: Callable[[str], Column],
    ) -> DataFrame:
        """Add block aggregates combined over a series' preceding blocks (``_before_*``) and all blocks (``_whole_*``).

        Both are null for a series contained in one block. At most two series cross the boundaries of any block, so the
        right side of the join has at most two rows per block.
        """
        if BLOCK_COLUMN in rows.columns:
            long_series_df = rows.filter(self.is_long)
        else:
            long_series_df = self._long_in_blocks(rows)
            rows = self._beside_short(long_series_df, rows)
        series_window = Window.partitionBy(*self.keys)
        preceding_window = series_window.orderBy(BLOCK_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        cross_block_df = (
            long_series_df.groupBy(*self.groups)
            .agg(*(agg_expr.alias(name) for name, agg_expr in block_aggs.items()))
            .select(
                *(col(name).alias(f"_of_{name}") for name in self.groups),
                *(
                    agg_fn(name).over(preceding_window).alias(f"_before_{name}")
                    for name in block_aggs
                ),
                *(
                    agg_fn(name).over(series_window).alias(f"_whole_{name}")
                    for name in block_aggs
                ),
                count("*").over(series_window).alias("_spanned"),
            )
            .filter(col("_spanned") > 1)
        )
        join_condition = reduce(
            and_, (col(name).eqNullSafe(col(f"_of_{name}")) for name in self.groups)
        )
        joined_df = rows.join(
            broadcast_if_small(cross_block_df, 2 * self.blocks), join_condition, "left"
        )
        return joined_df.drop("_spanned", *(f"_of_{name}" for name in self.groups))

    def _running(
        self,
        rows: DataFrame,
        cols: tuple[str, ...],
        agg_fn: Callable[[str], Column],
        merge_fn: Callable[..., Column],
    ) -> DataFrame:
        window = self._window().rowsBetween(Window.unboundedPreceding, 0)
        if self.blocks == 1:
            return rows.withColumns({name: agg_fn(name).over(window) for name in cols})
        partitioned_df = self._with_other_blocks(
            rows, {name: agg_fn(name) for name in cols}, agg_fn
        )
        running_aggs = {
            name: merge_fn(col(f"_before_{name}"), agg_fn(name).over(window))
            for name in cols
        }
        return (
            partitioned_df.withColumns(running_aggs)
            .select(*rows.columns)
            .drop(BLOCK_COLUMN)
        )


PER_SUBSYSTEM = SeriesSpec()
SINGLE_SERIES = SeriesSpec(keys=())
