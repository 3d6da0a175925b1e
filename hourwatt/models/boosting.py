"""Gradient-boosted regression trees, fitted on all training rows in a few dozen Spark passes.

Rows are encoded once, partitioned evenly across the cluster and checkpointed. In each pass every task builds histograms
of its rows, a shuffle sums them per tree, and only the best splits are collected. A fit retains only its latest
residuals and no shuffle files from earlier passes, so disk usage does not grow with the number of rounds. Encoded rows
are shuffled and stored as compressed runs of consecutive rows, in which lag features are shifted copies that compress
well. Large datasets are repartitioned, materialized and replaced in shard groups, so only one group at a time is
duplicated on disk.

Growing one level of one tree per pass, as MLlib does, takes 3,000 jobs for 500 trees of depth 6. Here tree growth is
pipelined: every pass starts a few new trees and adds a level to all unfinished ones, each using the current residuals
of its predecessors. ``BoostingSettings.overlap`` is the combined learning rate of the trees started per pass. Below
about 0.5 the model is as accurate as one trained strictly sequentially, and 500 trees take 40 passes.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourwatt.functions.cells import log_bucket_array
from hourwatt.models.ensemble import (
    DEFAULT_SETTINGS,
    BoostedTrees,
    BoostingSettings,
    as_matrix,
    encode,
)
from hourwatt.models.histograms import (
    SHARD_ROWS,
    Encoding,
    TrainingPass,
    Shard,
    Tree,
    sum_by_slot,
    apply_trees,
    concat_shards,
    quantile_edges,
)
from hourwatt.operators.features import (
    FEATURE_COLUMNS,
    TRAIN,
    VALIDATION,
    in_split,
    feature_array,
)
from hourwatt.operators.groups import union_all
from hourwatt.session import (
    shuffle_cleanup_enabled,
    materialize,
    new_scratch_path,
    get_parallelism,
)
from hourwatt.sources import storage

_SHARD_SCHEMA = (
    "is_train boolean, n_rows int, codes binary, residual binary, draws binary"
)
_FRAGMENT_SCHEMA = f"{_SHARD_SCHEMA}, task int"
_SLOT_SCHEMA = "slot int, n_bytes bigint, compressed binary"
_INPUT_STATS_SCHEMA = "input int, cell double, count bigint, n_rows bigint, n_train bigint, lowest double, highest double, total double"
_MIN_TASK_ROWS = 8_000
_SMALL_TASK_ROWS = 2 * SHARD_ROWS
_MAX_TASK_ROWS = 4_000_000
_PART_CORE_ROWS = 1_000_000
_MAX_PARTS = 4
_PIECE_ROWS = 1_000
# Maximum number of upstream tasks whose histograms a single task merges.
_MERGE_FAN_IN = 256


def find_early_stopping_point(
    errors: Sequence[float], patience: int
) -> tuple[int, int | None]:
    """Return the best round so far and the stopping round ``patience`` rounds later (None if not yet reached).

    A tie does not count as an improvement, so the earliest best round is returned.
    """
    best_round = 0
    for round_no, error in enumerate(errors):
        if error < errors[best_round]:
            best_round = round_no
        if round_no - best_round == patience:
            return best_round, round_no
    return best_round, None


def select_training_examples(rows: DataFrame, *keys: str) -> DataFrame:
    """Select the training and validation rows with the columns needed for fitting. Test rows are excluded."""
    derived_cols = {
        "inputs": feature_array(),
        "draw": xxhash64("row_id"),
        "is_train": in_split(TRAIN),
    }
    return (
        rows.where(in_split(TRAIN, VALIDATION))
        .withColumns(derived_cols)
        .select(*keys, "target", *derived_cols)
    )


def encode_shards(
    table: pa.Table, encoding: Encoding, n_rows: int = SHARD_ROWS
) -> Iterator[Shard]:
    """Encode the output of ``select_training_examples`` as shards of at most ``n_rows`` rows."""
    codes = encode(as_matrix(table["inputs"], len(FEATURE_COLUMNS)), encoding.edges)
    return encoding.shards(
        codes,
        *(table[name].to_numpy() for name in ("target", "draw", "is_train")),
        n_rows,
    )


class TrainingSet(ABC):
    """Encoded training and validation rows that can be reused by any number of fits, including concurrent ones."""

    n_train: int
    n_validation: int
    encoding: Encoding
    shards: Any
    # Checkpoint interval: finished trees are reapplied every pass until this many accumulate, then residuals are saved.
    fold_after: int

    @abstractmethod
    def _folded(self, shards: Any, trees: Sequence[Tree]) -> AbstractContextManager:
        """Apply ``trees`` to the residuals and provide new shards that remain valid until the context exits."""

    @abstractmethod
    def _conclusions(
        self, shards: Any, training_pass: TrainingPass
    ) -> dict[int, np.ndarray]:
        """Scan all shards, sum the statistics by slot, and compute each slot's final result."""

    def fit(self, settings: BoostingSettings = DEFAULT_SETTINGS) -> BoostedTrees | None:
        """Train with early stopping on the validation error, or for all rounds if there are no validation rows.

        Return None if there are no training rows.
        """
        if not self.n_train:
            return None
        with ExitStack() as cleanup_stack:
            return self._boost(self._lent(), settings, cleanup_stack)

    def _lent(self) -> Any:
        """Return the initial shards without transferring ownership, so that other fits can reuse them."""
        return self.shards

    def _boost(
        self, shards: Any, settings: BoostingSettings, cleanup_stack: ExitStack
    ) -> BoostedTrees:
        n_checkpointed = 0
        finished: list[Tree] = []
        growing: list[Tree] = []
        errors = np.empty((0, 2))
        best_round = settings.max_rounds - 1
        stop_round = None
        while stop_round is None and len(errors) < settings.max_rounds:
            if len(errors) - n_checkpointed >= self.fold_after:
                # Release the previous residuals once the new ones are materialized.
                with cleanup_stack.pop_all():
                    shards = cleanup_stack.enter_context(
                        self._folded(shards, finished[n_checkpointed : len(errors)])
                    )
                n_checkpointed = len(errors)
            growing += _start_new_trees(len(finished), len(growing), settings)
            training_pass = TrainingPass(
                finished[n_checkpointed : len(errors)],
                finished[len(errors) :],
                growing,
                settings,
            )
            squared_error_sums, updated_trees = training_pass.outcome(
                self._conclusions(shards, training_pass)
            )

            finished += [
                tree for tree in updated_trees if tree.depth == settings.max_depth
            ]
            growing = [
                tree for tree in updated_trees if tree.depth < settings.max_depth
            ]
            mse = squared_error_sums / [self.n_train, max(self.n_validation, 1)]
            errors = np.vstack([errors, np.sqrt(mse) * self.encoding.unit])
            if self.n_validation:
                best_round, stop_round = find_early_stopping_point(
                    errors[:, 1], settings.patience
                )
        return self._model(
            settings,
            finished[: best_round + 1],
            errors if stop_round is None else errors[: stop_round + 1],
        )

    def _model(
        self, settings: BoostingSettings, trees: Sequence[Tree], errors: np.ndarray
    ) -> BoostedTrees:
        return BoostedTrees(
            inputs=FEATURE_COLUMNS,
            settings=settings,
            n_train=self.n_train,
            n_validation=self.n_validation,
            train_rmse=errors[:, 0].tolist(),
            validation_rmse=errors[:, 1].tolist() if self.n_validation else [],
            base=self.encoding.base,
            edges=self.encoding.edges,
            split_inputs=np.array([tree.inputs for tree in trees]),
            cuts=np.array([tree.cuts for tree in trees]),
            leaf_values=np.array([tree.values for tree in trees]) * self.encoding.unit,
            leaf_rows=np.array([tree.rows for tree in trees]),
        )


def _start_new_trees(
    n_finished: int, n_growing: int, settings: BoostingSettings
) -> list[Tree]:
    """Create as many new trees as the overlap allows per pass. If it allows none, create one once none is growing."""
    n_new = int(round(settings.overlap / settings.learning_rate, 6)) or int(
        n_growing == 0
    )
    n_started = n_finished + n_growing
    tree_indices = range(n_started, min(n_started + n_new, settings.max_rounds))
    return [
        Tree.root(tree_index, len(FEATURE_COLUMNS), settings)
        for tree_index in tree_indices
    ]


class _ShardGroup(NamedTuple):
    """A subset of a training set's shards, partitioned across all cores, and the stack that cleans up their files."""

    shards: DataFrame
    files: ExitStack


def _materialize_shard_group(shards: DataFrame, until: ExitStack) -> _ShardGroup:
    cleanup_stack = until.enter_context(ExitStack())
    return _ShardGroup(materialize(shards, until=cleanup_stack), cleanup_stack)


class DistributedTrainingSet(TrainingSet):
    """The training and validation rows from a DataFrame of model rows, partitioned evenly across the cluster.

    ``rows`` must be materialized, because it is scanned twice and partition assignment depends on the read order.
    """

    def __init__(self, rows: DataFrame):
        rows = select_training_examples(rows)
        self.n_train, self.n_validation, self.encoding = _compute_counts_and_encoding(
            rows
        )
        n_rows = self.n_train + self.n_validation
        parallelism = max(
            2, min(get_parallelism(rows), math.ceil(n_rows / _MIN_TASK_ROWS))
        )
        n_groups = min(
            max(1, math.ceil(n_rows / (parallelism * _PART_CORE_ROWS))), _MAX_PARTS
        )
        # Every pass waits for its last task, so give each core the same number of tasks.
        self.n_tasks = (
            n_groups
            * parallelism
            * max(1, math.ceil(n_rows / (n_groups * parallelism * _MAX_TASK_ROWS)))
        )
        # Checkpointing the residuals costs as much as reapplying a few dozen trees, and more when tasks are small.
        self.fold_after = 45 if n_rows > self.n_tasks * _SMALL_TASK_ROWS else 90
        self._files = ExitStack()
        if self.n_train:
            with shuffle_cleanup_enabled(rows.sparkSession):
                fragment_dfs = _iter_fragment_groups(
                    _encode_and_assign_tasks(rows, self.encoding, self.n_tasks),
                    n_groups,
                    self._files,
                )
                repartitioned_dfs = (
                    df.repartitionById(self.n_tasks // n_groups, "task")
                    for df in fragment_dfs
                )
                self._parts = [
                    _materialize_shard_group(
                        df.mapInArrow(_coalesce_fragments, _SHARD_SCHEMA), self._files
                    )
                    for df in repartitioned_dfs
                ]
            self.shards = union_all(group.shards for group in self._parts)

    def last_fit(
        self, settings: BoostingSettings = DEFAULT_SETTINGS
    ) -> BoostedTrees | None:
        """Like ``fit``, but consumes the training set.

        Its files are deleted as soon as newer residuals are materialized, or when the fit ends.
        """
        with self._files as cleanup_stack:
            return (
                self._boost(self._parts, settings, cleanup_stack)
                if self.n_train
                else None
            )

    def _lent(self) -> list[_ShardGroup]:
        return [_ShardGroup(group.shards, ExitStack()) for group in self._parts]

    @contextmanager
    def _folded(
        self, shards: Sequence[_ShardGroup], trees: Sequence[Tree]
    ) -> Iterator[list[_ShardGroup]]:
        def update_residuals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                residual_index = batch.schema.get_field_index("residual")
                for row_index, shard in enumerate(_deserialize_shards([batch])):
                    residual = pa.array(
                        [_compress_array(apply_trees(shard, trees).residual)]
                    )
                    yield batch.slice(row_index, 1).set_column(
                        residual_index, "residual", residual
                    )

        with ExitStack() as cleanup_stack:
            updated_groups = []
            for group in shards:
                with group.files:
                    updated_groups.append(
                        _materialize_shard_group(
                            group.shards.mapInArrow(update_residuals, _SHARD_SCHEMA),
                            cleanup_stack,
                        )
                    )
            yield updated_groups

    def _conclusions(
        self, shards: Sequence[_ShardGroup], training_pass: TrainingPass
    ) -> dict[int, np.ndarray]:
        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _serialize_slots(
                sum_by_slot(
                    training_pass.scan(map(Shard.mixed, _deserialize_shards(batches)))
                )
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _serialize_slots(_sum_slot_batches(batches))

        def finalize_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _serialize_slots(
                {
                    slot: training_pass.conclusion(slot, total)
                    for slot, total in _sum_slot_batches(batches).items()
                }
            )

        partials_df = union_all(group.shards for group in shards).mapInArrow(
            scan_shards, _SLOT_SCHEMA
        )
        n_partitions = self.n_tasks
        while n_partitions > _MERGE_FAN_IN:
            n_partitions = math.ceil(n_partitions / _MERGE_FAN_IN)
            tagged_df = partials_df.withColumn("part", spark_partition_id())
            partials_df = tagged_df.repartitionById(n_partitions, "part").mapInArrow(
                merge_partials, _SLOT_SCHEMA
            )
        by_slot_df = partials_df.repartitionById(
            min(n_partitions, len(training_pass.growing) + 1), "slot"
        )
        with shuffle_cleanup_enabled(by_slot_df.sparkSession):
            return _sum_slot_batches(
                by_slot_df.mapInArrow(finalize_slots, _SLOT_SCHEMA)
                .toArrow()
                .to_batches()
            )


def _compute_counts_and_encoding(rows: DataFrame) -> tuple[int, int, Encoding | None]:
    """Compute the training and validation row counts and the training rows' encoding in one scan of the examples.

    Each feature's quantile edges are derived from row counts per bucket (``cell``). Unlike a quantile sketch, this is
    independent of row order. Statistics rows with a null ``input`` hold the row counts and training target summary.
    """
    schema = to_arrow_schema(StructType.fromDDL(_INPUT_STATS_SCHEMA))

    def build_stats_batch(**columns: Sequence) -> pa.RecordBatch:
        nulls = pa.nulls(max(map(len, columns.values())))
        return pa.record_batch(
            {name: columns.get(name, nulls) for name in schema.names}
        ).cast(schema)

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train_batch = batch.filter(batch["is_train"])
            target = train_batch["target"].drop_null()
            target_min, target_max, target_sum = (
                [agg_func(target).as_py()] for agg_func in (pc.min, pc.max, pc.sum)
            )
            yield build_stats_batch(
                n_rows=[len(batch)],
                n_train=[len(target)],
                lowest=target_min,
                highest=target_max,
                total=target_sum,
            )
            bucketed_features = log_bucket_array(
                as_matrix(
                    pa.chunked_array([train_batch["inputs"]]), len(FEATURE_COLUMNS)
                )
            ).T
            buckets, counts = zip(
                *(np.unique(column, return_counts=True) for column in bucketed_features)
            )
            feature_indices = np.repeat(
                np.arange(len(FEATURE_COLUMNS)), list(map(len, buckets))
            )
            yield build_stats_batch(
                input=feature_indices,
                cell=np.concatenate(buckets),
                count=np.concatenate(counts),
            )

    @arrow_udf("array<double>")
    def compute_edges(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        histograms = (
            [array.values.to_numpy(zero_copy_only=False) for array in pair]
            for pair in zip(buckets, counts)
        )
        return pa.array(
            [quantile_edges(*histogram) for histogram in histograms],
            pa.list_(pa.float64()),
        )

    agg_funcs = {
        "n_rows": F.sum,
        "n_train": F.sum,
        "lowest": F.min,
        "highest": F.max,
        "total": F.sum,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    bucket_stats_df = (
        rows.mapInArrow(compute_batch_stats, _INPUT_STATS_SCHEMA)
        .groupBy("input", "cell")
        .agg(F.sum("count").alias("count"), *agg_exprs)
    )
    sorted_buckets = sort_array(collect_list(struct("cell", "count"))).alias("cells")
    with shuffle_cleanup_enabled(rows.sparkSession):
        feature_stats_df = bucket_stats_df.groupBy("input").agg(
            sorted_buckets, *agg_exprs
        )
        edges_df = feature_stats_df.withColumn(
            "edges", compute_edges("cells.cell", "cells.count")
        ).drop("cells")
        stats_by_feature = {row.input: row for row in edges_df.collect()}
    summary = stats_by_feature.pop(None, None)
    if not summary or not summary.n_train:
        return 0, summary.n_rows if summary else 0, None
    all_edges = [
        stats_by_feature[feature_index].edges
        for feature_index in range(len(FEATURE_COLUMNS))
    ]
    encoding = Encoding.of(
        all_edges, summary.highest - summary.lowest, summary.total / summary.n_train
    )
    return summary.n_train, summary.n_rows - summary.n_train, encoding


def _encode_and_assign_tasks(
    rows: DataFrame, encoding: Encoding, n_tasks: int
) -> DataFrame:
    """Encode the examples map-side as small fragments of consecutive rows, and assign each a ``task`` round-robin."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = (
            fragment
            for batch in batches
            for fragment in encode_shards(pa.table(batch), encoding, _PIECE_ROWS)
        )
        for index, fragment in enumerate(fragments, TaskContext.get().partitionId()):
            yield _serialize_shard(fragment).append_column(
                "task", pa.array([index % n_tasks], pa.int32())
            )

    return rows.mapInArrow(encode_partition, _FRAGMENT_SCHEMA)


def _iter_fragment_groups(
    fragments_df: DataFrame, n_groups: int, until: ExitStack
) -> Iterator[DataFrame]:
    """Yield each group's fragments with ``task`` renumbered within it. A group is valid until the next is requested."""
    if n_groups == 1:
        yield fragments_df
        return
    spark = fragments_df.sparkSession
    scratch_path = new_scratch_path(fragments_df.sparkSession)
    until.callback(storage.remove, spark, scratch_path)
    staging_df = fragments_df.withColumns(
        {"part": col("task") % n_groups, "task": (col("task") / n_groups).cast("int")}
    )
    staging_df.write.partitionBy("part").parquet(scratch_path, compression="none")
    for group_id in range(n_groups):
        yield spark.read.schema(staging_df.schema).parquet(scratch_path).where(
            col("part") == group_id
        )
        storage.remove(spark, f"{scratch_path}/part={group_id}")


def _coalesce_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers: dict[bool, list[Shard]] = {True: [], False: []}
    for fragment in _deserialize_shards(batches):
        buffer = buffers[fragment.is_train]
        buffer.append(fragment)
        if sum(len(buffered.draws) for buffered in buffer) >= SHARD_ROWS:
            full_shard, *buffers[fragment.is_train] = concat_shards(buffer).cut(
                SHARD_ROWS
            )
            yield _serialize_shard(full_shard)
    yield from (
        _serialize_shard(concat_shards(buffer)) for buffer in buffers.values() if buffer
    )


def _serialize_shard(shard: Shard) -> pa.RecordBatch:
    arrays = {
        name: [_compress_array(getattr(shard, name))]
        for name in ("codes", "residual", "draws")
    }
    return pa.record_batch(
        {
            "is_train": [shard.is_train],
            "n_rows": pa.array([len(shard.draws)], pa.int32()),
            **arrays,
        }
    )


def _deserialize_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for is_train, n_rows, codes, residual, draws, *_ in zip(*batch.columns):
            yield Shard(
                is_train.as_py(),
                _decompress_array(
                    codes, np.uint8, len(FEATURE_COLUMNS), n_rows.as_py()
                ),
                _decompress_array(residual, np.float64, n_rows.as_py()),
                _decompress_array(draws, np.uint32, n_rows.as_py()),
            )


def _compress_array(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _decompress_array(
    compressed: pa.BinaryScalar, kind: type, *shape: int
) -> np.ndarray:
    n_bytes = math.prod(shape) * np.dtype(kind).itemsize
    return np.frombuffer(
        pa.decompress(compressed.as_buffer(), n_bytes, "zstd"), kind
    ).reshape(shape)


def _serialize_slots(slots: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    compressed = [_compress_array(values) for values in slots.values()]
    return pa.record_batch(
        {
            "slot": pa.array(list(slots), pa.int32()),
            "n_bytes": pa.array(
                [values.nbytes for values in slots.values()], pa.int64()
            ),
            "compressed": pa.array(compressed, pa.binary()),
        }
    )


def _sum_slot_batches(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    return sum_by_slot(
        (
            row["slot"],
            np.frombuffer(
                pa.decompress(row["compressed"], row["n_bytes"], "zstd"), np.int64
            ),
        )
        for batch in batches
        for row in batch.to_pylist()
    )
