"""Spark session setup and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import cache

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourwatt.sources import storage

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Stack of values to restore as ``_override_conf`` blocks exit, per session and config key. Shared across threads.
_previous_conf_values: dict[tuple[SparkSession, str], list[str]] = {}
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. They also run on any other session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("hourwatt").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``, or a temporary one in local mode."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="hourwatt-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this run's scratch directory on shared storage, which is deleted when the run ends."""
    return (
        f"{_get_run_dir(spark.sparkContext, get_shared_dir(spark))}/{uuid.uuid4().hex}"
    )


@cache
def _get_run_dir(context: SparkContext, shared: str) -> str:
    run_dir = f"{shared}/hourwatt-{uuid.uuid4().hex}"
    storage.make_scratch_dir(context, run_dir)
    return run_dir


def materialize(rows: DataFrame, until: ExitStack | None = None) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so they are computed once and survive executor loss.

    If ``until`` is given, the checkpoint is deleted when that stack closes.
    """
    get_shared_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if until is not None:
        checkpoint_path = (
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        until.callback(storage.remove, rows.sparkSession, checkpoint_path)
    return checkpointed


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _conf_lock:
        _previous_conf_values.setdefault((spark, name), []).append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_lock:
            spark.conf.set(name, _previous_conf_values[spark, name].pop())
            if not _previous_conf_values[spark, name]:
                del _previous_conf_values[spark, name]


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as a write, or an action on a DataFrame created in this block, completes."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def arrow_byte_limit_disabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches by row count only, so Spark skips per-row column size checks. Intended for narrow rows."""
    return _override_conf(spark, _ARROW_BATCH_BYTES_SETTING, str(2**31 - 1))


def materialize_as_parquet(
    rows: DataFrame,
    *filed_by: str,
    until: ExitStack | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like ``materialize``, but write Parquet partitioned by ``filed_by`` to allow column and partition pruning."""
    return in_turn_as_parquet([rows], *filed_by, until=until, options=options)


def in_turn_as_parquet(
    portions: Sequence[DataFrame],
    *filed_by: str,
    until: ExitStack | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like ``materialize_as_parquet``, but append ``portions`` sequentially, deleting shuffle files between writes."""
    spark = portions[0].sparkSession
    schema = portions[0].schema
    output_path = new_scratch_path(spark)
    if until is not None:
        until.callback(storage.remove, spark, output_path)
    with shuffle_cleanup_enabled(spark):
        for df in portions:
            df.write.options(**options or {}).partitionBy(*filed_by).parquet(
                output_path, "append", compression="zstd"
            )
    return spark.read.schema(schema).parquet(output_path).select(*schema.names)


def get_parallelism(rows: DataFrame) -> int:
    """Return the cluster's default parallelism, with a minimum of two."""
    return max(2, rows.sparkSession.sparkContext.defaultParallelism)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark plans without starting Python workers."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)
