"""Helpers for running NumPy code in Spark tasks and releasing Python worker memory afterwards.

Spark reuses Python workers across tasks, and their allocators retain freed memory. A later stage that fills the JVM
heap would then push the executor over its memory limit.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Return unused memory to the OS, from both Arrow's memory pool and the C allocator that NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` and release unused memory at the end of each task."""

    def map_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(map_and_release, schema)
