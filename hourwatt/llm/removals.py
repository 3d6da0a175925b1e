"""Shuffle stages that turn duplicate windows into merged removal intervals per document."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from hourwatt.llm.corpus import Corpus, materialize_parquet
from hourwatt.llm.shards import (
    BLOCK_SCHEMA,
    Batches,
    RecordChunks,
    Shards,
    concat_records,
    make_records,
)
from hourwatt.llm.tokens import run_starts

INTERVAL_DTYPE = np.dtype(
    [("id", "i8"), ("variant", "i8"), ("start", "i8"), ("end", "i8")]
)
_INTERVALS_TYPE = "array<struct<start: long, end: long>>"
_BYTES_PER_INTERVAL = 50

# Maps windows to their confirmed duplicate intervals and a mask of the windows that may still be first occurrences.
WindowResolver = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def build_intervals(
    records: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build merged intervals, taking the document keys from ``records``."""
    return merge_intervals(
        make_records(
            INTERVAL_DTYPE,
            id=records["id"],
            variant=records["variant"],
            start=starts,
            end=ends,
        )
    )


def merge_intervals(intervals: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals within each document. The result is sorted."""
    intervals = intervals.take(
        np.lexsort((intervals["start"], intervals["variant"], intervals["id"]))
    )
    # Offset each document past the previous one so that a single running maximum works across all documents.
    doc_offsets = np.cumsum(run_starts(intervals["id"], intervals["variant"])) << 32
    max_ends = np.maximum.accumulate(intervals["end"] + doc_offsets)
    is_run_start = np.ones(len(intervals), bool)
    is_run_start[1:] = (intervals["start"] + doc_offsets)[1:] > max_ends[:-1]
    merged = intervals.compress(is_run_start)
    merged["end"] = (max_ends - doc_offsets)[np.roll(is_run_start, -1)]
    return merged


def pack_resolved_intervals(shards: Shards, intervals: np.ndarray) -> pa.RecordBatch:
    """Pack resolved intervals into one block. They need no co-location with windows, so any shard can forward it."""
    return shards.deal(
        "interval", intervals, np.full(len(intervals), intervals["id"].sum())
    )


def with_removals(
    corpus: Corpus, shards: Shards, blocks: DataFrame, resolver: WindowResolver
) -> DataFrame:
    """Add ``removed``: each document's merged intervals in ascending order, as ``start`` and exclusive ``end``.

    ``blocks`` contains ``window`` records, partitioned so that equal windows share a shard, and the intervals from
    ``pack_resolved_intervals``. Each shard is resolved chunk by chunk, so it never holds all copies of a window.
    """
    doc_shards = Shards.holding(
        corpus.n_bytes // _BYTES_PER_INTERVAL, blocks, interval=INTERVAL_DTYPE
    )

    def find_duplicates(_: int, lots: RecordChunks) -> Batches:
        first_occurrences = np.empty(0, shards.layouts["window"])
        for kind, chunk in lots:
            if kind == "window":
                windows = concat_records([first_occurrences, chunk])
                chunk, keep_mask = resolver(windows)
                first_occurrences = windows.compress(keep_mask)
            yield doc_shards.to_documents("interval", chunk)

    intervals = shards.gather(blocks, find_duplicates, BLOCK_SCHEMA)
    removed = materialize_parquet(
        doc_shards.gather(
            intervals,
            _group_intervals_by_document,
            f"id long, variant long, removed {_INTERVALS_TYPE}",
        )
    )
    return corpus.attach(removed).withColumn(
        "removed", coalesce("removed", array().cast(_INTERVALS_TYPE))
    )


def _group_intervals_by_document(_: int, lots: RecordChunks) -> Batches:
    merged = np.empty(0, INTERVAL_DTYPE)
    for _, chunk in lots:
        merged = merge_intervals(concat_records([merged, chunk]))
    doc_starts = np.flatnonzero(run_starts(merged["id"], merged["variant"]))
    pairs = pa.StructArray.from_arrays(
        [merged["start"], merged["end"]], ["start", "end"]
    )
    removed = pa.ListArray.from_arrays(np.append(doc_starts, len(merged)), pairs)
    yield pa.record_batch(
        {
            "id": merged["id"][doc_starts],
            "variant": merged["variant"][doc_starts],
            "removed": removed,
        }
    )


def remove_byte_ranges(
    data: bytes, ranges: Iterable[tuple[int, int]], start: int, end: int
) -> bytes:
    """Return ``data[start:end]`` without the given byte ranges, which must be ascending and within that slice."""
    bounds = [start, *(bound for byte_range in ranges for bound in byte_range), end]
    return b"".join(data[a:b] for a, b in zip(bounds[0::2], bounds[1::2], strict=True))
