"""Deduplicate byte sequences across documents using a depth-limited radix sort of all suffixes.

Only the first ``window`` bytes of each suffix determine whether a window is a duplicate, so the most-significant-digit
(MSD) radix sort stops at that depth. The groups still tied at that point are exactly the duplicate windows. Matching
compares bytes directly, so hash collisions cannot cause false positives.

The suffix array is built in shards. Suffixes are partitioned by *anchor*, the short substring of the window with the
minimum hash (a minimizer; Roberts et al., 2004). Identical windows have the same anchor, so they are co-located.
Adjacent suffixes usually share an anchor and are shuffled as a single *run* of text, costing about three bytes per
suffix instead of a full window. Suffixes with a hot anchor are partitioned by the hash of the full window instead and
deduplicated map-side, so neither boilerplate nor heavily duplicated documents create a hot shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from hourwatt.llm.corpus import Corpus, with_arrow_columns
from hourwatt.llm.removals import (
    INTERVAL_DTYPE,
    pack_resolved_intervals,
    build_intervals,
    with_removals,
    remove_byte_ranges,
)
from hourwatt.llm.shards import (
    BLOCK_SCHEMA,
    Shards,
    estimate_frequent_keys,
    coalesce_chunks,
    make_records,
    get_records_per_shard,
)
from hourwatt.llm.tokens import (
    ROLLING_HASH_BASE,
    Texts,
    sliding_uint64_view,
    lookup_sorted,
    hash_spans,
    find_duplicate_keys,
    concat_ranges,
    run_starts,
    split_batches,
)
from hourwatt.llm.workers import Batches, map_batches

_SLAB_BYTES = 1 << 16
_SUFFIX_BATCH_SIZE = 1 << 15


def remove_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that also occurs in a document with a smaller ``doc_id``.

    Windows never cross document boundaries and are all evaluated against the original input. Repeats within a single
    document are kept. Adds:

    - ``removed``: the merged removed intervals, as zero-based byte offsets.
    - ``n_bytes`` and ``n_removed``.
    - ``kept_bytes``: the remaining bytes. The column is binary because an interval may split a multi-byte character.

    Null texts are treated as empty, and texts shorter than the window are unchanged. A null ``doc_id`` sorts last.
    Rows with the same ``doc_id`` are not deduplicated against each other.
    """
    if not 1 <= window < 1 << 15:
        raise ValueError("a window has 1 to 32,767 bytes")
    corpus = Corpus.of(docs)
    records_per_shard = get_records_per_shard(docs)
    # More shards need longer anchors to stay balanced, at the cost of shorter suffix runs.
    suffix_runs = _SuffixRuns(
        window,
        anchor=min(window, 6 + (corpus.n_bytes // records_per_shard).bit_length() // 2),
    )
    shards = Shards.holding(
        corpus.n_bytes, docs, window=suffix_runs.layout, interval=INTERVAL_DTYPE
    )
    hot_anchors, _ = estimate_frequent_keys(
        corpus.texts(), suffix_runs.all_anchors, max(2, records_per_shard // 2)
    )
    hot_anchors_bc = docs.sparkSession.sparkContext.broadcast(hot_anchors)

    def split_and_partition(batches: Batches) -> Batches:
        for chunk in coalesce_chunks(
            runs
            for batch in split_batches(batches)
            for runs in suffix_runs.cut(batch, hot_anchors_bc.value)
        ):
            # Hot anchors produce single-suffix runs. Deduplicate them map-side and shuffle only the earliest occurrences.
            keep_mask = chunk["n_suffixes"] > 1
            singleton_idx = np.flatnonzero(~keep_mask)
            repeat_intervals, keep_mask[singleton_idx] = suffix_runs.settle(
                chunk.take(singleton_idx)
            )
            chunk = chunk.compress(keep_mask)
            yield pack_resolved_intervals(shards, repeat_intervals)
            yield shards.deal(
                "window", chunk[list(suffix_runs.layout.names)], chunk["route"]
            )

    annotated_df = with_removals(
        corpus,
        shards,
        map_batches(corpus.ordered_texts(), split_and_partition, BLOCK_SCHEMA),
        suffix_runs.settle,
    )
    return with_arrow_columns(
        annotated_df,
        _remove_byte_intervals,
        "n_bytes long, n_removed long, kept_bytes binary",
        "text",
        "removed",
    )


def group_suffixes_by_prefix(
    data: bytes, suffixes: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted ``suffixes`` whose first ``depth`` bytes are not unique, with a mask of group starts.

    The first pass packs each suffix's offset and as many prefix bytes as fit into a 64-bit key, so a plain integer sort
    is enough. The resulting groups are refined and yielded in small batches to keep them in the CPU cache.
    """
    digits = sliding_uint64_view(data, ">")
    sorted_depth = min((64 - len(data).bit_length()) // 8, 7, depth)
    offset_mask = np.uint64((1 << 64 - 8 * sorted_depth) - 1)
    keys = suffixes.astype(np.uint64)
    for start in range(0, len(keys), _SUFFIX_BATCH_SIZE):
        batch = slice(start, start + _SUFFIX_BATCH_SIZE)
        keys[batch] |= digits[suffixes[batch]] & ~offset_mask
    keys.sort()
    for batch in np.split(
        keys,
        np.unique(np.searchsorted(keys, keys[::_SUFFIX_BATCH_SIZE] & ~offset_mask))[1:],
    ):
        yield _refine_groups(
            digits,
            (batch & offset_mask).view(np.int64),
            batch & ~offset_mask,
            sorted_depth,
            depth,
        )


def _refine_groups(
    digits: np.ndarray,
    suffixes: np.ndarray,
    keys: np.ndarray,
    sorted_depth: int,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort the suffix groups to ``depth`` bytes, dropping singleton groups after each pass.

    Each pass sorts every group by its next digit: as many bytes as fit into a 64-bit key alongside the group ID.
    """
    while True:
        duplicate_idx, is_group_start = find_duplicate_keys(keys)
        suffixes = suffixes[duplicate_idx]
        if sorted_depth == depth or not len(suffixes):
            return suffixes, is_group_start
        group_ids = np.cumsum(is_group_start, dtype=np.uint64)
        digit_bytes = min(
            (64 - int(group_ids[-1]).bit_length()) // 8, depth - sorted_depth
        )
        keys = (group_ids << 8 * digit_bytes) | (
            digits[sorted_depth:][suffixes] >> 64 - 8 * digit_bytes
        )
        # Later passes split few groups, and a merge-based sort is fastest on nearly sorted keys.
        is_nearly_sorted = 16 * np.count_nonzero(keys[1:] < keys[:-1]) < len(keys)
        order = np.argsort(keys, kind="stable" if is_nearly_sorted else "quicksort")
        suffixes = suffixes[order]
        keys = keys[order]
        sorted_depth = sorted_depth + digit_bytes


@dataclass(frozen=True)
class _SuffixRuns:
    """Builds and deduplicates runs of adjacent suffixes, each stored with the text that its windows cover."""

    window: int
    anchor: int

    @property
    def most_suffixes(self) -> int:
        """Maximum suffixes per run: the number of windows that contain one occurrence of an anchor."""
        return self.window - self.anchor + 1

    @property
    def width(self) -> int:
        return self.most_suffixes + self.window - 1

    @property
    def layout(self) -> np.dtype:
        position_fields = [
            ("id", "i8"),
            ("variant", "i8"),
            ("start", "i4"),
            ("n_suffixes", "i2"),
        ]
        return np.dtype([*position_fields, ("text", "u1", (self.width,))])

    def all_anchors(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield the anchor hashes of all windows, one array per slab."""
        return (
            anchors
            for batch in split_batches(batches)
            for *_, anchors in self._slabs(Texts.of(batch["text"]))
        )

    def cut(
        self, batch: pa.RecordBatch, hot_anchors: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield runs of all suffixes with a full window. Identical windows get the same partition key, ``route``."""
        texts = Texts.of(batch["text"])
        routed_dtype = np.dtype([*self.layout.descr, ("route", "u8")])
        for offset, slab, suffixes, partition_keys in self._slabs(texts):
            anchor_run_idx = np.flatnonzero(run_starts(partition_keys))
            is_hot = lookup_sorted(hot_anchors, partition_keys[anchor_run_idx]) >= 0
            hot_idx = concat_ranges(
                anchor_run_idx[is_hot],
                np.diff(anchor_run_idx, append=len(partition_keys))[is_hot],
            )
            if len(hot_idx):
                partition_keys[hot_idx] = hash_spans(
                    slab, suffixes[hot_idx], suffixes[hot_idx] + self.window
                )
            run_start_idx, run_lengths = self._runs(suffixes, partition_keys)
            starts = suffixes[run_start_idx]
            text_idx = np.searchsorted(texts.bounds, offset + starts, side="right") - 1
            run_text = sliding_window_view(
                np.frombuffer(slab + bytes(self.width), np.uint8), self.width
            )[starts]
            run_text *= (
                np.arange(self.width, dtype=np.uint16)
                < (run_lengths + self.window - 1).astype(np.uint16)[:, None]
            )
            yield make_records(
                routed_dtype,
                id=batch["id"].to_numpy()[text_idx],
                variant=batch["variant"].to_numpy()[text_idx],
                start=offset + starts - texts.bounds[text_idx],
                n_suffixes=run_lengths,
                text=run_text,
                route=partition_keys[run_start_idx],
            )

    def settle(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes of the given runs to find windows that also occur in an earlier document.

        Return the intervals to remove, and a mask of the runs with at least one window that is not a repeat.
        """
        suffixes = concat_ranges(
            np.arange(len(records)) * self.width, records["n_suffixes"]
        )
        all_doc_ids = np.ascontiguousarray(records["id"])
        repeats = []
        for duplicates, is_group_start in group_suffixes_by_prefix(
            np.ascontiguousarray(records["text"]).tobytes(), suffixes, self.window
        ):
            doc_ids = all_doc_ids[duplicates // self.width]
            repeats.append(
                duplicates[
                    doc_ids
                    > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
                        np.cumsum(is_group_start) - 1
                    ]
                ]
            )
        record_idx, offsets = np.divmod(np.sort(np.concatenate(repeats)), self.width)
        run_start_idx = np.flatnonzero(
            run_starts(record_idx, offsets - np.arange(len(record_idx)))
        )
        source_records = records.take(record_idx[run_start_idx])
        starts = source_records["start"] + offsets[run_start_idx]
        repeat_intervals = build_intervals(
            source_records,
            starts,
            starts + np.diff(run_start_idx, append=len(record_idx)) + self.window - 1,
        )
        return (
            repeat_intervals,
            np.bincount(record_idx, minlength=len(records)) < records["n_suffixes"],
        )

    def _slabs(
        self, texts: Texts
    ) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
        """Yield overlapping slabs that fit in the CPU cache, as (offset, bytes, window starts, anchor hashes)."""
        is_window_start = np.ones(len(texts.data), bool)
        tail_lengths = np.minimum(np.diff(texts.bounds), self.window)
        is_window_start[
            concat_ranges(texts.bounds[1:] - tail_lengths, tail_lengths)
        ] = False
        for offset in range(0, len(texts.data), _SLAB_BYTES):
            suffixes = np.flatnonzero(is_window_start[offset : offset + _SLAB_BYTES])
            if len(suffixes):
                slab = texts.data[offset : offset + _SLAB_BYTES + self.window - 1]
                yield offset, slab, suffixes, self._anchors(slab)[suffixes]

    def _anchors(self, slab: bytes) -> np.ndarray:
        """Return the minimum hash over each window's substrings of ``anchor`` bytes."""
        uint64_values = np.ascontiguousarray(sliding_uint64_view(slab))
        hashes = np.zeros(len(slab) - self.anchor + 1, np.uint64)
        for offset in range(0, self.anchor, 8):
            hashes ^= (
                uint64_values[offset : offset + len(hashes)]
                & (1 << 8 * min(self.anchor - offset, 8)) - 1
            )
            hashes *= ROLLING_HASH_BASE
            hashes ^= hashes >> 32
        hashes *= ROLLING_HASH_BASE
        span = 1
        while span < self.most_suffixes:
            step = min(span, self.most_suffixes - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        return hashes

    def _runs(
        self, suffixes: np.ndarray, partition_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each run of adjacent suffixes with the same partition key.

        Runs longer than ``most_suffixes`` are split.
        """
        run_start_idx = np.flatnonzero(
            run_starts(partition_keys, suffixes - np.arange(len(suffixes)))
        )
        n_splits = -(
            -np.diff(run_start_idx, append=len(suffixes)) // self.most_suffixes
        )
        split_start_idx = np.repeat(
            run_start_idx, n_splits
        ) + self.most_suffixes * concat_ranges(np.zeros_like(run_start_idx), n_splits)
        return split_start_idx, np.diff(split_start_idx, append=len(suffixes))


def _remove_byte_intervals(text: pa.Array, removed: pa.Array) -> dict:
    encoded_texts = text.cast(pa.large_binary()).fill_null(b"").to_pylist()
    kept_bytes = [
        remove_byte_ranges(
            data,
            ((interval["start"], interval["end"]) for interval in intervals),
            0,
            len(data),
        )
        for data, intervals in zip(encoded_texts, removed.to_pylist(), strict=True)
    ]
    n_bytes = np.array([len(data) for data in encoded_texts])
    return {
        "n_bytes": n_bytes,
        "n_removed": n_bytes - [len(data) for data in kept_bytes],
        "kept_bytes": kept_bytes,
    }
