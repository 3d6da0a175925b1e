"""Deduplicate passages using Rabin-Karp hashes of sliding word windows.

Each window gets two independent rolling hashes: one is the partition key, and the other identifies duplicates within
a shard. A shard holds about a million windows at any corpus size, so the false positive probability per window stays
near 1e-13. Tasks deduplicate map-side and shuffle only the first occurrence of each window, so even a passage shared by
a third of all documents does not create a hot shard.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourwatt.llm.corpus import Corpus, with_arrow_columns
from hourwatt.llm.removals import (
    INTERVAL_DTYPE,
    pack_resolved_intervals,
    build_intervals,
    with_removals,
    remove_byte_ranges,
)
from hourwatt.llm.shards import BLOCK_SCHEMA, Shards, coalesce_chunks, make_records
from hourwatt.llm.tokens import (
    Texts,
    count_occurrences,
    rolling_hashes,
    run_starts,
    split_batches,
)
from hourwatt.llm.workers import Batches, map_batches

_WINDOW_DTYPE = np.dtype(
    [("hash", "u8"), ("id", "i8"), ("variant", "i8"), ("start", "i4")]
)
_ROUTED_WINDOW_DTYPE = np.dtype([*_WINDOW_DTYPE.descr, ("route", "u4")])
_ROUTING_HASH_BASE = 0xD6E8FEB86659FD93


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position. Words are split on ASCII whitespace and compared
    without normalisation. All windows are evaluated against the original input. Adds:

    - ``removed``: the merged removed intervals, as zero-based word offsets.
    - ``n_words`` and ``n_removed``.
    - ``kept_text``: the text without the removed words and their trailing whitespace.

    Null texts are treated as empty, and texts shorter than the window are unchanged. A null ``doc_id`` sorts last.
    Duplicate rows do not count as earlier occurrences of each other, so they all get the same result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    corpus = Corpus.of(docs)
    shards = Shards.holding(
        corpus.rough_words(), docs, window=_WINDOW_DTYPE, interval=INTERVAL_DTYPE
    )
    find_repeats = partial(_find_repeated_windows, length=window)

    def hash_and_partition(batches: Batches) -> Batches:
        for chunk in coalesce_chunks(
            _hash_windows(batch, window) for batch in split_batches(batches)
        ):
            repeat_intervals, keep_mask = find_repeats(chunk)
            first_occurrences = chunk.compress(keep_mask)
            yield pack_resolved_intervals(shards, repeat_intervals)
            yield shards.deal(
                "window",
                first_occurrences[list(_WINDOW_DTYPE.names)],
                first_occurrences["route"],
            )

    annotated_df = with_removals(
        corpus,
        shards,
        map_batches(corpus.ordered_texts(), hash_and_partition, BLOCK_SCHEMA),
        find_repeats,
    )
    return with_arrow_columns(
        annotated_df,
        _remove_word_intervals,
        "n_words long, n_removed long, kept_text string",
        "text",
        "removed",
    )


def _hash_windows(batch: pa.RecordBatch, length: int) -> np.ndarray:
    words = Texts.of(batch["text"]).words()
    starts, text_idx = words.windows(length)
    return make_records(
        _ROUTED_WINDOW_DTYPE,
        hash=rolling_hashes(words.hashes, length)[starts],
        route=rolling_hashes(words.hashes, length, _ROUTING_HASH_BASE)[starts] >> 32,
        id=batch["id"].to_numpy()[text_idx],
        variant=batch["variant"].to_numpy()[text_idx],
        start=starts - words.bounds[text_idx],
    )


def _find_repeated_windows(
    windows: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return removal intervals for all but the first occurrence of each hash, and a mask of the windows to keep."""
    duplicate_idx = np.flatnonzero(count_occurrences(windows["hash"]) > 1)
    duplicate_idx = duplicate_idx[
        np.lexsort([windows[name][duplicate_idx] for name in ("start", "id", "hash")])
    ]
    sorted_windows = windows.take(duplicate_idx)
    is_group_start = run_starts(sorted_windows["hash"])
    dense_rank = np.cumsum(
        is_group_start | run_starts(sorted_windows["id"], sorted_windows["start"])
    )
    is_repeat = dense_rank > np.maximum.accumulate(dense_rank * is_group_start)
    keep_mask = np.ones(len(windows), bool)
    keep_mask[duplicate_idx] = ~is_repeat & run_starts(
        dense_rank, sorted_windows["variant"]
    )
    repeats = sorted_windows.compress(is_repeat)
    return (
        build_intervals(repeats, repeats["start"], repeats["start"] + length),
        keep_mask,
    )


def _remove_word_intervals(text: pa.Array, removed: pa.Array) -> dict:
    texts = Texts.of(text)
    words = texts.words()
    kept_bytes, n_removed = [], []
    for row_idx, intervals in enumerate(removed.to_pylist()):
        start = texts.bounds[row_idx]
        end = texts.bounds[row_idx + 1] - 1
        byte_offsets = np.append(
            words.starts[words.bounds[row_idx] : words.bounds[row_idx + 1]], end
        )
        kept_bytes.append(
            remove_byte_ranges(
                texts.data,
                ((byte_offsets[i["start"]], byte_offsets[i["end"]]) for i in intervals),
                start,
                end,
            )
        )
        n_removed.append(sum(i["end"] - i["start"] for i in intervals))
    kept_text = pa.array(kept_bytes, pa.binary()).view(pa.string())
    return {"n_words": words.counts(), "n_removed": n_removed, "kept_text": kept_text}
