"""Vectorised word tokenisation and hashing for batches of texts, using NumPy arrays over the UTF-8 bytes."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Match words delimited by ASCII whitespace and by non-alphanumeric ASCII characters, respectively. Both patterns behave
# the same in Java and Python, and on code points and UTF-8 bytes. Java matches explicit character lists much faster
# than ranges.
NON_WHITESPACE_PATTERN = r"[^ \t\n\x0B\f\r]+"
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

ROLLING_HASH_BASE = 0x9E3779B97F4A7C15

_CHUNK_BYTES = 1 << 20
_LONG_SPAN_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return slices that split a batch into roughly 1 MB chunks of whole texts, to bound intermediate array sizes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(run_starts((np.cumsum(sizes) - sizes) // _CHUNK_BYTES))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``chunk_slices`` to its ``text`` column."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in chunk_slices(batch["text"])
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = reduce(or_, (key[1:] != key[:-1] for key in keys))
    return is_run_start


def find_duplicate_keys(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all non-unique keys, and a mask of which of those indices start a group."""
    equals_previous = np.zeros(len(sorted_keys) + 1, bool)
    equals_previous[1:-1] = sorted_keys[1:] == sorted_keys[:-1]
    duplicate_idx = np.flatnonzero(equals_previous[:-1] | equals_previous[1:])
    return duplicate_idx, ~equals_previous[duplicate_idx]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    lengths = lengths.astype(np.int64)
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the number of times each element's value occurs in ``keys``."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def lookup_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values in which each input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a zero-padded view of the uint64 at each byte offset in ``data``, including offset ``len(data)``."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=1)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``. Short spans use a vectorised path, eight bytes at a time."""
    uint64_values = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = splitmix64(
        (uint64_values[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * ROLLING_HASH_BASE
    )
    pending_idx = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining = lengths[pending_idx] - offset
        hashes[pending_idx] = splitmix64(
            hashes[pending_idx]
            ^ (
                uint64_values[starts[pending_idx] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending_idx = pending_idx[remaining > 8]
    long_spans = zip(
        starts[pending_idx].tolist(), ends[pending_idx].tolist(), strict=True
    )
    hashes[pending_idx] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in long_spans),
        np.uint64,
    )
    return hashes


def rolling_hashes(
    values: np.ndarray, length: int, base: int = ROLLING_HASH_BASE
) -> np.ndarray:
    """Compute the Rabin-Karp hash ``sum(value[i + k] * base ** (length - 1 - k))`` modulo 2**64 of every window.

    Uses prefix sums, so the cost does not depend on ``length``. ``base`` must be odd.
    """
    if len(values) < length:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * inverse_powers, out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * powers[length - 1 :]


@dataclass(frozen=True)
class Texts:
    """A buffer of newline-terminated texts. Text ``i`` starts at byte ``bounds[i]``. Nulls are treated as empty."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Texts":
        """Build the buffer from an Arrow array. ``lower`` lowercases ASCII letters only."""
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b"\n".join([*encoded_texts, b""])
        return cls(
            data.lower() if lower else data,
            np.cumsum([0, *(len(text) + 1 for text in encoded_texts)]),
        )

    def matching(self, pattern: str) -> np.ndarray:
        """Return a mask of the bytes that individually match ``pattern``."""
        fullmatch = re.compile(pattern.encode()).fullmatch
        return np.frombuffer(
            self.data.translate(bytes(bool(fullmatch(bytes([b]))) for b in range(256))),
            bool,
        )

    def words(self, pattern: str = NON_WHITESPACE_PATTERN) -> "Words":
        """Tokenise the texts into runs of bytes that match ``pattern``."""
        boundaries = np.flatnonzero(np.diff(self.matching(pattern), prepend=False))
        return self.spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> "Words":
        """Build ``Words`` from arbitrary byte ranges, which must be in ascending order."""
        return Words(
            starts,
            ends,
            hash_spans(self.data, starts, ends),
            np.searchsorted(starts, self.bounds),
        )


@dataclass(frozen=True)
class Words:
    """Byte ranges and hashes of the words in a batch of texts. Text ``i`` starts at word ``bounds[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of every sliding window of ``length`` words within a text."""
        window_counts = np.maximum(self.counts() - length + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), np.repeat(
            np.arange(len(window_counts)), window_counts
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer ``values`` for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.bounds])
