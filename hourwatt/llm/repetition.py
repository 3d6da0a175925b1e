"""Repetition quality filters based on the fraction of a text covered by duplicate n-grams and lines.

Thresholds are from Rae et al. (2021), "Scaling Language Models", table A1. Metrics are computed per row, so no shuffle
is needed.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hourwatt.llm.corpus import with_arrow_columns
from hourwatt.llm.tokens import (
    ROLLING_HASH_BASE,
    Texts,
    Words,
    find_duplicate_keys,
    rolling_hashes,
    splitmix64,
)

# Maximum fraction of a text's word characters allowed in duplicate n-grams, keyed by n.
NGRAM_THRESHOLDS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
DUPLICATE_LINE_THRESHOLD = 0.20

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_CONTINUATION_BYTE_PATTERN = r"[\x80-\xBF]"
_SHORT_NGRAM_LENGTH = 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure_repetition(
    docs: DataFrame,
    ngram_limits: Mapping[int, float] = NGRAM_THRESHOLDS,
    line_limit: float = DUPLICATE_LINE_THRESHOLD,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute repetition metrics and quality flags for each text. Words are split on ASCII whitespace. Adds:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in any occurrence of a 3-gram that appears at least twice.
    - ``dup_line_share`` and ``dup_<n>gram_share``: fraction of ``word_chars`` in occurrences after the first.
      Characters in overlapping n-grams are counted once.
    - ``base_failed``: fewer than ``min_words`` words, or ``n_repeat_words`` exceeds ``max_repeat_percent`` of all words.
    - ``kept``: not ``base_failed``, and no fraction exceeds its threshold. A value equal to the threshold passes.

    All metrics are 0 for null and empty texts. Each row is evaluated independently and in full, regardless of its
    length or other columns.
    """
    lengths = sorted(ngram_limits)
    if lengths and lengths[0] < 1:
        raise ValueError("an n-gram has at least one word")
    thresholds = {"dup_line_share": line_limit} | {
        f"dup_{n}gram_share": ngram_limits[n] for n in lengths
    }
    schema = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in thresholds),
        ]
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    is_repetitive = reduce(
        or_, (col(name) > threshold for name, threshold in thresholds.items())
    )
    metrics_df = with_arrow_columns(
        docs, partial(_compute_repetition_metrics, lengths=lengths), schema, "text"
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    )


def _compute_repetition_metrics(text: pa.Array, lengths: Sequence[int]) -> dict:
    texts = Texts.of(text)
    words = texts.words()
    continuation_word_idx = (
        np.searchsorted(
            words.starts,
            np.flatnonzero(texts.matching(_CONTINUATION_BYTE_PATTERN)),
            side="right",
        )
        - 1
    )
    char_counts = (
        words.ends
        - words.starts
        - np.bincount(continuation_word_idx, minlength=len(words.starts))
    )
    word_chars = words.totals(char_counts)
    n_dup_lines, in_dup_line = _find_duplicate_lines(texts, words)
    text_idx = words.owners()
    n_texts = len(word_chars)
    denominator = np.maximum(word_chars, 1)
    metrics = {
        "n_words": words.counts(),
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(texts.matching(_SYMBOL_PATTERN)), texts.bounds
            )
        ),
        "n_dup_lines": n_dup_lines,
        "dup_line_share": words.totals(char_counts * in_dup_line) / denominator,
    }

    min_n = min([_SHORT_NGRAM_LENGTH, *lengths])
    max_n = max([_SHORT_NGRAM_LENGTH, *lengths])
    starts, ngram_text_idx = words.windows(min_n)
    hashes = rolling_hashes(words.hashes, min_n)[starts] + splitmix64(ngram_text_idx)
    for n in range(min_n, max_n + 1):
        starts, hashes, is_repeat = _find_duplicates(starts, hashes)
        if n == _SHORT_NGRAM_LENGTH:
            metrics["n_repeat_words"] = np.bincount(
                text_idx[_coverage_mask(starts, n, len(char_counts))], minlength=n_texts
            )
        if n in lengths:
            covered_idx = _coverage_mask(starts[is_repeat], n, len(char_counts))
            metrics[f"dup_{n}gram_share"] = (
                np.bincount(text_idx[covered_idx], char_counts[covered_idx], n_texts)
                / denominator
            )
        # A duplicate (n + 1)-gram must start with a duplicate n-gram, so extend only those hashes by one word.
        can_extend = starts + n < words.bounds[text_idx[starts] + 1]
        starts, hashes = (
            starts[can_extend],
            hashes[can_extend] * ROLLING_HASH_BASE
            + words.hashes[starts[can_extend] + n],
        )
    return metrics


def _find_duplicates(
    positions: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions and hashes of all non-unique entries, and a mask of occurrences after the first."""
    order = np.argsort(hashes)
    duplicate_idx, is_group_start = find_duplicate_keys(hashes[order])
    positions = positions[order[duplicate_idx]]
    hashes = hashes[order[duplicate_idx]]
    first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
    return positions, hashes, positions > first_positions[np.cumsum(is_group_start) - 1]


def _coverage_mask(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Return the indices of the words covered by any of the given n-grams."""
    is_covered = np.zeros(n_words, bool)
    for offset in range(length):
        is_covered[starts + offset] = True
    return np.flatnonzero(is_covered)


def _find_duplicate_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's count of non-blank lines that repeat an earlier line, and a mask of the words in them."""
    line_ends = np.flatnonzero(texts.matching(r"\n"))
    lines = texts.spans(np.append(0, line_ends[:-1] + 1), line_ends)
    words_per_line = np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
    nonblank_idx = np.flatnonzero(words_per_line)
    duplicate_idx, _, is_repeat = _find_duplicates(
        nonblank_idx, (lines.hashes + splitmix64(lines.owners()))[nonblank_idx]
    )
    is_dup_line = np.zeros(len(line_ends), bool)
    is_dup_line[duplicate_idx[is_repeat]] = True
    return lines.totals(is_dup_line), np.repeat(is_dup_line, words_per_line)
