"""Test repetition metrics against a brute-force reference implementation."""

import random
from collections import Counter

import pytest

from hourwatt.llm.repetition import NGRAM_THRESHOLDS, measure_repetition
from tests.llm.support import (
    create_documents_df,
    generate_edge_case_corpus,
    generate_text,
    split_on_whitespace,
)


def brute_force_repetition_metrics(text, lengths):
    words = split_on_whitespace(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    dup_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    ngrams = {
        n: [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        for n in {3, *lengths}
    }
    trigram_counts = Counter(ngrams[3])
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(dup_lines),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams[3])
                if trigram_counts[ngram] > 1
                for k in range(3)
            }
        ),
        "dup_line_share": sum(
            len(word) for line in dup_lines for word in split_on_whitespace(line)
        )
        / max(word_chars, 1),
    }
    for n in lengths:
        dup_indices = {
            i + k
            for i, ngram in enumerate(ngrams[n])
            if ngram in ngrams[n][:i]
            for k in range(n)
        }
        metrics[f"dup_{n}gram_share"] = sum(len(words[i]) for i in dup_indices) / max(
            word_chars, 1
        )
    return metrics


@pytest.mark.parametrize("limits", [NGRAM_THRESHOLDS, {1: 0.9, 2: 0.5}, {}])
def test_metrics_match_brute_force(spark, limits):
    rows = measure_repetition(
        create_documents_df(spark, generate_edge_case_corpus()), limits
    ).collect()
    assert len(rows) == len(generate_edge_case_corpus())
    for row in rows:
        expected = brute_force_repetition_metrics(row.text, limits)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_flags_short_and_repetitive_documents(spark):
    rng = random.Random(2)
    repeated_passage = generate_text(rng, 20)
    expected_by_text = {
        generate_text(rng, 50): (False, True),
        generate_text(rng, 49): (True, False),
        generate_text(rng, 300_000): (False, True),
        "spam " * 80: (True, False),
        f"{repeated_passage} {generate_text(rng, 60)} {repeated_passage}": (
            False,
            False,
        ),
        None: (True, False),
    }
    rows = measure_repetition(
        create_documents_df(spark, enumerate(expected_by_text))
    ).collect()
    assert {row.text: (row.base_failed, row.kept) for row in rows} == expected_by_text
