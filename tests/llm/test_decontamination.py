"""Tests for the positional index and benchmark contamination search against a brute-force reference."""

import random

from hourwatt.llm.decontamination import PositionalIndex, find_contamination
from hourwatt.session import create_local_df
from tests.llm.support import (
    create_documents_df,
    generate_edge_case_corpus,
    tokenize,
    generate_text,
)


def run_contamination_search(spark, rows, items, **options):
    benchmark_df = create_local_df(spark, items, "item_id long, text string")
    return find_contamination(
        PositionalIndex.build(create_documents_df(spark, rows)), benchmark_df, **options
    ).collect()


def brute_force_contamination(text, items, window):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        length = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                matched_positions |= set(range(start, start + length))
                matched_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        len(matched_positions),
        bool(matched_positions),
        sorted(matched_ids),
    )


def test_exact_matches_equal_brute_force(spark, any_scale):
    rows = generate_edge_case_corpus()
    long_text = generate_text(random.Random(6), 60_000)
    rows += [(500, long_text), (501, "Émile's İK, ÉMILE: a_b"), (502, "émile s")]
    items = [
        (2, rows[24][1]),
        (10, rows[3][1][20:200]),
        (10, rows[3][1][20:200]),
        (11, rows[24][1]),
        (3, "la " * 12),
    ]
    items += [
        (4, "ONE!"),
        (5, None),
        (6, "?!"),
        (None, rows[1][1]),
        (7, long_text[-150:]),
        (8, "Émile S"),
        (9, "no"),
    ]
    actual = run_contamination_search(spark, rows, items)
    assert len(actual) == len(rows) and 10 < sum(
        row.contaminated for row in actual
    ) < len(rows)
    for row in actual:
        assert (
            row.n_words,
            row.n_hit,
            row.contaminated,
            row.items,
        ) == brute_force_contamination(row.text, items, 10)


def test_proximity_matches_allow_word_offsets_within_slop(spark):
    expected_by_text = {
        "a b c d e": (["1"], []),
        "a c b d e": ([], ["1"]),
        "a b x x c d e": ([], ["1"]),
        "a b x x x c d e": ([], []),
        "a b x d e": ([], []),
    }
    actual = run_contamination_search(
        spark, enumerate(expected_by_text), [(1, "A b c d e")], window=5, slop=2
    )
    assert {row.text: (row.items, row.near_items) for row in actual} == expected_by_text
