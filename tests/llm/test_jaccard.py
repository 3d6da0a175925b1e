"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourwatt.llm.jaccard import (
    count_links,
    hamming_lower_bound,
    link_near_duplicates,
    overlaps,
)
from tests.llm.support import (
    LARGE_SCALE_CONF,
    create_documents_df,
    apply_random_edits,
    ascii_lower,
    generate_edge_case_corpus,
    generate_text,
    split_on_whitespace,
)
from tests.support import session_settings

SET_STRATEGY = st.sets(st.integers(0, 25), min_size=1)


def get_shingles(text, length):
    words = split_on_whitespace(ascii_lower(text))
    return {
        tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))
    } - {()}


def are_similar(x, y, threshold):
    overlap = len(x & y)
    return overlap > 0 and Fraction(overlap, len(x) + len(y) - overlap) >= Fraction(
        str(threshold)
    )


def brute_force_clusters(rows, length, threshold):
    """Map each (id, text) to its shingle count and the minimum id in its connected component."""
    shingles = {row: get_shingles(row[1], length) for row in rows}
    components = {row: {row} for row in shingles}
    for a, b in combinations(shingles, 2):
        if are_similar(shingles[a], shingles[b], threshold):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    component_ids = {
        row: min(
            (i for i, _ in components[row]), key=lambda i: math.inf if i is None else i
        )
        for row in shingles
    }
    return {row: (len(shingles[row]), component_ids[row]) for row in shingles}


def generate_near_duplicates():
    """Generate star and chain clusters of edits near the threshold, small-vocabulary texts and a very long pair."""
    rng, texts = random.Random(9), []
    for _ in range(4):
        base_text = chain_text = generate_text(rng, rng.randint(50, 150))
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(20)
        ]
        texts += [
            chain_text := apply_random_edits(rng, chain_text, rng.randint(1, 2))
            for _ in range(10)
        ]
    texts += [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(3, 9)))
        for _ in range(120)
    ]
    long_text = generate_text(rng, 40_000)
    return list(
        enumerate(
            [
                *texts,
                long_text,
                apply_random_edits(rng, long_text, 50),
                "Two Words",
                "two  words",
            ],
            1000,
        )
    )


@pytest.mark.parametrize(
    "length, threshold, scale",
    [(4, 0.85, {}), (5, 0.8, LARGE_SCALE_CONF), (1, 0.5, {})],
)
def test_components_match_brute_force(spark, length, threshold, scale):
    rows = generate_edge_case_corpus() + generate_near_duplicates()
    with session_settings(spark, scale):
        actual = link_near_duplicates(
            create_documents_df(spark, rows), length, threshold
        ).collect()
    assert len(actual) == len(rows)
    assert {
        row[:2]: (row.n_shingles, row.component_id) for row in actual
    } == brute_force_clusters(rows, length, threshold)
    assert all(row.is_first == (row.doc_id == row.component_id) for row in actual)


def test_link_counts_match_brute_force(spark):
    rows = generate_edge_case_corpus() + generate_near_duplicates()
    shingles = {row: get_shingles(row[1], 5) for row in rows}
    expected = {
        a: sum(a != b and are_similar(shingles[a], shingles[b], 0.8) for b in shingles)
        for a in shingles
    }
    assert {
        row[:2]: row.n_links
        for row in count_links(create_documents_df(spark, rows)).collect()
    } == expected


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    actual = (
        link_near_duplicates(create_documents_df(spark, rows), 1, 0.85)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [1, 1, 3]


@settings(deadline=None)
@given(SET_STRATEGY, SET_STRATEGY, st.integers(1, 20))
def test_suffix_filter_matches_exact_overlap_check(x, y, min_overlap):
    arrays = np.array(sorted(x)), np.array(sorted(y))
    assert abs(len(x) - len(y)) <= hamming_lower_bound(*arrays, 3) <= len(x ^ y)
    assert overlaps(*arrays, min_overlap) == (len(x & y) >= min_overlap)
