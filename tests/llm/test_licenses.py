"""Tests for the suffix automaton and the license scan."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourwatt.llm.license_templates import KEY_PHRASES, LICENSE_TEMPLATES
from hourwatt.llm.licenses import scan_licenses
from hourwatt.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    create_documents_df,
    generate_edge_case_corpus,
    tokenize,
    generate_text,
)

TOKEN_LIST_STRATEGY = st.lists(st.integers(0, 3), max_size=14)
MIT_NOTICE = max((text for label, text in LICENSE_TEMPLATES if label == "mit"), key=len)


def run_license_scan(spark, texts, **options):
    return (
        scan_licenses(create_documents_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


@settings(deadline=None)
@given(st.lists(TOKEN_LIST_STRATEGY, max_size=4), TOKEN_LIST_STRATEGY)
def test_matching_statistics_match_brute_force(sequences, tokens):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(tokens), 1):
        expected = {
            (sequence_id, sequence_end): n
            for sequence_id, sequence in enumerate(sequences)
            for sequence_end in range(1, len(sequence) + 1)
            for n in range(1, min(sequence_end, end) + 1)
            if sequence[sequence_end - n : sequence_end] == tokens[end - n : end]
        }
        assert length == max(expected.values(), default=0)
        assert automaton.matches(state, length, 1) == expected


def test_key_phrases_match_brute_force(spark):
    rng = random.Random(5)
    fragments = [
        "CC",
        "cc-BY",
        "by",
        "GNU General Public",
        "license,",
        "All rights",
        "reserved.",
        "NC",
        "\n",
        "é",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(80)]
    texts += [
        "cc",
        "by",
        generate_text(rng, 300_000) + " all rights reserved",
        *(text for _, text in generate_edge_case_corpus()),
    ]
    for row in run_license_scan(spark, texts):
        words = tokenize(row.text)
        phrases = [(label, phrase.split()) for label, phrase in KEY_PHRASES]
        expected = [
            (label, i)
            for i in range(len(words))
            for label, p in phrases
            if words[i : i + len(p)] == p
        ]
        assert (row.n_words, list(map(tuple, row.phrases))) == (len(words), expected)
        assert 0 <= row.score <= 1


def test_each_template_matches_only_its_own_label(spark):
    rows = run_license_scan(
        spark, [f"Some words first. {text} And more." for _, text in LICENSE_TEMPLATES]
    )
    for row, (label, text) in zip(rows, LICENSE_TEMPLATES, strict=True):
        length = len(tokenize(text))
        assert list(map(tuple, row.licenses)) == [
            (label, 3, 3 + length, 0, length, 1.0)
        ]


def test_matches_chain_across_edits_but_not_large_gaps_or_reordering(spark):
    words = tokenize(MIT_NOTICE)
    head, tail = words[:30], words[32:]
    texts = [
        "\n# ".join([*head, "any", "other", "words", *tail]),
        " ".join([*head, *["gap"] * 9, *tail]),
    ]
    edited_row, gap_row, reordered_row, null_row = run_license_scan(
        spark, [*texts, " ".join(tail + head), None]
    )
    assert [(match.label, match.end) for match in edited_row.licenses] == [
        ("mit", len(words) + 1)
    ]
    assert edited_row.score == pytest.approx(1 - 2 / len(words))
    assert (
        gap_row.licenses == reordered_row.licenses == null_row.licenses == []
        and null_row.score == 0
    )
    assert gap_row.score == reordered_row.score == pytest.approx(len(tail) / len(words))


def test_supports_custom_templates_and_key_phrases(spark):
    (row,) = run_license_scan(
        spark,
        ["For INTERNAL use"],
        templates=[("house", "internal use")],
        key_phrases=[("f", "for")],
    )
    assert (row.phrases[0].label, row.licenses[0].label) == ("f", "house")
