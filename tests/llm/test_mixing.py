"""Tests for apportionment and source mixing."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourwatt.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    extract_mixed_texts,
    apportion_sainte_lague,
)
from hourwatt.llm.queries import cyclic_weights
from tests.llm.support import (
    count_by_columns,
    create_documents_df,
    generate_text,
    split_on_whitespace,
)


@pytest.fixture(scope="module")
def sourced(spark):
    """Create documents with hot-key, tiny, zero-word and null sources, including null values and duplicate rows."""
    rng = random.Random(4)
    sources = ["hot"] * 300 + ["Web"] * 60 + ["é"] * 20 + [None] * 90
    rows = [
        (i, generate_text(rng, rng.randint(1, 200)), source)
        for i, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, "no id", "hot"),
        (900, None, "blank"),
        (901, "", "hot"),
    ]
    return create_documents_df(spark, rows, "source string")


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=9).filter(any),
    st.integers(0, 150),
)
def test_sainte_lague_allocates_by_highest_quotient(weights, total):
    expected = [0] * len(weights)
    for _ in range(total):
        expected[
            max(
                range(len(weights)),
                key=lambda i: Fraction(weights[i], 2 * expected[i] + 1),
            )
        ] += 1
    assert apportion_sainte_lague(np.array(weights), total).tolist() == expected


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    targets = compute_capped_targets(
        np.array([1.0, 2.0, 3.0, 0.0]), np.array([900, 45, 6, 50]), 120
    )
    assert targets.tolist() == pytest.approx([69, 45, 6, 0])


def test_sources_reach_their_targets_in_whole_blocks(sourced, any_scale):
    rows = mix_sources(
        sourced, cyclic_weights, block_words=4, shard_words=5000
    ).collect()
    targets = {row.source: row.target for row in rows}
    words_by_source = Counter()
    words_by_source_shard = Counter()
    for row in rows:
        assert (
            row.size == len(split_on_whitespace(row.text))
            and 0 <= row.taken <= 3 * row.size
        )
        words_by_source[row.source] += row.taken
        words_by_source_shard[row.source, row.shard] += row.taken
    assert len(rows) == sourced.count() and len({row.shard for row in rows}) > 5
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert (
        targets["hot"]
        == pytest.approx(3 * targets["Web"])
        == pytest.approx(1.5 * targets[None])
    )
    assert targets["é"] == 3 * sum(row.size for row in rows if row.source == "é")
    assert words_by_source == pytest.approx(targets, abs=8) and rows[0].block_size == 4
    assert all(
        words_by_source_shard["hot", row.shard] == row.block_size * row.quota
        for row in rows
        if row.source == "hot"
    )


def test_source_with_few_words_per_shard_reaches_its_target(sourced):
    rows = (
        mix_sources(sourced, {"Web": 1}, shard_words=100)
        .filter("source = 'Web'")
        .collect()
    )
    assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.005)


def test_mix_depends_on_seed_but_not_on_partitioning(sourced):
    def collect_sample(docs_df, seed):
        return count_by_columns(
            mix_sources(docs_df, {"hot": 1, None: 1}, share=0.5, seed=seed),
            "doc_id",
            "source",
            "taken",
        )

    baseline = collect_sample(sourced, 1)
    assert (
        baseline
        == collect_sample(sourced.repartition(7), 1)
        != collect_sample(sourced, 2)
    )
    assert {source for _, source, n_words in baseline if n_words} == {"hot", None}


def test_mixed_texts_contain_exactly_the_sampled_words(sourced):
    mix_df = mix_sources(sourced, cyclic_weights, shard_words=5000)
    expected = Counter()
    actual = Counter()
    text_by_id = {}
    for row in mix_df.collect():
        expected[row.doc_id] += row.taken
        text_by_id[row.doc_id] = row.text
    for row in extract_mixed_texts(mix_df).collect():
        assert (
            row.text in text_by_id[row.doc_id]
            and len(split_on_whitespace(row.text)) == row.taken > 0
        )
        actual[row.doc_id] += row.taken
    assert actual == expected
