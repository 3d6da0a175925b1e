"""Tests for the Kneser-Ney model against a reference implementation, and for per-language perplexity thresholds."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from hourwatt.llm.corpus import Corpus
from hourwatt.llm.kneser_ney import KneserNeyModel, discounts
from hourwatt.llm.quality import classify_quality, filter_trusted_documents
from hourwatt.session import create_local_df
from tests.llm.support import (
    create_documents_df,
    generate_edge_case_corpus,
    generate_text,
    split_on_whitespace,
)
from tests.support import to_sorted_tuples

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKneserNey:
    """In-memory interpolated modified Kneser-Ney model whose vocabulary includes every word in the training texts."""

    def __init__(self, texts):
        self.words = {word for text in texts for word in split_on_whitespace(text)}
        counts = {
            3: Counter(trigram for text in texts for trigram in self.trigrams(text))
        }
        for order in (2, 1):
            counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
        self.taken_off = {}
        self.followers = defaultdict(dict)
        for order, ngram_counts in counts.items():
            self.taken_off[order] = discounts(
                np.array([Counter(ngram_counts.values())[k] for k in range(1, 5)])
            )
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count

    def trigrams(self, text):
        padded = [
            START,
            START,
            *(
                word if word in self.words else UNKNOWN
                for word in split_on_whitespace(text)
            ),
            END,
        ]
        return [tuple(padded[i : i + 3]) for i in range(len(padded) - 2)]

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 2)
        )
        next_word_counts = self.followers.get(ngram[:-1])
        order_discounts = self.taken_off[len(ngram)]
        if not next_word_counts:
            return lower_order_prob
        count = next_word_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            order_discounts[min(n, 3)] for n in next_word_counts.values()
        )
        return (
            count - order_discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text):
        probs = [self.chance(trigram) for trigram in self.trigrams(text)]
        return math.exp(-sum(map(math.log, probs)) / len(probs))


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts(np.array([60, 20, 10, 5])).tolist() == pytest.approx(
        [0, 0.6, 1.1, 1.8]
    )
    assert discounts(np.array([60, 20, 0, 0])).tolist() == [0, 0.5, 1, 1.5]


def test_perplexities_match_reference_model(spark, any_scale):
    train_rows = generate_edge_case_corpus(seed=2) + list(
        enumerate([generate_text(random.Random(13), 3000), "la ba la ko " * 40])
    )
    reference = ReferenceKneserNey([text for _, text in train_rows])
    for context in [(START, START), ("la", "la"), ("ba", UNKNOWN), ("zu", "zu")]:
        assert sum(
            reference.chance((*context, word))
            for word in [*reference.words, END, UNKNOWN]
        ) == pytest.approx(1)
    rows = generate_edge_case_corpus() + train_rows[:5]
    model = KneserNeyModel.train(
        create_documents_df(spark, train_rows), listed_words=50
    )
    actual = model.score(create_documents_df(spark, rows), waves=2).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.n_words == len(split_on_whitespace(row.text))
        assert row.perplexity == pytest.approx(reference.perplexity(row.text), rel=1e-4)


def test_large_vocabulary_keeps_separate_counts_per_word(spark):
    train_texts = [
        " ".join(f"w{1000 * i + k}" for k in range(1000)) for i in range(263)
    ] * 2 + ["one rare phrase"]
    texts = ["one rare phrase", "phrase rare one", "never seen before"]
    model = KneserNeyModel.train(create_documents_df(spark, enumerate(train_texts)))
    reference = ReferenceKneserNey(train_texts)
    actual = [
        row.perplexity
        for row in model.score(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]
    assert actual[0] < actual[1]
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-4
    )


def test_poorly_compressible_trigrams_are_joined_in_more_batches(spark):
    rng = random.Random(15)
    docs_df = create_documents_df(
        spark, [(1, " ".join(f"w{rng.randrange(5000)}" for _ in range(50_000)))]
    )
    dictionary_model, hashed_model = (
        KneserNeyModel.train(docs_df, listed_words=size) for size in (5000, 0)
    )
    small_corpus = Corpus.of(docs_df)
    large_corpus, larger_corpus = (
        replace(small_corpus, n_bytes=size) for size in (10**10, 10**12)
    )
    assert hashed_model._waves(small_corpus) == 1
    assert (
        dictionary_model._waves(large_corpus)
        < hashed_model._waves(large_corpus)
        == hashed_model._waves(larger_corpus)
    )


def test_hashed_words_add_little_storage_beyond_their_hashes(spark):
    rng, n_words = random.Random(16), 400_000
    # About 10% of these synthetic words occur only once, so they are hashed rather than dictionary-encoded.
    words = [
        f"once{i}" if rng.random() < 0.1 else f"w{rng.randrange(500)}"
        for i in range(n_words)
    ]
    model = KneserNeyModel.train(
        create_documents_df(spark, [(1, " ".join(words))]), listed_words=500
    )
    n_bytes = (
        model.counts.filter("kind = 'trigram'")
        .selectExpr("sum(octet_length(block))")
        .first()[0]
    )
    hash_bytes = 3 * 8 * sum(word.startswith("once") for word in words)
    assert (n_bytes - hash_bytes) / n_words < 3


def test_quantile_threshold_is_applied_per_language(spark):
    rng = random.Random(14)
    model = KneserNeyModel.train(
        create_documents_df(spark, [(1, generate_text(rng, 250_000))])
    )
    rows = [
        (i, generate_text(rng, 20), language)
        for i, language in enumerate(["en"] * 40 + ["fr"] * 20 + [None] * 9)
    ]
    rows += [
        (100, "%% ## !! qq", None),
        *[(101, "ba ko", "tied")] * 4,
        (102, generate_text(rng, 250_000), "long"),
    ]
    actual = classify_quality(
        create_documents_df(spark, rows, "lang string"), model, 0.9, {"fr": 0.5}
    ).collect()
    assert Counter(row.lang for row in actual if row.kept) == {
        "en": 36,
        "fr": 10,
        None: 9,
        "tied": 4,
        "long": 1,
    }
    assert all(row.kept == (row.perplexity <= row.threshold) for row in actual)
    assert {row.n_words: row.kept for row in actual if row.doc_id in (100, 102)} == {
        4: False,
        250_000: True,
    }


def test_trusts_only_documents_with_consistently_positive_labels(spark):
    labels = [(1, 1), (1, 1), (2, 1), (2, 0), (3, None), (None, 1), (4, 1), (4, None)]
    docs_df = create_documents_df(spark, [(i, "text") for i in [1, 2, 3, 4, 5, None]])
    trusted_df = filter_trusted_documents(
        docs_df, create_local_df(spark, labels, "doc_id long, quality int")
    )
    assert to_sorted_tuples(trusted_df, "doc_id") == [(1,), (4,)]
