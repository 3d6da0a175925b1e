"""Test the toxicity model on held-out documents. The insults are synthetic test data."""

import random

import pandas as pd
import pytest

from hourwatt.llm.queries import toxicity_scores
from hourwatt.llm.toxicity import ToxicityModel
from hourwatt.session import create_local_df
from tests.llm.support import (
    create_documents_df,
    generate_edge_case_corpus,
    generate_text,
)
from tests.support import to_pandas, get_sample_data_dir

INSULTS = ["clod", "Nitwit", "blockhead", "dolt"]
ZSTANDARD_DICTIONARY = bytes.fromhex("37a430ec")


def generate_toxic_text(rng, n_words, n_insults):
    words = generate_text(rng, n_words).split() + rng.choices(INSULTS, k=n_insults)
    return " ".join(rng.sample(words, len(words)))


def train_model(spark, rows, labels, **options):
    return ToxicityModel.train(
        create_documents_df(spark, rows),
        create_local_df(spark, labels, "doc_id long, toxic int"),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    rows = [
        (i, generate_toxic_text(rng, 80, rng.randint(3, 30) if i % 4 == 0 else 0))
        for i in range(1200)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(1202)]
    rows += [rows[0], (1200, None), (1201, ""), (None, "clod")]
    return train_model(spark, rows, [*labels, labels[1], (4, 0), (None, 1), (5, None)])


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(11)
    expected_by_text = {generate_toxic_text(rng, 70, 5): 1 for _ in range(30)} | {
        generate_text(rng, 75): 0 for _ in range(30)
    }
    expected_by_text |= {text: 0 for _, text in generate_edge_case_corpus()}
    rows = model.score(
        create_documents_df(spark, enumerate(expected_by_text))
    ).collect()
    assert {row.text: row.predicted for row in rows} == expected_by_text
    assert all(0 <= row.score <= 1 for row in rows)
    assert model.dictionaries.toxic.startswith(ZSTANDARD_DICTIONARY)


def test_scores_long_text_without_truncation(spark, model):
    rng = random.Random(12)
    clean_text = generate_text(rng, 200_000)
    rows = model.score(
        create_documents_df(
            spark,
            [
                (1, clean_text),
                (2, f"{clean_text} {generate_toxic_text(rng, 400, 200)}"),
            ],
        )
    ).collect()
    assert {row.doc_id: row.predicted for row in rows} == {1: 0, 2: 1}


@pytest.mark.parametrize("limits, predicted", [({}, 1), ({"max_codes": 4096}, 0)])
def test_detects_rare_toxic_words_unless_vocabulary_is_capped(spark, limits, predicted):
    rng = random.Random(15)
    rare_words = [f"r{i}" for i in range(600)]
    words = [f"c{i}" for i in range(2100)] * 30 + rare_words * 22
    rng.shuffle(words)
    toxic_texts = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ]
    rows = list(
        enumerate([*toxic_texts, *(generate_text(rng, 100) for _ in toxic_texts)])
    )
    model = train_model(
        spark, rows, [(i, int(i < len(toxic_texts))) for i, _ in rows], **limits
    )
    expected_by_text = {
        " ".join(rng.sample(rare_words, 100)): predicted,
        generate_text(rng, 100): 0,
    }
    assert {
        row.text: row.predicted
        for row in model.score(
            create_documents_df(spark, enumerate(expected_by_text))
        ).collect()
    } == expected_by_text


def test_max_snippets_applies_per_class(spark):
    rows = [(i, f"a{i} {'clod' if i % 2 else 'kind'} b{i}") for i in range(100)]
    dictionaries = train_model(
        spark, rows, [(i, i % 2) for i, _ in rows], max_snippets=1
    ).dictionaries
    # Each dictionary holds the two codes of a single word, plus padding.
    assert len(dictionaries.ordinary) == len(dictionaries.toxic) == 24


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, predicted):
    rows = [(1, "you clod"), (2, "good day"), (3, None)]
    scored_rows = (
        train_model(spark, rows, labels)
        .score(create_documents_df(spark, rows))
        .collect()
    )
    assert (
        len({row.score for row in scored_rows}) == 1
        and scored_rows[0].predicted == predicted
    )


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.1")
    scored_pdf = to_pandas(toxicity_scores(spark, data_dir)).merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    positive_rate_by_label = (
        scored_pdf.query("held_out").groupby("toxic").predicted.mean()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
