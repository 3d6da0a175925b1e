"""End-to-end pipeline tests on a corpus with injected test cases. The toxic text and email address are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from hourwatt.llm.corpus import DOCUMENT_COLUMNS, read_table, materialize_parquet
from tests.llm.support import (
    write_corpus_dir,
    apply_random_edits,
    generate_text,
    split_on_whitespace,
)
from tests.llm.test_toxicity import generate_toxic_text


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Collect the rows after each stage, adding columns with conflicting names to every stage's input."""
    rng = random.Random(15)
    benchmark_text = "which planet of the solar system has the most moons of all"
    texts = {i: generate_toxic_text(rng, 150, 12 if i < 20 else 0) for i in range(80)}
    texts |= {
        100: texts[30],
        101: apply_random_edits(rng, texts[31], 1),
        102: f"{generate_text(rng, 50)} {benchmark_text.title()}?",
    }
    texts |= {
        103: "ba Quillon q@home.example",
        104: None,
        105: "",
        106: generate_text(rng, 50_000),
        None: generate_text(rng, 9),
    }
    rows = [
        (i, text, None, rng.choice(["a", "b", None]), len(text or ""))
        for i, text in texts.items()
    ]
    labels = [(i, 1, int(i < 20)) for i in range(5, 70)]
    rows += [row for row in rows if row[0] in (40, 104)]
    data_dir = write_corpus_dir(
        spark, tmp_path_factory.mktemp("planted"), rows, labels, [(1, benchmark_text)]
    )
    docs_df = read_table(spark, data_dir, "documents")
    rows_by_stage = {"input": docs_df.collect()}
    conflicting_columns = {
        name: lit("x")
        for name in (
            "predicted",
            "contaminated",
            "spans",
            "copy",
            "taken",
            "shard",
            "id",
        )
    }
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = materialize_parquet(
            stage(spark, docs_df.withColumns(conflicting_columns), data_dir)
        )
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_each_stage_drops_only_its_injected_cases(stages):
    def get_dropped_ids(before, after):
        assert tuple(stages[after][0].asDict()) == DOCUMENT_COLUMNS
        return sorted(
            row.doc_id
            for row in (Counter(stages[before]) - Counter(stages[after])).elements()
        )

    assert get_dropped_ids("input", "toxicity") == list(range(20))
    assert get_dropped_ids("toxicity", "near_duplicates") == [40, 100, 101, 104]
    assert get_dropped_ids("near_duplicates", "decontamination") == [102]
    assert get_dropped_ids("decontamination", "personal_data") == [103]
    (masked_row,) = Counter(stages["personal_data"]) - Counter(
        stages["decontamination"]
    )
    assert (masked_row.doc_id, masked_row.text, masked_row.n_chars) == (
        103,
        "ba [NAME] [EMAIL]",
        17,
    )


def test_mixing_preserves_total_word_count(stages):
    text_by_id = {row.doc_id: row.text for row in stages["personal_data"]}
    assert all(
        row.text in text_by_id[row.doc_id]
        and row.taken == len(split_on_whitespace(row.text))
        for row in stages["mixing"]
    )
    n_words = sum(len(split_on_whitespace(text)) for text in text_by_id.values())
    assert sum(row.taken for row in stages["mixing"]) == pytest.approx(
        n_words, rel=0.01
    )


def test_empty_input_returns_empty_mix(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus_dir(spark, tmp_path, [], [], [])
    )
    assert (
        result_df.columns == [*DOCUMENT_COLUMNS, "shard", "copy", "taken"]
        and result_df.isEmpty()
    )
