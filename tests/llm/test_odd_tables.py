"""Contract tests: every operator accepts empty input, preserves all rows and handles column name collisions."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from hourwatt.llm.decontamination import PositionalIndex, find_contamination
from hourwatt.llm.jaccard import link_near_duplicates
from hourwatt.llm.kneser_ney import KneserNeyModel
from hourwatt.llm.licenses import scan_licenses
from hourwatt.llm.mixing import mix_sources
from hourwatt.llm.privacy import sanitise
from hourwatt.llm.quality import classify_quality
from hourwatt.llm.repetition import measure_repetition
from hourwatt.llm.substring_dedup import remove_repeated_passages
from hourwatt.llm.suffix_dedup import remove_repeated_bytes
from hourwatt.llm.toxicity import ToxicityModel
from tests.llm.support import create_documents_df


def as_benchmark(docs_df):
    return docs_df.withColumnRenamed("doc_id", "item_id")


OPERATORS = {
    "toxicity": lambda df: ToxicityModel.train(
        df, df.selectExpr("doc_id", "doc_id % 2 AS toxic")
    ).score(df),
    "repetition": measure_repetition,
    "mixing": lambda df: mix_sources(df, {"web": 1, None: 2}),
    "jaccard": link_near_duplicates,
    "suffixes": remove_repeated_bytes,
    "privacy": sanitise,
    "quality": lambda df: classify_quality(df, KneserNeyModel.train(df)),
    "substrings": remove_repeated_passages,
    "decontamination": lambda df: find_contamination(
        PositionalIndex.build(df), as_benchmark(df)
    ),
    "licenses": scan_licenses,
}
# Names of intermediate and output columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "id variant shard key term position start end count node root size step kind value cell offset content phrase fold "
    "toxic score kept n_words spans removed items target taken perplexity component_id a.b"
).split() + ["two words"]
# The email address is synthetic.
ROWS = [
    (1, "write to a@b.example, all rights reserved", "en", "web"),
    (2, "hi", None, None),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def results(spark):
    """Return futures of each operator's output schema and rows, keyed by (operator name, table name).

    The operators run concurrently because they spend most of their time waiting on such small inputs.
    """
    docs_df = create_documents_df(spark, ROWS, "lang string, source string")
    tables = {
        "empty": docs_df.limit(0),
        "clashing": docs_df.withColumns(
            {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
        ),
    }

    def run_operator(name, table_name):
        result_df = OPERATORS[name](tables[table_name])
        return dict(result_df.dtypes), result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        return {
            (name, table_name): pool.submit(run_operator, name, table_name)
            for name in OPERATORS
            for table_name in tables
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(results, name):
    schema, rows = results[name, "empty"].result()
    assert (
        rows == []
        and list(schema)[:4] == ["doc_id", "text", "lang", "source"]
        and len(schema) > 4
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_output_overwrites_conflicting_columns_and_preserves_others(results, name):
    base_schema, _ = results[name, "empty"].result()
    schema, rows = results[name, "clashing"].result()
    assert schema == dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, "string"
    ) | base_schema and len(rows[0]) == len(schema)
    assert sorted((row[:4] for row in rows), key=str) == ROWS
    assert {
        row[column]
        for row in rows
        for column in CONFLICTING_COLUMN_NAMES
        if column not in base_schema
    } == {"mine"}
