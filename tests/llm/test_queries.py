"""Test the jobs end to end against SQL and a hand-checked corpus with synthetic PII."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import duckdb
import pytest

from hourwatt.llm import queries, queries_sql
from hourwatt.llm.__main__ import JOBS, main
from tests.llm.support import write_corpus_dir
from tests.support import assert_same_rows, get_sample_data_dir

PASSAGE = " ".join(f"w{i}" for i in range(20))
TEXTS = [
    PASSAGE,
    f"é\n{PASSAGE}\n\nend ",
    "10.0.0.1 or a@b.example",
    "All rights reserved. CC BY-NC 4.0",
    None,
]


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.substring_dedup, queries_sql.WORDS_WITHOUT_REPEATS_SQL),
        (queries.jaccard_components, queries_sql.JACCARD_COMPONENTS_SQL),
    ],
    ids=["substrings", "jaccard"],
)
def test_job_matches_sql_on_sample_data(spark, job, sql):
    data_dir = get_sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        assert_same_rows(job(spark, data_dir), connection.sql(sql).to_arrow_table())


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run every job through the CLI and return each job's rows, sorted by document ID."""
    base_dir = tmp_path_factory.mktemp("jobs")
    docs = [(i, text, "en", "ab"[i % 2], 0) for i, text in enumerate(TEXTS)]
    data_dir = write_corpus_dir(
        spark, base_dir, docs, [(0, 1, 0), (1, 0, 0)], [(9, "W3, w4"), (10, PASSAGE)]
    )

    def run_job(name):
        main([name, data_dir, f"{base_dir}/{name}"], spark)
        return sorted(spark.read.parquet(f"{base_dir}/{name}").collect())

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(JOBS, pool.map(run_job, JOBS), strict=True))


def test_every_job_returns_one_row_per_document(results):
    assert all(
        [row.doc_id for row in rows] == list(range(len(TEXTS)))
        for rows in results.values()
    )


def test_digests_hash_retained_text_or_detected_matches(results):
    assert results["substring_dedup"][1] == (1, 22, 20, sha256_hex("é end"))
    assert results["suffix_array_dedup"][1] == (
        1,
        len(PASSAGE) + 9,
        len(PASSAGE),
        1,
        sha256_hex("é\n\n\nend "),
    )
    assert results["benchmark_contamination"][1] == (
        1,
        22,
        20,
        2,
        sha256_hex("10,9"),
        True,
        0,
    )
    entities = "email:12:23,ip:0:8"
    assert results["personal_data"][2] == (
        2,
        1,
        1,
        0,
        0,
        sha256_hex(entities),
        f"{entities},generalised:9:11",
    )
    assert results["license_scan"][3] == (
        3,
        8,
        2,
        0,
        3,
        "cc-by,reserved",
        "cc-by,cc-by-nc,reserved",
        1.0,
    )


def test_null_text_is_treated_as_empty(results):
    assert results["substring_dedup"][4] == (4, 0, 0, sha256_hex(""))
    assert results["suffix_array_dedup"][4] == (4, 0, 0, 0, sha256_hex(""))
    assert results["benchmark_contamination"][4] == (
        4,
        0,
        0,
        0,
        sha256_hex(""),
        False,
        0,
    )
    assert results["personal_data"][4] == (4, 0, 0, 0, 0, sha256_hex(""), "")
    assert results["license_scan"][4] == (4, 0, 0, None, None, "", "", 0.0)
    assert results["repetition_coverage"][4][:8] == (4, 0, 0, 0, 0, 0, True, False)
    assert results["source_mix"][4][:5] == (4, 0, 23, 17.0, 0)


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, tmp_path):
    held_out_ids = [i for i in range(40) if crc32(str(i).encode()) % 4 == 2]
    docs = [(i, f"text {i}", None, None, None) for i in range(40)]
    labels = [(i, 1, 1) for i in held_out_ids]
    rows = sorted(
        queries.toxicity_scores(
            spark, write_corpus_dir(spark, tmp_path, docs, labels, [])
        ).collect()
    )
    assert [row.doc_id for row in rows if row.held_out] == held_out_ids and {
        row.score for row in rows
    } == {0}
