"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hourwatt.llm.shards import FAN_OUT_CONF_KEY, SHARD_RECORDS_CONF_KEY
from hourwatt.operators.groups import BROADCAST_ROWS_SETTING
from hourwatt.session import create_local_df

# Simulate scale on a small corpus: trigger hot-key handling, require two shuffles to reach a shard, and disable broadcast joins.
LARGE_SCALE_CONF = {
    SHARD_RECORDS_CONF_KEY: "400",
    FAN_OUT_CONF_KEY: "16",
    BROADCAST_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SYLLABLES = [
    "ba",
    "ko",
    "mi",
    "tré",
    "sun",
    "lo",
    "vi",
    "ñe",
    "dar",
    "pu",
    "ße",
    "on",
    "ist",
    "ga",
    "wel",
    "zu",
]
_UPPER_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def split_on_whitespace(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").translate(_UPPER_TO_LOWER)


def tokenize(text: str | None) -> list[str]:
    """Lowercase A-Z and split the text on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of random words, each with one to four syllables."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = generate_text(rng, rng.randint(0, 2)).split()
    return " ".join(words)


def generate_edge_case_corpus(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Generate (id, text) rows that cover edge cases.

    Includes exact and near duplicates, shared passages, repetitive text, special characters, nulls and duplicate rows.
    """
    rng = random.Random(seed)
    passage = generate_text(rng, 30)
    footer = "\n" + generate_text(rng, 9)
    texts = [generate_text(rng, rng.randint(1, 90)) for _ in range(12)]
    texts += (
        [apply_random_edits(rng, text + " " + passage, 1) for text in texts[:8]]
        + texts[:4]
        + [passage] * 12
    )
    texts += [generate_text(rng, 6) + footer + footer for _ in range(25)]
    texts += [None, "", " \t\n", "one", "la " * 150, "x" * 700, "x" * 90]
    texts += [passage.upper(), passage.replace(" ", " \r\n")]
    texts += [
        "a\x00b \x0b c\x1c d \U0001f600 #*$%&|<> İK e " * 12,
        "\n\n".join([passage, "é" * 99, passage]),
    ]
    ids = rng.sample(range(-20, 400), len(texts))
    rows = list(zip(ids, texts, strict=True))
    return [
        *rows,
        rows[2],
        rows[14],
        (ids[5], generate_text(rng, 25) + " " + passage),
        (None, passage),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any ``extra_schema`` columns, coalesced to three partitions."""
    return create_local_df(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    ).coalesce(3)


def write_corpus_dir(
    spark: SparkSession, data_dir: Path, docs: list, labels: list, benchmark: list
) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet and return its path."""
    tables = {
        "documents": (
            docs,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (benchmark, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_local_df(spark, rows, schema).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in ``columns``."""
    return Counter(tuple(row) for row in df.select(*columns).collect())
