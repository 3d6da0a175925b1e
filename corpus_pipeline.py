"""Build a training mix from raw documents: toxicity filter, deduplication, decontamination, PII masking, source mixing.

Each stage takes the previous stage's output and the data directory, from which it reads any auxiliary tables. All but
the last return the ``documents`` schema; other input columns are dropped. Null and empty texts are treated like any
text with no matches, and are dropped at the mixing stage as they contribute no words. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from hourwatt.llm.corpus import DOCUMENT_COLUMNS, read_table, materialize_parquet
from hourwatt.llm.decontamination import PositionalIndex, find_contamination
from hourwatt.llm.jaccard import drop_near_duplicates
from hourwatt.llm.mixing import mix_sources, extract_mixed_texts
from hourwatt.llm.privacy import sanitise
from hourwatt.llm.queries import cyclic_weights, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return (
        toxicity_model(spark, sf_dir)
        .score(docs)
        .filter("predicted = 0")
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share 10 consecutive words with a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        PositionalIndex.build(docs), benchmark, window=10, slop=0
    )
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it. No documents are dropped."""
    n_chars = when(size("spans") > 0, length("sanitised_text")).otherwise(
        col("n_chars")
    )
    return (
        sanitise(docs)
        .withColumns({"text": col("sanitised_text"), "n_chars": n_chars})
        .select(*DOCUMENT_COLUMNS)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per full or partial copy of a document in the mix, with ``shard``, ``copy`` and ``taken``."""
    texts = extract_mixed_texts(mix_sources(docs, cyclic_weights)).withColumn(
        "n_chars", length("text").cast("long")
    )
    return texts.select(*DOCUMENT_COLUMNS, "shard", "copy", "taken")


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs
