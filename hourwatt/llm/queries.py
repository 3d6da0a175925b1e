"""Jobs that run the corpus operators on a data directory, each returning one row per document.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) for a
subset of documents, and ``benchmark`` (item_id, text). Rewritten texts are reported as SHA-256 digests; call the
operators directly to get the full texts.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from hourwatt.llm.corpus import read_table
from hourwatt.llm.decontamination import PositionalIndex, find_contamination
from hourwatt.llm.jaccard import link_near_duplicates
from hourwatt.llm.kneser_ney import KneserNeyModel
from hourwatt.llm.licenses import scan_licenses
from hourwatt.llm.mixing import mix_sources
from hourwatt.llm.privacy import ENTITY_PATTERNS, SPAN_KINDS, sanitise
from hourwatt.llm.quality import classify_quality, filter_trusted_documents
from hourwatt.llm.repetition import measure_repetition
from hourwatt.llm.substring_dedup import remove_repeated_passages
from hourwatt.llm.suffix_dedup import remove_repeated_bytes
from hourwatt.llm.toxicity import ToxicityModel


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)


def cyclic_weights(sources: Sequence[str | None]) -> list[int]:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return [1 + index % 3 for index in range(len(sources))]


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a deterministic 25% as a test set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return ToxicityModel.train(_read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those in the held-out split."""
    scored = toxicity_model(spark, data_dir).score(
        _read_documents(spark, data_dir), reject_from=0.3
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on trusted documents, and flag the lowest-perplexity 90% of each language as kept."""
    docs = _read_documents(spark, data_dir, "lang")
    model = KneserNeyModel.train(
        filter_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    )
    classified = classify_quality(docs, model, quantile=0.9)
    return classified.select(
        "doc_id", "lang", "n_words", "perplexity", "threshold", "kept"
    )


def repetition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure duplicate lines and n-grams per document, and flag those that pass the length and repetition filters."""
    metrics = measure_repetition(_read_documents(spark, data_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return metrics.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        metrics.colRegex("`dup_.*_share`"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by cyclic weights to match the corpus word count, sampling each document at most three times."""
    mix = mix_sources(
        _read_documents(spark, data_dir, "source"),
        cyclic_weights,
        share=1.0,
        max_epochs=3,
    )
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "shard",
        "quota",
        "block_size",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), window=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences, keeping the first. The digest covers the kept words joined by single spaces."""
    single_spaced = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), window=20)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    components = link_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII and the terms that disclose it. Spans are formatted as ``kind:start:end``, by kind and then start."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: Iterable[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_PATTERNS
        ),
        sha2(format_spans(ENTITY_PATTERNS), 256).alias("base_sha256"),
        format_spans(SPAN_KINDS).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share 10 consecutive words with a benchmark item, and also count near matches."""
    index = PositionalIndex.build(_read_documents(spark, data_dir))
    return find_contamination(
        index, read_table(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document by the key phrases (its base labels) and licence templates it matches."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "licenses.label")).alias("labels"),
        "score",
    )
