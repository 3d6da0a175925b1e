"""Helpers for reading corpus tables, materializing intermediate results and joining results back to documents."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hourwatt.llm.tokens import chunk_slices
from hourwatt.llm.workers import release_memory
from hourwatt.operators.groups import broadcast_if_small
from hourwatt.session import new_scratch_path
from hourwatt.sources import storage
from hourwatt.sources.inputs import get_input_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
DOC_KEY_COLUMNS = ("id", "variant")
# The ``id`` assigned to documents with a null ``doc_id``, chosen so that they sort last.
NULL_ID_SENTINEL = (1 << 63) - 1

# Shuffle files are never reread once a table is materialized, so clean them up immediately. Text rows are large, so
# cap Arrow batches by byte size to reduce memory use in both the JVM and the Python workers.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(get_input_path(data_dir, table))


def materialize_parquet(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to shared scratch storage and read them back, so that they survive executor loss."""
    return _write_and_reload(new_scratch_path(rows.sparkSession), rows, options)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like ``materialize_parquet``, deleting the files when the ``with`` block exits."""
    scratch_path = new_scratch_path(rows.sparkSession)
    try:
        yield _write_and_reload(scratch_path, rows)
    finally:
        storage.remove(rows.sparkSession, scratch_path)


def _write_and_reload(
    path: str, rows: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    spark = rows.sparkSession
    with _override_conf(spark, _MATERIALIZE_CONF):
        rows.write.options(**options or {}).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark conf. Restore only changed keys, so threads don't persist each other's overrides."""
    original_conf = {
        name: old
        for name, value in settings.items()
        if (old := spark.conf.get(name)) != value
    }
    for name in original_conf:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def prepare_lookup_table(lookup_df: DataFrame) -> DataFrame:
    """Materialize and count the narrow side of a join, and broadcast it only if the row count is small enough."""
    materialized_df = materialize_parquet(lookup_df)
    return broadcast_if_small(materialized_df, materialized_df.count())


def unique_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with any input column."""
    return f"{prefix}_{uuid.uuid4().int}"


def with_arrow_columns(
    docs: DataFrame, compute: Callable[..., dict], schema: str, *input_cols: str
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` returns by name given Arrow arrays of ``input_cols``.

    The first input column must be the text. ``compute`` is called on chunks of about 1 MB, in whole documents.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def compute_in_chunks(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute(*(c[chunk] for c in columns)), arrow_schema)
            for chunk in chunk_slices(columns[0])
        ]
        release_memory()
        return pa.concat_batches(batches).to_struct_array()

    return docs.drop(*output_schema.names).select(
        "*", inline(array(compute_in_chunks(*input_cols)))
    )


@dataclass(frozen=True)
class Corpus:
    """Documents with a composite key (``id``, ``variant``) used to join results back after a shuffle.

    ``variant`` distinguishes different texts with the same ``doc_id``. If ids are unique it is a constant 0 and needs
    no storage. Rows with the same id and text share a key, and so get the same results.
    """

    docs: DataFrame
    has_repeated_ids: bool
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Create a corpus from ``docs``, checking for duplicate ids and summing the text size in a single pass."""
        id_stats = docs.groupBy("doc_id").agg(
            count("*").alias("rows"), F.sum(octet_length("text")).alias("bytes")
        )
        max_rows_per_id, n_bytes = id_stats.agg(F.max("rows"), F.sum("bytes")).first()
        return cls(docs, (max_rows_per_id or 0) > 1, n_bytes or 0)

    @property
    def id(self) -> Column:
        """First part of the document key: ``doc_id``, or ``NULL_ID_SENTINEL`` if it is null."""
        return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))

    @property
    def variant(self) -> Column:
        """Second part of the document key: a hash of the text, or 0 if ids are unique."""
        return xxhash64("text") if self.has_repeated_ids else lit(0).cast("long")

    def rough_words(self) -> int:
        """Estimate the word count, assuming six bytes per word. Used to size shuffles."""
        return self.n_bytes // 6

    def texts(self) -> DataFrame:
        """Return ``id``, ``variant`` and ``text`` for every row."""
        return self.docs.select(
            self.id.alias("id"), self.variant.alias("variant"), "text"
        )

    def ordered_texts(self) -> DataFrame:
        """Return ``texts`` sorted within partitions, so that pre-aggregation is deterministic across task retries."""
        return self.texts().sortWithinPartitions(*DOC_KEY_COLUMNS)

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join ``results``, which has at most one row per document key. Unmatched documents get nulls."""
        key_aliases = {name: unique_column_name(name) for name in DOC_KEY_COLUMNS}
        # Force a sort-merge join: results grow with the corpus and compress well, so small files don't make a
        # broadcast safe.
        results = results.withColumnsRenamed(key_aliases).hint("merge")
        join_condition = (self.id == col(key_aliases["id"])) & (
            self.variant == col(key_aliases["variant"])
        )
        return (
            self.docs.drop(*results.columns)
            .join(results, join_condition, "left")
            .drop(*key_aliases.values())
        )
