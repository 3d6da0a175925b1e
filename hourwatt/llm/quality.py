"""Per-language perplexity filtering, using a language model trained on trusted text."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, log2, when

from hourwatt.llm.corpus import prepare_lookup_table, unique_column_name
from hourwatt.llm.kneser_ney import KneserNeyModel

_BUCKETS_PER_BIT = 1024


def classify_quality(
    docs: DataFrame,
    model: KneserNeyModel,
    quantile: float = 0.9,
    by_language: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add ``n_words``, ``perplexity``, a ``threshold`` per ``lang``, and ``kept`` (perplexity <= threshold).

    The threshold is a quantile of the language's perplexities: ``quantile``, unless overridden in ``by_language``.
    It is computed from a histogram, which rounds it up by at most 0.07% but means no task holds a whole language.
    All ties at the threshold are kept. Null is treated as a regular language, and duplicate rows count separately.
    """
    cutoff = _bucket_at_quantile(quantile)
    for language, lang_quantile in (by_language or {}).items():
        cutoff = when(
            col("lang") == language, _bucket_at_quantile(lang_quantile)
        ).otherwise(cutoff)
    scored = model.score(docs)
    bucket = ceil(log2("perplexity") * _BUCKETS_PER_BIT)
    cutoffs = scored.select("lang", bucket.alias("step")).groupBy("lang").agg(cutoff)
    join_key = unique_column_name("lang")
    cutoff_col = unique_column_name("limit")
    joined = scored.join(
        prepare_lookup_table(cutoffs.toDF(join_key, cutoff_col)),
        col("lang").eqNullSafe(col(join_key)),
    )
    result_columns = {
        "threshold": F.pow(2, col(cutoff_col) / _BUCKETS_PER_BIT),
        "kept": bucket <= col(cutoff_col),
    }
    return joined.withColumns(result_columns).drop(join_key, cutoff_col)


def _bucket_at_quantile(quantile: float) -> Column:
    """Return the bucket at ``quantile``. The aggregate stores one count per distinct bucket, so memory is bounded."""
    return expr(f"percentile_disc({float(quantile)}) WITHIN GROUP (ORDER BY step)")


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled with ``quality`` 1 and never with 0. Null labels are ignored."""
    min_quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return docs.join(
        prepare_lookup_table(min_quality.filter("quality = 1").select("doc_id")),
        "doc_id",
        "left_semi",
    )
