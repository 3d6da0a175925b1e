"""Compression-based toxicity scoring: compare each text window's compressed size under two dictionaries.

One zstandard dictionary is trained on toxic text and one on non-toxic text. If trained on raw text, both would fill up
with the same common words, and random differences between them would outweigh the few discriminative words. Two
preprocessing steps prevent that:

- Every word is encoded as two 8-byte codes: one for its stem and one for the whole word. The compressor then matches
  whole stems and words rather than arbitrary substrings.
- Each dictionary is trained on its class's text, filtered to the codes that are far more frequent in that class.

A window's *gain* is the number of bytes saved by using the toxic dictionary. The minimum gain threshold and the
logistic regression that maps a document's gains to its score are calibrated by cross-validation. Scoring needs no
shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from hourwatt.llm.corpus import materialize_parquet, with_arrow_columns
from hourwatt.llm.tokens import (
    WORD_PATTERN,
    Texts,
    hash_spans,
    concat_ranges,
    splitmix64,
    split_batches,
)
from hourwatt.llm.workers import Batches, map_batches
from hourwatt.session import get_parallelism

WINDOW_WORDS = 16

_STEM_BYTES = 6
_MIN_STEMMED_BYTES = 8
# Zero-pad each window to force compression; zstandard stores a block uncompressed unless it saves enough bytes.
_FILLER_WORDS = 2
# Minimum dictionary size, and the capacity per code (enough to store each code twice).
_DICTIONARY_BYTES, _BYTES_PER_CODE = 1 << 16, 16
# A code is discriminative if it multiplies the odds of a class by this factor, after smoothing with a neutral prior.
_MIN_ODDS_RATIO = 8
_PRIOR_CONTEXTS = 4
# Filtered texts are split into short samples for the dictionary trainer.
_SAMPLE_CODES = 32
_NUM_FOLDS = 4
# Candidate minimum gain thresholds. A matched stem saves about 4 bytes, and a whole word about 13.
_THRESHOLDS = (2, 3, 5, 7, 10, 14)
_PASSAGE_WINDOWS, _PAGE_WINDOWS = 8, 32
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class CompressionDictionaries:
    """The zstandard dictionaries for non-toxic and toxic text."""

    ordinary: bytes
    toxic: bytes

    def evidence(self, text: pa.Array, thresholds: Sequence[int]) -> np.ndarray:
        """Compute log-scaled features per text and threshold: total gain, peak passage gain and length (0 if no gain).

        Total gain and length are averaged per page for multi-page texts, so random gains don't accumulate unbounded.
        """
        codes, word_counts = _encode_words(text)
        n_windows = np.maximum(-(-word_counts // WINDOW_WORDS), 1)
        offsets = np.cumsum(n_windows) - n_windows
        windows = np.zeros(
            (n_windows.sum(), WINDOW_WORDS + _FILLER_WORDS, 2), np.uint64
        )
        windows[
            np.divmod(concat_ranges(offsets * WINDOW_WORDS, word_counts), WINDOW_WORDS)
        ] = codes
        gains = _compressed_lengths(windows, self.ordinary) - _compressed_lengths(
            windows, self.toxic
        )
        passage_starts = np.maximum(
            np.arange(len(gains)) + 1 - _PASSAGE_WINDOWS, np.repeat(offsets, n_windows)
        )
        features = []
        n_pages = np.maximum(n_windows / _PAGE_WINDOWS, 1)
        for threshold in thresholds:
            cumulative_gains = np.append(0, np.cumsum(gains * (gains >= threshold)))
            total_gain = (
                cumulative_gains[offsets + n_windows] - cumulative_gains[offsets]
            )
            peak_gain = np.maximum.reduceat(
                cumulative_gains[1:] - cumulative_gains[passage_starts], offsets
            )
            features.append(
                np.log1p(
                    [
                        total_gain / n_pages,
                        peak_gain,
                        n_windows / n_pages * (total_gain > 0),
                    ]
                ).T
            )
        return np.stack(features, axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, the minimum gain per window, and logistic regression coefficients (intercept first)."""

    dictionaries: CompressionDictionaries
    threshold: int
    curve: tuple[float, ...]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_codes: int | None = None,
        max_snippets: int | None = None,
    ) -> "ToxicityModel":
        """Fit on a deterministic sample of up to ``max_examples`` documents in ``labels`` (``doc_id``, ``toxic`` 0/1).

        All discriminative codes, and all snippets of up to 32 such codes, are collected to the driver for training. To
        save memory, ``max_codes`` keeps only the most frequent codes per class (each word has two), and
        ``max_snippets`` keeps a deterministic sample of snippets per class.

        Label rows with nulls are ignored, and conflicting labels resolve to toxic. Texts are deduplicated. Unless both
        classes have examples, the model gives every text the same score, which is 0 if there are no examples at all.
        """
        examples_df = materialize_parquet(
            _build_training_examples(docs, labels, max_examples)
        )
        *fold_dicts, final_dicts = _train_dictionaries(
            examples_df, max_codes, max_snippets
        )

        def compute_out_of_fold_features(batches: Batches) -> Batches:
            for batch in split_batches(batches):
                for fold in np.unique(batch["fold"]):
                    held_out = batch.filter(batch["fold"].to_numpy() == fold)
                    features = (
                        fold_dicts[fold]
                        .evidence(held_out["text"], _THRESHOLDS)
                        .reshape(len(held_out), -1)
                    )
                    yield held_out.select(["key", "toxic"]).append_column(
                        "evidence", pa.array(list(features))
                    )

        out_of_fold = map_batches(
            examples_df,
            compute_out_of_fold_features,
            "key long, toxic int, evidence array<double>",
        )
        out_of_fold = out_of_fold.toArrow().sort_by("key")
        if not len(out_of_fold):
            return cls(final_dicts, _THRESHOLDS[0], (-np.inf, 0.0, 0.0, 0.0))
        features = np.stack(out_of_fold["evidence"].to_numpy()).reshape(
            len(out_of_fold), len(_THRESHOLDS), -1
        )
        fits = [
            (
                *_fit_logistic_regression(
                    features[:, i], out_of_fold["toxic"].to_numpy()
                ),
                min_gain,
            )
            for i, min_gain in enumerate(_THRESHOLDS)
        ]
        _, coefficients, threshold = min(fits)
        return cls(final_dicts, threshold, coefficients)

    def score(self, docs: DataFrame, reject_from: float = 0.3) -> DataFrame:
        """Add ``score`` (the probability that the document is toxic) and ``predicted`` (1 if ``score >= reject_from``).

        The score depends only on the text, so identical texts score the same. Null and empty texts count as zero gain.
        """

        def compute_scores(text: pa.Array) -> dict:
            features = self.dictionaries.evidence(text, [self.threshold])[:, 0]
            return {
                "score": _sigmoid(
                    self.curve[0] + (features * self.curve[1:]).sum(axis=1)
                )
            }

        scored_df = with_arrow_columns(docs, compute_scores, "score double", "text")
        return scored_df.withColumn(
            "predicted", (col("score") >= reject_from).cast("int")
        )


def _encode_words(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's stem and whole-word codes, and each text's word count. Short words are not stemmed."""
    texts = Texts.of(text, lower=True)
    words = texts.words(WORD_PATTERN)
    stems = words.hashes.copy()
    is_long = words.ends - words.starts >= _MIN_STEMMED_BYTES
    stems[is_long] = ~hash_spans(
        texts.data, words.starts[is_long], words.starts[is_long] + _STEM_BYTES
    )
    return np.column_stack([splitmix64(stems), words.hashes]), words.counts()


def _compressed_lengths(windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    bits = max(len(dictionary), _DICTIONARY_BYTES).bit_length()
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=bits,
        hash_log=bits,
        chain_log=bits - 1,
        search_log=2,
        min_match=6,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return deduplicated labelled texts with ``toxic``, a hash ``key`` and a cross-validation ``fold``."""
    labels_by_doc = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    sampled_labels_df = (
        labels_by_doc.agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .withColumn("key", xxhash64("text"))
    )
    deduplicated_df = (
        examples_df.repartition(get_parallelism(docs), "key")
        .groupBy("key", "text")
        .agg(F.max("toxic").alias("toxic"))
    )
    return deduplicated_df.withColumn("fold", pmod("key", _NUM_FOLDS))


def _limit_per_group(df: DataFrame, limit: int | None, window: WindowSpec) -> DataFrame:
    """Return the first ``limit`` rows of each window partition, or all rows if ``limit`` is None."""
    if limit is None:
        return df
    return (
        df.withColumn("rank", row_number().over(window))
        .where(col("rank") <= limit)
        .drop("rank")
    )


def _select_discriminative_codes(
    examples_df: DataFrame, max_codes: int | None
) -> pd.DataFrame:
    """Select the discriminative codes for each held-out fold (``left_out``) and class (``toxic``).

    The highest ``left_out`` value holds out no fold. A code is counted once per distinct pair of neighbouring words, so
    a heavily duplicated document does not skew its class.
    """

    def extract_code_contexts(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            codes, word_counts = _encode_words(batch["text"])
            prev_codes = np.roll(codes[:, 1], 1)
            next_codes = np.roll(codes[:, 1], -1)
            ends = np.cumsum(word_counts[word_counts > 0])
            prev_codes[ends - word_counts[word_counts > 0]] = next_codes[ends - 1] = 0
            cells = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()).astype(
                np.int8
            )
            context = (splitmix64(prev_codes) + next_codes).astype(np.int32)
            yield pa.record_batch(
                {
                    "code": codes.ravel().view(np.int64),
                    "context": context.repeat(2),
                    "cell": cells.repeat(2 * word_counts),
                }
            )

    occurrences_df = map_batches(
        examples_df, extract_code_contexts, "code long, context int, cell byte"
    )
    deduplicated_df = occurrences_df.groupBy("code", "context", col("cell") % 2).agg(
        F.min("cell").alias("cell")
    )
    count_cols = [f"n{cell}" for cell in range(2 * _NUM_FOLDS)]
    count_exprs = (
        count_if(col("cell") == cell).alias(name)
        for cell, name in enumerate(count_cols)
    )
    counts_df = materialize_parquet(deduplicated_df.groupBy("code").agg(*count_exprs))
    class_totals = (
        np.array([n or 0 for n in counts_df.agg(*map(F.sum, count_cols)).first()])
        .reshape(_NUM_FOLDS, 2)
        .sum(axis=0)
    )
    priors = (class_totals / max(class_totals.sum(), 1)).tolist()

    def build_weight_struct(held_out_fold: int, toxic: int) -> Column:
        class_count, other_count = (
            sum(
                col(count_cols[2 * fold + label])
                for fold in range(_NUM_FOLDS)
                if fold != held_out_fold
            )
            + _PRIOR_CONTEXTS * priors[label]
            for label in (toxic, 1 - toxic)
        )
        weight = when(
            class_count * priors[1 - toxic]
            > other_count * (_MIN_ODDS_RATIO * priors[toxic]),
            class_count,
        )
        return struct(
            lit(held_out_fold).alias("left_out"),
            lit(toxic).alias("toxic"),
            weight.alias("weight"),
        )

    weight_structs = array(
        *(
            build_weight_struct(fold, toxic)
            for fold in range(_NUM_FOLDS + 1)
            for toxic in (0, 1)
        )
    )
    discriminative_df = counts_df.select("code", inline(weight_structs)).where(
        "weight IS NOT NULL"
    )
    rank_window = Window.partitionBy("left_out", "toxic").orderBy(
        desc("weight"), "code"
    )
    return (
        _limit_per_group(discriminative_df, max_codes, rank_window)
        .toArrow()
        .to_pandas()
    )


def _train_dictionaries(
    examples_df: DataFrame, max_codes: int | None, max_snippets: int | None
) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all examples."""
    codes_pdf = _select_discriminative_codes(examples_df, max_codes)
    codes_by_class = [
        codes_pdf.code[codes_pdf.toxic == toxic].unique() for toxic in (0, 1)
    ]

    def extract_snippets(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            codes, word_counts = _encode_words(batch["text"])
            codes = pd.Index(codes.ravel().view(np.int64))
            is_toxic = batch["toxic"].to_numpy().repeat(2 * word_counts)
            match_indices = np.flatnonzero(
                np.where(
                    is_toxic,
                    codes.isin(codes_by_class[1]),
                    codes.isin(codes_by_class[0]),
                )
            )
            doc_offsets = np.searchsorted(
                match_indices, np.append(0, np.cumsum(2 * word_counts))
            )
            codes = codes.to_numpy()[match_indices]
            snippet_starts = np.flatnonzero(
                concat_ranges(np.zeros_like(word_counts), np.diff(doc_offsets))
                % _SAMPLE_CODES
                == 0
            )
            rows = batch.select(["key", "fold", "toxic"]).take(
                np.searchsorted(doc_offsets, snippet_starts, side="right") - 1
            )
            yield rows.append_column(
                "codes",
                pa.ListArray.from_arrays(np.append(snippet_starts, len(codes)), codes),
            )

    snippets = map_batches(
        examples_df,
        extract_snippets,
        "key long, fold long, toxic int, codes array<long>",
    )
    snippets = snippets.withColumn("draw", xxhash64("key", "codes"))
    snippets = _limit_per_group(
        snippets, max_snippets, Window.partitionBy("toxic").orderBy("draw")
    )
    snippets = snippets.toArrow().sort_by("draw").to_pandas()

    def train_dictionary(held_out_fold: int, toxic: int) -> bytes:
        vocabulary = set(
            codes_pdf.code[
                (codes_pdf.left_out == held_out_fold) & (codes_pdf.toxic == toxic)
            ]
        )
        class_snippets = snippets.codes[
            (snippets.fold != held_out_fold) & (snippets.toxic == toxic)
        ]
        samples = [
            np.array(
                [code for code in codes.tolist() if code in vocabulary], np.int64
            ).tobytes()
            for codes in class_snippets
        ]
        samples, dict_size = [sample for sample in samples if sample], max(
            _DICTIONARY_BYTES, _BYTES_PER_CODE * len(vocabulary)
        )
        # If all samples fit in the dictionary, skip training and use them as a raw content dictionary.
        if sum(map(len, samples)) < dict_size:
            return b"".join([*samples, b"\x01" * 8])
        return zstandard.train_dictionary(
            dict_size, samples, k=64, d=8, split_point=1.0
        ).as_bytes()

    return [
        CompressionDictionaries(train_dictionary(fold, 0), train_dictionary(fold, 1))
        for fold in range(_NUM_FOLDS + 1)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit an L2-regularised logistic regression with damped Newton steps, and return the log loss and coefficients."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = _sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + _RIDGE_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - _RIDGE_PENALTY * coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
    if coefficients[-1] > 0:
        # Length may offset a gain but must never raise the score, so refit without the length feature.
        return _fit_logistic_regression(features * [1, 1, 0], labels)
    margins = (design_matrix @ coefficients) * (2 * labels - 1)
    return float(np.logaddexp(0, -margins).sum()), tuple(coefficients.tolist())
