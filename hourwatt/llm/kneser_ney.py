"""A trigram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

All word and n-gram counts from the training corpus stay in shared storage. A corpus is scored with a sharded join of
its trigrams against those counts. Trigrams are partitioned by middle word, which co-locates their bigram and trigram
contexts. Unigram counts for a vocabulary of frequent words are broadcast, so most probabilities are fully computed in
that shard. A trigram ending in a word outside the broadcast vocabulary (OOV) is shuffled again, to the shard that holds
that word's count.

To handle skew, a hot middle word is salted by the preceding word, and a hot word pair by position. The counts they
need, at most one per distinct training word, are replicated to each of their shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length

from hourwatt.llm.corpus import (
    DOC_KEY_COLUMNS,
    Corpus,
    materialize_parquet,
    stored_briefly,
)
from hourwatt.llm.shards import (
    BLOCK_SCHEMA,
    RecordChunks,
    Shards,
    estimate_frequent_keys,
    coalesce_chunks,
    concat_records,
    make_records,
    get_records_per_shard,
)
from hourwatt.llm.tokens import (
    ROLLING_HASH_BASE,
    Texts,
    concat_ranges,
    run_starts,
    splitmix64,
    split_batches,
)
from hourwatt.llm.workers import Batches, map_batches
from hourwatt.operators.groups import union_all
from hourwatt.session import shuffle_cleanup_enabled

# In-vocabulary words are encoded as small ids, which compress well. OOV words are encoded as their 64-bit hash.
_START, _END, _FIRST_WORD = range(3)
# An n-gram's key is built from whichever of these fields it has. Omitting "last" gives the key of its context.
_WORD_FIELDS = ("middle", "first", "last")
_WORD_ID_BITS = 21
_WORD_ID_MASK = (1 << _WORD_ID_BITS) - 1
_TRIGRAM_FIELDS = [(name, "i8") for name in _WORD_FIELDS]
_NGRAM_DTYPES = {
    "unigram": np.dtype([("last", "i8"), ("count", "i8")]),
    "bigram": np.dtype([("middle", "i8"), ("last", "i8"), ("count", "i8")]),
    "trigram": np.dtype([*_TRIGRAM_FIELDS, ("count", "i8")]),
}
_OCCURRENCE_DTYPE = np.dtype([*_TRIGRAM_FIELDS, ("id", "i8"), ("variant", "i8")])
# A trigram occurrence whose probability is ``own`` plus ``weight`` times the unigram probability of ``last``.
_PARTIAL_SCORE_DTYPE = np.dtype(
    [("last", "i8"), ("own", "f8"), ("weight", "f8"), ("id", "i8"), ("variant", "i8")]
)
_COST_DTYPE = np.dtype(
    [
        ("id", "i8"),
        ("variant", "i8"),
        ("cost", "i8"),
        ("n_tokens", "i8"),
        ("n_rows", "i8"),
    ]
)
_RECORD_DTYPES = _NGRAM_DTYPES | {
    "use": _OCCURRENCE_DTYPE,
    "waiting": _PARTIAL_SCORE_DTYPE,
    "cost": _COST_DTYPE,
}
# Costs (negative log2 probabilities) are fixed-point multiples of this unit, so their sum is order-independent.
_COST_UNIT = 2.0**-16
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Splitting a shuffle this small does not justify another scan of the corpus.
_SMALL_WAVE_BYTES = 64 << 20
_PREFILTER_BITS = 16
# Count blocks are megabytes each. By default a Parquet row group has at least 100 rows, and readers load it in full.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    The nonzero discounts fall back to 0.5, 1 and 1.5 if there is too little data for a usable estimate.
    """
    n = count_of_counts.astype(float)
    counts = np.arange(1, 4)
    if n.all():
        estimates = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimates > 0).all():
            return np.append(0.0, estimates)
    return np.array(_FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained Kneser-Ney trigram model.

    ``counts`` holds blocks of trigram counts and bigram and unigram continuation counts. The other fields are bounded
    in size.
    """

    listed: Broadcast
    unigrams: Broadcast
    counts: DataFrame
    n_counts: int
    discounts: dict[str, np.ndarray]

    @classmethod
    def train(
        cls, train_docs: DataFrame, listed_words: int = 1 << 18
    ) -> "KneserNeyModel":
        """Train on every trigram in ``train_docs``. Text is split on ASCII whitespace and is not normalized.

        The model covers every training word plus one unknown-word token. The ``listed_words`` most frequent words are
        broadcast, which reduces shuffling without affecting results. Null and empty texts contain only the end token.
        """
        if not 0 <= listed_words <= _WORD_ID_MASK - _FIRST_WORD:
            raise ValueError(
                f"at most {_WORD_ID_MASK - _FIRST_WORD:,} words can be listed"
            )
        texts = train_docs.select("text")
        sc = train_docs.sparkSession.sparkContext
        hashes, n_words, n_distinct = _build_vocabulary(texts, listed_words)
        vocab = sc.broadcast(hashes)
        shards = Shards.holding(n_words, train_docs, **_RECORD_DTYPES)

        def make_trigram_records(batch: pa.RecordBatch) -> np.ndarray:
            return make_records(
                _NGRAM_DTYPES["trigram"],
                **_extract_trigrams(batch["text"], vocab.value)[0],
                count=1,
            )

        def partition_trigrams(batches: Batches) -> Batches:
            for chunk in map(
                _aggregate_ngram_counts,
                coalesce_chunks(map(make_trigram_records, split_batches(batches))),
            ):
                yield shards.deal(
                    "trigram", chunk, _pack_key(chunk["middle"], chunk["first"])
                )

        def partition_continuations(lots: RecordChunks) -> Batches:
            for kind, chunk in lots:
                lower_order = "bigram" if kind == "trigram" else "unigram"
                continuations = _aggregate_ngram_counts(
                    make_records(
                        _NGRAM_DTYPES[lower_order],
                        middle=chunk["middle"],
                        last=chunk["last"],
                        count=1,
                    )
                )
                yield shards.deal(
                    lower_order,
                    continuations,
                    _pack_key(*_get_word_fields(continuations)),
                )

        def merge_counts(shard: int, lots: RecordChunks) -> Batches:
            totals = []
            for kind, chunk in lots:
                totals = [_aggregate_ngram_counts(concat_records([*totals, chunk]))]
            yield shards.send(
                kind, _sort_for_compression(totals[0]), np.full(len(totals[0]), shard)
            )

        def aggregate_blocks(blocks: DataFrame) -> DataFrame:
            return materialize_parquet(
                shards.gather(blocks, merge_counts, BLOCK_SCHEMA),
                _SMALL_ROW_GROUP_OPTIONS,
            )

        trigrams = aggregate_blocks(
            map_batches(texts, partition_trigrams, BLOCK_SCHEMA)
        )
        bigrams = aggregate_blocks(
            shards.scan(trigrams, partition_continuations, BLOCK_SCHEMA)
        )
        unigrams = aggregate_blocks(
            shards.scan(bigrams, partition_continuations, BLOCK_SCHEMA)
        )
        counts = union_all([trigrams, bigrams, unigrams])
        n_ids = _FIRST_WORD + len(hashes)
        with shuffle_cleanup_enabled(train_docs.sparkSession):
            count_stats = _compute_count_stats(shards, counts, n_ids)
        discounts_by_order = {
            kind: discounts(count_stats[kind][1:5]) for kind in ("bigram", "trigram")
        }
        n_counts = int(count_stats["bigram"].sum() + count_stats["trigram"].sum())
        return cls(
            vocab,
            sc.broadcast(_UnigramModel(count_stats, n_ids, n_distinct)),
            counts,
            n_counts,
            discounts_by_order,
        )

    def score(self, docs: DataFrame, waves: int | None = None) -> DataFrame:
        """Add ``n_words`` and ``perplexity`` (over all words plus the end token). Null text is treated as empty.

        The join runs in ``waves`` passes, each over a subset of the shards. Every wave rescans the corpus, but only its
        part of the shuffle is on disk. The default is derived from the shuffle size, and does not affect results.
        """
        with shuffle_cleanup_enabled(docs.sparkSession):
            corpus = Corpus.of(docs)
        waves = waves or self._waves(corpus)
        shards = Shards.holding(
            max(corpus.rough_words(), self.n_counts), docs, **_RECORD_DTYPES
        )
        routes = docs.sparkSession.sparkContext.broadcast(
            _Routes.of(corpus, self.listed, shards)
        )
        costs = union_all(
            materialize_parquet(self._costs(corpus, shards, routes, wave, waves))
            for wave in range(waves)
        )
        doc_scores = shards.gather(
            costs,
            _compute_perplexities,
            "id long, variant long, n_words long, perplexity double",
        )
        return corpus.attach(materialize_parquet(doc_scores))

    def _waves(self, corpus: Corpus) -> int:
        """Choose the wave count so each shuffles about a quarter of the corpus bytes, or half the model's if larger.

        The stored counts are used to estimate trigram compression, which is much worse with many OOV words.
        """
        model_bytes = self.counts.agg(F.sum(octet_length("block"))).first()[0] or 0
        shuffle_bytes = model_bytes * (1 + corpus.rough_words() / max(self.n_counts, 1))
        uncompressed_bytes = _OCCURRENCE_DTYPE.itemsize * (
            corpus.rough_words() + self.n_counts
        )
        return (
            math.ceil(
                min(shuffle_bytes, uncompressed_bytes)
                / max(corpus.n_bytes / 4, model_bytes / 2, _SMALL_WAVE_BYTES)
            )
            or 1
        )

    def _costs(
        self, corpus: Corpus, shards: Shards, routes: Broadcast, wave: int, waves: int
    ) -> DataFrame:
        """Return blocks of per-document costs for the trigrams routed to this wave's shards."""
        vocab = self.listed
        unigrams = self.unigrams
        discounts_by_order = self.discounts
        routed_dtype = np.dtype([*_OCCURRENCE_DTYPE.descr, ("shard", "i4")])
        in_wave = np.arange(shards.count) % waves == wave

        def extract_occurrences(batch: pa.RecordBatch) -> np.ndarray:
            trigrams, doc_indices = _extract_trigrams(batch["text"], vocab.value)
            shard_ids = routes.value.of_uses(
                trigrams["middle"],
                trigrams["first"],
                doc_indices,
                batch["id"].to_numpy(),
            )
            wave_rows = np.flatnonzero(in_wave.take(shard_ids))
            doc_keys = {
                name: batch[name].to_numpy()[doc_indices[wave_rows]]
                for name in DOC_KEY_COLUMNS
            }
            return make_records(
                routed_dtype,
                shard=shard_ids[wave_rows],
                **doc_keys,
                **{n: trigrams[n][wave_rows] for n in _WORD_FIELDS},
            )

        def partition_occurrences(batches: Batches) -> Batches:
            for chunk in map(
                _group_by_oov_pattern,
                coalesce_chunks(map(extract_occurrences, split_batches(batches))),
            ):
                yield shards.send(
                    "use", chunk[list(_OCCURRENCE_DTYPE.names)], chunk["shard"]
                )

        def partition_counts(lots: RecordChunks) -> Batches:
            for kind, chunk in lots:
                for rows, shard_ids in routes.value.of_counts(chunk):
                    should_send = in_wave.take(shard_ids)
                    if kind == "unigram":
                        # Every wave needs all OOV unigram counts, since its trigrams can end in any word.
                        should_send = ~_is_in_vocabulary(
                            chunk["last"][rows], len(unigrams.value.listed)
                        )
                    yield shards.send(
                        kind, chunk.take(rows[should_send]), shard_ids[should_send]
                    )

        def score_occurrences(_: int, lots: RecordChunks) -> Batches:
            counts = {
                kind: [np.empty(0, _RECORD_DTYPES[kind])] for kind in discounts_by_order
            }
            tables = None
            for kind, chunk in lots:
                if kind != "use":
                    counts[kind].append(chunk)
                    continue
                tables = tables or {
                    kind: _NgramCounts(
                        concat_records(counts[kind]), discounts_by_order[kind]
                    )
                    for kind in counts
                }
                partial_probs, backoff_weights = _interpolate_higher_orders(
                    chunk, tables["bigram"], tables["trigram"]
                )
                in_vocab = _is_in_vocabulary(chunk["last"], len(unigrams.value.listed))
                vocab_records, oov_records = chunk.compress(in_vocab), chunk.compress(
                    ~in_vocab
                )
                if len(vocab_records):
                    probs = (
                        partial_probs[in_vocab]
                        + backoff_weights[in_vocab]
                        * unigrams.value.listed[vocab_records["last"]]
                    )
                    yield shards.to_documents(
                        "cost",
                        _sum_by_key(
                            _compute_document_costs(vocab_records, probs),
                            *DOC_KEY_COLUMNS,
                        ),
                    )
                if len(oov_records):
                    fields = {
                        name: oov_records[name] for name in ("last", *DOC_KEY_COLUMNS)
                    }
                    partial_scores = make_records(
                        _PARTIAL_SCORE_DTYPE,
                        own=partial_probs[~in_vocab],
                        weight=backoff_weights[~in_vocab],
                        **fields,
                    )
                    yield shards.send(
                        "waiting",
                        partial_scores,
                        routes.value.of_waiting(partial_scores),
                    )

        def finalize_costs(_: int, lots: RecordChunks) -> Batches:
            counts = np.empty(0, _NGRAM_DTYPES["unigram"])
            totals = np.empty(0, _COST_DTYPE)
            for kind, chunk in lots:
                if kind == "unigram":
                    counts = concat_records([counts, chunk])
                    continue
                if kind == "waiting":
                    last_word_counts = np.append(counts["count"], 0)[
                        pd.Index(counts["last"]).get_indexer(chunk["last"])
                    ]
                    chunk = _compute_document_costs(
                        chunk,
                        chunk["own"]
                        + chunk["weight"] * unigrams.value.chances(last_word_counts),
                    )
                totals = _sum_by_key(concat_records([totals, chunk]), *DOC_KEY_COLUMNS)
            if len(totals):
                yield shards.to_documents("cost", totals)

        def load_count_blocks(*kinds: str) -> DataFrame:
            return shards.scan(
                self.counts.where(col("kind").isin(*kinds)),
                partition_counts,
                BLOCK_SCHEMA,
            )

        blocks = map_batches(corpus.texts(), partition_occurrences, BLOCK_SCHEMA).union(
            load_count_blocks("bigram", "trigram")
        )
        shard_costs = shards.gather(
            shards.gather(blocks, score_occurrences, BLOCK_SCHEMA).union(
                load_count_blocks("unigram")
            ),
            finalize_costs,
            BLOCK_SCHEMA,
        )
        # Each shard holding one of a document's OOV words emits a partial cost. Persist only their sum for the wave.
        return shards.gather(shard_costs, finalize_costs, BLOCK_SCHEMA)


class _UnigramModel:
    """Unigram probabilities from continuation counts, interpolated with the uniform distribution."""

    def __init__(
        self, count_stats: dict[str, np.ndarray], n_ids: int, n_distinct: int
    ) -> None:
        self._taken_off = discounts(count_stats["unigram"][1:5])
        self._total = max(count_stats["bigram"].sum(), 1)
        discount_mass = (
            count_stats["unigram"][:6] @ self._taken_off[np.minimum(np.arange(6), 3)]
        )
        # The end and unknown-word tokens also get a share. With no counts, all mass goes to the uniform distribution.
        self._share = (discount_mass or 1) / (n_distinct + 2)
        self.listed = self.chances(count_stats["continuations"][:n_ids])

    def chances(self, counts: np.ndarray) -> np.ndarray:
        return (
            counts - self._taken_off[np.minimum(counts, 3)] + self._share
        ) / self._total


class _NgramCounts:
    """Lookup table for one n-gram order within a shard. Requires all the counts of each context it contains."""

    def __init__(self, ngrams: np.ndarray, discount_by_count: np.ndarray) -> None:
        words = _get_word_fields(ngrams)
        counts = ngrams["count"]
        context_ids, context_keys = pd.factorize(_pack_key(*words[:-1]))
        context_totals = np.bincount(context_ids, counts)
        ngram_discounts = discount_by_count[np.minimum(counts, 3)]
        self._keys = pd.Index(_pack_key(*words))
        self._contexts = pd.Index(context_keys)
        # Missing keys get index -1, which selects the appended defaults: probability 0 and backoff weight 1.
        self._own = np.append(
            (counts - ngram_discounts) / context_totals[context_ids], 0.0
        )
        self._left_over = np.append(
            np.bincount(context_ids, ngram_discounts) / context_totals, 1.0
        )

    def shares(self, *words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's discounted probability at this order and the backoff weight for the lower order."""
        discounted_probs = self._own[self._keys.get_indexer(_pack_key(*words))]
        return (
            discounted_probs,
            self._left_over[self._contexts.get_indexer(_pack_key(*words[:-1]))],
        )


@dataclass(frozen=True)
class _Routes:
    """Skew-aware shard routing. ``lanes`` is the salt bucket count of each hot word or context; other keys have one."""

    n_shards: int
    keys: pd.Index
    lanes: np.ndarray

    @classmethod
    def of(cls, corpus: Corpus, vocab: Broadcast, shards: Shards) -> "_Routes":
        """Build routes from the corpus's estimated hot keys, sizing each salt bucket to about half a shard."""

        def iter_routing_keys(batches: Batches) -> Iterator[np.ndarray]:
            for batch in split_batches(batches):
                trigrams, _ = _extract_trigrams(batch["text"], vocab.value)
                yield trigrams["middle"].view(np.uint64)
                yield _pack_key(trigrams["middle"], trigrams["first"]).view(np.uint64)

        bucket_size = max(
            2,
            min(
                get_records_per_shard(corpus.docs), corpus.rough_words() // shards.count
            )
            // 2,
        )
        hot_keys, counts = estimate_frequent_keys(
            corpus.texts(), iter_routing_keys, bucket_size
        )
        n_buckets = np.append(
            np.minimum(np.ceil(counts / bucket_size), shards.count), 1
        ).astype(np.int32)
        return cls(shards.count, pd.Index(hot_keys.view(np.int64)), n_buckets)

    def of_uses(
        self,
        middle: np.ndarray,
        first: np.ndarray,
        doc_indices: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the shard of each trigram occurrence. Only a hot middle word can have a hot context."""
        shard_ids, hot_rows, n_buckets = self._first_lanes(middle)
        middle, first = middle[hot_rows], first[hot_rows]
        doc_salts = splitmix64(doc_ids).view(np.int64) - np.flatnonzero(
            run_starts(doc_indices)
        )
        salts = (hot_rows + doc_salts[doc_indices[hot_rows]]) % np.minimum(
            self._lanes(middle, first), n_buckets
        )
        shard_ids[hot_rows] = (
            shard_ids[hot_rows] + (_partition_hash(first) + salts) % n_buckets
        ) % self.n_shards
        return shard_ids

    def of_waiting(self, partial_scores: np.ndarray) -> np.ndarray:
        """Return a shard holding the unigram count of each record's last word. Hot words are salted by document."""
        return self._shard(
            partial_scores["last"],
            _partition_hash(partial_scores["id"] ^ partial_scores["variant"])
            % self._lanes(partial_scores["last"]),
        )

    def of_counts(self, ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and shard ids that replicate each count to every shard that may need it.

        Replicas are yielded in chunks of about a million.
        """
        shard_ids, hot_rows, n_buckets = self._first_lanes(_get_word_fields(ngrams)[0])
        unsalted_rows = np.delete(np.arange(len(ngrams)), hot_rows)
        yield unsalted_rows, shard_ids[unsalted_rows]
        ngrams = ngrams.take(hot_rows)
        partition_keys = _get_word_fields(ngrams)[0]
        bucket_offsets = np.zeros_like(n_buckets)
        n_replicas = n_buckets
        if "first" in ngrams.dtype.names:
            bucket_offsets = _partition_hash(ngrams["first"])
            n_replicas = np.minimum(
                self._lanes(partition_keys, ngrams["first"]), n_buckets
            )
        for chunk in np.split(
            np.arange(len(ngrams)),
            np.flatnonzero(run_starts(np.cumsum(n_replicas) >> 20))[1:],
        ):
            rows = np.repeat(chunk, n_replicas[chunk])
            salts = concat_ranges(np.zeros_like(chunk), n_replicas[chunk])
            yield hot_rows[rows], self._shard(
                partition_keys[rows],
                (bucket_offsets[rows] + salts.astype(np.int32)) % n_buckets[rows],
            )

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Bitmap prefilter on the low hash bits of the hot keys, which lets most words skip the index lookup."""
        return (
            np.bincount(
                _partition_hash(self.keys.to_numpy()) % (1 << _PREFILTER_BITS),
                minlength=1 << _PREFILTER_BITS,
            )
            > 0
        )

    def _first_lanes(
        self, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's unsalted shard, the indices of potentially hot words, and their salt bucket counts."""
        hashes = _partition_hash(words)
        hot_rows = np.flatnonzero(self._sieve.take(hashes & (len(self._sieve) - 1)))
        return (
            hashes - hashes // self.n_shards * self.n_shards,
            hot_rows,
            self._lanes(words[hot_rows]),
        )

    def _lanes(self, *words: np.ndarray) -> np.ndarray:
        return self.lanes[self.keys.get_indexer(_pack_key(*words))]

    def _shard(self, word: np.ndarray, salt: np.ndarray) -> np.ndarray:
        return (_partition_hash(word) + salt) % self.n_shards


def _partition_hash(values: np.ndarray) -> np.ndarray:
    """Return a 30-bit hash, leaving room to add a salt without overflowing int32."""
    return (values.view(np.uint64) * ROLLING_HASH_BASE >> 34).astype(np.int32)


def _build_vocabulary(texts: DataFrame, vocab_size: int) -> tuple[pd.Index, int, int]:
    """Return the top word hashes by descending frequency, the total word count and the distinct word count."""

    def count_words(batches: Batches) -> Batches:
        for chunk in coalesce_chunks(
            Texts.of(batch["text"]).words().hashes for batch in split_batches(batches)
        ):
            words, counts = np.unique(chunk, return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    word_counts = (
        map_batches(texts, count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    with stored_briefly(word_counts) as words, shuffle_cleanup_enabled(
        texts.sparkSession
    ):
        top_hashes = (
            words.orderBy(desc("n"), "word")
            .limit(vocab_size)
            .toArrow()["word"]
            .to_numpy()
            .view(np.uint64)
        )
        n_distinct, n_words = words.agg(count("*"), F.sum("n")).first()
    return pd.Index(top_hashes), n_words or 0, n_distinct


def _extract_trigrams(
    text: pa.Array, vocab: pd.Index
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the trigram ending at each word and end token, along with the document index of each trigram."""
    words = Texts.of(text).words()
    vocab_indices = vocab.get_indexer(words.hashes)
    counts = words.counts()
    last = np.insert(
        np.where(
            vocab_indices < 0, words.hashes.view(np.int64), vocab_indices + _FIRST_WORD
        ),
        words.bounds[1:],
        _END,
    )
    doc_starts = words.bounds[:-1] + np.arange(len(counts))
    middle = np.roll(last, 1)
    middle[doc_starts] = _START
    first = np.roll(middle, 1)
    first[doc_starts] = _START
    return {"middle": middle, "first": first, "last": last}, np.repeat(
        np.arange(len(counts)), counts + 1
    )


def _is_in_vocabulary(words: np.ndarray, n_ids: int) -> np.ndarray:
    return words.view(np.uint64) < n_ids


def _pack_key(keys: np.ndarray, *other_fields: np.ndarray) -> np.ndarray:
    """Build a composite key. Small ids are bit-packed so sorted n-grams compress well; larger keys are hashed first."""
    for words in other_fields:
        keys = (
            np.where(
                _is_in_vocabulary(keys, 1 << 2 * _WORD_ID_BITS),
                keys << _WORD_ID_BITS,
                splitmix64(keys).view(np.int64),
            )
            ^ words
        )
    return keys


def _get_word_fields(ngrams: np.ndarray) -> list[np.ndarray]:
    return [ngrams[name] for name in _WORD_FIELDS if name in ngrams.dtype.names]


def _aggregate_ngram_counts(ngrams: np.ndarray) -> np.ndarray:
    """Sum the counts of each distinct n-gram and return the records sorted by key."""
    keys = _pack_key(*_get_word_fields(ngrams))
    order = np.argsort(keys)
    group_starts = np.flatnonzero(run_starts(keys[order]))
    totals = ngrams.take(order[group_starts])
    totals["count"] = np.add.reduceat(ngrams["count"][order], group_starts)
    return totals


def _group_by_oov_pattern(ngrams: np.ndarray) -> np.ndarray:
    """Group n-grams by which of their words are OOV (hash-encoded), preserving order within each group.

    Blocks are compressed by byte position, so mixing hashes with small ids would break up the runs of zeros.
    """
    patterns = sum(
        _is_in_vocabulary(words, _WORD_ID_MASK).view(np.uint8) << bit
        for bit, words in enumerate(_get_word_fields(ngrams))
    )
    return ngrams.take(np.argsort(patterns, kind="stable"))


def _sort_for_compression(ngrams: np.ndarray) -> np.ndarray:
    """Apply ``_group_by_oov_pattern`` with each group sorted by its in-vocabulary ids, so that their bytes repeat."""
    masked_ids = (
        np.where(_is_in_vocabulary(words, _WORD_ID_MASK), words, _WORD_ID_MASK)
        for words in _get_word_fields(ngrams)
    )
    return _group_by_oov_pattern(
        ngrams.take(np.argsort(_pack_key(*masked_ids), kind="stable"))
    )


def _sum_by_key(records: np.ndarray, *keys: str) -> np.ndarray:
    """Group by ``keys``, sum the other fields and return the records sorted by key."""
    records = records.take(np.lexsort([records[name] for name in reversed(keys)]))
    group_starts = np.flatnonzero(run_starts(*(records[name] for name in keys)))
    sums = records.take(group_starts)
    for name in set(records.dtype.names) - set(keys):
        sums[name] = np.add.reduceat(records[name], group_starts)
    return sums


def _compute_count_stats(
    shards: Shards, counts: DataFrame, n_ids: int
) -> dict[str, np.ndarray]:
    """Compute each order's count-of-counts histogram (up to 5+) and each in-vocabulary word's continuation count."""

    def compute_partial_stats(lots: RecordChunks) -> Batches:
        for kind, chunk in lots:
            histograms = {kind: np.bincount(np.minimum(chunk["count"], 5))}
            if kind == "unigram":
                vocab_records = chunk.compress(_is_in_vocabulary(chunk["last"], n_ids))
                histograms["continuations"] = np.bincount(
                    vocab_records["last"], vocab_records["count"]
                ).astype(np.int64)
            for name, totals in histograms.items():
                bins = np.flatnonzero(totals)
                yield pa.record_batch(
                    {
                        "name": pa.repeat(name, len(bins)),
                        "place": bins,
                        "n": totals[bins],
                    }
                )

    stats_table = (
        shards.scan(counts, compute_partial_stats, "name string, place long, n long")
        .groupBy("name", "place")
        .sum("n")
        .toArrow()
    )
    count_stats = {
        name: np.zeros(max(n_ids, 6), np.int64)
        for name in (*_NGRAM_DTYPES, "continuations")
    }
    for name, rows in stats_table.to_pandas().groupby("name"):
        count_stats[name][rows["place"]] = rows["sum(n)"]
    return count_stats


def _interpolate_higher_orders(
    occurrences: np.ndarray, bigrams: _NgramCounts, trigrams: _NgramCounts
) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's interpolated trigram and bigram probability, and its unigram backoff weight."""
    middle, first, last = map(np.ascontiguousarray, _get_word_fields(occurrences))
    (trigram_probs, trigram_backoff), (bigram_probs, bigram_backoff) = trigrams.shares(
        middle, first, last
    ), bigrams.shares(middle, last)
    return (
        trigram_probs + trigram_backoff * bigram_probs,
        trigram_backoff * bigram_backoff,
    )


def _compute_document_costs(occurrences: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Sum negative log2 probabilities per document. ``n_rows`` counts end tokens, i.e. how often the row occurs."""
    costs = np.rint(np.log2(probs) / -_COST_UNIT).astype(np.int64)
    doc_starts = np.flatnonzero(
        run_starts(*(occurrences[name] for name in DOC_KEY_COLUMNS))
    )
    return make_records(
        _COST_DTYPE,
        cost=np.add.reduceat(costs, doc_starts),
        n_tokens=np.diff(doc_starts, append=len(occurrences)),
        n_rows=np.add.reduceat(occurrences["last"] == _END, doc_starts),
        **{name: occurrences[name][doc_starts] for name in DOC_KEY_COLUMNS},
    )


def _compute_perplexities(_: int, lots: RecordChunks) -> Batches:
    totals = np.empty(0, _COST_DTYPE)
    for _, chunk in lots:
        totals = _sum_by_key(concat_records([totals, chunk]), *DOC_KEY_COLUMNS)
    n_words = totals["n_tokens"] // totals["n_rows"] - 1
    cross_entropy = totals["cost"] / totals["n_tokens"] * _COST_UNIT
    yield pa.record_batch(
        {name: totals[name] for name in DOC_KEY_COLUMNS}
        | {"n_words": n_words, "perplexity": np.exp2(cross_entropy)}
    )
