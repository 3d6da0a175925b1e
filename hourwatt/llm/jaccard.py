"""Exact Jaccard similarity self-join on word n-grams, using prefix filtering (PPJoin+; Xiao et al., 2008).

1. Compute the document frequency of every shingle and sort each set by ascending frequency. A shingle unique to one
   document cannot match, so it only adds to the set size. Most prefixes contain only such shingles and are pruned here.
2. Deduplicate identical sets.
3. Self-join the sets on their prefix shingles, applying the length and positional filters in the join. Candidate pairs
   are deduplicated and must pass the suffix filter before their overlap is computed, once per pair.

The output is the connected components, so pairs that are already connected need no verification. Each set is therefore
first compared only with the pivot set of each of its prefix shingles. This connects a cluster of near-duplicates with a
linear number of pairs, and the full join is then needed only between different components. The result is still exact.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    posexplode,
    row_number,
    stack,
    struct,
    to_json,
    zeroifnull,
)

from hourwatt.llm.corpus import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    Corpus,
    materialize_parquet,
    unique_column_name,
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
    Texts,
    lookup_sorted,
    rolling_hashes,
    run_starts,
    splitmix64,
    split_batches,
)
from hourwatt.llm.workers import Batches, map_batches
from hourwatt.operators.components import connected_components
from hourwatt.operators.groups import with_group_min

_SHINGLE_DTYPE = np.dtype([("hash", "u8"), ("id", "i8"), ("variant", "i8")])
# A token identifies a shared shingle and sorts by document frequency. A negative token encodes the size of a set.
_TOKEN_DTYPE = np.dtype([("token", "i8"), ("id", "i8"), ("variant", "i8")])
_SERIAL_BITS = 48
_MAX_SHINGLE_COUNT = (1 << 15) - 1
_SETS_SCHEMA = "id long, variant long, node long, size long, fingerprint binary, tokens binary, prefix array<long>"
_SUFFIX_FILTER_DEPTH = 2


def link_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. Shingles are compared by 64-bit hash, and the threshold is applied with integer arithmetic. Adds:

    - ``n_shingles``: the number of distinct shingles.
    - ``component_id``: the smallest ``doc_id`` in the document's connected component, including its own.
    - ``is_first``: true for one representative document per component, which has that id.

    Null and empty texts have no shingles and are never linked. A null ``doc_id`` sorts last, so ``component_id`` is
    null only if no member has an id. Duplicate rows get the same result.
    """
    corpus = Corpus.of(docs)
    return corpus.attach(
        materialize_parquet(_assign_components(corpus, shingle_words, threshold))
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the first document of each ``link_near_duplicates`` component, with the schema of ``docs``.

    Rows with the same id and text are deduplicated, keeping the one whose other columns sort first as JSON.
    """
    corpus = Corpus.of(docs)
    keep_col = unique_column_name("stays")
    keep_flags = _assign_components(corpus, shingle_words, threshold).select(
        *DOC_KEY_COLUMNS, col("is_first").alias(keep_col)
    )
    deduplicated = corpus.attach(materialize_parquet(keep_flags)).filter(col(keep_col))
    if corpus.has_repeated_ids:
        dedup_window = Window.partitionBy(corpus.id, corpus.variant).orderBy(
            to_json(struct("*"))
        )
        deduplicated = deduplicated.withColumn(
            keep_col, row_number().over(dedup_window)
        ).filter(col(keep_col) == 1)
    return deduplicated.drop(keep_col)


def count_links(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_links``, the number of other documents that ``link_near_duplicates`` links directly to each document.

    Identical sets are counted without generating pairs. Distinct sets must be paired, so unlike computing components,
    this verifies every link within a cluster of near-duplicates. Duplicate rows count as one document.
    """
    corpus = Corpus.of(docs)
    sets, distinct_sets, min_similarity = _build_shingle_sets(
        corpus, shingle_words, threshold
    )
    postings = _build_prefix_postings(distinct_sets)
    prefix_matches = postings.join(
        postings.withColumnRenamed("entry", "other"), "token"
    ).filter("entry.node < other.node")
    edges = _verify_pairs(
        _find_candidate_pairs(
            prefix_matches, col("entry"), col("other"), min_similarity
        ),
        distinct_sets,
    )
    duplicate_counts = materialize_parquet(
        sets.groupBy("fingerprint")
        .count()
        .join(distinct_sets.select("fingerprint", "node"), "fingerprint")
    )
    directed_edges = edges.select(
        stack(lit(2), "low", "high", "high", "low").alias("own", "node")
    ).join(duplicate_counts, "node")
    neighbor_counts = directed_edges.groupBy(col("own").alias("node")).agg(
        F.sum("count").alias("others")
    )
    n_links = (col("count") - 1 + zeroifnull("others")).alias("n_links")
    links_per_set = duplicate_counts.join(neighbor_counts, "node", "left").select(
        "fingerprint", n_links
    )
    links_per_doc = sets.join(materialize_parquet(links_per_set), "fingerprint").select(
        *DOC_KEY_COLUMNS, "n_links"
    )
    return corpus.attach(materialize_parquet(links_per_doc)).withColumn(
        "n_links", zeroifnull("n_links")
    )


def _build_shingle_sets(
    corpus: Corpus, shingle_words: int, threshold: float
) -> tuple[DataFrame, DataFrame, Fraction]:
    """Return all shingle sets, the deduplicated sets that may have a match, and the threshold as a fraction."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold is above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    sets = materialize_parquet(
        _build_ordered_sets(corpus, shingle_words, min_similarity)
    )
    by_fingerprint = sets.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    agg_exprs = (any_value(name).alias(name) for name in ("size", "tokens", "prefix"))
    return (
        sets,
        materialize_parquet(
            by_fingerprint.agg(F.min("node").alias("node"), *agg_exprs)
        ),
        min_similarity,
    )


def _assign_components(
    corpus: Corpus, shingle_words: int, threshold: float
) -> DataFrame:
    sets, distinct_sets, min_similarity = _build_shingle_sets(
        corpus, shingle_words, threshold
    )
    roots = distinct_sets.select("fingerprint", "node").join(
        _find_connected_components(distinct_sets, min_similarity), "node", "left"
    )
    # Materializing gives this side of the join its own shuffle, so AQE can split partitions skewed by duplicates.
    roots = materialize_parquet(
        roots.select("fingerprint", coalesce("root", "node").alias("root"))
    )
    members = sets.select(
        "node", "fingerprint", struct(*DOC_KEY_COLUMNS).alias("address")
    ).join(roots, "fingerprint")
    representatives = with_group_min(members, ["root"], "address", "first").select(
        "node", "first"
    )
    representative_key = coalesce("first", struct(*DOC_KEY_COLUMNS))
    return sets.join(representatives, "node", "left").select(
        *DOC_KEY_COLUMNS,
        col("size").alias("n_shingles"),
        nullif(representative_key["id"], lit(NULL_ID_SENTINEL)).alias("component_id"),
        (representative_key == struct(*DOC_KEY_COLUMNS)).alias("is_first"),
    )


def _generate_shingles(
    batches: Batches, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per batch, each document's distinct shingles and its set size encoded as a negative token."""
    for batch in split_batches(batches):
        batch = batch.filter(
            run_starts(*(batch[name].to_numpy() for name in DOC_KEY_COLUMNS))
        )
        ids, variants = (batch[name].to_numpy() for name in DOC_KEY_COLUMNS)
        words = Texts.of(batch["text"], lower=True).words()
        window_starts, doc_indices = words.windows(length)
        short_docs = np.flatnonzero((words.counts() > 0) & (words.counts() < length))
        short_doc_words = (
            words.hashes[words.bounds[row] : words.bounds[row + 1]]
            for row in short_docs
        )
        short_hashes = np.fromiter(
            (xxhash.xxh3_64_intdigest(hashes) for hashes in short_doc_words), np.uint64
        )
        hashes, doc_indices = np.append(
            rolling_hashes(words.hashes, length)[window_starts], short_hashes
        ), np.append(doc_indices, short_docs)
        dedup_keys = hashes + splitmix64(doc_indices)
        order = np.argsort(dedup_keys)
        keep_mask = np.empty(len(order), bool)
        keep_mask[order] = run_starts(dedup_keys[order])
        hashes, doc_indices = hashes[keep_mask], doc_indices[keep_mask]
        yield (
            make_records(
                _SHINGLE_DTYPE,
                hash=hashes,
                id=ids[doc_indices],
                variant=variants[doc_indices],
            ),
            make_records(
                _TOKEN_DTYPE,
                token=-1 - np.bincount(doc_indices, minlength=len(ids)),
                id=ids,
                variant=variants,
            ),
        )


def _build_ordered_sets(corpus: Corpus, length: int, least: Fraction) -> DataFrame:
    """Build a ``_SETS_SCHEMA`` row per document key. The last three columns are null if no prefix shingle is shared."""
    shards = Shards.holding(
        corpus.rough_words(), corpus.docs, shingle=_SHINGLE_DTYPE, token=_TOKEN_DTYPE
    )

    def iter_shingle_hashes(batches: Batches) -> Iterator[np.ndarray]:
        return (shingles["hash"] for shingles, _ in _generate_shingles(batches, length))

    # Hot shingles sort last anyway, so assign their tokens up front instead of shuffling each to a single shard.
    hot_hashes, hot_counts = estimate_frequent_keys(
        corpus.texts(),
        iter_shingle_hashes,
        max(2, get_records_per_shard(corpus.docs) // 32),
    )
    hot_tokens = _MAX_SHINGLE_COUNT << _SERIAL_BITS | np.argsort(np.argsort(hot_counts))
    hot_lookup = corpus.docs.sparkSession.sparkContext.broadcast(
        (hot_hashes, hot_tokens)
    )

    def make_token_records(shingles: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return make_records(
            _TOKEN_DTYPE, token=tokens, id=shingles["id"], variant=shingles["variant"]
        )

    def partition_shingles(batches: Batches) -> Batches:
        size_chunks = []

        def iter_shingles() -> Iterator[np.ndarray]:
            for shingles, set_sizes in _generate_shingles(batches, length):
                size_chunks.append(set_sizes)
                yield shingles

        for chunk in coalesce_chunks(iter_shingles()):
            hot_indices = lookup_sorted(hot_lookup.value[0], chunk["hash"])
            is_hot = hot_indices >= 0
            yield shards.to_documents(
                "token",
                make_token_records(
                    chunk.compress(is_hot), hot_lookup.value[1][hot_indices[is_hot]]
                ),
            )
            yield shards.deal(
                "shingle", chunk.compress(~is_hot), chunk["hash"][~is_hot]
            )
        yield from (
            shards.to_documents("token", chunk)
            for chunk in coalesce_chunks(size_chunks)
        )

    def count_shingles(shard: int, lots: RecordChunks) -> Batches:
        shingle_chunks = [np.empty(0, _SHINGLE_DTYPE)]
        for kind, chunk in lots:
            if kind == "shingle":
                shingle_chunks.append(chunk)
            else:
                yield shards.to_documents("token", chunk)
        shingles = concat_records(shingle_chunks)
        _, group_ids, counts = np.unique(
            shingles["hash"], return_inverse=True, return_counts=True
        )
        serials = np.cumsum(counts > 1) << shards.count.bit_length() | shard
        tokens = np.minimum(counts, _MAX_SHINGLE_COUNT - 1) << _SERIAL_BITS | serials
        is_shared = counts[group_ids] > 1
        yield shards.to_documents(
            "token",
            make_token_records(
                shingles.compress(is_shared), tokens[group_ids[is_shared]]
            ),
        )

    def assemble_sets(shard: int, lots: RecordChunks) -> Batches:
        records = np.empty(0, _TOKEN_DTYPE)
        for _, chunk in lots:
            records = concat_records([records, chunk])
            records = records.take(
                np.lexsort((records["token"], records["variant"], records["id"]))
            )
            records = records.compress(
                run_starts(records["token"], records["variant"], records["id"])
            )
        tokens = np.ascontiguousarray(records["token"])
        doc_starts = np.flatnonzero(tokens < 0)
        nodes = np.arange(len(doc_starts)) * shards.count + shard
        sizes = -1 - tokens[doc_starts]
        shared_tokens = [
            tokens[start + 1 : end]
            for start, end in pairwise([*doc_starts, len(tokens)])
        ]
        signatures = map(
            partial(_compute_set_signature, least=least),
            nodes.tolist(),
            sizes.tolist(),
            shared_tokens,
        )
        fingerprints, token_bytes, prefixes = zip(*signatures, strict=True)
        columns = {name: records[name][doc_starts] for name in DOC_KEY_COLUMNS} | {
            "node": nodes,
            "size": sizes,
        }
        columns |= {
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "tokens": pa.array(token_bytes, pa.binary()),
        }
        yield pa.record_batch(
            columns | {"prefix": pa.array(prefixes, pa.list_(pa.int64()))}
        )

    token_blocks = shards.gather(
        map_batches(corpus.ordered_texts(), partition_shingles, BLOCK_SCHEMA),
        count_shingles,
        BLOCK_SCHEMA,
    )
    return shards.gather(token_blocks, assemble_sets, _SETS_SCHEMA)


def _compute_set_signature(
    node: int, size: int, shared: np.ndarray, least: Fraction
) -> tuple:
    """Return a set's fingerprint, serialized tokens and prefix.

    A similar set shares ``least * size`` or more tokens, so it must contain one of the prefix tokens.
    """
    prefix_length = len(shared) - math.ceil(least * size) + 1
    if not size or prefix_length < 1:
        return None, None, None
    # A set with a unique shingle cannot equal another set, even if their shared tokens are identical.
    fingerprint = (
        xxhash.xxh3_128_digest(shared) if len(shared) == size else node.to_bytes(8)
    )
    return fingerprint, shared.tobytes(), shared[:prefix_length]


def _build_prefix_postings(sets: DataFrame) -> DataFrame:
    """Build an inverted index: one row per prefix ``token``, with an ``entry`` of its position, node and set size."""
    n_unshared = col("size") - (F.length("tokens") / 8).cast("long")
    postings = sets.select(
        "node",
        "size",
        n_unshared.alias("n_own"),
        posexplode("prefix").alias("place", "token"),
    )
    entry = struct(
        (col("n_own") + col("place")).alias("position"), "node", "size"
    ).alias("entry")
    return postings.select("token", entry)


def _find_connected_components(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return ``node`` and component ``root`` for each set connected to a set with a lower node id."""
    # A token's pivot (the "centre" column) is the set with the fewest shingles rarer than that token.
    postings = with_group_min(
        _build_prefix_postings(sets), ["token"], "entry", "centre"
    )
    postings = materialize_parquet(postings.filter("entry.node != centre.node"))
    pivot_pairs = materialize_parquet(
        _find_candidate_pairs(postings, col("entry"), col("centre"), least)
    )
    edges = materialize_parquet(_verify_pairs(pivot_pairs, sets))
    roots = connected_components(edges)

    def with_root(df: DataFrame, entry_col: str) -> DataFrame:
        node = col(entry_col)["node"]
        joined = df.join(roots.toDF("member", "root"), node == col("member"), "left")
        return joined.withColumn(f"{entry_col}_root", coalesce("root", node)).drop(
            "member", "root"
        )

    postings_with_roots = materialize_parquet(
        with_root(with_root(postings, "entry"), "centre")
    )
    unmatched_postings = postings_with_roots.filter(
        "entry_root != centre_root"
    ).selectExpr("token", "entry AS stray", "entry_root AS stray_root")
    cross_component_matches = unmatched_postings.join(
        postings_with_roots, "token"
    ).filter("entry_root = centre_root OR entry_root < stray_root")
    unverified_pairs = _find_candidate_pairs(
        cross_component_matches, col("entry"), col("stray"), least
    ).join(pivot_pairs, ["low", "high"], "left_anti")
    cross_component_edges = materialize_parquet(_verify_pairs(unverified_pairs, sets))
    return (
        roots
        if cross_component_edges.isEmpty()
        else connected_components(roots.union(cross_component_edges))
    ).toDF("node", "root")


def _find_candidate_pairs(
    prefix_matches: DataFrame, x: Column, y: Column, least: Fraction
) -> DataFrame:
    """Return the distinct (``low``, ``high``) node pairs that pass the length and positional filters.

    The ``needed`` column holds the minimum overlap for the pair to reach the similarity threshold ``least``.
    """
    p, q = least.numerator, least.denominator
    min_overlap = call_function(
        "div", (x["size"] + y["size"]) * p + (p + q - 1), lit(p + q)
    )
    length_filter = q * F.least(x["size"], y["size"]) >= p * greatest(
        x["size"], y["size"]
    )
    # This bound holds at the first token two sets share, which is enough because a pair only has to pass once.
    positional_filter = (
        F.least(x["size"] - x["position"], y["size"] - y["position"]) >= min_overlap
    )
    pair_cols = F.least(x["node"], y["node"]).alias("low"), greatest(
        x["node"], y["node"]
    ).alias("high")
    return (
        prefix_matches.filter(length_filter & positional_filter)
        .select(*pair_cols, min_overlap.alias("needed"))
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the candidate pairs whose sets meet the minimum overlap."""

    def verify(batches: Batches) -> Batches:
        for batch in batches:
            columns = batch["low_tokens"], batch["high_tokens"]
            token_arrays = (
                (np.frombuffer(tokens.as_buffer(), np.int64) for tokens in column)
                for column in columns
            )
            is_match = map(overlaps, *token_arrays, batch["needed"].to_pylist())
            yield batch.select(["low", "high"]).filter(np.fromiter(is_match, bool))

    for side in ("low", "high"):
        pairs = pairs.join(
            sets.select("node", "tokens").toDF(side, f"{side}_tokens"), side
        )
    return map_batches(pairs, verify, "low long, high long")


def overlaps(x: np.ndarray, y: np.ndarray, needed: int) -> bool:
    """Check if two sorted sets share at least ``needed`` tokens. The suffix filter rejects most non-matches early."""
    if min(len(x), len(y)) < needed:
        return False
    prefix_end = min(x[len(x) - needed], y[len(y) - needed])
    i = x.searchsorted(prefix_end, "right")
    j = y.searchsorted(prefix_end, "right")
    needed -= _count_overlap(x[:i], y[:j])
    x, y = x[i:], y[j:]
    return (
        hamming_lower_bound(x, y, _SUFFIX_FILTER_DEPTH) <= len(x) + len(y) - 2 * needed
        and _count_overlap(x, y) >= needed
    )


def hamming_lower_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance of two sorted sets by splitting both at the median of ``y``."""
    if not (depth and len(x) and len(y)):
        return abs(len(x) - len(y))
    mid = len(y) // 2
    split = int(x.searchsorted(y[mid]))
    is_common = bool(split < len(x) and x[split] == y[mid])
    left_bound = hamming_lower_bound(x[:split], y[:mid], depth - 1)
    return (
        left_bound
        + (not is_common)
        + hamming_lower_bound(x[split + is_common :], y[mid + 1 :], depth - 1)
    )


def _count_overlap(x: np.ndarray, y: np.ndarray) -> int:
    merged = np.sort(np.concatenate((x, y)), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])
