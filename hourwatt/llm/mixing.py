"""Mixes sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks.

Documents are assigned to shards by a seeded hash. The total block budget is apportioned across sources, and each
source's blocks across shards, both by highest quotient. Every shard therefore gets an integer number of blocks per
source, in approximately the target proportions. Within a shard, a source's documents form a circular sequence (ring) in
seeded order. The quota is sampled as consecutive blocks from a seeded starting block, wrapping around as needed. This
splits at most two documents per source and shard, and no task holds more than one shard's portion of a source.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from hourwatt.llm.corpus import materialize_parquet, unique_column_name
from hourwatt.llm.tokens import NON_WHITESPACE_PATTERN, concat_ranges
from hourwatt.operators.groups import broadcast_if_small
from hourwatt.session import create_local_df

# A source-to-weight mapping, or a function from all sources (in code point order, nulls last) to their weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

MAX_SOURCES = 1_000_000
_MAX_SHARDS = 1_000_000
_BLOCKS_PER_QUOTA = 100
_SOURCES_SCHEMA = "name string, source_size long, target double, blocks long"


def apportion_sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Allocate each seat to the highest quotient ``votes / (2 * allocated + 1)``. Ties go to the lowest index."""
    if not seats or not votes.any():
        return np.zeros(len(votes), np.int64)
    # Rounding at a common divisor allocates all quotients above it at once, leaving at most about one seat per party.
    min_seats = np.floor(
        votes * (max(seats - len(votes) / 2 - 1, 0) / votes.sum()) + 0.5
    ).astype(np.int64)
    max_seats = np.floor(
        votes * ((seats + len(votes) / 2 + 1) / votes.sum()) + 0.5
    ).astype(np.int64)
    parties = np.repeat(np.arange(len(votes)), max_seats - min_seats)
    quotients = votes[parties] / (
        2 * concat_ranges(min_seats, max_seats - min_seats) + 1
    )
    top_indices = np.argsort(-quotients, kind="stable")[: seats - min_seats.sum()]
    return min_seats + np.bincount(parties[top_indices], minlength=len(votes))


def compute_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess to uncapped entries until no cap is exceeded."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (total - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap], is_active = caps[exceeds_cap], is_active & ~exceeds_cap
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_words: int = 1 << 20,
    seed: int = 42,
) -> DataFrame:
    """Select the word ranges to sample for a mix weighted by ``source``, sized at ``share`` times the corpus.

    Each document is sampled at most ``max_epochs`` times. Blocks have ``block_words`` words, or fewer if the smallest
    target would otherwise get under 100 blocks per shard. Shards hold about ``shard_words`` corpus words, or more if
    there would be over a million shards. The result is deterministic for the same rows and seed. Adds these columns:

    - ``size`` (word count, split on ASCII whitespace), ``source_size`` and the source's ``target``.
    - ``shard``, ``quota`` (the blocks allocated to this source in that shard) and ``block_size``.
    - ``excerpts``: the ``start`` and exclusive ``end`` word offsets of each sample from the document.
    - ``taken``: the total word count of all excerpts.

    Null is treated as a regular source, and sources without a weight are not sampled. Null and empty texts have size 0
    and no excerpts. Duplicate rows count as separate documents. Weights are computed on the driver from one row per
    source, so more than ``MAX_SOURCES`` sources raise an error.
    """
    size = coalesce(regexp_count("text", lit(NON_WHITESPACE_PATTERN)), lit(0)).cast(
        "long"
    )
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    sizes = materialize_parquet(
        docs.select("source", size.alias("size"), doc_hash.alias("draw"))
    )
    names, n_words = _collect_source_sizes(sizes)
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    targets = compute_capped_targets(
        source_weights, max_epochs * n_words, share * n_words.sum()
    )
    n_shards = int(np.clip(math.ceil(n_words.sum() / shard_words), 1, _MAX_SHARDS))
    min_target = targets.min(where=targets > 0, initial=np.inf)
    block_size = int(
        np.clip(min_target / (n_shards * _BLOCKS_PER_QUOTA), 1, block_words)
    )
    n_blocks = apportion_sainte_lague(targets, round(targets.sum() / block_size))
    sources = create_local_df(
        docs.sparkSession,
        zip(names, n_words, targets, n_blocks, strict=True),
        _SOURCES_SCHEMA,
    )
    sources = broadcast_if_small(sources, len(names))
    quotas = materialize_parquet(
        _apportion_to_shards(sizes.withColumn("shard", pmod("draw", n_shards)), sources)
    )

    plan_col, order_col, offset_col = (
        unique_column_name(stem) for stem in ("cell", "order", "offset")
    )
    shard_plans = broadcast_if_small(
        quotas.select(struct("*").alias(plan_col)), quotas.count()
    )
    plan = col(plan_col)
    ring_window = (
        Window.partitionBy("source", "shard")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sharded_docs = (
        docs.withColumns(
            {"size": size, order_col: doc_hash, "shard": pmod(doc_hash, n_shards)}
        )
        .repartition("shard")
        .withColumn(offset_col, F.sum("size").over(ring_window) - col("size"))
        .join(
            shard_plans,
            col("source").eqNullSafe(plan["source"]) & (col("shard") == plan["shard"]),
        )
    )
    ring_size = greatest(plan["ring_size"], lit(1))
    first_block = pmod(
        xxhash64(lit(seed), "source", "shard"), ceil(ring_size / block_size)
    )
    length = least(plan["quota"] * block_size, plan["ring_size"] * max_epochs)
    excerpts = _compute_excerpts(
        pmod(col(offset_col) - first_block * block_size, ring_size),
        col("size"),
        ring_size,
        length,
    )
    return (
        sharded_docs.withColumns(
            {name: plan[name] for name in ("source_size", "target", "quota")}
        )
        .withColumns({"block_size": lit(block_size), "excerpts": excerpts})
        .withColumn(
            "taken",
            aggregate(
                "excerpts",
                lit(0).cast("long"),
                lambda acc, x: acc + x["end"] - x["start"],
            ),
        )
        .drop(plan_col, order_col, offset_col)
    )


def extract_mixed_texts(mix: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per excerpt, indexed within its document by ``copy``.

    ``text`` is sliced to the excerpt with its whitespace preserved, and ``taken`` is the excerpt's word count.
    """
    excerpt_col = unique_column_name("excerpt")
    start = col(excerpt_col)["start"]
    end = col(excerpt_col)["end"]
    words = regexp_extract_all(
        "text", lit(rf"{NON_WHITESPACE_PATTERN}[\x20\x09-\x0D]*"), 0
    )
    sliced_text = array_join(
        F.slice(words, (start + 1).cast("int"), (end - start).cast("int")), ""
    )
    text = when(end - start == col("size"), col("text")).otherwise(sliced_text)
    excerpts = mix.drop("copy").select(
        "*", posexplode("excerpts").alias("copy", excerpt_col)
    )
    return excerpts.withColumns({"text": text, "taken": end - start}).drop(
        excerpt_col, "excerpts"
    )


def _collect_source_sizes(sizes: DataFrame) -> tuple[list[str | None], np.ndarray]:
    """Collect the source names (in code point order, nulls last) and their word counts to the driver."""
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
        .sort_by("source")
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES:,} sources; group them first"
        )
    return totals["source"].to_pylist(), totals["size"].to_numpy()


def _apportion_to_shards(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    def allocate_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("shard")
        return group.append_column(
            "quota",
            [
                apportion_sainte_lague(
                    group["ring_size"].to_numpy(), group["blocks"][0].as_py()
                )
            ],
        )

    ring_sizes = sizes.groupBy("source", "shard").agg(F.sum("size").alias("ring_size"))
    ring_sizes = ring_sizes.join(sources, col("source").eqNullSafe(col("name"))).drop(
        "name"
    )
    return ring_sizes.groupBy("source").applyInArrow(
        allocate_quotas, f"{ring_sizes.schema.toDDL()}, quota long"
    )


def _compute_excerpts(
    offset: Column, size: Column, ring_size: Column, length: Column
) -> Column:
    """Return a document's word ranges covered by a circular sample of ``length`` words.

    The document begins ``offset`` words after the start of the sample.
    """

    def make_excerpt(start: Column, end: Column) -> Column:
        return struct(start.cast("long").alias("start"), least(end, size).alias("end"))

    remainder = length % ring_size
    full_copies = array_repeat(
        make_excerpt(lit(0), size), ((length - remainder) / ring_size).cast("int")
    )
    # The sample may start inside the document, in which case the final pass can cover both its tail and its head.
    partials = array(
        make_excerpt(lit(0), remainder - offset),
        make_excerpt(ring_size - offset, ring_size - offset + remainder),
    )
    return F.filter(concat(full_copies, partials), lambda e: e["end"] > e["start"])
