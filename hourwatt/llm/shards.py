"""Shuffle large numbers of small records as compressed blocks.

With one record per word or byte of a corpus, a Spark row per record would inflate the data several times over. Instead,
tasks pack NumPy records with the same target shard into one binary row. Spark shuffles those rows, and the receiving
task processes its shards one at a time. The shard count scales with the data, so memory per shard stays bounded.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod

from hourwatt.llm.tokens import run_starts, splitmix64
from hourwatt.llm.workers import Batches, map_batches
from hourwatt.session import get_parallelism

BLOCK_SCHEMA = "shard long, kind string, n_records long, block binary"
SHARD_RECORDS_CONF_KEY = "spark.hourwatt.llm.shardRecords"
FAN_OUT_CONF_KEY = "spark.hourwatt.llm.fanOut"

# One shard's records as (kind, chunk) pairs, sorted alphabetically by kind. Chunk size is bounded.
RecordChunks = Iterator[tuple[str, np.ndarray]]

_DEFAULT_SHARD_RECORDS = 1 << 20
_DEFAULT_FAN_OUT = 4096
_SHARDS_PER_TASK = 8
_LOT_BYTES, _LOT_RECORDS = 24 << 20, 1 << 19
_MAX_FREQUENT_KEYS = 1 << 19
_SAMPLES_PER_FREQUENT_KEY = 32
_MANY_NUMBERS, _CACHED_RECORDS = 1 << 10, 1 << 13


def get_records_per_shard(rows: DataFrame) -> int:
    """Return the target number of records per shard."""
    return int(
        rows.sparkSession.conf.get(SHARD_RECORDS_CONF_KEY, None)
        or _DEFAULT_SHARD_RECORDS
    )


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field. The first array determines the length."""
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def coalesce_chunks(
    chunks: Iterable[np.ndarray], enough: float = _LOT_RECORDS
) -> Iterator[np.ndarray]:
    """Merge consecutive chunks, flushing at ``_LOT_BYTES`` bytes or ``enough`` records, whichever comes first."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= min(_LOT_BYTES, enough * chunk.itemsize):
            merged = concat_records(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffered_bytes:
        yield concat_records(buffer)


def concat_records(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, which is much faster than copying field by field."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


def estimate_frequent_keys(
    rows: DataFrame, extract_keys: Callable[[Batches], Iterable[np.ndarray]], least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit keys with an estimated count of ``least`` or more, and their estimated counts.

    Scans every row, counts a random sample of the keys and returns at most the top 524,288. The estimate is only used
    to mitigate skew by spreading hot keys across shards, so false positives and negatives do not affect results.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_FREQUENT_KEY / least)

    def sample_keys(batches: Batches) -> Batches:
        rng = np.random.default_rng(0)
        for keys in extract_keys(batches):
            sample = rng.choice(
                keys, rng.binomial(len(keys), sample_fraction), replace=False
            )
            yield pa.record_batch({"key": sample.view(np.int64)})

    counts_df = (
        map_batches(rows, sample_keys, "key long")
        .groupBy("key")
        .count()
        .filter(col("count") >= least * sample_fraction)
    )
    top_counts = (
        counts_df.orderBy(desc("count"), "key").limit(_MAX_FREQUENT_KEYS).toArrow()
    )
    keys, order = np.unique(
        top_counts["key"].to_numpy().view(np.uint64), return_index=True
    )
    return keys, top_counts["count"].to_numpy()[order] / sample_fraction


@dataclass(frozen=True)
class Shards:
    """A sharding scheme: the shard count and the dtype of each record kind.

    A task splits a chunk into at most ``fan_out`` blocks. If there are more shards than that, a block is first routed
    to a range of shards, and each subsequent shuffle narrows the range. This keeps blocks large at any corpus size.
    """

    count: int
    layouts: dict[str, np.dtype]
    fan_out: int

    @classmethod
    def holding(cls, n_records: int, rows: DataFrame, **layouts: np.dtype) -> "Shards":
        """Create enough shards to hold about ``n_records`` and use every core in the Spark session of ``rows``."""
        n_shards = max(
            math.ceil(n_records / get_records_per_shard(rows)),
            _SHARDS_PER_TASK * get_parallelism(rows),
        )
        return cls(
            n_shards,
            layouts,
            max(
                2,
                int(
                    rows.sparkSession.conf.get(FAN_OUT_CONF_KEY, None)
                    or _DEFAULT_FAN_OUT
                ),
            ),
        )

    def deal(self, kind: str, records: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        """Pack records into ``BLOCK_SCHEMA`` rows, hash-partitioned by ``keys``."""
        return self.send(kind, records, splitmix64(keys) % self.count)

    def to_documents(self, kind: str, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into ``BLOCK_SCHEMA`` rows, hash-partitioned by ``id`` and ``variant``."""
        return self.deal(kind, records, records["id"] ^ records["variant"])

    def send(
        self, kind: str, records: np.ndarray, shard_ids: np.ndarray
    ) -> pa.RecordBatch:
        """Pack records into ``BLOCK_SCHEMA`` rows, routing each record to its shard in ``shard_ids``."""
        return self._blocks(
            kind, records, shard_ids.astype(np.int64), self._strides()[0]
        )

    def gather(
        self,
        blocks_df: DataFrame,
        func: Callable[[int, RecordChunks], Batches],
        schema: str,
    ) -> DataFrame:
        """Shuffle ``blocks_df`` and call ``func`` with the ID and records of each non-empty shard."""

        def process_shards(batches: Batches) -> Batches:
            for shard_id, rows in groupby(_iter_block_rows(batches), itemgetter(0)):
                yield from func(shard_id, self._lots(rows))

        for stride, next_stride in pairwise(self._strides()):
            blocks_df = self._narrowed(blocks_df, stride, next_stride)
        return map_batches(self._shuffled(blocks_df), process_shards, schema)

    def scan(
        self, blocks_df: DataFrame, func: Callable[[RecordChunks], Batches], schema: str
    ) -> DataFrame:
        """Call ``func`` with the records in each partition of ``blocks_df``, without a shuffle."""
        return map_batches(
            blocks_df,
            lambda batches: func(self._lots(_iter_block_rows(batches))),
            schema,
        )

    def _strides(self) -> list[int]:
        """Return how many shards a block may span in each shuffle. A uniform fan-out maximises block size."""
        n_shuffles = next(n for n in range(1, 64) if self.fan_out**n >= self.count)
        factor = math.ceil(self.count ** (1 / n_shuffles))
        return [factor**n for n in reversed(range(n_shuffles))]

    def _shuffled(self, blocks_df: DataFrame, *salt: Column) -> DataFrame:
        """Repartition and sort by shard. Also sorting by content keeps chunks deterministic across task retries."""
        n_partitions = math.ceil(self.count / _SHARDS_PER_TASK)
        return blocks_df.repartition(n_partitions, "shard", *salt).sortWithinPartitions(
            "shard", "kind", "block"
        )

    def _narrowed(
        self, blocks_df: DataFrame, stride: int, next_stride: int
    ) -> DataFrame:
        def repartition_blocks(batches: Batches) -> Batches:
            for (base_shard, kind), rows in groupby(
                _iter_block_rows(batches), itemgetter(0, 1)
            ):
                routed_dtype = np.dtype(
                    [("record", self.layouts[kind]), ("offset", "i8")]
                )
                unpacked = (_unpack_block(self.layouts[kind], *row[2:]) for row in rows)
                for chunk in coalesce_chunks(
                    make_records(routed_dtype, record=records, offset=offsets)
                    for records, offsets in unpacked
                ):
                    yield self._blocks(
                        kind, chunk["record"], base_shard + chunk["offset"], next_stride
                    )

        return map_batches(
            self._shuffled(blocks_df, pmod(F.hash("block"), stride)),
            repartition_blocks,
            BLOCK_SCHEMA,
        )

    def _lots(self, rows: Iterable[tuple]) -> RecordChunks:
        for kind, kind_rows in groupby(rows, itemgetter(1)):
            for chunk in coalesce_chunks(
                (_unpack_block(self.layouts[kind], *row[2:])[0] for row in kind_rows),
                enough=math.inf,
            ):
                yield kind, chunk

    def _blocks(
        self, kind: str, records: np.ndarray, shard_ids: np.ndarray, stride: int
    ) -> pa.RecordBatch:
        buckets, offsets = np.divmod(shard_ids, stride)
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.fan_out)), kind="stable"
        )
        buckets = buckets[order]
        records = records.take(order)
        numeric_planes, text_fields = _split_byte_planes(
            records, offsets[order].astype(np.uint32)
        )
        numeric_planes = _concat_byte_planes(numeric_planes)
        bounds = [*np.flatnonzero(run_starts(buckets)).tolist(), len(records)]
        compress = zstandard.ZstdCompressor(level=1).compress
        block_planes = (
            [numeric_planes[:, start:end], *(text[start:end] for text in text_fields)]
            for start, end in pairwise(bounds)
        )
        compressed_blocks = [
            compress(b"".join(map(np.ascontiguousarray, planes)))
            for planes in block_planes
        ]
        return pa.record_batch(
            {
                "shard": buckets[bounds[:-1]] * stride,
                "kind": pa.repeat(kind, len(compressed_blocks)),
                "n_records": np.diff(bounds),
                "block": pa.array(compressed_blocks, pa.binary()),
            }
        )


def _iter_block_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        metadata_columns = (
            batch[name].to_pylist() for name in ("shard", "kind", "n_records")
        )
        yield from zip(
            *metadata_columns,
            (block.as_buffer() for block in batch["block"]),
            strict=True
        )


def _split_byte_planes(
    records: np.ndarray, offsets: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return views of a block's numeric fields, as byte planes for better compression, and of any text fields."""
    fields = [offsets, *(records[name] for name in records.dtype.names)]
    return [f[:, None].view(np.uint8).T for f in fields if f.ndim == 1], [
        f for f in fields if f.ndim == 2
    ]


def _concat_byte_planes(planes: list[np.ndarray]) -> np.ndarray:
    """Concatenate byte planes in tiles, so each tile of records stays in the CPU cache while its bytes are copied."""
    combined = np.empty((sum(map(len, planes)), planes[0].shape[1]), np.uint8)
    for start in range(0, combined.shape[1], _CACHED_RECORDS):
        tile = slice(start, start + _CACHED_RECORDS)
        np.concatenate([plane[:, tile] for plane in planes], out=combined[:, tile])
    return combined


def _unpack_block(
    dtype: np.dtype, n_records: int, block: pa.Buffer
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise a block into its records and their shard offsets relative to the block's base shard."""
    data = np.frombuffer(zstandard.decompress(block), np.uint8)
    bytes_read = 0
    records = np.empty(n_records, dtype)
    offsets = np.empty(n_records, np.uint32)
    for plane in chain(*_split_byte_planes(records, offsets)):
        _fill_byte_plane(
            plane, data[bytes_read : bytes_read + plane.size].reshape(plane.shape)
        )
        bytes_read += plane.size
    return records, offsets


def _fill_byte_plane(plane: np.ndarray, values: np.ndarray) -> None:
    """Copy ``values`` into ``plane``.

    NumPy would copy only one number's bytes at a time. For large numeric arrays, it is faster to copy one byte position
    at a time in cache-sized tiles.
    """
    if plane.strides[1] == 1 or plane.shape[1] < _MANY_NUMBERS:
        plane[:] = values
        return
    for start in range(0, plane.shape[1], _CACHED_RECORDS):
        tile = slice(start, start + _CACHED_RECORDS)
        for byte_idx in range(len(plane)):
            plane[byte_idx, tile] = values[byte_idx, tile]
